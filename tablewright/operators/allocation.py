"""Pro rata allocation of monetary amounts, exact to the cent, using the largest remainder method."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import zero_if_null, integer_divide
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordered import SlicedWindow, group_sum, running_count
from tablewright.operators.skew import prepare_for_reuse


def allocate(
    recipients: DataFrame,
    pools: DataFrame,
    by: Sequence[str],
    weight_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Add ``allocated``: each row's share of its group's ``pool``, weighted by the positive amount in ``weight_col``.

    Shares are rounded down to the cent. Leftover cents go to the rows with the largest remainders, with ties broken
    by ascending ``tiebreak_col``. Integer arithmetic ensures that each group's shares sum to its pool, or to 0 if it
    has none.
    """
    totals = (
        recipients.groupBy(*by)
        .agg(F.sum(weight_col).alias("_total"))
        .join(pools, list(by), "left")
    )
    numerator = _to_cents(weight_col) * _to_cents("pool")
    shares = prepare_for_reuse(
        lookup_join(recipients, totals, by, "inner").withColumns(
            {
                "_floor": integer_divide(numerator, _to_cents("_total")),
                "_lost": numerator % _to_cents("_total"),
            }
        )
    )
    ranked = SlicedWindow.fit(shares, by, [-F.col("_lost"), tiebreak_col]).scan(
        shares, _place=running_count(), _given=group_sum("_floor")
    )
    extra_cent = (F.col("_place") <= _to_cents("pool") - F.col("_given")).cast("long")
    allocated = (F.col("_floor") + extra_cent) * F.lit(Decimal("0.01"))
    return ranked.select(
        *recipients.columns, allocated.cast("decimal(38,2)").alias("allocated")
    )


def _to_cents(amount_col: str) -> Column:
    return (zero_if_null(amount_col).cast("decimal(21,2)") * 100).cast("decimal(21,0)")
