"""Reconciliation of two datasets by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import column
from tablewright.functions.numbers import exact_sum
from tablewright.operators.sets import union_all


def reconcile(keys: Sequence[str], amount: str, **sides: DataFrame) -> DataFrame:
    """Compare two named DataFrames by key, returning ``<side>_count``, ``<side>_total`` and an ``outcome``.

    The outcome is ``only_<side>``, ``matched`` if both counts and both totals agree, or ``differs``. The sides are
    unioned and aggregated once, which avoids the row explosion a hot key would cause in a join.
    """
    first, second = sides
    combined_df = union_all(
        df.select(*keys, amount, F.lit(name == first).alias("_first"))
        for name, df in sides.items()
    )
    side_conditions = {first: F.col("_first"), second: ~F.col("_first")}
    counts = {
        name: F.count_if(condition) for name, condition in side_conditions.items()
    }
    totals = {
        name: exact_sum(F.when(condition, column(amount)))
        for name, condition in side_conditions.items()
    }
    outcome = (
        F.when(counts[second] == 0, f"only_{first}")
        .when(counts[first] == 0, f"only_{second}")
        .when(
            (counts[first] == counts[second])
            & totals[first].eqNullSafe(totals[second]),
            "matched",
        )
        .otherwise("differs")
    )
    return combined_df.groupBy(*keys).agg(
        *(value.alias(f"{name}_count") for name, value in counts.items()),
        *(value.alias(f"{name}_total") for name, value in totals.items()),
        outcome.alias("outcome"),
    )
