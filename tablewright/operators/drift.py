"""Measure distribution drift per column by comparing each period with a baseline of all prior periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import column, all_not_null, make_struct
from tablewright.functions.numbers import zero_if_null, safe_divide
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordered import SlicedWindow, running_sum
from tablewright.operators.skew import prepare_for_reuse
from tablewright.workspace import materialize

_SERIES_KEYS = ["period", "column_name"]


def column_drift(
    df: DataFrame, period: Column, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Return drift metrics per ``period`` and ``column_name``, omitting periods with no prior baseline.

    ``null_share`` and ``baseline_null_share`` are fractions of the row count. ``new_values`` and ``distance`` use
    only non-null values. ``distance`` is the Kolmogorov-Smirnov distance for ``numeric`` columns and the total
    variation distance for ``categorical`` ones, or null if either side has only nulls. The table is scanned once
    and aggregated to counts per period, column and value.
    """
    null = F.lit(None)
    cells = [
        make_struct(column_name=F.lit(name), number=name, text=null.cast("string"))
        for name in numeric
    ]
    cells += [
        make_struct(
            column_name=F.lit(name), number=null.cast("byte"), text=_as_text(name)
        )
        for name in categorical
    ]
    counts = (
        df.select(period.alias("period"), F.inline(F.array(*cells)))
        .groupBy(*_SERIES_KEYS, "number", "text")
        .count()
    )
    counts = materialize(
        counts.withColumn(
            "earlier", _sum_prior_periods("count", "column_name", "number", "text")
        )
    )
    has_value = all_not_null("number") | all_not_null("text")
    totals = materialize(
        counts.groupBy(*_SERIES_KEYS)
        .agg(
            F.sum("count").alias("rows"),
            zero_if_null(F.sum(F.when(has_value, F.col("count")))).alias("values"),
            F.count_if(has_value & (F.col("earlier") == 0)).alias("new_values"),
        )
        .withColumns(
            {
                f"earlier_{name}": _sum_prior_periods(name, "column_name")
                for name in ("rows", "values")
            }
        )
        .filter(F.col("earlier_rows") > 0)
    )
    distances = _total_variation(counts.filter(all_not_null("text")), totals).union(
        _kolmogorov_smirnov(counts.filter(all_not_null("number")), totals)
    )
    return totals.join(distances, _SERIES_KEYS, "left").select(
        *_SERIES_KEYS,
        safe_divide(F.col("rows") - F.col("values"), "rows").alias("null_share"),
        safe_divide(
            F.col("earlier_rows") - F.col("earlier_values"), "earlier_rows"
        ).alias("baseline_null_share"),
        "new_values",
        "distance",
    )


def _as_text(name: str) -> Column:
    return column(name).cast("string")


def _sum_prior_periods(value_col: str, *partition_by: str) -> Column:
    """Sum ``value_col`` over all prior periods. The window size is bounded by the number of calendar periods."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zero_if_null(F.sum(value_col).over(window))


def _proportion_difference(current_col: str, baseline_col: str) -> Column:
    return F.abs(
        safe_divide(current_col, "values") - safe_divide(baseline_col, "earlier_values")
    )


def _total_variation(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the total variation distance between each period and its baseline.

    Values missing from a period contribute their full baseline share, so only the values present need a row.
    """
    missing_share = safe_divide(
        F.max("earlier_values") - F.sum("earlier"), F.max("earlier_values")
    )
    distance = (F.sum(_proportion_difference("count", "earlier")) + missing_share) / 2
    return (
        lookup_join(counts, totals, _SERIES_KEYS, "inner")
        .groupBy(*_SERIES_KEYS)
        .agg(distance.alias("distance"))
    )


def _kolmogorov_smirnov(counts: DataFrame, totals: DataFrame) -> DataFrame:
    periods = totals.agg(F.collect_set("period")).scalar()
    observed = counts.withColumnRenamed("period", "seen_in").withColumn(
        "periods", periods
    )
    is_current_period = F.col("period") == F.col("seen_in")
    freqs = prepare_for_reuse(
        observed.withColumn("period", F.explode("periods"))
        .filter(F.col("period") >= F.col("seen_in"))
        .groupBy(*_SERIES_KEYS, "number")
        .agg(
            F.sum(F.when(is_current_period, F.col("count")).otherwise(0)).alias("own"),
            F.sum(F.when(is_current_period, 0).otherwise(F.col("count"))).alias(
                "earlier"
            ),
        )
    )
    cumulative = SlicedWindow.fit(freqs, _SERIES_KEYS, ["number"]).scan(
        freqs, own_below=running_sum("own"), earlier_below=running_sum("earlier")
    )
    distance = F.max(_proportion_difference("own_below", "earlier_below"))
    return (
        lookup_join(cumulative, totals, _SERIES_KEYS, "inner", sample_from=freqs)
        .groupBy(*_SERIES_KEYS)
        .agg(distance.alias("distance"))
    )
