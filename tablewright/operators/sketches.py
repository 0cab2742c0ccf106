"""Approximate aggregations using mergeable sketches, which need one pass and shuffle a few kilobytes per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnOrName,
    column,
    all_not_null,
    alias_columns,
    make_struct,
)
from tablewright.functions.dates import to_day
from tablewright.functions.numbers import zero_if_null

# 2^14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
_HLL_PRECISION = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed to support any type and empty strings."""
    return F.hll_sketch_agg(
        F.when(all_not_null(value), F.xxhash64(column(value))), _HLL_PRECISION
    )


def approx_profile(df: DataFrame, by: Mapping[str, ColumnOrName]) -> DataFrame:
    """Compute exact ``row_count`` and ``null_count``, and a ``distinct_estimate``, per group and ``column_name``."""
    stats = [
        make_struct(
            column_name=F.lit(name),
            row_count=F.count("*"),
            null_count=F.count("*") - F.count(column(name)),
            distinct_estimate=F.hll_sketch_estimate(distinct_sketch(name)),
        )
        for name in df.columns
    ]
    return (
        df.groupBy(*alias_columns(by))
        .agg(F.array(*stats).alias("_columns"))
        .select(*by, F.inline("_columns"))
    )


def approx_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return ``value_count`` and a percentile ``estimate`` per group and ``pct``, accurate to ``rank_error`` in rank."""
    estimates = F.percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], int(1 / rank_error)
    )
    groups = (
        df.filter(all_not_null(value_col))
        .groupBy(*by)
        .agg(F.count("*").alias("value_count"), estimates.alias("estimate"))
    )
    pairs = F.inline(
        F.arrays_zip(
            F.lit(list(percentiles)).cast("array<long>").alias("pct"), "estimate"
        )
    )
    return groups.select(*by, "value_count", pairs).select(
        *by, "pct", "value_count", "estimate"
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Find values that make up at least ``share`` of a column's non-null values. All columns must have the same type.

    Returns ``column_name``, ``key_value``, ``value_count`` and ``count_estimate``. There are no false negatives, no
    value below ``share - error`` is reported, and each estimate is off by less than ``error * value_count``.
    """
    # The sketch's error is below 4 / max_items_tracked of the count; this keeps it below a quarter of the allowed error.
    max_items_tracked = int(16 / error)
    threshold = share - error / 2
    stats = [
        make_struct(
            column_name=F.lit(name),
            value_count=F.count(column(name)),
            top=F.call_function(
                "approx_top_k",
                column(name),
                F.lit(int(2 / threshold)),
                F.lit(max_items_tracked),
            ),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(*stats).alias("columns"))
        .select(F.inline("columns"))
        .select("column_name", "value_count", F.inline("top"))
        .filter(
            all_not_null("item") & (F.col("count") >= threshold * F.col("value_count"))
        )
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            "value_count",
            F.col("count").alias("count_estimate"),
        )
    )


def approx_rolling_distinct(
    df: DataFrame, value_col: str, time_col: str, windows: Mapping[str, int]
) -> DataFrame:
    """Estimate distinct counts over trailing windows for every ``calendar_day`` in the data's date range.

    ``windows`` maps output column names to window lengths in days. Rows are aggregated into one sketch per day, and
    only those sketches are replicated to the later days whose windows include them.
    """
    valid_df = df.filter(all_not_null(value_col, time_col))
    daily = valid_df.groupBy(to_day(time_col).alias("day")).agg(
        distinct_sketch(value_col).alias("sketch")
    )
    replicated = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(windows.values()) - 1)))
    )
    window_sketches = replicated.select(
        F.date_add("day", F.col("age")).alias("calendar_day"), "age", "sketch"
    )
    days = F.sequence(to_day(F.min(time_col)), to_day(F.max(time_col)))
    calendar = valid_df.agg(days.alias("days")).select(
        F.explode("days").alias("calendar_day")
    )

    def estimate(length: int) -> Column:
        return zero_if_null(
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(F.col("age") < length, F.col("sketch")), True)
            )
        )

    return (
        window_sketches.unionByName(
            calendar.withColumn("listed", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("calendar_day")
        .agg(
            F.max("listed").alias("listed"),
            *alias_columns({name: estimate(length) for name, length in windows.items()})
        )
        .filter("listed")
        .drop("listed")
    )
