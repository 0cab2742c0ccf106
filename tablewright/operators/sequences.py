"""Gaps and islands: daily streaks, missing ranges, sessionization and cohort retention."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import column, all_not_null
from tablewright.functions.dates import (
    to_day,
    interval_literal,
    period_number,
    start_of_week,
)
from tablewright.functions.numbers import (
    exact_sum,
    zero_if_null,
    integer_divide,
    safe_divide,
)
from tablewright.operators.ordered import SlicedWindow, lag_value
from tablewright.operators.skew import prepare_for_reuse


def find_daily_streaks(df: DataFrame, by: Sequence[str], time_col: str) -> DataFrame:
    """Find runs of consecutive days per group: ``first_day``, ``last_day``, ``day_count``, ``idle_days_before``.

    Each group is shuffled as a set of distinct days, so its size is bounded by the date range.
    """
    day_sets = df.groupBy(*by).agg(F.collect_set(to_day(time_col)).alias("days"))
    days = day_sets.select(*by, F.explode("days").alias("day"))
    window = Window.partitionBy(*by).orderBy("day")
    with_run_ids = days.withColumns(
        {
            "run": F.unix_date("day") - F.row_number().over(window),
            "idle": F.nullif(
                F.datediff("day", F.lag("day").over(window)) - 1, F.lit(0)
            ),
        }
    )
    runs = with_run_ids.groupBy(*by, "run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("day_count"),
        F.max("idle").cast("long").alias("idle_days_before"),
    )
    return runs.drop("run")


def find_missing_ranges(df: DataFrame, number_col: str) -> DataFrame:
    """Find the gaps in an integer column, as ``gap_start``, ``gap_end`` and ``missing_count``.

    Numbers are packed into 64-bit bitmaps before the shuffle, which shrinks a dense sequence by a factor of 64.
    """
    numbers = df.filter(all_not_null(number_col)).select(
        column(number_col).cast("long").alias("number")
    )
    numbers = numbers.withColumn("base", F.col("number").bitwiseAND(-64))
    bitmaps = numbers.groupBy("base").agg(
        F.expr("bit_or(shiftleft(1L, CAST(number & 63 AS INT)))").alias("bits"),
        F.max("number").alias("highest"),
    )
    bitmaps = prepare_for_reuse(bitmaps)
    with_previous_max = SlicedWindow.fit(bitmaps, [], ["base"]).scan(
        bitmaps, carried=lag_value("highest")
    )

    def decode_bitmap(bits: str) -> Column:
        return F.expr(
            f"transform(filter(sequence(0, 63), bit -> getbit({bits}, bit) = 1), bit -> base + bit)"
        )

    # Run starts and ends alternate, so a bitmap's nth start is preceded by its (n-1)th end.
    boundaries = with_previous_max.select(
        decode_bitmap("bits & ~shiftleft(bits, 1)").alias("after"),
        F.array_prepend(
            decode_bitmap("bits & ~shiftrightunsigned(bits, 1)"), F.col("carried")
        ).alias("before"),
    )
    previous_end = F.col("before")
    next_start = F.col("after")
    return (
        boundaries.select(F.inline(F.arrays_zip("before", "after")))
        .filter(F.try_add(previous_end, F.lit(1)) < next_start)
        .select(
            (previous_end + 1).alias("gap_start"), (next_start - 1).alias("gap_end")
        )
        .withColumn("missing_count", F.col("gap_end") - F.col("gap_start") + 1)
    )


def preaggregate_sessions(
    df: DataFrame, by: Sequence[str], time_col: str, amount_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate rows per tumbling window of ``gap`` into ``first_at``, ``last_at``, ``entry_count`` and ``total``.

    Rows in the same window always share a session, so this can run before any shuffle. Afterwards, the size of
    each group is bounded by the time range.
    """
    grouped = df.filter(all_not_null(time_col)).groupBy(
        *by, period_number(time_col, gap).alias("stretch")
    )
    return grouped.agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.count("*").alias("entry_count"),
        exact_sum(amount_col).alias("total"),
    ).drop("stretch")


def merge_sessions(
    partial_sessions: DataFrame, by: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge :func:`preaggregate_sessions` results and existing sessions that are at most ``gap`` apart."""
    window = Window.partitionBy(*by).orderBy("first_at")
    expires_at = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval_literal(gap)
    return (
        partial_sessions.withColumn("opens", F.col("first_at") > expires_at)
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy(*by, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("entry_count").alias("entry_count"),
            F.sum("total").alias("total"),
        )
        .drop("session")
    )


def compute_weekly_retention(
    df: DataFrame, member_col: str, time_col: str
) -> DataFrame:
    """Group members into cohorts by first week, and count those ``active`` in each week through the table's last.

    The date range bounds the size of both a member's set of weeks and a cohort's map of weekly counts.
    """
    valid_df = df.filter(all_not_null(member_col, time_col))
    active_counts = (
        valid_df.groupBy(member_col)
        .agg(F.collect_set(start_of_week(time_col)).alias("weeks"))
        .select(F.array_min("weeks").alias("cohort_week"), "weeks")
        .withColumn("week", F.explode("weeks"))
        .groupBy(
            "cohort_week",
            integer_divide(F.datediff("week", "cohort_week"), 7).alias("week_offset"),
        )
        .count()
    )
    last_week = valid_df.agg(start_of_week(F.max(time_col))).scalar()
    cohorts = (
        active_counts.groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week_offset", "count"))).alias(
                "by_offset"
            )
        )
        .withColumn(
            "last_offset", integer_divide(F.datediff(last_week, "cohort_week"), 7)
        )
    )
    return (
        cohorts.withColumn(
            "week_offset", F.explode(F.sequence(F.lit(0), "last_offset"))
        )
        .select(
            "cohort_week",
            "week_offset",
            F.col("by_offset")[0].alias("cohort_size"),
            zero_if_null(F.try_element_at("by_offset", "week_offset")).alias("active"),
        )
        .withColumn("retention", safe_divide("active", "cohort_size"))
    )
