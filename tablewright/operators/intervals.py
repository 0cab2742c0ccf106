"""Operators on time periods. Periods are half-open intervals, ``[start, end)``; a null end means open-ended."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import column, make_struct
from tablewright.functions.dates import to_day, start_of_day
from tablewright.operators.ordered import (
    SlicedWindow,
    running_count,
    running_max,
    running_sum,
)


def has_positive_length(start: str, end: str) -> Column:
    """Return whether a period has a start and is either open-ended or ends after that start."""
    return column(start).isNotNull() & (
        column(end).isNull() | (column(end) > column(start))
    )


def explode_boundaries(periods: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each non-empty period into events: ``step`` +1 ``at`` its start, and -1 at its end if it has one."""
    boundaries = F.array(
        make_struct(at=start, step=F.lit(1)), make_struct(at=end, step=F.lit(-1))
    )
    return (
        periods.filter(has_positive_length(start, end))
        .select("*", F.inline(boundaries))
        .filter(F.col("at").isNotNull())
    )


def merge_periods(
    periods: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge each key's overlapping or adjacent periods into ``period_start``, ``period_end``, ``period_count``."""
    # Open-ended periods sort after all bounded ones.
    end_key = make_struct(endless=column(end).isNull(), at=end)
    valid_df = periods.filter(has_positive_length(start, end)).withColumn(
        "_tie", F.xxhash64(*periods.columns)
    )
    window = SlicedWindow.fit(valid_df, by, [start, "_tie"])
    max_end_df = window.scan(
        window.assign(valid_df), _reach=running_max(end_key, include_row=False)
    )
    starts_after_gap = ~F.col("_reach.endless") & (F.col("_reach.at") < column(start))
    return (
        window.scan(max_end_df, _gaps=running_count(starts_after_gap))
        .groupBy(*by, "_gaps")
        .agg(
            F.min(start).alias("period_start"),
            F.when(F.count(end) == F.count("*"), F.max(end)).alias("period_end"),
            F.count("*").alias("period_count"),
        )
        .drop("_gaps")
    )


def daily_peaks(
    periods: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the ``peak`` number of concurrent periods for each key and ``calendar_day`` on which any ``started``.

    ``peak_at`` is the first time the peak was reached that day. Starts and ends are aggregated per timestamp
    before sorting, so simultaneous events take a single row.
    """
    # A peak may carry over from the previous day, so each start also emits a zero-step event at the start of its day.
    events = F.array(
        make_struct(at=start, step=F.lit(1)),
        make_struct(at=end, step=F.lit(-1)),
        make_struct(at=start_of_day(start), step=F.lit(0)),
    )
    events_df = (
        periods.filter(has_positive_length(start, end))
        .select(*by, F.inline(events))
        .filter(F.col("at").isNotNull())
    )
    net_changes_df = events_df.groupBy(*by, "at").agg(
        F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("started")
    )
    concurrency_df = SlicedWindow.fit(events_df, by, ["at"]).scan(
        net_changes_df, level=running_sum("net")
    )
    earliest_peak = F.min(make_struct(below=-F.col("level"), at="at"))
    return (
        concurrency_df.groupBy(*by, to_day("at").alias("calendar_day"))
        .agg(
            F.sum("started").alias("started"),
            F.max("level").alias("peak"),
            earliest_peak["at"].alias("peak_at"),
        )
        .filter(F.col("started") > 0)
    )
