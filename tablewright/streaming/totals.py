"""Streaming aggregations: hourly and daily totals with unbounded lateness, and finalized sliding windows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.columns import ColumnOrName, column, all_not_null
from tablewright.functions.dates import (
    timestamp_ntz_literal,
    to_day,
    interval_literal,
    start_of_month,
)
from tablewright.functions.numbers import exact_sum, zero_if_null
from tablewright.operators.compare import upsert
from tablewright.session import settings
from tablewright.streaming.clock import to_event_time, from_event_time, format_interval
from tablewright.streaming.dedupe import (
    DeduplicatingIngestJob,
    deduplicate_stream,
    deduplicate_locally,
)
from tablewright.streaming.job import (
    STATE_STORE_CONFIG,
    StreamJob,
    batch_commit_metadata,
    for_each_materialized_batch,
    is_batch_committed,
)


@dataclass
class TumblingTotalsJob(StreamJob):
    """Maintains ``entry_count`` and ``total`` per tumbling window and group. Late rows are never dropped.

    The state holds one small row per window and group. Each micro-batch overwrites the affected month partitions.
    """

    time: str
    by: Sequence[str]
    amount: ColumnOrName
    length: timedelta

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        totals = stream.groupBy(
            F.window(self.time, format_interval(self.length)), *self.by
        ).agg(F.count("*").alias("entry_count"), exact_sum(self.amount).alias("total"))
        bounds = [
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
        ]
        updates = totals.select(*bounds, *self.by, "entry_count", "total").withColumn(
            "month", start_of_month("window_start")
        )
        return {
            "totals": for_each_materialized_batch(updates, self._store).outputMode(
                "update"
            )
        }

    def result(self) -> DataFrame:
        return self.table("totals", "month").read().drop("month")

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        table = self.table("totals", "month")
        keys = ["window_start", *self.by]
        # Each update holds the window's full total, so replaying a batch is idempotent.
        if table.exists:
            updates = upsert(table.read(table.partitions_of(updates)), updates, keys)
        table.replace_partitions(updates)


@dataclass
class SlidingTotalsJob(StreamJob):
    """Appends each sliding window's ``entry_count`` and ``total`` to the ``windows`` table once it is finalized.

    The input must be ordered by ``arrival``. A row is on time if it arrived between ``time`` and
    ``time + lateness``, inclusive; all other rows go to the ``set_aside`` table. This check depends only on the
    row itself, so the watermark never drops an on-time row and totals are independent of micro-batch boundaries.
    """

    key: str
    time: str
    arrival: str
    by: Sequence[str]
    amount: str
    length: timedelta
    slide: timedelta
    lateness: timedelta

    closes_windows = ("windows",)

    @property
    def feed_order(self) -> str:
        return self.arrival

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        event_time = column(self.time)
        is_on_time = self._is_timely()
        entries = stream.filter(is_on_time).select(
            self.key, *self.by, self.amount, to_event_time(event_time).alias("_at")
        )
        entries = deduplicate_locally(entries, self.key)
        # Add one second so the watermark keeps rows that are exactly at the lateness limit.
        entries = entries.withWatermark(
            "_at", format_interval(self.lateness + timedelta(seconds=1))
        )
        has_amounts = F.max(column(self.amount).isNotNull())
        # Alias each aggregate to its function name to match the state store schema that still_open reads.
        windows = (
            entries.dropDuplicates([self.key, "_at"])
            .groupBy(
                F.window(
                    "_at", format_interval(self.length), format_interval(self.slide)
                ),
                *self.by,
            )
            .agg(
                F.count("*").alias("count"),
                exact_sum(self.amount).alias("sum"),
                has_amounts.alias("max"),
            )
        )
        return self.appended_to(
            windows=self._report(windows)
        ) | self._side_table().writers(stream.filter(~is_on_time))

    def without_overdue(
        self, delayed_df: DataFrame, previous_df: DataFrame
    ) -> DataFrame:
        """Move a delayed file's on-time rows that the watermark would drop to ``set_aside``, discarding duplicates."""
        event_time = column(self.time)
        is_on_time = self._is_timely()
        (max_event_time,) = (
            previous_df.filter(is_on_time).agg(F.max(event_time).cast("string")).first()
        )
        if max_event_time is None:
            return delayed_df
        is_behind_watermark = is_on_time & (
            event_time
            < timestamp_ntz_literal(max_event_time) - interval_literal(self.lateness)
        )
        min_key, max_key = (
            delayed_df.filter(is_behind_watermark)
            .agg(F.min(self.key), F.max(self.key))
            .first()
        )
        if min_key is not None:
            seen_df = previous_df.filter(column(self.key).between(min_key, max_key))
            self._side_table().add(
                delayed_df.filter(is_behind_watermark)
                .join(seen_df, self.key, "left_anti")
                .select(*delayed_df.columns)
            )
        return delayed_df.filter(~is_behind_watermark)

    def finished(self) -> DataFrame:
        """Return the finalized windows, which on-time rows can no longer change."""
        return self.spark.read.parquet(f"{self.folder}/windows")

    def still_open(self) -> DataFrame:
        """Read the current totals of the open windows from the state store without modifying it."""
        with settings(self.spark, STATE_STORE_CONFIG):
            state = self.spark.read.format("statestore").load(
                self.checkpoint("windows")
            )
        return self._report(state.select("key.*", "value.*"))

    def set_aside(self) -> DataFrame:
        return self._side_table().result()

    def result(self) -> DataFrame:
        """Return both finalized and open windows. Call while the job is stopped so both reflect the same batch."""
        return self.finished().unionByName(self.still_open())

    def _is_timely(self) -> Column:
        event_time = column(self.time)
        return (
            column(self.arrival)
            .between(event_time, event_time + interval_literal(self.lateness))
            .eqNullSafe(True)
        )

    def _side_table(self) -> DeduplicatingIngestJob:
        return DeduplicatingIngestJob(
            self.spark,
            self.folder,
            self.key,
            self.arrival,
            name="set_aside",
            is_sparse=True,
        )

    def _report(self, windows: DataFrame) -> DataFrame:
        return windows.select(
            from_event_time(F.col("window.start")).alias("window_start"),
            from_event_time(F.col("window.end")).alias("window_end"),
            *self.by,
            F.col("count").alias("entry_count"),
            F.when(F.col("max"), F.col("sum")).alias("total"),
        )


@dataclass
class DailyTurnoverJob(StreamJob):
    """Maintains ``entry_count``, ``credits`` and ``debits``, grouped by day and a dimension table's attributes.

    ``attributes`` has one row per join key ``on``; unmatched entries are grouped under null attributes. Rows may
    arrive in any order and are deduplicated by ``key``. Each batch is pre-aggregated by ``on`` before the join
    to avoid skew from hot accounts.
    """

    key: str
    time: str
    amount: str
    on: str
    attributes: DataFrame

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        date_cols = [
            to_day(self.time).alias("day"),
            start_of_month(self.time).alias("month"),
        ]
        entries = stream.filter(all_not_null(self.time)).select(
            self.key, self.on, self.amount, *date_cols
        )
        return {
            "turnover": for_each_materialized_batch(
                deduplicate_stream(entries, self.key), self._add
            )
        }

    def result(self) -> DataFrame:
        return self.table("turnover", "month").read().drop("month")

    def _add(self, entries: DataFrame, batch_id: int) -> None:
        table = self.table("turnover", "month")
        if is_batch_committed(table, batch_id):
            return
        amount = column(self.amount)
        totals_by_key = entries.groupBy(self.on, "month", "day").agg(
            F.count("*").alias("entry_count"),
            exact_sum(F.when(amount > 0, amount)).alias("credits"),
            exact_sum(F.when(amount < 0, -amount)).alias("debits"),
        )
        partial_totals = totals_by_key.join(self.attributes, self.on, "left").drop(
            self.on
        )
        if table.exists:
            partial_totals = partial_totals.unionByName(
                table.read(table.partitions_of(entries))
            )
        group_cols = [name for name in self.attributes.columns if name != self.on]
        sums = [
            zero_if_null(F.sum(name)).alias(name)
            for name in ("entry_count", "credits", "debits")
        ]
        table.replace_partitions(
            partial_totals.groupBy("month", "day", *group_cols).agg(*sums),
            notes=batch_commit_metadata(batch_id),
        )
