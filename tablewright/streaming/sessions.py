"""Streaming sessionization with unbounded lateness."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.columns import column, all_not_null
from tablewright.functions.dates import to_day, interval_literal
from tablewright.operators.sequences import preaggregate_sessions, merge_sessions
from tablewright.operators.skew import limit_task_size
from tablewright.streaming.dedupe import deduplicate_stream
from tablewright.streaming.job import (
    StreamJob,
    batch_commit_metadata,
    for_each_materialized_batch,
    is_batch_committed,
)

_DAY = timedelta(days=1)


@dataclass
class SessionizationJob(StreamJob):
    """Maintains a table of sessions per group. A session ends after more than ``gap`` of inactivity.

    Spark's ``session_window`` requires a watermark and sorts all of a group's rows in one task. Instead, each batch
    is pre-aggregated into partial sessions and merged with the stored ones, so a late row may extend a session or
    merge two. Sessions are partitioned by end date, with those longer than a day in the null partition. A batch
    rewrites only nearby partitions that contain sessions for its groups. Rows are deduplicated by ``key``.
    """

    key: str
    by: Sequence[str]
    time: str
    amount: str
    gap: timedelta

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events = stream.filter(all_not_null(*self.by, self.time)).select(
            self.key, *self.by, self.time, self.amount
        )
        return {
            "sessions": for_each_materialized_batch(
                deduplicate_stream(events, self.key), self._add
            )
        }

    def result(self) -> DataFrame:
        return self.table("sessions").read().drop("last_day")

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        table = self.table("sessions", "last_day")
        by = list(self.by)
        if is_batch_committed(table, batch_id):
            return
        partial_sessions = preaggregate_sessions(
            batch, by, self.time, self.amount, self.gap
        )
        if not table.exists:
            with limit_task_size(batch):
                table.append(
                    self._filed(merge_sessions(partial_sessions, by, self.gap)),
                    batch_commit_metadata(batch_id),
                )
            return
        group_keys = batch.select(*by).distinct()
        candidate_sessions = table.read(
            table.partitions_of(self._days_in_reach(batch)) | {None}
        )
        # Put the batch on the left so the join runs in the stream's own SparkSession, whose settings are not shared.
        affected_sessions = group_keys.join(candidate_sessions, by)
        with limit_task_size(affected_sessions):
            affected_partitions = table.partitions_of(affected_sessions)
        existing = table.read(affected_partitions).drop("last_day")
        merged = merge_sessions(
            partial_sessions.unionByName(existing.join(group_keys, by, "left_semi")),
            by,
            self.gap,
        )
        sessions = merged.unionByName(existing.join(group_keys, by, "left_anti"))
        with limit_task_size(sessions):
            table.append(
                self._filed(sessions),
                batch_commit_metadata(batch_id),
                instead_of=affected_partitions,
            )

    def _days_in_reach(self, df: DataFrame) -> DataFrame:
        """Return the possible end dates of sessions up to a day long that the events in ``df`` could affect."""
        time = column(self.time)
        bounds = df.select(
            to_day(time - interval_literal(self.gap)),
            to_day(time + interval_literal(self.gap + _DAY)),
        )
        return (
            bounds.toDF("first", "last")
            .distinct()
            .select(F.explode(F.sequence("first", "last")).alias("last_day"))
        )

    def _filed(self, sessions: DataFrame) -> DataFrame:
        is_short = F.col("last_at") <= F.col("first_at") + interval_literal(_DAY)
        return sessions.withColumn(
            "last_day", F.when(is_short, to_day("last_at"))
        ).hint("rebalance", "last_day")
