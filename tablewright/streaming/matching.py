"""Stream-stream interval join in which either side may arrive first, with unbounded lateness."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.dates import interval_literal, period_number
from tablewright.operators.joins import join_many_to_many
from tablewright.streaming.dedupe import deduplicate_stream
from tablewright.streaming.job import (
    StreamJob,
    batch_commit_metadata,
    for_each_materialized_batch,
    is_batch_committed,
)


@dataclass
class IntervalJoinJob(StreamJob):
    """Joins each follow-up to every original that has the same ``on`` join keys and is at most ``limit`` older.

    The predicates ``is_original`` and ``is_follow_up`` split the stream into the two join sides, and rows are
    deduplicated by ``key``. Without a watermark, Spark's stream-stream join would keep both sides in state
    indefinitely. Instead, rows are stored in a table partitioned into periods of length ``limit``, and a batch reads
    only its own and adjacent periods. Pairs are appended to the ``matches`` table once both rows have arrived.
    """

    key: str
    on: Sequence[str]
    time: str
    limit: timedelta
    is_original: Column
    is_follow_up: Column
    values: Sequence[str] = ()
    """Additional columns to keep. Must include those referenced by the predicates."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events = stream.filter(self.is_original | self.is_follow_up).select(
            self.key, *self.on, self.time, *self.values
        )
        deduplicated = deduplicate_stream(events, self.key).withColumn(
            "period", period_number(self.time, self.limit)
        )
        return {"matches": for_each_materialized_batch(deduplicated, self._add)}

    def matches(self) -> DataFrame:
        """Return the pairs matched so far, as the struct columns ``follow_up`` and ``original``."""
        return self.table("matches").read()

    def result(self) -> DataFrame:
        """Return all matched pairs, plus unmatched follow-ups with a null ``original``."""
        follow_ups = (
            self.table("entries", "period")
            .read()
            .drop("period")
            .filter(self.is_follow_up)
        )
        matches = self.matches()
        matched_keys = matches.select(
            F.col("follow_up")[self.key].alias(self.key)
        ).distinct()
        unmatched = follow_ups.join(matched_keys, self.key, "left_anti").select(
            F.struct("*").alias("follow_up")
        )
        return matches.unionByName(unmatched, allowMissingColumns=True)

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        entries_table = self.table("entries", "period")
        matches_table = self.table("matches")
        # Commit the matches first, so a replayed batch never finds its own rows among the stored entries.
        if not is_batch_committed(matches_table, batch_id):
            if entries_table.exists:
                periods = entries_table.partitions_of(batch) - {None}
                existing = entries_table.read(
                    {
                        str(int(period) + step)
                        for period in periods
                        for step in (-1, 0, 1)
                    }
                )
                pairs = self._pairs(existing.unionByName(batch), batch).unionByName(
                    self._pairs(batch, existing)
                )
            else:
                pairs = self._pairs(batch, batch)
            matches_table.append(pairs, batch_commit_metadata(batch_id))
        if not is_batch_committed(entries_table, batch_id):
            entries_table.append(
                batch.hint("rebalance", "period"), batch_commit_metadata(batch_id)
            )

    def _pairs(self, originals: DataFrame, follow_ups: DataFrame) -> DataFrame:
        row = F.struct(*originals.drop("period").columns)
        period = F.col("period")
        left = originals.filter(self.is_original).select(
            self.key, *self.on, period, row.alias("original")
        )
        join_period = F.explode(F.array(period - 1, period)).alias("period")
        follow_up_key = F.col(self.key).alias("follow_up_key")
        right = follow_ups.filter(self.is_follow_up).select(
            follow_up_key, *self.on, join_period, row.alias("follow_up")
        )
        follow_up_time = F.col("follow_up")[self.time]
        original_time = F.col("original")[self.time]
        in_interval = follow_up_time.between(
            original_time, original_time + interval_literal(self.limit)
        )
        return join_many_to_many(left, right, [*self.on, "period"], in_interval).select(
            "follow_up", "original"
        )
