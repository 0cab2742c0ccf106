"""Streaming deduplication that tolerates out-of-order data and unbounded lateness."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.columns import any_of, column
from tablewright.functions.dates import start_of_month
from tablewright.operators.skew import can_broadcast
from tablewright.session import settings
from tablewright.sources.tables import StoredTable
from tablewright.streaming.job import StreamJob, for_each_batch
from tablewright.workspace import materialize_with_metrics, release


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key. There is no watermark, so the state store retains keys indefinitely."""
    return deduplicate_locally(stream, key).dropDuplicates([key])


def deduplicate_locally(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch, without using any state.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all duplicates of a hot key would go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema)


@dataclass
class DeduplicatingIngestJob(StreamJob):
    """Appends one row per ``key``, with all its columns, to the table ``name``, partitioned by month of ``arrival``.

    Rows with the same key must be identical. Batches are deduplicated against the table itself, so there is no
    streaming state or lateness limit. Each batch is compared only with stored keys in its own months and key ranges.

    Set ``is_sparse`` when the rows are a small filtered subset of a much larger feed. Every action would repeat the
    scan, so the batch is materialized once and a single key range is computed in the same pass.
    """

    key: str
    arrival: str
    name: str = "rows"
    is_sparse: bool = False

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {self.name: for_each_batch(stream, lambda batch, _: self.add(batch))}

    def result(self) -> DataFrame:
        return self.table(self.name).read().drop("arrival_month")

    def add(self, df: DataFrame) -> None:
        """Append one row for each key that is not already in the table."""
        batch = df.withColumn("arrival_month", start_of_month(self.arrival))
        table = self.table(self.name, "arrival_month")
        if not table.exists:
            table.append(batch.dropDuplicates([self.key]))
            return
        with self._measured(batch) as (batch, key_ranges):
            seen_keys = self._stored_keys(table, batch, key_ranges)
            table.append(
                batch.dropDuplicates([self.key])
                .join(seen_keys, self.key, "left_anti")
                .select(*batch.columns)
            )

    @contextmanager
    def _measured(self, batch: DataFrame) -> Iterator[tuple[DataFrame, dict]]:
        """Yield the batch (materialized if sparse) and the lower and upper key bounds for each of its months."""
        month = F.col("arrival_month").cast("string")
        key = column(self.key)
        if not self.is_sparse:
            yield batch, {
                name: bounds
                for name, *bounds in batch.groupBy(month)
                .agg(F.min(key), F.max(key))
                .collect()
            }
            return
        # Wrap the month in a struct because collect_set drops nulls.
        months = F.collect_set(F.struct(month))
        staged, metrics = materialize_with_metrics(
            batch, months=months, low=F.min(key), high=F.max(key)
        )
        try:
            # Preserve parallelism: by default Spark would pack the small files together and sort them in one task.
            with settings(
                staged.sparkSession,
                {"spark.sql.files.minPartitionNum": str(len(staged.inputFiles()) or 1)},
            ):
                yield staged, {
                    name: (metrics["low"], metrics["high"])
                    for (name,) in metrics["months"]
                }
        finally:
            release(staged)

    def _stored_keys(
        self, table: StoredTable, batch: DataFrame, key_ranges: dict
    ) -> DataFrame:
        in_range = any_of(
            column(self.key).between(low, high) for low, high in key_ranges.values()
        )
        seen_keys = table.read(key_ranges).filter(in_range).select(self.key)
        batch_keys = batch.select(self.key)
        if self.is_sparse and can_broadcast(seen_keys):
            return seen_keys
        return (
            seen_keys.join(batch_keys, self.key, "left_semi")
            if can_broadcast(batch_keys)
            else seen_keys
        )
