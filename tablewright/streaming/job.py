"""Shared streaming job infrastructure: directory layout, state store settings and exactly-once batch handling."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewright.session import SHUFFLE_PARTITIONS, settings, get_shuffle_partitions
from tablewright.sources.storage import Location
from tablewright.sources.tables import StoredTable
from tablewright.workspace import materialize, release

# RocksDB keeps state on executor disks with a changelog in the checkpoint, so heap size doesn't limit it.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_LAST_BATCH_KEY = "last_batch"


@dataclass
class StreamJob(ABC):
    """Base class for jobs that incrementally update the tables in ``folder`` from a stream."""

    spark: SparkSession
    folder: str

    closes_windows: ClassVar[Collection[str]] = ()
    """Names of the queries that emit output when the watermark advances. Only these run no-data micro-batches."""

    @property
    def feed_order(self) -> str | None:
        """The column that the input must be ordered by, if any."""
        return None

    def without_overdue(self, df: DataFrame, previous_df: DataFrame) -> DataFrame:
        """Handle rows too late to follow ``previous_df`` and return the rest. Used when :attr:`feed_order` is set."""
        return df

    @property
    def has_started(self) -> bool:
        return Location(self.spark, self.checkpoint("")).exists()

    @abstractmethod
    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result of all batches processed so far from the job's directory."""

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger: object
    ) -> list[StreamingQuery]:
        """Start or resume the job. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``.

        ``state_partitions`` defaults to the session's shuffle partition count and cannot change after the first run.
        """
        trigger = trigger or {"processingTime": "0 seconds"}
        config = STATE_STORE_CONFIG | {
            SHUFFLE_PARTITIONS: str(
                state_partitions or get_shuffle_partitions(self.spark)
            )
        }
        queries = []
        for name, writer in self.writers(stream).items():
            no_data_config = {
                "spark.sql.streaming.noDataMicroBatches.enabled": str(
                    name in self.closes_windows
                )
            }
            with settings(self.spark, config | no_data_config):
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=self.checkpoint(name)
                    )
                )
        return queries

    def catch_up(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream, state_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def appended_to(self, **tables: DataFrame) -> dict[str, DataStreamWriter]:
        """Return an exactly-once file sink writer for each table, targeting the subdirectory of the same name."""
        return {
            name: df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
            for name, df in tables.items()
        }

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", partition_by)


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Wrap ``foreachBatch`` so that the handler's queries are planned like regular batch queries.

    A streaming query may disable adaptive query execution, and it keeps the shuffle partition count of its first run.
    """
    batch_config = {
        "spark.sql.adaptive.enabled": "true",
        SHUFFLE_PARTITIONS: str(get_shuffle_partitions(stream.sparkSession)),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with settings(batch.sparkSession, batch_config):
            handler(batch, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def for_each_materialized_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Like :func:`for_each_batch`, but materialize each batch first.

    Use this after a stateful operator, which must run once and in full regardless of what the handler reads.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        materialized_batch = materialize(batch)
        try:
            handler(materialized_batch, batch_id)
        finally:
            release(materialized_batch)

    return for_each_batch(stream, process_batch)


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table, as when Spark replays it after a restart."""
    return table.notes.get(_LAST_BATCH_KEY, -1) >= batch_id


def batch_commit_metadata(batch_id: int) -> dict[str, int]:
    """Return the metadata to commit together with a batch's rows."""
    return {_LAST_BATCH_KEY: batch_id}
