"""Run a streaming job over a table's Parquet files in micro-batches of bounded size."""

import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.operators.skew import estimate_input_bytes
from tablewright.session import get_shuffle_partitions
from tablewright.sources.storage import Location
from tablewright.streaming.job import StreamJob

_BYTES_PER_TASK = 128 << 20
# Each file of a split feed is sorted by one task, and decompressed rows take many times their on-disk size.
_BYTES_PER_FILE = 16 << 20
_MIN_BATCHES = 3


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Stream the Parquet file or directory at ``path``, regardless of file age."""
    parent, sep, name = path.rstrip("/").rpartition("/")
    # Spark only streams a single file if its path is a glob pattern.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **options)
        .parquet(f"{parent}{sep}{{{name}}}")
    )


def run_file_stream(
    job: StreamJob, source_path: str, schema: StructType | str
) -> DataFrame:
    """Run ``job`` over the unprocessed files at ``source_path`` and return its result.

    Files are streamed in place. A batch is capped at 128 MB per shuffle partition and about a third of the table,
    but always includes at least one whole file, so a single-file table is split first. The input is sorted if the
    job requires ordering. A job that started on split files keeps using them on later runs.
    """
    spark = job.spark
    source_df = spark.read.schema(schema).parquet(source_path)
    inbox = Location(spark, f"{job.folder}/inbox")
    if (
        inbox.exists()
        or job.feed_order
        or (not job.has_started and len(source_df.inputFiles()) <= 1)
    ):
        _split_new_files(job, source_path, source_df, inbox)
        source_path = f"{inbox.path}/*"
        source_df = spark.read.schema(schema).parquet(source_path)
    input_bytes = estimate_input_bytes(source_df)
    num_tasks = get_shuffle_partitions(spark)
    batch_bytes = min(_BYTES_PER_TASK * num_tasks, input_bytes // _MIN_BATCHES + 1)
    # Each partition opens and commits a state store, so cap partitions at the core count for small inputs.
    state_partitions = min(
        num_tasks,
        max(input_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism),
    )
    job.catch_up(
        stream_files(spark, source_path, schema, maxBytesPerTrigger=batch_bytes),
        state_partitions,
    )
    return job.result()


def _split_new_files(
    job: StreamJob, source_path: str, df: DataFrame, inbox: Location
) -> None:
    """Split new source rows into files in ``inbox``, with increasing modification times to set the read order."""

    def split_batch(batch: DataFrame, batch_id: int) -> None:
        target_dir = inbox / f"{batch_id:010d}"
        staging_dir = inbox.parent / f"_draft-{uuid4().hex}"
        if target_dir.exists():
            return
        num_files = max(
            min(estimate_input_bytes(batch), estimate_input_bytes(df))
            // _BYTES_PER_FILE,
            _MIN_BATCHES,
        )
        if job.feed_order:
            if inbox.names():
                batch = job.without_overdue(
                    batch,
                    batch.sparkSession.read.schema(df.schema).parquet(
                        f"{inbox.path}/*"
                    ),
                )
            batch.repartitionByRange(num_files, job.feed_order).write.parquet(
                staging_dir.path
            )
        else:
            batch.write.option(
                "maxRecordsPerFile", batch.count() // num_files + 1
            ).parquet(staging_dir.path)
        file_names = sorted(
            staging_dir.names(), key=lambda name: int(name.split("-")[1])
        )
        for mtime_ms, name in enumerate(
            file_names, start=time.time_ns() // 1_000_000 - len(file_names)
        ):
            (staging_dir / name).set_modified(mtime_ms)
        staging_dir.move_to(target_dir)

    inbox.make_folder()
    writer = stream_files(job.spark, source_path, df.schema).writeStream.foreachBatch(
        split_batch
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=job.checkpoint("inbox")
    ).awaitTermination()
    if not inbox.names():
        df.limit(0).write.parquet(f"{inbox.path}/empty")
