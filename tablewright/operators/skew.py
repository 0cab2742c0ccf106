"""Input size estimation and detection of hot keys that are too large for one task.

These estimates only affect how work is distributed, never the results.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import SHUFFLE_PARTITIONS, settings, get_shuffle_partitions
from tablewright.workspace import materialize

_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 20_000
SAMPLES_PER_BUCKET = 64
_STORED_BYTES_PER_TASK = 4 << 20
_FILES_PER_TASK = 32


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` without running a job. Sources of unknown size count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Whether all that ``df`` reads fits within ``spark.sql.autoBroadcastJoinThreshold``.

    That is how much the session is willing to hand to a single task, so skew in it needs no handling.
    """
    return (
        estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def can_broadcast(df: DataFrame, copies: float = 1) -> bool:
    """Return whether ``copies`` times the estimated size of ``df``, after column pruning, fits the broadcast threshold."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        copies * estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def prepare_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless its input is small, so that it is cheap to read several times."""
    return df if is_small(df) else materialize(df)


def limit_task_size(df: DataFrame) -> AbstractContextManager:
    """Return a context manager that scales task count, rather than task size, with the input size of ``df``.

    Use this for plans that hold rows in hash tables or sort buffers, at dozens of times their size on disk. By
    default, Spark uses a fixed number of shuffle partitions, and even coalesces those down to one per core.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    if is_small(df) or input_bytes >= spark._jconf.defaultSizeInBytes():
        return nullcontext()
    overrides = {
        SHUFFLE_PARTITIONS: max(
            get_shuffle_partitions(spark),
            min(input_bytes // _STORED_BYTES_PER_TASK, _MAX_BUCKETS),
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _STORED_BYTES_PER_TASK,
        "spark.sql.files.maxPartitionBytes": min(
            spark._jconf.filesMaxPartitionBytes(),
            max(_STORED_BYTES_PER_TASK, input_bytes // _MAX_BUCKETS),
        ),
        "spark.sql.files.openCostInBytes": _STORED_BYTES_PER_TASK // _FILES_PER_TASK,
    }
    return settings(spark, {name: str(value) for name, value in overrides.items()})


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of equal-sized buckets to split a table into: a few per shuffle task, to balance load."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return min(
        _BUCKETS_PER_TASK * int(initial_partitions or get_shuffle_partitions(spark)),
        _MAX_BUCKETS,
    )


def sample_for_bucketing(df: DataFrame) -> DataFrame:
    """Return a uniform sample of about ``SAMPLES_PER_BUCKET`` rows per bucket, regardless of the size of ``df``."""
    sample_size = SAMPLES_PER_BUCKET * get_bucket_count(df.sparkSession)
    return df.sample(fraction=sample_size / max(df.count(), sample_size), seed=1)


def key_hash(keys: Sequence[str]) -> Column:
    """Hash any number of key columns into a single long. Null keys are supported."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the :func:`key_hash` of each key with more rows than one bucket holds to the number of buckets it needs.

    The number of hot keys is bounded by the bucket count.
    """
    counts = sample_for_bucketing(df.select(*keys)).groupBy(key_hash(keys)).count()
    hot_key_counts = counts.filter(F.col("count") > SAMPLES_PER_BUCKET).collect()
    return {key: -(-count // SAMPLES_PER_BUCKET) for key, count in hot_key_counts}
