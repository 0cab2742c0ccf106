"""Directories on shared storage for job output and intermediate results.

All data is stored under ``spark.checkpoint.dir``, so results survive executor loss.
"""

import re
import tempfile
from collections.abc import Sequence
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablewright.errors import ConfigurationError
from tablewright.session import get_shuffle_partitions
from tablewright.sources.storage import Location

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_CATALOG_NAMES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared root directory."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory for intermediate data. It is deleted when the application exits."""
    scratch_dir = Location(spark, new_shared_path(spark, "scratch"))
    scratch_dir.make_folder()
    scratch_dir.file_system.deleteOnExit(scratch_dir.hadoop_path)
    return scratch_dir.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    Like ``checkpoint()``, this truncates the lineage. It also gives the join planner accurate size statistics,
    whereas a checkpoint inherits a size estimate that is squared by every self-join in a loop.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark)
    df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _SCRATCH_TABLES[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_bucketed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize ``df`` bucketed and sorted by ``keys``, so joins on those keys don't shuffle it again.

    Spark stores bucketing metadata in the catalog, so the table is registered under a random name until released.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid4().hex}"
    path = create_scratch_dir(spark)
    num_buckets = get_shuffle_partitions(spark)
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, format="parquet", path=path)
    materialized_df = spark.table(table_name)
    _SCRATCH_TABLES[materialized_df], _CATALOG_NAMES[materialized_df] = path, table_name
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`, which must not be read again. Ignore other DataFrames."""
    for df in dfs:
        if table_name := _CATALOG_NAMES.pop(df, None):
            df.sparkSession.sql(f"DROP TABLE {table_name}")
        if path := _SCRATCH_TABLES.pop(df, None):
            Location(df.sparkSession, path).delete()
