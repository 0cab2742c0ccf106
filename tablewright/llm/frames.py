"""Shared Spark helpers for the corpus operators: Arrow UDFs, column naming and materialization settings."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.executors import ship_package
from tablewright.functions.columns import ColumnOrName, column, alias_columns
from tablewright.llm.arrays import Ragged
from tablewright.session import settings

CHUNK_BYTES = 1 << 19
"""Bytes of text a task processes at a time, which keeps its arrays small regardless of Spark's batch size."""


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return F.coalesce(column(text).cast("binary"), F.lit(b""))


def apply_text_udf(
    func: Callable[[Ragged], pa.Array],
    result_type: str,
    text: ColumnOrName,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole texts as an Arrow UDF. Only the text column is serialized to Python."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, Ragged.from_binary(batch).chunks(chunk_bytes))

    ship_package(SparkSession.active())
    return F.arrow_udf(process_batches, result_type)(to_utf8_bytes(text))


def struct_array(**fields: object) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any column with the same name."""
    temp_col = unique_column_name(df, "_record")
    temp_df = df.withColumn(temp_col, struct_col)
    return temp_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in temp_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def unpack_row_struct(df: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Restore the caller's columns, nested in ``row`` to avoid name collisions, and append ``extra_columns``."""
    passthrough_names = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    )
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_names),
        *alias_columns(extra_columns)
    )


def materialization_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark for materialized steps: force skew join optimization and limit memory and disk use."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    return settings(spark, conf)


def count_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions of at most ``partition_size`` needed for ``total_size``, at least one."""
    return max(1, -(-(total_size or 0) // partition_size))
