"""Test helpers for building small tables, comparing results and interrupting jobs."""

import json
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import SEEK_END, StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.session import settings
from tablewright.sources.catalog import SCHEMAS
from tablewright.sources.storage import Location


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def create_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table with the given Spark DDL schema. Rows are tuples or dicts; dicts may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema=arrow_schema)


def create_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_tuples(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, using Arrow to avoid time zone conversion."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a 1e-9 relative tolerance; other values must be equal."""
    actual_rows, expected_rows = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    if len(actual_rows) == len(expected_rows) and all(
        map(_rows_equal, actual_rows, expected_rows)
    ):
        return
    actual_counts = Counter(map(_sort_key, actual_rows))
    expected_counts = Counter(map(_sort_key, expected_rows))
    raise AssertionError(
        f"{len(actual_rows)} rows, expected {len(expected_rows)}\n"
        f"unexpected: {[row[:400] for row in actual_counts - expected_counts][:4]}\n"
        f"missing: {[row[:400] for row in expected_counts - actual_counts][:4]}"
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running `sql` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_rows_equal(
        collect_tuples(_cast_timestamps_to_string(actual.toArrow())),
        collect_tuples(_cast_timestamps_to_string(expected)),
    )


class Interrupted(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or after) the nth commit to any stored table, and assert that the block raises."""
    original_publish = Location.publish_text
    commit_counter = count(1)

    def publish_or_interrupt(location: Location, text: str) -> None:
        should_interrupt = next(commit_counter) == number
        if after or not should_interrupt:
            original_publish(location, text)
        if should_interrupt:
            raise Interrupted("Interrupted")

    with patch.object(Location, "publish_text", publish_or_interrupt), pytest.raises(
        Exception, match="Interrupted"
    ):
        yield


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def plans_of_writes(
    spark: SparkSession, with_shuffles: bool = False
) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written in the block, including intermediate results."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write

    def record_and_write(df: DataFrame):
        execution = df._jdf.queryExecution()
        plans.append(
            (
                execution.executedPlan() if with_shuffles else execution.sparkPlan()
            ).toString()
        )
        return original_write.fget(df)

    with patch.object(df_class, "write", property(record_and_write)):
        yield plans


@contextmanager
def finished_tasks(spark: SparkSession) -> Iterator[list[dict]]:
    """Capture event log metrics for each task run in the block. The yielded list is populated on exit."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    task_metrics = []
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(0, SEEK_END)
        yield task_metrics
        listener_bus.waitUntilEmpty()
        task_end_events = [
            line
            for line in log_file
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
            and line.endswith(b"\n")
        ]
    task_metrics.extend(
        filter(None, (json.loads(line).get("Task Metrics") for line in task_end_events))
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = Counter(
            row[-1]
            for row in collect_tuples(df.withColumn("task", F.spark_partition_id()))
        )
    return max(partition_counts.values()) / partition_counts.total()


def _cast_timestamps_to_string(table: pa.Table) -> pa.Table:
    """Cast timestamps to strings, since a window around the minimum timestamp starts in year 0, which datetime can't represent."""
    columns = [
        column.cast("string") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value + 0:.6g}" if isinstance(value, float) else value for value in row]
    )


def _rows_equal(found: tuple, wanted: tuple) -> bool:
    return found == wanted or all(
        _values_equal(*pair) for pair in zip(found, wanted, strict=True)
    )


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
