from datetime import datetime
from itertools import count
from random import Random
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from tablewright.errors import ConfigurationError, SchemaError, TableStateError
from tablewright.sources import tables
from tablewright.sources.formats import FORMATS, read_files, write_files
from tablewright.sources.storage import Location
from tablewright.sources.tables import StoredTable
from tablewright.workspace import materialize, release, get_shared_root
from tests.support import Interrupted, assert_rows_equal, create_df, stopped_at_commit

SCHEMA = "part string, value int"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path / "table"), partition_by="part")
    stored_table.replace(
        create_df(spark, [("a", 1), ("b/c=*", 2), (None, 3)], SCHEMA), {"step": 1}
    )
    return stored_table


def read_raw_parquet(table: StoredTable):
    return table.spark.read.parquet(table.path).select("part", "value")


def test_overwrites_only_specified_and_written_partitions(spark, table, tmp_path):
    table.replace_partitions(
        create_df(spark, [("a", 10), ("d", 40)], SCHEMA), also=[None]
    )
    reopened = StoredTable(spark, table.path)
    assert_rows_equal(reopened.read(), [("a", 10), ("b/c=*", 2), ("d", 40)])
    assert_rows_equal(read_raw_parquet(table), reopened.read())
    assert_rows_equal(reopened.read(["b/c=*"]), [("b/c=*", 2)])
    assert reopened.notes == {"step": 1}
    assert len(list(tmp_path.rglob("part-*"))) == 3


def test_overwrite_archives_rows_from_previous_run(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_MADE_IN_THIS_RUN", set())
    for value in (10, 20):
        StoredTable(spark, table.path).replace(create_df(spark, [("a", value)], SCHEMA))
    assert_rows_equal(read_raw_parquet(table), [("a", 20)])
    (archive_dir,) = tmp_path.glob("_publishing/table/retired/*/table")
    assert_rows_equal(
        spark.read.parquet(str(archive_dir)).select("value"), [(1,), (2,), (3,)]
    )


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            table.read().withColumn("value", F.raise_error("broken row").cast("int"))
        )
    with stopped_at_commit(1):
        table.append(create_df(spark, [("a", 5)], SCHEMA), {"step": 2})
    reopened = StoredTable(spark, table.path)
    assert_rows_equal(read_raw_parquet(reopened), [("a", 1), ("b/c=*", 2), (None, 3)])
    assert reopened.notes == {"step": 1}


@pytest.mark.parametrize("moves", range(1, 7))
def test_commit_interrupted_after_any_move_recovers_idempotently(spark, table, moves):
    original_move = Location.move_to
    move_counter = count(1)

    def move_and_interrupt(source: Location, target: Location) -> None:
        original_move(source, target)
        if next(move_counter) == moves:
            raise Interrupted

    rows = [("a", 10), ("b/c=*", 20), ("d", 40)]
    with patch.object(Location, "move_to", move_and_interrupt), pytest.raises(
        Interrupted
    ):
        table.append(create_df(spark, rows, SCHEMA), instead_of=["a", None])
    for _ in range(2):
        assert_rows_equal(
            read_raw_parquet(StoredTable(spark, table.path)), [("b/c=*", 2), *rows]
        )


def test_append_rejects_schema_mismatch_and_concurrent_writer(spark, table):
    df = create_df(spark, [("a", 5)], SCHEMA)
    with pytest.raises(SchemaError):
        table.append(df.withColumn("value", F.lit("text")))
    StoredTable(spark, table.path).append(df)
    with pytest.raises(TableStateError, match="another writer"):
        table.append(df)


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_special_characters_in_any_column(
    spark, tmp_path, file_format
):
    # Fuzz data: random combinations of characters that are special to CSV or JSON parsers.
    rng, tokens = Random(5), [*"\"\\,\r\n\t\0#' aN", "\r\n", "﻿", " ", "𠮷"]

    def generate_text() -> str | None:
        return (
            None
            if rng.random() < 0.15
            else "".join(rng.choices(tokens, k=rng.randint(0, 4)))
        )

    rows = [(generate_text(), generate_text(), generate_text()) for _ in range(8000)]
    schema = "a string, b string, c string"
    write_files(create_df(spark, rows, schema), str(tmp_path / "out"), file_format)
    assert_rows_equal(
        read_files(spark, [str(tmp_path / "out")], file_format, schema), rows
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_extreme_timestamps_and_large_string(
    spark, tmp_path, file_format
):
    timestamps = [
        datetime.min,
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime.max,
    ]
    rows = [*((ts, None) for ts in timestamps), (None, "x" * 21_000_000)]
    schema = "at timestamp_ntz, text string"
    write_files(create_df(spark, rows, schema), str(tmp_path / "out"), file_format)
    actual_df = read_files(spark, [str(tmp_path / "out")], file_format, schema)
    assert_rows_equal(actual_df, rows)
    assert_rows_equal(actual_df.select("at"), [row[:1] for row in rows])
    assert actual_df.count() == len(rows)


def test_text_formats_require_explicit_schema(spark, tmp_path):
    with pytest.raises(SchemaError):
        read_files(spark, [str(tmp_path)], "csv")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_scratch_tables(spark, table):
    scratch_df = materialize(table.read())
    release(scratch_df, table.read())
    assert not any(Location(spark, path).exists() for path in scratch_df.inputFiles())
    assert table.read().count() == 3


def test_rejects_cluster_without_shared_directory():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError):
        get_shared_root(cluster_session)
