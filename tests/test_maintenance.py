"""Test the output, validation and failure recovery of table maintenance jobs."""

import json
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tablewright.errors import DuplicateKeyError, SchemaError, VerificationError
from tablewright.functions.dates import timestamp_ntz_literal
from tablewright.maintenance.archive import Archiver
from tablewright.maintenance.summary import DailySummary
from tablewright.operators.compare import diff_rows, fingerprint, upsert
from tablewright.operators.constraints import Check, ForeignKey, find_violations
from tablewright.plans import JOBS, get_reference_sql
from tablewright.sources.catalog import load
from tablewright.sources.formats import write_files
from tablewright.sources.tables import StoredTable
from tests.awkward_ledger import write_ledger
from tests.support import (
    Interrupted,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    query_duckdb,
    stopped_at_commit,
    collect_tuples,
)

REFERENCE_SQL = get_reference_sql()


@pytest.mark.parametrize(
    ("name", "commit"),
    [
        ("load_postings_incrementally", 5),
        ("archive_old_postings", 1),
        ("archive_old_postings", 2),
        ("import_csv_files", 2),
        ("monthly_statements", 1),
        ("build_account_history", 1),
        ("merge_account_changes", 1),
        ("file_round_trip", 3),
    ],
)
def test_reruns_after_interruption_are_idempotent(
    spark, tiny_dir, tmp_path, name, commit
):
    with stopped_at_commit(commit):
        JOBS[name](spark, tiny_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            JOBS[name](spark, tiny_dir, str(tmp_path)), tiny_dir, REFERENCE_SQL[name]
        )


@pytest.mark.parametrize(
    ("name", "folder", "file_format"),
    [
        ("file_round_trip", "parquet", "parquet"),
        ("monthly_statements", "statements", "parquet"),
        ("export_nested_json", "documents", "text"),
        ("export_insert_statements", "postings", "text"),
    ],
)
def test_external_readers_see_no_duplicate_output_after_reruns(
    spark, tiny_dir, tmp_path, name, folder, file_format
):
    def run_and_read() -> list[tuple]:
        JOBS[name](spark, tiny_dir, str(tmp_path))
        return collect_tuples(
            spark.read.format(file_format).load(str(tmp_path / folder))
        )

    first_run_rows = run_and_read()
    with stopped_at_commit(1, after=True):
        run_and_read()
    assert_rows_equal(run_and_read(), first_run_rows)


def test_late_posting_at_high_watermark_is_counted_once(spark, tmp_path):
    noon = datetime(2024, 1, 5, 12)
    schema = "id int, at timestamp_ntz, arrived timestamp_ntz, amount decimal(12,2)"
    rows = [
        (1, noon, noon, 1),
        (2, None, noon, 10),
        (3, noon, noon, 100),
        (4, None, noon, 1000),
    ]
    rows.append((5, noon, datetime(2024, 2, 1), 10_000))
    summary = DailySummary(spark, str(tmp_path), "id", "at", "arrived", [], "amount")
    for num_rows in (2, 4, 5):
        summary.catch_up(create_df(spark, rows[:num_rows], schema))
    assert collect_tuples(summary.read().select("entry_count", "total")) == [
        (3, 10_101)
    ]
    assert_rows_equal(summary.quarantined(), [rows[1], rows[3]])


def test_incremental_loads_can_overlap_and_end_mid_month(spark, tiny_dir, tmp_path):
    postings_df = load(spark, tiny_dir, "postings")
    summary = DailySummary(
        spark,
        str(tmp_path),
        "posting_id",
        "posted_at",
        "received_at",
        ["account_id"],
        "amount",
    )
    summary.load(postings_df, datetime(2023, 11, 20), datetime(2024, 1, 5))
    summary.load(postings_df, datetime(2023, 9, 1), datetime(2024, 1, 31))
    assert [start.month for start, _ in summary.loaded_periods()] == [9, 11, 1]
    summary.catch_up(
        postings_df.filter(F.col("received_at") < timestamp_ntz_literal("2024-03-10"))
    )
    summary.catch_up(postings_df)
    assert_rows_equal(
        summary.read(),
        query_duckdb(tiny_dir, REFERENCE_SQL["load_postings_incrementally"]),
    )
    assert_rows_equal(
        summary.quarantined(),
        query_duckdb(
            tiny_dir, "SELECT DISTINCT * FROM postings WHERE posted_at IS NULL"
        ),
    )


@pytest.mark.parametrize("unfinished_step", ["_summarize", "_set_aside"])
def test_partially_committed_load_completes_on_retry(
    spark, tiny_dir, tmp_path, unfinished_step
):
    postings_df = load(spark, tiny_dir, "postings").filter(
        F.col("received_at") >= timestamp_ntz_literal("2024-02-01")
    )
    summary = DailySummary(
        spark,
        str(tmp_path),
        "posting_id",
        "posted_at",
        "received_at",
        ["account_id"],
        "amount",
    )
    postings_df = postings_df.withColumn(
        "posted_at", F.when(F.col("posting_id") % 9 > 0, F.col("posted_at"))
    )
    with patch.object(summary, unfinished_step, side_effect=Interrupted), pytest.raises(
        Interrupted
    ):
        summary.catch_up(postings_df)
    summary.catch_up(postings_df)
    assert_rows_equal(
        summary.quarantined(), postings_df.filter("posted_at IS NULL").distinct()
    )
    assert_rows_equal(
        summary.read().agg(F.sum("entry_count")),
        postings_df.distinct().agg(F.count("posted_at")),
    )


def test_interrupted_archival_completes_before_new_cutoff_is_applied(
    spark, awkward_dir, tmp_path
):
    postings_df = load(spark, awkward_dir, "postings")
    archiver = Archiver(spark, str(tmp_path), postings_df, "posted_at")
    with stopped_at_commit(2):
        archiver.move(date(2024, 1, 1))
    archiver.move(date(2024, 3, 1))
    assert archiver.archive_table().partitions() == {
        "2023-12-01",
        "2024-01-01",
        "2024-02-01",
    }
    assert_rows_equal(
        archiver.live_rows().unionByName(archiver.archived_rows()), postings_df
    )


def test_rows_stay_live_when_archive_verification_fails(spark, tiny_dir, tmp_path):
    def write_corrupted(df, *args):
        write_files(df.withColumn("memo", F.upper("memo")), *args)

    archiver = Archiver(
        spark, str(tmp_path), load(spark, tiny_dir, "postings"), "posted_at"
    )
    with patch(
        "tablewright.sources.tables.write_files", write_corrupted
    ), pytest.raises(VerificationError):
        archiver.move(date(2024, 1, 1))
    assert not archiver.archive_table().exists
    assert not archiver.live_table().exists


def test_fingerprint_reflects_duplicates_and_null_positions_but_not_row_order(spark):
    def compute_checksum(*rows: tuple) -> tuple:
        return collect_tuples(
            fingerprint(create_df(spark, list(rows), "a int, b int"))
        )[0]

    assert (
        compute_checksum((1, None), (2, 2))
        == compute_checksum((2, 2), (1, None))
        != compute_checksum((None, 1), (2, 2))
    )
    assert compute_checksum((1, 1), (1, 1)) != compute_checksum((2, 2), (2, 2))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("merge_account_changes", "accounts"),
        ("sync_replica", "accounts_replica"),
        ("upsert_new_columns", "accounts"),
    ],
)
def test_duplicate_key_is_rejected_before_any_write(spark, tmp_path, name, table):
    data_dir = write_ledger(
        tmp_path / "data",
        {table: [{"account_id": 4}, {"account_id": 4, "tier": "gold"}]},
    )
    with pytest.raises(DuplicateKeyError, match=table):
        JOBS[name](spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_merged_snapshot_preserves_all_columns(spark, tiny_dir, tmp_path):
    JOBS["merge_account_changes"](spark, tiny_dir, str(tmp_path))
    published_df = StoredTable(spark, str(tmp_path / "accounts")).read()
    assert set(load(spark, tiny_dir, "accounts").dtypes) <= set(published_df.dtypes)


def test_synced_replica_matches_master_and_preserves_replica_only_column(
    spark, awkward_dir, tmp_path
):
    JOBS["sync_replica"](spark, awkward_dir, str(tmp_path))
    expected_sql = """
        SELECT account_id, a.status, a.tier, a.holder_name, a.email, a.branch_id, a.credit_limit, copied_at
        FROM accounts a LEFT JOIN accounts_replica USING (account_id)"""
    assert_matches_sql(
        StoredTable(spark, str(tmp_path / "repaired")).read(), awkward_dir, expected_sql
    )
    schema_diff = {
        "only_in_replica": ["copied_at"],
        "only_in_master": ["address", "opened_on", "phone", "products"],
    }
    assert StoredTable(spark, str(tmp_path / "differences")).notes == schema_diff


def test_upsert_is_idempotent_and_rejects_conflicting_types(spark, awkward_dir):
    replica_df, master_df = (
        load(spark, awkward_dir, name) for name in ("accounts_replica", "accounts")
    )
    upserted_df = upsert(replica_df, master_df, ["account_id"])
    assert diff_rows(
        upserted_df, upsert(upserted_df, master_df, ["account_id"]), ["account_id"]
    ).isEmpty()
    with pytest.raises(SchemaError, match="tier"):
        upsert(replica_df, master_df.withColumn("tier", F.lit(1)), ["account_id"])


def test_find_violations_reports_all_missing_and_mistyped_columns(spark):
    constraints = [
        Check("positive", "t", {"id": "string"}, "id > 0"),
        ForeignKey("known", "t", {"id": "bigint"}, "u", ["id"]),
    ]
    with pytest.raises(
        SchemaError,
        match="t.id as string, found bigint.*u.id as bigint, found no such column",
    ):
        find_violations({"t": spark.range(1)}, constraints)
