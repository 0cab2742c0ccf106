"""Test the output and invariants of the star schema, cascading delete, consolidation and masking jobs."""

from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewright.functions.masking import mask_id
from tablewright.operators.cascade import DeletePlan, OnDelete, Reference
from tablewright.plans.restructuring import (
    consolidate_accounts,
    delete_with_cascade,
    load_star_schema,
    mask_linked_tables,
)
from tests.awkward_ledger import write_ledger
from tests.support import (
    assert_rows_equal,
    create_df,
    query_duckdb,
    stopped_at_commit,
    collect_tuples,
)

STAR_ROWS_SQL = """
    SELECT DISTINCT posting_id, p.account_id, a.account_id IS NULL, holder_name, kind, channel, currency, amount
    FROM postings p LEFT JOIN accounts a ON a.account_id = p.account_id"""


def build_ledger_from_output(output_dir: Path, source_dir: str) -> str:
    """Build a ledger directory of symlinks to the tables in ``output_dir``, falling back to ``source_dir``."""
    ledger_dir = output_dir / "ledger"
    ledger_dir.mkdir()
    for table in Path(source_dir).iterdir():
        (ledger_dir / table.name).symlink_to(
            output_dir / table.stem if (output_dir / table.stem).exists() else table
        )
    return str(ledger_dir)


def test_star_schema_reproduces_postings_with_contiguous_surrogate_keys(
    spark, any_dir, tmp_path
):
    star_df = load_star_schema(spark, any_dir, str(tmp_path))
    assert_rows_equal(
        star_df.drop("account_key", "type_key"), query_duckdb(any_dir, STAR_ROWS_SQL)
    )
    for table, num_key_cols in (("accounts", 1), ("types", 3)):
        dim_rows = collect_tuples(spark.read.parquet(str(tmp_path / table)))
        assert sorted(row[0] for row in dim_rows) == list(
            range(1, len({row[1 : 1 + num_key_cols] for row in dim_rows}) + 1)
        )


@pytest.mark.parametrize("commit", [2, 4])
def test_surrogate_keys_are_stable_after_interruption_and_late_arriving_rows(
    spark, tmp_path, commit
):
    postings = [
        {
            "posting_id": index,
            "account_id": 9 - index,
            "kind": f"kind {9 - index}",
            "received_at": received_at,
        }
        for index, received_at in enumerate(
            [datetime(2024, 1, 5)] * 3 + [datetime(2024, 2, 1)]
        )
    ]
    initial_dir = write_ledger(tmp_path / "early", {"postings": postings[:2]})
    updated_dir = write_ledger(tmp_path / "late", {"postings": postings * 2})
    output_dir = str(tmp_path / "out")
    before = collect_tuples(load_star_schema(spark, initial_dir, output_dir))
    with stopped_at_commit(commit, after=True):
        load_star_schema(spark, updated_dir, output_dir)
    after = sorted(collect_tuples(load_star_schema(spark, updated_dir, output_dir)))
    assert after[:2] == sorted(before) and [row[:3] for row in after[2:]] == [
        (2, 3, 3),
        (3, 4, 4),
    ]


def test_cascade_delete_rerun_reports_only_restricted_rows(spark, tiny_dir, tmp_path):
    report = collect_tuples(delete_with_cascade(spark, tiny_dir, str(tmp_path)))
    remaining_dir = build_ledger_from_output(tmp_path, tiny_dir)
    assert_rows_equal(
        delete_with_cascade(spark, remaining_dir),
        [row for row in report if row[2] == "refused"],
    )
    for table in {row[0] for row in report}:
        deleted_ids = {
            row[1] for row in report if row[0] == table and row[2] == "deleted"
        }
        unchanged_cols_sql = f"SELECT COLUMNS(lambda name: name NOT IN ('payee_id', 'center_id') OR '{table}' <> 'postings')"
        before, after = (
            query_duckdb(data_dir, f"{unchanged_cols_sql} FROM {table}")
            for data_dir in (tiny_dir, remaining_dir)
        )
        assert_rows_equal(after, [row for row in before if row[0] not in deleted_ids])


def test_cascade_delete_propagates_across_tables_and_terminates_on_cycle(spark):
    folders = [
        (1, 2),
        (2, 1),
        (3, None),
        *((folder_id, folder_id - 1) for folder_id in range(11, 300)),
        (10, 2),
    ]
    tables = {
        "folders": create_df(spark, folders, "id int, parent int"),
        "files": create_df(spark, [(1, 299), (2, 3), (3, 999)], "id int, folder int"),
        "notes": create_df(spark, [(1, 1), (2, 2)], "id int, file int"),
    }
    foreign_keys = [
        Reference("folders", "parent", "folders", OnDelete.CASCADE),
        Reference("files", "folder", "folders", OnDelete.CASCADE),
        Reference("notes", "file", "files", OnDelete.SET_NULL),
    ]
    delete_plan = DeletePlan(tables, foreign_keys, {"folders": F.col("id") == 1})
    assert_rows_equal(delete_plan.remaining("folders"), [(3, None)])
    assert_rows_equal(delete_plan.remaining("files"), [(2, 3), (3, 999)])
    assert_rows_equal(delete_plan.remaining("notes"), [(1, None), (2, 2)])


def test_account_consolidation_is_idempotent(spark, awkward_dir, tmp_path):
    consolidated_df = consolidate_accounts(spark, awkward_dir, str(tmp_path))
    consolidated_dir = build_ledger_from_output(tmp_path, awkward_dir)
    assert_rows_equal(
        consolidate_accounts(spark, consolidated_dir),
        consolidated_df.withColumn("member_count", F.lit(1)),
    )
    unchanged_cols_sql = "SELECT * EXCLUDE (account_id, payee_id) FROM postings"
    assert_rows_equal(
        query_duckdb(consolidated_dir, unchanged_cols_sql),
        query_duckdb(awkward_dir, unchanged_cols_sql),
    )


def test_masking_preserves_joins_and_removes_pii(spark, any_dir, tmp_path):
    source_sql = """
        SELECT DISTINCT posting_id, account_id, payee_id, amount, holder_name, email, phone, tier,
               (SELECT count(*) FROM account_holds h WHERE h.account_id = p.account_id)
        FROM postings p LEFT JOIN accounts USING (account_id) ORDER BY posting_id"""
    # Dummy secret for testing only.
    masked_rows = sorted(
        collect_tuples(
            mask_linked_tables(spark, any_dir, str(tmp_path), secret="test secret")
        )
    )
    row_pairs = list(zip(query_duckdb(any_dir, source_sql), masked_rows, strict=True))
    assert all(
        before[index] == after[index]
        for before, after in row_pairs
        for index in (0, 3, 7, 8)
    )
    for col_indices in ((1, 2), (4,), (5,), (6,)):
        value_pairs = {
            (before[index], after[index])
            for before, after in row_pairs
            for index in col_indices
        }
        assert (
            len(value_pairs)
            == len({old for old, _ in value_pairs})
            == len({new for _, new in value_pairs})
        )
        assert all(
            (old is None) == (new is None) == (old == new) for old, new in value_pairs
        )
    masked_dir = build_ledger_from_output(tmp_path, any_dir)
    redacted_cols_sql = "SELECT count(memo), count(attrs), (SELECT count(address) FROM accounts) FROM postings"
    assert query_duckdb(masked_dir, redacted_cols_sql) == [(0, 0, 0)]
    unchanged_cols_sql = (
        "SELECT * EXCLUDE (account_id, payee_id, memo, attrs) FROM postings"
    )
    assert_rows_equal(
        query_duckdb(masked_dir, unchanged_cols_sql),
        query_duckdb(any_dir, unchanged_cols_sql),
    )


def test_masked_ids_do_not_preserve_order_and_depend_on_secret(spark):
    ids = [-(2**63), *range(-1000, 1000), 2**32, 2**63 - 1]
    masked_cols = (
        mask_id("id", secret, "account").alias(secret) for secret in ("one", "other")
    )
    masked_ids_a, masked_ids_b = zip(
        *collect_tuples(
            create_df(spark, [(raw_id,) for raw_id in ids], "id bigint").select(
                *masked_cols
            )
        )
    )
    assert len({*ids, *masked_ids_a, *masked_ids_b}) == 3 * len(ids)
    assert 0.45 < sum(a < b for a, b in pairwise(masked_ids_a)) / len(ids) < 0.55
