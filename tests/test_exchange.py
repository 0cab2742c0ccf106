import gzip
from math import sqrt

import pytest
from pyspark.sql import functions as F

from tablewright.errors import SchemaError
from tablewright.operators.sampling import is_sampled
from tablewright.plans.exchange import (
    ACCOUNT_CHILD_TABLES,
    export_insert_statements,
    file_round_trip,
    import_csv_files,
    reconcile_settlement_files,
    sample_linked_tables,
)
from tablewright.sources.tables import StoredTable
from tests.awkward_ledger import write_ledger
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    query_duckdb,
    collect_tuples,
)


def test_rejected_lines_are_quarantined_with_raw_text(spark, awkward_dir, tmp_path):
    rejected_df = import_csv_files(spark, awkward_dir, str(tmp_path)).filter(
        "NOT accepted"
    )
    lines_by_key = {
        row[:2]: row for row in query_duckdb(awkward_dir, "SELECT * FROM import_lines")
    }
    expected = [
        (*lines_by_key[row[:2]], row[-1]) for row in collect_tuples(rejected_df)
    ]
    assert_rows_equal(StoredTable(spark, str(tmp_path / "quarantine")).read(), expected)


def test_unmatched_references_are_written_as_exceptions(spark, tiny_dir, tmp_path):
    outcomes_df = reconcile_settlement_files(spark, tiny_dir, str(tmp_path))
    assert_rows_equal(
        StoredTable(spark, str(tmp_path / "exceptions")).read(),
        outcomes_df.filter("outcome <> 'matched'"),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("table", ["postings", "events"])
def test_insert_statements_recreate_the_table_in_another_database(
    spark, awkward_dir, table
):
    statements = [
        statement
        for (statement,) in collect_tuples(
            export_insert_statements(spark, awkward_dir, table=table)
        )
    ]
    connection = connect_duckdb(awkward_dir)
    connection.execute(
        f"CREATE SCHEMA copied; CREATE TABLE copied.{table} AS FROM {table} LIMIT 0; USE copied"
    )
    connection.execute("\n".join(statements))
    assert_rows_equal(
        *(
            connection.sql(f"FROM {schema}.{table}").fetchall()
            for schema in ("copied", "main")
        )
    )


def test_insert_export_rejects_nested_columns(spark, tiny_dir):
    with pytest.raises(SchemaError, match="address"):
        export_insert_statements(spark, tiny_dir, table="accounts")


def test_linked_sample_contains_exactly_the_rows_of_sampled_accounts(
    spark, any_dir, tmp_path
):
    counts = collect_tuples(sample_linked_tables(spark, any_dir, str(tmp_path)))
    sampled_ids = [row[0] for row in counts]
    [(account_count,)] = query_duckdb(any_dir, "SELECT count(*) FROM accounts")
    assert abs(len(sampled_ids) - 0.1 * account_count) <= 1.5 * sqrt(account_count) + 1
    sample_filter = f"list_contains({sampled_ids}, account_id)"
    for table in ("accounts", *ACCOUNT_CHILD_TABLES):
        assert_rows_equal(
            StoredTable(spark, str(tmp_path / table)).read(),
            query_duckdb(any_dir, f"FROM {table} WHERE {sample_filter}"),
        )
    child_counts_sql = ", ".join(
        f"(SELECT count(*) FROM {name} WHERE account_id = a.account_id)"
        for name in ACCOUNT_CHILD_TABLES
    )
    assert_rows_equal(
        counts,
        query_duckdb(
            any_dir,
            f"SELECT account_id, {child_counts_sql} FROM accounts a WHERE {sample_filter}",
        ),
    )


def test_sampling_is_uniform_across_key_ranges_and_patterns(spark):
    sampled_df = spark.range(200_000).filter(is_sampled("id", 0.1, seed=1))
    for bucket in (F.col("id") % 10, F.floor(F.col("id") / 20_000)):
        assert [
            abs(count - 2000) < 200
            for _, count in collect_tuples(sampled_df.groupBy(bucket).count())
        ] == [True] * 10


def test_text_exports_are_gzip_compressed(spark, tmp_path_factory, tmp_path):
    postings = [
        {"posting_id": posting_id, "kind": "payment", "channel": "branch"}
        for posting_id in range(2000)
    ]
    data_dir = write_ledger(tmp_path_factory.mktemp("ledger"), {"postings": postings})
    assert file_round_trip(spark, data_dir, str(tmp_path)).count() == 4 * len(postings)
    for file_format in ("csv", "json"):
        compressed = b"".join(
            path.read_bytes() for path in tmp_path.glob(f"{file_format}/part-*")
        )
        decompressed = gzip.decompress(compressed)
        assert (
            decompressed.count(b"payment") == len(postings)
            and len(compressed) < len(decompressed) / 3
        )
