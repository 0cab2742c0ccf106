from datetime import datetime
from decimal import Decimal

from tablewright.operators.design import infer_narrowest_types
from tablewright.plans.design import cluster_postings, suggest_column_types
from tests.support import assert_rows_equal, create_df, query_duckdb, collect_tuples


def test_infers_narrowest_type_for_each_column(spark):
    midnight = datetime(2024, 3, 10)
    cases = [
        ("bigint", [-32768, 32767], "SMALLINT"),
        ("bigint", [32768, None], "INTEGER"),
        ("bigint", [0, -(2**31) - 1], "BIGINT"),
        ("decimal(12,2)", [Decimal("-999.90"), Decimal(5)], "DECIMAL(4,1)"),
        ("decimal(12,2)", [Decimal(1000), None], "DECIMAL(4,0)"),
        ("decimal(12,2)", [Decimal("9999999999.99"), None], "DECIMAL(12,2)"),
        ("string", ["EUR", "𠮷𠮷𠮷"], "CHAR(3)"),
        ("string", ["", ""], "VARCHAR(1)"),
        ("string", [None, None], None),
        ("timestamp_ntz", [midnight, datetime.min], "DATE"),
        (
            "timestamp_ntz",
            [midnight, midnight.replace(hour=2, second=59)],
            "TIMESTAMP(0)",
        ),
        (
            "timestamp_ntz",
            [midnight, midnight.replace(microsecond=1000)],
            "TIMESTAMP(3)",
        ),
        ("timestamp_ntz", [midnight, datetime.max], "TIMESTAMP(6)"),
        ("array<int>", [[1], []], None),
    ]
    schema = ", ".join(
        f"`c.{index}` {source_type}" for index, (source_type, _, _) in enumerate(cases)
    )
    result_df = infer_narrowest_types(
        create_df(spark, list(zip(*(values for _, values, _ in cases))), schema)
    )
    assert_rows_equal(
        result_df,
        [
            (f"c.{i}", source_type, expected_type, None in column_values)
            for i, (source_type, column_values, expected_type) in enumerate(cases)
        ],
    )


def test_suggests_no_types_for_empty_table(spark, empty_dir):
    assert {
        row[2:] for row in collect_tuples(suggest_column_types(spark, empty_dir))
    } == {(None, False)}


def test_clustering_preserves_all_rows(spark, any_dir, tmp_path):
    file_stats = collect_tuples(cluster_postings(spark, any_dir, str(tmp_path)))
    postings = query_duckdb(any_dir, "FROM postings")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "postings")), postings)
    assert sum(row[1] for row in file_stats) == len(postings)


def test_lookup_on_either_clustering_column_skips_most_files(spark, sample_dir):
    file_stats = collect_tuples(cluster_postings(spark, sample_dir, min_files=64))
    assert max(row[1] for row in file_stats) < 2 * min(row[1] for row in file_stats)
    for column, min_index in (("account_id", 2), ("posted_at", 4)):
        values = query_duckdb(
            sample_dir, f"SELECT {column} FROM postings WHERE {column} IS NOT NULL"
        )
        assert sum(
            row[min_index] <= value <= row[min_index + 1]
            for (value,) in values
            for row in file_stats
        ) < 0.3 * 64 * len(values)
