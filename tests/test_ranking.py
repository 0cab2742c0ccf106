from pyspark.sql import functions as F

from tablewright.operators.ranking import get_page_after_cursor, top_n
from tablewright.plans.reports import (
    page_after_bookmark,
    page_bookmarks,
    top_n_per_group,
)
from tablewright.plans.sales import page_by_offset
from tests.support import assert_rows_equal, physical_plan, query_duckdb, collect_tuples


def test_top_n_above_window_group_limit_threshold(spark):
    df = spark.range(5000).withColumn("grp", F.col("id") % 2)
    expected = [
        (row_id, row_id % 2, (4999 - row_id) // 2 + 1) for row_id in range(2600, 5000)
    ]
    assert_rows_equal(top_n(df, ["grp"], [F.desc("id")], 1200), expected)


def test_offset_pagination_returns_each_row_exactly_once(spark, awkward_dir):
    rows = [
        row
        for offset in (0, 150, 300, 450)
        for row in collect_tuples(page_by_offset(spark, awkward_dir, offset, 150))
    ]
    assert sorted(row[0] for row in rows) == list(range(1, 401))
    assert_rows_equal(
        [(row[1],) for row in rows],
        query_duckdb(awkward_dir, "SELECT o_orderkey FROM orders"),
    )


def test_cursor_pagination_returns_next_page(spark, awkward_dir):
    page_size = 30
    sorted_rows = query_duckdb(
        awkward_dir,
        "SELECT DISTINCT posting_id, posted_at FROM postings ORDER BY 2 NULLS LAST, 1",
    )
    cursors = sorted(collect_tuples(page_bookmarks(spark, awkward_dir, page_size)))
    assert cursors[-2][4] is None
    for page_no, *_, last_time, last_id in [cursors[0], cursors[17], *cursors[-4:]]:
        page_df = page_after_bookmark(
            spark, awkward_dir, last_time and str(last_time), last_id, page_size
        )
        assert (
            collect_tuples(page_df.select("posting_id", "posted_at"))
            == sorted_rows[page_no * page_size : (page_no + 1) * page_size]
        )


def test_top_n_applies_window_group_limit_before_single_shuffle(spark, tiny_dir):
    plan = physical_plan(top_n_per_group(spark, tiny_dir)).partition("\n\n")[0]
    assert (
        plan.count("Exchange") == 1
        and "WindowGroupLimit" in plan.partition("Exchange")[2]
    )


def test_top_n_deduplicates_heavily_duplicated_rows_before_shuffle(spark, as_if_large):
    def get_top_n_and_plan(value_col):
        df = spark.range(9000).select(
            (value_col % 2).alias("grp"), value_col.alias("value")
        )
        top_df = top_n(df, ["grp"], [F.desc("value")], 2, ties_are_copies=True)
        return top_df, physical_plan(top_df).partition("\n\n")[0]

    top_df, plan = get_top_n_and_plan(F.least("id", F.lit(6000)))
    assert "HashAggregate" in plan.rpartition("Exchange")[2]
    assert_rows_equal(top_df, [(0, 6000, 1), (0, 5998, 2), (1, 5999, 1), (1, 5997, 2)])
    assert get_top_n_and_plan(F.col("id"))[1].count("Exchange") == 1


def test_cursor_pagination_fills_page_despite_duplicates_and_avoids_sort(spark):
    page_df = get_page_after_cursor(
        spark.range(5000).select((F.col("id") % 10).alias("key")), {"key": F.lit(2)}, 4
    )
    assert collect_tuples(page_df) == [(3,), (4,), (5,), (6,)]
    assert "Sort" not in physical_plan(page_df)
