"""Test that jobs expressible in plain SQL match their reference queries and use scalable physical plans."""

import pytest

from tablewright.plans import JOBS, get_reference_sql
from tests.support import assert_matches_sql, physical_plan

REFERENCE_SQL = get_reference_sql()
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize(
    "name",
    ["asof_join_rates", "asof_join_account_state", "band_join_fees", "fifo_allocation"],
)
def test_small_table_fast_paths_handle_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize(
    ("name", "fragment"),
    [
        ("matched_accounts", "EqualTo(disputed,true)"),
        ("matched_accounts", "ReadSchema: struct<account_id:bigint,disputed:boolean>"),
        ("month_over_month", "LessThan(amount,0.00)"),
        ("run_bound_query", "StringEndsWith(o_orderpriority,URGENT)"),
        ("top_n_per_group", "Partial"),
        ("page_by_offset", "TakeOrderedAndProject"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(
    spark, tiny_dir, name, fragment
):
    assert fragment in physical_plan(JOBS[name](spark, tiny_dir))


@pytest.mark.parametrize(
    "name", ["sql_table_function", "unpivot_measures", "clean_contacts"]
)
def test_row_level_jobs_do_not_shuffle(spark, tiny_dir, name):
    assert "Exchange" not in physical_plan(JOBS[name](spark, tiny_dir))
