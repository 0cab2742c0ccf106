"""SQL jobs: a parameterized query, a script, and queries that call the library's SQL routines."""

from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.numbers import to_decimal
from tablewright.functions.routines import register_routines
from tablewright.scripting.query import register_tables, run_query
from tablewright.scripting.script import ScriptRunner
from tablewright.sources.catalog import load
from tablewright.workspace import new_shared_path

__all__ = [
    "run_bound_query",
    "run_sql_script",
    "sql_scalar_functions",
    "sql_table_function",
]

ORDER_SEARCH_SQL = """
    SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, CAST(o_orderdate AS DATE) AS order_day
    FROM IDENTIFIER(:table)
    WHERE array_contains(:statuses, o_orderstatus)
      AND o_orderdate >= CAST(:first_day AS TIMESTAMP_NTZ)
      AND o_orderdate < CAST(date_add(:last_day, 1) AS TIMESTAMP_NTZ)
      AND endswith(o_orderpriority, :priority_ending)
"""
# The third status demonstrates that bound values are safe from SQL injection.
URGENT_ORDER_PARAMS = {
    "table": "orders",
    "statuses": ["F", "P", "x' OR '1'='1"],
    "first_day": date(1996, 1, 1),
    "last_day": date(1997, 12, 31),
    "priority_ending": "URGENT",
}
NET_PRICES_SQL = """
    SELECT l_returnflag, line_count, net_total, quantity_total,
           safe_ratio(net_total, quantity_total) AS net_per_unit
    FROM (
        SELECT l_returnflag, count(*) AS line_count,
               sum(CAST(net_price(price, discount) AS DECIMAL(28,4))) AS net_total,
               sum(CAST(quantity AS DECIMAL(28,2))) AS quantity_total
        FROM {lines}
        GROUP BY l_returnflag
    )
"""
HOLD_SLICES_SQL = "SELECT hold_id, slice.* FROM {holds}, LATERAL month_slices(starts_at, ends_at) AS slice"


def run_bound_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return urgent orders from 1996 and 1997, using a saved query with a parameterized table and filters."""
    register_tables(spark, data_dir, [URGENT_ORDER_PARAMS["table"]])
    return run_query(spark, ORDER_SEARCH_SQL, URGENT_ORDER_PARAMS)


def run_sql_script(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
    large_amount: int = 10_000,
) -> DataFrame:
    """Run the month-end close script and return its final result table: turnover by branch and month."""
    output = output or new_shared_path(spark, "run_sql_script")
    register_tables(spark, data_dir, ["postings", "accounts", "branches"])
    script = (files(__package__) / "scripts" / "month_end_close.sql").read_text(
        encoding="utf-8"
    )
    runner = ScriptRunner(spark, output)
    runner.run(
        script,
        {
            "first_day": str(first_day),
            "last_day": str(last_day),
            "large_amount": large_amount,
        },
    )
    return runner.table("branch_months").read()


def sql_scalar_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and per-unit net price by return flag, using the SQL functions ``net_price`` and ``safe_ratio``."""
    register_routines(spark, "net_price", "safe_ratio")
    lines = load(spark, data_dir, "lineitem").select(
        "l_returnflag",
        to_decimal("l_extendedprice", 12, 2).alias("price"),
        to_decimal("l_discount", 4, 2).alias("discount"),
        to_decimal("l_quantity", 12, 2).alias("quantity"),
    )
    return spark.sql(NET_PRICES_SQL, lines=lines)


def sql_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ended hold at month boundaries, using the SQL table function ``month_slices``."""
    register_routines(spark, "month_slices")
    return spark.sql(HOLD_SLICES_SQL, holds=load(spark, data_dir, "account_holds"))
