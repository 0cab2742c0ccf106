"""The input tables: a back-office ledger and a sales star schema, each stored as ``<name>.parquet``."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import run_concurrently

SCHEMAS = {
    "postings": """
        posting_id bigint, account_id bigint, payee_id bigint, center_id bigint, posted_at timestamp_ntz,
        received_at timestamp_ntz, kind string, channel string, currency string, amount decimal(12,2),
        ref_code string, tag_list string, attrs string, memo string, disputed boolean""",
    "accounts": """
        account_id bigint, holder_name string, email string, phone string, branch_id bigint, tier string,
        status string, credit_limit decimal(12,2), opened_on date,
        address struct<street:string,city:string,postcode:string>, products array<string>""",
    "accounts_replica": """
        account_id bigint, status string, tier string, holder_name string, email string, branch_id bigint,
        credit_limit decimal(12,2), copied_at timestamp_ntz""",
    "account_changes": """
        change_id bigint, account_id bigint, op string, changed_at timestamp_ntz, received_at timestamp_ntz,
        holder_name string, branch_id bigint, tier string, status string, credit_limit decimal(12,2)""",
    "account_holds": """
        hold_id bigint, account_id bigint, starts_at timestamp_ntz, ends_at timestamp_ntz,
        amount decimal(12,2), reason string""",
    "ownership_stakes": "owner_id bigint, owned_id bigint, fraction decimal(5,4)",
    "cost_centers": "center_id bigint, parent_id bigint, center_name string",
    "import_lines": "file_id bigint, line_no bigint, file_name string, raw_line string",
    "branches": "branch_id bigint, branch_name string, district string, area string, time_zone string",
    "fx_rates": "quote_id bigint, currency string, quoted_at timestamp_ntz, rate decimal(12,6)",
    "fee_bands": """
        band_id bigint, band_name string, lo decimal(12,2), hi decimal(12,2), fee_rate decimal(5,4)""",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string""",
}
TABLE_SUFFIX = ".parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a catalog table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{data_dir}/{table}{TABLE_SUFFIX}"
    )


def load_as_stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read any table with the schema inferred from its files, for jobs that inspect or pass through all columns."""
    return spark.read.parquet(f"{data_dir}/{table}{TABLE_SUFFIX}")


def load_all_as_stored(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Return DataFrames keyed by table name, inferring their schemas concurrently."""
    table_names = list(dict.fromkeys(tables))
    dfs = run_concurrently(
        spark, *(partial(load_as_stored, spark, data_dir, name) for name in table_names)
    )
    return dict(zip(table_names, dfs))
