"""Table design jobs for the ledger: join cardinality, column types, re-identification risk and file layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.design import (
    measure_k_anonymity,
    compute_join_sizes,
    infer_narrowest_types,
)
from tablewright.operators.layout import repartition_by_z_order
from tablewright.operators.skew import estimate_input_bytes
from tablewright.sources.catalog import load, load_as_stored
from tablewright.sources.tables import StoredTable
from tablewright.workspace import new_shared_path

__all__ = [
    "measure_join_sizes",
    "suggest_column_types",
    "reidentification_risk",
    "cluster_postings",
]

LEDGER_JOINS = (
    ("postings.account_id", "accounts.account_id"),
    ("postings.account_id", "account_holds.account_id"),
    ("postings.account_id", "account_changes.account_id"),
    ("postings.payee_id", "postings.account_id"),
    ("postings.center_id", "cost_centers.center_id"),
)
CLUSTERING_COLUMNS = ("account_id", "posted_at")


def measure_join_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each common join's output size, unmatched row counts and hottest key without running the join."""
    table_names = {
        join_key.partition(".")[0] for join in LEDGER_JOINS for join_key in join
    }
    return compute_join_sizes(
        {name: load(spark, data_dir, name) for name in table_names}, LEDGER_JOINS
    )


def suggest_column_types(
    spark: SparkSession, data_dir: str, table: str = "postings"
) -> DataFrame:
    """Infer the narrowest standard SQL type for each column of a table, for migrating it to another database."""
    return infer_narrowest_types(load_as_stored(spark, data_dir, table))


def reidentification_risk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Count the accounts in a masked copy that could be re-identified from quasi-identifiers (k-anonymity)."""
    quasi_identifiers = {
        name: F.col(name) for name in ("branch_id", "tier", "credit_limit", "opened_on")
    }
    return measure_k_anonymity(load(spark, data_dir, "accounts"), quasi_identifiers, k)


def cluster_postings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_mb: int = 256,
    min_files: int = 16,
) -> DataFrame:
    """Write the postings Z-ordered by account and time, and return each file's row count and min/max values.

    Parquet readers skip data outside a filter's range, so this speeds up lookups by either column. Spark picks
    the partition boundaries by sampling, so they may vary slightly between runs.
    """
    postings = load_as_stored(spark, data_dir, "postings")
    num_files = max(estimate_input_bytes(postings) // (file_mb << 20), min_files)
    table = StoredTable(
        spark, f"{output or new_shared_path(spark, 'cluster_postings')}/postings"
    )
    table.replace(
        repartition_by_z_order(postings, CLUSTERING_COLUMNS, "posting_id", num_files)
    )
    file_no = (
        F.regexp_extract("_metadata.file_name", r"\d+", 0).cast("long").alias("file_no")
    )
    bounds = [
        agg(name).alias(f"{agg.__name__}_{name}")
        for name in CLUSTERING_COLUMNS
        for agg in (F.min, F.max)
    ]
    return (
        spark.read.parquet(table.path)
        .groupBy(file_no)
        .agg(F.count("*").alias("row_count"), *bounds)
    )
