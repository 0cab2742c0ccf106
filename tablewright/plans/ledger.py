"""Shared loaders and constants for the ledger jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.operators.changes import ChangeFeed
from tablewright.operators.joins import lookup_join
from tablewright.sources.catalog import load

ACCOUNT_FEED = ChangeFeed(
    key="account_id",
    time="changed_at",
    sequence="change_id",
    values=("holder_name", "branch_id", "tier", "status", "credit_limit"),
)
POSTING_ORDER = ("posted_at", "posting_id")


def load_raw_postings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``posting_id`` and the given columns from the raw postings feed, including duplicates.

    Rows with the same id are duplicates, so calling ``distinct()`` on this narrow projection yields one row per
    posting and deduplicates map-side before the shuffle.
    """
    return load(spark, data_dir, "postings").select("posting_id", *columns)


def load_booked_postings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return :func:`load_raw_postings` plus ``account_id`` and ``posted_at``, dropping rows where either is null."""
    return load_raw_postings(
        spark, data_dir, "account_id", "posted_at", *columns
    ).filter(all_not_null("account_id", "posted_at"))


def load_account_branches(
    spark: SparkSession, data_dir: str, branches: DataFrame
) -> DataFrame:
    """Return ``account_id`` and the columns of ``branches`` for each account with a matching branch."""
    accounts = load(spark, data_dir, "accounts").select("account_id", "branch_id")
    return lookup_join(accounts, branches, ["branch_id"], "inner")


def load_debits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load deduplicated debits with the given columns and the absolute amount as ``spent``."""
    debits = (
        load_raw_postings(spark, data_dir, *columns, "amount")
        .filter(F.col("amount") < 0)
        .distinct()
    )
    return debits.select(*columns, (-F.col("amount")).alias("spent"))
