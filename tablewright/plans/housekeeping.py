"""Periodic maintenance jobs for postings: incremental daily summaries and archiving."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import start_of_month
from tablewright.functions.numbers import exact_sum
from tablewright.maintenance.archive import Archiver
from tablewright.maintenance.summary import DailySummary
from tablewright.operators.sets import union_all
from tablewright.sources.catalog import load, load_as_stored
from tablewright.workspace import new_shared_path

__all__ = ["load_postings_incrementally", "archive_old_postings"]


def load_postings_incrementally(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update and return the stored summary per day and account, one arrival month per batch.

    A rerun with the same ``output`` loads only newly arrived postings. Postings without a timestamp are quarantined.
    """
    output = output or new_shared_path(spark, "load_postings_incrementally")
    summary = DailySummary(
        spark,
        output,
        key="posting_id",
        time="posted_at",
        arrival="received_at",
        by=["account_id"],
        amount="amount",
    )
    summary.catch_up(load(spark, data_dir, "postings"))
    renames = {
        "day": "posting_day",
        "entry_count": "posting_count",
        "last_arrival": "last_received_at",
    }
    return summary.read().withColumnsRenamed(renames)


def archive_old_postings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Move postings before ``cutoff`` to a monthly archive, and return monthly control totals for both stores."""
    output = output or new_shared_path(spark, "archive_old_postings")
    archiver = Archiver(
        spark, output, load_as_stored(spark, data_dir, "postings"), "posted_at"
    )
    archiver.move(cutoff)
    stores = {"archive": archiver.archived_rows(), "live": archiver.live_rows()}
    return (
        union_all(df.withColumn("store", F.lit(store)) for store, df in stores.items())
        .groupBy("store", start_of_month("posted_at").alias("posting_month"))
        .agg(
            F.count("*").alias("row_count"),
            exact_sum("amount").alias("total"),
            F.min("posting_id").alias("min_posting_id"),
            F.max("posting_id").alias("max_posting_id"),
        )
    )
