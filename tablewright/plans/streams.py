"""Streaming jobs for the ledger. Each reads its table as a file stream and stops once all files are processed.

Rerunning a job with the same ``output`` processes the files added since the previous run.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import to_decimal
from tablewright.plans.ledger import ACCOUNT_FEED, load_account_branches
from tablewright.sources.catalog import SCHEMAS, TABLE_SUFFIX, load
from tablewright.streaming.dedupe import DeduplicatingIngestJob
from tablewright.streaming.feed import run_file_stream
from tablewright.streaming.job import StreamJob
from tablewright.streaming.matching import IntervalJoinJob
from tablewright.streaming.replicate import CdcReplicationJob
from tablewright.streaming.sessions import SessionizationJob
from tablewright.streaming.totals import (
    DailyTurnoverJob,
    SlidingTotalsJob,
    TumblingTotalsJob,
)
from tablewright.workspace import new_shared_path

__all__ = [
    "stream_dedupe_postings",
    "stream_hourly_totals",
    "stream_sliding_totals",
    "stream_sessions",
    "stream_merge_changes",
    "stream_branch_totals",
    "stream_match_refunds",
]


def stream_dedupe_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest postings into a table, deduplicating by ``posting_id`` regardless of how late a duplicate arrives."""
    output = output or new_shared_path(spark, "stream_dedupe_postings")
    postings = _run_stream_on_table(
        DeduplicatingIngestJob(spark, output, key="posting_id", arrival="received_at"),
        data_dir,
        "postings",
    )
    return postings.select(
        "posting_id",
        "account_id",
        "posted_at",
        "received_at",
        "kind",
        "amount",
        "ref_code",
    )


def stream_hourly_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain event counts and exact totals per event type in one-hour tumbling windows."""
    output = output or new_shared_path(spark, "stream_hourly_totals")
    job = TumblingTotalsJob(
        spark,
        output,
        time="ts",
        by=["event_type"],
        amount=to_decimal("value", 12, 2),
        length=timedelta(hours=1),
    )
    totals = _run_stream_on_table(job, data_dir, "events")
    return totals.withColumnsRenamed(
        {"entry_count": "event_count", "total": "total_value"}
    )


def stream_sliding_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish finalized totals per channel for one-hour windows that slide every 15 minutes.

    Postings that arrive more than two hours late are quarantined.
    """
    output = output or new_shared_path(spark, "stream_sliding_totals")
    job = SlidingTotalsJob(
        spark,
        output,
        key="posting_id",
        time="posted_at",
        arrival="received_at",
        by=["channel"],
        amount="amount",
        length=timedelta(hours=1),
        slide=timedelta(minutes=15),
        lateness=timedelta(hours=2),
    )
    return _run_stream_on_table(job, data_dir, "postings").withColumnRenamed(
        "entry_count", "posting_count"
    )


def stream_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each account's postings with a 30-minute inactivity gap."""
    output = output or new_shared_path(spark, "stream_sessions")
    job = SessionizationJob(
        spark,
        output,
        key="posting_id",
        by=["account_id"],
        time="posted_at",
        amount="amount",
        gap=timedelta(minutes=30),
    )
    return _run_stream_on_table(job, data_dir, "postings").withColumnRenamed(
        "entry_count", "posting_count"
    )


def stream_merge_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate the account master table from a CDC feed that may contain out-of-order and duplicate changes."""
    output = output or new_shared_path(spark, "stream_merge_changes")
    job = CdcReplicationJob(
        spark, output, snapshot=load(spark, data_dir, "accounts"), feed=ACCOUNT_FEED
    )
    accounts = _run_stream_on_table(job, data_dir, "account_changes")
    return accounts.select(
        "account_id", *ACCOUNT_FEED.values, "last_change_id", "last_changed_at"
    )


def stream_branch_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily posting counts, credits and debits per branch."""
    output = output or new_shared_path(spark, "stream_branch_totals")
    branches = load_account_branches(
        spark,
        data_dir,
        load(spark, data_dir, "branches").select("branch_id", "branch_name"),
    )
    job = DailyTurnoverJob(
        spark,
        output,
        key="posting_id",
        time="posted_at",
        amount="amount",
        on="account_id",
        attributes=branches,
    )
    return _run_stream_on_table(job, data_dir, "postings").withColumnsRenamed(
        {"day": "posting_day", "entry_count": "posting_count"}
    )


def stream_match_refunds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each refund to payments from the preceding seven days on account and reference code."""
    output = output or new_shared_path(spark, "stream_match_refunds")
    job = IntervalJoinJob(
        spark,
        output,
        key="posting_id",
        on=["account_id", "ref_code"],
        time="posted_at",
        limit=timedelta(hours=168),
        is_original=(F.col("kind") == "payment") & (F.col("ref_code") != ""),
        is_follow_up=F.col("kind") == "refund",
        values=["kind", "amount"],
    )
    return _run_stream_on_table(job, data_dir, "postings").select(
        F.col("follow_up.posting_id").alias("refund_id"),
        F.col("original.posting_id").alias("payment_id"),
        "follow_up.account_id",
        F.col("follow_up.amount").alias("refund_amount"),
        F.col("original.amount").alias("payment_amount"),
    )


def _run_stream_on_table(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    return run_file_stream(job, f"{data_dir}/{table}{TABLE_SUFFIX}", SCHEMAS[table])
