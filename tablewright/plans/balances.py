"""Time-ordered analysis of each account's postings: balances, statements, settlement and activity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import to_day, start_of_month
from tablewright.functions.numbers import exact_sum, zero_if_null
from tablewright.operators.aggregates import group_concat
from tablewright.operators.balances import (
    daily_balances,
    monthly_balances,
    running_totals,
    settle_fifo,
    trailing_totals,
)
from tablewright.operators.intervals import daily_peaks, merge_periods
from tablewright.operators.sequences import find_daily_streaks
from tablewright.plans.ledger import POSTING_ORDER, load_booked_postings
from tablewright.sources.catalog import load
from tablewright.sources.tables import StoredTable
from tablewright.workspace import new_shared_path

__all__ = [
    "running_balance",
    "moving_window_totals",
    "date_spine_balances",
    "monthly_statements",
    "fifo_allocation",
    "aged_open_debits",
    "overdraft_periods",
    "activity_islands",
    "group_concat_references",
    "merge_intervals",
    "peak_concurrent_holds",
]

# Maps each aging report column to the minimum debit age, in days, for that bucket.
AGING_BUCKETS = {"days_0_30": 0, "days_31_60": 31, "days_61_90": 61, "days_over_90": 91}


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with its row number, running total and previous amount within the account."""
    postings = load_booked_postings(spark, data_dir, "amount")
    totals = running_totals(postings, ["account_id"], POSTING_ORDER, "amount")
    return totals.select(
        "posting_id",
        "account_id",
        "entry_no",
        "amount",
        "running_total",
        "previous_amount",
    )


def moving_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with its account's count, total and maximum amount over a trailing 168-hour window."""
    postings = load_booked_postings(spark, data_dir, "amount")
    totals = trailing_totals(
        postings, ["account_id"], "posted_at", "posting_id", "amount", timedelta(days=7)
    )
    renames = {
        f"trailing_{metric}": f"week_{metric}" for metric in ("count", "total", "max")
    }
    return totals.drop("amount").withColumnsRenamed(renames)


def date_spine_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's turnover and balance for every day from its first posting to its last."""
    postings = load_booked_postings(spark, data_dir, "amount").distinct()
    balances = daily_balances(postings, ["account_id"], "posted_at", "amount")
    return balances.withColumnRenamed("entry_count", "posting_count")


def monthly_statements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a statement for every account and month, with opening, closing and average daily balance.

    The output is partitioned by month; a rerun overwrites only the partitions it covers.
    """
    output = output or new_shared_path(spark, "monthly_statements")
    first = start_of_month(F.min("posted_at"))
    last = start_of_month(F.max("posted_at"))
    span = load(spark, data_dir, "postings").agg(
        first.alias("first"), F.months_between(last, first).alias("more")
    )
    offsets = F.sequence(F.lit(0), F.col("more").cast("int"))
    month_spine = span.select(
        F.transform(offsets, lambda offset: F.add_months("first", offset))
    ).scalar()
    account_months = (
        load(spark, data_dir, "accounts")
        .select("account_id", month_spine.alias("months"))
        .select("account_id", F.explode("months").alias("month_start"))
    )
    postings = load_booked_postings(spark, data_dir, "amount").distinct()
    statements = monthly_balances(
        postings, account_months, ["account_id"], "posted_at", "amount"
    )
    table = StoredTable(spark, f"{output}/statements", partition_by="month_start")
    table.replace_partitions(
        statements.withColumnRenamed("entry_count", "posting_count")
    )
    return table.read()


def fifo_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle each account's debits against its credits in FIFO order, returning allocations and open amounts."""
    postings = load_booked_postings(spark, data_dir, "amount")
    return settle_fifo(postings, ["account_id"], "posted_at", "posting_id", "amount")


def aged_open_debits(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 3, 31)
) -> DataFrame:
    """Return each account's outstanding debits by aging bucket at the end of ``as_of``, after FIFO settlement.

    Credits settle the oldest debits first, so summing the debits per bucket is enough and no sort is needed.
    """
    amount = F.col("amount")
    age = F.datediff(F.lit(as_of), to_day("posted_at"))
    postings = (
        load_booked_postings(spark, data_dir, "amount").filter(age >= 0).distinct()
    )
    # For each bucket, net all credits against the debits in that bucket or an older one.
    balances = [
        exact_sum(F.when((amount > 0) | (age >= min_age), amount))
        for min_age in AGING_BUCKETS.values()
    ]
    owed = [F.greatest(-balance, F.lit(0)) for balance in balances]
    buckets = [
        (cumulative - older).alias(name)
        for name, cumulative, older in zip(AGING_BUCKETS, owed, [*owed[1:], 0])
    ]
    return (
        postings.groupBy("account_id")
        .agg(owed[0].alias("open_total"), *buckets)
        .filter(F.col("open_total") > 0)
    )


def overdraft_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which an account's end-of-day debt exceeded its credit limit (zero if null).

    ``cleared_on`` is the first day that closed back within the limit, or null if the overdraft is ongoing.
    """
    postings = load_booked_postings(spark, data_dir, "amount").distinct()
    daily = postings.groupBy("account_id", to_day("posted_at").alias("day")).agg(
        exact_sum("amount").alias("total")
    )
    limits = load(spark, data_dir, "accounts").select("account_id", "credit_limit")
    window = Window.partitionBy("account_id").orderBy("day")
    is_over_limit = F.col("balance") < -zero_if_null("credit_limit")
    return (
        daily.join(limits, "account_id")
        .withColumn("balance", zero_if_null(F.sum("total").over(window)))
        .withColumn(
            "spell",
            F.count_if(~is_over_limit).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy("account_id", "spell")
        .agg(
            F.min(F.when(is_over_limit, F.col("day"))).alias("first_day"),
            F.min(F.when(~is_over_limit, F.col("day"))).alias("cleared_on"),
            F.min("balance").alias("lowest_balance"),
        )
        .filter(F.col("first_day").isNotNull())
        .drop("spell")
    )


def activity_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's streaks of consecutive posting days and the gap before each (gaps and islands)."""
    return find_daily_streaks(
        load_booked_postings(spark, data_dir), ["account_id"], "posted_at"
    )


def group_concat_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the reference codes per account and day into a comma-separated list, in posting order."""
    postings = load_booked_postings(spark, data_dir, "ref_code").withColumn(
        "posting_day", to_day("posted_at")
    )
    ref_lists = group_concat(
        postings, ["account_id", "posting_day"], "ref_code", POSTING_ORDER
    )
    return ref_lists.withColumnsRenamed(
        {"value_count": "ref_count", "joined": "ref_list"}
    )


def merge_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each account's holds into continuous periods with at least one active hold."""
    holds = load(spark, data_dir, "account_holds").select(
        "hold_id", "account_id", "starts_at", "ends_at"
    )
    periods = merge_periods(holds, ["account_id"], "starts_at", "ends_at")
    return periods.withColumnRenamed("period_count", "hold_count")


def peak_concurrent_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent holds per reason and day, and when it was first reached."""
    peaks = daily_peaks(
        load(spark, data_dir, "account_holds"), ["reason"], "starts_at", "ends_at"
    )
    return peaks.withColumnRenamed("peak", "peak_holds")
