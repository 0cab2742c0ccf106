"""Ledger reports: subtotals, pivots, distributions, trends and rankings."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.functions.dates import timestamp_ntz_literal, start_of_month
from tablewright.functions.numbers import (
    exact_sum,
    zero_if_null,
    safe_divide,
    widen_decimal,
)
from tablewright.operators import aggregates, ranking, sets
from tablewright.operators.allocation import allocate
from tablewright.operators.funnels import funnel
from tablewright.operators.joins import lookup_join
from tablewright.operators.reshape import pivot, pivot_on_distinct_values
from tablewright.operators.sequences import compute_weekly_retention
from tablewright.operators.skew import prepare_for_reuse
from tablewright.plans.ledger import (
    POSTING_ORDER,
    load_account_branches,
    load_raw_postings,
    load_debits,
)
from tablewright.sources.catalog import load

__all__ = [
    "subtotals_rollup",
    "subtotals_cube",
    "pivot_kinds",
    "pivot_dynamic",
    "exact_percentiles",
    "set_operations",
    "month_over_month",
    "cohort_retention",
    "abc_classes",
    "rank_with_ties",
    "top_n_per_group",
    "latest_per_key",
    "page_bookmarks",
    "page_after_bookmark",
    "allocate_shared_costs",
    "event_funnel",
    "net_transfers",
    "unusual_amounts",
]

MAIN_POSTING_KINDS = ("deposit", "payment", "transfer", "refund")
FUNNEL_STEPS = ("signup", "view", "click", "purchase")
ABC_CLASS_THRESHOLDS = {"A": Decimal("0.80"), "B": Decimal("0.95")}


def subtotals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up posting totals by area, district and branch, with subtotals and a grand total.

    Postings are pre-aggregated per account so that high-volume accounts don't skew the join.
    """
    levels = ["area", "district", "branch_id"]
    account_branches = load_account_branches(
        spark, data_dir, load(spark, data_dir, "branches").select(*levels)
    )
    account_totals = (
        load_raw_postings(spark, data_dir, "account_id", "amount")
        .distinct()
        .groupBy("account_id")
        .agg(F.count("*").alias("postings"), exact_sum("amount").alias("total"))
        .join(account_branches, "account_id", "left")
    )
    totals = aggregates.subtotals(
        account_totals, levels, {"posting_count": "postings", "total": "total"}
    )
    return totals.withColumn("posting_count", zero_if_null("posting_count"))


def subtotals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of posting counts, distinct account counts and totals over kind, channel and currency."""
    dimensions = ["kind", "channel", "currency"]
    postings = load_raw_postings(
        spark, data_dir, *dimensions, "account_id", "amount"
    ).distinct()
    measures = {"postings": F.lit(1), "total": widen_decimal("amount")}
    return aggregates.subtotals(
        postings, dimensions, measures, cube=True, distinct="account_id"
    ).select(
        "level_id",
        *dimensions,
        zero_if_null("postings").alias("posting_count"),
        F.col("distinct_count").alias("account_count"),
        "total",
    )


def pivot_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each account's deposits, payments, transfers and refunds into count and total columns."""
    postings = load_raw_postings(
        spark, data_dir, "account_id", "kind", "amount"
    ).distinct()
    aggregations = {
        "count": F.count_if,
        "total": lambda condition: exact_sum(F.when(condition, F.col("amount"))),
    }
    return pivot(postings, ["account_id"], "kind", MAIN_POSTING_KINDS, aggregations)


def pivot_dynamic(
    spark: SparkSession, data_dir: str, max_columns: int | None = None
) -> DataFrame:
    """Pivot account totals into one column per distinct currency in the postings.

    If ``max_columns`` is set, the job fails when the number of currencies exceeds it.
    """
    df = load_raw_postings(spark, data_dir, "account_id", "currency", "amount")
    return pivot_on_distinct_values(
        df.distinct(), ["account_id"], "currency", exact_sum("amount"), max_columns, df
    )


def exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, 99th percentile and mode of the amount for each posting kind."""
    postings = load_raw_postings(spark, data_dir, "kind", "amount").distinct()
    return aggregates.exact_percentiles(postings, ["kind"], "amount", [25, 50, 75, 99])


def set_operations(
    spark: SparkSession, data_dir: str, first_year: int = 2023, second_year: int = 2024
) -> DataFrame:
    """Union, intersect and subtract two years' (account, channel) pairs, with and without duplicates."""
    postings = load(spark, data_dir, "postings")

    def get_pairs_for_year(year: int) -> DataFrame:
        start, end = (
            timestamp_ntz_literal(f"{boundary_year:04d}-01-01")
            for boundary_year in (year, year + 1)
        )
        posted_at = F.col("posted_at")
        return postings.filter((posted_at >= start) & (posted_at < end)).select(
            "account_id", "channel"
        )

    return sets.set_operations(
        get_pairs_for_year(first_year), get_pairs_for_year(second_year)
    )


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spending per cost center, with growth, share of the monthly total and year-to-date spending."""
    monthly = (
        load_debits(spark, data_dir, "center_id", "posted_at")
        .groupBy("center_id", start_of_month("posted_at").alias("month_start"))
        .agg(exact_sum("spent").alias("spending"))
        .filter(all_not_null("month_start"))
    )
    # Safe to broadcast: one row per calendar month, regardless of ledger size.
    month_totals = F.broadcast(
        monthly.groupBy("month_start").agg(F.sum("spending").alias("month_total"))
    )
    center_window = Window.partitionBy("center_id").orderBy("month_start")
    ytd_window = Window.partitionBy("center_id", F.year("month_start")).orderBy(
        "month_start"
    )
    is_consecutive_month = F.add_months(
        F.lag("month_start").over(center_window), 1
    ) == F.col("month_start")
    return (
        monthly.join(month_totals, "month_start")
        .withColumn(
            "previous_spending",
            F.when(is_consecutive_month, F.lag("spending").over(center_window)),
        )
        .select(
            "center_id",
            "month_start",
            "spending",
            "previous_spending",
            safe_divide(
                F.col("spending") - F.col("previous_spending"), "previous_spending"
            ).alias("growth"),
            safe_divide("spending", "month_total").alias("month_share"),
            F.sum("spending").over(ytd_window).alias("year_to_date"),
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for account cohorts defined by their first active week."""
    cohorts = compute_weekly_retention(
        load(spark, data_dir, "postings"), "account_id", "posted_at"
    )
    return cohorts.withColumnRenamed("active", "active_accounts")


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify accounts by cumulative share of spending: A for the first 80%, B for the next 15%, C for the rest."""
    debits = load_debits(spark, data_dir, "account_id").filter(
        all_not_null("account_id")
    )
    accounts = debits.groupBy("account_id").agg(exact_sum("spent").alias("spending"))
    classified = ranking.classify_by_cumulative_share(
        accounts, "spending", "account_id", ABC_CLASS_THRESHOLDS, rest="C"
    )
    return classified.withColumnsRenamed(
        {"cumulative": "cumulative_spending", "class": "abc_class"}
    )


def rank_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts within each tier by descending credit limit. Ties share a rank."""
    accounts = load(spark, data_dir, "accounts").select(
        "account_id", "tier", "credit_limit"
    )
    ranked = ranking.ranks(
        accounts.filter(all_not_null("credit_limit")),
        ["tier"],
        -F.col("credit_limit"),
        "account_id",
    )
    return ranked.withColumnRenamed("tile", "quartile")


def top_n_per_group(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` postings per account by absolute amount."""
    postings = load_raw_postings(
        spark, data_dir, "account_id", "posted_at", "amount"
    ).filter(all_not_null("account_id", "amount"))
    top_postings = ranking.top_n(
        postings,
        ["account_id"],
        [F.abs("amount").desc(), "posting_id"],
        n,
        ties_are_copies=True,
    )
    return top_postings.select(
        "account_id", "place", "posting_id", "posted_at", "amount"
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event per user and event type, with the number of rows dropped by deduplication."""
    keys = ["user_id", "event_type"]
    latest = ranking.get_latest_rows(
        load(spark, data_dir, "events"),
        keys,
        ["ts", "event_id", "value", "props"],
        "rows",
    )
    return latest.select(
        *keys,
        "event_id",
        "ts",
        "value",
        "props",
        (F.col("rows") - 1).alias("dropped_rows"),
    )


def page_bookmarks(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Return the first and last key of each page of time-ordered postings, for keyset pagination."""
    return ranking.compute_page_boundaries(
        load(spark, data_dir, "postings"), POSTING_ORDER, page_size
    )


def page_after_bookmark(
    spark: SparkSession,
    data_dir: str,
    posted_at: str | None = "2024-01-01",
    posting_id: int = 0,
    page_size: int = 100,
) -> DataFrame:
    """Return the page of postings after a keyset cursor. The cost is independent of page depth."""
    postings = load_raw_postings(
        spark, data_dir, "account_id", "posted_at", "kind", "amount"
    )
    cursor = {
        "posted_at": F.lit(posted_at).cast("timestamp_ntz"),
        "posting_id": F.lit(posting_id),
    }
    return ranking.get_page_after_cursor(postings, cursor, page_size)


def allocate_shared_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate monthly spending with no known cost center across the centers, pro rata to their own spending.

    Totals are preserved to the cent. In months when no center has spending, the full amount goes to a null center.
    """
    debits = load_debits(spark, data_dir, "center_id", "posted_at").filter(
        all_not_null("posted_at")
    )
    per_center = debits.groupBy(
        start_of_month("posted_at").alias("month_start"), "center_id"
    )
    centers = load(spark, data_dir, "cost_centers").select(
        "center_id", F.lit(True).alias("known")
    )
    spending = prepare_for_reuse(
        per_center.agg(exact_sum("spent").alias("own_spending")).join(
            centers, "center_id", "left"
        )
    )
    pools = (
        spending.filter(F.isnull("known"))
        .groupBy("month_start")
        .agg(F.sum("own_spending").alias("pool"))
    )
    recipients = spending.filter("known").select(
        "month_start", "center_id", "own_spending"
    )
    unallocated = pools.join(recipients, "month_start", "left_anti").select(
        "month_start", F.lit(None), F.lit(0), "pool"
    )
    return allocate(
        recipients, pools, ["month_start"], "own_spending", "center_id"
    ).union(unallocated)


def event_funnel(
    spark: SparkSession, data_dir: str, within_hours: int = 24
) -> DataFrame:
    """Report which funnel steps (signup, view, click, purchase) each user reaches in ``within_hours``, and when."""
    events = load(spark, data_dir, "events")
    return funnel(
        events,
        ["user_id"],
        "ts",
        "event_type",
        FUNNEL_STEPS,
        timedelta(hours=within_hours),
    )


def net_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net each account pair's monthly transfers into a single payment from ``payer_id`` to ``payee_id``.

    A debit sends money to the payee and a credit reverses the flow. If ``net`` is 0, the lower ID is the payer.
    Self-transfers and transfers with a null account, timestamp or amount are excluded.
    """
    sender = F.col("account_id")
    payee = F.col("payee_id")
    amount = F.col("amount")
    postings = load_raw_postings(
        spark, data_dir, "kind", "account_id", "payee_id", "posted_at", "amount"
    )
    transfers = postings.filter(
        (F.col("kind") == "transfer")
        & (sender != payee)
        & all_not_null("posted_at", "amount")
    )
    pair_keys = [
        F.least(sender, payee).alias("lesser"),
        F.greatest(sender, payee).alias("greater"),
    ]
    totals = (
        transfers.drop("kind")
        .distinct()
        .groupBy(start_of_month("posted_at").alias("month_start"), *pair_keys)
        .agg(
            F.count("*").alias("transfer_count"),
            exact_sum(F.abs(amount)).alias("gross"),
            exact_sum(F.when(sender < payee, -amount).otherwise(amount)).alias("flow"),
        )
    )
    party_exprs = (
        "if(flow >= 0, lesser, greater) AS payer_id",
        "if(flow >= 0, greater, lesser) AS payee_id",
    )
    return totals.selectExpr(
        "month_start", *party_exprs, "transfer_count", "gross", "abs(flow) AS net"
    )


def unusual_amounts(spark: SparkSession, data_dir: str, spreads: int = 3) -> DataFrame:
    """Return outlier postings whose absolute amount exceeds ``Q3 + spreads * IQR`` for their kind."""
    postings = load_raw_postings(
        spark, data_dir, "account_id", "kind", "amount"
    ).filter(all_not_null("kind", "amount"))
    abs_amounts = postings.select(
        "posting_id", "kind", F.abs("amount").alias("size")
    ).distinct()
    upper_bound = F.col("p75") + spreads * (F.col("p75") - F.col("p25"))
    thresholds = aggregates.exact_percentiles(
        abs_amounts, ["kind"], "size", [25, 50, 75]
    ).select(
        "kind",
        F.col("p50").alias("usual_size"),
        upper_bound.cast("decimal(18,4)").alias("size_limit"),
    )
    return lookup_join(
        postings,
        prepare_for_reuse(thresholds),
        ["kind"],
        "inner",
        F.abs("amount") > F.col("size_limit"),
    ).distinct()
