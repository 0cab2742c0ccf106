"""Joins that filter and enrich postings and accounts using related tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.functions.dates import (
    to_day,
    resolve_time_zone,
    next_workday,
    start_of_week,
)
from tablewright.operators.changes import build_versions
from tablewright.operators.joins import (
    Dimension,
    band_join,
    lookup_join,
    semi_join,
    star_join,
    anti_join,
)
from tablewright.operators.temporal_joins import (
    TemporalColumns,
    asof_join,
    add_interval_totals,
)
from tablewright.plans.ledger import (
    ACCOUNT_FEED,
    load_account_branches,
    load_raw_postings,
)
from tablewright.sources.catalog import load

__all__ = [
    "star_join_keep_unmatched",
    "matched_accounts",
    "unmatched_postings",
    "band_join_fees",
    "asof_join_rates",
    "asof_join_account_state",
    "interval_join_holds",
    "local_calendar",
]

POSTING_TIME = TemporalColumns("posted_at", "posting_id")


def star_join_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw posting with its holder, branch and cost center, keeping unmatched postings."""

    def load_dimension(table: str, key: str, *columns: str) -> Dimension:
        return Dimension(load(spark, data_dir, table).select(key, *columns), [key])

    enriched = star_join(
        load_raw_postings(spark, data_dir, "account_id", "amount", "center_id"),
        [
            load_dimension(
                "accounts", "account_id", "holder_name", "tier", "branch_id"
            ),
            load_dimension("branches", "branch_id", "branch_name", "area"),
            load_dimension("cost_centers", "center_id", "center_name"),
        ],
    )
    return enriched.drop("branch_id", "center_id")


def matched_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that have a disputed posting."""
    accounts = load(spark, data_dir, "accounts").select(
        "account_id", "holder_name", "branch_id", "status"
    )
    return semi_join(
        accounts, load(spark, data_dir, "postings").filter("disputed"), ["account_id"]
    )


def unmatched_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw postings whose ``account_id`` is null or missing from the account master."""
    postings = load_raw_postings(spark, data_dir, "account_id", "posted_at", "amount")
    return anti_join(postings, load(spark, data_dir, "accounts"), ["account_id"])


def band_join_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each posting's fee for every fee band that contains its absolute amount."""
    postings = (
        load_raw_postings(spark, data_dir, "amount")
        .distinct()
        .select("posting_id", F.abs("amount").alias("magnitude"))
    )
    fee = (F.col("magnitude") * F.col("fee_rate")).cast("decimal(14,2)")
    joined = band_join(
        postings, load(spark, data_dir, "fee_bands"), "magnitude", "lo", "hi"
    )
    return joined.select(
        "posting_id", "band_id", "band_name", "magnitude", fee.alias("fee")
    )


def asof_join_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each posting at the latest non-null FX rate for its currency as of the posting time."""
    postings = load_raw_postings(spark, data_dir, "currency", "amount", "posted_at")
    quotes = load(spark, data_dir, "fx_rates").filter(all_not_null("rate"))
    joined = asof_join(
        postings,
        quotes,
        ["currency"],
        POSTING_TIME,
        TemporalColumns("quoted_at", "quote_id"),
    )
    converted = (F.col("amount") * F.col("rate")).cast("decimal(20,2)")
    return joined.select(
        "posting_id",
        "currency",
        "amount",
        "quote_id",
        "rate",
        converted.alias("foreign_amount"),
    )


def asof_join_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each posting with its account's tier and status as of the posting time, if the account existed."""
    postings = load_raw_postings(spark, data_dir, "account_id", "posted_at")
    accounts = load(spark, data_dir, "accounts")
    changes = load(spark, data_dir, "account_changes")
    versions = build_versions(accounts, changes, ACCOUNT_FEED, ["tier", "status"])
    joined = asof_join(
        postings,
        versions,
        ["account_id"],
        POSTING_TIME,
        TemporalColumns("changed_at", "change_id"),
    )
    account_exists = F.when(
        all_not_null("account_id", "posted_at"), all_not_null("state")
    )
    return joined.select(
        *postings.columns,
        "change_id",
        account_exists.alias("account_exists"),
        "state.*"
    )


def interval_join_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each posting with the count and total amount of holds active on its account at the posting time."""
    postings = load_raw_postings(spark, data_dir, "account_id", "posted_at")
    holds = load(spark, data_dir, "account_holds")
    hold_start = TemporalColumns("starts_at", "hold_id")
    enriched = add_interval_totals(
        postings, holds, ["account_id"], POSTING_TIME, hold_start, "ends_at", "amount"
    )
    return enriched.withColumnsRenamed(
        {"covering_count": "hold_count", "covering_total": "held_amount"}
    )


def local_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each posting's timestamp to its branch's time zone and add calendar columns for reporting."""
    zones = load(spark, data_dir, "branches").select(
        "branch_id", resolve_time_zone(spark, "time_zone").alias("zone")
    )
    postings = load_raw_postings(spark, data_dir, "account_id", "posted_at")
    joined = lookup_join(
        postings.distinct(),
        load_account_branches(spark, data_dir, zones),
        ["account_id"],
        sample_from=postings,
    )
    localized = joined.select(
        "posting_id",
        F.convert_timezone(F.lit("UTC"), "zone", "posted_at").alias("local_time"),
    )
    day = to_day("local_time")
    return localized.withColumns(
        {
            "week_start": start_of_week(day),
            "iso_week": F.weekofyear(day).cast("long"),
            "month_end": F.last_day(day),
            "next_workday": next_workday(day),
        }
    )
