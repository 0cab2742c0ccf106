"""Multi-table ledger jobs: star schema loading, cascading deletes, account consolidation and data masking."""

import secrets
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.functions.masking import mask_id, mask_text
from tablewright.functions.numbers import exact_sum, zero_if_null
from tablewright.maintenance.star import KeyedDimension, StarSchema
from tablewright.operators.cascade import DeletePlan, OnDelete, Reference
from tablewright.operators.joins import lookup_join
from tablewright.operators.survivors import (
    remap_foreign_keys,
    build_survivor_mapping,
    merge_duplicates,
)
from tablewright.session import run_concurrently
from tablewright.sources.catalog import load, load_all_as_stored
from tablewright.sources.tables import StoredTable
from tablewright.workspace import new_shared_path

__all__ = [
    "load_star_schema",
    "delete_with_cascade",
    "consolidate_accounts",
    "mask_linked_tables",
]

LEDGER_REFERENCES = (
    Reference("ownership_stakes", "owner_id", "accounts", OnDelete.RESTRICT),
    Reference("ownership_stakes", "owned_id", "accounts", OnDelete.RESTRICT),
    Reference("postings", "account_id", "accounts", OnDelete.CASCADE),
    Reference("account_holds", "account_id", "accounts", OnDelete.CASCADE),
    Reference("account_changes", "account_id", "accounts", OnDelete.CASCADE),
    Reference("cost_centers", "parent_id", "cost_centers", OnDelete.CASCADE),
    Reference("postings", "payee_id", "accounts", OnDelete.SET_NULL),
    Reference("postings", "center_id", "cost_centers", OnDelete.SET_NULL),
)
ACCOUNT_COLUMNS = {
    "postings": ("account_id", "payee_id"),
    "account_holds": ("account_id",),
}
CONTACT_COLUMNS = ("holder_name", "email", "phone")
REDACTED_COLUMNS = ("address", "memo", "attrs")

_RUN_SECRET = secrets.token_hex()


def load_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load postings into a star schema in monthly batches and return the facts joined to their dimensions.

    Accounts and types get surrogate keys. Accounts missing from the master table get a placeholder row.
    Rerunning with the same ``output`` loads new data incrementally.
    """
    accounts = KeyedDimension(
        "accounts", "account_key", ["account_id"], load(spark, data_dir, "accounts")
    )
    types = KeyedDimension("types", "type_key", ["kind", "channel", "currency"])
    output = output or new_shared_path(spark, "load_star_schema")
    star = StarSchema(
        spark,
        output,
        key="posting_id",
        arrival="received_at",
        dimensions=[accounts, types],
    )
    star.catch_up(load(spark, data_dir, "postings"))
    return star.read().select(
        "posting_id",
        "account_key",
        "type_key",
        "account_id",
        "is_placeholder",
        "holder_name",
        *types.columns,
        "amount",
    )


def delete_with_cascade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete closed accounts and cost centers named Other, apply the ON DELETE rules, and report each affected row.

    The remaining rows of each changed table are published under the table's name, alongside the ``report``.
    """
    table_names = [
        name
        for reference in LEDGER_REFERENCES
        for name in (reference.table, reference.parent)
    ]
    predicates = {
        "accounts": F.col("status") == "closed",
        "cost_centers": F.col("center_name") == "Other",
    }
    plan = DeletePlan(
        load_all_as_stored(spark, data_dir, table_names), LEDGER_REFERENCES, predicates
    )
    tables = {name: plan.remaining(name) for name in plan.changed_tables} | {
        "report": plan.report()
    }
    return _publish(
        spark, output or new_shared_path(spark, "delete_with_cascade"), tables
    )["report"]


def consolidate_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge accounts with the same normalized phone number into the oldest, fill its nulls, and remap foreign keys.

    Publishes the surviving ``accounts``, the ``removed_accounts`` with their survivor IDs, and the remapped tables.
    """
    output = output or new_shared_path(spark, "consolidate_accounts")
    tables = load_all_as_stored(spark, data_dir, ["accounts", *ACCOUNT_COLUMNS])
    match_key = F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))
    order_by = [F.isnull("opened_on"), "opened_on", "account_id"]
    survivor_map = build_survivor_mapping(
        tables["accounts"], "account_id", match_key, order_by
    )
    survivor_map = StoredTable(spark, f"{output}/removed_accounts").replace(
        survivor_map
    )
    remapped = {
        name: remap_foreign_keys(tables[name], columns, survivor_map)
        for name, columns in ACCOUNT_COLUMNS.items()
    }
    published = _publish(
        spark,
        output,
        {
            "accounts": merge_duplicates(tables["accounts"], match_key, order_by),
            **remapped,
        },
    )

    posting_aggs = [
        F.count("*").alias("posting_rows"),
        exact_sum("amount").alias("total"),
    ]
    summaries = (
        _count_by_account(survivor_map, "survivor_id", "folded_in"),
        published["postings"].groupBy("account_id").agg(*posting_aggs),
        _count_by_account(published["account_holds"], "account_id", "hold_rows"),
        _count_by_account(published["postings"], "payee_id", "payee_rows"),
    )
    accounts = published["accounts"]
    for summary in summaries:
        accounts = accounts.join(summary, "account_id", "left")
    metrics = (
        zero_if_null(name).alias(name)
        for name in ("posting_rows", "hold_rows", "payee_rows", "total")
    )
    member_count = (zero_if_null("folded_in") + 1).alias("member_count")
    return accounts.select(
        "account_id",
        "holder_name",
        "email",
        "tier",
        "credit_limit",
        member_count,
        *metrics,
    )


def mask_linked_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Publish accounts, postings and holds with masked IDs and contact details, and return them joined.

    The join shows that masked keys still match across tables. Masking is deterministic for a given ``secret``.
    If none is given, a random secret is used and never persisted.
    """
    secret = secret or _RUN_SECRET

    def mask_table(df: DataFrame) -> DataFrame:
        masks = {
            name: mask_id(name, secret, "account")
            for name in ACCOUNT_COLUMNS["postings"]
        }
        masks |= {name: mask_text(name, secret, name) for name in CONTACT_COLUMNS}
        masks |= {
            name: F.lit(None).cast(data_type)
            for name, data_type in df.dtypes
            if name in REDACTED_COLUMNS
        }
        return df.withColumns(
            {name: expr for name, expr in masks.items() if name in df.columns}
        )

    tables = load_all_as_stored(spark, data_dir, ["accounts", *ACCOUNT_COLUMNS])
    output = output or new_shared_path(spark, "mask_linked_tables")
    masked = _publish(
        spark, output, {name: mask_table(df) for name, df in tables.items()}
    )
    hold_counts = _count_by_account(masked["account_holds"], "account_id", "holds")
    details = (
        masked["accounts"]
        .select("account_id", *CONTACT_COLUMNS, "tier")
        .join(hold_counts, "account_id", "full")
    )
    postings = masked["postings"].select(
        "posting_id", "account_id", "payee_id", "amount"
    )
    joined = lookup_join(
        postings.distinct(), details, ["account_id"], sample_from=postings
    )
    return joined.withColumn("hold_count", zero_if_null("holds")).drop("holds")


def _publish(
    spark: SparkSession, output: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    writes = (
        partial(StoredTable(spark, f"{output}/{name}").replace, df)
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def _count_by_account(df: DataFrame, key_col: str, name: str) -> DataFrame:
    return (
        df.filter(all_not_null(key_col))
        .groupBy(F.col(key_col).alias("account_id"))
        .agg(F.count("*").alias(name))
    )
