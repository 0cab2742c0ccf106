"""Graph analysis of cost centers and accounts: hierarchies, ownership, transfers and duplicate holders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.functions.numbers import exact_sum, zero_if_null
from tablewright.functions.text import digits_only, lower_ascii, null_if_empty
from tablewright.operators.chains import chain_totals
from tablewright.operators.graphs import group_by_shared_keys, nearest_origins
from tablewright.operators.hierarchies import resolve_paths, subtree_sums
from tablewright.operators.similarity import find_similar_pairs
from tablewright.plans.ledger import load_raw_postings
from tablewright.sources.catalog import load

__all__ = [
    "hierarchy_paths",
    "hierarchy_totals",
    "indirect_ownership",
    "transfer_hops",
    "duplicate_holder_groups",
    "similar_holders",
]


def hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each cost center's root, depth and full path, flagging orphans and cycles."""
    return resolve_paths(
        load(spark, data_dir, "cost_centers"), "center_id", "parent_id"
    )


def hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cost center's own total and roll up the size, posting count and total of its subtree."""
    postings = (
        load_raw_postings(spark, data_dir, "center_id", "amount")
        .filter(all_not_null("center_id"))
        .distinct()
    )
    totals = postings.groupBy("center_id").agg(
        F.count("*").alias("postings"), exact_sum("amount").alias("total")
    )
    metrics = {
        "size": F.lit(1).cast("long"),
        "postings": zero_if_null("postings"),
        "total": zero_if_null("total"),
    }
    centers = (
        load(spark, data_dir, "cost_centers")
        .join(totals, "center_id", "left")
        .withColumns(metrics)
    )
    return subtree_sums(centers, "center_id", "parent_id", list(metrics)).select(
        "center_id",
        "subtree_size",
        F.col("total").alias("own_total"),
        "subtree_postings",
        "subtree_total",
    )


def indirect_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total ownership share between account holders across all direct and indirect paths.

    Duplicate declarations of a stake are resolved by taking the maximum fraction.
    """
    stakes = load(spark, data_dir, "ownership_stakes").filter(F.col("fraction") > 0)
    edges = (
        stakes.groupBy("owner_id", "owned_id")
        .agg(F.max("fraction"))
        .toDF("source", "target", "weight")
    )
    renames = {"source": "owner_id", "target": "owned_id", "weight": "total_fraction"}
    return chain_totals(edges).withColumnsRenamed(renames)


def transfer_hops(
    spark: SparkSession, data_dir: str, status: str = "frozen"
) -> DataFrame:
    """Find accounts reachable by transfers from accounts in ``status``, with the nearest source and hop count."""
    transfers = load(spark, data_dir, "postings").filter(F.col("kind") == "transfer")
    origins = (
        load(spark, data_dir, "accounts")
        .filter(F.col("status") == status)
        .select("account_id")
    )
    reachable = nearest_origins(
        transfers.select("account_id", "payee_id").toDF("source", "target"), origins
    )
    return reachable.withColumnsRenamed({"node": "account_id", "origin": "source_id"})


def duplicate_holder_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by a shared email or phone number."""
    contacts = load(spark, data_dir, "accounts").select(
        "account_id",
        null_if_empty(lower_ascii(F.trim("email"))).alias("email"),
        null_if_empty(digits_only("phone")).alias("phone"),
    )
    return group_by_shared_keys(contacts, "account_id", ["email", "phone"])


def similar_holders(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find account pairs in the same postcode by fuzzy matching holder names, ignoring spacing and case."""
    holders = load(spark, data_dir, "accounts").select(
        "account_id",
        null_if_empty(F.col("address.postcode")).alias("postcode"),
        null_if_empty(lower_ascii(F.translate("holder_name", " \t", ""))).alias("name"),
    )
    return find_similar_pairs(holders, ["postcode"], "account_id", "name", max_edits)
