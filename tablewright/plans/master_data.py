"""Jobs that maintain the account master, its history and its reporting replica."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import VerificationError
from tablewright.operators.changes import (
    apply_changes,
    build_scd2_history,
    live_rows,
    start_tracking,
)
from tablewright.operators.compare import (
    apply_diff,
    compare_by_checksum,
    diff_cells,
    diff_rows,
    match_columns,
    require_unique,
    upsert,
)
from tablewright.plans.ledger import ACCOUNT_FEED
from tablewright.sources.catalog import load, load_all_as_stored, load_as_stored
from tablewright.sources.tables import StoredTable
from tablewright.workspace import new_shared_path

__all__ = [
    "merge_account_changes",
    "build_account_history",
    "compare_range_checksums",
    "sync_replica",
    "table_diff_cells",
    "upsert_new_columns",
]

logger = logging.getLogger(__name__)

_KEY = ["account_id"]


def merge_account_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all CDC inserts, updates and deletes to the account master and write the result to ``accounts``."""
    output = output or new_shared_path(spark, "merge_account_changes")
    accounts = load_as_stored(spark, data_dir, "accounts")
    require_unique(_KEY, accounts=accounts)
    changes = load(spark, data_dir, "account_changes")
    merged = apply_changes(
        start_tracking(accounts, ACCOUNT_FEED), changes, ACCOUNT_FEED
    )
    published = StoredTable(spark, f"{output}/accounts").replace(live_rows(merged))
    return published.select(
        "account_id",
        "holder_name",
        "email",
        "branch_id",
        "tier",
        "status",
        "credit_limit",
        "last_change_id",
    )


def build_account_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each account's branch, tier and status, and write it to ``history``."""
    output = output or new_shared_path(spark, "build_account_history")
    accounts = load(spark, data_dir, "accounts")
    changes = load(spark, data_dir, "account_changes")
    history = build_scd2_history(
        accounts, changes, ACCOUNT_FEED, ["branch_id", "tier", "status"]
    )
    return StoredTable(spark, f"{output}/history").replace(history)


def compare_range_checksums(
    spark: SparkSession, data_dir: str, range_size: int = 10
) -> DataFrame:
    """Compare replica and master checksums per account id range to detect drift without a row-level join."""
    range_start = F.col("account_id") - F.pmod("account_id", range_size)
    replica = load(spark, data_dir, "accounts_replica")
    master = load(spark, data_dir, "accounts")
    ranges = compare_by_checksum(replica, master, {"range_start": range_start})
    return ranges.withColumnsRenamed(
        {"old_rows": "replica_rows", "new_rows": "master_rows"}
    )


def sync_replica(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Diff the replica against the master and return the missing, extra and mismatched accounts.

    The differing rows are written to ``differences``, whose metadata lists the columns present on only one
    side. A copy of the replica with the diff applied is written to ``repaired``, provided that it then matches
    the master.
    """
    output = output or new_shared_path(spark, "sync_replica")
    replica, master = load_all_as_stored(
        spark, data_dir, ["accounts_replica", "accounts"]
    ).values()
    require_unique(_KEY, accounts_replica=replica, accounts=master)
    columns = match_columns(replica, master, _KEY)
    schema_diff = {
        "only_in_replica": columns.only_old,
        "only_in_master": columns.only_new,
    }
    logger.info("columns left out of the comparison: %s", schema_diff)
    differences = StoredTable(spark, f"{output}/differences").replace(
        diff_rows(replica, master, _KEY), schema_diff
    )

    def verify_repair(repaired: DataFrame) -> None:
        if not diff_rows(repaired, master, _KEY).isEmpty():
            raise VerificationError(
                "the repaired replica still differs from the master"
            )

    StoredTable(spark, f"{output}/repaired").replace(
        apply_diff(replica, differences, _KEY), verify=verify_repair
    )
    return differences.select(*_KEY, "change_type", "changed_columns")


def table_diff_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cell-level diff of the replica and master, flagging values that differ only in case or padding."""
    return diff_cells(
        load(spark, data_dir, "accounts_replica"),
        load(spark, data_dir, "accounts"),
        _KEY,
    )


def upsert_new_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the master into the replica, adding any new columns, and write the result to ``accounts_replica``."""
    output = output or new_shared_path(spark, "upsert_new_columns")
    replica, master = load_all_as_stored(
        spark, data_dir, ["accounts_replica", "accounts"]
    ).values()
    merged = upsert(replica, master, _KEY)
    require_unique(_KEY, accounts=master)
    return StoredTable(spark, f"{output}/accounts_replica").replace(merged)
