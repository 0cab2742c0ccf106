"""Change data capture (CDC): merging change feeds into a snapshot and building SCD Type 2 history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import column, alias_columns, sort_key
from tablewright.operators.ordered import (
    SlicedWindow,
    lead_value,
    lag_value,
    running_count,
)
from tablewright.operators.ranking import get_latest_rows

DELETED = "is_deleted"


@dataclass(frozen=True)
class ChangeFeed:
    """The column mapping of a CDC feed in which each change carries the full after-image of its row's ``values``.

    Changes are ordered by ``time``, then ``sequence``. They may arrive out of order or more than once.
    """

    key: str
    time: str
    sequence: str
    values: Sequence[str]
    operation: str = "op"
    delete_code: str = "D"

    @property
    def deletes(self) -> Column:
        return column(self.operation).eqNullSafe(self.delete_code)

    @property
    def marks(self) -> dict[str, str]:
        """A mapping from the target columns that track each row's last change to their source columns in the feed."""
        return {f"last_{name}": name for name in (self.time, self.sequence)}


def start_tracking(snapshot: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Add the CDC metadata columns required by :func:`apply_changes` to an initial snapshot."""
    last_time_col, last_sequence_col = feed.marks
    return snapshot.withColumns(
        {
            last_sequence_col: F.lit(None).cast("long"),
            last_time_col: F.lit(None).cast("timestamp_ntz"),
            DELETED: F.lit(False),
        }
    )


def apply_changes(target: DataFrame, changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Upsert the latest change for each key if it is newer than the last change applied to ``target``.

    Deleted rows are kept as tombstones, flagged ``is_deleted``, so that a late-arriving older change cannot restore
    them. The merge is therefore idempotent and independent of how the feed is split into batches.
    """
    incoming = changes.select(
        feed.key, *feed.values, *alias_columns(feed.marks), feed.deletes.alias(DELETED)
    )
    update_columns = incoming.columns[1:]
    latest_changes = get_latest_rows(incoming, [feed.key], list(feed.marks)).select(
        feed.key, F.struct(*update_columns).alias("_change")
    )
    change = F.col("_change")
    is_newer = sort_key([change[name] for name in feed.marks]) > sort_key(
        list(feed.marks)
    )
    return (
        target.join(latest_changes, feed.key, "full")
        .withColumns(
            {
                name: F.when(is_newer, change[name]).otherwise(column(name))
                for name in update_columns
            }
        )
        .select(*target.columns)
    )


def live_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(DELETED)).drop(DELETED)


def build_versions(
    snapshot: DataFrame,
    changes: DataFrame,
    feed: ChangeFeed,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Union the snapshot and changes into rows of key, time, sequence and a ``state`` struct (null for deletes).

    Snapshot rows have a null time and sequence, so they sort before all changes.
    """
    state = F.struct(*tracked_columns)
    change_versions = changes.select(
        feed.key, feed.time, feed.sequence, F.when(~feed.deletes, state).alias("state")
    )
    return change_versions.unionByName(
        snapshot.select(feed.key, state.alias("state")), allowMissingColumns=True
    )


def build_scd2_history(
    snapshot: DataFrame,
    changes: DataFrame,
    feed: ChangeFeed,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 table with one row per key and contiguous period of unchanged ``tracked_columns``.

    ``valid_from`` is null for versions from the snapshot. ``valid_to`` is exclusive, and null for current versions.
    """
    versions = build_versions(snapshot, changes, feed, tracked_columns)
    window = SlicedWindow.fit(versions, [feed.key], [feed.time])
    deduplicated = window.assign(
        get_latest_rows(versions, [feed.key, feed.time], [feed.sequence])
    )
    state = F.col("state")
    transitions = window.scan(deduplicated, _before=lag_value(state)).filter(
        ~state.eqNullSafe(F.col("_before"))
    )
    periods = window.scan(
        transitions,
        valid_to=lead_value(feed.time),
        version_no=running_count(state.isNotNull()),
    )
    return periods.filter(state.isNotNull()).select(
        feed.key,
        "version_no",
        "state.*",
        column(feed.time).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
