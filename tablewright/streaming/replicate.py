"""Replicate a table from its change data capture (CDC) feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tablewright.operators.changes import (
    ChangeFeed,
    apply_changes,
    live_rows,
    start_tracking,
)
from tablewright.operators.ranking import get_latest_rows
from tablewright.operators.skew import estimate_input_bytes
from tablewright.streaming.job import StreamJob, for_each_batch


@dataclass
class CdcReplicationJob(StreamJob):
    """Maintains a replica from an initial ``snapshot`` and a feed whose changes may be out of order or duplicated.

    Each batch appends its latest change per key to the ``recent`` table. Once that reaches ``fold_share`` of the size
    of the base table ``rows``, it is merged in, keeping rewrite cost proportional to the change volume. Every row
    tracks its last applied change, so batches and merges are idempotent.
    """

    snapshot: DataFrame
    feed: ChangeFeed
    fold_share: float = 0.25

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        base_table = self.table("rows")
        if not base_table.exists:
            base_table.replace(start_tracking(self.snapshot, self.feed))
        return {"rows": for_each_batch(stream, self._apply)}

    def result(self) -> DataFrame:
        return live_rows(self._current())

    def _current(self) -> DataFrame:
        base_df = self.table("rows").read()
        changelog = self.table("recent")
        return (
            apply_changes(base_df, changelog.read(), self.feed)
            if changelog.notes.get("pending")
            else base_df
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        base_table = self.table("rows")
        changelog = self.table("recent")
        latest_changes = get_latest_rows(
            changes, [self.feed.key], [self.feed.time, self.feed.sequence]
        )
        changelog.append(latest_changes, {"pending": True})
        if estimate_input_bytes(
            changelog.read()
        ) >= self.fold_share * estimate_input_bytes(base_table.read()):
            base_table.replace(self._current())
            changelog.replace(latest_changes.limit(0), {"pending": False})
