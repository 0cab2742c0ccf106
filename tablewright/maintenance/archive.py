"""Move old rows from a live table to an archive partitioned by month."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.errors import TableStateError, VerificationError
from tablewright.functions.columns import column
from tablewright.functions.dates import timestamp_ntz_literal, start_of_month
from tablewright.operators.compare import fingerprint
from tablewright.sources.tables import StoredTable


@dataclass
class Archiver:
    """Manages the ``live`` and ``archive`` tables. The live table starts from ``original``, which is never modified.

    A move takes two commits. Rows are committed to the archive after being read back and verified, and only then
    deleted from the live table. If a run stops between the two, the next run detects this and completes the move.
    """

    spark: SparkSession
    folder: str
    original: DataFrame
    time: str

    def move(self, cutoff: date) -> None:
        """Archive rows older than ``cutoff``. Rows with a null timestamp stay in the live table."""
        self._release_archived_rows()
        self._copy_to_archive(str(cutoff))
        self._release_archived_rows()

    def live_table(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/live")

    def archive_table(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/archive", partition_by="month")

    def live_rows(self) -> DataFrame:
        live = self.live_table()
        return live.read() if live.exists else self.original

    def archived_rows(self) -> DataFrame:
        return self.archive_table().read().drop("month")

    def _copy_to_archive(self, cutoff: str) -> None:
        rows_to_archive = self.live_rows().filter(self._is_before(cutoff))
        if self.archive_table().exists and rows_to_archive.isEmpty():
            return

        def verify_fingerprint(written_rows: DataFrame) -> None:
            expected, actual = (
                fingerprint(rows_to_archive)
                .union(fingerprint(written_rows.drop("month")))
                .collect()
            )
            if expected != actual:
                raise VerificationError(
                    f"the archive should have received {expected}, but holds {actual}"
                )

        metadata = {"cutoff": cutoff, "from_live_version": self.live_table().version}
        self.archive_table().append(
            rows_to_archive.withColumn("month", start_of_month(self.time)),
            metadata,
            verify=verify_fingerprint,
        )

    def _release_archived_rows(self) -> None:
        live = self.live_table()
        archive = self.archive_table()
        if live.notes.get("archive_version", 0) == archive.version:
            return
        if live.version != archive.notes["from_live_version"]:
            raise TableStateError(
                "the live table was changed in the middle of a move to the archive"
            )
        is_retained = (
            ~self._is_before(archive.notes["cutoff"]) | column(self.time).isNull()
        )
        live.replace(
            self.live_rows().filter(is_retained), {"archive_version": archive.version}
        )

    def _is_before(self, cutoff: str) -> Column:
        return column(self.time) < timestamp_ntz_literal(cutoff)
