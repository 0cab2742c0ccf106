"""A persisted daily summary, updated incrementally from successive extracts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import any_of, column, all_not_null
from tablewright.functions.dates import timestamp_ntz_literal, to_day, start_of_month
from tablewright.functions.numbers import widen_decimal
from tablewright.session import run_concurrently
from tablewright.sources.tables import StoredTable
from tablewright.workspace import create_scratch_dir

Period = tuple[datetime, datetime]

_OPEN_END = datetime.max
_ALL_TIME = (datetime.min, _OPEN_END)
_ONE_MICROSECOND = timedelta(microseconds=1)


@dataclass
class DailySummary:
    """Maintain ``entry_count``, ``total`` and ``last_arrival`` per group and ``day`` of ``time``.

    An increment contains all rows that arrived in a period. Duplicates of a ``key`` share the same ``arrival``, so
    they belong to the same increment. Rows with a null ``time`` go to the ``quarantine`` table. Each table commits
    its loaded periods atomically with its rows and ingests only what is missing, so loads are idempotent:
    increments may overlap, be replayed or be interrupted.
    """

    spark: SparkSession
    folder: str
    key: str
    time: str
    arrival: str
    by: Sequence[str]
    amount: str

    def load(
        self,
        extract: DataFrame,
        start: datetime,
        end: datetime,
        open_from: datetime | None = None,
    ) -> None:
        """Merge the rows whose arrival time is in ``[start, end)``.

        ``extract`` must be complete for that period, except that more rows may follow with an arrival at or after
        ``open_from``. Keys in that open period are persisted so that later loads can deduplicate against them. Only
        the month partitions affected by the rows, whether on time or late-arriving, are rewritten.
        """
        closed_period = (start, open_from or end)
        tasks = [
            partial(task, extract, (start, end), closed_period)
            for task in (self._summarize, self._set_aside)
        ]
        run_concurrently(self.spark, *tasks)

    def catch_up(self, entries: DataFrame) -> None:
        """Load all rows that have arrived in ``entries`` since the last load, one calendar month at a time.

        The monthly extracts are staged in a single pass to avoid a full table scan per increment. Columns that
        the summary doesn't need are set to null, except in rows that will be quarantined.
        """
        required_columns = {self.key, self.time, self.arrival, self.amount, *self.by}
        pruned_columns = {
            name: F.when(F.isnull(self.time), column(name))
            for name in entries.columns
            if name not in required_columns
        }
        tables = (self._summary(), self._quarantine())
        missing_periods = [
            period
            for table in tables
            for period in _subtract_periods(_ALL_TIME, _get_loaded_periods(table))
        ]
        pending = entries.filter(self._arrived_in(missing_periods)).withColumns(
            pruned_columns
        )
        staging_table = StoredTable(
            self.spark, f"{create_scratch_dir(self.spark)}/extracts", "_month"
        )
        observation = Observation()
        observed = pending.observe(
            observation, F.max(self.arrival).cast("string").alias("arrival")
        )
        staging_table.replace(
            observed.withColumn("_month", start_of_month(self.arrival))
        )

        months = sorted(staging_table.partitions())
        if not months:
            self.load(entries, datetime.min, datetime.min)
            return
        # The last month may be incomplete, and more rows may arrive with its latest arrival timestamp.
        open_from = min(
            datetime.fromisoformat(observation.get["arrival"]),
            _OPEN_END - _ONE_MICROSECOND,
        )
        period_ends = [
            *map(datetime.fromisoformat, months[1:]),
            open_from + _ONE_MICROSECOND,
        ]
        for month, end in zip(months, period_ends):
            self.load(
                staging_table.read([month]).drop("_month"),
                datetime.fromisoformat(month),
                end,
                min(end, open_from),
            )

    def read(self) -> DataFrame:
        return self._summary().read().drop("month")

    def quarantined(self) -> DataFrame:
        return self._quarantine().read()

    def loaded_periods(self) -> list[Period]:
        return _get_loaded_periods(self._summary())

    def _summary(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/summary", partition_by="month")

    def _quarantine(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/quarantine")

    def _summarize(
        self, extract: DataFrame, period: Period, closed_period: Period
    ) -> None:
        table = self._summary()
        missing_periods = _subtract_periods(period, _get_loaded_periods(table))
        if table.exists and not missing_periods:
            return
        entries = extract.filter(
            self._arrived_in(missing_periods) & all_not_null(self.time)
        ).select(
            self.key,
            *self.by,
            to_day(self.time).alias("day"),
            start_of_month(self.time).alias("month"),
            column(self.amount).alias("total"),
            column(self.arrival).alias("last_arrival"),
        )
        entries = self._not_yet_counted(
            entries,
            table.version,
            closed_period[1] if closed_period != period else None,
        )
        partial_totals = (
            entries.distinct()
            .withColumns({"entry_count": F.lit(1), "total": widen_decimal("total")})
            .drop(self.key)
        )
        affected_partitions = table.partitions_of(entries) if table.exists else set()
        if affected_partitions:
            partial_totals = partial_totals.unionByName(table.read(affected_partitions))
        merged = partial_totals.groupBy("month", "day", *self.by).agg(
            F.sum("entry_count").alias("entry_count"),
            F.sum("total").alias("total"),
            F.max("last_arrival").alias("last_arrival"),
        )
        table.replace_partitions(
            merged, affected_partitions, _build_load_metadata(table, closed_period)
        )

    def _not_yet_counted(
        self, entries: DataFrame, version: int, open_from: datetime | None
    ) -> DataFrame:
        """Drop rows whose keys were already counted in an open period, and persist this load's open-period keys.

        Keys are partitioned by the summary version that will include them and apply only once it is committed.
        """
        table = StoredTable(
            self.spark, f"{self.folder}/open_keys", partition_by="version"
        )
        next_version = str(version + 1)
        if committed_versions := table.partitions() - {next_version}:
            entries = entries.join(
                table.read(committed_versions), self.key, "left_anti"
            )
        if open_from or next_version in table.partitions():
            open_keys = (
                entries.filter(
                    F.col("last_arrival")
                    >= timestamp_ntz_literal(open_from or _OPEN_END)
                )
                .select(self.key)
                .distinct()
            )
            table.append(
                open_keys.withColumn("version", F.lit(next_version)),
                instead_of=[next_version],
            )
        return entries

    def _set_aside(
        self, extract: DataFrame, period: Period, closed_period: Period
    ) -> None:
        table = self._quarantine()
        missing_periods = _subtract_periods(period, _get_loaded_periods(table))
        if missing_periods or not table.exists:
            invalid_rows = extract.filter(
                self._arrived_in(missing_periods) & column(self.time).isNull()
            ).distinct()
            if table.exists:
                invalid_rows = invalid_rows.join(
                    table.read().filter(self._arrived_in(missing_periods)),
                    self.key,
                    "left_anti",
                )
            table.append(
                invalid_rows.select(*extract.columns),
                _build_load_metadata(table, closed_period),
            )

    def _arrived_in(self, periods: Sequence[Period]) -> Column:
        arrival = column(self.arrival)
        return any_of(
            (arrival >= timestamp_ntz_literal(start))
            & ((arrival < timestamp_ntz_literal(end)) | (end == _OPEN_END))
            for start, end in periods
        )


def _get_loaded_periods(table: StoredTable) -> list[Period]:
    return [
        tuple(map(datetime.fromisoformat, period))
        for period in table.notes.get("loaded", [])
    ]


def _build_load_metadata(table: StoredTable, closed_period: Period) -> dict:
    new_periods = _subtract_periods(closed_period, _get_loaded_periods(table))
    return {
        "loaded": [
            (start.isoformat(), end.isoformat())
            for start, end in sorted([*_get_loaded_periods(table), *new_periods])
        ]
    }


def _subtract_periods(period: Period, loaded_periods: Sequence[Period]) -> list[Period]:
    """Return the parts of ``period`` not covered by ``loaded_periods``, which must be sorted and disjoint."""
    start, end = period
    missing_periods = []
    for loaded_start, loaded_end in [*loaded_periods, (end, end)]:
        if start < min(loaded_start, end):
            missing_periods.append((start, min(loaded_start, end)))
        start = max(start, loaded_end)
    return missing_periods
