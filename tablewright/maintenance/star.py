"""Load a feed into a fact table and dimension tables with stable, consecutive surrogate keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import start_of_month
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordered import SlicedWindow, running_count
from tablewright.session import run_concurrently
from tablewright.sources.tables import StoredTable
from tablewright.workspace import materialize_with_metrics, release, create_scratch_dir


@dataclass(frozen=True)
class KeyedDimension:
    """Dimension table ``name``, mapping the natural key ``columns`` to the surrogate ``key``. Matching is null-safe."""

    name: str
    key: str
    columns: Sequence[str]
    master: DataFrame | None = None
    """Master data that seeds the dimension. If set, unknown members become placeholders with null attributes."""


@dataclass
class StarSchema:
    """Manages the dimension tables and ``facts`` table in ``folder``. Rows sharing a ``key`` must be exact duplicates.

    Dimension members are written before the facts that reference them, and only missing rows are inserted. A batch
    can therefore be replayed, extended or interrupted without changing any surrogate key.
    """

    spark: SparkSession
    folder: str
    key: str
    arrival: str
    dimensions: Sequence[KeyedDimension]

    def catch_up(self, feed: DataFrame) -> None:
        """Load each arrival month whose row count has changed, oldest first."""
        for dimension in self.dimensions:
            if dimension.master is not None and not self.table(dimension.name).exists:
                self._number(
                    dimension,
                    dimension.master.withColumn("is_placeholder", F.lit(False)),
                )
        feed, loaded_counts = (
            feed.withColumn("arrival_month", start_of_month(self.arrival)),
            self._facts().notes,
        )
        month_col = F.col("arrival_month").cast("string")
        pending = {
            month: count
            for month, count in feed.groupBy(month_col).count().collect()
            if loaded_counts.get(month) != count
        }
        if not pending and not self._facts().exists:
            self.load(feed, None)
        staging_table = StoredTable(
            self.spark, f"{create_scratch_dir(self.spark)}/extracts", "arrival_month"
        )
        staging_table.replace(feed.filter(month_col.isin(list(pending))))
        for month in sorted(pending):
            self.load(staging_table.read([month]), month, {month: pending[month]})

    def load(
        self, batch: DataFrame, month: str | None, metadata: dict | None = None
    ) -> None:
        """Insert the new dimension members and facts for one ``arrival_month``."""
        run_concurrently(
            self.spark,
            *(
                partial(self._add_members, dimension, batch)
                for dimension in self.dimensions
            ),
        )
        table = self._facts()
        facts = batch.dropDuplicates([self.key])
        if month in table.partitions():
            facts = facts.join(table.read([month]), self.key, "left_anti")
        for dimension in self.dimensions:
            natural_key = F.struct(*dimension.columns).alias("_member")
            key_lookup = (
                self.table(dimension.name).read().select(natural_key, dimension.key)
            )
            facts = lookup_join(
                facts.select("*", natural_key),
                key_lookup,
                ["_member"],
                sample_from=batch.select(natural_key),
            )
            facts = facts.drop("_member", *dimension.columns)
        table.append(facts, metadata)

    def read(self) -> DataFrame:
        """Return the fact table joined to all of its dimensions."""
        denormalized = facts = self._facts().read()
        for dimension in self.dimensions:
            denormalized = lookup_join(
                denormalized,
                self.table(dimension.name).read(),
                [dimension.key],
                sample_from=facts,
            )
        return denormalized

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def _facts(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/facts", "arrival_month")

    def _add_members(self, dimension: KeyedDimension, batch: DataFrame) -> None:
        table = self.table(dimension.name)
        new_members = batch.select(*dimension.columns).distinct()
        if table.exists:
            new_members = new_members.subtract(table.read().select(*dimension.columns))
        if dimension.master is not None:
            new_members = dimension.master.limit(0).unionByName(
                new_members, allowMissingColumns=True
            )
            new_members = new_members.withColumn("is_placeholder", F.lit(True))
        self._number(dimension, new_members)

    def _number(self, dimension: KeyedDimension, members: DataFrame) -> None:
        table = self.table(dimension.name)
        members, metrics = materialize_with_metrics(members, count=F.count("*"))
        if metrics["count"] or not table.exists:
            existing_count = table.notes.get("members", 0)
            ranked = SlicedWindow.fit(members, [], dimension.columns).scan(
                members, _place=running_count()
            )
            keyed_members = ranked.select(
                (F.col("_place") + existing_count).alias(dimension.key),
                *members.columns,
            )
            table.append(keyed_members, {"members": existing_count + metrics["count"]})
        release(members)
