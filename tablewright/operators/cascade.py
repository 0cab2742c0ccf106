"""Multi-table deletes that follow foreign key ``ON DELETE`` rules. Each table's first column is its row ID."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import any_of, column, all_not_null, alias_columns
from tablewright.operators.joins import lookup_join, semi_join
from tablewright.operators.sets import union_all
from tablewright.workspace import materialize, materialize_with_metrics, release


class OnDelete(Enum):
    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set null"


@dataclass(frozen=True)
class Reference:
    """A foreign key from ``table.column`` to the ID column of ``parent``."""

    table: str
    column: str
    parent: str
    on_delete: OnDelete


class DeletePlan:
    """The effects of deleting the rows that match each table's predicate in ``delete_conditions``.

    A delete is rejected for any row referenced by a ``RESTRICT`` foreign key. Cascades may have any depth and
    contain cycles. They are resolved using only IDs, and the input tables are never modified.
    """

    def __init__(
        self,
        database: Mapping[str, DataFrame],
        references: Sequence[Reference],
        delete_conditions: Mapping[str, Column],
    ):
        self.database = database
        self.references = references
        restricted_tables = {
            reference.parent for reference in self._with_rule(OnDelete.RESTRICT)
        }
        if conflicts := restricted_tables & {
            reference.table for reference in self._with_rule(OnDelete.CASCADE)
        }:
            raise ValueError(
                f"a cascade can't lead into a table whose rows are restricted: {', '.join(sorted(conflicts))}"
            )
        self._refused: dict[str, DataFrame] = {}
        self._deleted: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}
        for table, condition in delete_conditions.items():
            self._delete(
                table,
                self._permitted(table, _select_ids(database[table].filter(condition))),
            )

    @property
    def changed_tables(self) -> list[str]:
        """The names of tables in which rows may be deleted or foreign keys set to null."""
        propagating_references = self._with_rule(OnDelete.CASCADE) + self._with_rule(
            OnDelete.SET_NULL
        )
        child_tables = {
            reference.table
            for reference in propagating_references
            if reference.parent in self._deleted
        }
        return sorted(child_tables.union(self._deleted))

    def remaining(self, table: str) -> DataFrame:
        """Return the table with deleted rows removed and foreign keys to deleted rows set to null."""
        df, is_deleted, set_null_conditions = self._marked(table)
        updates = {
            name: F.when(~is_cleared, column(name))
            for name, is_cleared in set_null_conditions.items()
        }
        return (
            df.filter(~is_deleted)
            .withColumns(updates)
            .select(*map(column, self.database[table].columns))
        )

    def report(self) -> DataFrame:
        """Return ``action``, ``row_count`` and ``cleared_columns`` per affected ``table_name`` and ``row_id``."""
        reports = []
        for table in self.changed_tables:
            df, is_deleted, set_null_conditions = self._marked(table)
            cleared_columns = F.concat_ws(
                ",",
                *(
                    F.when(is_cleared, name)
                    for name, is_cleared in set_null_conditions.items()
                ),
            )
            affected_rows = df.filter(is_deleted | any_of(set_null_conditions.values()))
            action = F.when(is_deleted, "deleted").otherwise("cleared")
            reports.append(
                _report_rows(
                    table, affected_rows, action, F.when(~is_deleted, cleared_columns)
                )
            )
        for table, rejected_ids in self._refused.items():
            reports.append(
                _report_rows(table, rejected_ids, F.lit("refused"), F.lit(None))
            )
        counts = (
            union_all(reports)
            .groupBy("table_name", "row_id", "action", "cleared_columns")
            .count()
        )
        return counts.select(
            "table_name",
            "row_id",
            "action",
            F.col("count").alias("row_count"),
            "cleared_columns",
        )

    def _with_rule(self, rule: OnDelete) -> list[Reference]:
        return [
            reference for reference in self.references if reference.on_delete == rule
        ]

    def _permitted(self, table: str, requested_ids: DataFrame) -> DataFrame:
        restrict_references = [
            reference
            for reference in self._with_rule(OnDelete.RESTRICT)
            if reference.parent == table
        ]
        if not restrict_references:
            return requested_ids
        referenced_ids = union_all(
            self.database[reference.table].select(column(reference.column).alias("id"))
            for reference in restrict_references
        )
        self._refused[table] = materialize(
            semi_join(requested_ids, referenced_ids, ["id"])
        )
        return requested_ids.join(self._refused[table], "id", "left_anti")

    def _delete(self, table: str, ids: DataFrame) -> None:
        """Mark ``ids`` as deleted and cascade any new deletes to child tables that are themselves referenced."""
        cascades = [
            reference
            for reference in self._with_rule(OnDelete.CASCADE)
            if reference.parent == table
        ]
        self_references = [
            reference for reference in cascades if reference.table == table
        ]
        ids = ids.union(self._deleted.get(table, ids.limit(0))).distinct()
        for reference in self_references:
            ids = _with_descendants(
                _reference_edges(self.database[table], reference), ids
            )
        self._deleted[table], metrics = materialize_with_metrics(
            ids, count=F.count("*")
        )
        if metrics["count"] == self._counts.get(table):
            return
        self._counts[table] = metrics["count"]
        parent_tables = {reference.parent for reference in self.references}
        for reference in cascades:
            if reference.table in parent_tables and [reference] != self_references:
                edges = _reference_edges(self.database[reference.table], reference)
                self._delete(
                    reference.table,
                    _select_ids(
                        semi_join(
                            edges, self._deleted[table].toDF("parent"), ["parent"]
                        )
                    ),
                )

    def _marked(self, table: str) -> tuple[DataFrame, Column, dict[str, Column]]:
        """Return the table with delete flags joined, its delete predicate and a predicate per ``SET NULL`` column."""
        df = source_df = self.database[table]
        table_references = [
            reference for reference in self.references if reference.table == table
        ]
        if table in self._deleted:
            id_reference = Reference(
                table, source_df.columns[0], table, OnDelete.CASCADE
            )
            table_references = [
                id_reference,
                *(
                    reference
                    for reference in table_references
                    if reference.on_delete == OnDelete.SET_NULL
                ),
            ]
        conditions_by_rule = {rule: {} for rule in OnDelete}
        for index, reference in enumerate(table_references):
            if (
                reference.parent in self._deleted
                and reference.on_delete != OnDelete.RESTRICT
            ):
                deleted_ids = (
                    self._deleted[reference.parent]
                    .toDF(reference.column)
                    .withColumn(f"_gone{index}", F.lit(True))
                )
                df = lookup_join(
                    df, deleted_ids, [reference.column], sample_from=source_df
                )
                conditions_by_rule[reference.on_delete][reference.column] = (
                    all_not_null(f"_gone{index}")
                )
        return (
            df,
            any_of(conditions_by_rule[OnDelete.CASCADE].values()),
            conditions_by_rule[OnDelete.SET_NULL],
        )


def _select_ids(df: DataFrame) -> DataFrame:
    return df.select(column(df.columns[0]).alias("id"))


def _reference_edges(df: DataFrame, reference: Reference) -> DataFrame:
    return df.select(*alias_columns({"id": df.columns[0], "parent": reference.column}))


def _report_rows(
    table: str, df: DataFrame, action: Column, cleared_columns: Column
) -> DataFrame:
    report_columns = {
        "table_name": F.lit(table),
        "row_id": df.columns[0],
        "action": action,
        "cleared_columns": cleared_columns,
    }
    return df.select(*alias_columns(report_columns))


def _with_descendants(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Return ``ids`` and their descendants by pointer jumping, doubling the depth each iteration until convergence."""
    state = edges.join(ids.withColumn("hit", F.lit(True)), "id", "left").fillna(
        {"hit": False}
    )
    reached_count = None
    previous_state = state
    while True:
        materialized, metrics = materialize_with_metrics(
            state, reached=F.count_if("hit")
        )
        release(previous_state)
        if metrics["reached"] == reached_count:
            return materialized.filter("hit").select("id")
        previous_state = materialized
        reached_count = metrics["reached"]
        with_ancestors = lookup_join(
            materialized.filter("NOT hit"),
            materialized.toDF("parent", "further", "hit_above"),
            ["parent"],
            "inner",
        )
        state = materialized.filter("hit").union(
            with_ancestors.select("id", "further", "hit_above")
        )
