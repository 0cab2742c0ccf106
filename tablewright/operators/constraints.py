"""Validate existing data against declared database constraints.

As in SQL, nulls pass every rule except :class:`NotNull`. Key constraints first compute the violating keys
from the key columns alone. Each table's full rows are then scanned once for all of its rules. A bit set of
the violating keys prefilters the rows, so only candidate violations are shuffled.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import SchemaError
from tablewright.functions.columns import any_of, column, all_not_null
from tablewright.functions.json_values import to_json_with_nulls
from tablewright.operators.joins import lookup_join
from tablewright.operators.sets import union_all
from tablewright.operators.skew import is_small, key_hash, prepare_for_reuse
from tablewright.workspace import materialize

Database = Mapping[str, DataFrame]

_BIT_SET_WORDS = 1 << 22


@dataclass(frozen=True)
class Rule(ABC):
    name: str
    table: str
    columns: Mapping[str, str]
    """The columns that the rule applies to, mapped to their expected types."""

    def needs(self) -> list[tuple[str, str, str]]:
        """Return the table, name and type of each column that the rule requires."""
        return [
            (self.table, name, data_type) for name, data_type in self.columns.items()
        ]


class _RowRule(Rule):
    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""


class NotNull(_RowRule):
    def is_broken(self) -> Column:
        return ~all_not_null(*self.columns)


@dataclass(frozen=True)
class Check(_RowRule):
    condition: str
    """A SQL condition that must not be false."""

    def is_broken(self) -> Column:
        return ~F.expr(self.condition)


class _KeyRule(Rule):
    @abstractmethod
    def offending_keys(self, database: Database) -> DataFrame:
        """Return the distinct key values that violate the rule."""


class Unique(_KeyRule):
    """Uniqueness constraint. Every row with a duplicate key fails, including the first occurrence."""

    def offending_keys(self, database: Database) -> DataFrame:
        counts = (
            database[self.table].groupBy(*self.columns).agg(F.count("*").alias("_rows"))
        )
        return counts.filter(F.col("_rows") > 1).drop("_rows")


@dataclass(frozen=True)
class ForeignKey(_KeyRule):
    parent: str
    parent_columns: Sequence[str]

    def needs(self) -> list[tuple[str, str, str]]:
        parent_types = zip(self.parent_columns, self.columns.values(), strict=True)
        return [
            *super().needs(),
            *((self.parent, name, data_type) for name, data_type in parent_types),
        ]

    def offending_keys(self, database: Database) -> DataFrame:
        keys = list(self.columns)
        parent_keys = database[self.parent].select(*self.parent_columns).toDF(*keys)
        return (
            database[self.table]
            .select(*keys)
            .distinct()
            .join(parent_keys, keys, "left_anti")
        )


def require_columns(database: Database, rules: Sequence[Rule]) -> None:
    """Raise a single :class:`SchemaError` listing every required column that is missing or has the wrong type."""
    actual_types = {
        (table, name): data_type
        for table, df in database.items()
        for name, data_type in df.dtypes
    }
    errors = [
        f"{rule.name} needs {table}.{name} as {expected}, found {actual_types.get((table, name), 'no such column')}"
        for rule in rules
        for table, name, expected in rule.needs()
        if actual_types.get((table, name)) != expected
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def find_violations(database: Database, rules: Sequence[Rule]) -> DataFrame:
    """Return each failing row once per violated rule: ``rule_name``, ``table_name`` and the ``row`` as JSON."""
    require_columns(database, rules)
    dfs = []
    for table, table_rules in _group_rules_by_table(rules).items():
        flags = {f"_fails{index}": rule for index, rule in enumerate(table_rules)}
        df = database[table]
        row_json = to_json_with_nulls(F.struct(*map(column, df.columns))).alias("row")
        violated = F.array_compact(
            F.array(*(F.when(F.col(flag), rule.name) for flag, rule in flags.items()))
        )
        failed_df = _flag_violations(df, flags, database).filter(
            any_of(map(F.col, flags))
        )
        dfs.append(
            failed_df.select(
                F.explode(violated).alias("rule_name"),
                F.lit(table).alias("table_name"),
                row_json,
            )
        )
    return union_all(dfs)


def _flag_violations(
    df: DataFrame, flags: Mapping[str, Rule], database: Database
) -> DataFrame:
    """Return the candidate rows with one flag column per rule, true where the row violates that rule."""
    large_key_sets = {}
    for flag, rule in flags.items():
        if isinstance(rule, _RowRule):
            df = df.withColumn(flag, rule.is_broken())
        elif is_small(keys_df := prepare_for_reuse(rule.offending_keys(database))):
            df = lookup_join(df, keys_df.withColumn(flag, F.lit(True)), keys_df.columns)
        else:
            df, large_key_sets[flag] = _flag_candidate_rows(df, keys_df, flag), keys_df
    if not large_key_sets:
        return df
    df = candidates = materialize(
        df.filter(any_of(map(F.col, flags))).drop(*large_key_sets)
    )
    for flag, keys_df in large_key_sets.items():
        df = lookup_join(
            df,
            keys_df.withColumn(flag, F.lit(True)),
            keys_df.columns,
            sample_from=candidates,
        )
    return df


def _flag_candidate_rows(df: DataFrame, keys_df: DataFrame, flag: str) -> DataFrame:
    """Flag rows whose key is in ``keys_df`` using a bit set small enough to broadcast. May give false positives."""
    position = F.pmod(key_hash(keys_df.columns), F.lit(64 * _BIT_SET_WORDS))
    word = F.shiftright(position, 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
    bit_set = keys_df.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    joined = df.join(F.broadcast(bit_set), word == F.col("_word"), "left")
    return joined.withColumn(flag, F.col("_bits").bitwiseAND(bit) != 0).drop(
        "_word", "_bits"
    )


def build_scorecard(
    database: Database, rules: Sequence[Rule], violations: DataFrame
) -> DataFrame:
    """Return ``checked_rows`` and ``failed_rows`` for each rule, given the output of :func:`find_violations`."""
    dfs = [
        violations.select(
            "rule_name",
            "table_name",
            F.lit(0).alias("checked"),
            F.lit(1).alias("failed"),
        )
    ]
    for table, table_rules in _group_rules_by_table(rules).items():
        rule_names = F.explode(F.lit([rule.name for rule in table_rules])).alias(
            "rule_name"
        )
        count_df = database[table].agg(F.count("*").alias("checked"))
        dfs.append(
            count_df.select(
                rule_names,
                F.lit(table).alias("table_name"),
                "checked",
                F.lit(0).alias("failed"),
            )
        )
    totals = [
        F.sum("checked").alias("checked_rows"),
        F.sum("failed").alias("failed_rows"),
    ]
    return union_all(dfs).groupBy("rule_name", "table_name").agg(*totals)


def _group_rules_by_table(rules: Sequence[Rule]) -> dict[str, list[Rule]]:
    grouped: dict[str, list[Rule]] = {}
    for rule in rules:
        grouped.setdefault(rule.table, []).append(rule)
    return grouped
