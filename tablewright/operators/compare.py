"""Diff, reconcile and upsert two versions of a table by key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import DuplicateKeyError, SchemaError
from tablewright.functions.columns import (
    ColumnOrName,
    all_of,
    column,
    alias_columns,
    make_struct,
)
from tablewright.functions.text import lower_ascii
from tablewright.operators.sets import union_all

_MAX_EXAMPLES = 5


def require_unique(keys: Sequence[str], **tables: DataFrame) -> None:
    """Raise :class:`DuplicateKeyError`, with a few examples, if any of the tables has duplicate keys."""
    keys_df = union_all(
        df.select(F.lit(name).alias("table"), *keys) for name, df in tables.items()
    )
    duplicates = (
        keys_df.groupBy("table", *keys)
        .agg(F.count("*").alias("times"))
        .filter(F.col("times") > 1)
    )
    examples = [row.asDict() for row in duplicates.take(_MAX_EXAMPLES)]
    if examples:
        raise DuplicateKeyError(
            f"({', '.join(keys)}) must be unique, but found {examples}"
        )


@dataclass(frozen=True)
class ColumnMatch:
    """Sorted names of the non-key columns common to two tables and of the columns exclusive to each."""

    shared: list[str]
    only_old: list[str]
    only_new: list[str]


def match_columns(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> ColumnMatch:
    """Match columns by name. Raises :class:`SchemaError` on a missing key column or a type mismatch."""
    old_types = dict(old.dtypes)
    new_types = dict(new.dtypes)
    shared = old_types.keys() & new_types.keys()
    if missing := sorted(set(keys) - shared):
        raise SchemaError(f"both tables need the key columns {missing}")
    conflicts = {
        name: (old_types[name], new_types[name])
        for name in shared
        if old_types[name] != new_types[name]
    }
    if conflicts:
        raise SchemaError(f"shared columns have conflicting types: {conflicts}")
    return ColumnMatch(
        sorted(shared - set(keys)),
        sorted(old_types.keys() - shared),
        sorted(new_types.keys() - shared),
    )


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a row-level diff over the shared columns. Keys must be unique on both sides.

    ``change_type`` is added, removed or changed, ``changed_columns`` lists the columns that differ, and the structs
    ``old`` and ``new`` hold the compared values.
    """
    value_columns = match_columns(old, new, keys).shared
    old_row, new_row = F.col("old"), F.col("new")
    change_type = (
        F.when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(_differs(name), name) for name in value_columns)
    )
    return (
        _join_old_and_new(old, new, keys, value_columns, "full")
        .filter(~old_row.eqNullSafe(new_row))
        .withColumns(
            {
                "change_type": change_type,
                "changed_columns": F.when(change_type == "changed", changed_columns),
            }
        )
    )


def diff_cells(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed cell for keys in both tables: ``column_name``, ``old_value``, ``new_value``.

    ``cosmetic`` flags values that differ only in leading or trailing spaces or ASCII case.
    """
    value_columns = match_columns(old, new, keys).shared

    def cell_diff(name: str) -> Column:
        before, after = (F.col(side)[name].cast("string") for side in ("old", "new"))
        return F.when(
            _differs(name),
            make_struct(column_name=F.lit(name), old_value=before, new_value=after),
        )

    is_cosmetic = lower_ascii(F.trim("old_value")) == lower_ascii(F.trim("new_value"))
    return (
        _join_old_and_new(old, new, keys, value_columns, "inner")
        .filter(F.col("old") != F.col("new"))
        .select(*keys, F.inline(F.array(*map(cell_diff, value_columns))))
        .filter(F.col("column_name").isNotNull())
        .withColumn("cosmetic", F.coalesce(is_cosmetic, F.lit(False)))
    )


def apply_diff(old: DataFrame, diff_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the result of :func:`diff_rows` to ``old``. Columns that were not compared keep their values."""
    changes = diff_df.select(
        *keys, "new.*", (F.col("change_type") == "removed").alias("_removed")
    )
    return (
        upsert(old, changes, keys)
        .filter(~F.col("_removed").eqNullSafe(True))
        .drop("_removed")
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert or update rows by key, matching columns by name. Keys must be unique in ``source``.

    Source values overwrite target values even when null. Columns only in ``target`` keep their values, and
    columns only in ``source`` are appended to the schema.
    """
    match_columns(target, source, keys)
    row = F.col("_incoming")
    source_structs = source.select(
        F.struct(*map(column, source.columns)).alias("_incoming")
    )
    joined = target.join(
        source_structs, all_of(column(key).eqNullSafe(row[key]) for key in keys), "full"
    )
    existing = {name: column(name) for name in target.columns}
    updated = {
        name: F.when(row.isNotNull(), row[name]).otherwise(existing.get(name))
        for name in source.columns
    }
    return joined.select(
        *(value.alias(name) for name, value in {**existing, **updated}.items())
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and a ``checksum`` that is sensitive to duplicates but not to row order."""
    return df.agg(
        F.count("*").alias("row_count"), F.sum(_row_hash(df.columns)).alias("checksum")
    )


def compare_by_checksum(
    old: DataFrame, new: DataFrame, partition_by: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Compare two copies of a table, returning ``old_rows``, ``new_rows`` and ``is_equal`` for each partition.

    The shared columns are compared using a sum of 64-bit row hashes. Only the aggregates are shuffled, so finding
    the partitions that need a full :func:`diff_rows` costs just one scan.
    """
    row_hash = _row_hash(match_columns(old, new, []).shared)
    signed_hashes = union_all(
        df.select(
            *alias_columns(partition_by),
            F.lit(sign).alias("_sign"),
            (row_hash * sign).alias("_hash"),
        )
        for df, sign in ((old, -1), (new, 1))
    )
    return signed_hashes.groupBy(*partition_by).agg(
        F.count_if(F.col("_sign") < 0).alias("old_rows"),
        F.count_if(F.col("_sign") > 0).alias("new_rows"),
        (F.sum("_hash") == 0).alias("is_equal"),
    )


def _row_hash(columns: Sequence[str]) -> Column:
    # Spark's hash functions skip nulls, so (1, null) and (null, 1) would collide without the null flags.
    hash_inputs = [
        expr
        for name in sorted(columns)
        for expr in (column(name), column(name).isNull())
    ]
    return F.xxhash64(*hash_inputs).cast("decimal(28,0)")


def _join_old_and_new(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    how: str,
) -> DataFrame:
    def pack_row(df: DataFrame, side: str) -> DataFrame:
        values = F.struct(*map(column, columns)).alias(side)
        return df.select(*(column(key).alias(f"_{side}_{key}") for key in keys), values)

    key_pairs = {key: (column(f"_old_{key}"), column(f"_new_{key}")) for key in keys}
    joined = pack_row(old, "old").join(
        pack_row(new, "new"),
        all_of(a.eqNullSafe(b) for a, b in key_pairs.values()),
        how,
    )
    return joined.select(
        *(F.coalesce(*pair).alias(key) for key, pair in key_pairs.items()), "old", "new"
    )


def _differs(name: str) -> Column:
    return ~F.col("old")[name].eqNullSafe(F.col("new")[name])
