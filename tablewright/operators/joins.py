"""Equi-joins and range joins that handle skewed join keys."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, all_of, column, all_not_null
from tablewright.operators.search import Cuts
from tablewright.operators.skew import hot_keys, is_small, key_hash, can_broadcast

SALT = "_salt"

_BAND_CELLS = 1024
_SALT_HASH_TYPES = ("int", "bigint", "timestamp", "timestamp_ntz")


def lookup_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``other`` to ``df`` using the join keys ``on``, spreading the hot keys of ``df`` across tasks.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``, and ``condition`` is an extra join predicate.
    If either side is small, no salting is needed. Otherwise the rows of each hot key, including null, are
    salted, and that key's rows in ``other`` are replicated once per salt. If given, ``sample_from`` is used to
    detect hot keys. It should be cheaper to compute than ``df`` and have a similar key distribution.
    """
    if not is_small(df) and can_broadcast(other):
        # Without the hint, adaptive query execution may still choose a shuffle join, which would run unsalted.
        return _salted_join(df, F.broadcast(other), on, how, condition, {})
    skip_salting = is_small(other) or is_small(df)
    skewed_keys = (
        {} if skip_salting else hot_keys(df if sample_from is None else sample_from, on)
    )
    return _salted_join(df, other, on, how, condition, skewed_keys)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Inner join like :func:`lookup_join`, but salt the hot keys of both sides."""
    skewed_keys_by_side = [
        {} if is_small(side) else hot_keys(side, on) for side in (left, right)
    ]
    return _salted_join(left, right, on, "inner", condition, *skewed_keys_by_side)


def _salted_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
    skewed_keys: dict[int, int],
    other_skewed_keys: dict[int, int] | None = None,
) -> DataFrame:
    salt_cols = []
    if skewed_keys:
        df = with_salt(df, on, skewed_keys)
        other = explode_salts(other, on, skewed_keys)
        salt_cols.append(SALT)
    if other_skewed_keys:
        salt_cols.append(f"{SALT}_of_other")
        df = explode_salts(df, on, other_skewed_keys, salt_cols[-1])
        other = with_salt(other, on, other_skewed_keys, salt_cols[-1])
    other_aliases = {key: f"_other_{key}" for key in (*on, *salt_cols)}
    join_condition = all_of(
        column(key) == column(alias) for key, alias in other_aliases.items()
    )
    if condition is not None:
        join_condition &= condition
    return df.join(other.withColumnsRenamed(other_aliases), join_condition, how).drop(
        *salt_cols, *other_aliases.values()
    )


def with_salt(
    df: DataFrame, on: Sequence[str], skewed_keys: dict[int, int], salt_col: str = SALT
) -> DataFrame:
    """Add a salt column that splits the rows of each key in ``skewed_keys``, as returned by :func:`hot_keys`."""
    return df.withColumn(salt_col, F.pmod(_salt_hash(df), _salt_count(on, skewed_keys)))


def explode_salts(
    df: DataFrame, on: Sequence[str], skewed_keys: dict[int, int], salt_col: str = SALT
) -> DataFrame:
    """Replicate each row once for every salt that :func:`with_salt` can assign to its key."""
    return df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), _salt_count(on, skewed_keys) - 1))
    )


def _salt_hash(df: DataFrame) -> Column:
    """Return a hash that varies across a key's rows and, unlike a random value, is stable across task retries.

    The partition id spreads identical rows, and the integer and timestamp columns spread rows within a partition.
    """
    hash_cols = [
        column(name) for name, data_type in df.dtypes if data_type in _SALT_HASH_TYPES
    ]
    return F.hash(F.spark_partition_id(), *hash_cols)


def _salt_count(on: Sequence[str], skewed_keys: dict[int, int]) -> Column:
    """Return each key's salt count, rounded up to a power of two so that a few set lookups cover all hot keys."""
    keys_by_salt_count = defaultdict(list)
    for key, num_splits in skewed_keys.items():
        keys_by_salt_count[1 << (num_splits - 1).bit_length()].append(key)
    return F.coalesce(
        *(
            F.when(key_hash(on).isin(keys), salt_count)
            for salt_count, keys in keys_by_salt_count.items()
        ),
        F.lit(1),
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per key, and its join key columns, named as on the fact side."""

    table: DataFrame
    on: Sequence[str]


def star_join(
    fact: DataFrame, dimensions: Sequence[Dimension], matched_col: str = "fully_matched"
) -> DataFrame:
    """Left join a fact table to its dimensions, and flag in ``matched_col`` whether all of them matched.

    A dimension's join key may be a column added by an earlier dimension.
    """
    flag_cols = [f"_found{index}" for index in range(len(dimensions))]
    joined_df = fact
    for flag_col, dimension in zip(flag_cols, dimensions):
        sample_source = fact if set(dimension.on) <= set(fact.columns) else None
        joined_df = lookup_join(
            joined_df,
            dimension.table.withColumn(flag_col, F.lit(True)),
            dimension.on,
            sample_from=sample_source,
        )
    return joined_df.withColumn(matched_col, all_not_null(*flag_cols)).drop(*flag_cols)


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``other`` (SQL ``EXISTS``). Null keys never match."""
    return lookup_join(df, other.select(*on).distinct(), on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows of ``df`` that :func:`semi_join` excludes (SQL ``NOT EXISTS``)."""
    return lookup_join(df, other.select(*on).distinct(), on, "left_anti")


def band_join(
    df: DataFrame, bands: DataFrame, value: ColumnOrName, lo: str, hi: str
) -> DataFrame:
    """Left join each row to every band with ``lo <= value < hi``; a null ``hi`` means no upper bound.

    Values are binned at quantiles of the bands' lower bounds, and each band is replicated to every bin it
    overlaps. This turns the range join into an equi-join on the bin, so each row is compared only with the
    bands near its value instead of with every band.
    """
    cuts = Cuts.at_quantiles(bands, lo, _BAND_CELLS).distinct()
    bin_ranges_df = cuts.locate(
        cuts.locate(bands, column(lo), "_first"), column(hi), "_last"
    )
    last_bin = F.when(column(hi).isNull(), len(cuts)).otherwise(
        F.greatest("_first", "_last")
    )
    band_bins_df = bin_ranges_df.withColumn(
        "_cell", F.explode(F.sequence("_first", last_bin))
    ).drop("_first", "_last")
    value = column(value)
    in_band = (column(lo) <= value) & (column(hi).isNull() | (value < column(hi)))
    binned_df = cuts.locate(df, value, "_cell")
    # Spark's size estimate doesn't account for bands being replicated across bins.
    if can_broadcast(bands, copies=len(cuts) + 1) or can_broadcast(
        bands, band_bins_df.count() / max(bands.count(), 1)
    ):
        return lookup_join(binned_df, band_bins_df, ["_cell"], condition=in_band).drop(
            "_cell"
        )
    skewed_keys = hot_keys(binned_df, ["_cell"])
    return _salted_join(
        binned_df, band_bins_df.hint("merge"), ["_cell"], "left", in_band, skewed_keys
    ).drop("_cell")
