"""Deterministic, hash-based sampling of tables that share a key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import semi_join

_NUM_HASH_BUCKETS = 1_000_000_000


def is_sampled(key: str, fraction: float, seed: int) -> Column:
    """Return whether a key is sampled, based on a hash of key and seed. A larger fraction selects a superset of keys."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_NUM_HASH_BUCKETS)) < int(
        fraction * _NUM_HASH_BUCKETS
    )


def sample_related_tables(
    tables: Mapping[str, DataFrame], parent: str, key: str, fraction: float, seed: int
) -> dict[str, DataFrame]:
    """Sample the ``parent`` table and filter the other tables to exactly the rows that reference a sampled parent.

    The sampling filter is applied as each table is scanned, so only sampled rows reach the semi join.
    """
    sampled = {
        name: df.filter(is_sampled(key, fraction, seed)) for name, df in tables.items()
    }
    return {
        name: df if name == parent else semi_join(df, sampled[parent], [key])
        for name, df in sampled.items()
    }
