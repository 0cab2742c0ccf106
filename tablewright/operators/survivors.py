"""Master data survivorship: merge duplicate records and remap foreign keys to the surviving records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, column, all_not_null, sort_key
from tablewright.operators.joins import lookup_join


def merge_duplicates(
    df: DataFrame, match_key: Column, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Merge rows into one per ``match_key``, taking each column's first non-null value according to ``order_by``.

    Rows with a null ``match_key`` pass through unchanged. This uses an aggregation, so groups can be of any size.
    """
    aggs = [
        F.min_by(column(name), F.when(all_not_null(name), sort_key(order_by))).alias(
            name
        )
        for name in df.columns
    ]
    merged = (
        df.filter(match_key.isNotNull())
        .groupBy(match_key.alias("_group"))
        .agg(*aggs)
        .drop("_group")
    )
    return merged.union(df.filter(match_key.isNull()))


def build_survivor_mapping(
    df: DataFrame, key: str, match_key: Column, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Map the ``key`` of each row that :func:`merge_duplicates` removes to the surviving row's key, ``survivor_id``."""
    keyed = df.filter(match_key.isNotNull()).withColumn("_group", match_key)
    survivor_id = F.min_by(key, sort_key(order_by))
    survivors = keyed.groupBy("_group").agg(
        survivor_id.alias("survivor_id"), F.count("*").alias("rows")
    )
    joined = lookup_join(
        keyed.select(key, "_group"),
        survivors.filter(F.col("rows") > 1),
        ["_group"],
        "inner",
    )
    return joined.filter(column(key) != F.col("survivor_id")).select(key, "survivor_id")


def remap_foreign_keys(
    df: DataFrame, foreign_keys: Sequence[str], survivor_mapping: DataFrame
) -> DataFrame:
    """Replace each removed key in the ``foreign_keys`` columns with the key of its surviving record."""
    result = df
    for name in foreign_keys:
        result = lookup_join(
            result, survivor_mapping.toDF(name, "_survivor"), [name], sample_from=df
        )
        result = result.withColumn(name, F.coalesce("_survivor", column(name))).drop(
            "_survivor"
        )
    return result
