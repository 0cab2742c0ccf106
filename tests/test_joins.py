from random import Random

import pytest
from pyspark.sql import functions as F

from tablewright.operators.joins import (
    band_join,
    join_many_to_many,
    lookup_join,
    semi_join,
    anti_join,
)
from tablewright.session import settings
from tests.support import (
    assert_rows_equal,
    max_partition_fraction,
    finished_tasks,
    create_df,
    physical_plan,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows are identical and a quarter have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 7).when(row_id % 4 == 1, row_id % 1000)
    return spark.range(0, 8000, 1, 32).select(
        key.alias("key"), (key * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, facts, how):
    lookup_df = create_df(
        spark, [(7, "a"), (7, "b"), (9, "c"), (None, "d")], "key bigint, label string"
    )
    assert_rows_equal(
        lookup_join(facts, lookup_df, ["key"], how), facts.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("in_one_partition", [False, True])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, facts, in_one_partition
):
    if in_one_partition:
        facts = spark.range(0, 8000, 1, 1).withColumn("key", F.lit(7).cast("long"))
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), F.lit("x").alias("label")
    )
    assert max_partition_fraction(facts.join(lookup_df, "key", "left")) >= 0.5
    assert max_partition_fraction(lookup_join(facts, lookup_df, ["key"])) < 0.3


def test_many_to_many_join_handles_skew_on_either_side(spark):
    uniform_df = spark.range(1000).select(
        F.col("id").alias("key"), F.col("id").alias("payment")
    )
    skewed_df = spark.range(8000).select(
        F.lit(7).cast("long").alias("key"), F.col("id").alias("refund")
    )
    for left_df, right_df in ((uniform_df, skewed_df), (skewed_df, uniform_df)):
        joined_df = join_many_to_many(left_df, right_df, ["key"])
        assert_rows_equal(joined_df, left_df.join(right_df, "key"))
        assert max_partition_fraction(joined_df) < 0.3


def test_band_join_skips_broadcast_when_exploded_bands_exceed_threshold(spark):
    bands_df = spark.range(500).select(
        F.col("id").alias("lo"), (F.col("id") + 400).alias("hi")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert "Broadcast" not in physical_plan(
            band_join(spark.range(10_000), bands_df, "id", "lo", "hi")
        )


def test_union_of_semi_and_anti_join_equals_input(spark, facts):
    keys_df = create_df(spark, [(7,), (7,), (None,)], "key bigint")
    assert_rows_equal(
        semi_join(facts, keys_df, ["key"]).union(anti_join(facts, keys_df, ["key"])),
        facts,
    )


def test_band_join_with_more_bands_than_cells_matches_brute_force(spark):
    rng = Random(2)
    lower_bounds = [rng.randint(-5000, 5000) for _ in range(3000)]
    bands = [
        (band, lo, None if band % 997 == 0 else lo + rng.randint(-2, 9))
        for band, lo in enumerate(lower_bounds)
    ]
    values = [None, -9999, 9999, *range(-5000, 5000, 37)]

    def find_matching_bands(value: int | None) -> list[int]:
        return [
            band
            for band, lo, hi in bands
            if value is not None and lo <= value and (hi is None or value < hi)
        ]

    joined_df = band_join(
        create_df(spark, [(value,) for value in values], "value int"),
        create_df(spark, bands, "band int, lo int, hi int"),
        "value",
        "lo",
        "hi",
    )
    expected = [
        (value, band)
        for value in values
        for band in find_matching_bands(value) or [None]
    ]
    assert_rows_equal(joined_df.select("value", "band"), expected)


def test_lookup_join_with_small_aggregate_does_not_shuffle_facts_by_key(spark):
    facts_df = spark.range(0, 40_000, 1, 8).selectExpr("id", "id % 2 AS key")
    running_totals_df = spark.range(1000).selectExpr(
        "id % 2 AS key", "sum(id) OVER (PARTITION BY id % 2 ORDER BY id) AS upto"
    )
    summary_df = running_totals_df.groupBy("key").agg(F.max("upto").alias("total"))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), finished_tasks(spark) as tasks:
        joined_df = lookup_join(
            facts_df,
            summary_df,
            ["key"],
            "inner",
            F.col("id") * 100_000 < F.col("total"),
        ).distinct()
        assert_rows_equal(
            joined_df, [(0, 0, 249_500), (1, 1, 250_000), (2, 0, 249_500)]
        )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        <= 1000
    )
