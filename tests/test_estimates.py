"""Tests that approximate results stay within their stated error bounds."""

from pyspark.sql import functions as F

from tablewright.operators.sketches import find_frequent_values
from tests.support import connect_duckdb, collect_tuples


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (
        exact > 0 or estimate == 0
    )


def test_finds_frequent_value_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    id_col = F.col("id")
    keys_df = spark.range(400_000).select(
        F.when(id_col % 100 == 0, -1).when(id_col % 250 == 1, -2).otherwise(id_col)
    )
    [(_, key, row_count, estimate)] = collect_tuples(
        find_frequent_values(keys_df.toDF("key"), ["key"], share=0.01, error=0.005)
    )
    assert (key, row_count) == (-1, 400_000)
    assert abs(estimate - 4000) <= 2000
