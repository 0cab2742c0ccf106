from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tablewright.operators.ordered import (
    SLICE,
    SlicedWindow,
    lead_value,
    group_sum,
    last_non_null,
    lag_value,
    running_count,
    running_max,
    running_sum,
)
from tests.support import (
    assert_rows_equal,
    max_partition_fraction,
    create_df,
    collect_tuples,
)

SCHEMA = "grp string, at bigint, value bigint"
pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_skewed_rows() -> list[tuple]:
    """Generate rows with two hot keys (one null) and runs of null values that span several slices."""
    rng = Random(1)
    group_keys = [None, "hot", "hot", *"abc"]
    return [
        (
            rng.choice(group_keys),
            index,
            None if index % 500 < 300 else rng.choice([None, rng.randint(-9, 99)]),
        )
        for index in range(1500)
    ]


def brute_force_scan(rows: list[tuple]) -> list[tuple]:
    def drop_nulls(values: list) -> list:
        return [value for value in values if value is not None]

    expected = []
    for _, group_iter in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group_rows = list(group_iter)
        values = [row[2] for row in group_rows]
        for index, row in enumerate(group_rows):
            prefix = drop_nulls(values[: index + 1])
            suffix = drop_nulls(values[index:])
            padded_values = [None, *values, None]
            expected.append(
                (
                    *row,
                    index + 1,
                    sum(prefix) if prefix else None,
                    max(drop_nulls(values[:index]), default=None),
                    max(suffix, default=None),
                    prefix[-1] if prefix else None,
                    suffix[0] if suffix else None,
                    padded_values[index],
                    padded_values[index + 2],
                    padded_values[index + 2],
                    len(group_rows),
                )
            )
    return expected


def scan_all_measures(window: SlicedWindow, df):
    return window.scan(
        df,
        position=running_count(),
        total=running_sum("value"),
        best_before=running_max("value", include_row=False),
        best_ahead=running_max("value").backward(),
        filled_down=last_non_null("value"),
        filled_up=last_non_null("value").backward(),
        before=lag_value("value"),
        after=lead_value("value"),
        also_after=lag_value("value").backward(),
        size=group_sum(F.lit(1)),
    )


def test_measures_match_brute_force_with_and_without_slicing(spark):
    rows = generate_skewed_rows()
    df = create_df(spark, rows, SCHEMA)
    fitted_window = SlicedWindow.fit(df, ["grp"], ["at"])
    assert len(fitted_window.cuts) > 10
    for window in (fitted_window, SlicedWindow(["grp"], ["at"])):
        assert_rows_equal(scan_all_measures(window, df), brute_force_scan(rows))


def test_slice_boundaries_fitted_on_another_table_give_correct_results(spark):
    rows = generate_skewed_rows()
    other_df = create_df(
        spark, [("hot", index * 7 - 2000, 0) for index in range(900)], SCHEMA
    )
    window = SlicedWindow.fit(other_df, ["grp"], ["at"])
    assert_rows_equal(
        scan_all_measures(window, create_df(spark, rows, SCHEMA)),
        brute_force_scan(rows),
    )


@pytest.mark.parametrize("copies_of_one_row", [1, 700])
def test_distinct_removes_any_number_of_duplicates(spark, copies_of_one_row):
    rows = generate_skewed_rows()
    df = create_df(spark, rows + rows[::9] + rows[:1] * copies_of_one_row, SCHEMA)
    window = SlicedWindow.fit(df, ["grp"], ["at"])
    assert window.cuts.has_repeats == (copies_of_one_row > 1)
    assert_rows_equal(
        scan_all_measures(window, window.distinct(df)).drop(SLICE),
        brute_force_scan(rows),
    )


@pytest.mark.parametrize("by", [["grp"], []])
def test_skewed_group_is_distributed_across_partitions(spark, by):
    df = spark.range(60_000).withColumn(
        "grp", F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    )
    window = SlicedWindow.fit(df, by, ["id"])
    [(max_slice_size,)] = collect_tuples(
        window.assign(df).groupBy(*window.slice_keys).count().agg(F.max("count"))
    )
    assert max_slice_size < 60_000 / 16
    assert max_partition_fraction(window.scan(df, position=running_count())) < 0.35
