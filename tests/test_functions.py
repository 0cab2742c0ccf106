from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.functions.dates import period_number
from tablewright.functions.numbers import WeightedMean, to_decimal
from tablewright.functions.routines import register_routines
from tablewright.functions.text import (
    clean_email,
    clean_phone,
    clean_text,
    contains_ignoring_case,
)
from tablewright.plans.parsing import clean_contacts
from tablewright.streaming.clock import to_event_time, from_event_time
from tests.support import assert_rows_equal, create_df, collect_tuples


@pytest.mark.parametrize(("precision", "scale"), [(12, 2), (4, 2), (20, 4), (6, 0)])
def test_to_decimal_matches_try_cast(spark, precision, scale):
    magnitude = F.pow(10.0, F.col("id") % 18)
    doubles_df = spark.range(200_000).select(
        (F.rint(F.randn(1) * magnitude) / 10 ** (scale + 1)).alias("x")
    )
    expected = F.col("x").try_cast(f"decimal({precision},{scale})")
    assert (
        doubles_df.filter(~to_decimal("x", precision, scale).eqNullSafe(expected)).take(
            3
        )
        == []
    )


def test_weighted_mean_supports_arbitrary_values_weights_and_groupings(spark):
    df = create_df(
        spark,
        [("a", 1, 3), ("a", 5, 1), ("a", 9, 0), ("b", None, 1)],
        "grp string, value int, weight int",
    )
    weighted_mean = WeightedMean("value", F.col("weight") * 10)
    result_df = df.rollup("grp").agg(
        weighted_mean.mean(), weighted_mean.used(), weighted_mean.skipped()
    )
    assert_rows_equal(
        result_df, [("a", 2.0, 2, 1), ("b", None, 0, 1), (None, 2.0, 2, 2)]
    )


def test_routines_can_be_registered_twice_and_called_from_sql(spark):
    register_routines(spark)
    register_routines(spark)
    scalars_df = spark.sql(
        "SELECT net_price(10.01, 0.05), net_price(NULL, 0), safe_ratio(1, 4), safe_ratio(1, 0)"
    )
    assert collect_tuples(scalars_df) == [(Decimal("9.5095"), None, 0.25, None)]
    slices_df = spark.sql(
        "FROM month_slices(TIMESTAMP_NTZ '2024-01-31 23:59:59.999999', TIMESTAMP_NTZ '2024-03-01')"
    )
    expected = [(date(2024, 1, 1), 1), (date(2024, 2, 1), 29 * 86_400_000_000)]
    assert_rows_equal(slices_df.select("month_start", "slice_micros"), expected)


def test_contact_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_contacts(spark, awkward_dir)
    recleaned_df = cleaned_df.select(
        "account_id",
        clean_text("clean_name"),
        clean_email("clean_email"),
        clean_phone("clean_phone"),
    )
    assert_rows_equal(recleaned_df, cleaned_df)


def test_text_search_is_literal_and_ignores_only_ascii_case(spark):
    df = create_df(
        spark,
        [("x 50%\\E.É y",), ("50%\\e.É",), ("50%\\ExÉ",), ("50%\\E.é",)],
        "text string",
    )
    assert collect_tuples(df.select(contains_ignoring_case("text", "50%\\E.É"))) == [
        (True,),
        (True,),
        (False,),
        (False,),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_event_time_conversion_round_trips(spark):
    timestamps = [
        (datetime.min,),
        (datetime(1969, 12, 31),),
        (datetime(2024, 3, 10, 2, 30, 0, 1),),
        (datetime.max,),
    ]
    assert (
        collect_tuples(
            create_df(spark, timestamps, "at timestamp_ntz").select(
                from_event_time(to_event_time("at"))
            )
        )
        == timestamps
    )


def test_periods_must_be_whole_seconds(spark):
    with pytest.raises(ValueError, match="whole number of seconds"):
        period_number("at", timedelta(milliseconds=1500))
