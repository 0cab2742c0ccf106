import pytest
from pyspark.sql import functions as F

from tablewright.errors import TooManyColumnsError
from tablewright.operators.reshape import pivot_on_distinct_values, split_rows
from tablewright.plans.reports import pivot_dynamic
from tests.support import assert_rows_equal, create_df, query_duckdb, collect_tuples


def test_dynamic_pivot_has_one_column_per_currency_and_preserves_totals(spark, any_dir):
    totals_sql = "SELECT account_id, currency, sum(amount) FROM (SELECT DISTINCT * FROM postings) GROUP BY ALL"
    totals = {
        (account, currency): total
        for account, currency, total in query_duckdb(any_dir, totals_sql)
    }
    pivoted_df = pivot_dynamic(spark, any_dir)
    currencies = [field.metadata["value"] for field in pivoted_df.schema.fields[1:]]
    assert set(currencies) == {currency for _, currency in totals}
    assert len({name.lower() for name in pivoted_df.columns}) == len(pivoted_df.columns)
    accounts = {account for account, _ in totals}
    assert_rows_equal(
        pivoted_df,
        [
            (account, *(totals.get((account, currency)) for currency in currencies))
            for account in accounts
        ],
    )


def test_pivot_column_names_are_valid_unique_and_depend_only_on_value(spark):
    def get_column_names(labels: list) -> dict:
        df = create_df(spark, [(1, label) for label in labels], "key int, label string")
        pivoted_df = pivot_on_distinct_values(df, ["key"], "label", F.count("key"))
        return {
            field.metadata["value"]: field.name
            for field in pivoted_df.schema.fields[1:]
        }

    column_names = get_column_names(
        ["USD", "usd", "usd_2", "a.b", "", None, "key", "KEY", "$", "€"]
    )
    assert (column_names["USD"], column_names[None]) == ("USD", "no_label")
    assert (
        all(map(str.isidentifier, column_names.values()))
        and len({"key", *map(str.lower, column_names.values())}) == 11
    )
    assert get_column_names(["€", "usd"]).items() <= column_names.items()


def test_pivot_supports_high_cardinality_column(spark):
    assert sorted(
        *collect_tuples(
            pivot_on_distinct_values(spark.range(1001), [], "id", F.sum("id"))
        )
    ) == list(range(1001))


def test_pivot_raises_when_max_columns_is_exceeded(spark):
    with pytest.raises(TooManyColumnsError):
        pivot_on_distinct_values(
            spark.range(11), [], "id", F.count("id"), max_columns=10
        )


def test_split_rows_treats_separator_as_literal(spark):
    tokens_df = split_rows(
        create_df(spark, [(".*a.*b.c.*",)], "text string"), "text", ".*"
    )
    assert collect_tuples(tokens_df) == [(1, ""), (2, "a"), (3, "b.c"), (4, "")]
