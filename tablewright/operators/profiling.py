"""Data profiling for undocumented tables: column statistics, duplicate detection and text search."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.functions.columns import any_of, column, make_struct
from tablewright.functions.dates import to_day
from tablewright.functions.numbers import zero_if_null
from tablewright.functions.text import contains_ignoring_case
from tablewright.operators.sets import single_row_df, union_all
from tablewright.operators.skew import prepare_for_reuse, limit_task_size


def profile(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count``, exact ``distinct_count``, ``min_value``, ``max_value`` per ``column_name``.

    The table is scanned once and unpivoted with one value column per data type, which preserves each type's sort
    order. Equal values are counted before the shuffle, and only the minimum and maximum are cast to strings.
    A large table is profiled eagerly, with the task count scaled to its size.
    """
    value_cols = {
        data_type: f"slot{index}"
        for index, data_type in enumerate(dict.fromkeys(t for _, t in df.dtypes))
    }
    position = F.col("_position")

    def get_typed_value(data_type: str) -> Column:
        matching_cols = [
            (index, name)
            for index, (name, col_type) in enumerate(df.dtypes)
            if col_type == data_type
        ]
        return F.coalesce(
            *(F.when(position == index, column(name)) for index, name in matching_cols)
        )

    def aggregate_as_text(aggregate: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(
                _as_text(aggregate(name), data_type)
                for data_type, name in value_cols.items()
            )
        )

    all_positions = F.explode(F.lit(list(range(len(df.columns))))).alias("_position")
    unpivoted_df = df.select("*", all_positions).select(
        position, *(get_typed_value(t).alias(name) for t, name in value_cols.items())
    )
    counts_df = unpivoted_df.groupBy(position, *value_cols.values()).count()
    has_value = any_of(F.col(name).isNotNull() for name in value_cols.values())
    summary_df = (
        counts_df.unionByName(
            single_row_df(df.sparkSession).select(all_positions),
            allowMissingColumns=True,
        )
        .groupBy(position)
        .agg(
            F.get(F.lit(df.columns), position).alias("column_name"),
            zero_if_null(F.sum("count")).alias("row_count"),
            zero_if_null(F.sum(F.when(~has_value, F.col("count")))).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            aggregate_as_text(F.min).alias("min_value"),
            aggregate_as_text(F.max).alias("max_value"),
        )
        .drop("_position")
    )
    with limit_task_size(df):
        return prepare_for_reuse(summary_df)


def _as_text(value: Column, data_type: str) -> Column:
    if data_type != "timestamp_ntz":
        return value.cast("string")
    # date_format would convert through the session time zone. A cast avoids that, but drops trailing zeros.
    text = value.cast("string")
    padded = F.concat(text, F.when(text.contains("."), "00000").otherwise(".000000"))
    return F.substring(
        padded, 1, F.length(to_day(value).cast("string")) + len(" 00:00:00.000000")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ``distinct_rows``, ``min_<row_id>`` and ``max_<row_id>``.

    Assumes rows are exact duplicates if and only if they share ``row_id``, so no other column has to be read.
    """
    row_counts_df = df.groupBy(*keys, row_id).agg(F.count("*").alias("_copies"))
    totals_df = row_counts_df.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.min(row_id).alias(f"min_{row_id}"),
        F.max(row_id).alias(f"max_{row_id}"),
    )
    return totals_df.filter(F.col("row_count") > 1)


def search_text(tables: Mapping[str, DataFrame], text: str) -> DataFrame:
    """Return ``hit_rows``, ``distinct_hits`` and the minimum match, ``first_hit``, per top-level string column.

    The text is matched literally, ignoring ASCII case. Each table is scanned once and filtered before the shuffle.
    """
    dfs = []
    for table_name, df in tables.items():
        string_cols = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        if not string_cols:
            continue
        table_label = F.lit(table_name).alias("table_name")
        hits = [
            make_struct(
                column_name=F.lit(name),
                hit=F.when(contains_ignoring_case(name, text), column(name)),
            )
            for name in string_cols
        ]
        dfs.append(
            df.select(table_label, F.inline(F.array(*hits))).filter(
                F.col("hit").isNotNull()
            )
        )
        column_label = F.explode(F.lit(string_cols)).alias("column_name")
        dfs.append(
            single_row_df(df.sparkSession).select(
                table_label, column_label, F.lit(None).cast("string").alias("hit")
            )
        )
    if not dfs:
        raise ValueError("none of the tables has a string column")
    return (
        union_all(dfs)
        .groupBy("table_name", "column_name", "hit")
        .agg(F.count("hit").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("hit_rows"),
            F.count("hit").alias("distinct_hits"),
            F.min("hit").alias("first_hit"),
        )
    )
