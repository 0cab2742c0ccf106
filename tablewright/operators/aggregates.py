"""Subtotals, exact percentiles and ordered string aggregation."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnOrName,
    column,
    all_not_null,
    alias_columns,
    make_struct,
    sort_key,
)
from tablewright.functions.numbers import zero_if_null, integer_divide
from tablewright.operators.ordered import SLICE, SlicedWindow, group_sum, running_sum
from tablewright.operators.sets import single_row_df
from tablewright.operators.skew import prepare_for_reuse


def subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, ColumnOrName],
    cube: bool = False,
    distinct: str | None = None,
) -> DataFrame:
    """Sum ``measures`` by ``ROLLUP`` or ``CUBE``, with a ``level_id`` to distinguish subtotal nulls from data nulls.

    As in standard SQL, and unlike in Spark, the grand total is returned even for empty input. If ``distinct``
    names an integer column, ``distinct_count`` is its exact distinct count in each group.

    Spark duplicates every row once per grouping set, so rows are pre-aggregated at the finest grain. Distinct
    values are encoded as 64-bit bitmaps, which can be merged across levels like sums.
    """
    distinct_value = (
        column(distinct).cast("long") if distinct else F.lit(None).cast("long")
    )
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), distinct_value.bitwiseAND(63).cast("int")
    )
    encoded = df.select(
        *dimensions,
        F.shiftright(distinct_value, 6).alias("_word"),
        bitmask.alias("_bits"),
        *alias_columns(measures),
    )
    sum_aggs = [F.sum(name).alias(name) for name in measures]
    partial_aggs = [*sum_aggs, F.bit_or("_bits").alias("_bits")]

    sizes = range(len(dimensions) + 1)
    if cube:
        levels = [subset for size in sizes for subset in combinations(dimensions, size)]
    else:
        levels = [dimensions[:size] for size in sizes]
    grand_total = single_row_df(df.sparkSession).select(
        F.lit(2 ** len(dimensions) - 1).alias("level_id")
    )
    distinct_aggs = (
        [zero_if_null(F.sum(F.bit_count("_bits"))).alias("distinct_count")]
        if distinct
        else []
    )
    return (
        encoded.groupBy("_word", *dimensions)
        .agg(*partial_aggs)
        .groupingSets([["_word", *level] for level in levels], "_word", *dimensions)
        .agg(F.grouping_id().alias("level_id"), *partial_aggs)
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("level_id", *dimensions)
        .agg(*sum_aggs, *distinct_aggs)
    )


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's ``value_count``, linearly interpolated ``p<percent>`` columns and ``most_common`` value.

    ``value_col`` must be a decimal column; two extra decimal places keep the percentiles exact. Spark's built-in
    ``percentile`` and ``mode`` buffer all of a group's values in one task. This function instead counts each
    distinct value and uses the cumulative counts to find the values at the target ranks.
    """
    counts = prepare_for_reuse(
        df.filter(all_not_null(value_col))
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("_count"))
    )
    window = SlicedWindow.fit(counts, by, [value_col])
    cumulative_counts = window.scan(
        counts, _upto=running_sum("_count"), _size=group_sum("_count")
    )
    value_type = df.schema[value_col].dataType

    def interpolate_percentile(percent: int) -> Column:
        rank_hundredths = (F.col("_size") - 1) * percent
        lower = F.min(
            F.when(
                F.col("_upto") > integer_divide(rank_hundredths, 100), column(value_col)
            )
        )
        upper = F.min(
            F.when(
                F.col("_upto") > integer_divide(rank_hundredths + 99, 100),
                column(value_col),
            )
        )
        fraction = F.max(rank_hundredths % 100).cast("decimal(2,0)") * Decimal("0.01")
        return (lower + (upper - lower) * fraction).cast(
            f"decimal({value_type.precision + 2},{value_type.scale + 2})"
        )

    return cumulative_counts.groupBy(*by).agg(
        F.sum("_count").alias("value_count"),
        *(interpolate_percentile(percent).alias(f"p{percent}") for percent in percents),
        F.min_by(value_col, sort_key([-F.col("_count"), value_col])).alias(
            "most_common"
        ),
    )


def group_concat(
    df: DataFrame,
    by: Sequence[str],
    value: ColumnOrName,
    order_by: Sequence[str],
    separator: str = ",",
) -> DataFrame:
    """Concatenate each group's non-null values in order as ``joined``, and count them as ``value_count``.

    ``joined`` is null for a group without values. ``order_by`` must uniquely identify distinct rows; duplicates
    count once. Skewed groups are sorted and concatenated per slice, so only the resulting strings reach one task.
    """

    def concat_ordered(text: Column, position: Column) -> Column:
        sorted_values = F.sort_array(
            F.collect_list(
                F.when(text.isNotNull(), make_struct(position=position, text=text))
            )
        )
        return F.when(
            F.count(text) > 0, F.array_join(sorted_values["text"], separator)
        ).alias("joined")

    window = SlicedWindow.fit(df, by, order_by)
    deduplicated = window.distinct(df).withColumn("_text", column(value))
    slices = deduplicated.groupBy(*window.slice_keys).agg(
        F.count("_text").alias("value_count"),
        concat_ordered(F.col("_text"), sort_key(order_by)),
    )
    if not window.is_cut:
        return slices
    return slices.groupBy(*by).agg(
        F.sum("value_count").alias("value_count"),
        concat_ordered(F.col("joined"), F.col(SLICE)),
    )
