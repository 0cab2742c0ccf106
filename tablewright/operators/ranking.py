"""Top-N and latest-row selection, ranking, cumulative shares and pagination."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnOrName,
    all_of,
    any_of,
    column,
    alias_columns,
    sort_key,
)
from tablewright.functions.numbers import integer_divide, safe_divide
from tablewright.operators.ordered import (
    SlicedWindow,
    lead_value,
    group_sum,
    last_non_null,
    lag_value,
    running_count,
    running_sum,
)
from tablewright.operators.skew import hot_keys, is_small, get_bucket_count
from tablewright.workspace import materialize_with_metrics


def top_n(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    ties_are_copies: bool = False,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``place``. ``order`` may use ``desc``.

    Spark limits each group to ``n`` rows before the shuffle, up to ``windowGroupLimitThreshold``. For larger ``n``,
    groups are first salted and limited per salt. With ``ties_are_copies``, tied rows are treated as duplicates and
    count as one, which avoids the full-table shuffle of ``distinct()``. Rows are deduplicated up front only if a
    sample shows more duplicates of one row than a task should receive.
    """

    def limit_per_group(input_df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        rank = F.dense_rank() if ties_are_copies else F.row_number()
        top_df = input_df.withColumn("place", rank.over(window)).filter(
            F.col("place") <= n
        )
        return top_df.distinct() if ties_are_copies else top_df

    spark = df.sparkSession
    if ties_are_copies and not is_small(df) and hot_keys(df, df.columns):
        return top_n(df.distinct(), by, order, n)
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df, [*by, F.pmod(F.xxhash64(*df.columns), get_bucket_count(spark))]
        )
    return limit_per_group(df, by).withColumn("place", F.col("place").cast("long"))


def get_latest_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Return each key's latest row by ``order``, with nulls sorting lowest, and optionally the key's row count.

    This is an aggregation, so each input partition shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in by]
    latest = F.max_by(F.struct(*value_cols), sort_key(order)).alias("_latest")
    counts = {count_col: F.count("*")} if count_col else {}
    return (
        df.groupBy(*by)
        .agg(latest, *alias_columns(counts))
        .select(*by, "_latest.*", *counts)
    )


def ranks(
    df: DataFrame,
    by: Sequence[str],
    value: ColumnOrName,
    tiebreak: str,
    num_tiles: int = 4,
) -> DataFrame:
    """Compute ``RANK``, ``DENSE_RANK``, ``PERCENT_RANK`` and ``NTILE`` by ascending ``value`` for very large groups.

    They are added as ``place``, ``dense_place``, ``relative_place`` and ``tile``. Only the tile depends on
    ``tiebreak``.
    """
    row_number = F.col("_row")
    group_size = F.col("_size")
    window = SlicedWindow.fit(df, by, [value, tiebreak])
    numbered_df = window.scan(
        window.assign(df),
        _row=running_count(),
        _size=group_sum(F.lit(1)),
        _before=lag_value(value),
    )
    is_new_rank = (row_number == 1) | ~column(value).eqNullSafe(F.col("_before"))
    ranked_df = window.scan(
        numbered_df,
        place=last_non_null(F.when(is_new_rank, row_number)),
        dense_place=running_count(is_new_rank),
    )
    return ranked_df.select(
        *df.columns,
        "place",
        "dense_place",
        F.coalesce(safe_divide(F.col("place") - 1, group_size - 1), F.lit(0.0)).alias(
            "relative_place"
        ),
        _ntile(row_number - 1, group_size, num_tiles).alias("tile"),
    )


def _ntile(index: Column, group_size: Column, num_tiles: int) -> Column:
    """Return the tile for a zero-based row index. The first ``group_size % num_tiles`` tiles get one extra row."""
    tile_size = integer_divide(group_size, num_tiles)
    remainder = group_size % num_tiles
    return 1 + F.when(
        index < remainder * (tile_size + 1), integer_divide(index, tile_size + 1)
    ).otherwise(integer_divide(index - remainder, tile_size))


def classify_by_cumulative_share(
    df: DataFrame,
    amount: str,
    tiebreak: str,
    thresholds: Mapping[str, Decimal],
    rest: str,
) -> DataFrame:
    """Rank all rows by a decimal ``amount``, descending, and classify each by the preceding rows' cumulative share.

    Adds ``place``, ``cumulative``, ``cumulative_share`` and ``class``. The class is the first name in ``thresholds``
    whose share of the total the preceding rows have not yet reached, or ``rest`` if there is none.
    """
    materialized_df, metrics = materialize_with_metrics(df, total=F.sum(amount))
    total = metrics["total"] or Decimal(0)
    window = SlicedWindow.fit(materialized_df, [], [-column(amount), tiebreak])
    ranked_df = window.scan(
        materialized_df, place=running_count(), cumulative=running_sum(amount)
    )
    preceding_sum = F.col("cumulative") - column(amount)
    fractions = {
        name: threshold.as_integer_ratio() for name, threshold in thresholds.items()
    }
    classes = [
        F.when(preceding_sum * denominator < F.lit(total) * numerator, name)
        for name, (numerator, denominator) in fractions.items()
    ]
    return ranked_df.withColumns(
        {
            "cumulative_share": safe_divide("cumulative", F.lit(total)),
            "class": F.coalesce(*classes, F.lit(rest)),
        }
    )


def get_page_by_offset(
    df: DataFrame, order: Sequence[ColumnOrName], offset: int, page_size: int
) -> DataFrame:
    """Return one page of a sorted table, with each row's global ``row_no``. ``order`` may use ``desc``.

    Each task keeps only ``offset + page_size`` rows. For deep pagination, use :func:`compute_page_boundaries` and
    :func:`get_page_after_cursor`.
    """
    head_df = df.orderBy(*order).limit(offset + page_size)
    row_number = F.row_number().over(Window.orderBy(*order)).cast("long")
    return head_df.select(row_number.alias("row_no"), "*").filter(
        F.col("row_no") > offset
    )


def compute_page_boundaries(
    df: DataFrame, keys: Sequence[str], page_size: int
) -> DataFrame:
    """Split the distinct ``keys`` of a table, sorted ascending with nulls last, into pages.

    Returns ``page_no``, ``row_count`` and each page's ``first_<key>`` and ``last_<key>``.
    """
    window = SlicedWindow.fit(df, [], _nulls_last(keys))
    numbered_df = window.scan(
        window.distinct(df.select(*keys)),
        _row=running_count(),
        _more=lead_value(F.lit(True)),
    )
    index = F.col("_row") - 1
    boundary_conditions = {
        "first": index % page_size == 0,
        "last": (index % page_size == page_size - 1) | F.col("_more").isNull(),
    }
    boundary_keys = {
        f"{boundary}_{key}": F.max(F.when(condition, column(key)))
        for boundary, condition in boundary_conditions.items()
        for key in keys
    }
    return (
        numbered_df.filter(any_of(boundary_conditions.values()))
        .groupBy((integer_divide(index, page_size) + 1).alias("page_no"))
        .agg(
            (F.max(index) - F.min(index) + 1).alias("row_count"),
            *alias_columns(boundary_keys),
        )
    )


def get_page_after_cursor(
    df: DataFrame, cursor: Mapping[str, Column], page_size: int
) -> DataFrame:
    """Return the page of distinct rows after the key values in ``cursor``, at any depth (keyset pagination).

    The page's last key is found from the key columns alone, with each task keeping only its smallest keys. If
    duplicates leave too few distinct keys, the search resumes from the last key found.
    """
    order = [column(key).asc_nulls_last() for key in cursor]
    end_cursor, remaining = cursor, page_size
    while remaining > 0:
        candidates_df = (
            df.filter(_is_after_cursor(end_cursor))
            .select(*map(column, cursor))
            .orderBy(*order)
            .limit(2 * page_size)
        )
        distinct_keys = list(
            dict.fromkeys(
                candidates_df.select(
                    *(column(key).cast("string") for key in cursor)
                ).collect()
            )
        )[:remaining]
        if not distinct_keys:
            break
        end_cursor = {
            key: F.lit(text).cast(df.schema[key].dataType)
            for key, text in zip(cursor, distinct_keys[-1])
        }
        remaining -= len(distinct_keys)
    return (
        df.filter(
            _is_after_cursor(cursor) & ~_is_after_cursor(end_cursor).eqNullSafe(True)
        )
        .distinct()
        .orderBy(*order)
        .limit(page_size)
    )


def _is_after_cursor(cursor: Mapping[str, Column]) -> Column:
    keys = list(cursor)

    def sorts_after_at(index: int) -> Column:
        value = column(keys[index])
        cursor_value = cursor[keys[index]]
        prefix_matches = all_of(
            column(key).eqNullSafe(cursor[key]) for key in keys[:index]
        )
        return prefix_matches & (
            (value > cursor_value) | (value.isNull() & cursor_value.isNotNull())
        )

    return any_of(map(sorts_after_at, range(len(keys))))


def _nulls_last(keys: Sequence[str]) -> list[Column]:
    return [expr for key in keys for expr in (column(key).isNull(), column(key))]
