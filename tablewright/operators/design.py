"""Profile a database for schema design: join cardinality, narrowest column types and k-anonymity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tablewright.functions.columns import column, all_not_null, make_struct
from tablewright.functions.dates import start_of_day
from tablewright.functions.numbers import zero_if_null
from tablewright.operators.sets import union_all

_INTEGER_LIMITS = {"SMALLINT": 2**15, "INTEGER": 2**31}


def compute_join_sizes(
    tables: Mapping[str, DataFrame], joins: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the exact cardinality of each join between two ``table.column`` keys without running the join.

    Returns, per ``left_column`` and ``right_column``: ``joined_rows``, each side's unmatched row count (including
    null keys), and the ``heaviest_key`` with its output row count, ``heaviest_rows``. Ties go to the smallest key.
    All joins share a single aggregation of value counts.
    """
    qualified_names = list(dict.fromkeys(name for join in joins for name in join))
    cells_by_table: dict[str, list[Column]] = {}
    for position, name in enumerate(qualified_names):
        table, column_name = name.split(".", 1)
        cells_by_table.setdefault(table, []).append(
            make_struct(value=column_name, position=F.lit(position))
        )
    unpivoted = union_all(
        tables[table].select(F.inline(F.array(*cells)))
        for table, cells in cells_by_table.items()
    )
    count_exprs = (
        F.count_if(F.col("position") == position).alias(name)
        for position, name in enumerate(qualified_names)
    )
    counts = unpivoted.groupBy("value").agg(*count_exprs)

    def join_stats(left: str, right: str) -> Column:
        output_rows = F.when(
            all_not_null("value"), column(left).cast("decimal(19,0)") * column(right)
        ).otherwise(0)
        return make_struct(
            left_column=F.lit(left),
            right_column=F.lit(right),
            joined_rows=zero_if_null(F.sum(output_rows)),
            left_unmatched=zero_if_null(F.sum(F.when(output_rows == 0, column(left)))),
            right_unmatched=zero_if_null(
                F.sum(F.when(output_rows == 0, column(right)))
            ),
            heaviest_key=F.min_by(
                "value", F.when(output_rows > 0, F.struct(-output_rows, "value"))
            ),
            heaviest_rows=zero_if_null(F.max(output_rows)),
        )

    return counts.agg(
        F.array(*(join_stats(*join) for join in joins)).alias("joins")
    ).select(F.inline("joins"))


def infer_narrowest_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest SQL type that fits each column's values, in a single pass.

    Returns ``column_name``, ``stored_type``, ``sql_type`` and ``has_nulls``. Integer, decimal, string and
    TIMESTAMP_NTZ columns are narrowed. ``sql_type`` is null for other types and for columns with no non-null values.
    """
    column_profiles = [
        make_struct(
            column_name=F.lit(field.name),
            stored_type=F.lit(field.dataType.simpleString()),
            sql_type=F.when(F.count(column(field.name)) > 0, _narrowest_type(field)),
            has_nulls=F.count(column(field.name)) < F.count("*"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def _narrowest_type(field: StructField) -> Column:
    value = column(field.name)

    def pick_first_fit(options: Mapping[object, Column], default: object) -> Column:
        return F.coalesce(
            *(F.when(F.bool_and(fits), option) for option, fits in options.items()),
            F.lit(default),
        )

    match field.dataType:
        case IntegralType():
            range_checks = {
                name: value.between(-limit, limit - 1)
                for name, limit in _INTEGER_LIMITS.items()
            }
            return pick_first_fit(range_checks, "BIGINT")
        case DecimalType(scale=max_scale):
            scale = pick_first_fit(
                {n: F.round(value % 1, n) == value % 1 for n in range(max_scale)},
                max_scale,
            )
            integer_digits = F.length(F.floor(F.max(F.abs(value))).cast("string"))
            return F.format_string("DECIMAL(%d,%d)", integer_digits + scale, scale)
        case StringType():
            min_length = F.min(F.length(value))
            max_length = F.greatest(F.max(F.length(value)), F.lit(1))
            return F.format_string(
                "%s(%d)",
                F.when(min_length == max_length, "CHAR").otherwise("VARCHAR"),
                max_length,
            )
        case TimestampNTZType():
            seconds = F.extract(F.lit("SECOND"), value)
            precision_checks = {
                f"TIMESTAMP({n})": F.round(seconds, n) == seconds for n in (0, 3)
            }
            return pick_first_fit(
                {"DATE": value == start_of_day(value), **precision_checks},
                "TIMESTAMP(6)",
            )
    return F.lit(None).cast("string")


def measure_k_anonymity(
    df: DataFrame, quasi_ids: Mapping[str, Column], k: int
) -> DataFrame:
    """Measure k-anonymity for each combination of the quasi-identifiers, listed in ``known_columns``.

    Rows with equal values in a combination, including nulls, form an equivalence class. Returns ``group_count``,
    ``smallest_group``, ``unique_rows`` and ``rows_at_risk`` (rows in groups smaller than ``k``). The input is
    pre-aggregated by all quasi-identifiers, so the cube expands only those counts.
    """
    counts = df.groupBy(*(value.alias(name) for name, value in quasi_ids.items())).agg(
        F.count("*").alias("_rows")
    )
    combination = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in quasi_ids)
    )
    groups = counts.cube(*quasi_ids).agg(
        combination.alias("known_columns"), F.sum("_rows").alias("_size")
    )
    group_size = F.col("_size")
    return (
        groups.filter(F.col("known_columns") != "")
        .groupBy("known_columns")
        .agg(
            F.count("*").alias("group_count"),
            F.min(group_size).alias("smallest_group"),
            F.count_if(group_size == 1).alias("unique_rows"),
            zero_if_null(F.sum(F.when(group_size < k, group_size))).alias(
                "rows_at_risk"
            ),
        )
    )
