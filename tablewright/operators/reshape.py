"""Reshaping operators: pivot, unpivot, and parsing of delimited or JSON strings into rows and columns."""

import hashlib
import re
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablewright.errors import TooManyColumnsError
from tablewright.executors import ship_package
from tablewright.functions.columns import (
    ColumnOrName,
    column,
    all_not_null,
    alias_columns,
)
from tablewright.functions.json_values import (
    ROOT,
    is_object,
    get_typed_field,
    with_parsed_json,
)
from tablewright.functions.strict_json import parse, replace_lone_surrogates
from tablewright.functions.text import escape_regex

JsonFields = Mapping[str, tuple[str, str]]
"""Maps column names to a field path, such as ``device.os``, and its type: ``string``, ``bigint`` or ``boolean``."""

_PYTHON_TYPES = {"string": str, "bigint": int, "boolean": bool}


def pivot(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    values: Sequence[str],
    aggregates: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Pivot to one row per group, with a ``<value>_<aggregate>`` column for each listed value of ``pivot_col``.

    Each aggregate is a function of the condition that selects its rows, such as ``F.count_if``. All columns
    are computed in one aggregation, and groups that contain none of the values are retained.
    """
    columns = {
        f"{value}_{name}": agg(column(pivot_col) == value)
        for value in values
        for name, agg in aggregates.items()
    }
    return df.groupBy(*by).agg(*alias_columns(columns))


def pivot_on_distinct_values(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    aggregate: Column,
    max_columns: int | None = None,
    values_from: DataFrame | None = None,
) -> DataFrame:
    """Pivot to one row per group, with one column for each distinct value of ``pivot_col``, including null.

    Each column is named after its value, sanitized for SQL and Parquet; its metadata stores the original ``value``.
    Exceeding ``max_columns``, if given, raises ``TooManyColumnsError`` rather than dropping values. ``values_from``
    is an optional table with the same distinct values that is cheaper to scan.
    """
    label = column(pivot_col).cast("string")
    distinct = (df if values_from is None else values_from).select(label).distinct()
    collected = [
        value
        for (value,) in (
            distinct if max_columns is None else distinct.limit(max_columns + 1)
        ).collect()
    ]
    if max_columns is not None and len(collected) > max_columns:
        raise TooManyColumnsError(
            f"{pivot_col} has more than {max_columns} distinct values"
        )
    values = sorted(collected, key=lambda value: (value is None, value))
    if not values:
        return df.select(*by).distinct()

    # Pivot on positions so that Spark does not derive column names from unsanitized values.
    position = F.array_position(F.lit(values).cast("array<string>"), label)
    indexed = df.withColumn("_position", F.coalesce(position, F.lit(len(values))))
    positions = list(range(1, len(values) + 1))
    pivoted = indexed.groupBy(*by).pivot("_position", positions).agg(aggregate)
    columns = zip(
        positions,
        values,
        (_pivot_column_name(value, pivot_col, by) for value in values),
    )
    return pivoted.select(
        *by,
        *(
            F.col(str(pos)).alias(name, metadata={"value": value})
            for pos, value, name in columns
        ),
    )


def _pivot_column_name(value: str | None, pivot_col: str, by: Sequence[str]) -> str:
    """Build a safe name independently of other values. ``USD`` is kept; ``usd`` and ``$`` get a hash for uniqueness."""
    if value is None:
        return f"no_{pivot_col}"
    if re.fullmatch("[A-Z0-9]+", value) and value not in map(str.upper, by):
        return value
    return f"{re.sub('[^A-Za-z0-9]+', '_', value).strip('_') or pivot_col}_{hashlib.sha256(value.encode()).hexdigest()[:12]}"


def unpivot(df: DataFrame, ids: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Unpivot to one row per input row and measure, as ``measure_name`` and ``measure_value``. Nulls are retained."""
    return df.unpivot(list(ids), list(measures), "measure_name", "measure_value")


def split_rows(df: DataFrame, text_col: str, separator: str) -> DataFrame:
    """Split a column on a literal separator and explode it into ``token_no`` (1-based) and ``token``."""
    other_cols = [name for name in df.columns if name != text_col]
    tokens = df.select(
        *other_cols,
        F.posexplode(F.split(text_col, escape_regex(separator), -1)).alias(
            "_at", "token"
        ),
    )
    return tokens.select(
        *other_cols, (F.col("_at") + 1).cast("long").alias("token_no"), "token"
    )


def json_columns(df: DataFrame, json_col: str, fields: JsonFields) -> DataFrame:
    """Replace a JSON string column with typed columns and ``is_object``, which is false for malformed JSON."""
    other_cols = [name for name in df.columns if name != json_col]
    parsed = F.struct(
        is_object("_json", ROOT).alias("is_object"),
        *_extract_json_columns("_json", ROOT, fields),
    )

    def extract_row(value: object) -> dict:
        return {
            "is_object": isinstance(value, dict),
            **_extract_python_fields(value, fields),
        }

    return _parse_json_with_fallback(df, json_col, parsed, extract_row).select(
        *other_cols, "_values.*"
    )


def json_array_rows(
    df: DataFrame, json_col: str, path: str, fields: JsonFields
) -> DataFrame:
    """Replace a JSON string column with one row per element of the array at ``path``: ``element_no`` and typed columns."""
    other_cols = [name for name in df.columns if name != json_col]
    array = F.try_variant_get("_json", f"{ROOT}.{path}", "array<variant>")
    parsed = F.transform(
        array, lambda element: F.struct(*_extract_json_columns(element, "$", fields))
    )

    def extract_rows(value: object) -> list[dict]:
        return [
            _extract_python_fields(element, fields)
            for element in _extract_python_field(value, path, list) or ()
        ]

    arrays = _parse_json_with_fallback(
        df.where(column(json_col).contains("[")), json_col, parsed, extract_rows
    )
    elements = arrays.select(
        *other_cols, F.posexplode_outer("_values").alias("_at", "_element")
    ).where(all_not_null("_at"))
    return elements.select(
        *other_cols, (F.col("_at") + 1).cast("long").alias("element_no"), "_element.*"
    )


def _parse_json_with_fallback(
    df: DataFrame, json_col: str, parsed: Column, fallback: Callable[[object], object]
) -> DataFrame:
    """Add ``_values``: ``parsed`` if Spark can parse the JSON, otherwise ``fallback`` of the value parsed in Python.

    Only strings rejected by Spark's parser are sent to the Python UDF.
    """
    ship_package(df.sparkSession)
    df = with_parsed_json(df, json_col, "_json")
    data_type = df.select(parsed).schema[0].dataType.toNullable()

    def parse_batch(batch: pa.Array) -> pa.Array:
        values = [
            None if raw_json is None else fallback(parse(raw_json))
            for raw_json in batch.to_pylist()
        ]
        return pa.array(values, to_arrow_type(data_type))

    fallback_values = F.arrow_udf(parse_batch, data_type)(
        F.when(F.isnull("_json"), F.make_valid_utf8(column(json_col)))
    )
    return df.withColumn(
        "_values", F.when(all_not_null("_json"), parsed).otherwise(fallback_values)
    )


def _extract_json_columns(
    source: ColumnOrName, root: str, fields: JsonFields
) -> list[Column]:
    return [
        get_typed_field(source, f"{root}.{path}", dtype).alias(name)
        for name, (path, dtype) in fields.items()
    ]


def _extract_python_fields(value: object, fields: JsonFields) -> dict:
    return {
        name: _extract_python_field(value, path, _PYTHON_TYPES[dtype])
        for name, (path, dtype) in fields.items()
    }


def _extract_python_field(value: object, path: str, expected_type: type) -> object:
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    if type(value) is not expected_type:
        return None
    return replace_lone_surrogates(value) if expected_type is str else value
