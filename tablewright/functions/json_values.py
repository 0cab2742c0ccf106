"""Strictly typed JSON field extraction using Spark's variant type.

``from_json`` and ``get_json_object`` coerce types and accept some invalid JSON. These helpers return null on a
type mismatch, so ``"2"`` and ``2.0`` are not read as integers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, column, evaluate_once
from tablewright.sources.formats import TIMESTAMP_FORMAT_OPTIONS

ROOT = "$[0]"


def with_parsed_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into a variant column with the value at ``ROOT``, or null for malformed JSON.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in the array
    ``[text, checksum of text]``: the checksum is the second element only if the text is exactly one value.

    Spark also rejects some valid JSON: objects with duplicate keys, and input that exceeds its limits on nesting
    depth, number length or key length. Fall back to :mod:`.strict_json` where the result is null.
    """
    checksum = F.xxhash64(column(json_col))
    wrapped = F.concat(
        F.lit("["), column(json_col), F.lit(","), checksum.cast("string"), F.lit("]")
    )
    is_valid = F.try_variant_get(output_col, "$[1]", "bigint") == checksum
    return df.withColumn(
        output_col, evaluate_once(F.try_parse_json(wrapped))
    ).withColumn(output_col, F.when(is_valid, F.col(output_col)))


def get_typed_field(value: ColumnOrName, path: str, data_type: str) -> Column:
    """Extract a ``string``, ``bigint`` or ``boolean`` at a path like ``$.device.os``; null if missing or mistyped."""
    actual_type = F.schema_of_variant(F.try_variant_get(column(value), path, "variant"))
    return F.when(
        actual_type == data_type.upper(),
        F.try_variant_get(column(value), path, data_type),
    )


def is_object(value: ColumnOrName, path: str) -> Column:
    return F.try_variant_get(column(value), path, "struct<>").isNotNull()


def to_json_with_nulls(value: ColumnOrName) -> Column:
    """Serialize to single-line JSON, preserving null fields and microsecond timestamp precision."""
    return F.to_json(
        column(value), {"ignoreNullFields": "false", **TIMESTAMP_FORMAT_OPTIONS}
    )
