"""Strict validation of raw CSV lines against a declared layout.

Spark's CSV reader repairs stray quotes and parses numbers and dates leniently. A settlement import must
reject such lines with a reason, so each line is validated with regular expressions before any field is cast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.functions.text import is_full_match, null_if_empty

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


@dataclass(frozen=True)
class CsvField:
    """A CSV column definition: its Spark type, an optional validation regex, and whether a value is required."""

    name: str
    data_type: str = "string"
    pattern: str | None = None
    required: bool = True

    def parse(self, text: Column) -> Column:
        """Cast ``text`` to the field's type, returning null if it is empty or invalid."""
        if self.pattern:
            text = F.when(is_full_match(text, self.pattern), text)
            return text.try_cast(self.data_type)
        return null_if_empty(text).try_cast(self.data_type)


def parse_lines(df: DataFrame, line_col: str, layout: Sequence[CsvField]) -> DataFrame:
    """Add one typed column per field, plus ``reason``: the first validation error, or null for a valid line.

    Invalid lines get null in every typed column and never fail the job.
    """
    raw_line = F.col(line_col)
    fields = F.col("_fields")
    has_valid_quotes = is_full_match(
        raw_line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
    )
    tokens = F.regexp_extract_all(
        F.concat(raw_line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    text_cols = {
        f"_text_{field.name}": _unquote(F.get(fields, index))
        for index, field in enumerate(layout)
    }

    reason = (
        F.when(null_if_empty(raw_line).isNull(), "the line is empty")
        .when(fields.isNull(), "a quote is open or misplaced")
        .when(
            F.size(fields) != len(layout),
            F.format_string(f"%d fields, not {len(layout)}", F.size(fields)),
        )
    )
    for field, text in zip(layout, map(F.col, text_cols)):
        if field.required:
            reason = reason.when(text == "", f"{field.name} is missing")
        is_invalid = (text != "") & F.col(field.name).isNull()
        reason = reason.when(
            is_invalid, f"{field.name} is not a valid {field.data_type}"
        )

    return (
        df.withColumn("_fields", evaluate_once(F.when(has_valid_quotes, tokens)))
        .withColumns(text_cols)
        .withColumns(
            {
                field.name: field.parse(F.col(text))
                for field, text in zip(layout, text_cols)
            }
        )
        .withColumn("reason", evaluate_once(reason))
        .withColumns(
            {
                field.name: F.when(F.col("reason").isNull(), F.col(field.name))
                for field in layout
            }
        )
        .drop("_fields", *text_cols)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
