"""Structure profiling for JSON string columns."""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.executors import ship_package
from tablewright.functions.columns import column
from tablewright.functions.strict_json import parse, replace_lone_surrogates

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "number",
}
_ESCAPE_PATTERN = re.compile(r"[.\[\\]")
_PATH_COUNT_TYPE = pa.struct(
    {"json_path": pa.string(), "value_type": pa.string(), "values": pa.int64()}
)


def profile_json_structure(df: DataFrame, json_col: str) -> DataFrame:
    """Count values (``value_count``) and rows containing them (``row_count``) per ``json_path`` and ``value_type``.

    Paths look like ``$.splits[].code``; dots, opening brackets and backslashes in keys are backslash-escaped.
    Invalid JSON counts as ``malformed`` at ``$``, and SQL nulls are ignored. Each distinct string is parsed once.
    """
    ship_package(df.sparkSession)
    text_counts_df = (
        df.select(column(json_col).alias("text")).dropna().groupBy("text").count()
    )
    count_paths_udf = F.arrow_udf(
        _count_json_paths,
        "array<struct<json_path: string, value_type: string, values: bigint>>",
    )
    return (
        text_counts_df.select(
            "count", F.inline(count_paths_udf(F.make_valid_utf8("text")))
        )
        .groupBy("json_path", "value_type")
        .agg(
            F.sum(F.col("values") * F.col("count")).alias("value_count"),
            F.sum("count").alias("row_count"),
        )
    )


def _count_json_paths(texts: pa.Array) -> pa.Array:
    counters = (Counter(_iter_json_paths(parse(text))) for text in texts.to_pylist())
    return pa.array(
        [
            [(*path_and_type, count) for path_and_type, count in counter.items()]
            for counter in counters
        ],
        pa.list_(_PATH_COUNT_TYPE),
    )


def _iter_json_paths(document: object) -> Iterator[tuple[str, str]]:
    stack = [("$", document)]
    while stack:
        path, value = stack.pop()
        yield path, _TYPE_NAMES.get(type(value), "malformed")
        if isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
        elif isinstance(value, dict):
            stack += [
                (f"{path}.{_escape_key(key)}", member) for key, member in value.items()
            ]


def _escape_key(key: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\\\g<0>", replace_lone_surrogates(key))
