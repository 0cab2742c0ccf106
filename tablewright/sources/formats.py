"""Read and write Parquet, ORC, CSV and JSON with options that make a round trip lossless.

By default Spark's text formats truncate timestamps to milliseconds, and its CSV source trims whitespace, rewrites
line breaks and reads empty strings as null. The CSV written here follows RFC 4180, with null as an empty field and
the empty string as ``""``.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.errors import SchemaError

SELF_DESCRIBING_FORMATS = ("parquet", "orc")
FORMATS = (*SELF_DESCRIBING_FORMATS, "csv", "json")

TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}
_CSV_DIALECT = {
    **TIMESTAMP_FORMAT_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"csv": _CSV_DIALECT, "json": TIMESTAMP_FORMAT_OPTIONS}
_ZSTD_OPTIONS = {"compression": "zstd"}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_READ_OPTIONS = {
    # The reader converts an unquoted empty field to nullValue, then every nullValue to null. A sentinel
    # that appears in no file therefore distinguishes null from "" and from any other string.
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "nullValue": uuid4().hex,
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {
        **TIMESTAMP_FORMAT_OPTIONS,
        "mode": "FAILFAST",
        "maxStringLen": str(2**31 - 1),
    },
}


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: str | None = None,
    compact: bool = False,
) -> None:
    """Write ``df`` to a directory that must not exist yet. ``compact`` uses gzip for text formats, otherwise zstd."""
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS.get(file_format, {}))
    if compact:
        writer = writer.options(
            **(
                _ZSTD_OPTIONS
                if file_format in SELF_DESCRIBING_FORMATS
                else _GZIP_OPTIONS
            )
        )
    writer.save(path, partitionBy=partition_by)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read files written by :func:`write_files`. CSV and JSON require ``schema`` and fail on malformed records."""
    if schema is None and file_format not in SELF_DESCRIBING_FORMATS:
        raise SchemaError(f"{file_format} files carry no types: declare a schema")
    reader = spark.read.format(file_format).options(
        **_READ_OPTIONS.get(file_format, {}), **options
    )
    return reader.load(list(paths), schema=schema)
