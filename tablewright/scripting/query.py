"""Execution of single SQL statements with named parameters."""

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import QueryError
from tablewright.sources.catalog import SCHEMAS, TABLE_SUFFIX, load, load_as_stored
from tablewright.sources.storage import Location


def register_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str] | None = None
) -> None:
    """Register tables as temporary views of the same name. Defaults to all tables in ``data_dir``."""
    if tables is None:
        entries = Location(spark, data_dir).names()
        tables = [
            entry.removesuffix(TABLE_SUFFIX)
            for entry in entries
            if entry.endswith(TABLE_SUFFIX)
        ]
    for table in tables:
        loader = load if table in SCHEMAS else load_as_stored
        loader(spark, data_dir, table).createOrReplaceTempView(f"`{table}`")


def run_query(
    spark: SparkSession, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run parameterized SQL, where ``:name`` binds a value or list and ``IDENTIFIER(:name)`` a table or column.

    Spark binds the parameters, which prevents SQL injection through their values. Missing parameters, unknown
    tables and other parse or analysis errors raise :class:`QueryError` before any rows are read.
    """
    try:
        return spark.sql(sql, args=dict(parameters or {}))
    except AnalysisException as error:
        raise QueryError(error.getMessage() or str(error)) from error
