"""Predefined jobs over the catalog's tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take ``output``, a
directory in which they can be rerun or resumed; it defaults to a new directory under ``spark.checkpoint.dir``.
Where a job's result can be expressed in plain SQL, ``sql/<job>.sql`` contains a DuckDB reference query that the
tests validate the job against.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tablewright.plans import (
    balances,
    design,
    enrichment,
    exchange,
    housekeeping,
    master_data,
    networks,
    parsing,
    predictions,
    reports,
    restructuring,
    sales,
    saved_sql,
    streams,
)

JOB_MODULES = (
    sales,
    reports,
    balances,
    enrichment,
    parsing,
    design,
    networks,
    master_data,
    exchange,
    housekeeping,
    restructuring,
    saved_sql,
    streams,
    predictions,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def get_reference_sql() -> dict[str, str]:
    """Return the DuckDB reference query of each job that has one, keyed by job name."""
    sql_files = (files(__package__) / "sql").iterdir()
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_files
    }
