"""SQL-style table utilities and ledger jobs for PySpark that produce exact results on skewed data."""

from tablewright.plans import JOBS
from tablewright.plans.sales import revenue_by_region_year
from tablewright.scripting.query import register_tables, run_query
from tablewright.scripting.script import ScriptRunner
from tablewright.session import build_session
from tablewright.sources.catalog import load
from tablewright.sources.tables import StoredTable

__all__ = [
    "JOBS",
    "ScriptRunner",
    "StoredTable",
    "build_session",
    "load",
    "register_tables",
    "revenue_by_region_year",
    "run_query",
]
