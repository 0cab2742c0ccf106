"""Sequential execution of SQL scripts, with an execution log and support for resuming after a failure.

Statements end with a semicolon. A query preceded by the comment ``-- result: name`` is written to the
table ``name``, which later statements can query by that name::

    CREATE OR REPLACE TEMPORARY VIEW recent AS SELECT * FROM postings;

    -- result: large_postings
    SELECT * FROM recent WHERE abs(amount) >= :threshold;
"""

import hashlib
import json
import logging
import re
import time
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from itertools import takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import ScriptError
from tablewright.functions.columns import make_struct
from tablewright.functions.json_values import to_json_with_nulls
from tablewright.scripting.query import run_query
from tablewright.scripting.statements import Statement, split_statements
from tablewright.sources.storage import Location
from tablewright.sources.tables import StoredTable

logger = logging.getLogger(__name__)

LOG_SCHEMA = """
    entry_no bigint, statement_no bigint, status string, result_table string, row_count bigint,
    started_at timestamp, seconds double, error string, statement string"""

_SESSION_STATEMENT_PATTERN = re.compile(
    r"(SET|RESET|USE|DECLARE|(UN)?CACHE|(CREATE(\s+OR\s+REPLACE)?|DROP)(\s+GLOBAL)?\s+TEMP(ORARY)?)\b",
    re.IGNORECASE,
)
_VIEW_CHANGE_PATTERN = re.compile(r"(CREATE|DROP|ALTER|CACHE)\b", re.IGNORECASE)
_ALTER_VIEW_PATTERN = re.compile(
    r"ALTER\s+VIEW\s+(?:global_temp\.)?`?(\w+)`?\s", re.IGNORECASE
)
_DECLARE_PATTERN = re.compile(r"\ADECLARE(\s+OR\s+REPLACE)?\b", re.IGNORECASE)
_ASSIGNMENT_PATTERN = re.compile(
    r"(SET\s+VAR(IABLE)?|EXECUTE\s+IMMEDIATE)\b", re.IGNORECASE
)


@dataclass(frozen=True)
class _SessionEffect:
    """Session state changes made by a completed statement, which must be reapplied when a script resumes."""

    signature: str
    must_rerun: bool
    new_views: list[str]
    variables: dict[str, list[str]]
    """The type and JSON value of each variable the statement may have set. Values are restored, not recomputed."""


class ScriptRunner:
    """Runs SQL scripts, storing their result tables and execution log in an output directory."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self._output = output
        self._log = Location(spark, f"{output}/log")
        self._log.make_folder()

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self._output}/tables/{name}")

    def log(self) -> DataFrame:
        """Return one row per statement execution, with a ``status`` of ``done`` or ``failed``."""
        return self.spark.read.schema(LOG_SCHEMA).json(self._log.path)

    def run(
        self,
        script: str,
        parameters: Mapping[str, object] | None = None,
        restart: bool = False,
    ) -> None:
        """Run the script, raising :class:`ScriptError` at the first statement that fails.

        If the previous run didn't finish, its completed statements are skipped, up to the first whose text or
        parameter values have changed. Set ``restart`` to rerun every statement.
        """
        parameters = parameters or {}
        statements = split_statements(script)
        previous_effects = [] if restart else self._unfinished_progress()
        unchanged = takewhile(
            lambda pair: _fingerprint_statement(pair[0], parameters)
            == pair[1].signature,
            zip(statements, previous_effects),
        )
        completed = [effect for _, effect in unchanged]
        for statement_no, statement in enumerate(statements, start=1):
            entry = {
                "statement_no": statement_no,
                "statement": statement.sql,
                "result_table": statement.result_table,
                "started_at": datetime.now(timezone.utc).isoformat(),
            }
            start_time = time.monotonic()
            try:
                if statement_no <= len(completed):
                    self._restore(statement, parameters, completed[statement_no - 1])
                    continue
                entry["row_count"], effect = self._execute(statement, parameters)
            except Exception as error:
                self._record(
                    entry,
                    start_time,
                    status="failed",
                    error=str(error),
                    completed=completed,
                )
                raise ScriptError(statement_no, str(error)) from error
            completed.append(effect)
            self._record(
                entry,
                start_time,
                status="done",
                completed=completed if statement_no < len(statements) else [],
            )

    def _execute(
        self, statement: Statement, parameters: Mapping[str, object]
    ) -> tuple[int | None, _SessionEffect]:
        """Run a statement and return its result table's row count, if any, and its effect on the session."""
        views_before = self._temporary_views(statement)
        row_count = None
        result_df = run_query(self.spark, statement.sql, parameters)
        if statement.result_table:
            stored_df = self.table(statement.result_table).replace(result_df)
            stored_df.createOrReplaceTempView(statement.result_table)
            row_count = stored_df.count()
        elif result_df.columns:
            # Force evaluation of queries without a result table so that assert_true can fail the script.
            result_df.write.format("noop").mode("append").save()

        views_after = self._temporary_views(statement)
        code = statement.code
        alter_match = _ALTER_VIEW_PATTERN.match(code)
        has_view_changes = views_after != views_before or bool(
            alter_match and alter_match[1].lower() in views_after
        )
        return row_count, _SessionEffect(
            signature=_fingerprint_statement(statement, parameters),
            must_rerun=has_view_changes
            or bool(
                _SESSION_STATEMENT_PATTERN.match(code)
                and not _ASSIGNMENT_PATTERN.match(code)
            ),
            new_views=sorted(views_after - views_before),
            variables=(
                self._variables(statement)
                if _DECLARE_PATTERN.match(code) or _ASSIGNMENT_PATTERN.match(code)
                else {}
            ),
        )

    def _restore(
        self,
        statement: Statement,
        parameters: Mapping[str, object],
        effect: _SessionEffect,
    ) -> None:
        """Restore a completed statement's session state, in either a new session or that of the interrupted run."""
        if statement.result_table:
            self.table(statement.result_table).read().createOrReplaceTempView(
                statement.result_table
            )
        elif effect.must_rerun:
            for view in effect.new_views:
                self.spark.catalog.dropTempView(view)
            run_query(
                self.spark,
                _DECLARE_PATTERN.sub("DECLARE OR REPLACE", statement.code),
                parameters,
            )
        for name, (data_type, value) in effect.variables.items():
            bindings = {"value": value, "schema": f"value {data_type}"}
            run_query(
                self.spark,
                f"SET VARIABLE `{name}` = from_json(:value, :schema).value",
                bindings,
            )

    def _temporary_views(self, statement: Statement) -> set[str]:
        if not _VIEW_CHANGE_PATTERN.match(statement.code):
            return set()
        return {
            view.viewName.lower()
            for view in self.spark.sql("SHOW VIEWS IN global_temp").collect()
        }

    def _variables(self, statement: Statement) -> dict[str, list[str]]:
        """Return the type and JSON value of each session variable named in the statement."""
        variables = {}
        for name in statement.names:
            variable = F.expr(f"system.session.`{name}`")
            with suppress(AnalysisException):
                variable_df = self.spark.range(1).select(
                    F.typeof(variable), to_json_with_nulls(make_struct(value=variable))
                )
                variables[name] = list(variable_df.first())
        return variables

    def _record(self, entry: dict, start_time: float, **outcome: object) -> None:
        seconds = round(time.monotonic() - start_time, 3)
        entry = {
            "entry_no": len(self._log.names()) + 1,
            **entry,
            **outcome,
            "seconds": seconds,
        }
        (self._log / f"{entry['entry_no']:08d}.json").publish_text(
            json.dumps(entry, default=asdict)
        )
        logger.info(
            "statement %(statement_no)d %(status)s after %(seconds).1f s", entry
        )

    def _unfinished_progress(self) -> list[_SessionEffect]:
        """Return the effects of the last run's completed statements, or an empty list if that run finished."""
        entries = self._log.names()
        logged_effects = (
            json.loads((self._log / entries[-1]).read_text())["completed"]
            if entries
            else []
        )
        return [_SessionEffect(**effect) for effect in logged_effects]


def _fingerprint_statement(
    statement: Statement, parameters: Mapping[str, object]
) -> str:
    bindings = [(name, parameters.get(name)) for name in sorted(statement.parameters)]
    return hashlib.sha256(
        repr((statement.sql, statement.result_table, bindings)).encode()
    ).hexdigest()[:16]
