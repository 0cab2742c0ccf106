from datetime import date
from decimal import Decimal

import pytest

from tablewright.cli import main, parameter_value
from tablewright.errors import QueryError, ScriptError
from tablewright.plans import JOBS
from tablewright.scripting.query import run_query
from tablewright.scripting.script import ScriptRunner
from tablewright.scripting.statements import split_statements
from tests.support import assert_rows_equal, query_duckdb, collect_tuples

SCRIPT = """
CREATE OR REPLACE TEMPORARY VIEW numbers AS SELECT id FROM range(5);
-- result: scaled
SELECT id * :factor AS value FROM numbers;
SELECT assert_true(:approved, 'not approved');
-- result: summary
SELECT sum(value) AS total, (SELECT count(*) FROM numbers) AS inputs FROM scaled
"""
# Synthetic SQL injection payloads.
SQL_INJECTION_PAYLOADS = [
    "x' OR '1'='1",
    "\\' OR true --",
    "'; DROP TABLE t; --",
    ":other",
    "${java:version}",
]


@pytest.mark.parametrize("value", SQL_INJECTION_PAYLOADS)
def test_parameter_binding_prevents_sql_injection(spark, value):
    result = run_query(
        spark, "SELECT :one, :many", {"one": value, "many": [value], "other": 1}
    )
    assert collect_tuples(result) == [(value, [value])]


@pytest.mark.parametrize(
    "parameters", [{}, {"table": "nowhere"}, {"table": "range(3) UNION SELECT 1"}]
)
def test_rejects_missing_parameter_or_unknown_table(spark, parameters):
    with pytest.raises(QueryError):
        run_query(spark, "SELECT * FROM IDENTIFIER(:table)", parameters)


def test_split_ignores_semicolons_in_quotes_and_comments():
    script = r"""-- a; b
        SELECT ';', "\";", `;`, r'\' /* ; */ -- ;
            , :a, x::int, ':b';;
        -- result: t
        SELECT 2 -- end"""
    first, second = split_statements(script)
    assert first.sql.endswith("':b'")
    assert (first.parameters, first.result_table) == ({"a"}, None)
    assert (second.sql, second.result_table) == ("SELECT 2 -- end", "t")


def test_split_ignores_statements_in_nested_comments():
    statements = split_statements(
        "/* off: /* old */ ; DROP TABLE t; */ SELECT /*+ COALESCE(1) */ 1 -- a \\\n; b"
    )
    assert [statement.code.strip() for statement in statements] == [
        "SELECT /*+ COALESCE(1) */ 1"
    ]


@pytest.mark.parametrize(
    "ending",
    ["/* /* */ ; SELECT 2", "BEGIN SELECT 2; END", "outer: /**/ begin SELECT 2; END"],
)
def test_rejects_unclosed_comment_or_compound_statement_before_execution(
    spark, tmp_path, ending
):
    runner = ScriptRunner(spark, str(tmp_path))
    with pytest.raises(QueryError):
        runner.run(f"SELECT 1; {ending}")
    assert runner.log().isEmpty()


@pytest.mark.parametrize("in_same_session", [False, True])
def test_resume_restores_views_and_variables(spark, tmp_path, in_same_session):
    script = """
        CREATE TEMPORARY VIEW v AS SELECT 1 AS n; DROP VIEW v; CREATE TEMPORARY VIEW v AS SELECT 2 AS n;
        DECLARE began = current_timestamp(); DECLARE VARIABLE run_id STRING; SET VARIABLE run_id = uuid();
        -- result: before
        SELECT run_id, began, n FROM v;
        SELECT assert_true(:approved);
        -- result: after
        SELECT run_id, began, n FROM v"""
    session = spark.newSession()
    with pytest.raises(ScriptError, match="statement 8"):
        ScriptRunner(session, str(tmp_path)).run(script, {"approved": False})
    runner = ScriptRunner(
        session if in_same_session else spark.newSession(), str(tmp_path)
    )
    runner.run(script, {"approved": True})
    assert collect_tuples(runner.table("after").read()) == collect_tuples(
        runner.table("before").read()
    )


def test_restore_failure_is_logged_and_preserves_progress(spark, tmp_path):
    script = "CREATE TEMPORARY VIEW v AS SELECT * FROM given; SELECT 1; SELECT assert_true(:approved)"

    def create_runner(has_view: bool) -> ScriptRunner:
        session = spark.newSession()
        session.range(1).createTempView("given" if has_view else "other")
        return ScriptRunner(session, str(tmp_path))

    for has_view in (True, False):
        with pytest.raises(ScriptError):
            create_runner(has_view).run(script, {"approved": False})
    create_runner(True).run(script, {"approved": True})
    assert [entry[:2] for entry in collect_log_entries(create_runner(True))][2:] == [
        (3, "failed"),
        (1, "failed"),
        (3, "done"),
    ]


def collect_log_entries(runner: ScriptRunner) -> list[tuple]:
    return collect_tuples(
        runner.log().orderBy("entry_no").select("statement_no", "status", "row_count")
    )


def test_script_resumes_from_failed_statement_in_new_session(spark, tmp_path):
    with pytest.raises(ScriptError, match="not approved") as exc_info:
        ScriptRunner(spark.newSession(), str(tmp_path)).run(
            SCRIPT, {"factor": 2, "approved": False}
        )
    assert exc_info.value.statement_no == 3

    runner = ScriptRunner(spark.newSession(), str(tmp_path))
    runner.run(SCRIPT, {"factor": 2, "approved": True})
    first_run_entries = [(1, "done", None), (2, "done", 5), (3, "failed", None)]
    assert collect_log_entries(runner) == [
        *first_run_entries,
        (3, "done", None),
        (4, "done", 1),
    ]
    assert runner.table("scaled").version == 1
    assert collect_tuples(runner.table("summary").read()) == [(20, 5)]

    runner.run(SCRIPT, {"factor": 2, "approved": True})
    assert runner.table("scaled").version == 2


def test_resume_reruns_statement_when_its_parameter_changes(spark, tmp_path):
    runner = ScriptRunner(spark.newSession(), str(tmp_path))
    with pytest.raises(ScriptError):
        runner.run(SCRIPT, {"factor": 2})
    runner.run(SCRIPT, {"factor": 3, "approved": True})
    assert collect_tuples(runner.table("summary").read()) == [(30, 5)]


def test_cli_lists_all_jobs(capsys):
    assert main(["list"]) == 0
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ] == list(JOBS)


def test_cli_runs_job_with_options(spark, tiny_dir, tmp_path, capsys):
    command = ["run", "page_by_offset", "--data", tiny_dir]
    assert (
        main(
            [
                *command,
                "--set",
                "size=3",
                "--save",
                str(tmp_path / "page"),
                "--format",
                "json",
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.json(str(tmp_path / "page")).select("row_no"), [(41,), (42,), (43,)]
    )
    assert main([*command, "--set", "colour=red"]) == 1
    assert "it has: offset, size" in capsys.readouterr().err


def test_cli_runs_query_file(spark, tiny_dir, tmp_path):
    query_file = tmp_path / "holds.sql"
    query_file.write_text(
        "SELECT hold_id FROM IDENTIFIER(:table) WHERE amount > :least;"
    )
    parameters = ["--param", "table=account_holds", "--param", "least=500.5"]
    assert (
        main(
            [
                "query",
                str(query_file),
                "--data",
                tiny_dir,
                *parameters,
                "--save",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    expected = query_duckdb(
        tiny_dir, "SELECT hold_id FROM account_holds WHERE amount > 500.5"
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), expected)


def test_cli_infers_parameter_types():
    raw_values = [
        "7",
        "0.10",
        '["a"]',
        "2024-02-29",
        '"2024-02-29"',
        "00100",
        "01010101",
        "NaN",
    ]
    expected = [
        7,
        Decimal("0.10"),
        ["a"],
        date(2024, 2, 29),
        "2024-02-29",
        "00100",
        "01010101",
        "NaN",
    ]
    assert list(map(parameter_value, raw_values)) == expected
