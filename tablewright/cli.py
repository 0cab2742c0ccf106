"""The command line: list the jobs, run one, or run your own query or script."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import ConfigurationError, TablewrightError
from tablewright.functions.routines import register_routines
from tablewright.plans import JOB_MODULES, JOBS
from tablewright.scripting.query import register_tables, run_query
from tablewright.scripting.script import ScriptRunner
from tablewright.session import build_session
from tablewright.sources.formats import FORMATS, write_files

_OPTION_PARSERS = {int: int, int | None: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        print(format_job_list())
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    try:
        result_df = arguments.action(
            build_session(arguments.master, dict(arguments.conf)), arguments
        )
    except TablewrightError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if arguments.save:
        write_files(result_df, arguments.save, arguments.format)
    else:
        result_df.show(arguments.show, truncate=60)
    return 0


def format_job_list() -> str:
    """Format the jobs grouped by module, each with the first line of its docstring."""
    lines = []
    for module in JOB_MODULES:
        lines.append(_summary(module))
        lines += [f"  {name:<29}{_summary(JOBS[name])}" for name in module.__all__]
    return "\n".join(lines)


def parameter_value(text: str) -> object:
    """Parse a command-line SQL parameter as JSON, then as an ISO date, falling back to the raw string."""
    with suppress(ValueError):
        return json.loads(text, parse_float=Decimal, parse_constant=str)
    with suppress(ValueError):
        return datetime.strptime(text, "%Y-%m-%d").date()
    return text


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = JOBS[arguments.job]
    options = dict(
        arguments.set, **({"output": arguments.output} if arguments.output else {})
    )
    return job(
        spark,
        arguments.data,
        **{
            name: _parse_option_value(job, name, text) for name, text in options.items()
        },
    )


def _parse_option_value(job: Callable, name: str, text: str) -> object:
    job_params = dict(list(inspect.signature(job).parameters.items())[2:])
    if name not in job_params:
        raise ConfigurationError(
            f"{job.__name__} has no option {name}; it has: {', '.join(job_params) or 'none'}"
        )
    try:
        return _OPTION_PARSERS.get(job_params[name].annotation, str)(text)
    except ValueError as error:
        raise ConfigurationError(f"option {name}: {error}") from error


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    register_tables(spark, arguments.data)
    register_routines(spark)
    return run_query(
        spark,
        arguments.file.read_text(encoding="utf-8-sig"),
        _parse_parameters(arguments),
    )


def _run_script(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    register_tables(spark, arguments.data)
    register_routines(spark)
    runner = ScriptRunner(spark, arguments.output)
    runner.run(
        arguments.file.read_text(encoding="utf-8-sig"),
        _parse_parameters(arguments),
        arguments.restart,
    )
    return runner.log().orderBy("entry_no", ascending=False)


def _parse_parameters(arguments: argparse.Namespace) -> dict[str, object]:
    return {name: parameter_value(text) for name, text in arguments.param}


def _summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    assignment_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data",
        required=True,
        help="the folder that holds the tables as <name>.parquet",
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new folder instead of showing it",
    )
    common.add_argument(
        "--format", choices=FORMATS, default="parquet", help="the format for --save"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument("--conf", help="a Spark setting", **assignment_kwargs)
    sql_common = argparse.ArgumentParser(add_help=False, parents=[common])
    sql_common.add_argument("file", type=Path, help="the file with the SQL text")
    sql_common.add_argument(
        "--param",
        help="the value of :NAME, as JSON, a date or plain text",
        **assignment_kwargs,
    )

    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser("run", parents=[common], help="run a job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--output",
        help="the folder for the tables that the job keeps; reuse it to resume",
    )
    run.add_argument("--set", help="an option of the job", **assignment_kwargs)
    run.set_defaults(action=_run_job)

    commands.add_parser(
        "query", parents=[sql_common], help="run one SQL query"
    ).set_defaults(action=_run_query)

    script = commands.add_parser(
        "script",
        parents=[sql_common],
        help="run or resume a SQL script, and show its log",
    )
    script.add_argument(
        "--output", required=True, help="the folder for the script's tables and log"
    )
    script.add_argument(
        "--restart", action="store_true", help="start from the first statement"
    )
    script.set_defaults(action=_run_script)
    return parser
