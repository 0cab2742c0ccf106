"""Ledger import and export jobs: settlement files, table exports and samples."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once, all_not_null
from tablewright.functions.json_values import to_json_with_nulls
from tablewright.functions.numbers import zero_if_null
from tablewright.functions.sql_text import insert_statement
from tablewright.operators.aggregates import group_concat
from tablewright.operators.reconcile import reconcile
from tablewright.operators.sampling import sample_related_tables
from tablewright.operators.sets import union_all
from tablewright.operators.skew import prepare_for_reuse
from tablewright.plans.ledger import load_raw_postings
from tablewright.session import run_concurrently
from tablewright.sources.catalog import load, load_all_as_stored, load_as_stored
from tablewright.sources.csv_lines import CsvField, parse_lines
from tablewright.sources.formats import FORMATS, SELF_DESCRIBING_FORMATS, read_files
from tablewright.sources.tables import StoredTable
from tablewright.workspace import new_shared_path

__all__ = [
    "import_csv_files",
    "reconcile_settlement_files",
    "file_round_trip",
    "export_nested_json",
    "export_insert_statements",
    "sample_linked_tables",
]

SETTLEMENT_AMOUNT = CsvField(
    "amount", "decimal(12,2)", r"-?[0-9]{1,10}(?:\.[0-9]{1,2})?"
)
SETTLEMENT_LAYOUT = (
    CsvField("ref_code"),
    CsvField("account_id", "bigint", "[0-9]{1,18}"),
    CsvField("value_date", "date", "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    SETTLEMENT_AMOUNT,
    CsvField("note", required=False),
)
# Maps each child table of accounts to its row count column in the sample report.
ACCOUNT_CHILD_TABLES = {
    "postings": "posting_rows",
    "account_holds": "hold_rows",
    "account_changes": "change_rows",
}


def import_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw settlement lines and report whether each was accepted, with the reason for any rejection.

    Valid lines are appended to the typed ``settlements`` table, and invalid ones to ``quarantine`` with their raw
    text. Lines already in the target table are skipped, so reloading files or retrying a load is idempotent.
    """
    output = output or new_shared_path(spark, "import_csv_files")
    line_key = ["file_id", "line_no"]
    lines = (
        load(spark, data_dir, "import_lines").filter(F.col("line_no") != 1).distinct()
    )
    parsed = prepare_for_reuse(parse_lines(lines, "raw_line", SETTLEMENT_LAYOUT))
    valid = parsed.filter(~all_not_null("reason")).drop("raw_line", "reason")
    invalid = parsed.filter(all_not_null("reason")).select(*lines.columns, "reason")

    def append_new_rows(table_name: str, df: DataFrame) -> DataFrame:
        table = StoredTable(spark, f"{output}/{table_name}")
        table.append(
            df.join(table.read(), line_key, "left_anti") if table.exists else df
        )
        return table.read()

    accepted, rejected = run_concurrently(
        spark,
        partial(append_new_rows, "settlements", valid),
        partial(append_new_rows, "quarantine", invalid),
    )
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        *line_key,
        F.isnull("reason").alias("accepted"),
        *(field.name for field in SETTLEMENT_LAYOUT),
        "reason",
    )


def reconcile_settlement_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile agency postings against the agencies' settlement files by reference code.

    Unlike the import, this accepts any line with a reference code and a valid amount. References that don't match
    are also written to ``exceptions``.
    """
    output = output or new_shared_path(spark, "reconcile_settlement_files")
    postings = load_raw_postings(
        spark, data_dir, "channel", "ref_code", "amount"
    ).filter(F.col("channel") == "agency")
    fields = F.split(F.replace("raw_line", F.lit('"')), ",", 5)
    lines = load(spark, data_dir, "import_lines").select(
        "file_id",
        "line_no",
        F.get(fields, 0).alias("ref_code"),
        evaluate_once(SETTLEMENT_AMOUNT.parse(F.get(fields, 3))).alias("amount"),
    )
    is_valid = (F.col("ref_code") != "") & all_not_null("amount")
    sources = {
        "ledger": postings.drop("channel").filter(is_valid).distinct(),
        "file": lines.filter(is_valid).distinct(),
    }
    outcomes = StoredTable(spark, f"{output}/outcomes").replace(
        reconcile(["ref_code"], "amount", **sources)
    )
    StoredTable(spark, f"{output}/exceptions").replace(
        outcomes.filter(F.col("outcome") != "matched")
    )
    return outcomes


def file_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the postings as Parquet, ORC, CSV and JSON, and return the rows read back from each export.

    Each format has its own directory, which a rerun overwrites. The CSV and JSON files are gzipped because
    uncompressed text is many times larger than the source table.
    """
    output = output or new_shared_path(spark, "file_round_trip")
    postings = load(spark, data_dir, "postings")

    def export_and_import(file_format: str) -> DataFrame:
        export = StoredTable(
            spark, f"{output}/{file_format}", file_format=file_format, compact=True
        )
        export.replace(postings)
        schema = None if file_format in SELF_DESCRIBING_FORMATS else postings.schema
        df = read_files(spark, [export.path], file_format, schema)
        return df.select(F.lit(file_format).alias("file_format"), "*")

    return union_all(
        run_concurrently(spark, *(partial(export_and_import, name) for name in FORMATS))
    )


def export_nested_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each account with its address, products and open holds as a nested document in JSON Lines format."""
    output = output or new_shared_path(spark, "export_nested_json")
    open_holds = load(spark, data_dir, "account_holds").filter(F.isnull("ends_at"))
    hold_json = to_json_with_nulls(F.struct("hold_id", "amount"))
    hold_lists = group_concat(open_holds, ["account_id"], hold_json, ["hold_id"])
    accounts = load(spark, data_dir, "accounts").join(hold_lists, "account_id", "left")

    # The holds are already serialized as JSON, so prepend them as text to the account's other members.
    members = F.substr(
        to_json_with_nulls(
            F.struct("account_id", "holder_name", "address", "products")
        ),
        F.lit(2),
    )
    document = F.concat_ws("", F.lit('{"open_holds":['), "joined", F.lit("],"), members)
    documents = prepare_for_reuse(
        accounts.select(
            "account_id",
            zero_if_null("value_count").alias("open_hold_count"),
            document.alias("document"),
        )
    )
    StoredTable(spark, f"{output}/documents", file_format="text").replace(
        documents.select("document")
    )
    return documents


def export_insert_statements(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "postings",
) -> DataFrame:
    """Export a table as standard SQL, one INSERT per row, for loading into another database."""
    output = output or new_shared_path(spark, "export_insert_statements")
    df = load_as_stored(spark, data_dir, table)
    statements = df.select(insert_statement(table, df.schema).alias("statement"))
    return StoredTable(spark, f"{output}/{table}", file_format="text").replace(
        statements
    )


def sample_linked_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Write a deterministic sample of accounts with all their child rows, and return row counts per account."""
    output = output or new_shared_path(spark, "sample_linked_tables")
    tables = load_all_as_stored(spark, data_dir, ["accounts", *ACCOUNT_CHILD_TABLES])
    samples = sample_related_tables(tables, "accounts", "account_id", fraction, seed)

    def write_sample(table_name: str) -> DataFrame:
        df = StoredTable(spark, f"{output}/{table_name}").replace(samples[table_name])
        return df.select("account_id", F.lit(table_name).alias("table"))

    written_rows = union_all(
        run_concurrently(spark, *(partial(write_sample, name) for name in samples))
    )
    counts = [
        F.count_if(F.col("table") == table).alias(name)
        for table, name in ACCOUNT_CHILD_TABLES.items()
    ]
    return written_rows.groupBy("account_id").agg(*counts)
