"""Jobs that parse delimited, JSON and free-form text into queryable columns."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import all_not_null
from tablewright.functions.text import clean_email, clean_phone, clean_text
from tablewright.operators import reshape
from tablewright.plans.ledger import load_raw_postings
from tablewright.sources.catalog import load

__all__ = ["split_rows", "json_columns", "json_array_rows", "clean_contacts"]

ATTRIBUTE_FIELDS = {
    "device_os": ("device.os", "string"),
    "device_build": ("device.build", "bigint"),
    "attempt": ("attempt", "bigint"),
    "verified": ("verified", "boolean"),
}
SPLIT_FIELDS = {"code": ("code", "string"), "cents": ("cents", "bigint")}


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each posting's tag list into one row per tag with its position, keeping empty and duplicate tags."""
    tagged = (
        load_raw_postings(spark, data_dir, "tag_list")
        .filter(all_not_null("tag_list"))
        .distinct()
    )
    return reshape.split_rows(tagged, "tag_list", "|")


def json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each posting's JSON attributes into typed columns. Malformed JSON and type mismatches yield nulls."""
    return reshape.json_columns(
        load_raw_postings(spark, data_dir, "attrs").distinct(),
        "attrs",
        ATTRIBUTE_FIELDS,
    )


def json_array_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the ``splits`` array in the postings' JSON attributes into a child table."""
    postings = load_raw_postings(spark, data_dir, "attrs").distinct()
    splits = reshape.json_array_rows(postings, "attrs", "splits", SPLIT_FIELDS)
    return splits.withColumnRenamed("element_no", "split_no")


def clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each account's holder name, email and phone number for comparison."""
    return load(spark, data_dir, "accounts").select(
        "account_id",
        clean_text("holder_name").alias("clean_name"),
        clean_email("email").alias("clean_email"),
        clean_phone("phone").alias("clean_phone"),
    )
