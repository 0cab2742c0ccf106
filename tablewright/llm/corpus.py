"""Schemas and readers for the corpus input tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.skew import estimate_input_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if a few small input files would limit parallelism."""
    docs = load(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        estimate_input_bytes(docs) < spark._jconf.filesMaxPartitionBytes()
        and 2 * len(docs.inputFiles()) < parallelism
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs
