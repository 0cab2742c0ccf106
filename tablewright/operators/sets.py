"""Set operations. Columns are matched by name, and comparisons are null-safe."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import column, make_struct

# A row's multiplicity in each operation's result, given its counts in the left and right inputs.
MULTIPLICITY_RULES = {
    "union_all": lambda left, right: left + right,
    "intersect_all": F.least,
    "except_all": lambda left, right: left - right,
    "union": lambda left, right: left + right > 0,
    "intersect": lambda left, right: (left > 0) & (right > 0),
    "except": lambda left, right: (left > 0) & (right == 0),
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a one-row DataFrame for generating report categories, so that they appear even without data."""
    return spark.range(1, numPartitions=1)


def set_operations(
    left: DataFrame,
    right: DataFrame,
    operations: Sequence[str] = tuple(MULTIPLICITY_RULES),
) -> DataFrame:
    """Compute any of the operations in ``MULTIPLICITY_RULES``, returning ``operation``, the row, and its ``copies``.

    A single aggregation, shared by all operations, counts each row on both sides. Duplicates are returned as
    counts rather than expanded, so a heavily duplicated row costs no more than any other.
    """
    columns = [column(name) for name in left.columns]
    combined = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    counts = combined.groupBy(*columns).agg(
        F.count_if("_left").alias("_a"), F.count_if(~F.col("_left")).alias("_b")
    )
    results = [
        make_struct(
            operation=F.lit(name),
            copies=MULTIPLICITY_RULES[name](F.col("_a"), F.col("_b")).cast("long"),
        )
        for name in operations
    ]
    exploded = counts.select(*columns, F.inline(F.array(*results)))
    return exploded.filter(F.col("copies") > 0).select("operation", *columns, "copies")
