"""Reports on the sales star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.functions.numbers import WeightedMean, widen_decimal, to_decimal
from tablewright.operators.ranking import get_page_by_offset
from tablewright.operators.reshape import unpivot
from tablewright.sources.catalog import load

__all__ = [
    "revenue_by_region_year",
    "weighted_mean_aggregate",
    "unpivot_measures",
    "page_by_offset",
]


def revenue_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count and exact revenue by customer region and order year.

    Rows are pre-aggregated by join key before joining, so each shuffle is smaller than the last and large orders or
    customers can't cause skew. Revenue is summed as decimals, so the result doesn't depend on row order.
    """

    def aggregate_and_join(
        df: DataFrame, left_key: str, table: str, right_key: str, *group_cols: str
    ) -> DataFrame:
        return sum_by(df, left_key, *group_cols).join(
            load(spark, data_dir, table), F.col(left_key) == F.col(right_key)
        )

    def sum_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue")
        )

    net_price = to_decimal("l_extendedprice", 12, 2) * (
        1 - to_decimal("l_discount", 4, 2)
    )
    lines = load(spark, data_dir, "lineitem").withColumns(
        {"line_count": F.lit(1), "revenue": widen_decimal(net_price, 4)}
    )
    orders = aggregate_and_join(lines, "l_orderkey", "orders", "o_orderkey")
    orders = orders.withColumn("order_year", F.year("o_orderdate").cast("long"))
    customers = aggregate_and_join(
        orders, "o_custkey", "customer", "c_custkey", "order_year"
    )
    nations = aggregate_and_join(
        customers, "c_nationkey", "nation", "n_nationkey", "order_year"
    )
    regions = nations.join(
        load(spark, data_dir, "region"), F.col("n_regionkey") == F.col("r_regionkey")
    )
    return sum_by(regions, "r_name", "order_year")


def weighted_mean_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's quantity-weighted mean discount, with counts of used and skipped lines."""
    discount = WeightedMean("l_discount", weight="l_quantity")
    metrics = {
        "used_lines": discount.used(),
        "skipped_lines": discount.skipped(),
        "weighted_discount": discount.mean(),
    }
    return (
        load(spark, data_dir, "lineitem")
        .groupBy("l_suppkey")
        .agg(*alias_columns(metrics))
    )


def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot order lines to long format, with one row for the discount and one for the tax."""
    lines = load(spark, data_dir, "lineitem").withColumn(
        "l_linenumber", F.col("l_linenumber").cast("long")
    )
    return unpivot(
        lines, ["l_orderkey", "l_linenumber", "l_partkey"], ["l_discount", "l_tax"]
    )


def page_by_offset(
    spark: SparkSession, data_dir: str, offset: int = 40, size: int = 20
) -> DataFrame:
    """Return one page of orders, sorted by descending price."""
    orders = load(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_totalprice"
    )
    return get_page_by_offset(
        orders, [F.desc_nulls_last("o_totalprice"), "o_orderkey"], offset, size
    )
