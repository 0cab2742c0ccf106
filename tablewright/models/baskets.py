"""Association rule mining for market basket analysis."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import lookup_join
from tablewright.session import get_shuffle_partitions
from tablewright.workspace import materialize, materialize_with_metrics, release


def mine_association_rules(
    df: DataFrame,
    items: Column,
    min_count: int,
    min_support: float,
    min_confidence: float,
) -> DataFrame:
    """Return all association rules that meet the count, support and confidence thresholds.

    Each row with a non-empty ``items`` array is a basket. Each rule has a sorted ``antecedent`` of any size, a single
    ``consequent``, ``basket_count``, ``support``, ``confidence`` and ``lift``. Spark's FP-growth finds the frequent
    itemsets. Thresholds are applied to integer counts, so rounding never drops a rule that is exactly at a threshold.
    """
    baskets, metrics = materialize_with_metrics(
        df.select(F.array_distinct(items).alias("items")).filter(
            F.array_size("items") > 0
        ),
        count=F.count("*"),
    )
    num_baskets = metrics["count"]
    confidence_threshold = Fraction(str(min_confidence))
    count_threshold = max(min_count, ceil(Fraction(str(min_support)) * num_baskets), 1)
    if count_threshold > num_baskets:
        frequent_itemsets = baskets.limit(0).withColumn("freq", F.lit(0).cast("long"))
    else:
        fp_growth = FPGrowth(
            minSupport=(count_threshold - 0.5) / num_baskets,
            numPartitions=get_shuffle_partitions(df.sparkSession),
        )
        frequent_itemsets = fp_growth.fit(baskets).freqItemsets
    itemsets = materialize(
        frequent_itemsets.select(F.sort_array("items").alias("items"), "freq")
    )
    release(baskets)

    rules = itemsets.select(
        F.col("freq").alias("basket_count"),
        "items",
        F.explode("items").alias("consequent"),
    )
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    item_counts = itemsets.filter(F.array_size("items") == 1).select(
        F.col("items")[0], "freq"
    )
    rules = rules.join(itemsets.toDF("antecedent", "antecedent_count"), "antecedent")
    rules = rules.filter(
        f"basket_count * {confidence_threshold.denominator} >= antecedent_count * {confidence_threshold.numerator}"
    )
    confidence = F.col("basket_count") / F.col("antecedent_count")
    return lookup_join(
        rules,
        item_counts.toDF("consequent", "consequent_count"),
        ["consequent"],
        "inner",
    ).select(
        "antecedent",
        "consequent",
        "basket_count",
        (F.col("basket_count") / num_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence * num_baskets / F.col("consequent_count")).alias("lift"),
    )
