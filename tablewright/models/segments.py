"""Segmentation using k-means clustering on standardized features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.workspace import materialize_with_metrics


def segment(
    df: DataFrame, features: Sequence[Column], num_segments: int, seed: int = 1
) -> DataFrame:
    """Add a zero-based cluster ID as ``segment``. Features must be non-null and are scaled to mean 0, variance 1."""
    feature_names = [f"_feature{index}" for index in range(len(features))]
    moments = {name: F.array(F.avg(name), F.stddev_pop(name)) for name in feature_names}
    features_df, metrics = materialize_with_metrics(
        df.withColumns(dict(zip(feature_names, features))), rows=F.count("*"), **moments
    )
    if not metrics["rows"]:
        return features_df.select(*df.columns, F.lit(0).cast("long").alias("segment"))

    def standardize(name: str) -> Column:
        mean, stddev = metrics[name]
        return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)

    vectors_df = features_df.withColumn(
        "_point", array_to_vector(F.array(*map(standardize, feature_names)))
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        featuresCol="_point",
        predictionCol="segment",
        maxIter=100,
        tol=0.01,
    )
    return (
        kmeans.fit(vectors_df)
        .transform(vectors_df)
        .select(*df.columns, F.col("segment").cast("long"))
    )
