"""A scorecard: logistic regression over categorical and binned features."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import column, all_not_null
from tablewright.workspace import materialize_with_metrics

_HASH_BUCKETS = 1024
_BUCKET_METADATA = {"ml_attr": {"type": "nominal", "num_vals": _HASH_BUCKETS}}


@dataclass(frozen=True)
class Scorecard:
    """A logistic regression model with an intercept and a weight for each feature value, including null.

    Feature hashing maps values to a fixed number of buckets, so the model's size is independent of the data.
    A value not seen in training gets a weight of 0 unless its hash collides with a known value.
    """

    features: Mapping[str, Column]
    intercept: float
    weights: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Mapping[str, Column], label_col: str
    ) -> "Scorecard":
        """Train on all rows whose boolean ``label_col`` is not null.

        With only one class, the model predicts the smoothed base rate. Rows with identical features and label are
        aggregated into one weighted example. This is lossless and lets the solver iterate over the distinct
        combinations instead of the full table.
        """
        hashed_features = [
            _hash_bucket(value).alias(name) for name, value in features.items()
        ]
        counts = (
            df.filter(all_not_null(label_col))
            .groupBy(*hashed_features, column(label_col).cast("int").alias("label"))
            .count()
        )
        examples, metrics = materialize_with_metrics(
            counts,
            rows=F.sum("count"),
            positives=F.sum(F.col("count") * F.col("label")),
        )
        row_count = metrics["rows"] or 0
        positive_count = metrics["positives"] or 0
        if positive_count in (0, row_count):
            return cls(
                features,
                math.log((positive_count + 1) / (row_count - positive_count + 1)),
                {},
            )

        features_with_metadata = [
            F.col(name).alias(name, metadata=_BUCKET_METADATA) for name in features
        ]
        vector_columns = [f"_{name}_vector" for name in features]
        stages = [
            OneHotEncoder(
                inputCols=list(features), outputCols=vector_columns, dropLast=False
            ),
            VectorAssembler(inputCols=vector_columns, outputCol="features"),
            # L2 regularization acts as a fixed prior: it stabilizes rare values and weakens as the data grows.
            LogisticRegression(
                weightCol="count",
                regParam=2 / row_count,
                standardization=False,
                tol=1e-4,
            ),
        ]
        model = (
            Pipeline(stages=stages)
            .fit(examples.select(*features_with_metadata, "label", "count"))
            .stages[-1]
        )
        weights = (
            model.coefficients.toArray().reshape(len(features), _HASH_BUCKETS).tolist()
        )
        return cls(features, model.intercept, dict(zip(features, weights)))

    def probability(self) -> Column:
        """Return the positive-class probability as a native column expression."""
        log_odds = F.lit(self.intercept)
        for name, weights in self.weights.items():
            log_odds += F.from_json(F.lit(json.dumps(weights)), "array<double>")[
                _hash_bucket(self.features[name])
            ]
        return 1 / (1 + F.exp(-log_odds))


def _hash_bucket(value: Column) -> Column:
    return F.pmod(F.hash(value), F.lit(_HASH_BUCKETS))
