"""Document grading using ordinal regression on hashed text features.

The cumulative-link model (McCullagh, 1980) has one weight vector and ordered thresholds:
``P(grade > k) = sigmoid(weights . features - thresholds[k])``. Grade probabilities are therefore always consistent,
and documents can be filtered on the probability of reaching any minimum grade.

    model = OrdinalClassifier.fit(docs, ratings)
    selected = model.grade(docs, min_grade=3).where("kept")
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import column
from tablewright.llm.arrays import GOLDEN_RATIO_64, Ragged, run_start_mask
from tablewright.llm.frames import apply_text_udf, struct_array, with_struct_fields
from tablewright.llm.words import Words
from tablewright.workspace import materialize, release

_FEATURE = np.dtype([("index", "<i4"), ("value", "<f4")])
_STEM_BYTES = 6
_REPEAT_MARKER = 1 << 16
_BATCH_ROWS = 32
_THRESHOLD_RATE = 1.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. The two size limits cap the sample collected to the driver and do not apply to scoring."""

    max_rows: int = 20_000
    """Maximum number of rated documents to train on, sampled by a hash of their ids."""
    max_feature_bytes: int = 64 << 20
    """Maximum total size of the sample's feature vectors."""
    feature_bits: int = 18
    min_association: float = 4.0
    """Minimum association, in standard errors, with ``grade > k`` for some ``k`` for a feature to be selected."""
    epochs: int = 8
    min_steps: int = 2000
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class OrdinalClassifier:
    grades: np.ndarray
    """The grades seen in training, in ascending order."""
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        doc_id: str = "doc_id",
        text: str = "text",
        grade: str = "grade",
    ) -> "OrdinalClassifier":
        """Train on ``ratings``, which has ``doc_id`` and a numeric ``grade``.

        Ratings with a null id or grade, or with no matching document, are ignored. Multiple ratings of a document are
        aggregated to their lower median, and ``docs`` is deduplicated by id. With only one distinct grade, the model
        predicts it with probability 1. With no ratings, it predicts null.
        """
        features, sample_grades = _collect_training_sample(
            docs, ratings, config, doc_id, text, grade
        )
        grades, labels = np.unique(sample_grades, return_inverse=True)
        if len(grades) < 2:
            return cls(
                grades, np.empty(0), np.zeros(1 << config.feature_bits, np.float32)
            )
        return cls(grades, *_fit_model(features, labels, config))

    def grade(
        self,
        docs: DataFrame,
        min_grade: float,
        min_probability: float = 0.5,
        text: str = "text",
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept``, without a shuffle.

        Null or empty texts have no features and are graded by the thresholds alone. Identical texts get identical
        grades, and ``min_probability`` is inclusive. A model with no grades predicts null and sets ``kept`` to false.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict(texts: Ragged) -> pa.Array:
            grades = broadcast_model.value.grades
            probabilities = broadcast_model.value.probabilities(texts)
            tail_probs = np.minimum(
                probabilities[:, grades >= min_grade].sum(axis=1), 1
            )
            null_mask = np.full(len(texts), not len(grades))
            return struct_array(
                expected_grade=pa.array(
                    (probabilities * grades).sum(axis=1), mask=null_mask
                ),
                tail_probability=pa.array(tail_probs, mask=null_mask),
                kept=(tail_probs >= min_probability) & ~null_mask,
            )

        schema = "expected_grade double, tail_probability double, kept boolean"
        return with_struct_fields(docs, apply_text_udf(predict, schema, text))

    def probabilities(self, texts: Ragged) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        scores = _compute_scores(
            hash_features(texts, len(self.weights).bit_length() - 1), self.weights
        )
        cdf = _sigmoid(self.thresholds - scores[:, None])
        return np.diff(cdf, prepend=0, append=1)[:, : len(self.grades)]


def hash_features(texts: Ragged, bits: int) -> Ragged:
    """Hash each text into a sparse feature vector with ``2 ** bits`` dimensions.

    Each word yields three features: the ASCII-lowercased word, a prefix that approximates its stem, and its shape
    (first and last byte, or a marker if it repeats the previous word). Shapes capture case, punctuation and repetition
    even for unseen words. Each value is ``sqrt(feature count / word count)``.
    """
    words = Words.of(texts)
    hashes = words.hashes(fold_case=True)
    row_offsets = hashes.owners.view(np.uint64) << bits
    stems = replace(
        words, ends=np.minimum(words.ends, words.starts.values + _STEM_BYTES)
    ).hashes(fold_case=True)
    boundary_bytes = (words.first_bytes.astype(np.uint64) << 8) + words.last_bytes
    shapes = (
        np.where(
            run_start_mask(hashes.values) | run_start_mask(row_offsets),
            boundary_bytes,
            _REPEAT_MARKER,
        )
        * GOLDEN_RATIO_64
    )
    flat_indices = np.concatenate(
        [
            row_offsets + (hashed >> 64 - bits)
            for hashed in (hashes.values, stems.values, shapes)
        ]
    )
    flat_indices = np.sort(flat_indices.astype(np.min_scalar_type(len(texts) << bits)))
    run_starts = np.flatnonzero(run_start_mask(flat_indices))
    row_indices = (flat_indices[run_starts] >> bits).astype(np.int64)
    features = np.empty(len(run_starts), _FEATURE)
    features["index"] = flat_indices[run_starts] & (1 << bits) - 1
    features["value"] = np.sqrt(
        np.diff(run_starts, append=len(flat_indices)) / hashes.sizes[row_indices]
    )
    return Ragged.from_sizes(features, np.bincount(row_indices, minlength=len(texts)))


def _collect_training_sample(
    docs: DataFrame,
    ratings: DataFrame,
    config: TrainingConfig,
    doc_id: str,
    text: str,
    grade: str,
) -> tuple[Ragged, np.ndarray]:
    """Collect the features and grades of rated documents in deterministic hash order, up to the configured limits."""
    sampled_ratings = (
        ratings.select(
            column(doc_id).alias("doc_id"), column(grade).cast("double").alias("grade")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY grade)").alias("grade")
        )
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "doc_id"))
        .orderBy("draw")
        .limit(config.max_rows)
    )
    texts = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    features = apply_text_udf(
        lambda chunk: hash_features(chunk, config.feature_bits).to_binary(),
        "binary",
        "text",
    )
    examples = materialize(
        texts.join(F.broadcast(sampled_ratings), "doc_id")
        .select("draw", "grade", features.alias("features"))
        .groupBy("draw", "grade")
        .agg(F.max("features").alias("features"))
    )
    sizes = (
        examples.select("draw", F.length("features").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    excess_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy(), dtype=np.int64) > config.max_feature_bytes
    ]
    sample = (
        (
            examples.filter(F.col("draw") < int(excess_hashes[0]))
            if len(excess_hashes)
            else examples
        )
        .toArrow()
        .sort_by("draw")
    )
    release(examples)
    return Ragged.from_binary(sample["features"], _FEATURE), sample["grade"].to_numpy()


def _fit_model(
    features: Ragged, labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    relevance = _feature_relevance(features, labels, config)
    is_selected = (relevance > 0)[features.values["index"]]
    selected = features.values[is_selected]
    selected["value"] *= relevance[selected["index"]]
    thresholds, weights = _maximise_likelihood(
        Ragged.from_sizes(selected, features.count(is_selected)), labels, config
    )
    return thresholds, (weights * relevance).astype(np.float32)


def _feature_relevance(
    features: Ragged, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Score each feature by its strongest association with any ``grade > k`` split, or 0 if not significant.

    Scaling features by this score keeps the many weak features from outweighing the few informative ones in training.
    """
    num_features = 1 << config.feature_bits
    targets = [
        (is_above - is_above.mean()) / is_above.std()
        for is_above in (labels > k for k in range(labels.max()))
    ]
    sums = np.zeros((2 + len(targets), num_features))
    row_offset = 0
    for chunk in features.chunks(num_features):
        indices, values, rows = (
            chunk.values["index"],
            chunk.values["value"],
            row_offset + chunk.owners,
        )
        sums += [
            np.bincount(indices, values * factor, num_features)
            for factor in (1, values, *(y[rows] for y in targets))
        ]
        row_offset += len(chunk)
    total = sums[0]
    sum_squares = sums[1]
    association = np.abs(sums[2:]).max(axis=0)
    is_significant = association**2 > config.min_association**2 * np.maximum(
        sum_squares - total**2 / len(labels), 1e-6
    )
    return (
        np.divide(association, total, out=np.zeros(num_features), where=is_significant)
        ** 2
    )


def _maximise_likelihood(
    features: Ragged, labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights with AdaGrad. Threshold gaps are learned in log space to keep thresholds ordered."""
    cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    prior_logits = np.log(cdf / (1 - cdf))
    spacing = np.append(prior_logits[0], np.log(np.diff(prior_logits)))
    weights = np.zeros(1 << config.feature_bits)
    # Start the squared-gradient accumulators above zero so a rare feature does not take a full step on its first update.
    spacing_accum = np.full(len(spacing), 1e3)
    weight_accum = np.full(len(weights), 0.1)
    rng = np.random.default_rng(config.seed)
    for _ in range(max(config.min_steps, config.epochs * len(labels) // _BATCH_ROWS)):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = features.take(batch_indices)
        batch_labels = labels[batch_indices]
        bounds = np.r_[-np.inf, _thresholds_from_spacing(spacing), np.inf]
        scores = _compute_scores(batch, weights)
        lower_cdf = _sigmoid(bounds[batch_labels] - scores)
        upper_cdf = _sigmoid(bounds[batch_labels + 1] - scores)
        # The loss is -log(upper_cdf - lower_cdf). This form of its gradients stays finite when both are near 0 or 1.
        gap_term = 1 / np.expm1(np.diff(bounds))[batch_labels]
        bounds_grad = np.bincount(batch_labels, lower_cdf + gap_term, len(bounds))
        bounds_grad += np.bincount(
            batch_labels + 1, upper_cdf - 1 - gap_term, len(bounds)
        )
        spacing_grad = np.cumsum(bounds_grad[-2:0:-1])[::-1] * np.append(
            1, np.exp(spacing[1:])
        )
        active_indices, inverse = np.unique(batch.values["index"], return_inverse=True)
        weight_grad = np.bincount(
            inverse,
            (1 - upper_cdf - lower_cdf)[batch.owners] * batch.values["value"],
            len(active_indices),
        )

        spacing_accum += spacing_grad**2
        spacing -= _THRESHOLD_RATE * spacing_grad / np.sqrt(spacing_accum)
        weight_accum[active_indices] += weight_grad**2
        weights[active_indices] -= (
            config.learning_rate * weight_grad / np.sqrt(weight_accum[active_indices])
        )
    return _thresholds_from_spacing(spacing), weights


def _thresholds_from_spacing(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))


def _compute_scores(features: Ragged, weights: np.ndarray) -> np.ndarray:
    return np.bincount(
        features.owners,
        weights[features.values["index"]] * features.values["value"],
        len(features),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
