"""Quality filtering by weak supervision.

Each rule casts a positive or negative vote on a document, or abstains. Its accuracy on good and on bad documents
is estimated from the votes alone, by expectation-maximisation (Dawid and Skene, 1979). A document is then
classified by its posterior probability of being good, so a single unreliable rule can't reject it.

    metrics_df = with_text_metrics(docs)
    scored_df = LabelModel.fit(metrics_df).judge(metrics_df)
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import make_struct
from tablewright.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    occurrence_counts,
    concat_ranges,
)
from tablewright.llm.frames import apply_text_udf, struct_array, with_struct_fields
from tablewright.llm.words import Words, shingles

# The most common function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that for it with as was on be by at this have from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans par plus pas au sur
    el y los del se las por con no una su para es al lo
"""

# Characters are counted by their UTF-8 lead byte, and every non-ASCII character counts as a letter.
_LEAD_BYTES = bytes(range(0xC0, 0x100))
_BYTE_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + _LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
}
TEXT_METRICS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_plain_words",
    "n_stop_words",
    "n_sentences",
)
_REPEAT_WIDTH = 3


@dataclass(frozen=True)
class Rule:
    """A labelling function with two SQL predicates. Abstains if neither is true, and votes negative if both are."""

    name: str
    approves: str
    objects: str

    @property
    def vote(self) -> Column:
        return (
            F.when(F.expr(self.objects), -1).when(F.expr(self.approves), 1).otherwise(0)
        )


RULES = (
    Rule("symbols", "n_symbols < 0.03 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters > 0.88 * word_chars", "n_letters < 0.75 * word_chars"),
    Rule(
        "plain_words",
        "n_plain_words > 0.65 * n_words",
        "n_plain_words < 0.55 * n_words",
    ),
    Rule("capitals", "n_capitals < 0.15 * n_letters", "n_capitals > 0.4 * n_letters"),
    Rule("digits", "n_digits < 0.05 * word_chars", "n_digits > 0.2 * word_chars"),
    Rule(
        "exclamations",
        "n_exclamations < 0.03 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
    Rule("stop_words", "n_stop_words > 0.1 * n_words", "n_stop_words < 0.05 * n_words"),
    Rule("sentences", "n_sentences > 0.02 * n_words", "n_sentences < 0.005 * n_words"),
    Rule(
        "word_length",
        "word_chars > 3 * n_words AND word_chars < 10 * n_words",
        "word_chars > 12 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "repeated_words",
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
)

# The prior assumes that a rule accepts most good documents and rejects half of the bad ones.
# It is weighted at 0.1% of the corpus size, and keeps the two classes identifiable even if one is absent.
_PRIOR_ACCURACY = np.array([[0.95], [0.5]])
_PRIOR_WEIGHT = 0.001
_TOLERANCE = 1e-9
_MAX_STEPS = 1000


def with_text_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the count columns listed in :data:`TEXT_METRICS`. All are 0 for null or empty text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, ``n_repeat_words`` counts words in any
    trigram that repeats within the text, and ``n_plain_words`` counts words that start and end with a letter.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            _compute_text_metrics,
            ", ".join(f"{name} bigint" for name in TEXT_METRICS),
            text,
        ),
    )


def _compute_text_metrics(texts: Ragged) -> pa.Array:
    words = Words.of(texts)
    hashes = words.hashes()
    histograms = np.array([np.bincount(text, minlength=256) for text in texts])
    lines = [
        [line for line in text.tobytes().split(b"\n") if line.strip()] for text in texts
    ]
    is_letter = np.array([byte > 0x7F or chr(byte).isalpha() for byte in range(256)])
    return struct_array(
        n_words=hashes.sizes,
        **{
            name: histograms[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        n_lines=[len(doc_lines) for doc_lines in lines],
        n_dup_lines=[len(doc_lines) - len(set(doc_lines)) for doc_lines in lines],
        n_repeat_words=_count_repeated_words(hashes),
        n_plain_words=hashes.count(
            is_letter[words.first_bytes] & is_letter[words.last_bytes]
        ),
        n_stop_words=hashes.count(_is_stop_word(hashes.values)),
        n_sentences=hashes.count(np.isin(words.last_bytes, list(b".?"))),
    )


def _count_repeated_words(words: Ragged) -> np.ndarray:
    ngrams = shingles(words, _REPEAT_WIDTH)
    is_repeated = (
        occurrence_counts(
            ngrams.values + ngrams.owners.view(np.uint64) * GOLDEN_RATIO_64
        )
        > 1
    )
    repeat_starts = concat_ranges(words.offsets[:-1], ngrams.sizes)[is_repeated]
    in_repeat = np.zeros(len(words.values), bool)
    for offset in range(_REPEAT_WIDTH):
        in_repeat[repeat_starts + offset] = True
    return words.count(in_repeat)


def _is_stop_word(hashes: np.ndarray) -> np.ndarray:
    stop_hashes = _stop_word_hashes()
    return stop_hashes.take(np.searchsorted(stop_hashes, hashes), mode="clip") == hashes


@cache
def _stop_word_hashes() -> np.ndarray:
    return np.sort(
        Words.of(Ragged.from_binary(pa.array([STOP_WORDS.encode()]))).hashes().values
    )


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the class prior for good documents, and each rule's accuracy on good and bad documents."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> "LabelModel":
        """Estimate rule accuracies from all rows, including duplicates. Empty input returns the prior.

        Rows with the same votes are equivalent to the model, so one aggregation reduces the corpus to a count per
        vote pattern. There are at most ``3 ** len(rules)`` patterns.
        """
        votes = F.array(*(rule.vote for rule in rules))
        patterns = sorted(metrics_df.groupBy(votes).count().collect())
        vote_matrix = np.array([pattern for pattern, _ in patterns]).reshape(
            -1, len(rules)
        )
        counts = np.array([count for _, count in patterns], float)
        pseudocount = 1 + _PRIOR_WEIGHT * counts.sum()
        model = cls(rules, 0.5, *np.repeat(_PRIOR_ACCURACY, len(rules), axis=1))
        posterior = np.zeros(len(counts))
        for _ in range(_MAX_STEPS):
            previous_posterior = posterior
            posterior = model._posterior(vote_matrix)
            if np.allclose(previous_posterior, posterior, rtol=0, atol=_TOLERANCE):
                break
            weights = np.array([posterior, 1 - posterior]) * counts
            correct_votes = np.array(
                [weights[0] @ (vote_matrix > 0), weights[1] @ (vote_matrix < 0)]
            )
            accuracies = (correct_votes + pseudocount * _PRIOR_ACCURACY) / (
                weights @ (vote_matrix != 0) + pseudocount
            )
            model = cls(
                rules,
                (weights[0].sum() + pseudocount) / (counts.sum() + 2 * pseudocount),
                *accuracies,
            )
        return model

    def judge(
        self,
        metrics_df: DataFrame,
        threshold: float = 0.5,
        min_words: int = 50,
        max_repeat_percent: int = 50,
    ) -> DataFrame:
        """Score each document, adding ``quality_probability``, ``base_failed`` and ``kept``.

        Text that is too short (including null or empty) or too repetitive is flagged ``base_failed`` and never
        kept. Other text is kept if its probability is at least ``threshold``. Identical rows get the same result.
        """
        prior_log_odds, positive_weights, negative_weights = self._evidence()
        log_odds = F.lit(prior_log_odds)
        for rule, positive_weight, negative_weight in zip(
            self.rules, positive_weights.tolist(), negative_weights.tolist()
        ):
            log_odds += F.get(
                F.lit([negative_weight, 0.0, positive_weight]), rule.vote + 1
            )
        probability = 1 / (1 + F.exp(-log_odds))
        word_count = F.col("n_words")
        failed = (word_count < min_words) | (
            100 * F.col("n_repeat_words") > max_repeat_percent * word_count
        )
        result = make_struct(
            base_failed=failed,
            kept=~failed & (probability >= threshold),
            quality_probability=probability,
        )
        return with_struct_fields(metrics_df, result)

    def _evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good, and per-rule log-likelihood ratios for positive and negative votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def _posterior(self, votes: np.ndarray) -> np.ndarray:
        prior_log_odds, positive_weights, negative_weights = self._evidence()
        return 1 / (
            1
            + np.exp(
                -(
                    prior_log_odds
                    + (votes > 0) @ positive_weights
                    + (votes < 0) @ negative_weights
                )
            )
        )
