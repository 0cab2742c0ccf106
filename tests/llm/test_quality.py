"""Tests for weak supervision rules and the ordinal classifier."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.ordinal_classifier import OrdinalClassifier, TrainingConfig
from tablewright.llm.weak_rules import LabelModel, Rule, with_text_metrics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    create_documents_df,
    generate_prose,
    add_conflicting_columns,
    reference_words,
)
from tests.support import assert_rows_equal, create_df, collect_tuples

RATINGS_SCHEMA = "doc_id bigint, grade int"


def reference_quality_counts(text: str | None) -> tuple:
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_counts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 100_000),
        "a <b>\n\n \na <b>\n \na <b>\r\n",
    ]
    texts += [
        "".join(rng.choices(["a", "A", "12345678", " ", "\n", "é|"], k=60))
        for _ in range(300)
    ]
    metrics_df = with_text_metrics(create_documents_df(spark, texts))
    counts_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(
        counts_df,
        [(index, *reference_quality_counts(text)) for index, text in enumerate(texts)],
    )


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.7, 0.55])
    rng = np.random.default_rng(2)
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 6)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 6)) < 0.8)
    rows = [
        (row_votes.tolist(), bool(label > 0), 100, 0)
        for row_votes, (label,) in zip(votes, true_labels)
    ]
    metrics_df = create_df(
        spark,
        rows,
        "votes array<int>, good boolean, n_words bigint, n_repeat_words bigint",
    )
    model = LabelModel.fit(
        metrics_df,
        [Rule(str(i), f"votes[{i}] > 0", f"votes[{i}] < 0") for i in range(6)],
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
    (model_accuracy,) = (
        model.judge(metrics_df)
        .agg(F.avg((F.col("kept") == F.col("good")).cast("int")))
        .first()
    )
    assert (
        model_accuracy
        > 0.95
        > 0.7
        > ((votes >= 0).all(axis=1) == (true_labels[:, 0] > 0)).mean()
    )


def test_label_model_rejects_low_quality_text_but_tolerates_one_negative_vote(spark):
    rng = random.Random(3)
    # The low-quality samples are synthetic: generated prose corrupted with symbols.
    bad_texts = [
        generate_prose(rng, 100).replace(" ", noise)
        for noise in ("### ", "!! ", "$$$ ") * 10
    ]
    good_texts = [
        *(generate_prose(rng, 100) for _ in range(200)),
        generate_prose(rng, 200) + "\nMenu" * 8,
    ]
    texts = [*good_texts, *bad_texts, *EDGE_CASE_TEXTS]
    metrics_df = with_text_metrics(
        add_conflicting_columns(
            create_documents_df(spark, texts, [None] * len(texts)), "Kept", "n_words"
        )
    )
    labeled_df = LabelModel.fit(metrics_df).judge(metrics_df)
    assert_rows_equal(
        labeled_df.filter("kept").select("text"), [(text,) for text in good_texts]
    )
    assert_passthrough_columns_unchanged(labeled_df)


def test_label_model_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(4)
    metrics_df = with_text_metrics(
        create_documents_df(
            spark, [generate_prose(rng, rng.randrange(50, 200)) for _ in range(300)]
        )
    )
    assert LabelModel.fit(metrics_df).judge(metrics_df).filter("NOT kept").isEmpty()


def test_classifier_predicts_held_out_grades(spark):
    rng, grade_scale = random.Random(5), [1, 2, 3, 5]
    grades = [rng.choice(grade_scale) for _ in range(1200)]
    texts = [
        " ".join(
            [
                generate_prose(rng, 30),
                *["lucid"] * 3 * grade,
                *["drivel"] * 3 * (5 - grade),
            ]
        )
        for grade in grades
    ]
    docs_df = create_documents_df(spark, texts)
    ratings = [
        *enumerate(grades[:900]),
        (0, grades[0]),
        (None, 1),
        (1, None),
        (5000, 4),
    ]
    model = OrdinalClassifier.fit(
        docs_df, create_df(spark, ratings, RATINGS_SCHEMA), TrainingConfig(max_rows=800)
    )
    assert (
        model.grades.tolist() == grade_scale and (np.diff(model.thresholds) > 0).all()
    )
    held_out = collect_tuples(
        model.grade(docs_df.filter("doc_id >= 900"), min_grade=3).select(
            "doc_id", "expected_grade", "kept"
        )
    )
    assert (
        np.mean([abs(predicted - grades[doc_id]) for doc_id, predicted, _ in held_out])
        < 0.25
    )
    assert (
        np.mean([is_kept == (grades[doc_id] >= 3) for doc_id, _, is_kept in held_out])
        > 0.95
    )


def test_classifier_grades_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(random.Random(6), 100_000), "one", "one"]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts, [*range(len(texts) - 2), 3, None]),
        "kept",
        "grade",
        "features",
    )
    model = OrdinalClassifier.fit(
        docs_df,
        create_df(spark, [(index, index % 3) for index in range(13)], RATINGS_SCHEMA),
    )
    graded_df = model.grade(docs_df, min_grade=1)
    rows = collect_tuples(
        graded_df.select("text", "expected_grade", "tail_probability")
    )
    assert len(rows) == len(texts) and len(set(rows)) == len(set(texts))
    assert all(
        0 <= predicted <= 2 and 0 <= tail_probability <= 1
        for _, predicted, tail_probability in rows
    )
    assert_passthrough_columns_unchanged(graded_df)


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, False)), ([(0, 4)], (4.0, 1.0, True))]
)
def test_classifier_is_constant_with_fewer_than_two_grades(spark, ratings, expected):
    docs_df = create_documents_df(spark, ["some text"])
    graded_df = OrdinalClassifier.fit(
        docs_df, create_df(spark, ratings, RATINGS_SCHEMA)
    ).grade(docs_df, min_grade=3)
    assert collect_tuples(
        graded_df.select("expected_grade", "tail_probability", "kept")
    ) == [expected]
