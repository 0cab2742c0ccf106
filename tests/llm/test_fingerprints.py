import random

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm.arrays import Ragged
from tablewright.llm.fingerprints import MinHasher
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    reference_shingles,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_tuples


def fingerprint_single_text(hasher: MinHasher, text: str | None) -> bytes:
    return hasher.fingerprint_all(Ragged.from_binary(pa.array([text or ""])))[0].as_py()


@pytest.mark.parametrize(("bits", "words"), [(1, 1500), (4, 1500), (4, 20), (8, 20)])
def test_jaccard_estimates_are_accurate_and_unbiased_even_with_mostly_empty_bins(
    spark, bits, words
):
    rng = random.Random(1)
    hasher = MinHasher(bits=bits)
    rows = []
    for _ in range(200):
        text = generate_prose(rng, words)
        edited_text = apply_random_edits(rng, text, rng.randrange(words // 3))
        shingle_sets = reference_shingles(text), reference_shingles(edited_text)
        rows.append(
            (
                fingerprint_single_text(hasher, text),
                fingerprint_single_text(hasher, edited_text),
                len(shingle_sets[0] & shingle_sets[1])
                / len(shingle_sets[0] | shingle_sets[1]),
            )
        )
    pairs = create_df(spark, rows, "one binary, other binary, jaccard double")
    errors = np.array(
        collect_tuples(
            pairs.select(hasher.similarity("one", "other") - pairs["jaccard"])
        )
    )
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_fingerprint_depends_only_on_full_text(spark):
    hasher = MinHasher()
    long_text = generate_prose(random.Random(2), 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[: len(long_text) * 9 // 10],
    ]
    result = hasher.add_fingerprints(
        add_conflicting_columns(
            create_documents_df(spark, texts, [None] * len(texts)), "fingerprint"
        )
    )
    expected = [fingerprint_single_text(hasher, text) for text in texts]
    assert_rows_equal(
        result.select("fingerprint"), [(fingerprint,) for fingerprint in expected]
    )
    assert {len(fingerprint) for fingerprint in expected} == {128}
    assert len(set(expected)) == len(
        {frozenset(reference_shingles(text)) for text in texts}
    )
    assert_passthrough_columns_unchanged(result)


def test_similarity_of_identical_unrelated_and_null_fingerprints(spark):
    hasher = MinHasher()
    fp_empty, fp_one, fp_two = (
        fingerprint_single_text(hasher, text) for text in (None, "one", "two")
    )
    pairs = create_df(
        spark,
        [
            (fp_empty, fp_empty),
            (fp_one, fp_one),
            (fp_one, None),
            (fp_one, fp_two),
            (fp_one, fp_empty),
        ],
        "a binary, b binary",
    )
    similarities = [
        value for (value,) in collect_tuples(pairs.select(hasher.similarity("a", "b")))
    ]
    assert similarities[:3] == [1, 1, None] and all(
        0 <= value < 0.1 for value in similarities[3:]
    )
