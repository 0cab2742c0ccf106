import random
from fractions import Fraction
from itertools import combinations

import pytest

from tablewright.llm import components, prefix_join
from tablewright.llm.prefix_join import (
    drop_near_duplicates,
    near_duplicate_components,
    similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    reference_shingles,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples


def brute_force_jaccard_pairs(
    shingle_sets: list[set], threshold: Fraction
) -> list[tuple[int, int]]:
    pairs = combinations(
        [index for index, shingles in enumerate(shingle_sets) if shingles], 2
    )
    return [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]


def reference_components(
    shingle_sets: list[set], threshold: Fraction
) -> list[tuple[int, int, int]]:
    labels = list(range(len(shingle_sets)))
    for a, b in brute_force_jaccard_pairs(shingle_sets, threshold):
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = (
            labels
            if min_label == max_label
            else [min_label if label == max_label else label for label in labels]
        )
    return [
        (index, len(shingles), label)
        for index, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate short texts from a small vocabulary, so many pairs fall just above or below any Jaccard threshold."""
    rng = random.Random(seed)
    vocabulary = "abcdefghijklmnopqrstuv"
    return [
        " ".join(rng.choices(vocabulary, range(1, 23), k=rng.randrange(14)))
        for _ in range(400)
    ]


def test_components_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    edit_chain = [generate_prose(rng, 120)]
    long_text = generate_prose(rng, 20_000)
    passage = generate_prose(rng, 60)
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    boundary_texts = ["a b c d e f g", "A B C D E F G H", "a b c d e f"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        *edit_chain,
        long_text,
        apply_random_edits(rng, long_text, 500),
        *boundary_texts,
    ]
    texts += [
        f"{passage} {generate_prose(rng, suffix_length)}"
        for suffix_length in range(2, 40)
    ]
    rng.shuffle(texts)
    expected = reference_components(
        [reference_shingles(text) for text in texts], Fraction(3, 4)
    )
    assert_rows_equal(
        near_duplicate_components(create_documents_df(spark, texts)), expected
    )


def test_components_match_brute_force_with_few_leader_matches_and_cross_shard_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_PER_SHARD", 50)
    texts = generate_overlapping_texts(2)
    expected = reference_components(
        [reference_shingles(text, 1) for text in texts], Fraction(3, 4)
    )
    assert_rows_equal(
        near_duplicate_components(create_documents_df(spark, texts), width=1), expected
    )


def test_similar_pairs_returns_all_edges_between_distinct_shingle_sets(spark):
    texts = generate_overlapping_texts(3)
    shingle_sets = [reference_shingles(text, 1) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else index
        for index, shingles in enumerate(shingle_sets)
    ]
    result = similar_pairs(create_documents_df(spark, texts), threshold=0.6, width=1)
    edges = [
        (a, b)
        for a, b in brute_force_jaccard_pairs(shingle_sets, Fraction(3, 5))
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert_rows_equal(
        result.links,
        [
            (
                a,
                b,
                len(shingle_sets[a] & shingle_sets[b])
                / len(shingle_sets[a] | shingle_sets[b]),
            )
            for a, b in edges
        ],
    )
    assert_rows_equal(result.membership, list(enumerate(canonical_ids)))


def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(4)
    pair_counts = []
    original_verify = prefix_join._PrefixJoin.verify

    def spy_verify(join, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_verify(join, pairs)

    monkeypatch.setattr(prefix_join._PrefixJoin, "verify", spy_verify)
    base_text = generate_prose(rng, 150)
    texts = [apply_random_edits(rng, base_text, 1) for _ in range(1500)]
    assert {
        component
        for _, _, component in collect_tuples(
            near_duplicate_components(create_documents_df(spark, texts))
        )
    } == {0}
    assert sum(pair_counts) < 20 * len(texts)


def test_deduplication_keeps_one_row_per_component_and_rows_with_null_ids(spark):
    rows = [
        (1, "same text"),
        (1, "same text"),
        (2, "SAME text"),
        (3, "a"),
        (3, "b"),
        (4, None),
        (5, None),
    ]
    rows += [(None, "same text")] * 2
    ids, texts = map(list, zip(*rows))
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(
            create_documents_df(spark, texts, ids), "component_id", "id", "count"
        )
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, "same text"), (3, "b"), (4, None), (5, None), *rows[-2:]],
    )
    assert_passthrough_columns_unchanged(deduplicated_df)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_components(create_documents_df(spark, []), threshold=0)
