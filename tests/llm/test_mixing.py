import random
from collections import Counter

import pytest

from tablewright.llm.jobs import cyclic_weights
from tablewright.llm.mixing import Mixture, document_sizes
from tests.llm.corpora import (
    assert_passthrough_columns_unchanged,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, physical_plan, collect_tuples

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def test_samples_meet_capped_targets_and_are_nested_across_budgets(spark, as_if_large):
    rng = random.Random(1)
    sources = ["hot"] * 30_000 + [None] * 3000 + ["small"] * 100 + ["unlisted"] * 100
    rows = [
        (doc_id, source, rng.randrange(20)) for doc_id, source in enumerate(sources)
    ]
    sizes = create_df(spark, rows, SIZES_SCHEMA)
    mixture = Mixture.fit(
        sizes, {"hot": 1, None: 1, "small": 2, "absent": 5}, budgets=(0.01, 0.3, 1)
    )
    size_by_source = Counter()
    for _, source, size in rows:
        size_by_source[source] += size
    total = size_by_source.total()
    small_cap = 3 * size_by_source["small"]
    expected = {
        0.01: {"hot": total / 400, None: total / 400, "small": total / 200},
        0.3: {
            "hot": (0.3 * total - small_cap) / 2,
            None: (0.3 * total - small_cap) / 2,
            "small": small_cap,
        },
        1: {
            "hot": total - small_cap - 3 * size_by_source[None],
            None: 3 * size_by_source[None],
            "small": small_cap,
        },
    }
    previous_copies = Counter()
    for budget, targets in expected.items():
        annotated_rows = collect_tuples(mixture.annotate(sizes, budget))
        assert {
            source: target for _, source, _, _, target, _ in annotated_rows
        } == pytest.approx(targets | {"unlisted": 0})
        for source, target in targets.items():
            assert (
                abs(
                    sum(row[2] * row[5] for row in annotated_rows if row[1] == source)
                    - target
                )
                <= 10
            )
        copies = Counter({row[0]: row[5] for row in annotated_rows})
        assert previous_copies <= copies and max(copies.values()) <= 3
        previous_copies = copies


def test_sample_upsamples_and_drops_edge_case_rows_without_sorting(spark):
    rows = [(1, "a", "x y")] * 2 + [
        (None, "a", None),
        (2, None, "w " * 100_000),
        (3, "blank", ""),
    ]
    docs = add_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, source string, text string"),
        "copies",
        "size",
        "budget",
    )
    mixture = Mixture.fit(document_sizes(docs), {"a": 1, "blank": 1})
    sampled_df = mixture.sample(docs)
    assert sampled_df.columns == docs.columns and "Sort" not in physical_plan(
        sampled_df
    )
    assert_rows_equal(sampled_df.select("doc_id", "source", "text"), rows[:3] * 3)
    assert_passthrough_columns_unchanged(mixture.annotate(docs))
    with pytest.raises(ValueError, match="budgets"):
        mixture.sample(docs, budget=0.5)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = create_df(
        spark, [(source,) for source in (None, "é", "b", "B", "", "b")], "source string"
    )
    assert_rows_equal(
        cyclic_weights(docs), [("", 1), ("B", 2), ("b", 3), ("é", 1), (None, 2)]
    )
