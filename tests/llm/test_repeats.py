import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.arrays import Ragged
from tablewright.llm.repeats import remove_repeats, find_repeat_groups
from tablewright.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples

FRAGMENT_STRATEGY = st.text("ab\0", min_size=10, max_size=24)


def brute_force_repeated_spans(
    texts: list[bytes], min_length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by repeated windows, found by counting every window."""
    counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    spans_per_text = []
    for text in texts:
        spans = []
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + min_length,
                    )
                )
        spans_per_text.append(spans)
    return spans_per_text


def strip_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def assert_removes_exactly(result_df, doc_ids, texts, min_length) -> None:
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (
            doc_id,
            len(text),
            sum(end - start for start, end in spans),
            [{"start": start, "end": end} for start, end in spans],
            strip_spans(text, spans),
        )
        for doc_id, text, spans in zip(
            doc_ids,
            encoded_texts,
            brute_force_repeated_spans(encoded_texts, min_length),
        )
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_bytes", "n_removed", "removed_spans", "kept"),
        expected,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(FRAGMENT_STRATEGY, st.booleans()), min_size=1, max_size=5),
    st.integers(1, 10),
)
def test_suffix_array_finds_all_occurrences_of_maximal_repeats(fragments, min_length):
    texts = [text.encode() for text, _ in fragments]
    is_duplicated = np.array([flag for _, flag in fragments])
    positions_by_substring = defaultdict(list)
    for row, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                positions_by_substring[text[start:end]] += [(row, start)] * (
                    1 + int(is_duplicated[row])
                )

    def is_diverse(neighbours: list[bytes]) -> bool:
        return len(neighbours) > 1 and (b"" in neighbours or len(set(neighbours)) > 1)

    expected = {
        (len(substring), frozenset(positions))
        for substring, positions in positions_by_substring.items()
        if is_diverse([texts[row][:start][-1:] for row, start in positions])
        and is_diverse(
            [texts[row][start + len(substring) :][:1] for row, start in positions]
        )
    }
    occurrences = SuffixArray.build(
        Ragged.from_binary(pa.array(texts)), min_length
    ).occurrences(is_duplicated)
    rows = zip(
        occurrences.repeat, occurrences.length, occurrences.fragment, occurrences.offset
    )
    groups = [
        (length, frozenset(row[2:] for row in group_rows))
        for (_, length), group_rows in groupby(rows, lambda row: row[:2])
    ]
    assert len(groups) == len(expected) and set(groups) == expected


def test_remove_repeats_matches_brute_force_on_edge_cases(spark, as_if_large):
    rng = random.Random(1)
    passage = generate_prose(rng, 70)
    long_text = generate_prose(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 300),
        passage[:199],
        passage[:200],
        passage[:100],
        passage[100:200],
    ]
    texts += [
        f"{generate_prose(rng, 25)} {passage} {generate_prose(rng, 25)}"
        for _ in range(60)
    ]
    texts += [
        generate_prose(rng, 40) + (f"{i}-periodic" * 30)[:215] + generate_prose(rng, 40)
        for i in range(20)
    ]
    texts += [
        generate_prose(rng, 60),
        generate_prose(rng, 60),
        *[generate_prose(rng, 60)] * 2,
        generate_prose(rng, 60),
    ]
    doc_ids = [*range(len(texts) - 5), None, None, 0, 0, 1]
    result_df = remove_repeats(
        add_conflicting_columns(
            create_documents_df(spark, texts, doc_ids), "KEPT", "n_bytes", "_spans"
        ),
        task_fragments=16,
    )
    assert_removes_exactly(result_df, doc_ids, texts, 200)
    assert_passthrough_columns_unchanged(result_df)


@pytest.mark.parametrize("length", [1, 13])
def test_remove_repeats_matches_brute_force_on_repetitive_text(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", k=rng.randrange(60))) + chr(40 + i) for i in range(40)
    ]
    assert_removes_exactly(
        remove_repeats(create_documents_df(spark, texts), length),
        range(40),
        texts,
        length,
    )


def test_splitting_multibyte_character_leaves_valid_text(spark):
    result_df = remove_repeats(
        create_documents_df(spark, ["a-shared-ä", "b-shared-ö"]), 8
    )
    assert_rows_equal(
        result_df.select("kept", "kept_text"), [(b"a\xa4", "a"), (b"b\xb6", "b")]
    )


def collect_repeat_groups(
    spark, texts: list[str | None], **options: int
) -> list[tuple[int, set]]:
    groups = defaultdict(set)
    for repeat_id, length, count, doc_id, start in collect_tuples(
        find_repeat_groups(create_documents_df(spark, texts), **options)
    ):
        groups[repeat_id, length, count].add((doc_id, start))
    assert all(len(positions) == count for (_, _, count), positions in groups.items())
    return sorted((length, positions) for (_, length, _), positions in groups.items())


def test_passage_and_more_frequent_substring_form_separate_groups(spark):
    rng = random.Random(2)
    passage = generate_prose(rng, 500)
    texts = [
        f"1{passage}1",
        f"22{passage}2 3{passage}3",
        f"4444{passage[500:2000]}4",
        None,
        generate_prose(rng, 100),
    ]
    passage_positions = {(0, 1), (1, 2), (1, len(passage) + 5)}
    substring_positions = {
        (2, 4),
        *((doc_id, start + 500) for doc_id, start in passage_positions),
    }
    assert collect_repeat_groups(spark, texts) == [
        (1500, substring_positions),
        (len(passage), passage_positions),
    ]
    assert collect_repeat_groups(spark, []) == []


def test_repeat_groups_are_maximal_complete_and_cover_all_repeats(spark):
    rng = random.Random(3)
    original = generate_prose(rng, 300)
    texts = [
        apply_random_edits(rng, original[rng.randrange(900) :], rng.randrange(5))
        for _ in range(30)
    ]
    covered = set()
    for length, positions in collect_repeat_groups(
        spark, texts, min_length=60, task_fragments=4
    ):
        (substring,) = {
            texts[doc_id][start : start + length] for doc_id, start in positions
        }
        assert positions == {
            (doc_id, text.find(substring))
            for doc_id, text in enumerate(texts)
            if substring in text
        }
        preceding_chars = {texts[doc_id][:start][-1:] for doc_id, start in positions}
        following_chars = {
            texts[doc_id][start + length :][:1] for doc_id, start in positions
        }
        assert all(
            "" in neighbours or len(neighbours) > 1
            for neighbours in (preceding_chars, following_chars)
        )
        covered |= {
            (doc_id, offset)
            for doc_id, start in positions
            for offset in range(start, start + length)
        }
    expected_spans = enumerate(
        brute_force_repeated_spans([text.encode() for text in texts], 60)
    )
    assert covered == {
        (doc_id, offset)
        for doc_id, spans in expected_spans
        for span in spans
        for offset in range(*span)
    }


def test_high_frequency_passage_is_removed_from_every_document(spark):
    rng = random.Random(4)
    passage = generate_prose(rng, 45)
    texts = [
        f"{generate_prose(rng, 12)} {passage} {generate_prose(rng, 12)}"
        for _ in range(1500)
    ]
    assert_removes_exactly(
        remove_repeats(create_documents_df(spark, texts)), range(1500), texts, 200
    )
