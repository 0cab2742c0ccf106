"""Tests for tokenization, sequence packing and flat token files."""

import base64
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.arrays import Ragged
from tablewright.llm.byte_bpe import SPLIT_PATTERN
from tablewright.llm.packing import Packer, best_fit
from tablewright.llm.token_files import count_document_tokens, write_token_files
from tablewright.session import settings as session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    create_documents_df,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_tuples

TEXTS = [*EDGE_CASE_TEXTS, generate_prose(random.Random(1), 30_000), "one", "one"]
EDGE_CASE_TEXT_STRATEGY = st.text("as'l1.  \n\t  \x1c\x85é漢。", max_size=40)


@pytest.fixture(scope="module")
def encode(tokenizer):
    """Return a reference encoder that passes the whole text directly to tiktoken."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, tokenizer.rank_file.value.splitlines())
    }
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4), st.integers(1, 6))
def test_chunking_at_safe_boundaries_preserves_token_ids(
    tokenizer, encode, texts, chunk_chars
):
    expected = [encode(text) for text in texts]
    assert [
        tokenizer.codec.encode(text, chunk_chars).tolist() for text in texts
    ] == expected
    assert [
        ids.tolist()
        for ids in tokenizer.codec.encode_all(Ragged.from_binary(pa.array(texts)))
    ] == expected


@pytest.mark.parametrize("filler", [" ", "\n", "a", "漢"])
def test_very_long_character_run_round_trips(tokenizer, filler):
    text = f"before{filler * 1_100_000}after".encode()
    ids = tokenizer.codec.encode_all(Ragged.from_binary(pa.array([text])))
    assert tokenizer.codec.decode_all(ids).to_pylist() == [text]


def test_every_row_is_encoded_and_decoded(spark, tokenizer, encode):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, TEXTS, [None] * len(TEXTS)), "IDS", "decoded"
    )
    result_df = tokenizer.decode(tokenizer.encode(docs_df))
    expected = [
        (np.array(encode(t), "<u4").tobytes(), len(encode(t)), (t or "").encode())
        for t in TEXTS
    ]
    assert_rows_equal(result_df.select("ids", "n_tokens", "decoded"), expected)
    assert_passthrough_columns_unchanged(result_df)


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, tokenizer, encode):
    id_rows = [(np.array(ids, "<u4").tobytes(),) for ids in (encode("𐍈")[:1], [10**6])]
    decoded_df = tokenizer.decode(
        create_df(spark, [(b"\x01",), *id_rows, (None,)], "ids binary")
    ).select("decoded")
    assert_rows_equal(decoded_df, [(None,), (b"\xf0",), (None,), (b"",)])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_best_fit_minimizes_remaining_capacity(case):
    capacity, lengths = case
    remaining_capacities = []
    for length, sequence_index in zip(lengths, best_fit(lengths, capacity)):
        candidates = [
            remaining for remaining in remaining_capacities if remaining >= length
        ]
        if not candidates:
            remaining_capacities.append(capacity)
        assert remaining_capacities[sequence_index] == min(candidates, default=capacity)
        remaining_capacities[sequence_index] -= length


def test_packing_preserves_tokens_and_splits_only_oversized_documents(
    spark, tokenizer, encode, tmp_path
):
    rng = random.Random(2)
    texts = [
        *TEXTS,
        *(generate_prose(rng, rng.randrange(40)) for _ in range(300)),
        *["copy"] * 200,
    ]
    doc_ids = [None, *range(len(texts) - 201), *[7] * 200]
    packer = Packer(tokenizer, context_length=128, shard_bytes=100_000)
    packed = packer.write(
        add_conflicting_columns(
            create_documents_df(spark, texts, doc_ids), "shard", "ids"
        ),
        str(tmp_path / "out"),
    ).toArrow()

    chunk_counts = Counter()
    shards_with_duplicates = set()
    for row, tokens, positions in zip(
        packed.to_pylist(), *packer.matrices(packed), strict=True
    ):
        assert row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == row["n_tokens"]
        assert (
            set(tokens[row["n_tokens"] :]) <= {tokenizer.end_of_document}
            and not positions[row["n_tokens"] :].any()
        )
        for (start, end), doc_id, offset in zip(
            pairwise(row["cu_seqlens"]), row["doc_ids"], row["doc_offsets"]
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            chunk_counts[doc_id, offset, tuple(tokens[start:end].tolist())] += 1
            shards_with_duplicates |= {row["shard"]} if doc_id == 7 else set()
    encoded_docs = [(*encode(text), tokenizer.end_of_document) for text in texts]
    assert chunk_counts == Counter(
        (doc_id, i, doc_tokens[i : i + 128])
        for doc_id, doc_tokens in zip(doc_ids, encoded_docs)
        for i in range(0, len(doc_tokens), 128)
    )
    assert sum(map(len, encoded_docs)) > 0.99 * 128 * packed.num_rows
    assert len(shards_with_duplicates) == 3


def test_token_files_are_flat_and_preserve_document_token_counts(
    spark, tokenizer, encode, tmp_path
):
    output_dir = tmp_path / "token files"
    write_token_files(
        create_df(spark, [(text,) for text in TEXTS], "text string").coalesce(1),
        str(output_dir),
        tokenizer,
    )
    (part_file,) = output_dir.glob("part-*")
    expected = [
        token for text in TEXTS for token in (*encode(text), tokenizer.end_of_document)
    ]
    assert np.fromfile(part_file, "<u2").tolist() == expected
    counts_df = count_document_tokens(
        spark, str(output_dir), tokenizer.end_of_document, block_tokens=1000
    )
    assert_rows_equal(
        counts_df.select("doc_index", "n_tokens"),
        [(index, len(encode(text))) for index, text in enumerate(TEXTS)],
    )


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 1), ("<u4", 7)])
def test_document_tokens_are_counted_across_block_boundaries(
    spark, as_if_large, tmp_path, dtype, block_tokens
):
    # The byte pattern of the separator (257) also occurs, unaligned, across adjacent token IDs 256 and 1.
    separator = 257
    ids_by_file = {
        "empty": [],
        "only ends": [separator] * 9,
        "no end": [256, 1] * 20,
        "100%": random.Random(3).choices([separator, 256, 1], [1, 6, 6], k=600),
    }
    expected = []
    for name, ids in ids_by_file.items():
        (tmp_path / name).write_bytes(
            np.array(ids, dtype).tobytes() + b"\x01" * (name == "100%")
        )
        end_offsets = [
            offset for offset, token in enumerate(ids) if token == separator
        ] + [len(ids)] * (ids[-1:] not in ([], [separator]))
        spans = enumerate(pairwise([-1, *end_offsets]))
        expected += [
            (name, index, prev_end + 1, end - prev_end - 1, end < len(ids))
            for index, (prev_end, end) in spans
        ]
    actual = collect_tuples(
        count_document_tokens(spark, str(tmp_path), separator, dtype, block_tokens)
    )
    assert_rows_equal(
        [(file.rpartition("/")[2], *rest) for file, *rest in actual], expected
    )


def test_token_counts_on_hadoop_filesystem_match_local_counts(spark, tmp_path):
    ids = random.Random(4).choices([257, 256, 1], [1, 6, 6], k=600)
    (tmp_path / "tokens").write_bytes(np.array([*ids, 1], "<u2").tobytes() + b"\x01")
    (tmp_path / "empty").touch()
    expected = collect_tuples(
        count_document_tokens(spark, str(tmp_path), 257, block_tokens=7).drop("file")
    )
    assert len(expected) == ids.count(257) + 1
    with session_settings(
        spark, {"fs.viewfs.mounttable.corpus.link./files": tmp_path.as_uri()}
    ):
        assert_rows_equal(
            count_document_tokens(
                spark, "viewfs://corpus/files", 257, block_tokens=7
            ).drop("file"),
            expected,
        )
