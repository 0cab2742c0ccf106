"""Sort each document's shingles by ascending document frequency, giving the global order a prefix join requires.

A corpus has about as many shingles as words, too many for one Spark row each. They are shuffled as packed blocks
of ``(owner, token, rank)`` entries, where the owner is the document id: first by token to compute document
frequencies, then back by owner. Tokens unique to one document can't be in any intersection, so they are dropped
before the second shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.arrays import Ragged, run_start_mask, mix64, occurrence_counts
from tablewright.llm.frames import CHUNK_BYTES, count_partitions
from tablewright.llm.frequent import broadcast_frequent_hashes
from tablewright.llm.words import shingle_sets

_BLOCK_SCHEMA = "shard bigint, owners binary, tokens binary, ranks binary"
_TEXT_BYTES_PER_SHARD = 1 << 22

_UNCOUNTED_RANK = 0
_SET_SIZE_MARKER = 0xFFFF
"""Sentinel rank for the entry that stores a document's set size in its token field. It sorts last."""


@dataclass(frozen=True)
class _Entries:
    owners: np.ndarray
    tokens: np.ndarray
    ranks: np.ndarray

    @classmethod
    def from_blocks(cls, blocks: pa.Table) -> "_Entries":
        dtypes = {"owners": np.int64, "tokens": np.int64, "ranks": np.uint16}
        return cls(
            *(
                Ragged.from_binary(blocks[name], dtype).values
                for name, dtype in dtypes.items()
            )
        )

    def __getitem__(self, index: np.ndarray) -> "_Entries":
        return _Entries(self.owners[index], self.tokens[index], self.ranks[index])

    def to_blocks(self, keys: np.ndarray, num_shards: int) -> pa.RecordBatch:
        """Hash-partition the entries by ``keys`` and pack them into one row per shard."""
        shard = (mix64(keys.view(np.uint64)) % num_shards).astype(
            np.min_scalar_type(num_shards)
        )
        order = np.argsort(shard, kind="stable")
        shard, sorted_entries = shard[order], self[order]
        offsets = np.append(np.flatnonzero(run_start_mask(shard)), len(shard))
        columns = {
            name: Ragged(values, offsets).to_binary()
            for name, values in vars(sorted_entries).items()
        }
        return pa.record_batch(
            {"shard": shard[offsets[:-1]].astype(np.int64), **columns}
        )


def ordered_sets(
    texts: DataFrame, total_bytes: int, width: int, min_shared_ratio: Fraction
) -> DataFrame:
    """Return the shingle set ``size`` and ordered ``shared`` tokens of each document.

    ``texts`` must have a unique ``doc_id`` and a ``text`` column. ``shared`` lists the tokens that also occur in
    other documents, sorted by document frequency and then by value. It is empty if those tokens make up less than
    ``min_shared_ratio`` of the set.
    """
    num_shards = count_partitions(total_bytes, _TEXT_BYTES_PER_SHARD)
    # Frequent tokens are ranked by estimated frequency instead of an exact count. Any consistent global order
    # yields the same similar pairs.
    frequent_tokens = broadcast_frequent_hashes(
        texts, "text", lambda chunk: _shingle_tokens(chunk, width)
    )

    def partition_by_token(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for chunk in Ragged.from_binary(batch["text"]).chunks(
                _TEXT_BYTES_PER_SHARD
            ):
                entries = _build_entries(
                    doc_ids[: len(chunk)], chunk, width, frequent_tokens.value
                )
                yield entries.to_blocks(
                    np.where(
                        entries.ranks == _UNCOUNTED_RANK, entries.tokens, entries.owners
                    ),
                    num_shards,
                )
                doc_ids = doc_ids[len(chunk) :]

    def rank_and_partition_by_doc(blocks: pa.Table) -> pa.Table:
        entries = _Entries.from_blocks(blocks)
        ranks = np.where(
            entries.ranks == _UNCOUNTED_RANK,
            _encode_frequency_rank(occurrence_counts(entries.tokens)),
            entries.ranks,
        )
        filtered_entries = _Entries(entries.owners, entries.tokens, ranks)[
            ranks != _encode_frequency_rank(1)
        ]
        return pa.table(filtered_entries.to_blocks(filtered_entries.owners, num_shards))

    def assemble_sets(blocks: pa.Table) -> pa.Table:
        entries = _Entries.from_blocks(blocks)
        size_entries = entries[entries.ranks == _SET_SIZE_MARKER]
        size_entries = size_entries[np.argsort(size_entries.owners)]
        entries = entries[entries.ranks != _SET_SIZE_MARKER]
        row = np.searchsorted(size_entries.owners, entries.owners)
        counts = np.bincount(row, minlength=len(size_entries.owners))
        counts[
            counts * min_shared_ratio.denominator
            < size_entries.tokens * min_shared_ratio.numerator
        ] = 0
        entries = entries[counts[row] > 0]
        shared = Ragged.from_sizes(
            entries.tokens[np.lexsort((entries.tokens, entries.ranks, entries.owners))],
            counts,
        )
        return pa.table(
            {
                "doc_id": size_entries.owners,
                "size": size_entries.tokens,
                "shared": shared.to_lists(),
            }
        )

    return (
        texts.mapInArrow(partition_by_token, _BLOCK_SCHEMA)
        .groupBy("shard")
        .applyInArrow(rank_and_partition_by_doc, _BLOCK_SCHEMA)
        .groupBy("shard")
        .applyInArrow(assemble_sets, "doc_id bigint, size bigint, shared array<bigint>")
    )


def _encode_frequency_rank(doc_frequency: np.ndarray | int) -> np.ndarray:
    """Encode a count as an order-preserving, platform-independent 16-bit rank, using its leading float32 bits."""
    return (np.asarray(doc_frequency, np.float32).view(np.uint32) >> 15).astype(
        np.uint16
    )


def _shingle_tokens(texts: Ragged, width: int) -> Ragged:
    parts = [shingle_sets(chunk, width) for chunk in texts.chunks(CHUNK_BYTES)]
    tokens = np.concatenate([part.values for part in parts]).view(np.int64)
    return Ragged.from_sizes(tokens, np.concatenate([part.sizes for part in parts]))


def _build_entries(
    doc_ids: np.ndarray, texts: Ragged, width: int, frequent_tokens: pd.Series
) -> _Entries:
    sets = _shingle_tokens(texts, width)
    ranks = np.full(len(sets.values), _UNCOUNTED_RANK, np.uint16)
    indexer = frequent_tokens.index.get_indexer(sets.values)
    ranks[indexer >= 0] = _encode_frequency_rank(
        frequent_tokens.to_numpy()[indexer[indexer >= 0]]
    )
    return _Entries(
        np.concatenate([np.repeat(doc_ids, sets.sizes), doc_ids]),
        np.concatenate([sets.values, sets.sizes]),
        np.concatenate([ranks, np.full(len(doc_ids), _SET_SIZE_MARKER, np.uint16)]),
    )
