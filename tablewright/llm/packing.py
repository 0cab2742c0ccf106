"""Best-fit-decreasing packing of tokenized documents into fixed-length training sequences (Ding et al., 2024).

Documents are split only if they exceed the sequence length, and no tokens are dropped. Segments are hash-partitioned
into shards of bounded size. Each shard assigns its segments, longest first, to the fullest sequence they fit in.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.executors import ship_package
from tablewright.functions.columns import column
from tablewright.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64, concat_ranges
from tablewright.llm.byte_bpe import ENCODING_CHUNK_BYTES, Tokenizer, to_valid_utf8
from tablewright.llm.frames import count_partitions, to_utf8_bytes

PACKED_FIELDS = """
    shard bigint, sequence bigint, n_tokens bigint, input_ids binary, position_ids binary, cu_seqlens array<int>,
    doc_ids array<{id_type}>, doc_offsets array<bigint>"""


class CapacityTree:
    """A max segment tree that indexes open sequences by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = {}

    def add(self, sequence_id: int, remaining: int) -> None:
        bucket = self._sequences.setdefault(remaining, [])
        bucket.append(sequence_id)
        if len(bucket) == 1:
            self._set(remaining, remaining)

    def pop_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its id and remaining capacity, or None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        remaining = node - self._leaves
        sequence_id = self._sequences[remaining].pop()
        if not self._sequences[remaining]:
            self._set(remaining, 0)
        return sequence_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            value = max(value, self._greatest[node ^ 1])
            node //= 2


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Run best-fit bin packing in input order and return the sequence id assigned to each length."""
    tree = CapacityTree(capacity)
    assignments = []
    num_sequences = 0
    for length in lengths:
        sequence_id, remaining = tree.pop_tightest(length) or (num_sequences, capacity)
        num_sequences = max(num_sequences, sequence_id + 1)
        tree.add(sequence_id, remaining - length)
        assignments.append(sequence_id)
    return assignments


@dataclass(frozen=True)
class Packer:
    tokenizer: Tokenizer
    context_length: int = 2048
    shard_bytes: int = 8 << 20
    """Target bytes of text per shard. Bounds task memory, but each shard leaves a few sequences partially filled."""

    @property
    def position_type(self) -> np.dtype:
        return np.dtype("<u2" if self.context_length <= 1 << 16 else "<u4")

    def pack(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Tokenize and pack the documents, returning one row per ``shard`` and ``sequence``.

        ``input_ids`` and ``position_ids`` each hold ``context_length`` little-endian integers; see :meth:`matrices`.
        Positions restart at 0 for each segment. ``cu_seqlens`` holds cumulative segment lengths from 0 to ``n_tokens``,
        and the rest of the sequence is padded with the end-of-document token at position 0. ``doc_ids`` and
        ``doc_offsets`` give each segment's source document and starting token offset.

        Every input row is treated as a document, even if its id is null or duplicated, and ends with the
        end-of-document token. A null or empty text produces only that token. Length ties are broken by a row hash, so
        the output is deterministic. Other columns are ignored.
        """
        ship_package(docs.sparkSession)
        texts = docs.select(
            column(doc_id).alias("doc_id"),
            to_utf8_bytes(to_valid_utf8(text)).alias("text"),
        )
        (total_bytes,) = docs.agg(F.sum(F.length(to_utf8_bytes(text)) + 1)).first()
        id_type = texts.schema["doc_id"].dataType.simpleString()
        segments = texts.withColumn("draw", F.xxhash64("doc_id", "text")).mapInArrow(
            self._segments,
            f"doc_id {id_type}, doc_offset bigint, draw bigint, ids binary",
        )
        sharded = segments.withColumn(
            "shard",
            F.pmod("draw", F.lit(count_partitions(total_bytes, self.shard_bytes))),
        )
        schema = PACKED_FIELDS.format(id_type=id_type)
        return sharded.groupBy("shard").applyInArrow(
            lambda shard: self._pack_shard(shard), schema
        )

    def write(
        self, docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Write the output of :meth:`pack` as Parquet to a new directory and read it back."""
        packed = self.pack(docs, doc_id, text)
        options = {
            "compression": "zstd",
            "parquet.block.size": 16 << 20,
            "parquet.enable.dictionary": False,
        }
        packed.write.options(**options).parquet(path)
        return docs.sparkSession.read.schema(packed.schema).parquet(path)

    def matrices(
        self, batch: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode packed rows into token id and position id matrices for a data loader."""
        token_ids = Ragged.from_binary(batch["input_ids"], self.tokenizer.storage_type)
        positions = Ragged.from_binary(batch["position_ids"], self.position_type)
        return token_ids.values.reshape(
            -1, self.context_length
        ), positions.values.reshape(-1, self.context_length)

    def _segments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_counts = Counter()
        for batch in batches:
            hashes = batch["draw"].to_numpy().view(np.uint64)
            # Salt duplicate rows with their occurrence number to spread them across shards regardless of input order.
            salts = np.empty(len(hashes), np.uint64)
            for index, row_hash in enumerate(hashes.tolist()):
                salts[index] = hash_counts[row_hash] = hash_counts[row_hash] + 1
            hashes, row_offset = mix64(hashes + salts), 0
            for texts in Ragged.from_binary(batch["text"]).chunks(ENCODING_CHUNK_BYTES):
                token_ids = self.tokenizer.terminated_ids(texts)
                segment_counts = -(-token_ids.sizes // self.context_length)
                rows = np.repeat(np.arange(len(token_ids)), segment_counts)
                offsets = self.context_length * concat_ranges(0, segment_counts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + rows),
                        "doc_offset": offsets,
                        "draw": mix64(
                            hashes[row_offset + rows]
                            + offsets.view(np.uint64) * GOLDEN_RATIO_64
                        ).view(np.int64),
                        "ids": Ragged(
                            token_ids.values,
                            np.append(
                                token_ids.offsets[rows] + offsets, len(token_ids.values)
                            ),
                        ).to_binary(),
                    }
                )
                row_offset += len(texts)

    def _pack_shard(self, segments: pa.Table) -> pa.Table:
        token_dtype = self.tokenizer.storage_type
        lengths = pc.binary_length(segments["ids"]).to_numpy() // token_dtype.itemsize
        longest_first = np.lexsort((segments["draw"].to_numpy(), -lengths))
        sequence_ids = np.array(
            best_fit(lengths[longest_first].tolist(), self.context_length)
        )
        order = longest_first[np.argsort(sequence_ids, kind="stable")]
        segments = segments.take(order)
        layout = Ragged.from_sizes(lengths[order], np.bincount(sequence_ids))
        cu_seqlens = Ragged.from_rows(
            [np.cumsum(np.append(0, row), dtype=np.int32) for row in layout], np.int32
        )
        n_tokens = cu_seqlens.values[cu_seqlens.offsets[1:] - 1]

        position_range = np.arange(self.context_length, dtype=self.position_type)
        is_token = (position_range < n_tokens[:, None]).ravel()
        token_ids = np.full(len(is_token), self.tokenizer.end_of_document, token_dtype)
        token_ids[is_token] = Ragged.from_binary(segments["ids"], token_dtype).values
        positions = np.zeros(len(is_token), self.position_type)
        positions[is_token] = np.concatenate(
            [position_range[:length] for length in layout.values]
        )
        row_offsets = np.arange(len(layout) + 1) * self.context_length
        segment_offsets = layout.offsets.astype(np.int32)
        return pa.table(
            {
                "shard": segments["shard"][: len(layout)],
                "sequence": np.arange(len(layout)),
                "n_tokens": n_tokens.astype(np.int64),
                "input_ids": Ragged(token_ids, row_offsets).to_binary(),
                "position_ids": Ragged(positions, row_offsets).to_binary(),
                "cu_seqlens": cu_seqlens.to_lists(),
                "doc_ids": pa.ListArray.from_arrays(
                    segment_offsets, segments["doc_id"].combine_chunks()
                ),
                "doc_offsets": pa.ListArray.from_arrays(
                    segment_offsets, segments["doc_offset"].combine_chunks()
                ),
            }
        )
