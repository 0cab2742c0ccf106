"""Find long repeated byte strings with a distributed suffix array.

A *window* is a string of ``min_length`` bytes. Its *key* is its minimizer: the minimum hash over its substrings of a
shorter, fixed width. Equal windows have equal keys, and adjacent windows usually do. A *fragment* is a span of text
whose windows share one key. All occurrences of a window therefore fall in fragments with the same key, so the
suffix array can be partitioned by key without missing any repeat:

1. Shuffle only the keys to find those that occur more than once. Fragments with other keys can't contain a repeat.
2. Extract the remaining fragments and deduplicate them, keeping a count of copies.
3. Split hot keys (those with too many distinct fragments) by re-fragmenting with wider minimizers.
4. In each task, sort the fragments' suffixes and scan them for maximal repeats (:mod:`.suffix_array`).
5. Map the occurrences from fragment offsets back to document offsets.

Hashes only determine which fragments are compared. String equality is checked on the bytes themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.executors import ship_package
from tablewright.functions.columns import column, make_struct
from tablewright.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    run_start_mask,
    mix64,
    sliding_uint64,
    concat_ranges,
)
from tablewright.llm.frames import count_partitions, to_utf8_bytes
from tablewright.llm.frequent import broadcast_frequent_hashes
from tablewright.llm.suffix_array import SuffixArray
from tablewright.operators.joins import lookup_join
from tablewright.workspace import materialize, materialize_with_metrics

_HASHING_CHUNK_BYTES = 1 << 16


def origin_key(doc_id: str, text: str) -> Column:
    """Build a row key from the id and text. Rows share a key only when their results must be equal."""
    return make_struct(
        doc_id=column(doc_id), row_hash=F.xxhash64(column(doc_id), to_utf8_bytes(text))
    )


@dataclass(frozen=True)
class _Fragments:
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    key: np.ndarray

    def take(self, indices: np.ndarray) -> "_Fragments":
        return _Fragments(
            self.row[indices],
            self.start[indices],
            self.length[indices],
            self.key[indices],
        )


class RepeatSearch:
    """Runs a search and tracks its intermediates. Results have ``origin``, ``start``, ``length`` and ``piece``."""

    def __init__(self, min_length: int, task_fragments: int, outermost_only: bool):
        if min_length < 1:
            raise ValueError("min_length must be at least 1")
        self.min_length = min_length
        self.task_fragments = task_fragments
        self.outermost_only = outermost_only
        self.steps: list[DataFrame] = []

    def in_documents(self, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
        ship_package(docs.sparkSession)
        # At the final width a key identifies a single window, so its fragments are identical and deduplicate to one.
        widths = sorted(
            {
                max(1, self.min_length // 3),
                self.min_length - self.min_length // 8,
                self.min_length,
            }
        )
        texts = docs.select(
            origin_key(doc_id, text).alias("origin"),
            to_utf8_bytes(text).alias("content"),
        )
        origin_type = texts.schema["origin"].dataType.simpleString()
        frequent_keys = broadcast_frequent_hashes(
            texts,
            "content",
            partial(_fragment_keys, min_length=self.min_length, width=widths[0]),
        )
        keys = texts.mapInArrow(
            _FragmentKeyExtractor(self.min_length, widths[0], frequent_keys),
            f"origin {origin_type}, start int, length int, key bigint, salt int",
        )
        is_shared = (F.col("salt") != 0) | (
            F.count("*").over(Window.partitionBy("key", "salt")) > 1
        )
        candidates = (
            keys.withColumn("is_shared", is_shared)
            .filter("is_shared")
            .groupBy("origin")
            .agg(F.collect_set(F.struct("start", "length", "key")).alias("wanted"))
        )
        fragments = texts.join(
            candidates.select("origin", F.sort_array("wanted").alias("wanted")),
            "origin",
        ).mapInArrow(_extract_requested_fragments, _fragment_schema(origin_type))
        return self._in_fragments(fragments, widths[1:])

    def _in_fragments(
        self, fragments: DataFrame, remaining_widths: list[int]
    ) -> DataFrame:
        fragment_id = make_struct(key="key", content_hash=F.xxhash64("content"))
        fragments = materialize(fragments.withColumn("fragment", fragment_id))
        merged = fragments.groupBy("key", "content").agg(
            F.sum("copies").alias("copies")
        )
        deduped, metrics = materialize_with_metrics(
            merged.withColumn("origin", fragment_id), rows=F.count("*")
        )
        self.steps += [fragments, deduped]
        occurrences = None
        if remaining_widths and metrics["rows"] > self.task_fragments:
            hot_keys, hot_key_metrics = materialize_with_metrics(
                deduped.groupBy("key")
                .count()
                .filter(F.col("count") > self.task_fragments),
                count=F.count("*"),
            )
            self.steps.append(hot_keys)
            if hot_key_metrics["count"]:
                schema = _fragment_schema(
                    deduped.schema["origin"].dataType.simpleString()
                )
                subfragments = lookup_join(
                    deduped, hot_keys, ["key"], "left_semi"
                ).mapInArrow(
                    _FragmentSplitter(self.min_length, remaining_widths[0]), schema
                )
                occurrences = self._in_fragments(subfragments, remaining_widths[1:])
                deduped = lookup_join(deduped, hot_keys, ["key"], "left_anti")
        scanned = self._scan(
            deduped, count_partitions(metrics["rows"], self.task_fragments)
        )
        occurrences = (
            scanned if occurrences is None else scanned.unionByName(occurrences)
        )
        offsets = occurrences.withColumnsRenamed(
            {"origin": "fragment", "start": "offset"}
        )
        return lookup_join(
            fragments.select("origin", "start", "fragment"),
            offsets,
            ["fragment"],
            "inner",
        ).select(
            "origin",
            (F.col("start") + F.col("offset")).alias("start"),
            "length",
            "piece",
        )

    def _scan(self, distinct_fragments: DataFrame, num_shards: int) -> DataFrame:
        min_length = self.min_length
        outermost_only = self.outermost_only

        def scan_shard(shard: pa.Table) -> pa.Table:
            fragments = Ragged.from_binary(shard["content"])
            suffix_array = SuffixArray.build(fragments, min_length)
            find_occurrences = (
                suffix_array.outermost_occurrences
                if outermost_only
                else suffix_array.occurrences
            )
            matches = find_occurrences(shard["copies"].to_numpy() > 1)
            _, first, repeat_index = np.unique(
                matches.repeat, return_index=True, return_inverse=True
            )
            strings = _slice_texts(
                fragments,
                matches.fragment[first],
                matches.offset[first],
                matches.length[first],
            )
            digests = pa.array(map(xxhash.xxh3_128_digest, strings), pa.binary())
            origin = shard["origin"].take(matches.fragment)
            return pa.table(
                [origin, matches.offset, matches.length, digests.take(repeat_index)],
                output_columns,
            )

        output_columns = ["origin", "start", "length", "piece"]
        origin_type = distinct_fragments.schema["origin"].dataType.simpleString()
        sharded = distinct_fragments.withColumn(
            "shard", F.pmod(F.xxhash64("key"), F.lit(num_shards))
        )
        return sharded.groupBy("shard").applyInArrow(
            scan_shard,
            f"origin {origin_type}, start bigint, length bigint, piece binary",
        )


def _fragment_schema(origin_type: str) -> str:
    return f"origin {origin_type}, start int, key bigint, content binary, copies bigint"


@dataclass(frozen=True)
class _FragmentKeyExtractor:
    """Emits the key and position of each fragment, without its content.

    Frequent keys are already known to be shared. Their rows get a nonzero salt, which marks them as shared and
    spreads them across tasks to avoid skew. A fragment that may contain an internal repeat is emitted twice.
    """

    min_length: int
    width: int
    frequent: Broadcast

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fragments, is_periodic = _split_into_fragments(
                Ragged.from_binary(batch["content"]), self.min_length, self.width
            )
            fragments = fragments.take(
                np.append(np.arange(len(is_periodic)), np.flatnonzero(is_periodic))
            )
            origin = batch["origin"].take(fragments.row)
            salt = (origin.field("row_hash").to_numpy() + fragments.start).astype(
                np.int32
            ) | 1
            salt[self.frequent.value.index.get_indexer(fragments.key) < 0] = 0
            yield pa.record_batch(
                {
                    "origin": origin,
                    "start": fragments.start,
                    "length": fragments.length,
                    "key": fragments.key,
                    "salt": salt,
                }
            )


@dataclass(frozen=True)
class _FragmentSplitter:
    """Splits fragments into smaller ones using minimizers of the given ``width``."""

    min_length: int
    width: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fragments, _ = _split_into_fragments(
                Ragged.from_binary(batch["content"]), self.min_length, self.width
            )
            yield from _build_fragment_batches(
                batch, fragments, batch["copies"].to_numpy()
            )


def _extract_requested_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = batch["wanted"].value_parent_indices().to_numpy()
        start, length, key = (
            field.to_numpy() for field in batch["wanted"].flatten().flatten()
        )
        yield from _build_fragment_batches(
            batch, _Fragments(row, start, length, key), np.ones(len(batch), np.int64)
        )


def _build_fragment_batches(
    batch: pa.RecordBatch, fragments: _Fragments, copies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    texts = Ragged.from_binary(batch["content"])
    for indices in np.array_split(
        np.arange(len(fragments.row)), count_partitions(len(fragments.row), 10_000)
    ):
        row = fragments.row[indices]
        start = fragments.start[indices]
        content = pa.array(
            _slice_texts(texts, row, start, fragments.length[indices]), pa.binary()
        )
        columns = [
            batch["origin"].take(row),
            start,
            fragments.key[indices],
            content,
            copies[row],
        ]
        yield pa.record_batch(columns, ["origin", "start", "key", "content", "copies"])


def _slice_texts(
    texts: Ragged, row: np.ndarray, start: np.ndarray, length: np.ndarray
) -> list[bytes]:
    content = memoryview(texts.values)
    offsets = texts.offsets[row] + start
    return [
        bytes(content[low:high])
        for low, high in zip(offsets.tolist(), (offsets + length).tolist())
    ]


def _fragment_keys(texts: Ragged, min_length: int, width: int) -> Ragged:
    fragments, _ = _split_into_fragments(texts, min_length, width)
    return Ragged.from_sizes(
        fragments.key, np.bincount(fragments.row, minlength=len(texts))
    )


def _split_into_fragments(
    texts: Ragged, min_length: int, width: int
) -> tuple[_Fragments, np.ndarray]:
    """Return fragments covering each window exactly once, and a mask of those that may contain duplicate windows."""
    runs, row_offset = [np.empty((5, 0), np.int64)], 0
    for chunk in texts.chunks(_HASHING_CHUNK_BYTES):
        runs.append(_find_key_runs(chunk, min_length, width))
        runs[-1][0] += row_offset
        row_offset += len(chunk)
    row, start, window_counts, key, is_periodic = np.concatenate(runs, axis=1)
    # A substring falls in at most this many consecutive windows, so only periodic text produces longer runs.
    max_windows = min_length - width + 1
    fragment_counts = -(-window_counts // max_windows)
    run = np.repeat(np.arange(len(row)), fragment_counts)
    offset = max_windows * concat_ranges(0, fragment_counts)
    length = np.minimum(window_counts[run] - offset, max_windows) + min_length - 1
    fragments = _Fragments(
        row[run],
        (start[run] + offset).astype(np.int32),
        length.astype(np.int32),
        key[run],
    )
    return fragments, is_periodic[run] > 0


def _find_key_runs(texts: Ragged, min_length: int, width: int) -> np.ndarray:
    """Return the row, start, window count, key and periodicity flag of each run of windows with the same key."""
    hashes = _substring_hashes(texts.values, width)
    keys = _sliding_minima(hashes, min_length - width + 1)
    window_ends = np.maximum(texts.offsets[1:] - min_length + 1, texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[window_ends] = True
    starts = np.flatnonzero(is_boundary[: len(keys)] | run_start_mask(keys))
    # If two windows of a fragment are equal, the substring that ends its first window ends a later one too.
    suffix_hashes = Ragged(hashes[min_length - width :], np.append(starts, len(keys)))
    is_periodic = (
        suffix_hashes.count(
            suffix_hashes.values
            == np.repeat(suffix_hashes.values[starts], suffix_hashes.sizes)
        )
        > 1
    )
    row = np.searchsorted(texts.offsets, starts, "right") - 1
    runs = np.array(
        [
            row,
            starts - texts.offsets[row],
            suffix_hashes.sizes,
            keys[starts].view(np.int64),
            is_periodic,
        ]
    )
    return runs[:, starts < window_ends[row]]


def _substring_hashes(content: np.ndarray, width: int) -> np.ndarray:
    hashed_width = 8 if width >= 8 else 1
    hashes = mix64(
        (sliding_uint64(content)[:-7] if hashed_width == 8 else content).astype(
            np.uint64
        )
        + GOLDEN_RATIO_64
    )
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = (
            hashes[:-step] * np.uint64(pow(int(GOLDEN_RATIO_64), hashed_width, 1 << 64))
            + hashes[step:]
        )
        hashed_width += step
    return hashes


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
