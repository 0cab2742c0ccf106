"""Exact substring deduplication: remove long repeated byte strings from documents, or list their occurrences.

Both operations use the suffix arrays in :mod:`.repeat_search`, which report each repeat as overlapping pieces.
"""

from collections.abc import Iterator
from itertools import islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.arrays import Ragged
from tablewright.llm.frames import (
    CHUNK_BYTES,
    materialization_settings,
    struct_array,
    unique_column_name,
    to_utf8_bytes,
    with_struct_fields,
)
from tablewright.llm.repeat_search import RepeatSearch, origin_key
from tablewright.operators.joins import lookup_join
from tablewright.workspace import materialize, release

_REMOVAL_SCHEMA = """
    n_bytes bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept binary,
    kept_text string"""


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    doc_id: str = "doc_id",
    text: str = "text",
    task_fragments: int = 512,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte ranges), ``kept``
    (the remaining bytes) and ``kept_text`` (the remaining text, without any partially removed characters).

    Every row is treated as a document and returned, even if its id is null or duplicated, so duplicate rows count as
    repeats of each other. Null, empty and short texts have nothing removed. ``task_fragments`` is the number of
    distinct fragments sorted together; it bounds memory use and does not affect the result.
    """
    with materialization_settings(docs.sparkSession):
        search = RepeatSearch(min_length, task_fragments, outermost_only=True)
        occurrences = search.in_documents(docs, doc_id, text)
        spans = materialize(
            occurrences.groupBy("origin").agg(
                F.collect_set(F.struct("start", "length")).alias("spans")
            )
        )
        release(*search.steps)
    origin_col = unique_column_name(docs, "_origin")
    spans_col = unique_column_name(docs, "_spans")
    joined = docs.withColumn(origin_col, origin_key(doc_id, text)).join(
        spans.toDF(origin_col, spans_col), origin_col, "left"
    )
    removal_result = F.arrow_udf(_remove_spans_in_batches, _REMOVAL_SCHEMA)(
        to_utf8_bytes(text), F.col(spans_col)
    )
    return with_struct_fields(joined, removal_result).drop(origin_col, spans_col)


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = 200,
    doc_id: str = "doc_id",
    text: str = "text",
    task_fragments: int = 512,
) -> DataFrame:
    """Return one row per occurrence of a maximal repeat.

    The output columns are ``repeat_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``.

    No group can be extended in either direction, and together they cover exactly what :func:`remove_repeats` removes.
    If two documents share a passage and a third contains only part of it, the passage and the part form separate
    groups. A repeat may be omitted if each of its parts belongs to a group with more occurrences. A group lists all
    occurrences of its string, except possibly within periodic text whose period is below ``min_length``. Rows with
    the same id and text count as repeats of each other but are listed only once.
    """
    with materialization_settings(docs.sparkSession):
        search = RepeatSearch(min_length, task_fragments, outermost_only=False)
        pieces = materialize(search.in_documents(docs, doc_id, text))
        texts = docs.select(
            origin_key(doc_id, text).alias("origin"),
            to_utf8_bytes(text).alias("content"),
        )
        merged_pieces = materialize(_merge_overlapping_pieces(pieces))
        occurrences = materialize(_extend_repeats(merged_pieces, texts))
        counts = occurrences.groupBy("repeat_id").agg(
            F.count("*").alias("n_occurrences")
        )
        groups = materialize(lookup_join(occurrences, counts, ["repeat_id"], "inner"))
        release(*search.steps, pieces, merged_pieces, occurrences)
    return groups.select(
        "repeat_id", "length", "n_occurrences", "origin.doc_id", "start"
    )


def _merge_overlapping_pieces(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping pieces with the same layout (documents and relative offsets), keeping the first piece's id."""
    first_occurrences = occurrences.groupBy("piece").agg(
        F.min(F.struct("origin", "start")).alias("first")
    )
    position_hash = F.xxhash64("origin", F.col("start") - F.col("first.start")).cast(
        "decimal(20,0)"
    )
    layouts = (
        lookup_join(occurrences, first_occurrences, ["piece"], "inner")
        .groupBy("piece", "first.origin", "first.start", "length")
        .agg(F.sum(position_hash).alias("layout"))
    )
    # Pieces with the same layout all first occur in the same document, which bounds the window partition size.
    window = Window.partitionBy("origin", "layout").orderBy("start", "length")
    end = F.col("start") + F.col("length")
    is_run_start = F.col("start") > F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        layouts.withColumn("after_gap", is_run_start)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("origin", "layout", "run")
        .agg(
            F.min_by("piece", F.struct("start", "length")).alias("piece"),
            F.min("start").alias("first_start"),
            (F.max(end) - F.min("start")).alias("length"),
        )
        .select("piece", "length", F.col("origin").alias("first_origin"), "first_start")
    )
    return occurrences.drop("length").join(runs, "piece")


def _extend_repeats(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each piece in both directions while all its occurrences match, then deduplicate the results.

    The longest common prefix of a set of strings equals that of its minimum and maximum, so only those are shuffled.
    """
    spans = occurrences.groupBy("origin").agg(
        F.collect_set(F.struct("piece", "start", "length")).alias("places")
    )
    contexts = texts.join(spans, "origin").mapInArrow(
        _extract_contexts, "piece binary, before binary, after binary"
    )
    common_prefix_length = F.arrow_udf(_common_prefix_lengths, "bigint")
    extensions = contexts.groupBy("piece").agg(
        *(
            common_prefix_length(F.min(side), F.max(side)).alias(side)
            for side in ("before", "after")
        )
    )
    length = (F.col("before") + F.col("length") + F.col("after")).alias("length")
    first_occurrence = F.struct(
        "first_origin", (F.col("first_start") - F.col("before")).alias("start"), length
    )
    start = (F.col("start") - F.col("before")).alias("start")
    repeat_id = F.md5(F.to_json(first_occurrence)).alias("repeat_id")
    return (
        lookup_join(occurrences, extensions, ["piece"], "inner")
        .select(repeat_id, length, "origin", start)
        .distinct()
    )


def _extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the bytes before (reversed) and after each occurrence, limited to the enclosing span of repeated text."""
    for batch in batches:
        for content, occurrences in zip(batch["content"], batch["places"]):
            text, (pieces, starts, lengths) = (
                content.as_py(),
                occurrences.values.flatten(),
            )
            starts, ends = starts.to_numpy(), starts.to_numpy() + lengths.to_numpy()
            span_starts, span_ends = _merge_spans(starts, ends)
            span_index = np.searchsorted(span_starts, starts, "right") - 1
            rows = zip(
                pieces.to_pylist(),
                span_starts[span_index],
                starts,
                ends,
                span_ends[span_index],
            )
            while chunk := list(
                islice(rows, 1 + CHUNK_BYTES // (span_ends - span_starts).max())
            ):
                contexts = [
                    (piece, text[low:start][::-1], text[end:high])
                    for piece, low, start, end, high in chunk
                ]
                yield pa.record_batch(
                    list(zip(*contexts)), ["piece", "before", "after"]
                )


def _common_prefix_lengths(ones: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array(
        [len(commonprefix(pair)) for pair in zip(ones.to_pylist(), others.to_pylist())],
        pa.int64(),
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return the resulting starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    return starts[is_run_start], ends[np.roll(is_run_start, -1)]


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for contents, spans in batches:
        row_offset = 0
        for texts in Ragged.from_binary(contents).chunks(CHUNK_BYTES):
            yield _remove_spans(texts, spans.slice(row_offset, len(texts)))
            row_offset += len(texts)


def _remove_spans(texts: Ragged, spans: pa.Array) -> pa.Array:
    row = spans.value_parent_indices().to_numpy()
    start, length = (field.to_numpy() for field in spans.flatten().flatten())
    # Pack the row index and offset into one integer so that a single pass merges the spans of all rows.
    starts, ends = _merge_spans((row << 32) + start, (row << 32) + start + length)
    offsets = np.searchsorted(starts >> 32, np.arange(len(texts) + 1))
    starts, ends = Ragged(starts & 0xFFFFFFFF, offsets), Ragged(
        ends & 0xFFFFFFFF, offsets
    )
    kept_segments = [
        [
            text[low:high].tobytes()
            for low, high in zip([0, *span_ends], [*span_starts, len(text)])
        ]
        for text, span_starts, span_ends in zip(texts, starts, ends)
    ]
    removed_spans = struct_array(start=starts.values, end=ends.values)
    return struct_array(
        n_bytes=texts.sizes,
        n_removed=texts.sizes - [sum(map(len, segments)) for segments in kept_segments],
        removed_spans=pa.ListArray.from_arrays(offsets.astype(np.int32), removed_spans),
        kept=[b"".join(segments) for segments in kept_segments],
        kept_text=[
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in kept_segments
        ],
    )
