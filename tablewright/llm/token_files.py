"""Flat token files: raw little-endian token ids, with an end-of-document id after each document and no index.

To count tokens per document, files are split into blocks that tasks scan independently. A prefix scan over the
per-block summaries then gives each block the start offset of its first document and the number of earlier documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.executors import ship_package
from tablewright.functions.columns import make_struct
from tablewright.llm.arrays import Ragged
from tablewright.llm.byte_bpe import ENCODING_CHUNK_BYTES, Tokenizer, to_valid_utf8
from tablewright.llm.frames import apply_text_udf, count_partitions
from tablewright.operators.ordered import SlicedWindow, running_max, running_sum
from tablewright.workspace import materialize

_BLOCKS_PER_TASK = 32


def write_token_files(
    docs: DataFrame, path: str, tokenizer: Tokenizer, text: str = "text"
) -> None:
    """Write each partition of ``docs``, in row order, as a flat file of ``tokenizer.storage_type`` in a new directory.

    A null or empty text is written as just the end-of-document id. Spark's text writer passes bytes through, so
    using that id as the line separator produces this format and keeps commits safe when tasks are retried.
    """

    def encode(texts: Ragged) -> pa.Array:
        ids = tokenizer.codec.encode_all(texts)
        return Ragged(
            ids.values.astype(tokenizer.storage_type), ids.offsets
        ).to_binary()

    separator = (
        np.array(tokenizer.end_of_document, tokenizer.storage_type)
        .tobytes()
        .decode("latin-1")
    )
    encoded = docs.select(
        apply_text_udf(
            encode, "binary", to_valid_utf8(text), ENCODING_CHUNK_BYTES
        ).cast("string")
    )
    encoded.write.option("encoding", "ISO-8859-1").text(
        path, compression="none", lineSep=separator
    )


def count_document_tokens(
    spark: SparkSession,
    path: str,
    end_of_document: int,
    dtype: DTypeLike = "<u2",
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Return one row per document under ``path``: ``file``, ``doc_index``, ``start``, ``n_tokens``, ``terminated``.

    ``doc_index`` and ``start`` are zero-based within each file, and ``n_tokens`` excludes the end-of-document id. Two
    consecutive such ids mark an empty document. Tokens after the last one form a document with ``terminated`` false.
    A document can span any number of blocks but never two files. Empty files and trailing partial ids are ignored.

    If PyArrow can open the files, tasks read individual blocks and file size is unlimited. Otherwise Spark reads
    each file in full, which takes about four times its size in memory and fails above 2 GB.
    """
    ship_package(spark)
    dtype = np.dtype(dtype)

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, block in enumerate(batch.to_pylist()):
                start = block["block_start"]
                stop = min(block["block_start"] + block_tokens, block["tokens"])
                content = block.get("content") or _read_byte_range(
                    block["uri"], start * dtype.itemsize, stop * dtype.itemsize
                )
                ids = np.frombuffer(content, dtype, stop - start)
                ends = start + np.flatnonzero(ids == end_of_document)
                if stop == block["tokens"] and ids[-1] != end_of_document:
                    ends = np.append(ends, stop)
                block_metadata = batch.select(["file", "tokens", "block_start"]).slice(
                    index, 1
                )
                yield block_metadata.append_column(
                    "ends", Ragged.from_rows([ends], np.int64).to_lists()
                )

    scanned = _list_blocks(spark, path, dtype.itemsize, block_tokens).mapInArrow(
        find_document_ends,
        "file string, tokens bigint, block_start bigint, ends array<bigint>",
    )
    scanned = materialize(
        scanned.withColumns(
            {"found": F.array_size("ends"), "last_end": F.array_max("ends")}
        )
    )
    summaries = scanned.select("file", "block_start", "found", "last_end")
    running_stats = SlicedWindow.fit(summaries, ["file"], ["block_start"]).scan(
        summaries,
        found_so_far=running_sum("found"),
        end_before=running_max("last_end", include_row=False),
    )
    previous_ends = F.array_prepend("ends", F.coalesce("end_before", F.lit(-1)))
    bounds = F.arrays_zip(previous_ends.alias("before"), F.col("ends").alias("end"))
    documents = (
        scanned.drop("found", "last_end")
        .join(running_stats, ["file", "block_start"])
        .withColumn("bounds", F.slice(bounds, 1, "found"))
        .select(
            "file",
            "tokens",
            "found",
            "found_so_far",
            F.posexplode("bounds").alias("position", "bound"),
        )
    )
    return documents.selectExpr(
        "file",
        "found_so_far - found + position AS doc_index",
        "bound.before + 1 AS start",
        "bound.end - bound.before - 1 AS n_tokens",
        "bound.end < tokens AS terminated",
    )


def _list_blocks(
    spark: SparkSession, path: str, bytes_per_token: int, block_tokens: int
) -> DataFrame:
    """Return one row per block: ``file``, the file's total ``tokens``, ``block_start``, and ``uri`` or ``content``."""
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            "path AS file",
            f"length div {bytes_per_token} AS tokens",
            "_metadata.file_path AS uri",
            "content",
        )
        .filter(F.col("tokens") > 0)
    )
    block_starts = F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))
    if all(_is_readable(uri) for (uri,) in files.select("uri").take(1)):
        blocks = files.select(
            "file", "tokens", "uri", F.explode(block_starts).alias("block_start")
        )
        num_partitions = max(
            count_partitions(blocks.count(), _BLOCKS_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        return blocks.repartition(num_partitions, "file", "block_start")

    def split_into_blocks(content: Column) -> Column:
        def slice_block(start: Column) -> Column:
            first_byte = (start * bytes_per_token + 1).cast("int")
            return make_struct(
                block_start=start,
                content=F.substring(
                    content, first_byte, block_tokens * bytes_per_token
                ),
            )

        return F.transform(block_starts, slice_block)

    # Bind the content to a lambda argument so it is fetched once; a column reference would copy it for every block.
    return files.select(
        "file",
        "tokens",
        F.inline(F.transform(F.array("content"), split_into_blocks)[0]),
    )


def _is_readable(uri: str) -> bool:
    try:
        return bool(_read_byte_range(uri, 0, 1))
    except (OSError, pa.ArrowException):
        return False


def _read_byte_range(uri: str, start: int, stop: int) -> bytes:
    file_system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    with file_system.open_input_file(path) as stream:
        return stream.read_at(stop - start, start)
