"""Byte-level BPE tokenization using tiktoken and a local rank file."""

import base64
import os
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import ConfigurationError
from tablewright.functions.columns import column
from tablewright.llm.arrays import Ragged
from tablewright.llm.frames import apply_text_udf, struct_array, with_struct_fields

# The pre-tokenization pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ID_TYPE = np.dtype("<u4")
ENCODING_CHUNK_BYTES = 1 << 22

_PIECE_CHARS = 1 << 16
# The split pattern never matches or looks across the start of a whitespace run, or the point where punctuation
# follows a letter or digit. The character classes are kept narrow to behave the same across Unicode versions.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\S)(?=\s)|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[!-/:-@、。，])"
)
_LAST_SAFE_BOUNDARY = regex.compile(_SAFE_BOUNDARY.pattern, regex.REVERSE)
_LEADING_WHITESPACE = regex.compile(r"\s+(?!\S)")


class Codec:
    """BPE encoder and decoder for use inside a Spark task."""

    def __init__(self, rank_file: bytes):
        lines = filter(None, map(bytes.split, rank_file.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._ranks = ranks
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._token_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_sizes[list(ranks.values())] = list(map(len, ranks))

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _unsplitting(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def encode(self, text: str, piece_chars: int = _PIECE_CHARS) -> np.ndarray:
        """Encode one text as token ids. Long texts are split at safe boundaries, which does not affect the result."""
        parts, start = [np.empty(0, ID_TYPE)], 0
        while start < len(text):
            whitespace = _LEADING_WHITESPACE.match(text, start)
            if whitespace and whitespace.end() - start > piece_chars:
                # This is a single pre-token, but it is too long for tiktoken's backtracking regex engine.
                encoding = self._unsplitting
                end = whitespace.end()
            else:
                encoding = self._splitting
                end = _find_piece_end(text, start, piece_chars)
            parts.append(
                encoding.encode_to_numpy(text[start:end], disallowed_special=())
            )
            start = end
        return np.concatenate(parts)

    def encode_all(self, texts: Ragged) -> Ragged:
        """Encode a batch of UTF-8 texts, deduplicating words to avoid repeating their BPE merges.

        Texts are split before each space that follows a visible ASCII character. Pieces with such a boundary at
        both ends can be concatenated in any order and still encode independently.
        """
        data = texts.values
        if len(texts) == 1:
            # A very long text gets its own batch. Encoding it piecewise needs little more memory than its ids.
            return Ragged.from_rows([self.encode(data.tobytes().decode())], ID_TYPE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        is_boundary[texts.offsets] = True
        pieces = Ragged(data, np.flatnonzero(is_boundary))
        first_piece_indices = np.searchsorted(pieces.offsets, texts.offsets)
        is_text_boundary = np.zeros(len(pieces) + 1, bool)
        is_text_boundary[first_piece_indices] = True
        is_edge = is_text_boundary[:-1] | is_text_boundary[1:]

        piece_bytes = pieces.to_binary()
        interior = piece_bytes.filter(~is_edge).dictionary_encode()
        unique_words = Ragged.from_binary(interior.dictionary)
        word_ids = self.encode(unique_words.values.tobytes().decode())
        word_offsets = np.searchsorted(
            np.cumsum(self._token_sizes[word_ids]), unique_words.offsets, "right"
        )
        edge_ids = Ragged.from_rows(
            [
                self.encode(piece.decode())
                for piece in piece_bytes.filter(is_edge).to_pylist()
            ],
            ID_TYPE,
        )

        encoded = Ragged.from_sizes(
            np.r_[word_ids, edge_ids.values],
            np.r_[np.diff(word_offsets), edge_ids.sizes],
        )
        indices = np.empty(len(pieces), np.int64)
        indices[~is_edge], indices[is_edge] = interior.indices.to_numpy(), len(
            unique_words
        ) + np.arange(len(edge_ids))
        ordered_ids = encoded.take(indices)
        return Ragged(ordered_ids.values, ordered_ids.offsets[first_piece_indices])

    def decode_all(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids, packed or not, to raw bytes; null if any id is truncated or unknown."""
        return pa.array(map(self._decode, ids), pa.binary())

    def _decode(self, ids: np.ndarray) -> bytes | None:
        try:
            return self._splitting.decode_bytes(ids.view(ID_TYPE).tolist())
        except (KeyError, ValueError):
            return None


def _find_piece_end(text: str, start: int, piece_chars: int) -> int:
    """Find the last safe boundary within ``piece_chars`` of ``start``, falling back to the first one past the limit."""
    limit = start + piece_chars
    if limit >= len(text):
        return len(text)
    boundary = _LAST_SAFE_BOUNDARY.search(text, start, limit + 1)
    if not boundary or boundary.start() == start:
        boundary = _SAFE_BOUNDARY.search(text, limit)
    return boundary.start() if boundary else len(text)


_get_codec = lru_cache(maxsize=2)(Codec)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer with a broadcast vocabulary. The broadcast size depends on the rank file, not on the corpus."""

    rank_file: Broadcast
    end_of_document: int
    """The end-of-document token id, one past the highest id in the vocabulary."""

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load and broadcast a local ``.tiktoken`` file, by default the multilingual one in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                "pass the path of a rank file or set TOKENIZER_DIR"
            )
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        ).read_bytes()
        return cls(
            spark.sparkContext.broadcast(content),
            max(map(int, content.split()[1::2])) + 1,
        )

    @property
    def codec(self) -> Codec:
        return _get_codec(self.rank_file.value)

    @property
    def storage_type(self) -> np.dtype:
        """The smallest little-endian dtype that fits every token id, including :attr:`end_of_document`."""
        return np.dtype("<u2") if self.end_of_document < 1 << 16 else ID_TYPE

    def terminated_ids(self, texts: Ragged) -> Ragged:
        """Encode each text as :attr:`storage_type` ids and append :attr:`end_of_document`. Runs inside a task."""
        ids = self.codec.encode_all(texts)
        token_stream = np.insert(
            ids.values.astype(self.storage_type), ids.offsets[1:], self.end_of_document
        )
        return Ragged.from_sizes(token_stream, ids.sizes + 1)

    def encode(
        self, docs: DataFrame, text_col: str = "text", with_decoded: bool = False
    ) -> DataFrame:
        """Tokenize ``text_col``, adding ``ids`` (packed as little-endian uint32) and ``n_tokens``.

        Rows are encoded independently and without a shuffle, so duplicate rows get identical ids. Null or empty text
        yields no ids, invalid UTF-8 is replaced with U+FFFD, and special token strings are treated as ordinary text.
        If ``with_decoded`` is set, ``decoded`` is added in the same pass (see :meth:`decode`).
        """

        def encode_batch(texts: Ragged) -> pa.Array:
            ids = self.codec.encode_all(texts)
            decoded = {"decoded": self.codec.decode_all(ids)} if with_decoded else {}
            return struct_array(ids=ids.to_binary(), n_tokens=ids.sizes, **decoded)

        schema = "ids binary, n_tokens bigint" + (
            ", decoded binary" if with_decoded else ""
        )
        return with_struct_fields(
            docs,
            apply_text_udf(
                encode_batch, schema, to_valid_utf8(text_col), ENCODING_CHUNK_BYTES
            ),
        )

    def decode(self, docs: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Decode the packed ids in ``ids_col`` to a binary ``decoded`` column, which may start or end mid-character.

        Null or empty input decodes to empty bytes. A truncated or out-of-vocabulary id makes the result null.
        """
        return docs.withColumn(
            "decoded",
            apply_text_udf(
                lambda packed: self.codec.decode_all(packed), "binary", ids_col
            ),
        )


def to_valid_utf8(text_col: str) -> Column:
    """Cast a column to string and replace invalid UTF-8, as required by :meth:`Codec.encode_all`."""
    return F.make_valid_utf8(column(text_col).cast("string"))
