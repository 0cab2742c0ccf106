"""Split a batch of UTF-8 texts into words, and hash the words and word shingles."""

from dataclasses import dataclass

import numpy as np

from tablewright.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    run_start_mask,
    mix64,
    sliding_uint64,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Start and end byte offsets of each word in ``content``. ``starts`` has one row per text."""

    content: np.ndarray
    starts: Ragged
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        content = texts.values
        is_word_byte = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
        return cls(
            content, Ragged(starts, np.searchsorted(starts, texts.offsets)), ends
        )

    @property
    def first_bytes(self) -> np.ndarray:
        return self.content[self.starts.values]

    @property
    def last_bytes(self) -> np.ndarray:
        return self.content[self.ends - 1]

    def hashes(self, fold_case: bool = False) -> Ragged:
        """Return a 64-bit hash of each full word. ``fold_case`` lowercases ASCII letters first."""
        content = self.content
        if fold_case:
            content = content | (
                ((content >= 0x41) & (content <= 0x5A)).view(np.uint8) * np.uint8(0x20)
            )
        chunks = sliding_uint64(content)
        starts = self.starts.values
        lengths = self.ends - starts

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_RATIO_64
            )

        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_index = np.repeat(long_words, extra_chunk_counts)
        byte_offset = 8 * concat_ranges(1, extra_chunk_counts)
        np.add.at(
            hashes,
            word_index,
            hash_chunks(
                starts[word_index] + byte_offset, lengths[word_index] - byte_offset
            ),
        )
        return Ragged(hashes, self.starts.offsets)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` words, in order. A shorter text yields one hash, or none if it has no words."""
    counts = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    row_starts = words.offsets + (width - 1) * np.arange(len(words) + 1)
    padded = np.zeros(row_starts[-1] + width, np.uint64)
    padded[concat_ranges(row_starts[:-1], words.sizes)] = words.values
    hashes = np.zeros(row_starts[-1], np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(hashes)]
    return Ragged.from_sizes(
        mix64(hashes[concat_ranges(row_starts[:-1], counts)]), counts
    )


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return each text's distinct shingle hashes in ascending order, ignoring ASCII case."""
    hashes = shingles(Words.of(texts).hashes(fold_case=True), width)
    for row in hashes:
        row.sort()
    is_first = run_start_mask(hashes.values) | run_start_mask(hashes.owners)
    return Ragged.from_sizes(hashes.values[is_first], hashes.count(is_first))
