"""Find maximal repeats in a task's text fragments using an enhanced suffix array.

Uses the bottom-up traversal of the longest common prefix (LCP) interval tree by Abouelhoda, Kurtz and Ohlebusch (2004).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm.arrays import Ragged, run_start_mask, sliding_uint64, concat_ranges

_DIVERSE = 256
"""Sentinel preceding byte, used at the start of a fragment and for suffixes whose preceding bytes differ."""


@dataclass(frozen=True)
class Occurrences:
    """Locations of repeats within fragments. Occurrences with the same ``repeat`` id have identical bytes."""

    repeat: np.ndarray
    fragment: np.ndarray
    offset: np.ndarray
    length: np.ndarray


@dataclass(frozen=True)
class SuffixArray:
    """All suffixes of at least the minimum repeat length, sorted in byte order."""

    fragment: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    preceding: np.ndarray
    """The byte before each suffix."""
    common: np.ndarray
    """LCP array: the prefix length shared with the previous suffix, or 0 if below the minimum repeat length."""

    @classmethod
    def build(cls, fragments: Ragged, min_length: int) -> "SuffixArray":
        """Build the suffix array by sorting on a short prefix and comparing full suffixes only to break ties."""
        counts = np.maximum(fragments.sizes - min_length + 1, 0)
        fragment = np.repeat(np.arange(len(fragments)), counts)
        offset = concat_ranges(0, counts)
        position = fragments.offsets[fragment] + offset
        length = fragments.sizes[fragment] - offset
        prefixes = sliding_uint64(fragments.values)[position].byteswap() >> 8 * max(
            8 - min_length, 0
        )
        order = np.argsort(prefixes)
        is_first = run_start_mask(prefixes[order])
        tied_indices = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        lcp = np.zeros(len(order), np.int64)
        if len(tied_indices):
            # Zero padding can make different suffixes compare equal, so the shorter one must sort first.
            tied = order[tied_indices]
            tied = tied[np.lexsort((length[tied], prefixes[tied]))]
            rows = _padded_suffixes(fragments, fragment[tied], offset[tied])
            tie_order = np.argsort(
                rows.view(f"V{rows.shape[1]}").ravel(), kind="stable"
            )
            order[tied_indices], rows = tied[tie_order], rows[tie_order]
            mismatches = rows[1:] != rows[:-1]
            mismatches[:, -1] = True
            lengths = length[order[tied_indices]]
            lcp[tied_indices[1:]] = np.minimum(
                mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
            )
            lcp[lcp < min_length] = 0
        preceding = np.where(
            offset > 0, fragments.values[position - 1].astype(np.int16), _DIVERSE
        )
        return cls(fragment[order], offset[order], length[order], preceding[order], lcp)

    def maximal_intervals(
        self, has_duplicates: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each maximal repeat's length and the range of suffixes that start with it, innermost first.

        Every LCP interval is right-maximal. It is also left-maximal if its suffixes are left-diverse, meaning
        their preceding bytes differ. A fragment flagged in ``has_duplicates`` represents several identical
        fragments, so it is a repeat on its own.
        """
        candidates = self._worth_visiting(has_duplicates)
        next_lcp = np.append(self.common[1:], 0)
        is_leaf_interval = has_duplicates[self.fragment] & (
            self.length > np.maximum(self.common, next_lcp)
        )
        columns = (self.preceding, next_lcp, np.where(is_leaf_interval, self.length, 0))
        stack: list[tuple[int, int, int]] = []
        for suffix, left_byte, depth, leaf_depth in zip(
            candidates.tolist(), *(values[candidates].tolist() for values in columns)
        ):
            start = suffix
            if leaf_depth and left_byte == _DIVERSE:
                yield leaf_depth, suffix, suffix + 1
            while stack and stack[-1][0] >= depth:
                open_depth, start, open_left_byte = stack.pop()
                left_byte = left_byte if left_byte == open_left_byte else _DIVERSE
                if open_depth > depth and left_byte == _DIVERSE:
                    yield open_depth, start, suffix + 1
            if depth:
                stack.append((depth, start, left_byte))

    def _worth_visiting(self, has_duplicates: np.ndarray) -> np.ndarray:
        """Return the suffixes under left-diverse top-level intervals. No other subtree has a left-diverse interval."""
        roots = np.flatnonzero(self.common == 0)
        sizes = np.diff(roots, append=len(self.common))
        min_byte = np.minimum.reduceat(self.preceding, roots)
        max_byte = np.maximum.reduceat(self.preceding, roots)
        is_candidate = ((min_byte != max_byte) | (max_byte == _DIVERSE)) & (
            (sizes > 1) | has_duplicates[self.fragment[roots]]
        )
        return concat_ranges(roots[is_candidate], sizes[is_candidate])

    def occurrences(self, has_duplicates: np.ndarray) -> Occurrences:
        """Return every occurrence of every maximal repeat."""
        length, start, end = (
            np.array(list(self.maximal_intervals(has_duplicates)), np.int64)
            .reshape(-1, 3)
            .T
        )
        repeat = np.repeat(np.arange(len(length)), end - start)
        suffix = concat_ranges(start, end - start)
        return Occurrences(
            repeat, self.fragment[suffix], self.offset[suffix], length[repeat]
        )

    def outermost_occurrences(self, has_duplicates: np.ndarray) -> Occurrences:
        """Return the occurrences not contained in any other. They cover the same bytes as the full set."""
        intervals = list(self.maximal_intervals(has_duplicates))[::-1]
        longest_repeat = np.full(len(self.common), -1)
        for repeat, (_, start, end) in enumerate(intervals):
            longest_repeat[start:end] = repeat
        suffix = np.flatnonzero(longest_repeat >= 0)
        suffix = suffix[np.lexsort((self.offset[suffix], self.fragment[suffix]))]
        length = np.array([depth for depth, _, _ in intervals], np.int64)[
            longest_repeat[suffix]
        ]
        is_outermost = run_start_mask(
            np.maximum.accumulate(
                (self.fragment[suffix] << 32) + self.offset[suffix] + length
            )
        )
        suffix = suffix[is_outermost]
        return Occurrences(
            longest_repeat[suffix],
            self.fragment[suffix],
            self.offset[suffix],
            length[is_outermost],
        )


def _padded_suffixes(
    fragments: Ragged, fragment: np.ndarray, offset: np.ndarray
) -> np.ndarray:
    """Return one row of bytes per suffix, right-padded with at least one zero."""
    width = fragments.sizes.max() + 1
    fragment_ids, row = np.unique(fragment, return_inverse=True)
    selected = fragments.take(fragment_ids)
    padded = np.zeros((len(fragment_ids), width + offset.max()), np.uint8)
    padded[np.arange(padded.shape[1]) < selected.sizes[:, None]] = selected.values
    return sliding_window_view(padded, width, axis=1)[row, offset]
