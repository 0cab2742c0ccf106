"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash (Li, Owen and Zhang, 2012).
Empty bins are densified by probing for a non-empty bin and copying its value (Shrivastava, 2017). Only the low bits
of each bin are stored, and the similarity estimate is corrected for random collisions (Li and König, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, column
from tablewright.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64
from tablewright.llm.frames import apply_text_udf
from tablewright.llm.words import Words, shingles

_EMPTY = np.iinfo(np.uint64).max
_MAX_CELLS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class MinHasher:
    """Computes and compares ``bins * bits``-bit fingerprints of ``width``-word shingles, ignoring ASCII case.

    A text shorter than ``width`` words is a single shingle. Null, empty and blank texts share one fingerprint, which
    matches other fingerprints only at chance level. Fingerprints are comparable only if built with the same parameters.
    """

    bins: int = 256
    bits: int = 4
    width: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.bins < 1 or self.bins * self.bits % 32:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins * bits a positive multiple of 32"
            )

    def add_fingerprints(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``fingerprint`` column without a shuffle. Duplicate rows get identical fingerprints."""
        return docs.withColumn("fingerprint", self.fingerprint(text))

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the bit-packed fingerprint of each full text as a binary column."""
        return apply_text_udf(self.fingerprint_all, "binary", text)

    def similarity(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, 32, self.bits))

        def add_mismatch_count(acc: Column, start: Column) -> Column:
            left_bits, right_bits = (
                F.conv(F.hex(F.substring(column(col), start, 4)), 16, 10)
                for col in (left, right)
            )
            diff = left_bits.cast("long").bitwiseXOR(right_bits.cast("long"))
            # Adding the mask to a bin's lower bits carries into its top bit if and only if any of them is set.
            top_mask = low_bit_mask << self.bits - 1
            lower_mask = (low_bit_mask << self.bits - 1) - low_bit_mask
            return acc + F.bit_count(
                (diff.bitwiseAND(lower_mask) + lower_mask)
                .bitwiseOR(diff)
                .bitwiseAND(top_mask)
            )

        starts = F.sequence(F.lit(1), F.lit(self.bins * self.bits // 8), F.lit(4))
        match_rate = 1 - F.aggregate(starts, F.lit(0), add_mismatch_count) / self.bins
        collision_prob = 0.5**self.bits
        estimate = F.greatest(
            (match_rate - collision_prob) / (1 - collision_prob), F.lit(0.0)
        )
        return F.when(column(left).isNotNull() & column(right).isNotNull(), estimate)

    def fingerprint_all(self, texts: Ragged) -> pa.Array:
        """Compute fingerprints for one chunk of texts within a task."""
        shingle_hashes = shingles(Words.of(texts).hashes(fold_case=True), self.width)
        hashes = mix64(shingle_hashes.values + np.uint64(self.seed))
        min_hashes = np.full(len(texts) * self.bins, _EMPTY)
        np.minimum.at(
            min_hashes, shingle_hashes.owners * self.bins + self._bin_of(hashes), hashes
        )
        dense = self._densified(
            min_hashes, np.repeat(shingle_hashes.sizes > 0, self.bins)
        ).reshape(len(texts), self.bins)
        # Salt with the bin index so that bins densified from the same value collide independently.
        low_bytes = mix64(
            dense + np.arange(self.bins, dtype=np.uint64) * GOLDEN_RATIO_64
        ).astype(np.uint8)
        bits = np.unpackbits(
            low_bytes[..., None], axis=-1, count=self.bits, bitorder="little"
        )
        packed = np.packbits(bits.reshape(len(texts), -1), axis=1, bitorder="little")
        return Ragged(
            packed.ravel(), np.arange(len(texts) + 1) * packed.shape[1]
        ).to_binary()

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.bins >> 32).view(np.int64)

    def _densified(
        self, min_hashes: np.ndarray, has_shingles: np.ndarray
    ) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin probed. Probes depend only on bin index and attempt."""
        dense = min_hashes.copy()
        pending = np.flatnonzero((min_hashes == _EMPTY) & has_shingles)
        num_attempts = 0
        while len(pending):
            attempts = np.arange(
                num_attempts,
                num_attempts
                + max(1, min(num_attempts, _MAX_CELLS_PER_BATCH // len(pending))),
                dtype=np.uint64,
            )
            probes = self._bin_of(
                mix64(
                    (np.arange(self.bins, dtype=np.uint64)[:, None] << 32)
                    + attempts
                    + GOLDEN_RATIO_64
                )
            )
            bin_indices = pending % self.bins
            candidates = min_hashes[
                (pending - bin_indices)[:, None] + probes[bin_indices]
            ]
            fill_values = candidates[
                np.arange(len(pending)), (candidates != _EMPTY).argmax(axis=1)
            ]
            dense[pending] = fill_values
            pending = pending[fill_values == _EMPTY]
            num_attempts += len(attempts)
        return dense
