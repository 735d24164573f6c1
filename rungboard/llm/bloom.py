"""A size-bounded Bloom filter, built with Spark and queried with NumPy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 32 MB. Larger sets cause more false positives, but never false negatives.
MAX_INDEX_BITS = 22
NUM_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: high hash bits select a 64-bit word, low bits the probes in it."""

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from a column of uniformly distributed 64-bit hashes."""
        index_bits = min(rows.count().bit_length() + 1, MAX_INDEX_BITS)
        masks = (
            f"shiftleft(1L, int(shiftright({column}, {6 * n}) & 63))"
            for n in range(NUM_PROBES)
        )
        by_word = rows.groupBy(F.shiftrightunsigned(column, 64 - index_bits))
        indices, values = (
            by_word.agg(F.bit_or(F.expr(" | ".join(masks)))).toArrow().columns
        )
        words = np.zeros(1 << index_bits, np.int64)
        words[indices.to_numpy()] = values.to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        words = self.words[hashes >> (65 - len(self.words).bit_length())]
        indices = np.flatnonzero(words >> (hashes & 63) & 1)
        for probe in range(1, NUM_PROBES):
            indices = indices[
                words[indices] >> (hashes[indices] >> 6 * probe & 63) & 1 == 1
            ]
        return indices
