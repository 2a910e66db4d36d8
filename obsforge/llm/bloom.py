"""Size-capped Bloom filter for uniformly hashed 64-bit keys, built in Spark and probed in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

# 32 MiB. Once this cap is reached, extra keys only raise the false positive rate.
MAX_BITS = 2**28

_BITS_PER_KEY = 64
# Each probe derives its bit position by right-shifting the key by one of these amounts.
_PROBE_SHIFTS = (36, 0, 24, 12)


@dataclass(frozen=True)
class BloomFilter:
    octets: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: str) -> BloomFilter:
        num_bits = min(1 << (_BITS_PER_KEY * (df.count() + 1)).bit_length(), MAX_BITS)
        probes = [
            shiftrightunsigned(key, shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        nonzero_words = (
            df.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, "<i8")
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint8))

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys that may be in the filter, including false positives."""
        first_shift, *other_shifts = _PROBE_SHIFTS
        candidates = np.flatnonzero(self._is_set(keys, first_shift))
        for shift in other_shifts:
            candidates = candidates[self._is_set(keys[candidates], shift)]
        return candidates

    def _is_set(self, keys: np.ndarray, shift: int) -> np.ndarray:
        bit_idx = ((keys >> shift) & (8 * len(self.octets) - 1)).view(np.int64)
        return (
            self.octets.take(bit_idx >> 3) >> (bit_idx.astype(np.uint8) & 7) & 1
        ).view(bool)
