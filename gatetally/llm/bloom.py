"""A size-bounded Bloom filter, built with Spark and probed with NumPy, for pre-filtering rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

_BITS_PER_HASH = 256
# 32 MB. Exceeding the filter's capacity raises the false positive rate but never causes false negatives.
_MAX_BITS = 2**28
# Each 32-bit half of a hash sets one bit.
_SHIFTS = (0, 32)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from a column of uniformly distributed 64-bit hashes in a materialized DataFrame."""
        n_bits = min(_BITS_PER_HASH << df.count().bit_length(), _MAX_BITS)
        bit_indices = [
            shiftright(column, shift).bitwiseAND(n_bits - 1) for shift in _SHIFTS
        ]
        bits_df = df.select(explode(array(*bit_indices)).alias("bit"))
        bitmasks = (
            bits_df.groupBy(expr("bit div 64"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, np.int64)
        words[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that the filter might contain."""
        low_shift, high_shift = _SHIFTS
        indices = np.flatnonzero(self._is_set(hashes >> low_shift))
        return indices[self._is_set(hashes[indices] >> high_shift)]

    def _is_set(self, bits: np.ndarray) -> np.ndarray:
        return (self.words[(bits >> 6) & (len(self.words) - 1)] >> (bits & 63)) & 1 == 1
