"""A table of bits that tells tasks which keys cannot belong to a set, however large the set is."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a table: 8 MB, whatever the number of keys.
N_BITS = 1 << 26


@dataclass(frozen=True)
class KeyFilter:
    """One bit for each group of keys, set if a key of the group belongs to the set."""

    bits: np.ndarray

    @classmethod
    def collect(cls, keys: DataFrame, n_bits: int | None = None) -> "KeyFilter":
        """From the long column `key`. At most n_bits bits, a power of two, come to the driver."""
        n_bits = n_bits or N_BITS
        found = keys.select(F.pmod("key", F.lit(n_bits)).alias("bit")).groupBy(F.expr("bit div 32").alias("at")).agg(
            F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))").alias("set")).toArrow()
        bits = np.zeros(n_bits // 32, dtype=np.uint32)
        bits[found["at"].to_numpy()] = found["set"].to_numpy()
        return cls(bits)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Whether each unsigned 64-bit key may belong to the set; never False for one that does."""
        bit = (keys % np.uint64(32 * len(self.bits))).astype(np.int64)
        return (self.bits[bit >> 5] >> (bit & 31).astype(np.uint32) & 1).astype(bool)
