"""A table of bits that tells tasks which keys may be of a kind, of the same bounded size for any number of keys."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The largest table has two to this power of bits (2 MB).
MOST_BITS = 24
#: Numbers of 64 bits that are packed together.
PACKED = 4096


def _packed(some: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(PACKED, np.int64)
    bits[some["at"].to_numpy() % PACKED] = some["bits"].to_numpy()
    return pd.DataFrame({"part": [int(some["at"].iloc[0]) // PACKED], "data": [bits.tobytes()]})


class BitTable:
    """Tells whether a key may be one of those given; a few others pass too.

    ``keys`` has a column ``key`` of hashes, of which the leading bits are used.
    """

    def __init__(self, keys: DataFrame):
        size = int(min(max(np.ceil(np.log2(keys.count() + 1)) + 6, 18), MOST_BITS))
        self.shift = 64 - size
        place = F.shiftrightunsigned("key", self.shift)
        words = keys.groupBy(F.shiftright(place, 6).alias("at")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(key, {self.shift}) & 63 AS INT))")).alias("bits"))
        parts = words.groupBy(F.floor(F.col("at") / PACKED).alias("part")).applyInPandas(_packed, "part long, data binary")
        self.bits = np.zeros((1 << (size - 6)) // PACKED * PACKED, np.uint64)
        for part, data in parts.collect():
            self.bits[part * PACKED:(part + 1) * PACKED] = np.frombuffer(data, np.uint64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """For each key, given as an unsigned number, whether it may be in the table."""
        place = keys >> np.uint64(self.shift)
        return (self.bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
