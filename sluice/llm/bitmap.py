"""A bitmap of 64-bit keys that travels to all tasks: it may let other keys through, but never misses one."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, functions as F

#: 32 bits for every key, up to 32 MB in all; beyond 8 million keys more others get through.
BITS_PER_KEY, MOST_BITS = 32, 28


class Bitmap(NamedTuple):
    flags: np.ndarray
    bits: int

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - self.bits)
        return (self.flags[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def key_bitmap(keys: DataFrame) -> Bitmap:
    """The bitmap of a stored table with one column of well-mixed keys."""
    bits = min(MOST_BITS, max(10, (BITS_PER_KEY * keys.count()).bit_length()))
    at = F.shiftrightunsigned(keys.columns[0], 64 - bits)
    rows = keys.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, int(at & 63))")).alias("flags")).toArrow()
    flags = np.zeros(1 << (bits - 6), np.uint64)
    flags[rows.column("cell").to_numpy()] = rows.column("flags").to_numpy().view(np.uint64)
    return Bitmap(flags, bits)
