"""Bitmaps of fixed size that tell tasks which keys are worth sending on.

A bitmap holds 2^27 bits (16 MB) whatever the number of keys. It never misses
a key that it was made from; the fuller it is, the more other keys pass it, so
an exact join always follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27


def bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of longs."""
    bit = F.pmod(column, F.lit(BITS)) + 1  # Spark numbers bitmap positions from 1
    cells = keys.groupBy(F.bitmap_bucket_number(bit).alias("cell")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    out = np.zeros(BITS // 8, np.uint8)
    for r in cells:
        out[(r["cell"] - 1) * 4096:r["cell"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return out


def marked(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions of the ``values`` that may be keys."""
    bit = values % BITS
    return np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
