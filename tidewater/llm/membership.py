"""A bitmap of fixed size that says which 64-bit keys may be in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_BITS = 23


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """One megabyte, whatever the table holds; `may_hold` reads it.  A large
    table fills it, and then it only lets more rows through to an exact join."""
    place = F.pmod(column, F.lit(1 << KEY_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bits = np.zeros(1 << KEY_BITS >> 3, np.uint8)
    for at, part in parts.collect():  # at most 256 rows of 4 kB
        bits[(at - 1) * len(part) : at * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def may_hold(bits: np.ndarray, key: int) -> bool:
    bit = key % (1 << KEY_BITS)
    return bool(bits[bit >> 3] >> (bit & 7) & 1)
