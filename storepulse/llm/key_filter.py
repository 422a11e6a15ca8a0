"""A set of 64-bit keys of fixed size, which may hold keys that were not put in but misses none."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 16 MB whatever the data's size; a full set lets through more keys, which costs time only.
FILTER_BITS = 1 << 27


def key_bits(keys: DataFrame, column: str = "context") -> np.ndarray:
    """The set of a column of the keys' upper halves."""
    place = F.shiftright(column, 5) + 1  # Spark counts the bits of bitmaps from one
    found = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, part in found.collect():  # of a fixed size together
        bits[(bucket - 1) * 4096: bucket * 4096] = np.frombuffer(part, np.uint8)
    return bits


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys >> np.uint64(37)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
