"""A filter of fixed size for 64-bit fingerprints, for use inside tasks.

It lets all wanted values pass and most others not. Its size doesn't grow with
the data; where it fills up, more passes and a join still decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24


def hash_filter(values: DataFrame, value: Column) -> np.ndarray:
    """Bits of the ``value``s' leading ``BITS``, as 2^(BITS - 6) words; at most so many rows are collected."""
    place = F.shiftrightunsigned(value, 64 - BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    rows = values.select(F.shiftright(place, 6).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    out = np.zeros(1 << (BITS - 6), np.int64)
    for row in rows.collect():
        out[row.word] = row.bits
    return out


def passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values.astype(np.uint64) >> np.uint64(64 - BITS)
    return (bits.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
