"""Sets of 64-bit keys as bit tables of fixed size, small enough for every task however many keys there are.

A key shares its bit with others, so a table may claim a key that it was not given, but never misses one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a table (8 MB).
TABLE_BITS = 1 << 26


def in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = keys & np.uint64(64 * len(table) - 1)
    return (table[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)


def bit_table(rows: DataFrame, key: str) -> np.ndarray:
    """Table of a column's values, put together in Spark; at most ``TABLE_BITS / 64`` numbers reach the driver."""
    place, bit = F.shiftright(F.col(key).bitwiseAND(F.lit(TABLE_BITS - 1)), 6), F.expr(f"shiftleft(1L, CAST(`{key}` & 63 AS INT))")
    words = rows.select(place.alias("place"), bit.alias("bit")).groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[words.column("place").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return table
