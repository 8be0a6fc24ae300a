"""A set of 64-bit keys as a bit table of fixed size, to thin out rows before a join.

The table says "no" only for keys that are not in the set. It has the same two
megabytes for any set, so it may go to every task; a very large set merely
lets more rows through to the join that decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 24


def bit_table(keys: DataFrame, column: str) -> np.ndarray:
    """The table for the keys in a long column."""
    place = F.shiftrightunsigned(F.col(column), 64 - _BITS)
    words = keys.select(F.shiftright(place, 6).alias("word"), F.expr("1L").alias("one"), (place % 64).cast("int").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
    table = np.zeros(1 << (_BITS - 6), np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit keys the set may hold."""
    place = keys >> np.uint64(64 - _BITS)
    return (table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
