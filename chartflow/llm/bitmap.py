"""A fixed-size bitmap of hashes, used to skip rows that cannot match in a join.

The size never depends on the data, so the bitmap can be sent to every task.
A clear bit proves that a hash is absent; a set bit does not prove that it is
there, so whatever passes is still joined or compared exactly. When the hashes
outnumber the bits the bitmap stops saving work, and results stay the same.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def bitmap_of(df: DataFrame, column: str, bits: int = BITS) -> Broadcast:
    """Broadcast bitmap of a column of well-mixed 64-bit hashes."""
    slot = F.col(column).bitwiseAND(F.lit(bits - 1))
    words = (df.select(F.shiftright(slot, 6).alias("word"),
                       F.expr(f"shiftleft(1L, cast(({column} & 63) as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits"))).toArrow()
    table = np.zeros(bits // 64, dtype=np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return df.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the bitmap."""
    slot = hashes & np.uint64(len(table) * 64 - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
