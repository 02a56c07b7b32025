"""Keep one whole row per key.

Both rules are a ``row_number() == 1`` filter over a window partitioned by the
key. Spark plans this as a partial per-partition group limit before the shuffle
and a final one after it, so a key held by a third of all rows reaches the
shuffle as at most one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "_row_rank"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key under ``order`` (ascending unless given as a Column)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   loaded: str = "loaded_at", seq: str = "ingest_seq") -> DataFrame:
    """Keep the row with the newest load time per key, the lowest sequence on ties."""
    return first_per_key(df, keys, [F.col(loaded).desc(), F.col(seq).asc()])


def first_non_empty_per_key(df: DataFrame, key: str, order: Sequence[Column | str],
                            partition: Sequence[str] = ()) -> DataFrame:
    """First row per key in arrival order, dropping rows whose key is NULL or ''."""
    kept = df.filter(F.col(key).isNotNull() & (F.col(key) != ""))
    return first_per_key(kept, [*partition, key], order)
