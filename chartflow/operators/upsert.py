"""Keyed upserts on plain Parquet tables.

An upsert replaces the existing rows whose key appears in the incoming batch
and inserts the rest: a left anti join of the existing table with the batch's
keys, unioned with the batch. The existing table is read once, so a chain of
upserts grows the plan linearly. A batch must not repeat a key, or the result
would depend on which copy arrived last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row of the batch."""
    return batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def require_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Reject a batch that repeats a key."""
    if repeated_keys(batch, keys).limit(1).count() > 0:
        raise ValueError(f"incoming batch repeats keys {list(keys)}")


def upsert_by_key(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Existing rows whose key is not incoming, plus every incoming row (new columns allowed)."""
    kept = existing.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming, allowMissingColumns=True)
