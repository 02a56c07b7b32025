"""Dense 0-based positions within groups, computed without gathering a group in one task.

``row_number()`` over a window partitioned by the group would send a whole
group (for example one day's load) to a single task. Instead the rows are
range-partitioned on (group, order), so a large group spreads over many
partitions, each holding a contiguous run of the order. Each row gets its index
inside its partition from ``monotonically_increasing_id``; a small table of
(group, partition) counts, one row per pair, gives each partition's offset
inside the group by a running sum. The ranked rows are written once to the
shared folder first, so the ids the offsets refer to cannot change on a retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartflow.operators.joins import join_null_safe
from chartflow.sources.scratch import stage


def unused_name(columns: Sequence[str], name: str) -> str:
    """``name``, or the first with more underscores before it that no column has."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def dense_positions(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                    name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 0, 1, ... within each group, following ``order``.

    ``order`` must be a total order within each group (ties broken by the data).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part, row, first, offset = (unused_name(df.columns, c) for c in ("_part", "_id", "_first", "_offset"))
    ordered = (df.repartitionByRange(n, *groups, *order)
               .sortWithinPartitions(*groups, *order)
               .withColumn(part, F.spark_partition_id())
               .withColumn(row, F.monotonically_increasing_id()))
    ordered = stage(ordered, "positions")
    runs = ordered.groupBy(*groups, part).agg(F.count(F.lit(1)).alias("_n"), F.min(row).alias(first))
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = runs.withColumn(offset, F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if not groups:  # one row per partition, so that the rows themselves need no shuffle
        offsets = F.broadcast(offsets)
    return (join_null_safe(ordered, offsets.drop("_n"), [*groups, part])
            .withColumn(name, (F.col(offset) + F.col(row) - F.col(first)).cast("long"))
            .drop(part, row, first, offset))
