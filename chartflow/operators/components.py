"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.sources.scratch import stage


def _hang_on_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the least node next to it.

    Large star (``both_ways``) moves the neighbours above the node, small star those below it
    and the node itself. Each step keeps the components as they are.
    """
    near = edges.union(edges.select("b", "a")) if both_ways else edges
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    if both_ways:
        moved = near.filter("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.least("least", F.col("a")).alias("b"))
    else:
        moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (columns a, b); the least node names a component.

    The links are written to the shared folder after each round, so a lost executor costs one
    round at most. Links of a node to itself and links with a null end are ignored.
    """
    edges = stage(links.filter("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        edges = stage(_hang_on_least(_hang_on_least(edges, True), False), "links")
