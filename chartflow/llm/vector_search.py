"""Exact search for the vectors with the greatest inner product, by distances to pivots.

The distances of every vector to many pivots are computed once and stored. By the triangle
inequality, the greatest difference between a query's and a candidate's distances to the same
pivot is a lower bound of the distance between the two, and so bounds their inner product from
above. Each task looks at its candidates' best bounds first. Once a query's ``k`` best scores are
known, every candidate whose bound stays below them is out, and the search is exact.

Queries are sent to the tasks in blocks of a fixed size, so memory does not grow with their
number. Candidates are never shuffled: only each task's ``k`` best per query leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartflow.llm.vectors import (SCALE, from_binary, is_finite, products, squared_distances, to_binary,
                                   whole_numbers)
from chartflow.sources.scratch import stage

PIVOTS = 32
#: Queries sent to the tasks at once, and candidates compared with them at once.
QUERIES, ROWS = 4096, 1024
#: Distances are stored as 32-bit floats; bounds give way by this share to stay true.
_ROUNDING = 1e-5


def _pivot_table(rows: DataFrame, size: int, pivots: int, scale: int) -> DataFrame:
    """(vec_id, is_query, vector, apart): whole numbers and distances to the pivots, as bytes."""
    chosen = rows.orderBy(F.xxhash64("vec_id", "embedding")).limit(pivots).select("embedding").toArrow()
    pivot = whole_numbers(chosen.column(0).combine_chunks(), size, scale)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_numbers(batch.column("embedding"), size, scale)
            apart = np.sqrt(squared_distances(vectors, pivot)).astype(np.float32)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "is_query": batch.column("is_query"),
                                   "vector": to_binary(vectors), "apart": to_binary(apart)})

    return stage(rows.mapInArrow(measure, "vec_id long, is_query boolean, vector binary, apart binary"),
                 "pivot_distances")


class _Vectors:
    """Ids, whole numbers, squared lengths and pivot distances of some stored rows."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, size: int, pivots: int):
        self.ids = rows.column("vec_id").to_numpy()
        self.numbers = from_binary(rows.column("vector"), size, np.int64)
        self.apart = from_binary(rows.column("apart"), pivots, np.float32)
        self.length = (self.numbers * self.numbers).sum(1).astype(np.float32)


def _most(queries: _Vectors, rows: _Vectors) -> np.ndarray:
    """The most that each query's inner product with each row can be."""
    least = np.zeros((len(queries.ids), len(rows.ids)), np.float32)
    for one, two in zip(queries.apart.T, rows.apart.T):
        np.maximum(least, np.abs(one[:, None] - two), out=least)
    both = queries.length[:, None] + rows.length
    return (both * (1 + _ROUNDING) - least * least) / 2 + 1


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` best of each query among (query, row id, score); ties go to the smaller id."""
    query, ids, score = found
    order = np.lexsort((ids, -score, query))
    query = query[order]
    kept = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
    return [column[kept] for column in found]


def _search(table: DataFrame, queries: _Vectors, k: int, size: int, pivots: int) -> DataFrame:
    """(query_id, vec_id, score): the best of each task's rows for a block of queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Some queries serve as first candidates: their k-th best score is one that must be reached.
        some = products(queries.numbers, queries.numbers[:ROWS])
        some = np.where(queries.ids[:, None] == queries.ids[:ROWS], np.iinfo(np.int64).min, some)
        needed = (np.partition(some, -k, axis=1)[:, -k] if some.shape[1] >= k
                  else np.full(len(queries.ids), np.iinfo(np.int64).min))
        found = [np.zeros(0, np.int64)] * 3

        def add(query: np.ndarray, row: np.ndarray, score: np.ndarray, rows: _Vectors):
            nonlocal found
            keep = (score >= needed[query]) & (queries.ids[query] != rows.ids[row])
            new = query[keep], rows.ids[row[keep]], score[keep]
            found = _best([np.concatenate(pair) for pair in zip(found, new)], k)
            last = np.flatnonzero(np.bincount(found[0], minlength=len(needed)) == k)
            needed[last] = np.maximum(needed[last], found[2][np.searchsorted(found[0], last, "right") - 1])

        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = _Vectors(batch.slice(start, ROWS), size, pivots)
                most = _most(queries, rows)
                first = min(k, len(rows.ids))
                row = np.argpartition(-most, first - 1, axis=1)[:, :first].ravel()
                query = np.repeat(np.arange(len(queries.ids)), first)
                near = most[query, row] >= needed[query]
                query, row = query[near], row[near]
                add(query, row, (queries.numbers[query] * rows.numbers[row]).sum(1), rows)
                most[query, row] = -np.inf
                query, row = np.nonzero(most >= needed[:, None])
                if 16 * len(query) > most.size:
                    score = products(queries.numbers, rows.numbers)[query, row]
                else:
                    score = (queries.numbers[query] * rows.numbers[row]).sum(1)
                add(query, row, score, rows)
        yield pa.record_batch({"query_id": queries.ids[found[0]], "vec_id": found[1], "score": found[2]})

    return table.select("vec_id", "vector", "apart").mapInArrow(
        search, "query_id long, vec_id long, score long")


def top_matches(embeddings: DataFrame, is_query: Column, k: int = 10, scale: int = SCALE,
                pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows with the greatest inner product for each query: query_id, rank, vec_id, score.

    ``is_query`` marks the rows (vec_id, embedding) to search for. Components count as
    floor(``scale`` * x), with products that fit 64 bits. Every row but those with the query's own id
    is a candidate; ties go to the smaller vec_id. Vectors that are null or hold a null or
    non-finite component and rows without an id take no part; shorter vectors are filled up with 0.
    Repeated rows are candidates of their own, but rows that share an id make one query, the
    greatest of their vectors. Other columns are ignored.
    """
    rows = embeddings.select("vec_id", "embedding", is_query.alias("is_query")).filter(
        is_finite("embedding") & F.col("vec_id").isNotNull())
    known = rows.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    size, pivots = max(known[1] or 0, 1), min(pivots, known[0])
    table = _pivot_table(rows, size, pivots, scale)
    queries = table.filter("is_query").groupBy("vec_id").agg(F.max(F.struct("vector", "apart")).alias("x"))
    blocks = -(-queries.count() // QUERIES) or 1
    queries = stage(queries.select("vec_id", "x.*").repartition(blocks).withColumn(
        "block", F.spark_partition_id()), "queries")
    found = []
    for block in range(blocks):
        some = _Vectors(queries.filter(F.col("block") == block).toArrow(), size, pivots)
        found.append(stage(_search(table, some, k, size, pivots), "matches"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
