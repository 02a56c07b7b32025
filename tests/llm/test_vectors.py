"""Vector search and clustering against a comparison of everything with everything."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartflow.llm import centroids, vector_search
from chartflow.llm.vectors import products

VECTOR = "vec_id long, embedding array<float>, label int, vector string, rank int"


def made_up_vectors(count, size, spread=0.1):
    """Clustered vectors with copies, and some that are no vectors."""
    rng = random.Random(count)
    middles = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(5)]
    rows = [[x + rng.gauss(0, spread) for x in rng.choice(middles)] for _ in range(count)]
    rows += [rows[0]] * 15 + [rows[-1]] * 2
    odd = [None, [None] + rows[0][1:], [math.nan] + rows[0][1:], [math.inf] + rows[0][1:]]
    return [(i, v, 1, "clash", None) for i, v in enumerate(rows + odd)]


def whole(rows, size=None):
    """(ids, numbers) of the vectors that take part, as the stored 32-bit floats give them."""
    kept = [(r[0], np.floor(np.array(r[1], np.float32).astype(float) * 1024).astype(int)) for r in rows
            if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])
            and (size is None or len(r[1]) == size)]
    return [i for i, _ in kept], [v for _, v in kept]


@pytest.mark.parametrize("count, k, pivots", [(300, 10, 32), (300, 3, 1), (4, 10, 32)])
def test_search_finds_the_greatest_products_of_all(spark, monkeypatch, count, k, pivots):
    monkeypatch.setattr(vector_search, "QUERIES", 16)
    monkeypatch.setattr(vector_search, "ROWS", 40)
    rows = made_up_vectors(count, 12)
    ids, numbers = whole(rows)
    found = vector_search.top_matches(spark.createDataFrame(rows, VECTOR).repartition(3),
                                      F.col("vec_id") % 5 == 0, k, pivots=pivots).collect()
    expected = set()
    for i, v in zip(ids, numbers):
        if i % 5 == 0:
            best = sorted((-int(v @ w), j) for j, w in zip(ids, numbers) if j != i)[:k]
            expected |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_search_of_odd_tables(spark):
    def search(rows):
        return sorted(tuple(r) for r in vector_search.top_matches(
            spark.createDataFrame(rows, VECTOR), F.col("vec_id") == 1).collect())

    assert search([]) == []
    assert search([(1, [0.5], 0, "", 0)]) == []
    assert search([(2, [0.5], 0, "", 0)]) == []
    short = [(1, [1.0, 1.0], 0, "", 0), (2, [1.0], 0, "", 0), (3, [], 0, "", 0), (None, [1.0], 0, "", 0)]
    assert search(short) == [(1, 1, 2, 1024 ** 2), (1, 2, 3, 0)]
    # Rows that share an id are one query, and both are candidates for others.
    twice = [(1, [1.0], 0, "", 0), (1, [1.0], 0, "", 0), (2, [0.5], 0, "", 0), (2, [0.5], 0, "", 0)]
    assert search(twice) == [(1, 1, 2, 1024 * 512), (1, 2, 2, 1024 * 512)]


def test_products_stay_exact_beyond_floats():
    one = np.array([[2 ** 30 + 1, 3]])
    assert products(one, one)[0, 0] == (2 ** 30 + 1) ** 2 + 9


def plain_means(ids, numbers, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"3:{ids[k]}".encode()).hexdigest())
    centres = [numbers[k] for k in order[:clusters]]
    for step in range(rounds + 1):
        squared = [[int(((v - c) ** 2).sum()) for c in centres] for v in numbers]
        own = [row.index(min(row)) for row in squared]
        if step < rounds:
            groups = [[v for v, k in zip(numbers, own) if k == c] for c in range(len(centres))]
            centres = [sum(g) // len(g) if g else c for g, c in zip(groups, centres)]
    least = [min(row) for row in squared]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, k, d, sum(x for x, c in zip(least, own) if c == k), sum(least), names[k])
                  for i, k, d in zip(ids, own, least))


@pytest.mark.parametrize("count, spread", [(400, 0.02), (400, 0.6), (3, 0.1)])
def test_clusters_are_those_of_plain_k_means(spark, count, spread):
    rows = made_up_vectors(count, 12, spread) + [(999, [0.5] * 11, 0, "", 0)]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, VECTOR).repartition(3), rounds=6, size=12)
    assert sorted(map(tuple, found.collect())) == plain_means(*whole(rows, 12), 8, 6)


def test_few_vectors_are_measured_again():
    """Where centroids hardly move, only vectors between two of them are in doubt."""
    history = np.array([[[0, 0], [100, 0]], [[1, 0], [99, 0]]])
    apart = np.array([[10, 90], [49, 51], [90, 10]], np.float32)
    doubt = centroids._in_doubt(apart, np.zeros(3, int), np.array([0, 0, 1]), history)
    assert doubt.tolist() == [1]


def test_no_vectors_to_cluster(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([(1, None, 0, "", 0)], VECTOR)).collect() == []
