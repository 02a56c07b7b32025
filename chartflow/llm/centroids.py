"""Exact k-means over whole numbers that measures few distances again.

Every vector keeps its distances to all centroids from the round in which they were last measured.
The centroids of all rounds are kept too, so a later round knows how far each has moved since then
in all (the norm of its total displacement, which is at most the sum of its steps). A stored
distance can be off by that much and no more. Where the nearest centroid stays nearest even so,
nothing is measured; all other vectors are measured against every centroid exactly.

Each round reads the vectors with their distances and writes them anew to the shared folder, then
the round before is deleted. Tasks add up their vectors per cluster, so only one sum per cluster
reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.llm.vectors import (SCALE, from_binary, is_finite, squared_distances, to_binary,
                                   whole_numbers)
from chartflow.session import run_folder
from chartflow.sources.scratch import delete_folder

#: A vector's row has its cluster, the round it was measured in, and its distances then. A row of
#: sums has the cluster alone, with the number of its vectors and their sum.
STATE = ("vec_id long, vector binary, cluster int, measured int, apart binary, distance long, "
         "sums array<long>")
#: Distances are stored as 32-bit floats; bounds give way by this share to stay true.
_ROUNDING = 1e-6


def _in_doubt(apart: np.ndarray, measured: np.ndarray, cluster: np.ndarray,
              history: np.ndarray) -> np.ndarray:
    """Rows for which another centroid may have come as near as their own."""
    moved = np.sqrt(((history[-1] - history).astype(np.float64) ** 2).sum(2))[measured]
    own = np.arange(len(apart)), cluster
    most = (apart[own] + moved[own]) * (1 + _ROUNDING)
    least = (apart - moved) - (apart + moved) * _ROUNDING
    least[own] = np.inf
    return np.flatnonzero(least.min(axis=1, initial=np.inf) <= most)


def _assigned(rows: DataFrame, history: np.ndarray, scale: int) -> DataFrame:
    """The rows of one round: assigned to the newest centroids in ``history``."""
    size, centroids, now = history.shape[2], history[-1], len(history) - 1

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), size + 1), np.int64)
        for batch in batches:
            n = len(batch)
            if now:
                vectors = from_binary(batch.column("vector"), size, np.int64)
                cluster, measured = (batch.column(c).to_numpy().copy() for c in ("cluster", "measured"))
                apart = from_binary(batch.column("apart"), len(centroids), np.float32).copy()
                again = _in_doubt(apart, measured, cluster, history)
            else:
                vectors = whole_numbers(batch.column("embedding"), size, scale)
                cluster, measured = np.zeros(n, np.int32), np.zeros(n, np.int32)
                apart, again = np.zeros((n, len(centroids)), np.float32), np.arange(n)
            squared = squared_distances(vectors[again], centroids)
            cluster[again], measured[again], apart[again] = squared.argmin(axis=1), now, np.sqrt(squared)
            for k in range(len(centroids)):
                sums[k, 0] += (cluster == k).sum()
                sums[k, 1:] += vectors[cluster == k].sum(axis=0)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"), "vector": to_binary(vectors), "cluster": cluster,
                "measured": measured, "apart": to_binary(apart),
                "distance": ((vectors - centroids[cluster]) ** 2).sum(axis=1),
                "sums": pa.nulls(n, pa.list_(pa.int64()))})
        none = {"vec_id": pa.int64(), "vector": pa.binary(), "measured": pa.int32(), "apart": pa.binary(),
                "distance": pa.int64()}
        total = {name: pa.nulls(len(sums), kind) for name, kind in none.items()}
        total |= {"cluster": np.arange(len(sums), dtype=np.int32),
                  "sums": pa.array(sums.tolist(), pa.list_(pa.int64()))}
        yield pa.record_batch([total[field.split()[0]] for field in STATE.split(", ")],
                              names=[field.split()[0] for field in STATE.split(", ")])

    return rows.mapInArrow(assign, STATE)


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down; empty clusters keep their centroid."""
    sums = state.filter("sums is not null").select("cluster", F.posexplode("sums").alias("at", "n"))
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for row in sums.groupBy("cluster", "at").agg(F.sum("n").alias("n")).collect():
        totals[row.cluster, row.at] = row.n
    return np.where(totals[:, :1] > 0, totals[:, 1:] // np.maximum(totals[:, :1], 1), centroids)


def cluster_vectors(embeddings: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64,
                    scale: int = SCALE, seed: int = 3) -> DataFrame:
    """One row per vector: vec_id, cluster, distance (squared), cluster_inertia, inertia, centroid_sha256.

    Components count as floor(``scale`` * x), with squared distances that fit 64 bits. The first
    centroids are the vectors with the least sha256 of ``seed:vec_id``; with fewer vectors than
    ``clusters`` there are fewer centroids, and an empty table gives an empty result. Ties go to the
    smaller cluster. Vectors that have not ``size`` components, all finite, are left out. Repeated
    rows count as vectors of their own. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", "embedding").filter((F.size("embedding") == size) & is_finite("embedding"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "embedding").limit(clusters).select("embedding").toArrow()
    if not len(first):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    history = [whole_numbers(first.column(0).combine_chunks(), size, scale)]
    folder, state = run_folder(spark, "centroids"), rows
    for done in range(rounds + 1):
        _assigned(state, np.array(history), scale).write.parquet(f"{folder}/round_{done}")
        state = spark.read.schema(STATE).parquet(f"{folder}/round_{done}")
        if done:
            delete_folder(spark, f"{folder}/round_{done - 1}")
        if done < rounds:
            history.append(_moved(state, history[-1]))
        state = state.filter("sums is null")
    inertia = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = [(k, inertia.get(k, 0), sum(inertia.values()),
              hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
             for k, centroid in enumerate(history[-1])]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
