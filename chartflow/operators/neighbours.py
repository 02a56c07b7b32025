"""The nearest other tracks by audio values, without comparing all pairs.

1. Tracks with equal values become one point, so a value that many tracks share costs no more than
   any other. Of each point's tracks only as many are kept as a track can have neighbours, plus one.
2. A sample of the points are centres, and every point belongs to the cell of its nearest centre.
3. A point's ``k`` nearest within its own cell, or its ``k`` nearest centres if they are closer, bound how
   far its neighbours can be. The point then visits just those cells that reach into that distance:
   all points of a cell lie on the near side of the plane halfway to any other centre, and no
   farther from their own centre than the cell's radius.

The result is exact. Cells hold about ``CELL`` points each while the centres number fewer than
``CENTRES``, which bounds what every task receives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartflow.sources.scratch import stage

AUDIO_VALUES = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness",
                "liveness", "valence"]
CELL, CENTRES = 1000, 1 << 14
#: Points compared with a cell at once.
_ROWS = 512
#: Cells are visited a little beyond the bound, so that rounding never hides one.
_ROUNDING = 1e-9


def _matrix(rows: pa.Table | pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.stack([rows.column(n).to_numpy().astype(np.float64) for n in names], axis=1)


def _distances(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows, from differences, so that near ones keep their digits."""
    total = np.zeros((len(one), len(two)))
    for a, b in zip(one.T, two.T):
        total += (a[:, None] - b) ** 2
    return np.sqrt(total)


def _points(tracks: DataFrame, values: list[str], k: int) -> DataFrame:
    """(point, values, tracks): each combination of values with its first ``k + 1`` track ids."""
    first = Window.partitionBy(*values).orderBy("track_id")
    kept = tracks.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= k + 1)
    return kept.groupBy(*values).agg(F.array_sort(F.collect_list("track_id")).alias("tracks")).withColumn(
        "point", F.monotonically_increasing_id())


def _in_cells(points: DataFrame, values: list[str], centres: np.ndarray, k: int) -> DataFrame:
    """Each point with its cell, the distance to that centre, and that to its k-th nearest centre."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                rows = batch.slice(start, _ROWS)
                apart = _distances(_matrix(rows, values), centres)
                # One centre may be the point itself, so one more is needed.
                reach = (np.partition(apart, k, axis=1)[:, k] if len(centres) > k
                         else np.full(len(rows), np.inf))
                yield pa.record_batch([*rows.columns, pa.array(apart.argmin(axis=1).astype(np.int32)),
                                       pa.array(apart.min(axis=1)), pa.array(reach)],
                                      names=[*rows.schema.names, "cell", "off_centre", "reach"])

    columns = ", ".join(f"{v} double" for v in values)
    return points.mapInArrow(place, f"{columns}, tracks array<string>, point long, cell int, "
                                    "off_centre double, reach double")


def _nearest(asking: pa.Table, members: pa.Table, values: list[str], k: int) -> pa.Table:
    """(point, distance, tracks): the ``k`` nearest members of a cell to each asking point."""
    there, ids = _matrix(members, values), members.column("point").to_numpy()
    found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
    for start in range(0, len(asking) if len(ids) else 0, _ROWS):
        rows = asking.slice(start, _ROWS)
        own = rows.column("point").to_numpy()
        apart = _distances(_matrix(rows, values), there)
        apart[own[:, None] == ids] = np.inf
        near = np.argpartition(apart, min(k, len(ids)) - 1, axis=1)[:, :k]
        distance = np.take_along_axis(apart, near, axis=1)
        row, column = np.nonzero(distance <= rows.column("reach").to_numpy()[:, None])
        keep = np.isfinite(distance[row, column])
        row, column = row[keep], column[keep]
        found.append((own[row], distance[row, column], near[row, column]))
    point, distance, near = map(np.concatenate, zip(*found))
    return pa.table({"point": point, "distance": distance,
                     "tracks": members.column("tracks").take(pa.array(near))})


def _visits(points: DataFrame, values: list[str], centres: np.ndarray, radius: np.ndarray) -> DataFrame:
    """One row per point and other cell that may hold a point within its reach."""
    between = _distances(centres, centres)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                rows = batch.slice(start, _ROWS)
                own, reach = rows.column("cell").to_numpy(), rows.column("reach").to_numpy()
                apart = _distances(_matrix(rows, values), centres)
                mine = np.take_along_axis(apart, own[:, None], axis=1)
                plane = (apart ** 2 - mine ** 2) / np.maximum(2 * between[own], 1e-300)
                least = np.maximum(plane, apart - radius)
                reached = least <= reach[:, None] + _ROUNDING
                reached[np.arange(len(own)), own] = False
                row, cell = np.nonzero(reached)
                seen = rows.select([*values, "point", "reach"]).take(pa.array(row))
                yield pa.record_batch([*seen.columns, pa.array(cell.astype(np.int32))],
                                      names=[*seen.schema.names, "cell"])

    columns = ", ".join(f"{v} double" for v in values)
    return points.select(*values, "point", "reach", "cell").mapInArrow(
        visit, f"{columns}, point long, reach double, cell int")


def similar_tracks(features: DataFrame, k: int = 10, values: list[str] | None = None,
                   cell: int = CELL) -> DataFrame:
    """The ``k`` nearest other tracks of each track: track_id, similar_track_id, distance.

    Tracks lacking one of the values neither get nor are neighbours. With ``k`` tracks or fewer,
    each gets all others.
    """
    values = values or AUDIO_VALUES
    tracks = stage(features.select("track_id", *values).dropna(), "audio_values")
    points = stage(_points(tracks, values, k), "points")
    wanted = min(max(points.count() // cell, 1), CENTRES)
    centres = _matrix(points.orderBy(F.xxhash64(*values)).limit(wanted).select(*values).toArrow(), values)
    if not len(centres):
        return tracks.select("track_id", F.col("track_id").alias("similar_track_id"),
                             F.lit(0.0).alias("distance"))
    placed = stage(_in_cells(points, values, centres, k), "cells")
    found = "point long, distance double, tracks array<string>"
    inside = stage(placed.groupBy("cell").applyInArrow(lambda t: _nearest(t, t, values, k), found), "inside")
    # Fewer than k within reach means that the k-th nearest centre is the better bound.
    kth = inside.groupBy("point").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("far"))
    reached = placed.join(kth, "point", "left").withColumn(
        "reach", F.when(F.col("n") >= k, F.least("far", "reach")).otherwise(F.col("reach")))
    radius = np.zeros(len(centres))
    for row in placed.groupBy("cell").agg(F.max("off_centre").alias("r")).collect():
        radius[row.cell] = row.r
    outside = _visits(reached, values, centres, radius).groupBy("cell").cogroup(
        placed.groupBy("cell")).applyInArrow(lambda a, b: _nearest(a, b, values, k), found)
    nearest = Window.partitionBy("point").orderBy("distance", "tracks")
    others = (inside.union(outside).withColumn("_n", F.row_number().over(nearest)).filter(F.col("_n") <= k)
              .select("point", "distance", F.explode("tracks").alias("id"))
              .union(points.select("point", F.lit(0.0), F.explode("tracks"))))
    lists = others.groupBy("point").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "id"))),
                                                1, k + 1).alias("near"))
    mine = tracks.join(points.select("point", *values).join(lists, "point"), values)
    near = F.slice(F.filter("near", lambda x: x["id"] != F.col("track_id")), 1, k)
    return mine.select("track_id", F.explode(near).alias("x")).select(
        "track_id", F.col("x.id").alias("similar_track_id"), F.col("x.distance").alias("distance"))
