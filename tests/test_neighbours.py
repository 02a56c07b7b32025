"""Similar tracks against a comparison of all pairs."""

import random

import numpy as np
import pytest

from chartflow.operators.neighbours import AUDIO_VALUES, similar_tracks

COLUMNS = "track_id string, " + ", ".join(f"{v} double" for v in AUDIO_VALUES)


def made_up_tracks(n, shared):
    """Clustered audio values; ``shared`` tracks have one and the same."""
    rng = random.Random(n)
    middles = [[rng.random() for _ in AUDIO_VALUES] for _ in range(6)]
    rows = [[min(max(x + rng.gauss(0, 0.1), 0.0), 1.0) for x in rng.choice(middles)] for _ in range(n)]
    return [(f"t{i}", *values) for i, values in enumerate(rows + [[0.5] * 7] * shared)]


@pytest.mark.parametrize("n, shared, cell", [(400, 0, 20), (300, 60, 15), (7, 0, 1000), (3, 20, 2), (40, 4, 1)])
def test_neighbours_are_the_nearest_of_all(spark, n, shared, cell):
    rows = made_up_tracks(n, shared)
    found = {}
    for r in similar_tracks(spark.createDataFrame(rows + [("gap", None, *[0.5] * 6)], COLUMNS), cell=cell).collect():
        found.setdefault(r.track_id, {})[r.similar_track_id] = r.distance
    ids, values = [r[0] for r in rows], np.array([r[1:] for r in rows])
    assert set(found) == set(ids)
    for i, own in enumerate(ids):
        apart = np.sqrt(((values - values[i]) ** 2).sum(1))
        nearest = np.sort(np.delete(apart, i))[:10]
        assert own not in found[own] and len(found[own]) == min(10, len(ids) - 1)
        assert np.allclose(sorted(found[own].values()), nearest, atol=1e-12)
        assert all(abs(apart[ids.index(other)] - d) < 1e-12 for other, d in found[own].items())


def test_no_tracks_and_one_track(spark):
    assert similar_tracks(spark.createDataFrame([], COLUMNS)).count() == 0
    assert similar_tracks(spark.createDataFrame([("a", *[0.1] * 7)], COLUMNS)).count() == 0
