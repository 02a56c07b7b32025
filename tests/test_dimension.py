"""Artist history: the full rebuild, day-by-day merges and point-in-time lookups agree."""

import pytest
from pyspark.sql import functions as F

from chartflow.operators import dimension
from builders import artist, day, raw_rows


def history_rows(dim):
    return sorted((r.artist_name_key, r.listener_count, r.valid_from, r.valid_to, r.is_current)
                  for r in dim.collect())


def aba_raw(spark):
    # listeners 10, 10, 20, 10 on days 1 to 4; a second artist appears on day 2 only
    rows = [(artist("Nova", n), d, 0) for d, n in [(1, 10), (2, 10), (3, 20), (4, 10)]]
    rows.append((artist("Echo", 3), 2, 1))
    return raw_rows(spark, rows)


def test_history_opens_a_version_per_change(spark):
    dim = dimension.dim_artists_history(dimension.artist_snapshots(aba_raw(spark)))
    assert history_rows(dim) == sorted([
        ("echo", 3, day(2), None, True),
        ("nova", 10, day(1), day(3), False),
        ("nova", 20, day(3), day(4), False),
        ("nova", 10, day(4), None, True),
    ])
    keys = {r.valid_from: r.artist_surrogate_key for r in dim.filter("artist_name_key = 'nova'").collect()}
    assert keys[day(1)] == keys[day(4)] != keys[day(3)]


def test_day_by_day_merge_equals_full_rebuild(spark):
    snaps = dimension.artist_snapshots(aba_raw(spark))
    state = dimension.dim_artists_initial(snaps.filter(F.col("run_date") == day(1)))
    for d in (2, 3, 4):
        state = dimension.apply_snapshot(state, snaps.filter(F.col("run_date") == day(d)), day(d))
    full = dimension.dim_artists_history(snaps)
    assert history_rows(state) == history_rows(full)
    currents = state.groupBy("artist_name_key").agg(F.count_if("is_current").alias("n"))
    assert {r.n for r in currents.collect()} == {1}


def test_as_of_lookup(spark):
    dim = dimension.dim_artists_history(dimension.artist_snapshots(aba_raw(spark)))
    rows = dimension.artists_as_of(dim, day(3)).collect()
    assert sorted((r.artist_name_key, r.listener_count) for r in rows) == [("echo", 3), ("nova", 20)]
    assert dimension.artists_as_of(dim, day(1)).count() == 1


def test_as_of_join_meets_one_version(spark):
    dim = dimension.dim_artists_history(dimension.artist_snapshots(aba_raw(spark)))
    facts = spark.createDataFrame(
        [("t1", day(1), "nova"), ("t2", day(3), "nova"), ("t3", day(9), "nova"),
         ("t4", day(1), "echo"), ("t5", day(2), None)],
        "track_id string, run_date date, artist_name_key string")
    rows = dimension.join_as_of(facts, dim, "run_date", ["listener_count"]).collect()
    assert sorted((r.track_id, r.listener_count) for r in rows) == [
        ("t1", 10), ("t2", 20), ("t3", 10), ("t4", None), ("t5", None)]


def test_changed_artists(spark):
    snaps = dimension.artist_snapshots(aba_raw(spark))
    before = dimension.dim_artists_history(snaps.filter(F.col("run_date") < day(4)))
    changes = dimension.changed_artists(before, snaps.filter(F.col("run_date") == day(4))).collect()
    assert [(r.artist_name_key, r.change_type) for r in changes] == [("nova", "changed")]


def test_apply_rejects_an_old_day(spark):
    from chartflow.plans.jobs import apply_artist_day
    from chartflow.session import run_folder
    from chartflow.sources.versioned import VersionedTable

    snaps = dimension.artist_snapshots(aba_raw(spark))
    store = VersionedTable(spark, run_folder(spark, "test_dim"))
    apply_artist_day(store, snaps.filter(F.col("run_date") == day(2)), day(2))
    with pytest.raises(ValueError):
        apply_artist_day(store, snaps.filter(F.col("run_date") == day(1)), day(1))
