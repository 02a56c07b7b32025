"""Streaming ingest and staging, checked against one batch run over the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartflow.operators.staging import stg_tracks
from chartflow.schemas import LANDED_FILES, RAW_TABLE
from chartflow.session import run_folder
from chartflow.sources.versioned import VersionedTable
from chartflow.streaming import ingest, staging

D1, D2, D3 = dt.date(2024, 6, 1), dt.date(2024, 6, 2), dt.date(2024, 6, 3)


def file_rows(spark, files):
    """files: (entity, day, content text); paths and times are made up for the test."""
    rows = [(f"landing/{e}/{d}/{e}-{i:06d}.json", e, d,
             dt.datetime.combine(d, dt.time(7)) + dt.timedelta(minutes=i), c)
            for i, (e, d, c) in enumerate(files)]
    return spark.createDataFrame(rows, LANDED_FILES)


def write_each(df, folder):
    """Write every row as its own file, in row order, so batches split days."""
    for row in df.collect():
        df.sparkSession.createDataFrame([row], df.schema).coalesce(1).write.mode("append").parquet(folder)


def counts(store):
    return sorted((r.run_date, r.entity, r.records) for r in store.counts().collect() if r.records)


def raw_track(day, seq, loaded, track_id, plays):
    """A made-up raw track row."""
    record = (f'{{"track_id": "{track_id}", "track_name": "Song {track_id}", '
              f'"primary_artist_name": "Nova", "source": "lastfm", "popularity": {plays}}}')
    return (record, loaded, day, seq)


def test_stream_staging_equals_batch_staging_in_any_arrival_order(spark):
    t0 = dt.datetime(2024, 6, 1, 8)
    rows = [
        raw_track(D1, 0, t0, "a", 10),
        raw_track(D2, 0, t0 + dt.timedelta(days=1), "a", 20),
        raw_track(D2, 1, t0 + dt.timedelta(days=1), "a", 30),
        raw_track(D1, 1, t0, "b", 5),
        raw_track(D3, 0, t0 + dt.timedelta(days=2), "b", 7),
        ('{"track_name": "no id"}', t0, D1, 2),  # made-up row without a track id
    ]
    raw = spark.createDataFrame(rows, RAW_TABLE)
    folder = run_folder(spark, "test_stream_staging")
    source, checkpoint, state = f"{folder}/source", f"{folder}/checkpoint", f"{folder}/state"
    for day in (D3, D2):
        raw.filter(F.col("run_date") == day).coalesce(1).write.mode("append").parquet(source)
    staging.maintain_staged_tracks(spark, source, state, checkpoint)
    raw.filter(F.col("run_date") == D1).coalesce(1).write.mode("append").parquet(source)
    table = staging.maintain_staged_tracks(spark, source, state, checkpoint)
    cols = ["track_id", "track_name", "play_count", "run_date"]
    got = sorted(tuple(r) for r in staging.staged_tracks(table).select(*cols).collect())
    want = sorted(tuple(r) for r in stg_tracks(raw).select(*cols).collect())
    assert got == want and len(got) == 2


def test_a_merge_that_stops_halfway_loses_no_row(spark, monkeypatch):
    t0 = dt.datetime(2024, 6, 1, 8)
    first = spark.createDataFrame([raw_track(D1, i, t0, f"t{i}", i) for i in range(40)], RAW_TABLE)
    state = VersionedTable(spark, run_folder(spark, "test_state"))
    staging.merge_batch(state, first)
    later = spark.createDataFrame([raw_track(D2, 0, t0 + dt.timedelta(days=1), "t3", 99)], RAW_TABLE)

    def stop(*args):
        raise RuntimeError("stopped after the rows were written")

    # The rows of the new version are on disk by then, but the log does not name them yet.
    monkeypatch.setattr(spark, "createDataFrame", stop)
    with pytest.raises(RuntimeError):
        staging.merge_batch(state, later)
    monkeypatch.undo()
    assert len({r.track_id for r in staging.staged_tracks(state).collect()}) == 40
    staging.merge_batch(state, later)
    staging.merge_batch(state, later)
    rows = {r.track_id: r.play_count for r in staging.staged_tracks(state).collect()}
    assert len(rows) == 40 and rows["t3"] == 99 and rows["t4"] == 4
