"""Staging keeps the newest valid row per key, with the documented tie and reload rules."""

from chartflow.operators import staging
from builders import artist, day, raw_rows, track


def test_older_valid_row_beats_newer_invalid_row(spark):
    raw = raw_rows(spark, [(track("t1", name="Old"), 1, 0), (track("t1", name=None), 2, 0)])
    rows = staging.stg_tracks(raw).collect()
    assert [(r.track_id, r.track_name, r.run_date) for r in rows] == [("t1", "Old", day(1))]


def test_empty_name_is_kept(spark):
    raw = raw_rows(spark, [(track("t1", name=""), 1, 0)])
    assert staging.stg_tracks(raw).first().track_name == ""


def test_reloaded_day_wins_by_load_time(spark):
    # day 1 loaded on day 3 (a late reload), day 2 loaded on day 2
    raw = raw_rows(spark, [(track("t1", popularity=1), 1, 0, 3), (track("t1", popularity=2), 2, 0)])
    assert staging.stg_tracks(raw).first().play_count == 1


def test_same_load_tie_goes_to_lowest_sequence(spark):
    raw = raw_rows(spark, [(artist("Nova", 900, 40, artist_id="lfm:nova"), 1, 0),
                           (artist("nova ", 0, 0, artist_id="mbid-1"), 1, 7)])
    rows = staging.stg_artists(raw).collect()
    assert [(r.artist_name_key, r.listener_count, r.follower_count) for r in rows] == [
        ("nova", 900, 40)]


def test_repeated_rows_give_one_staged_row(spark):
    raw = raw_rows(spark, [(track("t1"), 1, 0), (track("t1"), 1, 0), (track("t2"), 1, 1)])
    assert staging.stg_tracks(raw).count() == 2


def test_case_sensitive_keys_and_absent_fields(spark):
    raw = raw_rows(spark, [('{"track_id": "t1", "Track_Name": "x", "track_name": "y"}', 1, 0)])
    row = staging.stg_tracks(raw).first()
    assert row.track_name == "y" and row.source is None and row.duration_ms is None


def test_rejects_name_missing_fields(spark):
    raw = raw_rows(spark, [({"track_id": None, "track_name": None}, 1, 0),
                           ({"track_id": "t", "track_name": None}, 1, 1),
                           ({"track_id": "t", "track_name": ""}, 1, 2)])
    rows = staging.staging_rejects(raw, "tracks").orderBy("ingest_seq").collect()
    assert [r.reason for r in rows] == ["track_id,track_name", "track_name"]
