"""The check suite finds exactly the planted failures."""

from chartflow.operators import quality
from chartflow.plans.model import Model
from builders import artist, raw_rows, track


def small_model(spark):
    tracks = raw_rows(spark, [
        (track("t1"), 1, 0),
        # a Last.fm row with no duration and no artist id, as the provider sends it
        (track("t2", source="lastfm", duration_ms=None, primary_artist_id=None,
               artist="Ghost", popularity=10), 1, 1),
        (track("t3", source="radio", popularity=250), 1, 2),
    ])
    artists = raw_rows(spark, [(artist("Nova", 10), 1, 0)])
    features = raw_rows(spark, [({"track_id": "t1", "danceability": 1.2, "energy": 0.5,
                                  "source": "spotify"}, 1, 0),
                                ({"track_id": "orphan", "danceability": 0.5}, 1, 1)])
    return Model(spark, "unused", raw={"raw_tracks": tracks, "raw_artists": artists,
                                       "raw_audio_features": features})


def test_report_counts_planted_failures(spark):
    report = {(r.model, r.check_type, r.column_name): r.failures
              for r in quality.quality_report(spark, small_model(spark).tables()).collect()}
    assert len(report) == 34
    failing = {k: v for k, v in report.items() if v}
    assert failing == {
        ("stg_tracks", "not_null", "artist_id"): 1,
        ("fct_audio_features", "not_null", "artist_id"): 1,
        ("stg_tracks", "accepted_range", "duration_ms"): 1,
        ("stg_tracks", "accepted_range", "popularity_score"): 1,
        ("stg_audio_features", "accepted_range", "danceability"): 1,
        ("stg_tracks", "accepted_values", "source"): 1,
        ("fct_audio_features", "relationship", "fct_artist"): 1,
        ("stg_audio_features", "relationship", "features_track"): 1,
    }


def test_relationship_rows(spark):
    rows = quality.check_relationship(small_model(spark).tables()).collect()
    assert sorted((r.relationship, r.child_key, r.orphan_rows) for r in rows) == sorted([
        ("features_track", "orphan", 1), ("fct_artist", "ghost", 1)])
