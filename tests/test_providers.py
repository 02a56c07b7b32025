"""Provider responses to canonical records, on small made-up responses."""

import datetime as dt
import json

from chartflow.operators import providers
from chartflow.schemas import API_RESPONSES

RUN = dt.date(2024, 6, 1)


def responses(spark, rows):
    """rows: (provider, endpoint, feed_rank, page, status, body dict/text/None)."""
    out = []
    for i, (prov, endpoint, rank, page, status, body) in enumerate(rows):
        text = body if body is None or isinstance(body, str) else json.dumps(body)
        out.append((i, prov, endpoint, rank, page, status, text, RUN,
                    dt.datetime(2024, 6, 1, 5, 0, i)))
    return spark.createDataFrame(out, API_RESPONSES)


def test_classification_and_health(spark):
    df = responses(spark, [
        ("deezer", "chart", 1, 1, 200, {"data": [{"id": 1, "title": "A"}, None]}),
        ("deezer", "chart", 1, 2, 200, {"data": [], "total": 0}),
        ("DEEZER ", "chart", 1, 3, 200, {"error": {"code": 4, "message": "quota"}}),
        ("deezer", "chart", 1, 4, 503, "<html>503</html>"),
        ("deezer", "chart", 1, 5, None, None),
        ("deezer", "chart", 1, 6, 200, '{"data": [{"id": 2'),
    ])
    classes = [r.response_class for r in providers.classify(df).orderBy("response_id").collect()]
    assert classes == ["ok", "empty", "error", "error", "error", "error"]
    health = providers.response_health(df).collect()
    assert [(r.provider, r.responses, r.ok_count, r.empty_count, r.error_count, r.items)
            for r in health] == [("deezer", 6, 1, 1, 4, 1)]


def test_unwrap_keeps_positions_of_skipped_nulls(spark):
    df = responses(spark, [
        ("spotify", "playlist", 2, 1, 200,
         {"items": [{"track": {"id": "s1"}}, {"track": None}, None, {"track": {"id": "s2"}}]}),
    ])
    rows = providers.unwrap_responses(df).orderBy("position").collect()
    assert [(r.position, json.loads(r.item)["id"]) for r in rows] == [(0, "s1"), (3, "s2")]


def test_lastfm_names_absent_versus_null(spark):
    df = responses(spark, [("lastfm", "chart.gettoptracks", 1, 1, 200, {"tracks": {"track": [
        {"mbid": "", "duration": "215", "playcount": "12.5", "artist": {"name": " Nova ", "mbid": ""}},
        {"name": None, "mbid": "m2", "artist": None},
        {"name": "Glow", "mbid": " ", "duration": "", "playcount": "3000000000",
         "artist": {"name": "Nova", "mbid": " x1 "}},
    ]}})])
    rows = providers.lastfm_tracks(providers.unwrap(df)).orderBy("position").collect()
    assert [(r.track_id, r.track_name, r.duration_ms, r.popularity, r.primary_artist_id,
             r.primary_artist_name, r.all_artist_ids) for r in rows] == [
        ("lfm:nova:", "", 215, 0, None, " Nova ", []),
        ("m2", None, 0, 0, None, "", []),
        ("lfm:nova:glow", "Glow", 0, 3000000000, "x1", "Nova", ["x1"]),
    ]


def test_lastfm_chart_artists_beat_stubs(spark):
    df = responses(spark, [
        ("lastfm", "chart.gettopartists", 2, 1, 200, {"artists": {"artist": [
            {"name": "Nova", "mbid": "", "playcount": "900", "listeners": "40"}]}}),
        ("lastfm", "chart.gettoptracks", 1, 1, 200, {"tracks": {"track": [
            {"name": "Glow", "mbid": "t1", "artist": {"name": "nova ", "mbid": ""}},
            {"name": "Dim", "mbid": "t2", "artist": {"name": "Echo", "mbid": "e1"}}]}}),
    ])
    records = providers.ProviderRecords(providers.unwrap(df))
    rows = records.lastfm_artists.orderBy("artist_id").collect()
    assert [(r.artist_id, r.artist_name, r.popularity, r.followers, r.from_chart) for r in rows] == [
        ("e1", "Echo", 0, 0, False), ("lfm:nova", "Nova", 900, 40, True)]


def test_deezer_earliest_feed_wins_and_falsy_items_drop(spark):
    df = responses(spark, [
        ("deezer", "search", 4, 1, 200, {"data": [
            {"id": 7, "title": "Late", "rank": 5, "duration": 100},
            {"id": 0, "title": "Zero"}, {"id": 8, "title": ""}]}),
        ("deezer", "chart", 1, 1, 200, {"data": [
            {"id": 7, "title": "Early", "rank": 9, "duration": None, "bpm": 120.5,
             "artist": {"id": 3, "name": "Nova", "picture_medium": "p.jpg"}}]}),
    ])
    records = providers.ProviderRecords(providers.unwrap(df))
    tracks = records.deezer_tracks.collect()
    assert [(r.track_id, r.track_name, r.popularity, r.duration_ms, r.album_name,
             r.release_date, r.primary_artist_id) for r in tracks] == [
        ("7", "Early", 9, 0, "", "", "3")]
    artists = records.deezer_artists.collect()
    assert [(r.artist_id, r.artist_name, r.popularity, r.image_url) for r in artists] == [
        ("3", "Nova", 0, None)]
    placeholders = records.placeholder_features.collect()
    assert [(r.track_id, r.bpm, r.rank, r.explicit) for r in placeholders] == [("7", None, 9, False)]
    overlap = providers.deezer_feed_overlap(providers.unwrap(df)).orderBy("endpoint").collect()
    assert [(r.endpoint, r.items, r.kept, r.shadowed) for r in overlap] == [
        ("chart", 1, 1, 0), ("search", 1, 0, 1)]


def test_spotify_truthiness_lookups_and_ids(spark):
    def item(i, pop, artists):
        return {"id": i, "name": "N" + i, "duration_ms": 1000, "popularity": pop,
                "album": {"id": "al", "name": "A"}, "artists": artists}
    df = responses(spark, [
        ("spotify", "search", 1, 1, 200, {"tracks": {"items": [
            item("s0", 0, [{"id": "a1", "name": "Nova"}]),
            item("s1", 1, [{"id": "a1", "name": "Nova"}, {"id": "a2", "name": "Echo"}]),
            item("s2", 5, [])]}}),
        ("spotify", "artists", 4, 1, 200, {"artists": [
            {"id": "a2", "name": "Echo", "followers": {"total": 7}, "images": [{"url": "u"}]},
            None, {"id": "zz", "name": "Other"}]}),
        ("spotify", "audio_features", 3, 1, 200, {"audio_features": [
            {"id": "s1", "danceability": 0.5, "mode": 1}, {"id": "s0", "danceability": 0.1}]}),
    ])
    records = providers.ProviderRecords(providers.unwrap(df))
    assert [r.track_id for r in records.spotify_tracks.collect()] == ["s1"]
    assert sorted(r.artist_id for r in records.spotify_artist_ids.collect()) == ["a1", "a2"]
    artists = records.spotify_artists.collect()
    assert [(r.artist_id, r.followers, r.image_url, r.genres) for r in artists] == [
        ("a2", 7, "u", [])]
    assert [r.track_id for r in records.spotify_features.collect()] == ["s1"]
    funnel = {(r.provider, r.entity): (r.raw_items, r.valid_items, r.unique_records)
              for r in providers.ingest_funnel(records).collect()}
    assert funnel == {("spotify", "tracks"): (3, 1, 1), ("spotify", "artists"): (2, 1, 1),
                      ("spotify", "audio_features"): (2, 1, 1)}


def test_deezer_minimum(spark):
    items = [{"id": i, "title": f"T{i}"} for i in range(1, 50)]
    df = responses(spark, [("deezer", "chart", 1, 1, 200, {"data": items})])
    records = providers.ProviderRecords(providers.unwrap(df))
    row = providers.check_min_rows(df, records.deezer_tracks).first()
    assert (row.unique_tracks, row.passed) == (49, False)
    more = responses(spark, [("deezer", "chart", 1, 1, 200,
                              {"data": items + [{"id": 50, "title": "T50"}]})])
    records = providers.ProviderRecords(providers.unwrap(more))
    assert providers.check_min_rows(more, records.deezer_tracks).first().passed


def test_repeated_fetches(spark):
    df = responses(spark, [
        ("deezer", "chart", 1, 1, 503, "<html>503</html>"),
        ("deezer", "chart", 1, 1, 200, {"data": [{"id": 1, "title": "A"}]}),
        ("deezer", "chart", 1, 2, 200, {"data": []}),
    ])
    rows = providers.repeated_fetches(df).collect()
    assert [(r.page, r.attempts, r.error_attempts, r.last_status, r.last_ok) for r in rows] == [
        (1, 2, 1, 200, True)]
