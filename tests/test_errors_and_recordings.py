"""Why requests failed, and audio values matched between providers, on hand-written responses."""

import datetime as dt
import json

import pytest
from builders import day

from chartflow.operators import providers, recordings
from chartflow.schemas import API_RESPONSES


def responses(spark, rows):
    """rows: (provider, endpoint, status, body[, day number]); bodies are made up."""
    out = []
    for i, (provider, endpoint, status, body, *run) in enumerate(rows):
        text = body if body is None or isinstance(body, str) else json.dumps(body)
        run_day = day(run[0] if run else 1)
        out.append((i, provider, endpoint, 1, 1, status, text, run_day, dt.datetime.combine(run_day, dt.time(1, i % 60))))
    return spark.createDataFrame(out, API_RESPONSES)


def spotify_track(track_id, title, artist):
    return {"id": track_id, "name": title, "artists": [{"id": "a", "name": artist}], "album": {"id": "b"},
            "duration_ms": 1000, "popularity": 5}


def deezer_track(track_id, title, artist):
    return {"id": track_id, "title": title, "artist": {"id": 9, "name": artist} if artist else None}


def test_recordings_match_by_name_and_the_smallest_id_with_audio_wins(spark):
    audio = [{"id": i, "danceability": 0.5, "energy": e, "valence": 0.2, "tempo": 120.0}
             for i, e in (("s2", 0.4), ("s3", 0.8))]
    rows = [("spotify", "search", 200, {"tracks": {"items": [
                spotify_track("s1", "Song", "Nova"), spotify_track("s2", " SONG", "nova "),
                spotify_track("s3", "song", "NOVA"), spotify_track("s1", "Other", "Nova")]}}),
            ("spotify", "audio_features", 200, {"audio_features": audio}),
            ("deezer", "chart", 200, {"data": [deezer_track(1, "sOnG ", " Nova"), deezer_track(2, "Song", "Orion"),
                                               deezer_track(3, "Song", None)]}),
            ("deezer", "chart", 200, {"data": [deezer_track(2, "Song", "Nova")]}, 2)]
    records = providers.ProviderRecords(providers.unwrap(responses(spark, rows)))
    found = {r.track_id: tuple(r) for r in recordings.audio_for_all_sources(records).collect()}
    nothing = (None, None, None, None, None, None, "No Data")
    assert found == {"1": ("deezer", "1", "s2", 0.5, 0.4, 0.2, 120.0, 0.3, "Fast"),
                     "2": ("deezer", "2", "s2", 0.5, 0.4, 0.2, 120.0, 0.3, "Fast"), "3": ("deezer", "3", *nothing)}


def test_combined_chart_adds_up_positions(spark):
    plays = {"Song": 9, "Other": 9, "Third": 4}
    lastfm = [{"name": title, "mbid": f"m{k}", "playcount": str(n), "artist": {"name": " Nova"}}
              for k, (title, n) in enumerate(plays.items())]
    deezer = [{"id": k, "title": title, "rank": rank, "artist": {"id": 1, "name": "NOVA"}}
              for k, (title, rank) in enumerate([("song ", 5), ("Third", 7), ("third", 6), ("New", 1)], 1)]
    rows = [("lastfm", "chart.gettoptracks", 200, {"tracks": {"track": lastfm}}),
            ("deezer", "chart", 200, {"data": deezer}), ("deezer", "chart", 200, {"data": deezer}, 2),
            ("spotify", "search", 200, {"tracks": {"items": [spotify_track("s", "Song", "nova")]}}, 2)]
    records = providers.ProviderRecords(providers.unwrap(responses(spark, rows)))
    found = {(r.run_date, r.track_name_key): tuple(r)[3:] for r in recordings.combined_chart(
        records, spark.createDataFrame([(day(2),)], "run_date date")).collect()}
    assert found == {(day(1), "song"): (1, 2, None, 1.666666667, 1), (day(1), "other"): (1, None, None, 1.0, 3),
                     (day(1), "third"): (3, 1, None, 1.333333333, 2), (day(1), "new"): (None, 3, None, 0.333333333, 4),
                     (day(2), "song"): (None, None, 1, 1.0, 1)}
