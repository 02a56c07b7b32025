"""The same recording at several providers, matched by artist and title: its audio values and its chart.

Providers give a recording different ids, so tracks match where artist and title agree in lower case
and without surrounding spaces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.functions import expressions as X
from chartflow.operators.dedupe import first_per_key
from chartflow.operators.providers import PROVIDERS, ProviderRecords
from chartflow.operators.sequence import dense_positions

RECORDING = ["artist_key", "title_key"]
_AUDIO = ["danceability", "energy", "valence", "tempo"]


def _newest(records: DataFrame) -> DataFrame:
    return first_per_key(records, ["track_id"], [F.desc("run_date")])


def _with_recording(tracks: DataFrame, *columns: str) -> DataFrame:
    """Tracks with their recording's keys; NULL keys, which blank names get too, match nothing."""
    keys = [F.nullif(X.name_key(name), F.lit("")).alias(key)
            for name, key in zip(["primary_artist_name", "track_name"], RECORDING)]
    return tracks.select("source", "track_id", *keys, *columns)


def audio_for_all_sources(records: ProviderRecords) -> DataFrame:
    """Last.fm and Deezer tracks with the audio values of the same recording on Spotify.

    Each track and feature record is taken from its newest run day. Of several Spotify tracks with
    audio values the smallest id wins; tracks without any keep NULLs.
    """
    audio = _newest(records.spotify_features).select("track_id", *_AUDIO)
    candidates = _with_recording(_newest(records.spotify_tracks)).dropna(subset=RECORDING).join(audio, "track_id")
    winners = candidates.groupBy(*RECORDING).agg(
        F.min_by(F.struct(F.col("track_id").alias("spotify_track_id"), *_AUDIO), "track_id").alias("found"))
    wanted = _with_recording(_newest(records.lastfm_tracks)).unionByName(
        _with_recording(_newest(records.deezer_tracks)))
    return wanted.join(winners, RECORDING, "left").select("source", "track_id", "found.*").select(
        "source", "track_id", "spotify_track_id", *_AUDIO, X.mood_score("energy", "valence").alias("mood_score"),
        X.tempo_category("tempo").alias("tempo_category"))


def _ranked(rows: DataFrame, groups: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with 1 + the number of rows in the group that have a greater value.

    Positions are numbered across all tasks, so a group of any size needs no task of its own.
    """
    places = dense_positions(rows, groups, [F.desc(value), *RECORDING], "_place")
    first = places.groupBy(*groups, value).agg((F.min("_place") + 1).alias(name))
    return places.drop("_place").join(first, [*groups, value])


def combined_chart(records: ProviderRecords, left_out: DataFrame) -> DataFrame:
    """One daily chart over all providers: each recording's position at each, its score and position.

    A provider with n recordings adds (n + 1 - position) / n to a recording's score. Deezer's tracks do
    not count on the days ``left_out`` (run_date).
    """
    deezer = records.deezer_tracks.join(left_out, "run_date", "left_anti")
    tracks = reduce(DataFrame.unionByName, [_with_recording(t, "run_date", "popularity") for t in (
        records.lastfm_tracks, deezer, records.spotify_tracks)]).dropna(subset=RECORDING)
    listed = tracks.groupBy("run_date", "source", *RECORDING).agg(F.max("popularity").alias("popularity"))
    ranked = _ranked(listed, ["run_date", "source"], "popularity", "at")
    sizes = listed.groupBy("run_date", "source").agg(F.count(F.lit(1)).alias("n"))
    part = (F.col("n") + 1 - F.col("at")).cast("decimal(20,0)") / F.col("n").cast("decimal(20,0)")
    chart = ranked.join(sizes, ["run_date", "source"]).groupBy("run_date", *RECORDING).agg(
        *[F.max(F.when(F.col("source") == p, F.col("at"))).alias(f"{p}_position") for p in PROVIDERS],
        F.round(F.sum(part), 9).alias("score"))
    return _ranked(chart, ["run_date"], "score", "position").select(
        "run_date", F.col("artist_key").alias("artist_name_key"), F.col("title_key").alias("track_name_key"),
        *[f"{p}_position" for p in PROVIDERS], F.col("score").cast("double").alias("score"), "position")
