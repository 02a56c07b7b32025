"""The track fact and the trends mart.

The fact is one wide row per staged track: two left equi-joins (audio features
on ``track_id``, the artist's current version on ``artist_name_key``) plus
derived labels. Adaptive execution picks the join strategy from measured
sizes: the current-artist side is broadcast only when its measured size is
under the broadcast threshold, otherwise both sides shuffle on the key and
skewed key partitions (one artist can hold a large share of tracks) are split.

The mart's four aggregates read the fact rows of the latest run day only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.functions import expressions as X
from chartflow.operators.dimension import build_time, current_artists

FACT_COLUMNS = [
    "track_id", "artist_id", "album_id", "artist_surrogate_key", "track_name", "artist_name",
    "album_name", "album_type", "release_date", "release_year", "duration_ms",
    "duration_minutes", "is_explicit", "play_count", "popularity_score",
    "popularity_normalised", "preview_url", "genres_str", "primary_genre",
    "artist_listener_count", "follower_count", "danceability", "energy", "loudness_db",
    "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo_bpm",
    "musical_key", "musical_mode", "key_mode_label", "time_signature", "mood_score",
    "era_bucket", "tempo_category", "source", "ingested_at", "run_date", "dbt_created_at",
]

MART_COLUMNS = [
    ("agg_type", "string"), ("dimension_value", "string"), ("track_count", "bigint"),
    ("total_plays", "bigint"), ("follower_count", "bigint"), ("listener_count", "bigint"),
    ("avg_popularity", "double"), ("avg_danceability", "double"), ("avg_energy", "double"),
    ("avg_valence", "double"), ("avg_tempo_bpm", "double"), ("avg_mood_score", "double"),
    ("era_bucket", "string"), ("tempo_category", "string"),
]

_FEATURE_FIELDS = ["danceability", "energy", "loudness_db", "speechiness", "acousticness",
                   "instrumentalness", "liveness", "valence", "tempo_bpm", "musical_key",
                   "musical_mode", "key_mode_label", "time_signature"]


def fct_audio_features(tracks: DataFrame, features: DataFrame, dim: DataFrame,
                       ts: dt.datetime | None = None) -> DataFrame:
    """Every staged track with its features, its artist's current attributes and labels."""
    feats = features.select("track_id", *_FEATURE_FIELDS)
    artists = current_artists(dim).select(
        F.col("artist_name_key").alias("_artist_key"), "artist_surrogate_key", "genres_str",
        "primary_genre", F.col("listener_count").alias("artist_listener_count"),
        "follower_count")
    joined = (tracks.join(feats, "track_id", "left")
              .join(artists, tracks["artist_name_key"] == artists["_artist_key"], "left"))
    return joined.select(
        "track_id", "artist_id", "album_id", "artist_surrogate_key", "track_name",
        "artist_name", "album_name", "album_type", "release_date",
        F.year("release_date").alias("release_year"),
        "duration_ms", "duration_minutes", "is_explicit", "play_count", "popularity_score",
        "popularity_normalised", "preview_url", "genres_str", "primary_genre",
        "artist_listener_count", "follower_count",
        *[f for f in _FEATURE_FIELDS],
        X.mood_score("energy", "valence").alias("mood_score"),
        X.era_bucket("release_date").alias("era_bucket"),
        X.tempo_category("tempo_bpm").alias("tempo_category"),
        "source", "ingested_at", "run_date",
        build_time(ts).alias("dbt_created_at"),
    ).select(*FACT_COLUMNS)


def latest_run(fact: DataFrame) -> DataFrame:
    """Fact rows of the greatest run day (a scalar subquery, not a driver round trip)."""
    newest = fact.select(F.max("run_date")).scalar()
    return fact.filter(F.col("run_date") == newest)


def _profile(places_tempo: bool = True):
    aggs = [
        X.mean_half_up("popularity_normalised", 1).alias("avg_popularity"),
        X.mean_half_up("danceability", 3).alias("avg_danceability"),
        X.mean_half_up("energy", 3).alias("avg_energy"),
        X.mean_half_up("valence", 3).alias("avg_valence"),
    ]
    if places_tempo:
        aggs += [X.mean_half_up("tempo_bpm", 1).alias("avg_tempo_bpm"),
                 X.mean_half_up("mood_score", 3).alias("avg_mood_score")]
    return aggs


def top_artists(latest: DataFrame, n: int = 100) -> DataFrame:
    """Leaderboard: the ``n`` artists with the highest maximum play count."""
    grouped = latest.groupBy("artist_name").agg(
        F.countDistinct("track_id").alias("track_count"),
        F.max("play_count").alias("total_plays"),
        F.max("follower_count").alias("follower_count"),
        F.max("artist_listener_count").alias("listener_count"),
        *_profile(places_tempo=False))
    board = grouped.select(
        F.lit("top_artists").alias("agg_type"),
        F.coalesce(F.col("artist_name"), F.lit("Unknown")).alias("dimension_value"),
        "track_count", "total_plays", "follower_count", "listener_count",
        "avg_popularity", "avg_danceability", "avg_energy", "avg_valence")
    return board.orderBy(F.col("total_plays").desc_nulls_last(),
                         F.col("dimension_value").asc()).limit(n)


def genre_profile(latest: DataFrame, min_tracks: int = 3) -> DataFrame:
    """Audio profile per primary genre; NULL (no artist match) groups before relabelling."""
    grouped = (latest.groupBy("primary_genre")
               .agg(F.count(F.lit(1)).alias("track_count"), *_profile())
               .filter(F.col("track_count") >= min_tracks))
    return grouped.select(
        F.lit("genre_profile").alias("agg_type"),
        F.coalesce(F.col("primary_genre"), F.lit("Unknown")).alias("dimension_value"),
        "track_count", "avg_popularity", "avg_danceability", "avg_energy", "avg_valence",
        "avg_tempo_bpm", "avg_mood_score")


def era_trends(latest: DataFrame) -> DataFrame:
    grouped = (latest.filter(F.col("era_bucket").isNotNull())
               .groupBy("era_bucket")
               .agg(F.count(F.lit(1)).alias("track_count"), *_profile()))
    return grouped.select(
        F.lit("era_trends").alias("agg_type"), F.col("era_bucket").alias("dimension_value"),
        "era_bucket", "track_count", "avg_popularity", "avg_danceability", "avg_energy",
        "avg_valence", "avg_tempo_bpm", "avg_mood_score")


def source_health(latest: DataFrame) -> DataFrame:
    """Per source: rows, summed plays (a sum here, a maximum in the leaderboard)."""
    grouped = latest.groupBy("source").agg(
        F.count(F.lit(1)).alias("track_count"),
        F.sum("play_count").cast("long").alias("total_plays"),
        X.mean_half_up("popularity_normalised", 1).alias("avg_popularity"))
    return grouped.select(
        F.lit("pipeline_health").alias("agg_type"), F.col("source").alias("dimension_value"),
        "track_count", "total_plays", "avg_popularity")


def mart_audio_trends(latest: DataFrame) -> DataFrame:
    """The four aggregates stacked into one 14-column table, padded with typed NULLs."""
    parts = [top_artists(latest), genre_profile(latest), era_trends(latest),
             source_health(latest)]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.select(*[
        (F.col(name) if name in stacked.columns else F.lit(None)).cast(kind).alias(name)
        for name, kind in MART_COLUMNS])


def top_artists_by_listeners(board: DataFrame, n: int = 20) -> DataFrame:
    return (board.orderBy(F.col("listener_count").desc_nulls_last(),
                          F.col("dimension_value").asc())
            .limit(n)
            .select(F.col("dimension_value").alias("artist"), "listener_count", "track_count"))


def most_played_tracks(fact: DataFrame, n: int = 20) -> DataFrame:
    return (fact.orderBy(F.col("play_count").desc_nulls_last(), F.col("track_id").asc())
            .limit(n)
            .select("track_id", "track_name", "artist_name", "play_count",
                    "popularity_normalised"))
