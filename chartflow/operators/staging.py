"""Staging: typed, validated, newest-record-wins views over the raw tables.

Each raw row holds one canonical record as JSON text. Staging parses it with a
fixed schema (absent keys and JSON nulls both read as NULL, keys are
case-sensitive), drops rows that lack a required key *before* deduplicating,
so an older valid row beats a newer invalid one, keeps the newest loaded row
per key, and derives the typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.functions import expressions as X
from chartflow.operators.dedupe import latest_per_key
from chartflow.schemas import ARTIST_RECORD, FEATURE_RECORD, RECORDS, TRACK_RECORD

RAW_META = ["loaded_at", "run_date", "ingest_seq"]

STG_TRACKS_COLUMNS = [
    "track_id", "artist_id", "artist_name_key", "album_id", "track_name", "artist_name",
    "album_name", "album_type", "release_date", "duration_ms", "duration_minutes",
    "is_explicit", "play_count", "popularity_score", "popularity_normalised", "preview_url",
    "source", "ingested_at", "run_date",
]

STG_ARTISTS_COLUMNS = [
    "artist_id_raw", "artist_name", "artist_name_key", "genres_str", "primary_genre",
    "listener_count", "follower_count", "image_url", "source", "ingested_at", "run_date",
]

STG_FEATURES_COLUMNS = [
    "track_id", "danceability", "energy", "loudness_db", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo_bpm", "effective_tempo_bpm",
    "musical_key", "musical_mode", "key_mode_label", "time_signature", "duration_ms",
    "bpm_deezer", "deezer_rank", "source", "ingested_at", "run_date",
]

# Required fields per entity, in the order a rejection reason lists them.
REQUIRED_FIELDS = {
    "tracks": ["track_id", "track_name"],
    "artists": ["artist_name"],
    "audio_features": ["track_id"],
}

# Staging keeps one record per value of this column.
RECORD_KEYS = {"tracks": "track_id", "artists": "artist_name_key", "audio_features": "track_id"}


def parse_records(raw: DataFrame, schema, keep_raw: bool = False) -> DataFrame:
    """Flatten ``raw_data`` into the record's fields next to the load columns.

    The parsed record is produced by a generator (``inline`` of a one-element
    array), so filters on its fields stay above it: each JSON text is parsed
    once, instead of once more for every field a filter tests.
    """
    extra = ["raw_data"] if keep_raw else []
    return raw.select(F.inline(F.array(F.from_json(F.col("raw_data"), schema))),
                      *RAW_META, *extra)


def _keep_required(df: DataFrame, entity: str) -> DataFrame:
    cond = None
    for field in REQUIRED_FIELDS[entity]:
        c = F.col(field).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def parsed_tracks(raw_tracks: DataFrame) -> DataFrame:
    return parse_records(raw_tracks, TRACK_RECORD)


def parsed_artists(raw_artists: DataFrame) -> DataFrame:
    """Artist records with their name key; rows without a name are dropped."""
    df = parse_records(raw_artists, ARTIST_RECORD)
    return _keep_required(df, "artists").withColumn("artist_name_key", X.name_key("artist_name"))


def valid_records(raw: DataFrame, entity: str) -> DataFrame:
    """Parsed records of an entity that have its required fields, with their load columns."""
    if entity == "artists":
        return parsed_artists(raw)
    return _keep_required(parse_records(raw, RECORDS[entity]), entity)


def staged_columns(records: DataFrame, entity: str) -> DataFrame:
    """The staging table of an entity from its newest valid record per key."""
    return {"tracks": track_columns, "artists": artist_columns,
            "audio_features": feature_columns}[entity](records)


def track_columns(df: DataFrame) -> DataFrame:
    """Derive the 19 staged track columns from parsed track records."""
    duration = X.duration_in_ms("source", "duration_ms")
    score = X.popularity_score("source", "popularity")
    out = df.select(
        "track_id",
        F.col("primary_artist_id").alias("artist_id"),
        X.name_key("primary_artist_name").alias("artist_name_key"),
        "album_id", "track_name",
        F.col("primary_artist_name").alias("artist_name"),
        "album_name", "album_type",
        X.release_date("release_date").alias("release_date"),
        duration.alias("duration_ms"),
        F.col("popularity").alias("play_count"),
        score.alias("popularity_score"),
        F.col("explicit").alias("is_explicit"),
        "preview_url", "source",
        X.text_date("ingested_at").alias("ingested_at"),
        "run_date",
    )
    return out.select(
        *STG_TRACKS_COLUMNS[:10],
        X.duration_minutes("duration_ms").alias("duration_minutes"),
        "is_explicit", "play_count", "popularity_score",
        X.popularity_normalised("popularity_score", "play_count").alias("popularity_normalised"),
        "preview_url", "source", "ingested_at", "run_date",
    )


def stg_tracks(raw_tracks: DataFrame) -> DataFrame:
    """Newest loaded valid record per track id, with derived columns."""
    valid = _keep_required(parsed_tracks(raw_tracks), "tracks")
    return track_columns(latest_per_key(valid, ["track_id"]))


def artist_columns(df: DataFrame) -> DataFrame:
    """Derive the 11 staged artist columns from parsed artist records."""
    return df.select(
        F.col("artist_id").alias("artist_id_raw"),
        "artist_name", "artist_name_key",
        X.genres_str("genres").alias("genres_str"),
        X.primary_genre("genres").alias("primary_genre"),
        F.col("popularity").alias("listener_count"),
        F.col("followers").alias("follower_count"),
        "image_url", "source",
        X.text_date("ingested_at").alias("ingested_at"),
        "run_date",
    )


def stg_artists(raw_artists: DataFrame) -> DataFrame:
    """Newest loaded record per artist name key; equal keys merge."""
    return artist_columns(latest_per_key(parsed_artists(raw_artists), ["artist_name_key"]))


def feature_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "track_id", "danceability", "energy",
        F.col("loudness").alias("loudness_db"),
        "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
        F.col("tempo").alias("tempo_bpm"),
        F.col("tempo").alias("effective_tempo_bpm"),
        F.col("key").alias("musical_key"),
        F.col("mode").alias("musical_mode"),
        X.key_mode_label("mode").alias("key_mode_label"),
        "time_signature",
        X.duration_in_ms("source", "duration_ms").alias("duration_ms"),
        F.lit(None).cast("double").alias("bpm_deezer"),
        F.lit(None).cast("long").alias("deezer_rank"),
        "source",
        X.text_date("ingested_at").alias("ingested_at"),
        "run_date",
    )


def stg_audio_features(raw_features: DataFrame) -> DataFrame:
    """Newest loaded record per track id, renamed and labelled."""
    valid = _keep_required(parse_records(raw_features, FEATURE_RECORD), "audio_features")
    return feature_columns(latest_per_key(valid, ["track_id"]))


def staging_rejects(raw: DataFrame, entity: str) -> DataFrame:
    """Raw rows that staging drops because a required field is NULL, with the reason."""
    schema = {"tracks": TRACK_RECORD, "artists": ARTIST_RECORD,
              "audio_features": FEATURE_RECORD}[entity]
    df = parse_records(raw, schema, keep_raw=True)
    fields = REQUIRED_FIELDS[entity]
    reason = F.concat_ws(",", *[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])
    missing = None
    for f in fields:
        c = F.col(f).isNull()
        missing = c if missing is None else missing | c
    return df.filter(missing).select(
        F.lit(entity).alias("entity"), "run_date", "ingest_seq",
        reason.alias("reason"), "raw_data")


def staged_release_dates(raw_tracks: DataFrame) -> DataFrame:
    """Each staged track's source, raw release-date text and the date read from it."""
    valid = _keep_required(parsed_tracks(raw_tracks), "tracks")
    return latest_per_key(valid, ["track_id"]).select(
        "source", F.col("release_date").alias("release_text"),
        X.release_date("release_date").alias("release_date"))
