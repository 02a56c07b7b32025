"""Schemas of the stored tables and of the canonical records.

All three canonical records are schema-on-read JSON in the raw tables; these
struct types fix their field names and types once, so parsing never infers.
Play counts and ranks are ``bigint`` because Last.fm play counts pass 2^31.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
STRINGS = T.ArrayType(S)

# A canonical track record, as every provider's normaliser emits it.
TRACK_RECORD = T.StructType([
    T.StructField("track_id", S), T.StructField("track_name", S),
    T.StructField("duration_ms", L), T.StructField("explicit", B),
    T.StructField("popularity", L), T.StructField("track_number", L),
    T.StructField("preview_url", S), T.StructField("album_id", S),
    T.StructField("album_name", S), T.StructField("album_type", S),
    T.StructField("release_date", S), T.StructField("primary_artist_id", S),
    T.StructField("primary_artist_name", S), T.StructField("all_artist_ids", STRINGS),
    T.StructField("source", S), T.StructField("ingested_at", S),
])

# A canonical artist record.
ARTIST_RECORD = T.StructType([
    T.StructField("artist_id", S), T.StructField("artist_name", S),
    T.StructField("genres", STRINGS), T.StructField("popularity", L),
    T.StructField("followers", L), T.StructField("image_url", S),
    T.StructField("source", S), T.StructField("ingested_at", S),
])

# The twelve audio measures in canonical order (doubles, then integer codes).
AUDIO_DOUBLES = ["danceability", "energy", "loudness", "speechiness", "acousticness",
                 "instrumentalness", "liveness", "valence", "tempo"]
AUDIO_CODES = ["time_signature", "key", "mode"]

# A canonical audio-feature record; only Deezer placeholders carry bpm, explicit, rank.
FEATURE_RECORD = T.StructType(
    [T.StructField("track_id", S)]
    + [T.StructField(c, D) for c in AUDIO_DOUBLES]
    + [T.StructField("duration_ms", L)]
    + [T.StructField(c, L) for c in AUDIO_CODES]
    + [T.StructField("source", S), T.StructField("ingested_at", S),
       T.StructField("bpm", D), T.StructField("explicit", B), T.StructField("rank", L)]
)

RECORDS = {"tracks": TRACK_RECORD, "artists": ARTIST_RECORD, "audio_features": FEATURE_RECORD}
ENTITIES = ["tracks", "artists", "audio_features"]

# One loaded record per row; raw_data is the canonical record as JSON text.
RAW_TABLE = T.StructType([
    T.StructField("raw_data", S), T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("run_date", T.DateType()), T.StructField("ingest_seq", L),
])

# One stored HTTP response of a provider.
API_RESPONSES = T.StructType([
    T.StructField("response_id", L), T.StructField("provider", S),
    T.StructField("endpoint", S), T.StructField("feed_rank", T.IntegerType()),
    T.StructField("page", T.IntegerType()), T.StructField("status", T.IntegerType()),
    T.StructField("body", S), T.StructField("run_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

# One landing file: a JSON array of canonical records for an entity and day.
LANDED_FILES = T.StructType([
    T.StructField("file_path", S), T.StructField("entity", S),
    T.StructField("run_date", T.DateType()), T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", S),
])

TABLE_SCHEMAS = {
    "raw_tracks": RAW_TABLE, "raw_artists": RAW_TABLE, "raw_audio_features": RAW_TABLE,
    "api_responses": API_RESPONSES, "full_run_responses": API_RESPONSES, "landed_files": LANDED_FILES,
}

RAW_TABLE_OF = {"tracks": "raw_tracks", "artists": "raw_artists",
                "audio_features": "raw_audio_features"}
