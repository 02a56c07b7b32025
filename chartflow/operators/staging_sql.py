"""DuckDB statements of what the staging views return, over the raw tables as views.

They state the rules independently of the Spark code (JSON paths, casts and
window filters in plain SQL) and are used by the tests as oracles.
"""

# Track records parsed from raw_tracks, with the load columns.
PARSED_TRACKS_SQL = """
SELECT raw_data->>'$.track_id' AS track_id,
       raw_data->>'$.track_name' AS track_name,
       TRY_CAST(raw_data->>'$.duration_ms' AS BIGINT) AS duration_ms,
       TRY_CAST(raw_data->>'$.explicit' AS BOOLEAN) AS explicit,
       TRY_CAST(raw_data->>'$.popularity' AS BIGINT) AS popularity,
       raw_data->>'$.preview_url' AS preview_url,
       raw_data->>'$.album_id' AS album_id,
       raw_data->>'$.album_name' AS album_name,
       raw_data->>'$.album_type' AS album_type,
       raw_data->>'$.release_date' AS release_text,
       raw_data->>'$.primary_artist_id' AS primary_artist_id,
       raw_data->>'$.primary_artist_name' AS primary_artist_name,
       raw_data->>'$.source' AS source,
       raw_data->>'$.ingested_at' AS ingested_text,
       loaded_at, run_date, ingest_seq
FROM raw_tracks
"""

STG_TRACKS_SQL = f"""
WITH parsed AS ({PARSED_TRACKS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY loaded_at DESC, ingest_seq) AS rn
  FROM parsed WHERE track_id IS NOT NULL AND track_name IS NOT NULL
),
kept AS (
  SELECT *,
    CASE WHEN source = 'lastfm' THEN coalesce(duration_ms, 0) * 1000 ELSE duration_ms END AS dur,
    CASE WHEN length(release_text) = 4 THEN TRY_CAST(release_text || '-01-01' AS DATE)
         WHEN length(release_text) = 7 AND regexp_full_match(release_text, '[0-9]{{4}}-[0-9]{{2}}')
              THEN TRY_CAST(release_text || '-01' AS DATE)
         WHEN regexp_full_match(release_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(release_text AS DATE) END AS rel,
    CASE WHEN source = 'lastfm' THEN NULL ELSE popularity END AS score
  FROM ranked WHERE rn = 1
)
SELECT track_id, primary_artist_id AS artist_id, lower(trim(primary_artist_name)) AS artist_name_key,
       album_id, track_name, primary_artist_name AS artist_name, album_name, album_type,
       CASE WHEN year(rel) >= 1 THEN rel END AS release_date,
       dur AS duration_ms,
       ((dur * 200 + 60000) // 120000) / 100.0 AS duration_minutes,
       explicit AS is_explicit, popularity AS play_count, score AS popularity_score,
       coalesce(score::DOUBLE,
                least(100.0, round(100.0 * ln(greatest(coalesce(popularity, 1), 1) + 1)
                                   / ln(20000000)))) AS popularity_normalised,
       preview_url, source, TRY_CAST(ingested_text AS DATE) AS ingested_at, run_date
FROM kept
"""

PARSED_ARTISTS_SQL = """
SELECT raw_data->>'$.artist_id' AS artist_id,
       raw_data->>'$.artist_name' AS artist_name,
       lower(trim(raw_data->>'$.artist_name')) AS artist_name_key,
       from_json(raw_data->'$.genres', '["VARCHAR"]') AS genres,
       TRY_CAST(raw_data->>'$.popularity' AS BIGINT) AS popularity,
       TRY_CAST(raw_data->>'$.followers' AS BIGINT) AS followers,
       raw_data->>'$.image_url' AS image_url,
       raw_data->>'$.source' AS source,
       TRY_CAST(raw_data->>'$.ingested_at' AS DATE) AS ingested_at,
       loaded_at, run_date, ingest_seq
FROM raw_artists WHERE raw_data->>'$.artist_name' IS NOT NULL
"""

# Staged artist columns from a relation shaped like PARSED_ARTISTS_SQL.
ARTIST_COLUMNS_SQL = """
artist_id AS artist_id_raw, artist_name, artist_name_key,
array_to_string(genres, ', ') AS genres_str,
coalesce(nullif(genres[1], ''), 'Unknown') AS primary_genre,
popularity AS listener_count, followers AS follower_count, image_url, source, ingested_at, run_date
"""

STG_ARTISTS_SQL = f"""
WITH parsed AS ({PARSED_ARTISTS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY artist_name_key ORDER BY loaded_at DESC, ingest_seq) AS rn
  FROM parsed
)
SELECT {ARTIST_COLUMNS_SQL} FROM ranked WHERE rn = 1
"""

STG_AUDIO_FEATURES_SQL = """
WITH parsed AS (
  SELECT raw_data->>'$.track_id' AS track_id,
         TRY_CAST(raw_data->>'$.danceability' AS DOUBLE) AS danceability,
         TRY_CAST(raw_data->>'$.energy' AS DOUBLE) AS energy,
         TRY_CAST(raw_data->>'$.loudness' AS DOUBLE) AS loudness,
         TRY_CAST(raw_data->>'$.speechiness' AS DOUBLE) AS speechiness,
         TRY_CAST(raw_data->>'$.acousticness' AS DOUBLE) AS acousticness,
         TRY_CAST(raw_data->>'$.instrumentalness' AS DOUBLE) AS instrumentalness,
         TRY_CAST(raw_data->>'$.liveness' AS DOUBLE) AS liveness,
         TRY_CAST(raw_data->>'$.valence' AS DOUBLE) AS valence,
         TRY_CAST(raw_data->>'$.tempo' AS DOUBLE) AS tempo,
         TRY_CAST(raw_data->>'$.duration_ms' AS BIGINT) AS duration_ms,
         TRY_CAST(raw_data->>'$.time_signature' AS BIGINT) AS time_signature,
         TRY_CAST(raw_data->>'$.key' AS BIGINT) AS musical_key,
         TRY_CAST(raw_data->>'$.mode' AS BIGINT) AS musical_mode,
         raw_data->>'$.source' AS source,
         TRY_CAST(raw_data->>'$.ingested_at' AS DATE) AS ingested_at,
         loaded_at, run_date, ingest_seq
  FROM raw_audio_features
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY loaded_at DESC, ingest_seq) AS rn
  FROM parsed WHERE track_id IS NOT NULL
)
SELECT track_id, danceability, energy, loudness AS loudness_db, speechiness, acousticness,
       instrumentalness, liveness, valence, tempo AS tempo_bpm, tempo AS effective_tempo_bpm,
       musical_key, musical_mode,
       CASE WHEN musical_mode = 1 THEN 'Major' WHEN musical_mode = 0 THEN 'Minor'
            ELSE 'Unknown' END AS key_mode_label,
       time_signature,
       CASE WHEN source = 'lastfm' THEN coalesce(duration_ms, 0) * 1000 ELSE duration_ms END
         AS duration_ms,
       NULL::DOUBLE AS bpm_deezer, NULL::BIGINT AS deezer_rank, source, ingested_at, run_date
FROM ranked WHERE rn = 1
"""

STAGING_REJECTS_SQL = """
SELECT 'tracks' AS entity, run_date, ingest_seq,
       concat_ws(',', CASE WHEN raw_data->>'$.track_id' IS NULL THEN 'track_id' END,
                      CASE WHEN raw_data->>'$.track_name' IS NULL THEN 'track_name' END) AS reason,
       raw_data
FROM raw_tracks
WHERE raw_data->>'$.track_id' IS NULL OR raw_data->>'$.track_name' IS NULL
UNION ALL
SELECT 'artists', run_date, ingest_seq, 'artist_name', raw_data
FROM raw_artists WHERE raw_data->>'$.artist_name' IS NULL
UNION ALL
SELECT 'audio_features', run_date, ingest_seq, 'track_id', raw_data
FROM raw_audio_features WHERE raw_data->>'$.track_id' IS NULL
"""
