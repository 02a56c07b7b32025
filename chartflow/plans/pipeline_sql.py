"""DuckDB statements of what the whole-run queries return (test oracles)."""

from chartflow.operators import providers_sql as P
from chartflow.operators.dimension_sql import DIM_ARTISTS_HISTORY_SQL
from chartflow.operators.marts_sql import FCT_AUDIO_FEATURES_SQL, MART_AUDIO_TRENDS_SQL
from chartflow.operators.quality_sql import QUALITY_REPORT_SQL
from chartflow.operators.staging_sql import (STG_ARTISTS_SQL, STG_AUDIO_FEATURES_SQL,
                                             STG_TRACKS_SQL)

# Every provider relation's rows per run day, with its provider and entity.
_RECORDS = f"""
SELECT run_date, 'lastfm' AS provider, 'tracks' AS entity FROM ({P.LASTFM_TRACKS_SQL})
UNION ALL SELECT run_date, 'lastfm', 'artists' FROM ({P.LASTFM_ARTISTS_SQL})
UNION ALL SELECT run_date, 'lastfm', 'audio_features' FROM ({P.LASTFM_TRACKS_SQL})
UNION ALL SELECT run_date, 'deezer', 'tracks' FROM ({P.DEEZER_TRACKS_SQL})
UNION ALL SELECT run_date, 'deezer', 'artists' FROM ({P.DEEZER_ARTISTS_SQL})
UNION ALL SELECT run_date, 'deezer', 'audio_features' FROM ({P.DEEZER_TRACKS_SQL})
UNION ALL SELECT run_date, 'spotify', 'tracks' FROM ({P.SPOTIFY_TRACKS_SQL})
UNION ALL SELECT run_date, 'spotify', 'artists' FROM ({P.SPOTIFY_ARTISTS_SQL})
UNION ALL SELECT run_date, 'spotify', 'audio_features' FROM ({P.SPOTIFY_FEATURES_SQL})
"""

EXTRACT_PROVIDER_RECORDS_SQL = f"""
SELECT run_date, provider, entity, count(*) AS records FROM ({_RECORDS}) GROUP BY ALL
"""

# Records landed per entity and day: every run day of the responses, Deezer days under the minimum left out.
LAND_CANONICAL_RECORDS_SQL = f"""
WITH blocked AS (SELECT run_date FROM ({P.CHECK_MIN_ROWS_SQL}) WHERE NOT passed),
kept AS (SELECT * FROM ({_RECORDS}) r
         WHERE NOT (provider = 'deezer' AND run_date IN (SELECT run_date FROM blocked))),
grid AS (SELECT DISTINCT run_date, unnest(['tracks', 'artists', 'audio_features']) AS entity
         FROM api_responses)
SELECT g.entity, g.run_date, count(k.run_date) AS records
FROM grid g LEFT JOIN kept k ON k.run_date = g.run_date AND k.entity = g.entity
GROUP BY ALL
"""

LOAD_RECORDS_DIRECT_SQL = f"""
SELECT run_date, entity, records FROM ({LAND_CANONICAL_RECORDS_SQL})
"""

STG_TRACKS_STREAM_SQL = f"""
SELECT track_id, track_name, play_count, run_date FROM ({STG_TRACKS_SQL})
"""

RUN_DAILY_SQL = f"""
SELECT 'stg_tracks' AS table_name, count(*) AS rows, NULL::BIGINT AS failed_checks FROM ({STG_TRACKS_SQL})
UNION ALL SELECT 'stg_artists', count(*), NULL FROM ({STG_ARTISTS_SQL})
UNION ALL SELECT 'stg_audio_features', count(*), NULL FROM ({STG_AUDIO_FEATURES_SQL})
UNION ALL SELECT 'dim_artists_history', count(*), NULL FROM ({DIM_ARTISTS_HISTORY_SQL})
UNION ALL SELECT 'fct_audio_features', count(*), NULL FROM ({FCT_AUDIO_FEATURES_SQL})
UNION ALL SELECT 'mart_audio_trends', count(*), NULL FROM ({MART_AUDIO_TRENDS_SQL})
UNION ALL SELECT 'quality_report', count(*), count(*) FILTER (WHERE NOT passed) FROM ({QUALITY_REPORT_SQL})
"""

DIM_ARTISTS_INITIAL_SQL = f"""
SELECT md5(coalesce(artist_name_key, '') || '|' || coalesce(genres_str, '') || '|'
           || coalesce(listener_count::VARCHAR, '') || '|' || coalesce(follower_count::VARCHAR, ''))
         AS artist_surrogate_key,
       md5(coalesce(artist_name_key, '')) AS artist_natural_key,
       artist_id_raw, artist_name, artist_name_key, genres_str, primary_genre, listener_count,
       follower_count, image_url, source, run_date AS valid_from, NULL::DATE AS valid_to,
       true AS is_current
FROM ({STG_ARTISTS_SQL})
"""
