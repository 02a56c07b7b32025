"""DuckDB statements of what the fact and mart queries return (test oracles).

Means are computed exactly on values scaled to twelve decimals and rounded half
up with integer arithmetic, so the oracle does not depend on how a double
happens to round.
"""

from chartflow.operators.dimension_sql import DIM_ARTISTS_HISTORY_SQL
from chartflow.operators.staging_sql import STG_AUDIO_FEATURES_SQL, STG_TRACKS_SQL


def _mean(expr: str, places: int) -> str:
    scaled = f"sum(round(({expr}) * 1000000000000)::HUGEINT)"
    n = f"count({expr})"
    q = 10 ** (12 - places)
    return (f"(CASE WHEN {n} = 0 THEN NULL ELSE sign({scaled}) * ((2 * abs({scaled}) + {n} * {q})"
            f" // (2 * {n} * {q})) / {10 ** places}.0 END)")


# The fact without its build-time column.
FCT_AUDIO_FEATURES_SQL = f"""
WITH t AS ({STG_TRACKS_SQL}), f AS ({STG_AUDIO_FEATURES_SQL}),
c AS (SELECT * FROM ({DIM_ARTISTS_HISTORY_SQL}) WHERE is_current)
SELECT t.track_id, t.artist_id, t.album_id, c.artist_surrogate_key, t.track_name, t.artist_name,
       t.album_name, t.album_type, t.release_date, year(t.release_date)::INTEGER AS release_year,
       t.duration_ms, t.duration_minutes, t.is_explicit, t.play_count, t.popularity_score,
       t.popularity_normalised, t.preview_url, c.genres_str, c.primary_genre,
       c.listener_count AS artist_listener_count, c.follower_count,
       f.danceability, f.energy, f.loudness_db, f.speechiness, f.acousticness, f.instrumentalness,
       f.liveness, f.valence, f.tempo_bpm, f.musical_key, f.musical_mode, f.key_mode_label,
       f.time_signature,
       CASE WHEN f.energy IS NULL OR f.valence IS NULL THEN NULL ELSE
         sign(round(f.energy * 1000000000000) + round(f.valence * 1000000000000))
         * ((2 * abs(round(f.energy * 1000000000000) + round(f.valence * 1000000000000))::HUGEINT + 2000000000) // 4000000000)
         / 1000.0 END AS mood_score,
       CASE WHEN t.release_date IS NULL THEN 'Unknown Era'
            WHEN year(t.release_date) >= 2020 THEN 'Recent (2020+)'
            WHEN year(t.release_date) >= 2010 THEN '2010s'
            WHEN year(t.release_date) >= 2000 THEN '2000s'
            WHEN year(t.release_date) >= 1990 THEN '90s'
            ELSE 'Classic (pre-1990)' END AS era_bucket,
       CASE WHEN f.tempo_bpm IS NULL THEN 'No Data' WHEN f.tempo_bpm < 70 THEN 'Slow'
            WHEN f.tempo_bpm < 120 THEN 'Moderate' WHEN f.tempo_bpm < 160 THEN 'Fast'
            ELSE 'Very Fast' END AS tempo_category,
       t.source, t.ingested_at, t.run_date
FROM t LEFT JOIN f ON t.track_id = f.track_id
LEFT JOIN c ON t.artist_name_key = c.artist_name_key
"""

LATEST_RUN_SQL = f"""
SELECT * FROM ({FCT_AUDIO_FEATURES_SQL}) fct
WHERE run_date = (SELECT max(run_date) FROM ({STG_TRACKS_SQL}) s)
"""

LATEST_RUN_TRACKS_SQL = f"SELECT track_id, artist_name, play_count, run_date FROM ({LATEST_RUN_SQL})"

TOP_ARTISTS_SQL = f"""
SELECT 'top_artists' AS agg_type, coalesce(artist_name, 'Unknown') AS dimension_value,
       count(DISTINCT track_id) AS track_count, max(play_count) AS total_plays,
       max(follower_count) AS follower_count, max(artist_listener_count) AS listener_count,
       {_mean('popularity_normalised', 1)} AS avg_popularity,
       {_mean('danceability', 3)} AS avg_danceability,
       {_mean('energy', 3)} AS avg_energy,
       {_mean('valence', 3)} AS avg_valence
FROM ({LATEST_RUN_SQL}) GROUP BY artist_name
ORDER BY total_plays DESC NULLS LAST, dimension_value ASC LIMIT 100
"""

_PROFILE = f"""
       {_mean('popularity_normalised', 1)} AS avg_popularity,
       {_mean('danceability', 3)} AS avg_danceability,
       {_mean('energy', 3)} AS avg_energy,
       {_mean('valence', 3)} AS avg_valence,
       {_mean('tempo_bpm', 1)} AS avg_tempo_bpm,
       {_mean('mood_score', 3)} AS avg_mood_score"""

GENRE_PROFILE_SQL = f"""
SELECT 'genre_profile' AS agg_type, coalesce(primary_genre, 'Unknown') AS dimension_value,
       count(*) AS track_count, {_PROFILE}
FROM ({LATEST_RUN_SQL}) GROUP BY primary_genre HAVING count(*) >= 3
"""

ERA_TRENDS_SQL = f"""
SELECT 'era_trends' AS agg_type, era_bucket AS dimension_value, era_bucket,
       count(*) AS track_count, {_PROFILE}
FROM ({LATEST_RUN_SQL}) WHERE era_bucket IS NOT NULL GROUP BY era_bucket
"""

SOURCE_HEALTH_SQL = f"""
SELECT 'pipeline_health' AS agg_type, source AS dimension_value, count(*) AS track_count,
       sum(play_count)::BIGINT AS total_plays, {_mean('popularity_normalised', 1)} AS avg_popularity
FROM ({LATEST_RUN_SQL}) GROUP BY source
"""

MART_AUDIO_TRENDS_SQL = f"""
SELECT agg_type, dimension_value, track_count, total_plays, follower_count, listener_count,
       avg_popularity, avg_danceability, avg_energy, avg_valence, NULL::DOUBLE AS avg_tempo_bpm,
       NULL::DOUBLE AS avg_mood_score, NULL::VARCHAR AS era_bucket, NULL::VARCHAR AS tempo_category
FROM ({TOP_ARTISTS_SQL})
UNION ALL
SELECT agg_type, dimension_value, track_count, NULL, NULL, NULL, avg_popularity, avg_danceability,
       avg_energy, avg_valence, avg_tempo_bpm, avg_mood_score, NULL, NULL
FROM ({GENRE_PROFILE_SQL})
UNION ALL
SELECT agg_type, dimension_value, track_count, NULL, NULL, NULL, avg_popularity, avg_danceability,
       avg_energy, avg_valence, avg_tempo_bpm, avg_mood_score, era_bucket, NULL
FROM ({ERA_TRENDS_SQL})
UNION ALL
SELECT agg_type, dimension_value, track_count, total_plays, NULL, NULL, avg_popularity, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL
FROM ({SOURCE_HEALTH_SQL})
"""

TOP_ARTISTS_BY_LISTENERS_SQL = f"""
SELECT dimension_value AS artist, listener_count, track_count FROM ({TOP_ARTISTS_SQL})
ORDER BY listener_count DESC NULLS LAST, dimension_value ASC LIMIT 20
"""

MOST_PLAYED_TRACKS_SQL = f"""
SELECT track_id, track_name, artist_name, play_count, popularity_normalised
FROM ({STG_TRACKS_SQL}) ORDER BY play_count DESC NULLS LAST, track_id ASC LIMIT 20
"""
