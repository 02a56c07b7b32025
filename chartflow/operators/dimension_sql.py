"""DuckDB statements of what the artist-dimension queries return (test oracles)."""

from chartflow.operators.staging_sql import ARTIST_COLUMNS_SQL, PARSED_ARTISTS_SQL

# One row per (artist name key, run day): the lowest ingest_seq, with both hash keys.
ARTIST_SNAPSHOTS_SQL = f"""
WITH parsed AS ({PARSED_ARTISTS_SQL}),
daily AS (
  SELECT *, row_number() OVER (PARTITION BY artist_name_key, run_date ORDER BY ingest_seq) AS rn
  FROM parsed
),
snap AS (SELECT {ARTIST_COLUMNS_SQL} FROM daily WHERE rn = 1)
SELECT md5(coalesce(artist_name_key, '') || '|' || coalesce(genres_str, '') || '|'
           || coalesce(listener_count::VARCHAR, '') || '|' || coalesce(follower_count::VARCHAR, ''))
         AS artist_surrogate_key,
       md5(coalesce(artist_name_key, '')) AS artist_natural_key, *
FROM snap
"""

# Every version, without the build-time column.
DIM_ARTISTS_HISTORY_SQL = f"""
WITH snap AS ({ARTIST_SNAPSHOTS_SQL}),
flagged AS (
  SELECT *, lag(artist_surrogate_key) OVER (PARTITION BY artist_name_key ORDER BY run_date) AS prev
  FROM snap
),
starts AS (SELECT * FROM flagged WHERE prev IS NULL OR prev <> artist_surrogate_key)
SELECT artist_surrogate_key, artist_natural_key, artist_id_raw, artist_name, artist_name_key,
       genres_str, primary_genre, listener_count, follower_count, image_url, source,
       run_date AS valid_from,
       lead(run_date) OVER (PARTITION BY artist_name_key ORDER BY run_date) AS valid_to,
       lead(run_date) OVER (PARTITION BY artist_name_key ORDER BY run_date) IS NULL AS is_current
FROM starts
"""

CURRENT_ARTISTS_SQL = f"""
SELECT artist_name_key, artist_surrogate_key, listener_count, follower_count, primary_genre,
       valid_from
FROM ({DIM_ARTISTS_HISTORY_SQL}) WHERE is_current
"""

ARTISTS_AS_OF_SQL = f"""
SELECT artist_name_key, artist_surrogate_key, listener_count, follower_count, valid_from, valid_to
FROM ({DIM_ARTISTS_HISTORY_SQL})
WHERE valid_from <= DATE '2024-07-01' AND (valid_to IS NULL OR valid_to > DATE '2024-07-01')
"""

# The dimension over days before the newest one, and the newest day's snapshot.
_BEFORE_NEWEST = DIM_ARTISTS_HISTORY_SQL.replace(
    "FROM raw_artists WHERE", "FROM raw_artists WHERE run_date < (SELECT max(run_date) FROM raw_artists) AND")

CHANGED_ARTISTS_SQL = f"""
WITH dim AS ({_BEFORE_NEWEST}),
snap AS (SELECT * FROM ({ARTIST_SNAPSHOTS_SQL}) WHERE run_date = (SELECT max(run_date) FROM raw_artists)),
cur AS (SELECT artist_name_key, artist_surrogate_key AS previous_surrogate_key FROM dim WHERE is_current)
SELECT s.artist_name_key, s.artist_surrogate_key, c.previous_surrogate_key,
       CASE WHEN c.previous_surrogate_key IS NULL THEN 'new' ELSE 'changed' END AS change_type
FROM snap s LEFT JOIN cur c ON s.artist_name_key = c.artist_name_key
WHERE c.previous_surrogate_key IS NULL OR c.previous_surrogate_key <> s.artist_surrogate_key
"""

DIM_ARTISTS_APPLY_DAY_SQL = f"""
SELECT artist_surrogate_key, artist_natural_key, artist_name_key, listener_count, follower_count,
       genres_str, valid_from, valid_to, is_current
FROM ({DIM_ARTISTS_HISTORY_SQL})
"""

DIM_ARTISTS_REPLAY_SQL = f"""
SELECT artist_surrogate_key, artist_name_key, listener_count, follower_count, genres_str,
       valid_from, valid_to, is_current
FROM ({DIM_ARTISTS_HISTORY_SQL})
"""

ARTIST_VERSION_COUNTS_SQL = f"""
WITH dim AS ({DIM_ARTISTS_HISTORY_SQL}),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY artist_name_key, artist_surrogate_key ORDER BY valid_from) AS seen,
         row_number() OVER (PARTITION BY artist_name_key ORDER BY valid_from) AS nth
  FROM dim
)
SELECT artist_name_key, count(*) AS versions, count(*) FILTER (WHERE seen > 1) AS reverted,
       min(valid_from) AS first_seen,
       max(CASE WHEN nth = 1 THEN listener_count END) AS first_listeners,
       max(CASE WHEN is_current THEN listener_count END) AS current_listeners
FROM marked GROUP BY artist_name_key
"""

ARTIST_GENRE_DRIFT_SQL = f"""
WITH m AS (
  SELECT artist_name_key, artist_name, valid_from, primary_genre,
         lag(primary_genre) OVER w AS previous_genre,
         lag(valid_from) OVER w AS previous_valid_from,
         row_number() OVER w AS nth
  FROM ({DIM_ARTISTS_HISTORY_SQL}) WINDOW w AS (PARTITION BY artist_name_key ORDER BY valid_from)
)
SELECT artist_name_key, artist_name, valid_from AS changed_on, previous_valid_from,
       previous_genre, primary_genre
FROM m WHERE nth > 1 AND primary_genre IS DISTINCT FROM previous_genre
"""
