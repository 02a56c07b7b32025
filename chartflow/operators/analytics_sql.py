"""DuckDB statements of what the raw-table reports and as-of queries return (test oracles)."""

from chartflow.operators.dimension_sql import DIM_ARTISTS_HISTORY_SQL
from chartflow.operators.staging_sql import PARSED_TRACKS_SQL, STG_TRACKS_SQL

# One parsed track row per (track_id, run_date): the day's lowest ingest_seq.
_DAILY_TRACKS = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id, run_date ORDER BY ingest_seq) AS rn
  FROM ({PARSED_TRACKS_SQL}) WHERE track_id IS NOT NULL
) WHERE rn = 1
"""

TRACK_PLAY_HISTORY_SQL = f"""
SELECT track_id, run_date, popularity,
       lag(run_date) OVER w AS previous_run_date,
       popularity - lag(popularity) OVER w AS change,
       row_number() OVER w AS days_on_chart
FROM ({_DAILY_TRACKS}) WINDOW w AS (PARTITION BY track_id ORDER BY run_date)
"""

CHART_ENTRIES_EXITS_SQL = f"""
WITH s AS (SELECT DISTINCT track_id, run_date FROM ({PARSED_TRACKS_SQL}) WHERE track_id IS NOT NULL),
days AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM (SELECT DISTINCT run_date FROM s)),
cur AS (SELECT d.run_date, count(*) AS tracks FROM s JOIN days d USING (run_date) GROUP BY d.run_date),
stay AS (
  SELECT d.run_date, count(*) AS stayed FROM days d
  JOIN s a ON a.run_date = d.run_date JOIN s b ON b.run_date = d.prev AND b.track_id = a.track_id
  GROUP BY d.run_date
)
SELECT d.run_date, c.tracks, c.tracks - coalesce(st.stayed, 0) AS entered,
       coalesce(st.stayed, 0) AS stayed,
       coalesce(p.tracks - coalesce(st.stayed, 0), 0) AS left_count
FROM days d JOIN cur c ON c.run_date = d.run_date
LEFT JOIN stay st ON st.run_date = d.run_date
LEFT JOIN cur p ON p.run_date = d.prev
"""

WEEKLY_CHART_SUMMARY_SQL = f"""
WITH d AS (
  SELECT track_id, run_date, source, popularity AS play_count,
         CAST(date_trunc('week', run_date) AS DATE) AS week_start
  FROM ({_DAILY_TRACKS})
),
c AS (
  SELECT week_start, source, count(*) AS chart_rows, count(DISTINCT track_id) AS charted_tracks,
         median(play_count) AS median_play_count
  FROM d GROUP BY week_start, source
),
f AS (SELECT source, track_id, min(run_date) AS first_day FROM d GROUP BY source, track_id),
n AS (
  SELECT CAST(date_trunc('week', first_day) AS DATE) AS week_start, source, count(*) AS new_tracks
  FROM f GROUP BY 1, 2
)
SELECT c.week_start, c.source, c.charted_tracks, coalesce(n.new_tracks, 0) AS new_tracks,
       c.chart_rows, CAST(c.median_play_count AS DOUBLE) AS median_play_count
FROM c LEFT JOIN n ON n.week_start = c.week_start AND n.source IS NOT DISTINCT FROM c.source
"""

_RAWS = """
SELECT 'tracks' AS entity, * FROM raw_tracks
UNION ALL SELECT 'artists', * FROM raw_artists
UNION ALL SELECT 'audio_features', * FROM raw_audio_features
"""

REPEATED_RAW_ROWS_SQL = f"""
SELECT entity, run_date, ingest_seq, count(*) AS copies FROM ({_RAWS})
GROUP BY entity, run_date, ingest_seq, loaded_at, raw_data HAVING count(*) > 1
"""

LATE_LOADED_DAYS_SQL = f"""
WITH s AS (SELECT entity, run_date, max(loaded_at) AS loaded_at FROM ({_RAWS}) GROUP BY ALL),
o AS (
  SELECT a.entity, a.run_date, a.loaded_at, count(b.run_date) AS later_days_overtaken
  FROM s a JOIN s b ON a.entity = b.entity AND b.run_date > a.run_date AND b.loaded_at < a.loaded_at
  GROUP BY ALL
)
SELECT entity, run_date, loaded_at, date_diff('day', run_date, loaded_at::DATE) AS lag_days,
       later_days_overtaken
FROM o
"""

RUN_SUMMARY_SQL = f"""
SELECT run_date, entity, raw_data->>'$.source' AS source, count(*) AS records
FROM ({_RAWS}) GROUP BY ALL
"""

SCAN_RAW_TABLES_SQL = f"""
SELECT entity, run_date, count(*) AS rows, count(DISTINCT ingest_seq) AS distinct_records,
       max(loaded_at) AS loaded_at,
       count(*) FILTER (WHERE json_valid(raw_data) IS NOT TRUE
                        OR json_type(raw_data::JSON) <> 'OBJECT') AS parse_failures
FROM ({_RAWS}) GROUP BY ALL
"""

RELEASE_DATE_AUDIT_SQL = f"""
WITH parsed AS ({PARSED_TRACKS_SQL}),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY loaded_at DESC, ingest_seq) AS rn
    FROM parsed WHERE track_id IS NOT NULL AND track_name IS NOT NULL
  ) WHERE rn = 1
),
staged AS (SELECT s.source, k.release_text, s.release_date FROM kept k
           JOIN ({STG_TRACKS_SQL}) s USING (track_id))
SELECT source,
       CASE WHEN release_text IS NULL THEN 'missing' WHEN release_date IS NULL THEN 'invalid'
            WHEN length(release_text) = 4 THEN 'year' WHEN length(release_text) = 7 THEN 'month'
            ELSE 'day' END AS date_class,
       count(*) AS tracks
FROM staged GROUP BY ALL
"""

ARTIST_ID_BRIDGE_SQL = f"""
SELECT lower(trim(primary_artist_name)) AS artist_name_key, source,
       count(DISTINCT primary_artist_id) AS artist_ids, count(DISTINCT track_id) AS tracks,
       count(*) AS rows
FROM ({PARSED_TRACKS_SQL}) WHERE primary_artist_name IS NOT NULL GROUP BY ALL
"""

ARTIST_NAME_VARIANTS_SQL = f"""
WITH n AS (
  SELECT lower(trim(primary_artist_name)) AS artist_name_key, primary_artist_name, count(*) AS n
  FROM ({PARSED_TRACKS_SQL}) WHERE primary_artist_name IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_name_key ORDER BY n DESC,
                                   primary_artist_name) AS rk FROM n)
SELECT artist_name_key, count(*) AS spellings, sum(n)::BIGINT AS rows,
       max(CASE WHEN rk = 1 THEN primary_artist_name END) AS most_common
FROM r GROUP BY artist_name_key HAVING count(*) >= 2
"""

TRACK_ARTIST_AS_OF_SQL = f"""
SELECT t.track_id, t.run_date, t.artist_name_key, d.artist_surrogate_key, d.listener_count,
       d.follower_count
FROM ({STG_TRACKS_SQL}) t
LEFT JOIN ({DIM_ARTISTS_HISTORY_SQL}) d
  ON d.artist_name_key = t.artist_name_key AND d.valid_from <= t.run_date
 AND (d.valid_to IS NULL OR d.valid_to > t.run_date)
"""

GENRE_SHARE_BY_DAY_SQL = f"""
WITH t AS (SELECT track_id, run_date, lower(trim(primary_artist_name)) AS k FROM ({_DAILY_TRACKS})),
m AS (
  SELECT t.track_id, t.run_date, coalesce(d.primary_genre, 'No Artist') AS genre
  FROM t LEFT JOIN ({DIM_ARTISTS_HISTORY_SQL}) d
    ON d.artist_name_key = t.k AND d.valid_from <= t.run_date
   AND (d.valid_to IS NULL OR d.valid_to > t.run_date)
),
g AS (SELECT run_date, genre, count(DISTINCT track_id) AS tracks FROM m GROUP BY ALL),
tot AS (SELECT run_date, count(DISTINCT track_id) AS n FROM t GROUP BY ALL)
SELECT g.run_date, g.genre, g.tracks, g.tracks / tot.n AS share FROM g JOIN tot USING (run_date)
"""

UPSERT_TRACKS_BY_DAY_SQL = f"""
SELECT track_id, track_name, primary_artist_name, popularity, source, run_date FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY run_date DESC, ingest_seq) AS rn
  FROM ({PARSED_TRACKS_SQL}) WHERE track_id IS NOT NULL AND track_name IS NOT NULL
) WHERE rn = 1
"""
