"""DuckDB statements of what the chart history queries return (test oracles)."""

from chartflow.operators.staging_sql import PARSED_TRACKS_SQL

# The day's record of each track, with a missing source read as Spotify.
_LISTED = f"""
SELECT src AS source, track_id, run_date, popularity FROM (
  SELECT *, coalesce(source, 'spotify') AS src,
         row_number() OVER (PARTITION BY coalesce(source, 'spotify'), track_id, run_date ORDER BY ingest_seq) AS rn
  FROM ({PARSED_TRACKS_SQL}) WHERE track_id IS NOT NULL)
WHERE rn = 1
"""

CHART_RUNS_SQL = f"""
WITH listed AS ({_LISTED}),
days AS (SELECT source, run_date, row_number() OVER (PARTITION BY source ORDER BY run_date) AS day,
                max(run_date) OVER (PARTITION BY source) AS newest
         FROM (SELECT DISTINCT source, run_date FROM listed)),
marked AS (
  SELECT l.*, d.day, d.newest,
         coalesce(d.day - lag(d.day) OVER w, 0) <> 1 AS starts
  FROM listed l JOIN days d USING (source, run_date)
  WINDOW w AS (PARTITION BY l.source, l.track_id ORDER BY d.day)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY source, track_id ORDER BY day) AS run_number FROM marked),
runs AS (
  SELECT source, track_id, run_number, min(run_date) AS first_day, max(run_date) AS last_day,
         count(*) AS chart_days, min(day) AS begin_day, max(day) AS end_day, max(popularity) AS peak_popularity,
         max(run_date) = any_value(newest) AS still_charting
  FROM numbered GROUP BY ALL
)
SELECT r.source, r.track_id, first_day, last_day, chart_days, r.run_number::BIGINT AS run_number,
       begin_day - lag(end_day) OVER (PARTITION BY r.source, r.track_id ORDER BY r.run_number) - 1 AS days_missed,
       peak_popularity, p.peak_day, still_charting
FROM runs r LEFT JOIN (
  SELECT n.source, n.track_id, n.run_number, min(n.run_date) AS peak_day
  FROM numbered n JOIN runs USING (source, track_id, run_number) WHERE n.popularity = peak_popularity GROUP BY ALL
) p ON p.source = r.source AND p.track_id = r.track_id AND p.run_number = r.run_number
"""

BREAKOUT_TRACKS_SQL = f"""
WITH daily AS (
  SELECT track_id, run_date, popularity FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id, run_date ORDER BY ingest_seq) AS rn
    FROM ({PARSED_TRACKS_SQL}) WHERE source = 'lastfm' AND track_id IS NOT NULL AND popularity IS NOT NULL)
  WHERE rn = 1
),
peaks AS (SELECT track_id, run_date, max(popularity) OVER w AS peak, row_number() OVER w AS n
          FROM daily WINDOW w AS (PARTITION BY track_id ORDER BY run_date)),
gains AS (SELECT a.track_id, a.run_date, a.n, b.peak AS previous_peak,
                 (a.peak - b.peak)::DOUBLE / (a.run_date - b.run_date) AS daily_gain
          FROM peaks a JOIN peaks b ON a.track_id = b.track_id AND a.n = b.n + 1),
usual AS (SELECT a.track_id, a.run_date, a.previous_peak, a.daily_gain, median(b.daily_gain) AS usual_gain
          FROM gains a JOIN gains b ON a.track_id = b.track_id AND b.n BETWEEN a.n - 7 AND a.n - 1
          GROUP BY ALL HAVING count(*) >= 3)
SELECT * FROM usual
WHERE daily_gain > 0 AND daily_gain > 5 * usual_gain AND 10 * daily_gain >= previous_peak
"""
