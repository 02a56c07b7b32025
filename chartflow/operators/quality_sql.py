"""DuckDB statements of what the quality checks return (test oracles)."""

from chartflow.operators import quality
from chartflow.operators.dimension_sql import DIM_ARTISTS_HISTORY_SQL
from chartflow.operators.marts_sql import FCT_AUDIO_FEATURES_SQL, MART_AUDIO_TRENDS_SQL
from chartflow.operators.staging_sql import (STG_ARTISTS_SQL, STG_AUDIO_FEATURES_SQL,
                                             STG_TRACKS_SQL)

MODELS_SQL = {
    "stg_tracks": STG_TRACKS_SQL,
    "stg_artists": STG_ARTISTS_SQL,
    "stg_audio_features": STG_AUDIO_FEATURES_SQL,
    "dim_artists": DIM_ARTISTS_HISTORY_SQL,
    "fct_audio_features": FCT_AUDIO_FEATURES_SQL,
    "mart_audio_trends": MART_AUDIO_TRENDS_SQL,
}

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures "
    f"FROM ({MODELS_SQL[m]})"
    for m, cols in quality.NOT_NULL for c in cols)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{','.join(k)}' AS key_columns, "
    f"concat_ws('|', {', '.join(f'{c}::VARCHAR' for c in k)}) AS key_value, count(*) AS occurrences "
    f"FROM ({MODELS_SQL[m]}) WHERE {' AND '.join(f'{c} IS NOT NULL' for c in k)} "
    f"GROUP BY ALL HAVING count(*) > 1"
    for m, k in quality.UNIQUE)

CHECK_RANGE_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, track_id, {c}::DOUBLE AS value "
    f"FROM ({MODELS_SQL[m]}) WHERE {c} IS NOT NULL AND NOT ({c} BETWEEN {lo} AND {hi})"
    for m, c, lo, hi in quality.RANGES)

CHECK_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, {c}::VARCHAR AS value, count(*) AS rows "
    f"FROM ({MODELS_SQL[m]}) WHERE {c} IS NOT NULL AND {c}::VARCHAR NOT IN "
    f"({', '.join(repr(v) for v in allowed)}) GROUP BY ALL"
    for m, c, allowed in quality.ACCEPTED)

CHECK_RELATIONSHIP_SQL = f"""
SELECT 'fct_artist' AS relationship, t.artist_name_key AS child_key, count(*) AS orphan_rows
FROM ({STG_TRACKS_SQL}) t
WHERE t.artist_name_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({DIM_ARTISTS_HISTORY_SQL}) d WHERE d.is_current AND d.artist_name_key = t.artist_name_key)
GROUP BY ALL
UNION ALL
SELECT 'features_track', f.track_id, count(*)
FROM ({STG_AUDIO_FEATURES_SQL}) f
WHERE f.track_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({STG_TRACKS_SQL}) t WHERE t.track_id = f.track_id)
GROUP BY ALL
"""

_CATALOGUE = " UNION ALL ".join(
    [f"SELECT '{m}' AS model, 'not_null' AS check_type, '{c}' AS column_name"
     for m, cols in quality.NOT_NULL for c in cols]
    + [f"SELECT '{m}', 'unique', '{','.join(k)}'" for m, k in quality.UNIQUE]
    + [f"SELECT '{m}', 'accepted_range', '{c}'" for m, c, _, _ in quality.RANGES]
    + [f"SELECT '{m}', 'accepted_values', '{c}'" for m, c, _ in quality.ACCEPTED]
    + [f"SELECT '{m}', 'relationship', '{r}'" for m, r in quality.RELATIONSHIPS])

QUALITY_REPORT_SQL = f"""
WITH failures AS (
  SELECT model, 'not_null' AS check_type, column_name, failures FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL SELECT model, 'unique', key_columns, count(*) FROM ({CHECK_UNIQUE_SQL}) GROUP BY ALL
  UNION ALL SELECT model, 'accepted_range', column_name, count(*) FROM ({CHECK_RANGE_SQL}) GROUP BY ALL
  UNION ALL SELECT model, 'accepted_values', column_name, sum(rows) FROM ({CHECK_VALUES_SQL}) GROUP BY ALL
  UNION ALL SELECT CASE relationship WHEN 'fct_artist' THEN 'fct_audio_features'
                   ELSE 'stg_audio_features' END, 'relationship', relationship, sum(orphan_rows)
            FROM ({CHECK_RELATIONSHIP_SQL}) GROUP BY ALL
)
SELECT c.model, c.check_type, c.column_name, coalesce(sum(f.failures), 0)::BIGINT AS failures,
       coalesce(sum(f.failures), 0) = 0 AS passed
FROM ({_CATALOGUE}) c LEFT JOIN failures f USING (model, check_type, column_name)
GROUP BY ALL
"""
