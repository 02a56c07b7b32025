"""DuckDB statements of what the landing-file queries return (test oracles)."""

_FILES = """
SELECT *, coalesce(json_valid(content), false)
          AND CASE WHEN json_valid(content) IS TRUE THEN json_type(content) = 'ARRAY'
                   ELSE false END AS valid
FROM landed_files
"""

_COUNTED = f"""
SELECT *, CASE WHEN valid THEN json_array_length(content)::BIGINT END AS n FROM ({_FILES})
"""

READ_LANDED_FILES_SQL = f"""
WITH f AS ({_COUNTED}),
bad AS (SELECT DISTINCT entity, run_date FROM f WHERE NOT valid)
SELECT file_path, entity, run_date, i::INTEGER AS position,
       json_extract(content, '$[' || i || ']')::VARCHAR AS record
FROM f, range(coalesce(f.n, 0)) t(i)
WHERE valid AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.entity = f.entity AND b.run_date = f.run_date)
"""

_DAYS = f"""
SELECT run_date, bool_and(valid)
       AND count(DISTINCT entity) FILTER (WHERE entity IN ('tracks', 'artists', 'audio_features')) = 3
       AS loadable
FROM ({_FILES}) GROUP BY run_date
"""

LANDING_FILE_AUDIT_SQL = f"""
SELECT f.run_date, f.entity, count(*) AS files, count(*) FILTER (WHERE NOT valid) AS invalid,
       count(*) FILTER (WHERE valid AND n = 0) AS empty,
       coalesce(sum(n) FILTER (WHERE valid), 0)::BIGINT AS records,
       count(*) FILTER (WHERE modified_at::DATE > f.run_date) AS late, d.loadable
FROM ({_COUNTED}) f JOIN ({_DAYS}) d USING (run_date) GROUP BY ALL
"""

LOAD_RAW_DAY_SQL = f"""
SELECT f.run_date, f.entity, coalesce(sum(n), 0)::BIGINT AS records
FROM ({_COUNTED}) f JOIN ({_DAYS}) d USING (run_date)
WHERE d.loadable AND f.entity IN ('tracks', 'artists', 'audio_features')
GROUP BY ALL
"""

# The raw tables after loading every loadable day: days and entities that hold rows.
LOADED_DAYS_SQL = f"SELECT * FROM ({LOAD_RAW_DAY_SQL}) WHERE records > 0"
