"""DuckDB statements of what the provider queries return (test oracles).

Items are addressed by index into each response's list, so arrival order is
(feed_rank, page, fetched_at, response_id, position) exactly as in the Spark
jobs. ``strip`` removes the same Unicode whitespace as Python's ``str.strip``.
"""

_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str) -> str:
    s = _strip(x)
    return f"coalesce(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END, 0)"


def _truthy(j: str) -> str:
    return (f"({j} IS NOT NULL AND json_type({j}) <> 'NULL'"
            f" AND NOT (json_type({j}) = 'VARCHAR' AND ({j}->>'$') = '')"
            f" AND NOT coalesce(json_type({j}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
            f" AND TRY_CAST({j}->>'$' AS DOUBLE) = 0, false)"
            f" AND NOT coalesce(json_type({j}) = 'BOOLEAN' AND {j}->>'$' = 'false', false)"
            f" AND NOT (json_type({j}) = 'ARRAY' AND json_array_length({j}) = 0)"
            f" AND NOT (json_type({j}) = 'OBJECT' AND len(json_keys({j})) = 0))")


CLASSIFIED_SQL = """
WITH r AS (
  SELECT *, lower(trim(provider)) AS prov,
         coalesce(status = 200, false) AND json_valid(body) IS TRUE
           AND CASE WHEN json_valid(body) IS TRUE THEN json_type(body) = 'OBJECT'
                    AND NOT json_exists(body, '$.error') ELSE false END AS usable
  FROM api_responses
)
SELECT r.*, CASE WHEN usable THEN CASE
     WHEN prov = 'lastfm' AND endpoint IN ('chart.gettoptracks', 'tag.gettoptracks')
       THEN json_extract(body, '$.tracks.track')
     WHEN prov = 'lastfm' AND endpoint = 'chart.gettopartists' THEN json_extract(body, '$.artists.artist')
     WHEN prov = 'deezer' THEN json_extract(body, '$.data')
     WHEN prov = 'spotify' AND endpoint = 'search' THEN json_extract(body, '$.tracks.items')
     WHEN prov = 'spotify' AND endpoint = 'playlist' THEN json_extract(body, '$.items')
     WHEN prov = 'spotify' AND endpoint = 'audio_features' THEN json_extract(body, '$.audio_features')
     WHEN prov = 'spotify' AND endpoint = 'artists' THEN json_extract(body, '$.artists')
  END END AS arr
FROM r
"""

ITEMS_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}),
e AS (
  SELECT c.*, i AS position, json_extract(arr, '$[' || i || ']') AS entry
  FROM c, range(CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr)::BIGINT ELSE 0 END) t(i)
),
it AS (
  SELECT *, CASE WHEN prov = 'spotify' AND endpoint = 'playlist'
                 THEN json_extract(entry, '$.track') ELSE entry END AS item
  FROM e
)
SELECT response_id, prov AS provider, endpoint, run_date, feed_rank, page, fetched_at,
       position::INTEGER AS position, item
FROM it WHERE item IS NOT NULL AND json_type(item) <> 'NULL'
"""

UNWRAP_RESPONSES_SQL = f"""
SELECT response_id, provider, endpoint, run_date, feed_rank, page, fetched_at, position,
       item::VARCHAR AS item FROM ({ITEMS_SQL})
"""

RESPONSE_HEALTH_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}),
n AS (SELECT response_id, count(*) AS n FROM ({ITEMS_SQL}) GROUP BY response_id),
k AS (SELECT c.prov, c.endpoint,
             CASE WHEN NOT c.usable THEN 'error' WHEN coalesce(n.n, 0) = 0 THEN 'empty'
                  ELSE 'ok' END AS cls, coalesce(n.n, 0) AS items
      FROM c LEFT JOIN n USING (response_id))
SELECT prov AS provider, endpoint, count(*) AS responses,
       count(*) FILTER (WHERE cls = 'ok') AS ok_count,
       count(*) FILTER (WHERE cls = 'empty') AS empty_count,
       count(*) FILTER (WHERE cls = 'error') AS error_count,
       coalesce(sum(items) FILTER (WHERE cls = 'ok'), 0)::BIGINT AS items
FROM k GROUP BY ALL
"""

REPEATED_FETCHES_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY prov, endpoint, feed_rank, page, run_date
                                  ORDER BY fetched_at DESC, response_id DESC) AS rk FROM c)
SELECT prov AS provider, endpoint, feed_rank, page, run_date, count(*) AS attempts,
       count(*) FILTER (WHERE NOT usable) AS error_attempts,
       max(CASE WHEN rk = 1 THEN status END) AS last_status,
       bool_or(rk = 1 AND usable) AS last_ok
FROM r GROUP BY ALL HAVING count(*) > 1
"""

_ORDER = "feed_rank, page, fetched_at, response_id, position"


def _first(rows: str, key: str) -> str:
    return f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_date, {key}
                ORDER BY {_ORDER}) AS rk FROM ({rows})) WHERE rk = 1"""


_LASTFM_TRACK_ROWS = f"""
SELECT run_date, {_ORDER},
  coalesce(nullif({_strip("item->>'$.mbid'")}, ''),
           'lfm:' || lower({_strip("coalesce(item->>'$.artist.name', '')")}) || ':'
           || lower({_strip("coalesce(item->>'$.name', '')")})) AS track_id,
  CASE WHEN NOT json_exists(item, '$.name') THEN '' ELSE item->>'$.name' END AS track_name,
  {_num("item->>'$.duration'")} AS duration_ms, false AS explicit,
  {_num("item->>'$.playcount'")} AS popularity,
  nullif({_strip("item->>'$.artist.mbid'")}, '') AS primary_artist_id,
  coalesce(item->>'$.artist.name', '') AS primary_artist_name
FROM ({ITEMS_SQL}) WHERE provider = 'lastfm' AND endpoint = 'chart.gettoptracks'
"""

LASTFM_TRACKS_ROWS_SQL = _first(_LASTFM_TRACK_ROWS, "track_id")

LASTFM_TRACKS_SQL = f"""
SELECT run_date, track_id, track_name, duration_ms, explicit, popularity, primary_artist_id,
       primary_artist_name,
       CASE WHEN primary_artist_id IS NULL THEN []::VARCHAR[] ELSE [primary_artist_id] END
         AS all_artist_ids,
       'lastfm' AS source
FROM ({LASTFM_TRACKS_ROWS_SQL})
"""

LASTFM_ARTISTS_KEPT_SQL = f"""
WITH chart AS (
  SELECT run_date, 0 AS part, {_ORDER},
    coalesce(nullif({_strip("item->>'$.mbid'")}, ''),
             'lfm:' || lower({_strip("coalesce(item->>'$.name', '')")})) AS artist_id,
    CASE WHEN NOT json_exists(item, '$.name') THEN '' ELSE item->>'$.name' END AS artist_name,
    {_num("item->>'$.playcount'")} AS popularity, {_num("item->>'$.listeners'")} AS followers
  FROM ({ITEMS_SQL}) WHERE provider = 'lastfm' AND endpoint = 'chart.gettopartists'
),
stubs AS (
  SELECT run_date, 1 AS part, {_ORDER},
    coalesce(primary_artist_id, 'lfm:' || lower({_strip("primary_artist_name")})) AS artist_id,
    primary_artist_name AS artist_name, 0 AS popularity, 0 AS followers
  FROM ({LASTFM_TRACKS_ROWS_SQL}) WHERE primary_artist_name <> ''
),
allrows AS (SELECT * FROM chart UNION ALL SELECT * FROM stubs),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_date, artist_id
                                        ORDER BY part, {_ORDER}) AS rk
           FROM allrows WHERE artist_id IS NOT NULL AND artist_id <> '')
SELECT run_date, artist_id, artist_name, []::VARCHAR[] AS genres, popularity::BIGINT AS popularity,
       followers::BIGINT AS followers, NULL::VARCHAR AS image_url, 'lastfm' AS source,
       part = 0 AS from_chart
FROM ranked WHERE rk = 1
"""

_DEEZER_VALID = f"""
SELECT * FROM ({ITEMS_SQL})
WHERE provider = 'deezer' AND {_truthy("json_extract(item, '$.id')")}
  AND {_truthy("json_extract(item, '$.title')")}
"""

_DEEZER_ROWS = f"""
SELECT run_date, endpoint, {_ORDER}, item->>'$.id' AS track_id, item->>'$.title' AS track_name,
  coalesce(TRY_CAST(item->>'$.duration' AS BIGINT), 0) * 1000 AS duration_ms,
  coalesce(TRY_CAST(item->>'$.explicit_lyrics' AS BOOLEAN), false) AS explicit,
  coalesce(TRY_CAST(item->>'$.rank' AS BIGINT), 0) AS popularity,
  item->>'$.album.id' AS album_id, coalesce(item->>'$.album.title', '') AS album_name,
  'album' AS album_type, coalesce(item->>'$.album.release_date', '') AS release_date,
  item->>'$.preview' AS preview_url, item->>'$.artist.id' AS primary_artist_id,
  coalesce(item->>'$.artist.name', '') AS primary_artist_name
FROM ({_DEEZER_VALID})
"""

DEEZER_TRACKS_ROWS_SQL = _first(_DEEZER_ROWS, "track_id")

DEEZER_TRACKS_SQL = f"""
SELECT run_date, track_id, track_name, duration_ms, explicit, popularity, album_id, album_name,
       album_type, release_date, preview_url, primary_artist_id, primary_artist_name,
       CASE WHEN primary_artist_id IS NULL THEN []::VARCHAR[] ELSE [primary_artist_id] END
         AS all_artist_ids,
       'deezer' AS source
FROM ({DEEZER_TRACKS_ROWS_SQL})
"""

DEEZER_ARTISTS_SQL = f"""
SELECT run_date, primary_artist_id AS artist_id, primary_artist_name AS artist_name,
       []::VARCHAR[] AS genres, 0::BIGINT AS popularity, 0::BIGINT AS followers,
       NULL::VARCHAR AS image_url, 'deezer' AS source
FROM (
  SELECT run_date, primary_artist_id, primary_artist_name,
         row_number() OVER (PARTITION BY run_date, primary_artist_id ORDER BY {_ORDER}) AS first_seen
  FROM ({DEEZER_TRACKS_ROWS_SQL}) WHERE primary_artist_id <> ''
) WHERE first_seen = 1 AND primary_artist_name <> ''
"""

_SPOTIFY_VALID = f"""
SELECT * FROM ({ITEMS_SQL})
WHERE provider = 'spotify' AND endpoint IN ('search', 'playlist')
  AND {_truthy("json_extract(item, '$.id')")} AND {_truthy("json_extract(item, '$.name')")}
  AND {_truthy("json_extract(item, '$.artists')")} AND {_truthy("json_extract(item, '$.album')")}
  AND {_truthy("json_extract(item, '$.duration_ms')")}
  AND {_truthy("json_extract(item, '$.popularity')")}
"""

SPOTIFY_TRACKS_ROWS_SQL = _first(f"""
SELECT run_date, {_ORDER}, item->>'$.id' AS track_id, item->>'$.name' AS track_name,
  TRY_CAST(item->>'$.duration_ms' AS BIGINT) AS duration_ms,
  coalesce(TRY_CAST(item->>'$.explicit' AS BOOLEAN), false) AS explicit,
  TRY_CAST(item->>'$.popularity' AS BIGINT) AS popularity,
  TRY_CAST(item->>'$.track_number' AS BIGINT) AS track_number,
  item->>'$.preview_url' AS preview_url, item->>'$.album.id' AS album_id,
  item->>'$.album.name' AS album_name, item->>'$.album.album_type' AS album_type,
  item->>'$.album.release_date' AS release_date,
  item->>'$.artists[0].id' AS primary_artist_id, item->>'$.artists[0].name' AS primary_artist_name,
  list_transform(range(json_array_length(json_extract(item, '$.artists'))::BIGINT),
                 lambda i: json_extract_string(item, '$.artists[' || i || '].id')) AS all_artist_ids
FROM ({_SPOTIFY_VALID})""", "track_id")

SPOTIFY_TRACKS_SQL = f"""
SELECT run_date, track_id, track_name, duration_ms, explicit, popularity, track_number, preview_url,
       album_id, album_name, album_type, release_date, primary_artist_id, primary_artist_name,
       all_artist_ids, 'spotify' AS source
FROM ({SPOTIFY_TRACKS_ROWS_SQL})
"""

SPOTIFY_ARTIST_IDS_SQL = f"""
SELECT DISTINCT run_date, artist_id FROM (
  SELECT run_date, primary_artist_id AS artist_id FROM ({SPOTIFY_TRACKS_ROWS_SQL})
  UNION ALL
  SELECT run_date, unnest(all_artist_ids) AS artist_id FROM ({SPOTIFY_TRACKS_ROWS_SQL})
) WHERE artist_id IS NOT NULL AND artist_id <> ''
"""

SPOTIFY_ARTISTS_SQL = f"""
SELECT run_date, artist_id, artist_name, genres, popularity, followers, image_url, source FROM (
  SELECT i.run_date, i.item->>'$.id' AS artist_id, i.item->>'$.name' AS artist_name,
    coalesce(from_json(json_extract(i.item, '$.genres'), '["VARCHAR"]'), []::VARCHAR[]) AS genres,
    TRY_CAST(i.item->>'$.popularity' AS BIGINT) AS popularity,
    coalesce(TRY_CAST(i.item->>'$.followers.total' AS BIGINT), 0) AS followers,
    i.item->>'$.images[0].url' AS image_url, 'spotify' AS source,
    row_number() OVER (PARTITION BY i.run_date, i.item->>'$.id'
                       ORDER BY i.feed_rank, i.page, i.fetched_at, i.response_id, i.position) AS rk
  FROM ({ITEMS_SQL}) i
  JOIN ({SPOTIFY_ARTIST_IDS_SQL}) w ON w.run_date = i.run_date AND w.artist_id = i.item->>'$.id'
  WHERE i.provider = 'spotify' AND i.endpoint = 'artists'
) WHERE rk = 1
"""

_AUDIO = ["danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness",
          "liveness", "valence", "tempo"]
_CODES = ["duration_ms", "time_signature", "key", "mode"]

SPOTIFY_FEATURES_SQL = f"""
SELECT run_date, track_id, {", ".join(_AUDIO + _CODES)}, source FROM (
  SELECT i.run_date, i.item->>'$.id' AS track_id,
    {", ".join(f"TRY_CAST(i.item->>'$.{c}' AS DOUBLE) AS {c}" for c in _AUDIO)},
    {", ".join(f"TRY_CAST(i.item->>'$.{c}' AS BIGINT) AS {c}" for c in _CODES)},
    'spotify' AS source,
    row_number() OVER (PARTITION BY i.run_date, i.item->>'$.id'
                       ORDER BY i.feed_rank, i.page, i.fetched_at, i.response_id, i.position) AS rk
  FROM ({ITEMS_SQL}) i
  WHERE i.provider = 'spotify' AND i.endpoint = 'audio_features'
    AND EXISTS (SELECT 1 FROM ({SPOTIFY_TRACKS_ROWS_SQL}) t
                WHERE t.run_date = i.run_date AND t.track_id = i.item->>'$.id')
) WHERE rk = 1
"""

PLACEHOLDER_FEATURES_SQL = f"""
SELECT run_date, track_id, duration_ms, 'lastfm' AS source, NULL::DOUBLE AS danceability,
       NULL::DOUBLE AS energy, NULL::DOUBLE AS tempo, NULL::BIGINT AS mode, NULL::DOUBLE AS bpm,
       NULL::BOOLEAN AS explicit, NULL::BIGINT AS rank
FROM ({LASTFM_TRACKS_ROWS_SQL})
UNION ALL
SELECT run_date, track_id, duration_ms, 'deezer', NULL, NULL, NULL, NULL, NULL, explicit, popularity
FROM ({DEEZER_TRACKS_ROWS_SQL})
"""

CHECK_MIN_ROWS_SQL = f"""
WITH d AS (SELECT DISTINCT run_date FROM api_responses WHERE lower(trim(provider)) = 'deezer'),
n AS (SELECT run_date, count(*) AS n FROM ({DEEZER_TRACKS_ROWS_SQL}) GROUP BY run_date)
SELECT d.run_date, coalesce(n.n, 0) AS unique_tracks, coalesce(n.n, 0) >= 50 AS passed
FROM d LEFT JOIN n USING (run_date)
"""

DEEZER_FEED_OVERLAP_SQL = f"""
WITH v AS ({_DEEZER_ROWS}),
f AS (SELECT run_date, track_id, endpoint AS first_endpoint FROM ({_first(_DEEZER_ROWS, "track_id")})),
per AS (SELECT run_date, endpoint, count(*) AS items, count(DISTINCT track_id) AS unique_tracks
        FROM v GROUP BY ALL),
ids AS (SELECT DISTINCT v.run_date, v.endpoint, v.track_id, f.first_endpoint
        FROM v JOIN f USING (run_date, track_id))
SELECT per.run_date, per.endpoint, per.items, per.unique_tracks,
       count(*) FILTER (WHERE ids.endpoint = ids.first_endpoint) AS kept,
       count(*) FILTER (WHERE ids.endpoint <> ids.first_endpoint) AS shadowed
FROM per JOIN ids USING (run_date, endpoint) GROUP BY ALL
"""


LASTFM_ARTISTS_SQL = f"""
SELECT run_date, artist_id, artist_name, genres, popularity, followers, image_url, source
FROM ({LASTFM_ARTISTS_KEPT_SQL})
"""

INGEST_FUNNEL_SQL = f"""
WITH i AS (SELECT *, CASE
    WHEN provider = 'lastfm' AND endpoint = 'chart.gettoptracks' THEN 'tracks'
    WHEN provider = 'lastfm' AND endpoint = 'chart.gettopartists' THEN 'artists'
    WHEN provider = 'deezer' THEN 'tracks'
    WHEN provider = 'spotify' AND endpoint IN ('search', 'playlist') THEN 'tracks'
    WHEN provider = 'spotify' AND endpoint = 'artists' THEN 'artists'
    WHEN provider = 'spotify' AND endpoint = 'audio_features' THEN 'audio_features' END AS entity
  FROM ({ITEMS_SQL})),
raw AS (SELECT run_date, provider, entity, count(*) AS raw_items FROM i
        WHERE entity IS NOT NULL GROUP BY ALL),
valid AS (
  SELECT run_date, 'lastfm' AS provider, 'tracks' AS entity, count(*) AS n
  FROM ({_LASTFM_TRACK_ROWS}) WHERE track_id <> '' GROUP BY ALL
  UNION ALL SELECT run_date, 'lastfm', 'artists', count(*) FROM i
  WHERE provider = 'lastfm' AND endpoint = 'chart.gettopartists' GROUP BY ALL
  UNION ALL SELECT run_date, 'deezer', 'tracks', count(*) FROM ({_DEEZER_VALID}) GROUP BY ALL
  UNION ALL SELECT run_date, 'spotify', 'tracks', count(*) FROM ({_SPOTIFY_VALID}) GROUP BY ALL
  UNION ALL SELECT i.run_date, 'spotify', 'artists', count(*) FROM i
  WHERE i.provider = 'spotify' AND i.endpoint = 'artists' AND EXISTS (
    SELECT 1 FROM ({SPOTIFY_ARTIST_IDS_SQL}) w
    WHERE w.run_date = i.run_date AND w.artist_id = i.item->>'$.id') GROUP BY ALL
  UNION ALL SELECT i.run_date, 'spotify', 'audio_features', count(*) FROM i
  WHERE i.provider = 'spotify' AND i.endpoint = 'audio_features' AND EXISTS (
    SELECT 1 FROM ({SPOTIFY_TRACKS_ROWS_SQL}) t
    WHERE t.run_date = i.run_date AND t.track_id = i.item->>'$.id') GROUP BY ALL
),
uniq AS (
  SELECT run_date, 'lastfm' AS provider, 'tracks' AS entity, count(*) AS n
  FROM ({LASTFM_TRACKS_ROWS_SQL}) GROUP BY ALL
  UNION ALL SELECT run_date, 'lastfm', 'artists', count(*) FROM ({LASTFM_ARTISTS_KEPT_SQL})
  WHERE from_chart GROUP BY ALL
  UNION ALL SELECT run_date, 'deezer', 'tracks', count(*) FROM ({DEEZER_TRACKS_ROWS_SQL}) GROUP BY ALL
  UNION ALL SELECT run_date, 'spotify', 'tracks', count(*) FROM ({SPOTIFY_TRACKS_ROWS_SQL}) GROUP BY ALL
  UNION ALL SELECT run_date, 'spotify', 'artists', count(*) FROM ({SPOTIFY_ARTISTS_SQL}) GROUP BY ALL
  UNION ALL SELECT run_date, 'spotify', 'audio_features', count(*) FROM ({SPOTIFY_FEATURES_SQL})
  GROUP BY ALL
)
SELECT r.run_date, r.provider, r.entity, r.raw_items, coalesce(v.n, 0) AS valid_items,
       coalesce(u.n, 0) AS unique_records
FROM raw r LEFT JOIN valid v USING (run_date, provider, entity)
LEFT JOIN uniq u USING (run_date, provider, entity)
"""
