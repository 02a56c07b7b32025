"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ["raw_tracks", "raw_artists", "raw_audio_features", "api_responses", "landed_files"]


def duckdb_rows(sql: str, folder: str, columns: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 9)
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def normalised(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _numbers_as_values(v):
    """JSON numbers compare by value: 120.0 and 120 are the same number."""
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, list):
        return [_numbers_as_values(x) for x in v]
    if isinstance(v, dict):
        return {k: _numbers_as_values(x) for k, x in v.items()}
    return v


def _json_canonical(rows, columns, json_column):
    if json_column is None:
        return rows
    i = columns.index(json_column)
    return [tuple(json.dumps(_numbers_as_values(json.loads(v)), sort_keys=True)
                  if k == i and v is not None else v for k, v in enumerate(r)) for r in rows]


def assert_same(df, sql: str, folder: str, columns: list[str] | None = None,
                json_column: str | None = None):
    columns = columns or df.columns
    got_rows = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    got = normalised(_json_canonical(got_rows, columns, json_column))
    want = normalised(_json_canonical(duckdb_rows(sql, folder, columns), columns, json_column))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
