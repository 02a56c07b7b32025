"""Small raw tables built row by row for tests (all names and values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from chartflow.schemas import RAW_TABLE

DAY1 = dt.date(2024, 6, 1)


def day(n: int) -> dt.date:
    return DAY1 + dt.timedelta(days=n - 1)


def raw_rows(spark, rows):
    """rows: (record dict or JSON text, run day number, ingest_seq[, load day number])."""
    out = []
    for row in rows:
        record, run, seq = row[0], row[1], row[2]
        loaded = row[3] if len(row) > 3 else run
        text = record if isinstance(record, str) else json.dumps(record)
        out.append((text, dt.datetime.combine(day(loaded), dt.time(6, 0)), day(run), seq))
    return spark.createDataFrame(out, RAW_TABLE)


def track(track_id, name="Song", artist="Nova", **extra):
    rec = {"track_id": track_id, "track_name": name, "primary_artist_name": artist,
           "primary_artist_id": "a1", "duration_ms": 200000, "popularity": 50,
           "source": "spotify", "ingested_at": "2024-06-01"}
    rec.update(extra)
    return rec


def artist(name, listeners, followers=5, genres=(), **extra):
    rec = {"artist_id": "id-" + name.strip().lower(), "artist_name": name,
           "genres": list(genres), "popularity": listeners, "followers": followers,
           "source": "lastfm", "ingested_at": "2024-06-01"}
    rec.update(extra)
    return rec
