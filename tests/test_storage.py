"""Landing, loading and upserts, checked by reading back what was written."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chartflow.operators import upsert
from chartflow.operators.sequence import dense_positions
from chartflow.schemas import LANDED_FILES
from chartflow.session import run_folder
from chartflow.sources import versioned
from chartflow.sources.versioned import VersionedTable

D1, D2 = dt.date(2024, 6, 1), dt.date(2024, 6, 2)


def landed(spark, files):
    """files: (entity, day, content text); paths and times are made up for the test."""
    rows = [(f"landing/{e}/{d}/{e}-{i:06d}.json", e, d, dt.datetime.combine(d, dt.time(7)), c)
            for i, (e, d, c) in enumerate(files)]
    return spark.createDataFrame(rows, LANDED_FILES)


def day_files(day, tracks='[{"track_id": "t1"}, {"track_id": "t2"}]'):
    return [("tracks", day, tracks), ("artists", day, '[{"artist_name": "Nova"}]'),
            ("audio_features", day, "[]")]


def counts(store):
    return sorted((r.run_date, r.entity, r.records) for r in store.counts().collect())


def test_upsert_replaces_matching_keys_and_rejects_repeats(spark):
    existing = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    incoming = spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int")
    assert sorted(tuple(r) for r in upsert.upsert_by_key(existing, incoming, ["k"]).collect()) == [
        ("a", 1), ("b", 2), ("c", 2)]
    with pytest.raises(ValueError):
        upsert.require_unique_keys(incoming.unionByName(incoming), ["k"])


def test_dense_positions_match_row_number(spark):
    from pyspark.sql import Window

    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 5000).alias("o"))
    got = dense_positions(df, ["g"], ["o"], "pos", partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("o")) - 1)
    assert sorted(tuple(r) for r in got.select("g", "o", "pos").collect()) == sorted(
        tuple(r) for r in want.select("g", "o", "pos").collect())


def test_dense_positions_keep_a_null_group(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2), (None, 2)], "g string, o int")
    got = sorted((r.g or "", r.o, r.pos) for r in dense_positions(df, ["g"], ["o"], "pos").collect())
    assert got == [("", 1, 0), ("", 2, 1), ("", 3, 2), ("a", 2, 0)]


def test_positions_over_all_rows_do_not_shuffle_them_again(spark):
    placed = dense_positions(spark.range(0, 100).select((99 - F.col("id")).alias("o")), [], ["o"], "pos")
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert all(r.o == r.pos for r in placed.collect())


def test_an_unreadable_version_log_is_not_an_empty_table(spark, monkeypatch):
    table = VersionedTable(spark, run_folder(spark, "test_versions"))
    assert table.latest() is None
    table.commit(spark.range(3))
    monkeypatch.setattr(versioned, "LOG_SCHEMA", "version no_such_type")
    with pytest.raises(Exception):
        table.commit(spark.range(4))
    monkeypatch.undo()
    assert table.read().count() == 3
    table.commit(spark.range(5))
    assert table.latest()[0] == 2 and table.read().count() == 5
