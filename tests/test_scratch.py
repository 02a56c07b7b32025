"""Intermediate tables: deleted once a result is stored, and built only when something reads them."""

import os

from builders import artist, raw_rows, track

from chartflow.operators import quality
from chartflow.plans.model import Model, StoredTables
from chartflow.session import run_folder
from chartflow.sources.scratch import settled, stage


def test_what_was_staged_for_a_result_goes_once_it_is_stored(spark):
    before = stage(spark.range(5), "before")
    paths = []

    def build():
        first = stage(before.filter("id > 1"), "first")
        inner = settled(lambda: stage(first, "deeper").filter("id > 2"), "inner")
        paths.extend(os.path.dirname(df.inputFiles()[0]).removeprefix("file:") for df in (first, inner))
        assert all(map(os.path.exists, paths))
        return inner

    assert sorted(r.id for r in settled(build, "result").collect()) == [3, 4]
    assert not any(map(os.path.exists, paths))
    assert before.count() == 5


def test_staged_texts_take_less_room_than_by_default(spark):
    texts = spark.range(20000).selectExpr("concat_ws(' ', id, sha2(string(id), 256), id * 7) AS text").coalesce(1)
    default = run_folder(spark, "default")
    texts.write.parquet(default)
    sizes = [sum(os.path.getsize(path.removeprefix("file://")) for path in df.inputFiles())
             for df in (stage(texts, "texts"), spark.read.parquet(default))]
    assert sizes[0] < 0.8 * sizes[1]


def test_checks_build_only_the_tables_they_read(spark):
    raw = {"raw_tracks": raw_rows(spark, [(track("t1"), 1, 0)]), "raw_artists": raw_rows(spark, [(artist("Nova", 1), 1, 0)]),
           "raw_audio_features": raw_rows(spark, [({"track_id": "t2"}, 1, 0)])}
    tables = StoredTables(Model(spark, "unused", raw=raw))
    assert quality.check_relationship(tables).count() == 1
    assert set(tables._stored) == {"stg_tracks", "stg_audio_features", "dim_artists"}
    assert len(quality.quality_report(spark, tables).collect()) == 34
    assert set(tables._stored) == set(StoredTables.NAMES)
