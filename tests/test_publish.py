"""Publishing: views and stored tables read back equal to the relations they publish."""

import datetime as dt

from chartflow.plans import pipeline
from chartflow.plans.model import Model
from chartflow.session import run_folder
from folders import data_dir

BUILD_TS = dt.datetime(2024, 7, 1, 6)


def rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_published_tables_read_back_as_built_and_republish_keeps_readers_whole(spark):
    root = data_dir("sf0.001")
    warehouse = run_folder(spark, "test_publish")
    first = pipeline.publish(spark, Model(spark, root, build_ts=BUILD_TS), warehouse)
    model = Model(spark, root, build_ts=BUILD_TS)
    assert rows(spark.table("stg_tracks")) == rows(model.stg_tracks)
    assert rows(spark.table("dim_artists")) == rows(model.dim_artists)
    assert rows(spark.table("fct_audio_features")) == rows(model.fct_audio_features)
    mart = rows(spark.table("mart_audio_trends"))
    assert mart and mart == rows(first["mart_audio_trends"])
    second = pipeline.publish(spark, Model(spark, root, build_ts=BUILD_TS), warehouse)
    assert rows(second["mart_audio_trends"]) == mart
    assert rows(first["fct_audio_features"]) == rows(spark.table("fct_audio_features"))
    assert set(first["fct_audio_features"].inputFiles()).isdisjoint(
        second["fct_audio_features"].inputFiles())
