"""Approximate reports against exact brute-force answers over the same rows."""

import math

import pytest
from pyspark.sql import functions as F

from chartflow.operators import analytics, staging
from chartflow.sources.tables import read_table
from folders import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_track_estimates(spark, scale):
    raw = read_table(spark, data_dir(scale), "raw_tracks")
    est = {(r.run_date, r.source): r.distinct_tracks
           for r in analytics.approx_distinct_tracks(raw).collect()}
    exact = {(r.run_date, r.source): r.n for r in staging.parsed_tracks(raw)
             .filter(F.col("track_id").isNotNull()).groupBy("run_date", "source")
             .agg(F.countDistinct("track_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert est[key] == n, key
        else:
            assert abs(est[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_play_count_quantile_ranks(spark, scale):
    stg = staging.stg_tracks(read_table(spark, data_dir(scale), "raw_tracks"))
    got = {r.source: r for r in analytics.play_count_quantiles(stg).collect()}
    values = {}
    for r in stg.filter(F.col("play_count").isNotNull()).select("source", "play_count").collect():
        values.setdefault(r.source, []).append(r.play_count)
    assert got.keys() == values.keys()
    for source, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[source].rows == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            value = getattr(got[source], name)
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks, (source, name)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (source, name)
