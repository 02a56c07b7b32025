"""Exact medians per group against a brute-force median of the same rows."""

import statistics

from pyspark.sql import functions as F

from chartflow.operators.analytics import exact_medians


def test_exact_medians_match_brute_force(spark):
    # One hot group holds most rows; others are odd, even, single, all-NULL or a NULL key.
    rows = [("hot", i % 97, i) for i in range(3000)]
    rows += [("odd", v, i) for i, v in enumerate([5, 1, 9])]
    rows += [("even", v, i) for i, v in enumerate([4, 10, 2, 8])]
    rows += [("one", 7, 0), ("nulls", None, 0), ("nulls", None, 1)]
    rows += [(None, v, i) for i, v in enumerate([3, 3, 6, None])]
    df = spark.createDataFrame(rows, "g string, v long, t long")
    got = {r.g: r.median_v for r in exact_medians(df, ["g"], "v", ["t"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        values = [v for k, v, _ in rows if k == g and v is not None]
        if values:
            want[g] = float(statistics.median(values))
    assert got == want


def test_exact_medians_group_on_several_keys(spark):
    df = spark.range(200).select((F.col("id") % 2).alias("a"), (F.col("id") % 3).alias("b"),
                                 ((F.col("id") * 37) % 101).alias("v"), F.col("id").alias("t"))
    got = {(r.a, r.b): r.median_v for r in exact_medians(df, ["a", "b"], "v", ["t"]).collect()}
    rows = [(i % 2, i % 3, (i * 37) % 101) for i in range(200)]
    want = {k: float(statistics.median([v for a, b, v in rows if (a, b) == k]))
            for k in {(a, b) for a, b, _ in rows}}
    assert got == want
