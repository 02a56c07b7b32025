"""Column expressions on small hand-written inputs, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from chartflow.functions import expressions as X


def one_column(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_safe_int(spark):
    df = one_column(spark, ["215", " 12 ", "12.5", "", None, "-7", "+3", "9" * 30], "string")
    got = [r[0] for r in df.select(X.safe_int("v")).collect()]
    assert got == [215, 12, 0, 0, 0, -7, 3, 0]


def test_fallback_id(spark):
    df = spark.createDataFrame(
        [("", "Glow", " Nova "), (None, "Glow", None), (" abc ", "x", "y"), ("\t", "A\tB", "C")],
        "mbid string, track string, artist string")
    got = [r[0] for r in df.select(X.fallback_id("mbid", "artist", "track")).collect()]
    assert got == ["lfm:nova:glow", "lfm::glow", "abc", "lfm:c:a\tb"]


def test_durations(spark):
    df = spark.createDataFrame([("lastfm", 215), ("lastfm", None), ("spotify", 60300),
                                (None, 1000), ("deezer", None)], "s string, d bigint")
    rows = df.select(X.duration_in_ms("s", "d").alias("ms")).select(
        "ms", X.duration_minutes("ms")).collect()
    assert [tuple(r) for r in rows] == [(215000, 3.58), (0, 0.0), (60300, 1.01), (1000, 0.02),
                                        (None, None)]


def test_popularity_normalised(spark):
    df = spark.createDataFrame(
        [("lastfm", 0), ("lastfm", 1000), ("lastfm", 1000000), ("lastfm", 3000000000),
         ("lastfm", None), ("deezer", 850000), (None, 55)], "s string, p bigint")
    got = [r[0] for r in df.select(
        X.popularity_normalised(X.popularity_score("s", "p"), "p")).collect()]
    assert got == [4.0, 41.0, 82.0, 100.0, 4.0, 850000.0, 55.0]


def test_release_date(spark):
    df = one_column(spark, ["1999", "2010-07", "2020-02-29", "2021-02-30", "abcd", "0000",
                            "not available", "", None, "2021-2-3"], "string")
    got = [r[0] for r in df.select(X.release_date("v")).collect()]
    assert got == [dt.date(1999, 1, 1), dt.date(2010, 7, 1), dt.date(2020, 2, 29), None, None,
                   None, None, None, None, None]


def test_genres(spark):
    df = spark.createDataFrame([([],), (["", "pop"],), (["rock", "pop"],), (None,)],
                               "g array<string>")
    rows = df.select(X.genres_str("g"), X.primary_genre("g")).collect()
    assert [tuple(r) for r in rows] == [("", "Unknown"), (", pop", "Unknown"),
                                        ("rock, pop", "rock"), (None, "Unknown")]


def test_hash_keys(spark):
    df = spark.createDataFrame([("nova", "", 10, 5)], "k string, g string, l bigint, f bigint")
    row = df.select(X.surrogate_key("k", "g", "l", "f"), X.natural_key("k")).first()
    assert tuple(row) == ("8f3deb357f23ddc892106e6665193b73", "1a9c91f6e0310d4f55b7ee7f22c2c9df")


def test_null_parts_hash_as_empty(spark):
    df = spark.createDataFrame([("nova", None, None, 5)], "k string, g string, l bigint, f bigint")
    got = df.select(X.surrogate_key("k", "g", "l", "f")).first()[0]
    want = df.select(F.md5(F.lit("nova|||5"))).first()[0]
    assert got == want


def test_labels(spark):
    df = spark.createDataFrame(
        [(0.5, 0.501, 69.9, dt.date(1989, 5, 1), 1), (0.5, None, 70.0, dt.date(1990, 1, 1), 0),
         (0.1, 0.2, 120.0, dt.date(2000, 1, 1), 3), (0.9, 0.8, 160.0, dt.date(2010, 1, 1), None),
         (None, None, None, dt.date(2020, 1, 1), -1), (None, None, None, None, None)],
        "e double, v double, t double, d date, m bigint")
    rows = df.select(X.mood_score("e", "v"), X.tempo_category("t"), X.era_bucket("d"),
                     X.key_mode_label("m")).collect()
    assert [tuple(r) for r in rows] == [
        (0.501, "Slow", "Classic (pre-1990)", "Major"),
        (None, "Moderate", "90s", "Minor"),
        (0.15, "Fast", "2000s", "Unknown"),
        (0.85, "Very Fast", "2010s", "Unknown"),
        (None, "No Data", "Recent (2020+)", "Unknown"),
        (None, "No Data", "Unknown Era", "Unknown"),
    ]


def test_name_key_trims_spaces_only(spark):
    df = one_column(spark, ["  Nova  ", "NOVA", "\tNova", None], "string")
    got = [r[0] for r in df.select(X.name_key("v")).collect()]
    assert got == ["nova", "nova", "\tnova", None]


def test_rounding_sees_every_digit_of_a_measure(spark):
    df = spark.createDataFrame([(0.0009999, 0.0, 0.0004999)], "e double, v double, m double")
    assert df.select(X.mood_score("e", "v")).first()[0] == 0.0
    assert df.agg(X.mean_half_up("m", 3)).first()[0] == 0.0
