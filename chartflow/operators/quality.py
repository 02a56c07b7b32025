"""The declarative data-quality suite.

Checks are data, not code: each list below names a model, a column and a rule.
Every check returns its violations as a DataFrame, and a check passes when it
returns none. Not-null and range checks of one model share a single scan with
one conditional count per check; uniqueness is a grouped count; relationships
are anti-joins. The report unions the per-check failure counts onto the fixed
catalogue of checks, so a check with no violations still reports 0.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_NULL = [
    ("stg_tracks", ["track_id", "track_name", "artist_id", "duration_ms", "source"]),
    ("stg_artists", ["artist_id_raw", "artist_name"]),
    ("stg_audio_features", ["track_id"]),
    ("dim_artists", ["artist_surrogate_key", "artist_id_raw", "artist_name", "is_current",
                     "valid_from"]),
    ("fct_audio_features", ["track_id", "artist_id", "track_name", "run_date"]),
    ("mart_audio_trends", ["agg_type", "dimension_value"]),
]

UNIQUE = [
    ("stg_tracks", ["track_id"]),
    ("stg_artists", ["artist_id_raw"]),
    ("stg_audio_features", ["track_id"]),
    ("dim_artists", ["artist_surrogate_key", "valid_from"]),
]

# Inclusive bounds; NULL values pass.
RANGES = [
    ("stg_tracks", "duration_ms", 1000, 7200000),
    ("stg_tracks", "play_count", 0, 999999999),
    ("stg_tracks", "popularity_score", 0, 100),
    ("stg_audio_features", "danceability", 0, 1),
    ("stg_audio_features", "energy", 0, 1),
    ("stg_audio_features", "valence", 0, 1),
]

# Accepted values; NULL passes.
ACCEPTED = [
    ("stg_tracks", "source", ["spotify", "deezer", "lastfm"]),
    ("dim_artists", "is_current", ["true", "false"]),
    ("mart_audio_trends", "agg_type", ["top_artists", "genre_profile", "era_trends",
                                       "pipeline_health"]),
]

RELATIONSHIPS = [
    ("fct_audio_features", "fct_artist"),
    ("stg_audio_features", "features_track"),
]


def _stack(df: DataFrame, model: str, columns: list[str], value_name: str) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.selectExpr(f"'{model}' AS model",
                         f"stack({len(columns)}, {pairs}) AS (column_name, {value_name})")


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts per (model, column); '' is not NULL."""
    parts = []
    for model, columns in NOT_NULL:
        counts = tables[model].agg(*[
            F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(_stack(counts, model, columns, "failures"))
    return _union(parts)


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL key values held by more than one row."""
    parts = []
    for model, keys in UNIQUE:
        df = tables[model]
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        value = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        counted = (df.filter(cond).groupBy(value.alias("key_value"))
                   .agg(F.count(F.lit(1)).alias("occurrences"))
                   .filter(F.col("occurrences") > 1))
        parts.append(counted.select(F.lit(model).alias("model"),
                                    F.lit(",".join(keys)).alias("key_columns"),
                                    "key_value", "occurrences"))
    return _union(parts)


def check_range(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per value outside its inclusive bounds."""
    parts = []
    for model, column, low, high in RANGES:
        v = F.col(column)
        bad = tables[model].filter(v.isNotNull() & ~v.between(low, high))
        parts.append(bad.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                                "track_id", v.cast("double").alias("value")))
    return _union(parts)


def check_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct values outside each accepted list, with their row counts."""
    parts = []
    for model, column, allowed in ACCEPTED:
        v = F.col(column).cast("string")
        bad = tables[model].filter(v.isNotNull() & ~v.isin(allowed))
        parts.append(bad.groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                             "value", "rows"))
    return _union(parts)


def _relationship_orphans(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Orphan child rows per relationship, as one ``child_key`` column."""
    tracks = tables["stg_tracks"]
    current = tables["dim_artists"].filter(F.col("is_current")).select("artist_name_key")
    return {
        "fct_artist": (tracks.filter(F.col("artist_name_key").isNotNull())
                       .join(current, "artist_name_key", "left_anti")
                       .select(F.col("artist_name_key").alias("child_key"))),
        "features_track": (tables["stg_audio_features"].filter(F.col("track_id").isNotNull())
                           .join(tracks.select("track_id"), "track_id", "left_anti")
                           .select(F.col("track_id").alias("child_key"))),
    }


def check_relationship(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child keys with no parent row: tracks without a current artist, features without a track."""
    parts = [rows.groupBy("child_key").agg(F.count(F.lit(1)).alias("orphan_rows"))
             .select(F.lit(name).alias("relationship"), "child_key", "orphan_rows")
             for name, rows in _relationship_orphans(tables).items()]
    return _union(parts)


def check_catalogue(spark: SparkSession) -> DataFrame:
    """The fixed list of checks: (model, check_type, column_name)."""
    rows = [(m, "not_null", c) for m, cols in NOT_NULL for c in cols]
    rows += [(m, "unique", ",".join(k)) for m, k in UNIQUE]
    rows += [(m, "accepted_range", c) for m, c, _, _ in RANGES]
    rows += [(m, "accepted_values", c) for m, c, _ in ACCEPTED]
    rows += [(m, "relationship", r) for m, r in RELATIONSHIPS]
    return spark.createDataFrame(rows, "model string, check_type string, column_name string")


def _model_counts(model: str, df: DataFrame) -> DataFrame | None:
    """Not-null, range and accepted-value failure counts of one model in a single scan."""
    checks = []
    for m, columns in NOT_NULL:
        if m == model:
            checks += [("not_null", c, F.count_if(F.col(c).isNull())) for c in columns]
    for m, c, low, high in RANGES:
        if m == model:
            v = F.col(c)
            checks.append(("accepted_range", c, F.count_if(v.isNotNull() & ~v.between(low, high))))
    for m, c, allowed in ACCEPTED:
        if m == model:
            v = F.col(c).cast("string")
            checks.append(("accepted_values", c, F.count_if(v.isNotNull() & ~v.isin(allowed))))
    if not checks:
        return None
    counts = df.agg(*[agg.alias(f"c{i}") for i, (_, _, agg) in enumerate(checks)])
    pairs = ", ".join(f"'{kind}', '{c}', c{i}" for i, (kind, c, _) in enumerate(checks))
    return counts.selectExpr(f"'{model}' AS model",
                             f"stack({len(checks)}, {pairs}) AS (check_type, column_name, failures)")


def failure_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failure count per check: one scan per model, one grouping per key, one anti join per link."""
    parts = [p for p in (_model_counts(m, df) for m, df in tables.items()) if p is not None]
    for model, keys in UNIQUE:
        df = tables[model]
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        dup = (df.filter(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.count_if(F.col("n") > 1).alias("failures")))
        parts.append(dup.select(F.lit(model).alias("model"), F.lit("unique").alias("check_type"),
                                F.lit(",".join(keys)).alias("column_name"), "failures"))
    rel_model = dict((r, m) for m, r in RELATIONSHIPS)
    for relationship, rows in _relationship_orphans(tables).items():
        parts.append(rows.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(rel_model[relationship]).alias("model"),
            F.lit("relationship").alias("check_type"),
            F.lit(relationship).alias("column_name"), "failures"))
    return _union(parts)


def quality_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check with its failure count; the run fails when any check fails.

    Failures count violating rows for not-null, range and relationship checks,
    duplicated values for uniqueness, and rows holding unaccepted values.
    """
    keys = ["model", "check_type", "column_name"]
    counts = failure_counts(tables)
    report = (check_catalogue(spark)
              .join(F.broadcast(counts), keys, "left")
              .select(*keys, F.coalesce(F.col("failures"), F.lit(0)).cast("long")
                      .alias("failures")))
    return report.withColumn("passed", F.col("failures") == 0)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
