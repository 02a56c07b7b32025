"""Whole runs: extraction to landing, loading, publishing and the daily transform.

* :func:`canonical_records` stacks every provider's normalised tracks, artists
  and audio features into one relation per entity with an arrival rank per run
  day (providers in a fixed order, then each feed's arrival order).
* :func:`publish` exposes staging as views and writes the dimension, fact and
  mart as new table versions, repointing the views only after each write.
* :func:`run_daily` runs staging, dimension, fact, mart and the quality suite
  in order and records whether the run passed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.operators import providers, quality
from chartflow.operators.marts import latest_run, mart_audio_trends
from chartflow.operators.sequence import dense_positions
from chartflow.plans.model import Model
from chartflow.schemas import RECORDS
from chartflow.sources.raw_store import RawStore, load_time
from chartflow.sources.versioned import VersionedTable

PROVIDER_RANK = {p: i for i, p in enumerate(providers.PROVIDERS)}


def check_providers(responses: DataFrame) -> None:
    """Reject stored responses of a provider other than lastfm, deezer or spotify."""
    name = providers.provider_name("provider")
    unknown = responses.filter(name.isNull() | ~name.isin(providers.PROVIDERS))
    bad = [r[0] for r in unknown.select("provider").distinct().limit(5).collect()]
    if bad:
        raise ValueError(f"unknown providers in stored responses: {bad}")


def _record(entity: str, day: Column) -> Column:
    fields = []
    for f in RECORDS[entity].fields:
        if f.name == "ingested_at":
            fields.append(F.date_format(day, "yyyy-MM-dd").alias("ingested_at"))
        else:
            fields.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return F.struct(*fields)


def canonical_records(records: providers.ProviderRecords,
                      provider_rank: dict[str, int] = PROVIDER_RANK) -> DataFrame:
    """(entity, run_date, provider, arrival, record) for every normalised record.

    ``arrival`` orders records within a day: provider, then Last.fm chart
    artists before stubs, then the feed arrival order.
    """
    parts = []
    for provider, entity, df in records.by_provider():
        stub_last = F.lit(0)
        if provider == "lastfm" and entity == "artists":
            stub_last = F.when(F.col("from_chart"), 0).otherwise(1)
            df = records.lastfm_artists
        cols = set(df.columns)
        select_df = df.select("*", *[F.lit(None).alias(f.name) for f in RECORDS[entity].fields
                                     if f.name not in cols])
        parts.append(select_df.select(
            F.lit(entity).alias("entity"), "run_date", F.lit(provider).alias("provider"),
            F.struct(F.lit(provider_rank[provider]).alias("provider_rank"),
                     stub_last.alias("part"), *providers.ARRIVAL).alias("arrival"),
            _record(entity, F.col("run_date")).alias("record")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def with_ingest_seq(records: DataFrame) -> DataFrame:
    """Number records 0, 1, ... per (entity, run day) in arrival order, without
    gathering a day in one task."""
    ranked = dense_positions(records, ["entity", "run_date"], ["arrival"], "_seq")
    return (ranked.withColumn("record", F.col("record").withField("ingest_seq", F.col("_seq")))
            .drop("_seq"))


def blocked_deezer_days(responses: DataFrame, records: providers.ProviderRecords) -> DataFrame:
    return (providers.check_min_rows(responses, records.deezer_tracks)
            .filter(~F.col("passed")).select("run_date"))


def landable(responses: DataFrame, records: providers.ProviderRecords,
             provider_rank: dict[str, int] = PROVIDER_RANK) -> DataFrame:
    """Canonical records with ingest_seq, without Deezer records of days under the minimum."""
    blocked = blocked_deezer_days(responses, records).withColumn("provider", F.lit("deezer"))
    kept = canonical_records(records, provider_rank).join(
        F.broadcast(blocked), ["run_date", "provider"], "left_anti")
    return with_ingest_seq(kept)


def record_counts(records: providers.ProviderRecords) -> DataFrame:
    """Records per (run_date, provider, entity) with at least one record."""
    return (canonical_records(records).groupBy("run_date", "provider", "entity")
            .agg(F.count(F.lit(1)).alias("records")))


def load_records(store: RawStore, tracks: DataFrame, artists: DataFrame, features: DataFrame,
                 days: list[dt.date], ts: dt.datetime | None = None) -> DataFrame:
    """Load normalised records held in memory into the raw tables, replacing ``days``.

    All three relations are checked before anything is written: each must
    carry the canonical fields, ``run_date`` and ``ingest_seq``.
    """
    relations = {"tracks": tracks, "artists": artists, "audio_features": features}
    for entity, df in relations.items():
        if df is None:
            raise ValueError(f"no {entity} relation given")
        missing = ({f.name for f in RECORDS[entity].fields} | {"run_date", "ingest_seq"}) \
            - set(df.columns)
        if missing:
            raise ValueError(f"{entity} lacks fields {sorted(missing)}")
    for entity, df in relations.items():
        fields = [f.name for f in RECORDS[entity].fields]
        rows = df.select(
            "run_date",
            F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("raw_data"),
            load_time(ts).alias("loaded_at"), F.col("ingest_seq").cast("long"))
        store.replace_days(entity, rows, days)
    spark = store.spark
    grid = (spark.createDataFrame([(d,) for d in days], "run_date date")
            .select("run_date", F.explode(F.array(*[F.lit(e) for e in relations])).alias("entity")))
    stored = store.counts().filter(F.col("run_date").isin(days))
    return (grid.join(stored, ["run_date", "entity"], "left")
            .select("run_date", "entity",
                    F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records")))


def publish(spark: SparkSession, model: Model, warehouse: str) -> dict[str, DataFrame]:
    """Expose staging as views; write dimension, fact and mart as new table versions.

    Each stored table is written to a fresh version folder and its view is
    repointed only after that write committed, so readers never see a
    partially written table. The fact is read back from storage before the
    mart reads it, so the mart does not recompute it.
    """
    views = {"stg_tracks": model.stg_tracks, "stg_artists": model.stg_artists,
             "stg_audio_features": model.stg_audio_features}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    dim = VersionedTable(spark, f"{warehouse}/dim_artists").commit(model.dim_artists)
    dim.createOrReplaceTempView("dim_artists")
    fact = VersionedTable(spark, f"{warehouse}/fct_audio_features").commit(
        model.with_dimension(dim).fct_audio_features)
    fact.createOrReplaceTempView("fct_audio_features")
    mart = VersionedTable(spark, f"{warehouse}/mart_audio_trends").commit(
        mart_audio_trends(latest_run(fact)))
    mart.createOrReplaceTempView("mart_audio_trends")
    return {**views, "dim_artists": dim, "fct_audio_features": fact, "mart_audio_trends": mart}


def check_run(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Check published tables and log the run, as failed when any check fails; one row per check."""
    report = VersionedTable(spark, f"{warehouse}/quality_report").commit(quality.quality_report(spark, tables))
    failed = report.filter(~F.col("passed")).count()
    status = spark.createDataFrame(
        [("failed" if failed else "passed", failed)], "status string, failed_checks long"
    ).withColumn("finished_at", F.current_timestamp())
    status.coalesce(1).write.mode("append").parquet(f"{warehouse}/_runs")
    return report


def run_daily(spark: SparkSession, model: Model, warehouse: str) -> DataFrame:
    """Staging, dimension, fact, mart, then the quality suite over the published tables.

    Returns rows per produced relation; the run is recorded as failed in the
    warehouse's run log when any check fails.
    """
    tables = publish(spark, model, warehouse)
    report_table = check_run(spark, tables, warehouse)
    names = [("stg_tracks", "stg_tracks"), ("stg_artists", "stg_artists"),
             ("stg_audio_features", "stg_audio_features"), ("dim_artists_history", "dim_artists"),
             ("fct_audio_features", "fct_audio_features"),
             ("mart_audio_trends", "mart_audio_trends")]
    parts = [tables[key].agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows",
                     F.lit(None).cast("long").alias("failed_checks"))
             for name, key in names]
    parts.append(report_table.agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_if(~F.col("passed")).alias("failed_checks"))
                 .select(F.lit("quality_report").alias("table_name"), "rows", "failed_checks"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

