"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the stored tables (``raw_tracks``, ``raw_artists``,
``raw_audio_features``, ``api_responses``, ``landed_files``) as Parquet. Jobs
that write tables put them under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.operators import (analytics, charts, collaborations, dimension, identities, marts, neighbours,
                                 outages, profiles, providers, quality, recordings, spelling, staging, upsert)
from chartflow.operators import response_errors as errors
from chartflow.operators.dedupe import first_per_key
from chartflow.plans import daily, pipeline, reloads
from chartflow.plans.model import Model, StoredTables
from chartflow.schemas import ENTITIES, RAW_TABLE_OF
from chartflow.session import run_folder
from chartflow.sources import landing, raw_store
from chartflow.sources.raw_store import RawStore
from chartflow.sources.scratch import stage
from chartflow.sources.tables import read_table
from chartflow.sources.versioned import VersionedTable
from chartflow.sources.warehouse import Warehouse, lasting_folder

AS_OF_DAY = dt.date(2024, 7, 1)


# ---- staging -------------------------------------------------------------------------

def stg_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Typed track staging: newest loaded valid record per track id."""
    return Model(spark, root).stg_tracks


def stg_artists(spark: SparkSession, root: str) -> DataFrame:
    """Typed artist staging: newest loaded record per artist name key."""
    return Model(spark, root).stg_artists


def stg_audio_features(spark: SparkSession, root: str) -> DataFrame:
    """Typed audio-feature staging: newest loaded record per track id."""
    return Model(spark, root).stg_audio_features


def staging_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows staging drops for a missing required field, written to a quarantine table."""
    parts = [staging.staging_rejects(read_table(spark, root, f"raw_{e}"), e)
             for e in ("tracks", "artists", "audio_features")]
    rejects = parts[0].unionByName(parts[1]).unionByName(parts[2])
    path = run_folder(spark, "staging_rejects")
    rejects.write.mode("overwrite").partitionBy("entity").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path).select(
        "entity", "run_date", "ingest_seq", "reason", "raw_data")


# ---- dimension -----------------------------------------------------------------------

def dim_artists_history(spark: SparkSession, root: str) -> DataFrame:
    """Artist versions from all daily snapshots in one job."""
    return Model(spark, root).dim_artists


def dim_artists_initial(spark: SparkSession, root: str) -> DataFrame:
    """First build of the dimension: one open, current version per staged artist."""
    return dimension.dim_artists_initial(Model(spark, root).stg_artists)


def current_artists(spark: SparkSession, root: str) -> DataFrame:
    """The current version of each artist."""
    return dimension.current_artists(Model(spark, root).dim_artists).select(
        "artist_name_key", "artist_surrogate_key", "listener_count", "follower_count",
        "primary_genre", "valid_from")


def artists_as_of(spark: SparkSession, root: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    """Each artist's version valid on ``day``."""
    return dimension.artists_as_of(Model(spark, root).dim_artists, day).select(
        "artist_name_key", "artist_surrogate_key", "listener_count", "follower_count",
        "valid_from", "valid_to")


# ---- fact and mart -------------------------------------------------------------------

def fct_audio_features(spark: SparkSession, root: str) -> DataFrame:
    """The wide track fact, rebuilt and written as a table on each run."""
    path = run_folder(spark, "fct_audio_features")
    Model(spark, root).fct_audio_features.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_run_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the latest run day."""
    return Model(spark, root).latest_run.select("track_id", "artist_name", "play_count",
                                                "run_date")


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard of the latest run: top 100 artists by maximum play count."""
    return marts.top_artists(Model(spark, root).latest_run)


def genre_profile(spark: SparkSession, root: str) -> DataFrame:
    """Audio profile per primary genre with at least three tracks in the latest run."""
    return marts.genre_profile(Model(spark, root).latest_run)


def era_trends(spark: SparkSession, root: str) -> DataFrame:
    """Audio profile per release era in the latest run."""
    return marts.era_trends(Model(spark, root).latest_run)


def source_health(spark: SparkSession, root: str) -> DataFrame:
    """Per source in the latest run: rows, summed plays, mean normalised popularity."""
    return marts.source_health(marts.latest_run(Model(spark, root).stg_tracks))


def mart_audio_trends(spark: SparkSession, root: str) -> DataFrame:
    """The trends mart, rebuilt and written as a table on each run."""
    model = Model(spark, root)
    fact_path = run_folder(spark, "fct_audio_features")
    model.fct_audio_features.write.mode("overwrite").parquet(fact_path)
    fact = spark.read.parquet(fact_path)
    path = run_folder(spark, "mart_audio_trends")
    marts.mart_audio_trends(marts.latest_run(fact)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def top_artists_by_listeners(spark: SparkSession, root: str) -> DataFrame:
    """The 20 leaderboard artists with the most listeners."""
    return marts.top_artists_by_listeners(marts.top_artists(Model(spark, root).latest_run))


def most_played_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most played tracks; staging has all that the report shows of a track."""
    return marts.most_played_tracks(Model(spark, root).stg_tracks)


# ---- quality -------------------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_checked_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_checked_tables(spark, root))


def check_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_range(_checked_tables(spark, root))


def check_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_values(_checked_tables(spark, root))


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_relationship(_checked_tables(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the tables, then run the whole check suite; one row per check.

    The run is logged in the data folder's warehouse, as failed when any check fails.
    """
    folder = f"{lasting_folder(spark, root)}/marts"
    tables = pipeline.publish(spark, Model(spark, root).materialised(), folder)
    return pipeline.check_run(spark, tables, folder)


def _checked_tables(spark: SparkSession, root: str) -> StoredTables:
    return StoredTables(Model(spark, root))


# ---- incremental dimension -----------------------------------------------------------

def _newest_day(raw_artists: DataFrame) -> dt.date:
    return raw_artists.agg(F.max("run_date")).first()[0]


def changed_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists of the newest day that are new or changed against the earlier history."""
    raw = read_table(spark, root, "raw_artists")
    newest = raw.select(F.max("run_date")).scalar()
    earlier = dimension.dim_artists_history(
        dimension.artist_snapshots(raw.filter(F.col("run_date") < newest)))
    snapshot = dimension.artist_snapshots(raw.filter(F.col("run_date") == newest))
    return dimension.changed_artists(earlier, snapshot).select(
        "artist_name_key", "artist_surrogate_key", "previous_surrogate_key", "change_type")


def apply_artist_day(store: VersionedTable, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """Apply one day's snapshot to the stored dimension and commit the new state.

    Only days after the newest applied one are accepted; a same-day re-run or
    a backfill goes through a full rebuild from all snapshots instead.
    """
    latest = store.latest()
    if latest is not None and latest[2] is not None and day <= latest[2]:
        raise ValueError(f"day {day} is not after the newest applied day {latest[2]}")
    state = store.read() if latest is not None else None
    if state is None:
        new_state = dimension.dim_artists_initial(snapshot)
    else:
        new_state = dimension.apply_snapshot(state, snapshot, day)
    return store.commit(new_state, applied_through=day)


def dim_artists_apply_day(spark: SparkSession, root: str) -> DataFrame:
    """Dimension over the earlier days, then one incremental merge of the newest day."""
    raw = read_table(spark, root, "raw_artists")
    newest = _newest_day(raw)
    store = VersionedTable(spark, run_folder(spark, "dim_artists"))
    earlier = raw.filter(F.col("run_date") < F.lit(newest))
    before = earlier.agg(F.max("run_date")).first()[0]
    store.commit(dimension.dim_artists_history(dimension.artist_snapshots(earlier)),
                 applied_through=before)
    snapshot = dimension.artist_snapshots(raw.filter(F.col("run_date") == F.lit(newest)))
    return apply_artist_day(store, snapshot, newest).select(
        "artist_surrogate_key", "artist_natural_key", "artist_name_key", "listener_count",
        "follower_count", "genres_str", "valid_from", "valid_to", "is_current")


def dim_artists_replay(spark: SparkSession, root: str, commit_every: int = 10) -> DataFrame:
    """Rebuild the dimension by applying each run day's snapshot in order.

    All snapshots are computed in one job and stored partitioned by day; each
    step reads only its own day. Steps are chained lazily (each merge reads
    the previous state once, so the plan grows linearly) and a new dimension
    version is committed every ``commit_every`` days and after the last one,
    which also cuts the lineage.
    """
    raw = read_table(spark, root, "raw_artists")
    folder = run_folder(spark, "dim_artists_replay")
    snap_path = f"{folder}/snapshots"
    dimension.artist_snapshots(raw).write.partitionBy("run_date").parquet(snap_path)
    snapshots = spark.read.parquet(snap_path)
    days = [r[0] for r in snapshots.select("run_date").distinct().orderBy("run_date").collect()]
    store = VersionedTable(spark, f"{folder}/dim")
    state = None
    for i, day in enumerate(days):
        snapshot = snapshots.filter(F.col("run_date") == F.lit(day))
        state = (dimension.dim_artists_initial(snapshot) if state is None
                 else dimension.apply_snapshot(state, snapshot, day))
        if (i + 1) % commit_every == 0 or i == len(days) - 1:
            state = store.commit(state, applied_through=day)
    return state.select(
        "artist_surrogate_key", "artist_name_key", "listener_count", "follower_count",
        "genres_str", "valid_from", "valid_to", "is_current")


def track_artist_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each staged track with the artist version valid on its run day."""
    model = Model(spark, root)
    tracks = model.stg_tracks.select("track_id", "run_date", "artist_name_key")
    newest = model.raw("raw_tracks").select(F.max("run_date")).scalar()
    return dimension.join_as_of(tracks, model.dim_artists, "run_date",
                                ["artist_surrogate_key", "listener_count", "follower_count"],
                                newest)


def genre_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per run day, charted tracks per primary genre of the artist version valid that day."""
    model = Model(spark, root)
    return analytics.genre_share_by_day(model.raw("raw_tracks"), model.dim_artists)


def artist_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each artist's tracked attributes changed over the history."""
    return analytics.artist_version_counts(Model(spark, root).dim_artists)


def artist_genre_drift(spark: SparkSession, root: str) -> DataFrame:
    """Artist versions whose primary genre changed from the version before."""
    return analytics.artist_genre_drift(Model(spark, root).dim_artists)


# ---- raw-table reports ---------------------------------------------------------------

def _raws(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {e: read_table(spark, root, t) for e, t in RAW_TABLE_OF.items()}


def track_play_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.track_play_history(read_table(spark, root, "raw_tracks"))


def chart_entries_exits(spark: SparkSession, root: str) -> DataFrame:
    return analytics.chart_entries_exits(read_table(spark, root, "raw_tracks"))


def weekly_chart_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per chart week and source: charted and new tracks, chart rows and the exact median plays."""
    return analytics.weekly_chart_summary(read_table(spark, root, "raw_tracks"))


def repeated_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeated_raw_rows(_raws(spark, root))


def late_loaded_days(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_loaded_days(_raws(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.run_summary(_raws(spark, root))


def approx_distinct_tracks_per_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_tracks(read_table(spark, root, "raw_tracks"))


def play_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.play_count_quantiles(Model(spark, root).stg_tracks)


def release_date_audit(spark: SparkSession, root: str) -> DataFrame:
    return analytics.release_date_audit(
        staging.staged_release_dates(read_table(spark, root, "raw_tracks")))


def artist_id_bridge(spark: SparkSession, root: str) -> DataFrame:
    return analytics.artist_id_bridge(read_table(spark, root, "raw_tracks"))


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return analytics.artist_name_variants(read_table(spark, root, "raw_tracks"))


def artist_identities(spark: SparkSession, root: str) -> DataFrame:
    """One identity per artist across providers and spellings."""
    return identities.artist_identities(read_table(spark, root, "raw_artists"),
                                        read_table(spark, root, "raw_tracks"))


def similar_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The ten tracks that sound most like each track with audio values."""
    return neighbours.similar_tracks(Model(spark, root).stg_audio_features)


def misspelt_artist_names(spark: SparkSession, root: str) -> DataFrame:
    """Artist names that are probably typing errors of another, with the likelier spelling."""
    return spelling.misspelt_artist_names(read_table(spark, root, "raw_artists"),
                                          read_table(spark, root, "raw_tracks"))


def merged_artist_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per artist, each attribute from the newest record that has it."""
    return profiles.merged_artist_profiles(read_table(spark, root, "raw_artists"))


def collaboration_rank(spark: SparkSession, root: str) -> DataFrame:
    """Artists ranked by their standing in the network of joint tracks."""
    return collaborations.collaboration_rank(read_table(spark, root, "raw_tracks"))


def chart_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each track's unbroken runs on a provider's charts, with re-entries."""
    return charts.chart_runs(read_table(spark, root, "raw_tracks"))


def breakout_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a track's plays rose far beyond its usual daily growth."""
    return charts.breakout_tracks(read_table(spark, root, "raw_tracks"))


# ---- provider responses --------------------------------------------------------------

_TRACK_OUT = {
    "lastfm": ["run_date", "track_id", "track_name", "duration_ms", "explicit", "popularity",
               "primary_artist_id", "primary_artist_name", "all_artist_ids", "source"],
    "deezer": ["run_date", "track_id", "track_name", "duration_ms", "explicit", "popularity",
               "album_id", "album_name", "album_type", "release_date", "preview_url",
               "primary_artist_id", "primary_artist_name", "all_artist_ids", "source"],
    "spotify": ["run_date", "track_id", "track_name", "duration_ms", "explicit", "popularity",
                "track_number", "preview_url", "album_id", "album_name", "album_type",
                "release_date", "primary_artist_id", "primary_artist_name", "all_artist_ids",
                "source"],
}
_ARTIST_OUT = ["run_date", "artist_id", "artist_name", "genres", "popularity", "followers",
               "image_url", "source"]


def _records(spark: SparkSession, root: str, shared: bool = False,
             table: str = "api_responses") -> providers.ProviderRecords:
    """Every provider relation over the unwrapped responses.

    With ``shared`` the unwrapped items are stored once first, for jobs that
    derive many relations from them.
    """
    items = providers.unwrap(read_table(spark, root, table))
    return providers.ProviderRecords(stage(items, "items") if shared else items)


def unwrap_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed item of each usable stored response."""
    return providers.unwrap_responses(read_table(spark, root, "api_responses"))


def response_health(spark: SparkSession, root: str) -> DataFrame:
    """ok, empty and error responses and item counts per provider and endpoint."""
    return providers.response_health(read_table(spark, root, "api_responses"))


def response_errors(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct error per provider and endpoint, how often it came, and when."""
    return errors.response_errors(read_table(spark, root, "api_responses"))


def feed_outages(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of run days on which a provider's feed was asked but gave no items."""
    return outages.feed_outages(read_table(spark, root, "api_responses"))


def audio_for_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Last.fm and Deezer tracks with the audio values of the same recording on Spotify."""
    return recordings.audio_for_all_sources(_records(spark, root, True, "full_run_responses"))


def combined_chart(spark: SparkSession, root: str) -> DataFrame:
    """One daily chart over all providers, without Deezer on days with too few of its tracks."""
    records = _records(spark, root, True, "full_run_responses")
    responses = read_table(spark, root, "full_run_responses")
    return recordings.combined_chart(records, pipeline.blocked_deezer_days(responses, records))


def repeated_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Requests fetched more than once and the outcome of their latest attempt."""
    return providers.repeated_fetches(read_table(spark, root, "api_responses"))


def lastfm_tracks(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).lastfm_tracks.select(*_TRACK_OUT["lastfm"])


def lastfm_artists(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).lastfm_artists.select(*_ARTIST_OUT)


def deezer_tracks(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).deezer_tracks.select(*_TRACK_OUT["deezer"])


def deezer_artists(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).deezer_artists.select(*_ARTIST_OUT)


def spotify_tracks(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).spotify_tracks.select(*_TRACK_OUT["spotify"])


def spotify_artist_ids(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).spotify_artist_ids


def spotify_artists(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).spotify_artists.select(*_ARTIST_OUT)


def spotify_features(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).spotify_features.select(
        "run_date", "track_id", *[n for n, _ in providers.AUDIO_FIELDS], "source")


def placeholder_features(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).placeholder_features.select(
        "run_date", "track_id", "duration_ms", "source", "danceability", "energy", "tempo",
        "mode", "bpm", "explicit", "rank")


def check_min_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per run day with Deezer responses: unique Deezer tracks and whether 50 were reached."""
    responses = read_table(spark, root, "api_responses")
    return providers.check_min_rows(responses, _records(spark, root).deezer_tracks)


def ingest_funnel(spark: SparkSession, root: str) -> DataFrame:
    return providers.ingest_funnel(_records(spark, root, shared=True))


def deezer_feed_overlap(spark: SparkSession, root: str) -> DataFrame:
    items = providers.unwrap(read_table(spark, root, "api_responses"))
    return providers.deezer_feed_overlap(items)


# ---- landing, loading and publishing -------------------------------------------------

def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each landing file, skipping slices with a malformed file.

    The skipped slices are reported in the data folder's warehouse, in the table ``malformed_slices``.
    """
    files = landing.parsed_files(read_table(spark, root, "landed_files"))
    VersionedTable(spark, f"{lasting_folder(spark, root)}/malformed_slices").commit(landing.malformed_slices(files))
    return landing.read_landed_files(files)


def landing_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per run day and entity: files present, valid, empty, late, and whether the day loads."""
    return landing.landing_file_audit(read_table(spark, root, "landed_files"))


def load_raw_day(spark: SparkSession, root: str) -> DataFrame:
    """Load every loadable landed day into fresh raw tables; records per day and entity."""
    store = RawStore(spark, run_folder(spark, "raw"))
    return raw_store.load_landed(store, read_table(spark, root, "landed_files"))


def scan_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Declare the stored raw tables if absent, then report rows and loads per day."""
    names = raw_store.declare_source_tables(spark, root)
    return analytics.scan_summary({e: spark.table(t) for e, t in names.items()})


def _landable_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Unwrapped items are written once; every relation is derived from that copy."""
    responses = read_table(spark, root, "api_responses")
    pipeline.check_providers(responses)
    records = providers.ProviderRecords(stage(providers.unwrap(responses), "items"))
    return responses, records


def extract_provider_records(spark: SparkSession, root: str) -> DataFrame:
    """Normalise every provider's responses, land the records as JSON, count per provider."""
    responses, records = _landable_records(spark, root)
    days = responses.select("run_date").distinct()
    landing.land_records(pipeline.landable(responses, records), run_folder(spark, "landing"), days)
    return pipeline.record_counts(records)


def land_canonical_records(spark: SparkSession, root: str) -> DataFrame:
    """Write each run day's canonical records as JSON folders; records written per slice."""
    responses, records = _landable_records(spark, root)
    days = responses.select("run_date").distinct()
    out = run_folder(spark, "landing")
    landing.land_records(pipeline.landable(responses, records), out, days)
    parts = []
    for entity in ENTITIES:
        written = (landing.read_landing(spark, out, entity).groupBy("run_date")
                   .agg(F.count(F.lit(1)).alias("records")))
        parts.append(days.join(written, "run_date", "left").select(
            F.lit(entity).alias("entity"), "run_date",
            F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def load_records_direct(spark: SparkSession, root: str) -> DataFrame:
    """Load the normalised records straight into raw tables, with no landing file."""
    responses, records = _landable_records(spark, root)
    rows = pipeline.landable(responses, records).select("entity", "run_date", "record.*")
    day_list = [r[0] for r in responses.select("run_date").distinct().collect()]
    store = RawStore(spark, run_folder(spark, "raw"))
    by_entity = {e: rows.filter(F.col("entity") == e) for e in ENTITIES}
    return pipeline.load_records(store, by_entity["tracks"], by_entity["artists"],
                                 by_entity["audio_features"], day_list)


def upsert_tracks_by_day(spark: SparkSession, root: str, commit_every: int = 10) -> DataFrame:
    """Upsert each run day's track records in day order into a track table."""
    parsed = staging.parsed_tracks(read_table(spark, root, "raw_tracks")).filter(
        F.col("track_id").isNotNull() & F.col("track_name").isNotNull())
    batches = first_per_key(parsed, ["run_date", "track_id"], ["ingest_seq"]).select(
        "track_id", "track_name", "primary_artist_name", "popularity", "source", "run_date")
    folder = run_folder(spark, "upsert_tracks")
    batches.write.partitionBy("run_date").parquet(f"{folder}/batches")
    stored = spark.read.parquet(f"{folder}/batches")
    upsert.require_unique_keys(stored, ["run_date", "track_id"])
    days = [r[0] for r in stored.select("run_date").distinct().orderBy("run_date").collect()]
    store = VersionedTable(spark, f"{folder}/tracks")
    state = None
    for i, day in enumerate(days):
        incoming = stored.filter(F.col("run_date") == F.lit(day))
        state = incoming if state is None else upsert.upsert_by_key(state, incoming, ["track_id"])
        if (i + 1) % commit_every == 0 or i == len(days) - 1:
            state = store.commit(state, applied_through=day)
    return state.select("track_id", "track_name", "primary_artist_name", "popularity", "source",
                        "run_date")


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish staging views and stored dimension, fact and mart; rows per published table."""
    tables = pipeline.publish(spark, Model(spark, root), f"{lasting_folder(spark, root)}/marts")
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"),
        F.lit("view" if name.startswith("stg_") else "table").alias("kind"), "rows")
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_daily(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily transform with its quality suite; rows per produced relation."""
    return pipeline.run_daily(spark, Model(spark, root).materialised(),
                              f"{lasting_folder(spark, root)}/marts")


# ---- lasting warehouses --------------------------------------------------------------

RUN_COLUMNS = ["track_id", "track_name", "artist_name", "artist_surrogate_key", "primary_genre",
               "artist_listener_count", "follower_count", "play_count", "popularity_normalised", "duration_ms",
               "danceability", "energy", "valence", "mood_score", "era_bucket", "tempo_category", "source",
               "run_date"]


def run_from_responses(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply the run days that the data folder's warehouse lacks; the fact after the last of them.

    The warehouse lasts: a later session finds the days applied so far and goes on after them.
    """
    house = Warehouse(spark, folder or lasting_folder(spark, root))
    daily.apply_new_days(house, read_table(spark, root, "full_run_responses"))
    return house.read("fct_audio_features").select(RUN_COLUMNS)


def reload_stale_days(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Reload run days whose landing files are newer than their rows; what was done with each day.

    The stored raw tables are read, never changed. What replaces their days is kept in ``folder``,
    where a later call finds it; without one, each call starts from the stored tables.
    """
    stored = {entity: read_table(spark, root, table) for entity, table in RAW_TABLE_OF.items()}
    house = Warehouse(spark, folder or run_folder(spark, "reloads"), stored)
    return reloads.reload_stale_days(house, read_table(spark, root, "landed_files"))
