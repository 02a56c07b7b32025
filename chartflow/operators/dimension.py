"""The artist dimension with full change history (slowly changing, type 2).

A version of an artist starts on the first snapshot day whose tracked
attributes (name key, genres, listener and follower counts, hashed into the
surrogate key) differ from the previous snapshot day's. Versions are
half-open ranges ``[valid_from, valid_to)``; the open one is current.

Two ways build the same table:

* :func:`dim_artists_history` builds every version from all daily snapshots in
  one job (backfills): a per-artist ``lag`` finds change days and ``lead``
  closes each range. After the per-day deduplication an artist has at most one
  row per day, so these windows never see an unbounded group.
* :func:`apply_snapshot` applies one new day to an existing dimension, closing
  changed artists' current rows and opening new versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartflow.functions import expressions as X
from chartflow.operators.dedupe import first_per_key
from chartflow.operators.staging import artist_columns, parsed_artists

DIM_COLUMNS = [
    "artist_surrogate_key", "artist_natural_key", "artist_id_raw", "artist_name",
    "artist_name_key", "genres_str", "primary_genre", "listener_count", "follower_count",
    "image_url", "source", "valid_from", "valid_to", "is_current", "dbt_updated_at",
]

_SNAPSHOT_COLUMNS = DIM_COLUMNS[:11]


def build_time(ts: dt.datetime | None = None) -> Column:
    """The audit timestamp of a build: the given time, else the query's start."""
    return F.lit(ts).cast("timestamp") if ts is not None else F.current_timestamp()


def _with_keys(staged: DataFrame) -> DataFrame:
    return staged.select(
        X.surrogate_key("artist_name_key", "genres_str", "listener_count",
                        "follower_count").alias("artist_surrogate_key"),
        X.natural_key("artist_name_key").alias("artist_natural_key"),
        *[c for c in _SNAPSHOT_COLUMNS[2:]], "run_date")


def artist_snapshots(raw_artists: DataFrame) -> DataFrame:
    """One typed row per (artist name key, run day): the day's lowest ``ingest_seq``."""
    daily = first_per_key(parsed_artists(raw_artists), ["artist_name_key", "run_date"],
                          ["ingest_seq"])
    return _with_keys(artist_columns(daily))


def _open_versions(rows: DataFrame, ts: dt.datetime | None) -> DataFrame:
    return rows.select(
        *_SNAPSHOT_COLUMNS,
        F.col("run_date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        build_time(ts).alias("dbt_updated_at"))


def dim_artists_history(snapshots: DataFrame, ts: dt.datetime | None = None) -> DataFrame:
    """All versions from all snapshot days in one pass."""
    by_artist = Window.partitionBy("artist_name_key").orderBy("run_date")
    previous = F.lag("artist_surrogate_key").over(by_artist)
    starts = (snapshots
              .withColumn("_prev", previous)
              .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("artist_surrogate_key")))
              .drop("_prev"))
    valid_to = F.lead("run_date").over(by_artist)
    return starts.select(
        *_SNAPSHOT_COLUMNS,
        F.col("run_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        build_time(ts).alias("dbt_updated_at"))


def dim_artists_initial(staged_artists: DataFrame, ts: dt.datetime | None = None) -> DataFrame:
    """First build: one open, current version per staged artist."""
    return _open_versions(_with_keys(staged_artists), ts)


def current_artists(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("is_current"))


def changed_artists(dim: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Snapshot artists that are new or whose surrogate key differs from their current row."""
    current = current_artists(dim).select(
        "artist_name_key", F.col("artist_surrogate_key").alias("previous_surrogate_key"))
    joined = snapshot.join(current, "artist_name_key", "left")
    return (joined
            .filter(F.col("previous_surrogate_key").isNull()
                    | (F.col("previous_surrogate_key") != F.col("artist_surrogate_key")))
            .withColumn("change_type",
                        F.when(F.col("previous_surrogate_key").isNull(), "new")
                        .otherwise("changed")))


def apply_snapshot(dim: DataFrame, snapshot: DataFrame, day: dt.date,
                   ts: dt.datetime | None = None) -> DataFrame:
    """Merge one day's snapshot into the dimension.

    Changed artists' current rows are closed at ``day`` and a new open version
    starts there; new artists get their first version; every other row is
    kept as it is. Artists absent from the snapshot stay current.

    The dimension is read once: its rows and the snapshot's candidate rows are
    stacked and compared per artist in one window, so applying many days in a
    row grows the plan linearly. An artist's rows number its versions plus one.
    """
    day_lit = F.lit(day).cast("date")
    existing = dim.select(*DIM_COLUMNS).withColumn("_incoming", F.lit(False))
    incoming = (_open_versions(snapshot.withColumn("run_date", day_lit), ts)
                .withColumn("_incoming", F.lit(True)))
    by_artist = Window.partitionBy("artist_name_key")
    current_key = F.max(F.when(~F.col("_incoming") & F.col("is_current"),
                               F.col("artist_surrogate_key"))).over(by_artist)
    incoming_key = F.max(F.when(F.col("_incoming"), F.col("artist_surrogate_key"))).over(by_artist)
    marked = (existing.unionByName(incoming)
              .withColumn("_changed", incoming_key.isNotNull()
                          & (current_key.isNull() | (current_key != incoming_key))))
    closing = ~F.col("_incoming") & F.col("is_current") & F.col("_changed")
    return (marked
            .filter(~F.col("_incoming") | F.col("_changed"))
            .withColumn("valid_to", F.when(closing, day_lit).otherwise(F.col("valid_to")))
            .withColumn("is_current", F.when(closing, F.lit(False)).otherwise(F.col("is_current")))
            .select(*DIM_COLUMNS))


def artists_as_of(dim: DataFrame, day: dt.date | Column) -> DataFrame:
    """The version of each artist valid on ``day`` (half-open ranges, NULL end open)."""
    d = day if isinstance(day, Column) else F.lit(day).cast("date")
    return dim.filter((F.col("valid_from") <= d)
                      & (F.col("valid_to").isNull() | (F.col("valid_to") > d)))


def version_days(dim: DataFrame, last_day: Column) -> DataFrame:
    """One row per (artist, day) of each version's validity, up to ``last_day`` for open ones.

    Turning the range condition into an equi-join key means each fact row
    meets exactly one version, instead of every version of its artist.
    """
    end = F.coalesce(F.date_sub(F.col("valid_to"), 1), F.greatest(F.col("valid_from"), last_day))
    return dim.select("*", F.explode(F.sequence(F.col("valid_from"), end)).alias("_day"))


def join_as_of(facts: DataFrame, dim: DataFrame, day_col: str, columns: list[str],
               last_day: Column | None = None) -> DataFrame:
    """Left-join each fact row to the version valid on its ``day_col`` by name key.

    ``last_day`` bounds the days of open versions; it must be on or after the
    newest fact day (a cheap bound such as the newest day of the source table
    avoids recomputing the facts), and defaults to the facts' own maximum.
    """
    if last_day is None:
        last_day = facts.select(F.max(day_col)).scalar()
    days = version_days(dim, last_day).select(
        F.col("artist_name_key").alias("_key"), F.col("_day"), *columns)
    cond = (facts["artist_name_key"] == days["_key"]) & (facts[day_col] == days["_day"])
    return facts.join(days, cond, "left").drop("_key", "_day")
