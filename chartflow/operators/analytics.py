"""Reports over the raw tables and the staged data.

Chart movement, load audits, identity bridges and approximate dashboards.
Every report is an aggregation or a per-key window whose groups are bounded
by the number of run days (one row per track and day), never by how many rows
a popular artist or track holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartflow.functions import expressions as X
from chartflow.operators.dedupe import first_per_key
from chartflow.operators.dimension import join_as_of
from chartflow.operators.joins import join_null_safe
from chartflow.operators.sequence import dense_positions
from chartflow.operators.staging import parsed_tracks


def daily_tracks(raw_tracks: DataFrame) -> DataFrame:
    """Parsed track records, one per (track id, run day): the day's lowest ``ingest_seq``."""
    parsed = parsed_tracks(raw_tracks).filter(F.col("track_id").isNotNull())
    return first_per_key(parsed, ["track_id", "run_date"], ["ingest_seq"])


def track_play_history(raw_tracks: DataFrame) -> DataFrame:
    """Per track and day: popularity, the previous charted day and the change since it."""
    daily = daily_tracks(raw_tracks).select("track_id", "run_date", "popularity")
    w = Window.partitionBy("track_id").orderBy("run_date")
    prev_pop = F.lag("popularity").over(w)
    return daily.select(
        "track_id", "run_date", "popularity",
        F.lag("run_date").over(w).alias("previous_run_date"),
        (F.col("popularity") - prev_pop).alias("change"),
        F.row_number().over(w).cast("long").alias("days_on_chart"))


def run_days(days: DataFrame) -> DataFrame:
    """Each distinct run day with the previous run day present.

    The input holds one row per calendar day, so ordering it needs no key:
    its size is bounded by the calendar, not by the data volume.
    """
    w = Window.orderBy("run_date")
    return days.select("run_date").distinct().select(
        "run_date", F.lag("run_date").over(w).alias("previous_day"))


def chart_entries_exits(raw_tracks: DataFrame) -> DataFrame:
    """Per run day: tracks charted, entered, stayed from the previous day, and left."""
    pairs = (parsed_tracks(raw_tracks).filter(F.col("track_id").isNotNull())
             .select("track_id", "run_date").distinct())
    days = run_days(pairs)
    w = Window.partitionBy("track_id").orderBy("run_date")
    with_prev = pairs.withColumn("track_prev", F.lag("run_date").over(w))
    per_day = (with_prev.join(F.broadcast(days), "run_date")
               .groupBy("run_date", "previous_day")
               .agg(F.count(F.lit(1)).alias("tracks"),
                    F.count_if(F.col("track_prev") == F.col("previous_day")).alias("stayed")))
    prev_counts = per_day.select(F.col("run_date").alias("previous_day"),
                                 F.col("tracks").alias("previous_tracks"))
    return (per_day.join(prev_counts, "previous_day", "left")
            .select("run_date", "tracks",
                    (F.col("tracks") - F.col("stayed")).alias("entered"),
                    "stayed",
                    F.coalesce(F.col("previous_tracks") - F.col("stayed"), F.lit(0))
                    .cast("long").alias("left_count")))


def tag_entity(raw: DataFrame, entity: str) -> DataFrame:
    return raw.withColumn("entity", F.lit(entity))


def repeated_raw_rows(raws: dict[str, DataFrame]) -> DataFrame:
    """Groups of identical raw rows (same day, sequence, load time and text) with copies."""
    parts = [tag_entity(df, e) for e, df in raws.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (stacked.groupBy("entity", "run_date", "ingest_seq", "loaded_at", "raw_data")
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select("entity", "run_date", "ingest_seq", "copies"))


def late_loaded_days(raws: dict[str, DataFrame]) -> DataFrame:
    """Run days loaded after some later run day's load, with how many later days overtook them."""
    parts = [tag_entity(df, e).groupBy("entity", "run_date").agg(F.max("loaded_at").alias("loaded_at"))
             for e, df in raws.items()]
    slices = parts[0]
    for p in parts[1:]:
        slices = slices.unionByName(p)
    later = (Window.partitionBy("entity").orderBy("run_date")
             .rowsBetween(1, Window.unboundedFollowing))
    later_loads = F.collect_list("loaded_at").over(later)
    counted = slices.withColumn(
        "later_days_overtaken",
        F.size(F.filter(later_loads, lambda x: x < F.col("loaded_at"))).cast("long"))
    return (counted.filter(F.col("later_days_overtaken") > 0)
            .select("entity", "run_date", "loaded_at",
                    F.datediff(F.to_date("loaded_at"), F.col("run_date")).cast("long")
                    .alias("lag_days"),
                    "later_days_overtaken"))


def run_summary(raws: dict[str, DataFrame]) -> DataFrame:
    """Rows per run day, entity and source (NULL source as its own group)."""
    parts = [tag_entity(df, e).select(
        "run_date", "entity",
        F.from_json("raw_data", "source string")["source"].alias("source"))
        for e, df in raws.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("run_date", "entity", "source").agg(F.count(F.lit(1)).alias("records"))


def scan_summary(raws: dict[str, DataFrame]) -> DataFrame:
    """Per entity and run day: rows, distinct records, newest load time, unparsable rows."""
    parts = []
    for e, df in raws.items():
        parts.append(tag_entity(df, e).groupBy("entity", "run_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("ingest_seq").alias("distinct_records"),
            F.max("loaded_at").alias("loaded_at"),
            F.count_if(~json_object(F.col("raw_data"))).alias("parse_failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def json_object(text: Column) -> Column:
    """True when the text is valid JSON whose top level is an object."""
    return F.coalesce(text.rlike(r"^\s*\{") & F.try_parse_json(text).isNotNull(), F.lit(False))


def approx_distinct_tracks(raw_tracks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct track ids per run day and source, estimated with mergeable HLL sketches.

    With 2^14 buckets the relative standard error is about 0.8%, and small
    counts are kept as exact coupon lists inside the sketch.
    """
    parsed = parsed_tracks(raw_tracks).filter(F.col("track_id").isNotNull())
    return (parsed.groupBy("run_date", "source")
            .agg(F.hll_sketch_agg("track_id", lg_config_k).alias("sketch"))
            .select("run_date", "source",
                    F.hll_sketch_estimate("sketch").cast("long").alias("distinct_tracks")))


def play_count_quantiles(stg_tracks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of play counts per source."""
    q = F.percentile_approx("play_count", [0.5, 0.9, 0.99], accuracy)
    return (stg_tracks.filter(F.col("play_count").isNotNull())
            .groupBy("source")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("source", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def release_date_audit(staged_with_text: DataFrame) -> DataFrame:
    """Tally how each staged release date was read, per source."""
    text, parsed = F.col("release_text"), F.col("release_date")
    date_class = (F.when(text.isNull(), "missing")
                  .when(parsed.isNull(), "invalid")
                  .when(F.length(text) == 4, "year")
                  .when(F.length(text) == 7, "month")
                  .otherwise("day"))
    return (staged_with_text.groupBy("source", date_class.alias("date_class"))
            .agg(F.count(F.lit(1)).alias("tracks")))


def artist_id_bridge(raw_tracks: DataFrame) -> DataFrame:
    """Per artist name key and source: distinct artist ids, distinct tracks and raw rows."""
    parsed = (parsed_tracks(raw_tracks)
              .withColumn("artist_name_key", X.name_key("primary_artist_name"))
              .filter(F.col("artist_name_key").isNotNull()))
    return parsed.groupBy("artist_name_key", "source").agg(
        F.countDistinct("primary_artist_id").alias("artist_ids"),
        F.countDistinct("track_id").alias("tracks"),
        F.count(F.lit(1)).alias("rows"))


def artist_name_variants(raw_tracks: DataFrame) -> DataFrame:
    """Name keys written with more than one spelling, with the most common spelling."""
    spellings = (parsed_tracks(raw_tracks)
                 .filter(F.col("primary_artist_name").isNotNull())
                 .withColumn("artist_name_key", X.name_key("primary_artist_name"))
                 .groupBy("artist_name_key", "primary_artist_name")
                 .agg(F.count(F.lit(1)).alias("n")))
    rank = F.struct((-F.col("n")).alias("neg_rows"), F.col("primary_artist_name").alias("name"))
    return (spellings.groupBy("artist_name_key")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("long").alias("rows"),
                 F.min_by("primary_artist_name", rank).alias("most_common"))
            .filter(F.col("spellings") >= 2))


def genre_share_by_day(raw_tracks: DataFrame, dim: DataFrame) -> DataFrame:
    """Per run day, tracks per primary genre of the artist version valid that day."""
    daily = (daily_tracks(raw_tracks)
             .select("track_id", "run_date",
                     X.name_key("primary_artist_name").alias("artist_name_key")))
    newest = raw_tracks.select(F.max("run_date")).scalar()
    matched = join_as_of(daily, dim, "run_date", ["primary_genre"], newest)
    counts = (matched.groupBy("run_date",
                              F.coalesce(F.col("primary_genre"), F.lit("No Artist")).alias("genre"))
              .agg(F.countDistinct("track_id").alias("tracks")))
    totals = daily.groupBy("run_date").agg(F.countDistinct("track_id").alias("_day_tracks"))
    return (counts.join(totals, "run_date")
            .select("run_date", "genre", "tracks",
                    (F.col("tracks") / F.col("_day_tracks")).alias("share")))


def artist_version_counts(dim: DataFrame) -> DataFrame:
    """Per artist: versions, reverted versions, first day and first and current listeners."""
    seen = Window.partitionBy("artist_name_key", "artist_surrogate_key").orderBy("valid_from")
    marked = dim.withColumn("_seen", F.row_number().over(seen))
    return marked.groupBy("artist_name_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("_seen") > 1).alias("reverted"),
        F.min("valid_from").alias("first_seen"),
        F.min_by("listener_count", "valid_from").alias("first_listeners"),
        F.max(F.when(F.col("is_current"), F.col("listener_count"))).alias("current_listeners"))



def artist_genre_drift(dim: DataFrame) -> DataFrame:
    """Each artist version whose primary genre differs from the version before it.

    The window runs per artist over its versions, a group bounded by the
    number of run days. A change to or from no genre (NULL) counts as a change.
    """
    w = Window.partitionBy("artist_name_key").orderBy("valid_from")
    marked = dim.select(
        "artist_name_key", "artist_name", "valid_from", "primary_genre",
        F.lag("primary_genre").over(w).alias("previous_genre"),
        F.lag("valid_from").over(w).alias("previous_valid_from"),
        F.row_number().over(w).alias("_nth"))
    return (marked.filter((F.col("_nth") > 1)
                          & ~F.col("primary_genre").eqNullSafe(F.col("previous_genre")))
            .select("artist_name_key", "artist_name", F.col("valid_from").alias("changed_on"),
                    "previous_valid_from", "previous_genre", "primary_genre"))


def exact_medians(rows: DataFrame, groups: list[str], value: str, tiebreak: list[str]) -> DataFrame:
    """Exact median of ``value`` per group (the mean of the two middle values when even).

    Rows get dense positions in value order within their group (range
    partitioned, so a group holding a third of all rows still spreads over
    many tasks); the one or two middle positions of each group are then picked
    by an equi-join on (group, position), never by gathering a group.
    ``tiebreak`` columns make the order total. NULL values are left out.
    """
    kept = rows.filter(F.col(value).isNotNull()).select(*groups, value, *tiebreak)
    ranked = dense_positions(kept, groups, [value, *tiebreak], "_pos")
    sizes = ranked.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    middle = sizes.select(*groups, F.explode(F.array_distinct(F.array(
        F.floor((F.col("_n") - 1) / 2).cast("long"),
        F.ceil((F.col("_n") - 1) / 2).cast("long")))).alias("_pos"))
    picked = join_null_safe(ranked, middle, [*groups, "_pos"], "left_semi")
    return picked.groupBy(*groups).agg(F.avg(F.col(value).cast("double")).alias(f"median_{value}"))


def weekly_chart_summary(raw_tracks: DataFrame) -> DataFrame:
    """Per chart week (Monday start) and source: charted tracks, new tracks, chart rows, median plays.

    A chart row is a track's record on one run day. A track is new in the
    week of its first run day for that source. The median is exact, over the
    week's chart rows with a play count (``popularity`` as the provider sends it).
    """
    daily = daily_tracks(raw_tracks).select(
        "track_id", "run_date", "source", F.col("popularity").alias("play_count"),
        F.to_date(F.date_trunc("week", F.col("run_date"))).alias("week_start"))
    keys = ["week_start", "source"]
    charted = (daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("chart_rows"),
                                        F.countDistinct("track_id").alias("charted_tracks")))
    first_day = daily.groupBy("source", "track_id").agg(F.min("run_date").alias("_first"))
    new = (first_day.groupBy(F.to_date(F.date_trunc("week", F.col("_first"))).alias("week_start"),
                             "source")
           .agg(F.count(F.lit(1)).alias("new_tracks")))
    medians = exact_medians(daily, keys, "play_count", ["track_id", "run_date"])
    joined = join_null_safe(join_null_safe(charted, new, keys, "left"), medians, keys, "left")
    return joined.select(*keys, "charted_tracks",
                         F.coalesce(F.col("new_tracks"), F.lit(0)).cast("long").alias("new_tracks"),
                         "chart_rows", "median_play_count")
