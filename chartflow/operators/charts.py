"""Chart histories: unbroken runs with re-entries, and sudden rises in plays.

Every window is over one track's days, so no group grows with anything but the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartflow.operators.dedupe import first_per_key
from chartflow.operators.staging import parsed_tracks


def chart_runs(raw_tracks: DataFrame) -> DataFrame:
    """Each track's unbroken runs on a provider's charts, with length, peak and re-entries.

    Days on which the provider had no chart at all do not break a run.
    """
    track = ["source", "track_id"]
    listed = parsed_tracks(raw_tracks).filter("track_id is not null").withColumn(
        "source", F.coalesce("source", F.lit("spotify")))
    listed = first_per_key(listed, [*track, "run_date"], ["ingest_seq"]).select(*track, "run_date", "popularity")
    of_source = Window.partitionBy("source")
    days = listed.select("source", "run_date").distinct().select(
        "source", "run_date", F.row_number().over(of_source.orderBy("run_date")).alias("day"),
        F.max("run_date").over(of_source).alias("last_chart"))
    numbered = listed.join(days, ["source", "run_date"]).withColumn(
        "run", F.col("day") - F.row_number().over(Window.partitionBy(*track).orderBy("day")))
    # The greatest popularity first, then the earliest day.
    peak = F.when(F.col("popularity").isNotNull(), F.struct("popularity", (-F.col("day")).alias("early"), "run_date"))
    runs = numbered.groupBy(*track, "run").agg(
        F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day"),
        F.count(F.lit(1)).alias("chart_days"), F.min("day").alias("begin"), F.max("day").alias("end"),
        F.max(peak).alias("peak"), F.max("last_chart").alias("last_chart"))
    in_order = Window.partitionBy(*track).orderBy("begin")
    return runs.select(
        *track, "first_day", "last_day", "chart_days",
        F.row_number().over(in_order).cast("long").alias("run_number"),
        (F.col("begin") - F.lag("end").over(in_order) - 1).cast("long").alias("days_missed"),
        F.col("peak.popularity").alias("peak_popularity"), F.col("peak.run_date").alias("peak_day"),
        (F.col("last_day") == F.col("last_chart")).alias("still_charting"))


def breakout_tracks(raw_tracks: DataFrame, gains: int = 7, least_gains: int = 3, times: int = 5,
                    least_share: int = 10) -> DataFrame:
    """Days on which a Last.fm track's plays rose far beyond its usual daily growth.

    Growth counts from the greatest plays so far, so recovering from a faulty low count is no rise.
    The usual gain is the median of the last ``gains`` daily gains, if there are ``least_gains``. A
    rise is more than ``times`` that and at least one part in ``least_share`` of the plays before.
    """
    plays = parsed_tracks(raw_tracks).filter(
        "source = 'lastfm' and track_id is not null and popularity is not null")
    by_day = Window.partitionBy("track_id").orderBy("run_date")
    daily = first_per_key(plays, ["track_id", "run_date"], ["ingest_seq"]).select(
        "track_id", "run_date", F.max("popularity").over(by_day).alias("peak"))
    daily = daily.withColumn("previous_peak", F.lag("peak").over(by_day)).withColumn(
        "daily_gain", (F.col("peak") - F.col("previous_peak"))
        / F.datediff("run_date", F.lag("run_date").over(by_day)))
    before = F.sort_array(F.collect_list("daily_gain").over(by_day.rowsBetween(-gains, -1)))
    daily = daily.withColumn("before", before)
    n = F.size("before")
    middle = (F.get("before", F.floor((n - 1) / 2).cast("int")) + F.get("before", F.floor(n / 2).cast("int"))) / 2
    return daily.withColumn("usual_gain", F.when(n >= least_gains, middle)).filter(
        (F.col("daily_gain") > 0) & (F.col("daily_gain") > times * F.col("usual_gain"))
        & (least_share * F.col("daily_gain") >= F.col("previous_peak"))).select(
        "track_id", "run_date", "previous_peak", "daily_gain", "usual_gain")
