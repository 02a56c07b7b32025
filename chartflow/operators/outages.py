"""Stretches of run days on which a provider's feed was asked but gave nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartflow.operators.providers import classify


def feed_outages(responses: DataFrame) -> DataFrame:
    """One row per outage of a feed: its days, its responses, and when items came again.

    A feed is down on a day without a single response that lists items. Days on which it was not
    asked neither end nor lengthen an outage. One without errors was silent.
    """
    feed = ["provider", "endpoint"]
    days = classify(responses).groupBy(*feed, "run_date").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("response_class") == "error").alias("errors"),
        (F.count_if(F.col("response_class") == "ok") == 0).alias("down"))
    in_order = Window.partitionBy(*feed).orderBy("run_date")
    # Days in a row that are down have seen the same number of days up.
    stretches = days.withColumn("next_day", F.lead("run_date").over(in_order)).withColumn(
        "ups", F.count_if(~F.col("down")).over(in_order))
    return stretches.filter("down").groupBy(*feed, "ups").agg(
        F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day"),
        F.count(F.lit(1)).alias("down_days"), F.sum("responses").alias("responses"),
        F.sum("errors").alias("error_responses"), F.max_by("next_day", "run_date").alias("back_on")).drop("ups")
