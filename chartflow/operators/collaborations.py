"""Artists ranked by their standing in the network of joint tracks.

An artist's rank is a small equal share plus what its collaborators pass on, each in proportion to
the tracks they share. The ranks solve a linear system. Plain repetition closes in on the solution
by the factor 0.85 a round; as links go both ways, Chebyshev's steps, which also look at the round
before, get there in a third of the rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.operators.staging import parsed_tracks
from chartflow.sources.scratch import stage

PASSED_ON = 0.85
#: Rounds end when no rank changes by a greater share than this.
PRECISION = 1e-6


def _credits(raw_tracks: DataFrame) -> DataFrame:
    """(track_id, artist, other): every two artists of a track, both ways."""
    ids = F.array_distinct(F.filter("all_artist_ids", lambda x: F.coalesce(x != "", F.lit(False))))
    tracks = parsed_tracks(raw_tracks).filter(
        "track_id is not null and coalesce(source, 'spotify') = 'spotify'").select("track_id", ids.alias("ids"))
    return (tracks.distinct().select("track_id", "ids", F.explode("ids").alias("artist"))
            .select("track_id", "artist", F.explode("ids").alias("other")).filter("artist != other").distinct())


def collaboration_rank(raw_tracks: DataFrame, passed_on: float = PASSED_ON,
                       precision: float = PRECISION) -> DataFrame:
    """Artists with a joint track: artist_id, collaborators, shared_tracks and rank; ranks add up to 1."""
    pairs = stage(_credits(raw_tracks), "credits")
    links = stage(pairs.groupBy("artist", "other").agg(F.count(F.lit(1)).alias("weight")), "links")
    artists = links.groupBy("artist").agg(F.count(F.lit(1)).alias("collaborators"), F.sum("weight").alias("total"))
    known = artists.agg(F.count(F.lit(1)), F.sum("total")).first()
    # Without the equal share, ranks would be in proportion to the links.
    ranks = stage(artists.select("artist", "total", (F.col("total") / F.lit(known[1])).alias("now"),
                                 F.lit(0.0).alias("before")), "ranks")
    step, change = 1.0, math.inf
    while change > precision and known[0]:
        received = links.join(ranks.select(F.col("artist").alias("other"), (F.col("now") / F.col("total")).alias("part")),
                              "other").groupBy("artist").agg(F.sum(F.col("part") * F.col("weight")).alias("received"))
        plain = passed_on * F.col("received") + (1 - passed_on) / known[0]
        ranks = stage(ranks.join(received, "artist").select(
            "artist", "total", (step * (plain - F.col("before")) + F.col("before")).alias("next"), "now").select(
            "artist", "total", F.col("next").alias("now"), F.col("now").alias("before")), "ranks")
        change = ranks.agg(F.max(F.abs(F.col("now") / F.col("before") - 1))).first()[0]
        step = 1 / (1 - passed_on ** 2 / 2) if step == 1 else 1 / (1 - passed_on ** 2 * step / 4)
    shared = pairs.groupBy("artist").agg(F.countDistinct("track_id").alias("shared_tracks"))
    return ranks.join(artists.drop("total"), "artist").join(shared, "artist").select(
        F.col("artist").alias("artist_id"), "collaborators", "shared_tracks", F.col("now").alias("rank"))
