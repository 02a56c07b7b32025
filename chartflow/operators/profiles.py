"""One complete profile per artist, each attribute from the newest record that has it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartflow.functions import expressions as X
from chartflow.operators.staging import parsed_artists


def merged_artist_profiles(raw_artists: DataFrame) -> DataFrame:
    """Per artist name key: name, genres, image, Last.fm's and Spotify's counts, and number of sources.

    Providers leave different attributes empty, so each is taken on its own: a record without genres
    does not hide an older one with them. Stub records hold 0 plays and listeners, which count as none.
    """
    records = parsed_artists(raw_artists).filter("artist_name_key != ''").withColumn(
        "source", F.coalesce("source", F.lit("spotify")))
    age = F.struct("loaded_at", (-F.col("ingest_seq")).alias("early"), "run_date")

    def newest(value: Column | str, has_value: Column) -> Column:
        return F.max_by(X.col(value), F.when(F.coalesce(has_value, F.lit(False)), age))

    genres = F.filter("genres", lambda g: F.coalesce(g != "", F.lit(False)))
    counts = {"plays": ("popularity", "lastfm", 1), "listeners": ("followers", "lastfm", 1),
              "popularity": ("popularity", "spotify", None), "followers": ("followers", "spotify", None)}
    found = records.groupBy("artist_name_key").agg(
        newest("artist_name", F.lit(True)).alias("artist_name"), newest(genres, F.size(genres) > 0).alias("genres"),
        newest("image_url", F.col("image_url") != "").alias("image_url"),
        *[newest(column, (F.col("source") == source) & (
            F.col(column).isNotNull() if least is None else F.col(column) >= least)).alias(name)
          for name, (column, source, least) in counts.items()],
        F.countDistinct("source").alias("sources"))
    return found.select("artist_name_key", "artist_name", X.genres_str("genres").alias("genres_str"),
                        X.primary_genre("genres").alias("primary_genre"), "image_url", *counts, "sources")
