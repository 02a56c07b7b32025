"""One identity per artist across providers and spellings.

Artists join tracks by name, so an artist who is renamed or misspelt falls apart into several. Every
record that gives a name and a provider's id links the two; names that a chain of such links joins
belong to one artist. The links form a graph whose connected components are the identities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartflow.functions import expressions as X
from chartflow.operators.components import components
from chartflow.operators.staging import parse_records
from chartflow.schemas import ARTIST_RECORD, TRACK_RECORD
from chartflow.sources.scratch import stage

# Names sort before provider ids, so the least node of a component is its smallest name.
_NAME, _ID = "0", "1"


def _named_ids(raw: DataFrame, schema, name: str, provider_id: str) -> DataFrame:
    return parse_records(raw, schema).select(
        X.name_key(name).alias("name"), F.coalesce("source", F.lit("spotify")).alias("source"),
        F.nullif(F.col(provider_id), F.lit("")).alias("id"))


def _id_node(source: Column, provider_id: Column) -> Column:
    """A node per (source, id); the length keeps the two apart."""
    return F.concat(F.lit(_ID), F.length(source), F.lit(":"), source, provider_id)


def artist_identities(raw_artists: DataFrame, raw_tracks: DataFrame) -> DataFrame:
    """Per artist name key: its identity, and how many names and provider ids share it.

    The smallest name key of a group names the identity. Records without a name are ignored;
    a name that never comes with an id stands alone.
    """
    records = stage(
        _named_ids(raw_artists, ARTIST_RECORD, "artist_name", "artist_id")
        .union(_named_ids(raw_tracks, TRACK_RECORD, "primary_artist_name", "primary_artist_id"))
        .filter("name != ''").distinct(), "named_ids")
    names = records.select("name").distinct()
    links = records.filter("id is not null").select(
        F.concat(F.lit(_NAME), "name").alias("a"), _id_node(F.col("source"), F.col("id")).alias("b"))
    nodes = components(links)
    sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("node").startswith(_NAME)).alias("name_keys"),
        F.count_if(F.col("node").startswith(_ID)).alias("provider_ids"))
    grouped = nodes.filter(F.col("node").startswith(_NAME)).join(sizes, "component").select(
        F.expr("substr(node, 2)").alias("name"), F.expr("substr(component, 2)").alias("identity"),
        "name_keys", "provider_ids")
    return names.join(grouped, "name", "left").select(
        F.col("name").alias("artist_name_key"), F.coalesce("identity", "name").alias("identity"),
        F.coalesce("name_keys", F.lit(1)).cast("long").alias("name_keys"),
        F.coalesce("provider_ids", F.lit(0)).cast("long").alias("provider_ids"))
