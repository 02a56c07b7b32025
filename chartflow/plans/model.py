"""The transformation graph from the raw tables to the marts, as lazy DataFrames.

:class:`Model` wires staging, the dimension, the fact and the latest-run slice
over one set of raw tables. Nothing runs until an action; Catalyst prunes each
query down to the columns and joins it needs, and identical subplans inside
one query share their shuffle output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chartflow.operators import dimension, marts, staging
from chartflow.sources.scratch import stage
from chartflow.sources.tables import read_table


class Model:
    """Lazy staging, dimension, fact and mart DataFrames over one data folder."""

    def __init__(self, spark: SparkSession, root: str, build_ts: dt.datetime | None = None,
                 raw: dict[str, DataFrame] | None = None, dim: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.build_ts = build_ts
        self._raw = raw or {}
        self._dim = dim

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.root, name)
        return self._raw[name]

    @cached_property
    def stg_tracks(self) -> DataFrame:
        return staging.stg_tracks(self.raw("raw_tracks"))

    @cached_property
    def stg_artists(self) -> DataFrame:
        return staging.stg_artists(self.raw("raw_artists"))

    @cached_property
    def stg_audio_features(self) -> DataFrame:
        return staging.stg_audio_features(self.raw("raw_audio_features"))

    @cached_property
    def artist_snapshots(self) -> DataFrame:
        return dimension.artist_snapshots(self.raw("raw_artists"))

    @cached_property
    def dim_artists(self) -> DataFrame:
        if self._dim is not None:
            return self._dim
        return dimension.dim_artists_history(self.artist_snapshots, self.build_ts)

    def with_dimension(self, dim: DataFrame) -> "Model":
        """The same model, with any staging stored so far, reading a stored dimension."""
        m = Model(self.spark, self.root, self.build_ts, raw=self._raw, dim=dim)
        m.__dict__.update({k: v for k, v in self.__dict__.items() if k.startswith("stg_")})
        return m

    @cached_property
    def fct_audio_features(self) -> DataFrame:
        return marts.fct_audio_features(self.stg_tracks, self.stg_audio_features,
                                        self.dim_artists, self.build_ts)

    @cached_property
    def latest_run(self) -> DataFrame:
        return marts.latest_run(self.fct_audio_features)

    def materialised(self) -> "Model":
        """The same model with staging and the dimension computed and stored once.

        A run that reads staging many times (the check suite, the fact and
        the mart) then scans the stored rows instead of parsing raw JSON again
        for every reader. They are written under the session's shared folder,
        so they survive the loss of an executor.
        """
        m = Model(self.spark, self.root, self.build_ts, raw=self._raw)
        m.stg_tracks = stage(self.stg_tracks, "stg_tracks")
        m.stg_artists = stage(self.stg_artists, "stg_artists")
        m.stg_audio_features = stage(self.stg_audio_features, "stg_audio_features")
        m._dim = stage(self.dim_artists, "dim_artists")
        return m

    def tables(self) -> dict[str, DataFrame]:
        """The published relations by model name, as the quality suite reads them."""
        return {
            "stg_tracks": self.stg_tracks,
            "stg_artists": self.stg_artists,
            "stg_audio_features": self.stg_audio_features,
            "dim_artists": self.dim_artists,
            "fct_audio_features": self.fct_audio_features,
            "mart_audio_trends": marts.mart_audio_trends(self.latest_run),
        }


class StoredTables(Mapping):
    """The published relations by model name, each computed and stored when it is first read.

    A check that needs two relations so builds no more than those, and what they are made of.
    """

    NAMES = ["stg_tracks", "stg_artists", "stg_audio_features", "dim_artists", "fct_audio_features",
             "mart_audio_trends"]

    def __init__(self, model: Model):
        self._model = model
        self._stored: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._stored:
            self._stored[name] = stage(self._built(name), name)
        return self._stored[name]

    def _built(self, name: str) -> DataFrame:
        if name == "fct_audio_features":
            return marts.fct_audio_features(self["stg_tracks"], self["stg_audio_features"], self["dim_artists"],
                                            self._model.build_ts)
        if name == "mart_audio_trends":
            return marts.mart_audio_trends(marts.latest_run(self["fct_audio_features"]))
        return getattr(self._model, name)

    def __iter__(self) -> Iterator[str]:
        return iter(self.NAMES)

    def __len__(self) -> int:
        return len(self.NAMES)
