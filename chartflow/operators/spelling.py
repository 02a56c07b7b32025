"""Artist names that are probably typing errors of another name.

Two names are near when at most two characters have to be inserted, deleted or replaced. Near names
share what is left of each after deleting up to two of its characters, so names meet by joining on
those remainders, never pair by pair. Long names have too many remainders: of a long name's three
parts, two changes leave one as it is, and the other name has it at nearly the same place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.functions import expressions as X
from chartflow.operators.staging import parse_records
from chartflow.schemas import ARTIST_RECORD, TRACK_RECORD
from chartflow.sources.scratch import stage

CHANGES = 2
#: One change is allowed for so many characters of the shorter name.
PER_CHANGE = 4
#: Names up to this length meet by what deletions leave of them.
SHORT = 24


def _remainders(name: str, deletions: int) -> set[str]:
    return {"".join(c for k, c in enumerate(name) if k not in gone)
            for n in range(deletions + 1) for gone in combinations(range(len(name)), n)}


def _parts(length: int) -> list[tuple[int, int]]:
    edges = [k * length // (CHANGES + 1) for k in range(CHANGES + 2)]
    return list(zip(edges, edges[1:]))


def marks_as_shorter(name: str) -> set[str]:
    """What a longer or equally long name near this one has among its ``marks_as_longer``."""
    changes = min(CHANGES, len(name) // PER_CHANGE)
    if not changes:
        return set()
    if len(name) <= SHORT:
        return _remainders(name, changes)
    return {f"{len(name)} {start} {name[start:end]}" for start, end in _parts(len(name))}


def marks_as_longer(name: str) -> set[str]:
    marks = _remainders(name, CHANGES) if len(name) - CHANGES <= SHORT else set()
    for length in range(max(len(name) - CHANGES, SHORT + 1), len(name) + 1):
        for start, end in _parts(length):
            marks |= {f"{length} {start} {name[start + k: end + k]}"
                      for k in range(-CHANGES, CHANGES + 1) if start + k >= 0}
    return marks


def _marked(names: DataFrame, marks, column: str) -> DataFrame:
    """One row per name and mark; marks are hashed, as pairs are compared in full afterwards.

    A small table of names has hundreds of times as many marks, so the names are dealt out first.
    """
    parts = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("name").to_pylist():
                found = sorted(marks(name))
                yield pa.record_batch({column: pa.array([name] * len(found), pa.string()),
                                       "mark": pa.array(found, pa.string())})

    return names.select("name").repartition(parts, "name").mapInArrow(mark, f"{column} string, mark string").select(
        column, F.xxhash64("mark").alias("mark"))


def misspelt_artist_names(raw_artists: DataFrame, raw_tracks: DataFrame) -> DataFrame:
    """Pairs of near names: misspelt_name, likely_name, distance and on how many days each occurs.

    The name that occurs on more days is the likelier one, the smaller name if they are even.
    """
    records = parse_records(raw_artists, ARTIST_RECORD).select(X.name_key("artist_name").alias("name"), "run_date")
    records = records.union(parse_records(raw_tracks, TRACK_RECORD).select(
        X.name_key("primary_artist_name"), "run_date"))
    names = stage(records.filter("name != ''").groupBy("name").agg(F.countDistinct("run_date").alias("days")), "names")
    length = F.length("one")
    # Spark takes the marks to be as few as the names and would broadcast them all from the driver.
    pairs = (_marked(names, marks_as_shorter, "one").hint("merge")
             .join(_marked(names, marks_as_longer, "two"), "mark")
             .filter((length < F.length("two")) | ((length == F.length("two")) & (F.col("one") < F.col("two"))))
             .select("one", "two").distinct()
             .withColumn("distance", F.levenshtein("one", "two", CHANGES))
             .filter(F.col("distance").between(1, F.floor(length / PER_CHANGE))))
    pairs = (pairs.join(names.toDF("one", "one_days"), "one").join(names.toDF("two", "two_days"), "two"))
    one, two = (F.struct((-F.col(f"{c}_days")).alias("less"), F.col(c).alias("name"), F.col(f"{c}_days").alias("days"))
                for c in ("one", "two"))
    return pairs.select(F.greatest(one, two).alias("misspelt"), F.least(one, two).alias("likely"), "distance").select(
        F.col("misspelt.name").alias("misspelt_name"), F.col("likely.name").alias("likely_name"), "distance",
        F.col("misspelt.days").alias("misspelt_days"), F.col("likely.days").alias("likely_days"))
