"""Daily runs on one lasting warehouse, from provider responses to fact, mart and checks.

All new days are extracted, landed as JSON and loaded in one go; then each is modelled in turn.
What a day changes becomes current all at once when its run is logged, so a run that stops halfway is
simply done again, and a new session goes on after the last day that finished.

Staging keeps the newest valid record per key from run to run. As later days are loaded later, a day
only has to be merged into those records; raw rows of earlier days are not parsed again.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.operators import dimension, marts, providers, quality, staging
from chartflow.operators.dedupe import latest_per_key
from chartflow.operators.response_errors import response_errors
from chartflow.plans import pipeline
from chartflow.schemas import ENTITIES, RECORDS
from chartflow.sources import landing
from chartflow.sources.raw_store import load_time
from chartflow.sources.scratch import stage
from chartflow.sources.warehouse import Warehouse

#: In this order a day's records are numbered, so the first provider's record wins a tie.
PROVIDER_RANK = {"spotify": 0, "lastfm": 1, "deezer": 2}
#: Of so many days at most, fact, mart and checks are made at the same time.
DAYS_AT_ONCE = 4


def _landed_rows(house: Warehouse, days: list[dt.date]) -> DataFrame:
    """The landed records of some days and all entities as raw rows.

    A later day counts as loaded later, by a microsecond a day.
    """
    since = F.datediff("run_date", F.lit(min(days)))
    parts = []
    for entity in ENTITIES:
        landed = landing.read_landing(house.spark, f"{house.folder}/landing", entity).filter(
            F.col("run_date").isin(days))
        record = F.struct(*[f.name for f in RECORDS[entity].fields])
        parts.append(landed.select(
            F.lit(entity).alias("entity"), "run_date", "ingest_seq",
            (load_time() + F.make_dt_interval(secs=since / F.lit(1000000))).alias("loaded_at"),
            F.to_json(record, {"ignoreNullFields": "false"}).alias("raw_data")))
    return reduce(DataFrame.unionByName, parts)


def extract(house: Warehouse, responses: DataFrame) -> DataFrame:
    """Land the responses' records, one folder per day; what was left out per day, and why."""
    records = providers.ProviderRecords(stage(providers.unwrap(responses), "items"))
    landing.land_records(pipeline.landable(responses, records, PROVIDER_RANK), f"{house.folder}/landing",
                         responses.select("run_date").distinct())
    failed = response_errors(responses, ["run_date"]).select(
        "run_date", F.col("provider").alias("origin"), F.col("endpoint").alias("part"),
        F.concat_ws(" ", "error_kind", "error_code", "message").alias("reason"), F.col("responses").alias("n"))
    few = providers.check_min_rows(responses, records.deezer_tracks).filter("not passed").select(
        "run_date", F.lit("deezer"), F.lit("all records"), F.lit("too few tracks"), "unique_tracks")
    return stage(failed.union(few), "left_out")


def _invalid(raw: DataFrame) -> DataFrame:
    """Raw rows that staging leaves out, in the form of ``extract``."""
    return reduce(DataFrame.union, [
        staging.staging_rejects(raw.filter(F.col("entity") == e), e).groupBy("run_date", "reason").count().select(
            "run_date", F.lit(e), F.lit("records"), F.concat(F.lit("missing "), "reason"), "count") for e in ENTITIES])


class _NewDays:
    """New days on their way into the warehouse, from their loaded rows to fact, mart and checks.

    ``current`` holds what one day leaves to the next: the newest records and the dimension.
    """

    def __init__(self, house: Warehouse, days: list[dt.date], left_out: DataFrame):
        self.house = house
        self.known = max(house.days, default=None)
        self.known_artists = house.raw("artists")
        self.current = {t: house.read(t) for t in ("dim_artists", *map("newest_{}".format, ENTITIES)) if house.has(t)}
        self.raw = house.load(_landed_rows(house, days), days)
        self.left_out = stage(left_out.union(_invalid(self.raw)), "left_out")
        self.left_out_before = house.read("left_out") if house.has("left_out") else None

    def newest(self, entity: str, day: dt.date) -> DataFrame:
        """The newest valid records, with the day's rows merged in."""
        rows = self.raw.filter((F.col("entity") == entity) & (F.col("run_date") == day))
        records = staging.valid_records(rows, entity)
        if f"newest_{entity}" in self.current:
            records = self.current[f"newest_{entity}"].unionByName(records)
        return latest_per_key(records, [staging.RECORD_KEYS[entity]])

    def dimension(self, day: dt.date) -> DataFrame:
        """The artist dimension with the day applied; a day before the newest known one rebuilds it."""
        artists = self.raw.filter("entity = 'artists'").drop("entity")
        if self.known and day < self.known:
            everything = self.known_artists.unionByName(artists.filter(F.col("run_date") <= day))
            return dimension.dim_artists_history(dimension.artist_snapshots(everything))
        snapshot = dimension.artist_snapshots(artists.filter(F.col("run_date") == day))
        if "dim_artists" not in self.current:
            return dimension.dim_artists_initial(snapshot)
        return dimension.apply_snapshot(self.current["dim_artists"], snapshot, day)

    def publish(self, day: dt.date, current: dict[str, DataFrame], written: dict[str, str]) -> int:
        """Write the day's fact, mart, report and what was left out so far; how many checks failed."""

        def write(table: str, rows: DataFrame) -> DataFrame:
            return self.house.write(table, rows, written)

        tables = {f"stg_{e}": staging.staged_columns(current[f"newest_{e}"], e) for e in ENTITIES}
        tables["dim_artists"] = current["dim_artists"]
        tables["fct_audio_features"] = write("fct_audio_features", marts.fct_audio_features(
            tables["stg_tracks"], tables["stg_audio_features"], tables["dim_artists"]))
        tables["mart_audio_trends"] = write("mart_audio_trends", marts.mart_audio_trends(
            marts.latest_run(tables["fct_audio_features"])))
        report = write("quality_report", quality.quality_report(self.house.spark, tables))
        left_out = self.left_out.filter(F.col("run_date") <= day)
        write("left_out", left_out if self.left_out_before is None else self.left_out_before.union(left_out))
        return report.filter("not passed").count()


def apply_days(house: Warehouse, days: list[dt.date], left_out: DataFrame) -> None:
    """Take landed days, oldest first, through to the mart; check each day and make it current.

    A day needs only the newest records and the dimension of the day before. While its fact, mart and
    checks are made, the next days' records are merged. Days become current one by one, in order.
    """
    new = _NewDays(house, days, left_out)
    unfinished: deque[tuple[dt.date, dict[str, str], Future]] = deque()

    def finish() -> None:
        day, written, checks = unfinished.popleft()
        failed = checks.result()
        house.commit("failed" if failed else "passed", failed, [day], written)

    with ThreadPoolExecutor(DAYS_AT_ONCE + len(ENTITIES) + 1) as pool:

        def start(function: Callable, *args) -> Future:
            return pool.submit(inheritable_thread_target(house.spark)(function), *args)

        for day in days:
            written: dict[str, str] = {}
            steps = {f"newest_{e}": start(lambda e=e: house.write(f"newest_{e}", new.newest(e, day), written))
                     for e in ENTITIES}
            steps["dim_artists"] = start(lambda: house.write("dim_artists", new.dimension(day), written))
            new.current = {table: step.result() for table, step in steps.items()}
            unfinished.append((day, written, start(new.publish, day, new.current, written)))
            if len(unfinished) == DAYS_AT_ONCE:
                finish()
        while unfinished:
            finish()


def apply_new_days(house: Warehouse, responses: DataFrame, last_day: dt.date | None = None) -> None:
    """Apply the run days that the warehouse lacks, oldest first, up to ``last_day`` if given."""
    pipeline.check_providers(responses)
    days = sorted(day for day, in responses.select("run_date").distinct().collect()
                  if day not in house.days and (last_day is None or day <= last_day))
    if days:
        apply_days(house, days, extract(house, responses.filter(F.col("run_date").isin(days))))
