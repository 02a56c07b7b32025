"""Streaming ingest of landing files into the raw tables.

Landing-file rows (path, entity, run day, modification time, JSON text) arrive
as files in a source folder. Each micro-batch records the files it saw, then
reloads every run day it touched *in full* from all files seen so far for that
day: a day can span micro-batches, and the load replaces whole day partitions,
so the raw tables end up equal to one load of every loadable day, whatever the
batching. A day that is not (or no longer) loadable is cleared.

Progress lives in the query's checkpoint: after a stop, a restart with the
same checkpoint resumes with the next unprocessed file. A replayed batch only
appends the same file rows again (readers keep one row per file) and reloads
the same days, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.operators.dedupe import first_per_key
from chartflow.schemas import ENTITIES, LANDED_FILES
from chartflow.sources.landing import loadable_days
from chartflow.sources.raw_store import RAW_COLUMNS, RawStore, load_landed

EMPTY_RAW = RAW_COLUMNS.lower()


def seen_files(spark: SparkSession, folder: str, days: list) -> DataFrame:
    """Every landing file of ``days`` seen so far, one row per path (its latest version).

    The record of seen files is partitioned by run day, so only the folders
    of ``days`` are read: a batch's work follows the days it touched, not the
    whole history of the stream. A landing file belongs to one run day, so
    filtering by day before keeping each path's latest version is exact.
    """
    seen = spark.read.schema(LANDED_FILES).parquet(folder).filter(F.col("run_date").isin(days))
    return first_per_key(seen, ["file_path"], [F.col("modified_at").desc()])


def reload_days(store: RawStore, seen_folder: str, batch: DataFrame) -> None:
    """Record the batch's files, then reload every run day the batch touched."""
    spark = batch.sparkSession
    (batch.select(*LANDED_FILES.fieldNames()).write.mode("append")
     .partitionBy("run_date").parquet(seen_folder))
    touched = [r[0] for r in batch.select("run_date").distinct().collect()]
    if not touched:
        return
    files = seen_files(spark, seen_folder, touched)
    load_landed(store, files)
    loadable = {r[0] for r in loadable_days(files).filter("loadable").collect()}
    cleared = sorted(set(touched) - loadable)
    if cleared:
        empty = spark.createDataFrame([], EMPTY_RAW)
        for entity in ENTITIES:
            store.replace_days(entity, empty, cleared)


def ingest_landed_stream(spark: SparkSession, source: str, raw_root: str, checkpoint: str,
                         max_files_per_trigger: int = 1) -> RawStore:
    """Run the ingest over every file now in ``source`` and stop (``availableNow``)."""
    store = RawStore(spark, raw_root)
    seen_folder = f"{raw_root}/_seen_files"
    stream = (spark.readStream.schema(LANDED_FILES)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    query = (stream.writeStream
             .foreachBatch(lambda df, _: reload_days(store, seen_folder, df))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store
