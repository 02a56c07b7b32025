"""A table kept as immutable versions under one folder.

Plain Parquet has no transactions, and Spark cannot overwrite a table it is
reading. Each new state is therefore written to a fresh sub-folder, and only
after that write has committed is a row appended to the table's version log
(a small Parquet dataset). Readers follow the log's newest entry, so they
never see a half-written state, and a failed write leaves the previous
version in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.sources.tables import read_if_stored

LOG_SCHEMA = "version long, path string, applied_through date, committed_at timestamp"


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.log_path = f"{self.folder}/_versions"

    def _log(self) -> DataFrame | None:
        return read_if_stored(
            lambda: self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path))

    def latest(self) -> tuple[int, str, dt.date | None] | None:
        """(version, path, applied_through) of the newest committed version, if any."""
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).select("version", "path", "applied_through").first()
        return None if row is None else (row[0], row[1], row[2])

    def read(self) -> DataFrame:
        latest = self.latest()
        if latest is None:
            raise LookupError(f"no committed version under {self.folder}")
        return self.spark.read.parquet(latest[1])

    def commit(self, df: DataFrame, applied_through: dt.date | None = None,
               partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version, then record it in the log; returns it read back."""
        latest = self.latest()
        version = 1 if latest is None else latest[0] + 1
        path = f"{self.folder}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame(
            [(version, path, applied_through)], "version long, path string, applied_through date"
        ).withColumn("committed_at", F.current_timestamp())
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return self.spark.read.parquet(path)
