"""Intermediate results written once and read back.

A relation that several later steps read (staging during a quality run, the
unwrapped provider items during extraction) is written as Parquet under the
session's shared folder and read back. That computes it exactly once, cuts
the lineage, and survives the loss of an executor, since the files live in
the shared folder rather than on the executor that computed them.

Such a table needs room only while something still reads it: shuffle files go
as soon as the write that made them is done, and :func:`settled` deletes the
tables staged on the way to a result once that result is stored. They hold
texts and their words, which zstd packs much tighter than Spark's default.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from chartflow.session import run_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: What that setting was, once for each write under way.
_before: list[str] = []
_lock = Lock()

#: The fastest level of zstd: little slower than the default codec, and a quarter smaller on texts.
_PACKED = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

#: Folders staged since each enclosing ``settled`` began, innermost last.
_staged: list[list[str]] = []


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a new folder named for ``name`` and return it read back."""
    path = run_folder(df.sparkSession, name)
    if _staged:
        _staged[-1].append(path)
    return stage_at(df, path, **_PACKED)


@contextmanager
def _freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Free shuffle files after each write; the first of several writes at once sets it, the last resets it."""
    with _lock:
        if not _before:
            _before.append(spark.conf.get(_CLEANUP))
            spark.conf.set(_CLEANUP, "true")
        else:
            _before.append(_before[0])
    try:
        yield
    finally:
        with _lock:
            before = _before.pop()
            if not _before:
                spark.conf.set(_CLEANUP, before)


def stage_at(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder, free what the write shuffled, and return it read back.

    ``options`` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    with _freeing_shuffles(spark):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote, wherever the shared folder lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``build`` returns, then delete what was staged on the way to it."""
    _staged.append([])
    try:
        result = build()
    finally:
        made = _staged.pop()
    stored = stage(result, name)
    for path in made:
        delete_folder(stored.sparkSession, path)
    return stored
