"""Streaming maintenance of track staging.

Raw track rows arrive as files in any order and batching. Each micro-batch
reduces its valid rows to the newest loaded record per track id, merges them
into the stored state under the same rule, and commits the result as a new
version of the state table. Readers follow the table's version log, so a batch
that stops halfway leaves the state as it was.

"Newest ``loaded_at``, then lowest ``ingest_seq``" is an associative and
idempotent choice, so a late row never replaces a newer one, the final state
equals staging over the whole table, and a batch that is replayed after a
failure merges into the same state again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartflow.operators.dedupe import latest_per_key
from chartflow.operators.staging import REQUIRED_FIELDS, parsed_tracks, track_columns
from chartflow.schemas import RAW_TABLE
from chartflow.sources.versioned import VersionedTable


def merge_batch(state: VersionedTable, batch: DataFrame) -> None:
    """Merge one batch of raw track rows into the stored staging state."""
    rows = parsed_tracks(batch)
    for field in REQUIRED_FIELDS["tracks"]:
        rows = rows.filter(rows[field].isNotNull())
    if state.latest() is not None:
        rows = state.read().unionByName(rows)
    state.commit(latest_per_key(rows, ["track_id"]))


def maintain_staged_tracks(spark: SparkSession, source: str, state_folder: str,
                           checkpoint: str, max_files_per_trigger: int = 1) -> VersionedTable:
    """Run the staging stream over every raw-track file now in ``source`` and stop."""
    state = VersionedTable(spark, state_folder)
    stream = (spark.readStream.schema(RAW_TABLE)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    query = (stream.writeStream
             .foreachBatch(lambda df, _: merge_batch(state, df))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return state


def staged_tracks(state: VersionedTable) -> DataFrame:
    """The maintained staging table with its derived columns."""
    return track_columns(state.read())
