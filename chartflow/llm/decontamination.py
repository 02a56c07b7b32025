"""Find documents that hold benchmark passages, also when their parts were reordered.

Greedy string tiling covers a benchmark item with non-overlapping runs of words
that also stand in the document, longest first. Order does not matter, so a
passage whose sentences were shuffled is covered as well as one copied whole.

Running Karp-Rabin hashes of ``min_words`` words are the seeds. A fixed-size
bitmap of the benchmark's seeds drops nearly all document seeds where the text
is read; what is left is joined with the benchmark. The joined seeds of one
document and item hold all that tiling needs, so no text is shuffled, and a
passage that many documents share is spread over as many small groups.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.llm.bitmap import bitmap_of, holds
from chartflow.llm.hashing import NOT_WORD, text_slices, word_hashes, word_runs

MIN_WORDS = 5
MIN_COVERAGE = 0.5


def tile(here: np.ndarray, there: np.ndarray, size: int, words: int) -> list[tuple[int, int, int]]:
    """Tiles (document word, item word, length) of the greedy cover, longest first.

    Equal runs of ``size`` words start at ``here`` in the document and ``there`` in the item of
    ``words`` words. Equally long matches are taken in the document's order.
    """
    diagonal, here = np.unique(np.stack([there - here, here]), axis=1)
    new = np.flatnonzero((np.diff(diagonal, prepend=np.nan) != 0) | (np.diff(here, prepend=-2) != 1))
    lengths = np.diff(new, append=len(here)) + size - 1
    heap = list(zip((-lengths).tolist(), here[new].tolist(), (here + diagonal)[new].tolist()))
    heapq.heapify(heap)
    here_done, there_done, tiles = set(), set(), []
    while heap and len(there_done) < words:
        length, here, there = heapq.heappop(heap)
        free, run = [], 0
        for k in range(-length):
            if here + k in here_done or there + k in there_done:
                run = 0
            elif run:
                run += 1
                free[-1][0] = -run
            else:
                run = 1
                free.append([-1, here + k, there + k])
        if free and free[0][0] == length:
            tiles.append((here, there, -length))
            here_done.update(range(here, here - length))
            there_done.update(range(there, there - length))
        else:
            for part in free:
                if -part[0] >= size:
                    heapq.heappush(heap, tuple(part))
    return tiles


def _seeds(df: DataFrame, size: int, known=None) -> DataFrame:
    """One row per run of ``size`` words: id, seed, place, and the words of the row's text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_slices(batch.column("text")):
                words, first = word_hashes(data, offsets, NOT_WORD)
                seeds, rows, places = word_runs(words, first, size)
                if known is not None:
                    keep = holds(known.value, seeds)
                    seeds, rows, places = seeds[keep], rows[keep], places[keep]
                yield pa.record_batch({
                    "id": batch.column("id").take(pa.array(rows + row)),
                    "seed": seeds.view(np.int64), "place": places.astype(np.int32),
                    "words": np.diff(first)[rows].astype(np.int32)})

    kind = df.schema["id"].dataType.simpleString()
    return df.mapInArrow(read, f"id {kind}, seed long, place int, words int")


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
               min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item of which it covers ``min_coverage`` or more.

    Returns doc_id, item_id, item_words, covered_words, tiles and coverage, one row per pair.
    Words are runs of letters and digits, A-Z lower-cased. Texts of fewer than ``min_words``
    words, null texts and rows without an id match nothing. Repeated rows count once. Of items
    that share an id, the longest text counts. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").alias("id"), "text").dropna().distinct()
    texts = documents.select(F.col("doc_id").alias("id"), "text").dropna()
    known = _seeds(items, min_words)
    seeds = _seeds(texts, min_words, bitmap_of(known, "seed"))
    pairs = (seeds.select(F.col("id").alias("doc_id"), "seed", F.col("place").alias("here"))
             .join(known.withColumnsRenamed({"id": "item_id", "place": "there"}), "seed"))

    def cover(rows: pa.Table) -> pa.Table:
        words, here, there = (rows.column(c).to_numpy() for c in ("words", "here", "there"))
        most = int(words.max())
        # Fewer seeds than this cannot cover enough, even if no two overlap.
        enough = len(rows) * min_words >= most * min_coverage
        tiles = tile(here, there, min_words, most) if enough else []
        covered = pa.array([sum(t[2] for t in tiles)], pa.int32())
        return pa.table([*rows.select(["doc_id", "item_id"]).slice(0, 1).columns, pa.array([most], pa.int32()),
                         covered, pa.array([len(tiles)], pa.int32())],
                        names=["doc_id", "item_id", "item_words", "covered_words", "tiles"])

    kinds = {name: pairs.schema[name].dataType.simpleString() for name in ("doc_id", "item_id")}
    return (pairs.groupBy("doc_id", "item_id").applyInArrow(
                cover, f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, "
                       "item_words int, covered_words int, tiles int")
            .withColumn("coverage", F.col("covered_words") / F.col("item_words"))
            .filter(F.col("coverage") >= min_coverage))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
               min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``documents`` without those in which ``find_leaks`` finds a benchmark item."""
    leaks = find_leaks(documents, benchmark, min_words, min_coverage).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)
