"""Remove byte passages that already stand earlier in the corpus.

A passage is a string of ``length`` bytes; every byte that such a string covers
goes if the string also starts earlier (smaller id, or further ahead in the same
text). The method is a sparse suffix array:

1. Every window of ``length`` bytes picks the suffix in it whose first half window
   hashes lowest. Equal windows pick the same suffix, so repeats only have to be
   looked for among these suffixes, about one in 25 bytes.
2. Suffixes whose leading token (the hash of the first half window) occurs once are
   dropped where the text is read.
3. The others are range-partitioned on their leading tokens by Spark's sampled
   splitters. Each task sorts its bucket by multikey quicksort and compares
   neighbours: an equal neighbour ahead of a suffix means that all its windows are
   repeats. Where neighbours agree in part, and at both edges of a bucket, the
   windows are read once more and compared one by one as whole strings, which also
   settles repeats that continue in the next bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from chartflow.llm.bitmap import bitmap_of, holds
from chartflow.llm.hashing import BYTE_VALUES, mix, prefix_sums, run_hash, text_slices
from chartflow.sources.scratch import settled, stage

LENGTH = 100
_PLACE = np.uint64((1 << 32) - 1)
#: A span is packed into one number: its start, and its length in the last bits.
_LENGTH_BITS = 16
_LENGTH_MASK = (1 << _LENGTH_BITS) - 1


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray, length: int):
    """(leading token, suffix start, first window, last window) of a slice of texts.

    Every window of ``length`` bytes within a text belongs to exactly one suffix, chosen by
    the window's bytes alone.
    """
    lead, ends = length // 2, np.repeat(offsets[1:], np.diff(offsets))
    if len(data) < length:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    total, down = prefix_sums(BYTE_VALUES[data])
    tokens = mix((total[lead:] - total[:-lead]) * down[: len(data) - lead + 1])
    lowest = (tokens & ~_PLACE) | np.arange(len(tokens), dtype=np.uint64)
    left, width = length - lead + 1, 1
    while width * 2 <= left:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if left > width:
        lowest = np.minimum(lowest[: width - left], lowest[left - width:])
    window = np.flatnonzero(np.arange(length, len(data) + 1) <= ends[: len(lowest)])
    suffix = (lowest[window] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.diff(suffix, prepend=-1))
    last = np.append(new[1:], len(window))[: len(new)] - 1
    return tokens[suffix[new]], suffix[new], window[new], window[last]


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several keys; each further key is looked at only where the rest tie."""
    order = np.argsort(keys[0], kind="stable")
    new = np.diff(keys[0][order]) != 0
    for key in keys[1:]:
        run = np.concatenate(([0], np.cumsum(new)))[: len(order)]
        tied = np.flatnonzero(np.bincount(run)[run] > 1) if len(run) else run
        part = order[tied]
        order[tied] = part[np.lexsort((key[part], run[tied]))]
        new |= np.diff(key[order]) != 0
    return order


def _leading_tokens(texts: DataFrame, length: int) -> DataFrame:
    """Leading tokens that occur more than once among the sampled suffixes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                tokens, counts = np.unique(sampled_suffixes(data, offsets, length)[0],
                                           return_counts=True)
                yield pa.record_batch({"token": tokens.view(np.int64),
                                       "n": counts.astype(np.int32)})

    return (texts.select("text").mapInArrow(read, "token long, n int")
            .groupBy("token").agg(F.sum("n").alias("n")).filter("n > 1").select("token"))


def _read_suffixes(texts: DataFrame, known, length: int, emit, schema: str) -> DataFrame:
    """Rows that ``emit`` makes of the suffixes with a recurring leading token.

    It gets their ids, tokens, hashes of all bytes that their windows cover, first windows within
    the text, numbers of windows, and a function that hashes parts of those windows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_slices(batch.column("text")):
                token, suffix, first, last = sampled_suffixes(data, offsets, length)
                keep = holds(known.value, token)
                token, suffix, first, last = token[keep], suffix[keep], first[keep], last[keep]
                of = np.searchsorted(offsets, first, side="right") - 1
                sums = prefix_sums(BYTE_VALUES[data])
                around = mix(run_hash(sums, first, last + length) + (suffix - first).astype(np.uint64))
                yield pa.record_batch(emit(
                    batch.column("doc_id").take(pa.array(of + row)), token, around,
                    first - offsets[of], last - first + 1,
                    lambda k, start, size: run_hash(sums, first[k] + start, first[k] + start + size)))

    return texts.mapInArrow(read, schema)


def _suffixes(texts: DataFrame, known, length: int) -> DataFrame:
    kind = texts.schema["doc_id"].dataType.simpleString()
    return _read_suffixes(texts, known, length, lambda ids, token, around, start, windows, part: {
        "token": token.view(np.int64), "around": around.view(np.int64), "doc_id": ids,
        "start": start, "windows": windows.astype(np.int32)},
        f"token long, around long, doc_id {kind}, start long, windows int")


def _mark(ids: pa.Array, around: np.ndarray, start: np.ndarray) -> np.ndarray:
    """What a suffix is known by when the texts are read again.

    Ids that are not integers are left out; copies at the same place are then compared too.
    """
    number = np.uint64(0)
    if pa.types.is_integer(ids.type):
        number = mix(ids.to_numpy(zero_copy_only=False).astype(np.uint64))
    return mix(around ^ mix(start.astype(np.uint64) ^ number))


def _compare_neighbours(suffixes: DataFrame, length: int) -> DataFrame:
    """Spans of repeated windows, and the marks of suffixes whose windows need comparing."""
    schema = to_arrow_schema(suffixes.schema)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema).combine_chunks()
        if not len(rows):
            return
        token, around, start, windows = (rows.column(c).to_numpy()
                                         for c in ("token", "around", "start", "windows"))
        place = pc.rank(rows.column("doc_id"), tiebreaker="dense").to_numpy()
        order = multikey_order([token, around, place, start])
        new_token = np.diff(token[order], prepend=~token[order[0]]) != 0
        new_text = new_token | (np.diff(around[order], prepend=0) != 0)
        new_text[0] = True
        text, group = np.cumsum(new_text), np.cumsum(new_token)
        alike = np.bincount(group[new_text])[group] > 1
        single = new_text & (alike | (text == 1) | (text == text[-1]))
        chosen = order[~new_text | single]
        ids = rows.column("doc_id").combine_chunks()
        marks = _mark(ids, around.view(np.uint64), start).view(np.int64)
        yield pa.record_batch({
            "doc_id": ids.take(pa.array(chosen)),
            "start": start[chosen], "end": start[chosen] + windows[chosen] - 1 + length,
            "single": single[~new_text | single], "mark": marks[chosen]})

    kind = suffixes.schema["doc_id"].dataType.simpleString()
    parts = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return suffixes.repartitionByRange(parts, "token", "around", "doc_id", "start").mapInArrow(
        sort, f"doc_id {kind}, start long, end long, single boolean, mark long")


def _windows(texts: DataFrame, known, marked, length: int) -> DataFrame:
    """Every window of the marked suffixes, as two hashes of its bytes."""

    def emit(ids, token, around, start, windows, part):
        keep = np.flatnonzero(holds(marked.value, _mark(ids, around, start)))
        counts = windows[keep]
        of = np.repeat(keep, counts)
        inner = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        return {"doc_id": ids.take(pa.array(of)), "start": (start[of] + inner).astype(np.int32),
                "window": part(of, inner, length).view(np.int64),
                "check": part(of, inner, length // 2).astype(np.uint32).view(np.int32)}

    kind = texts.schema["doc_id"].dataType.simpleString()
    return _read_suffixes(texts, known, length, emit,
                          f"doc_id {kind}, start int, window long, check int")


def _all_but_first(windows: DataFrame, length: int) -> DataFrame:
    """Spans of the windows whose bytes also start earlier.

    Equal windows meet in order, so a task only has to remember the one before.
    """
    parts = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = windows.repartition(parts, "window").sortWithinPartitions("window", "check", "doc_id", "start")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            window, check = (batch.column(c).to_numpy() for c in ("window", "check"))
            again = np.concatenate(([(window[0], check[0]) == last],
                                    (window[1:] == window[:-1]) & (check[1:] == check[:-1])))
            last = window[-1], check[-1]
            start = batch.column("start").to_numpy()[again].astype(np.int64)
            yield pa.record_batch({"doc_id": batch.column("doc_id").filter(pa.array(again)),
                                   "start": start, "end": start + length})

    kind = windows.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(mark, f"doc_id {kind}, start long, end long")


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans (doc_id, start, end) of bytes covered by strings that also start earlier; they overlap."""
    texts = documents.select("doc_id", "text").dropna()
    known = bitmap_of(_leading_tokens(texts, length), "token")
    compared = settled(lambda: _compare_neighbours(stage(_suffixes(texts, known, length), "suffixes"), length),
                       "passages")
    marked = bitmap_of(compared.filter("single"), "mark")
    return compared.filter("not single").select("doc_id", "start", "end").unionByName(
        _all_but_first(_windows(texts, known, marked, length), length))


def _merged(spans: np.ndarray, size: int) -> np.ndarray:
    """The maximal runs (start, end) that packed spans cover in a text of ``size`` bytes."""
    start = np.sort(spans)
    start, end = start >> _LENGTH_BITS, np.minimum((start >> _LENGTH_BITS) + (start & _LENGTH_MASK), size)
    start, end = start[start < size], np.maximum.accumulate(end[start < size])
    new = np.flatnonzero(np.append(True, start[1:] > end[:-1])[: len(start)])
    return np.stack([start[new], end[np.append(new[1:], len(end))[: len(new)] - 1]], axis=1)


def drop_repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every text: doc_id, n_bytes, n_removed, removed (spans) and kept (bytes).

    ``removed`` lists the maximal removed runs as (start, end) byte positions. A cut may fall
    within a character, so ``kept`` is binary. Null and empty texts have no bytes; texts shorter
    than ``length`` stay whole. Ids are expected to be unique: rows that share one lose the spans
    found in any of them. Rows without an id stay whole. Other columns are ignored.
    """
    packed = F.shiftleft("start", _LENGTH_BITS) + F.col("end") - F.col("start")
    spans = repeated_spans(documents, length).groupBy("doc_id").agg(F.collect_list(packed).alias("spans"))
    rows = documents.select("doc_id", "text").join(spans, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
            removed, kept = [], []
            for text, found in zip(texts, batch.column("spans")):
                runs = _merged(found.values.to_numpy(), len(text)).tolist() if found.is_valid else []
                edges = [0, *(x for run in runs for x in run), len(text)]
                removed.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                "n_removed": pa.array([len(t) - len(k) for t, k in zip(texts, kept)], pa.int64()),
                "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()),
                                                                 ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, "
                                "removed array<struct<start: long, end: long>>, kept binary")
