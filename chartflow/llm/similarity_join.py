"""Exact similarity join of documents on their word shingles, and the groups it links.

Two documents link when their shingle sets reach a Jaccard similarity. Sets that
similar share a token among the first few of each, whatever common order the
tokens have (prefix filter), so an inverted index over those few finds every link.
Two relations between sets keep the index lists from turning into all pairs:

* **Index skipping.** Rare tokens come first in the order, so passages that many
  documents share are hardly indexed. The lists are cut into blocks of like set
  size, and blocks whose sizes leave too little room for the needed overlap are
  skipped. So are pairs that share too few of the first tokens: all others stand
  behind them in the order, which bounds what they can add. Each entry also carries a
  short sketch of its set, whose differing bits are a lower bound of how many tokens
  two sets do not share; the join gives no row for pairs above what a link allows.
* **Answers of a similar set.** Long lists are first compared in small blocks, each with
  the list's central sets, which share most with the others. A set that links to another
  shares its group from then on, and the index only compares sets of different groups.
  A family of thousands of near copies so takes about as many comparisons as it has
  members, even where most of its members only link to the text that they stem from.

Which tokens count as rare decides the work only; every order gives the same links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartflow.llm.bitmap import bitmap_of, holds
from chartflow.operators.components import components
from chartflow.llm.hashing import mix, text_slices, word_hashes, word_runs
from chartflow.sources.scratch import settled, stage

WORDS = 5
PERCENT = 75
#: Tokens in more sets than this come later in the common order, in as many steps.
COMMON = (64, 4096)
_COMMON_BITS = 1 << 24
#: Tokens are counted where their hash is below this; sets of usual size index few others.
_COUNTED = np.uint64(int(0.4 * (1 << 62)))
_HASH = np.uint64((1 << 62) - 1)
#: Sets that are compared with each other at once.
BLOCK = 64
#: How many central sets of a long list stand in each of its blocks.
CENTRAL = 8
#: A set's sketch: 64-bit words in which every token flips one bit.
SKETCH = [f"bits_{k}" for k in range(8)]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int, common: list[np.ndarray]):
    """(tokens, first token of each row, set signature of each row) for a slice of texts.

    A row's tokens are distinct and in the common order: by frequency class, then by hash.
    """
    hashes, rows, _ = word_runs(*word_hashes(data, offsets), words, short_rows=True)
    hashes >>= np.uint64(2)
    tokens = hashes.copy()
    for table in common:
        tokens += holds(table, hashes).astype(np.uint64) << np.uint64(62)
    order = np.lexsort((tokens, rows))
    tokens, rows = tokens[order], rows[order]
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = (np.diff(tokens) != 0) | (np.diff(rows) != 0)
    tokens, rows, hashes = tokens[new], rows[new], hashes[order][new]
    first = np.searchsorted(rows, np.arange(len(offsets)))
    sums = np.zeros(len(tokens) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes), out=sums[1:])
    return tokens, first, mix(sums[first[1:]] - sums[first[:-1]])


def _sketches(tokens: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """The ``SKETCH`` words of each row's tokens."""
    rows, bits = len(first) - 1, 64 * len(SKETCH)
    at = np.repeat(np.arange(rows), np.diff(first)) * bits + (tokens & np.uint64(bits - 1)).astype(np.int64)
    odd = (np.bincount(at, minlength=rows * bits) & 1).astype(bool)
    words = np.packbits(odd).view(np.int64).reshape(rows, len(SKETCH))
    return {name: words[:, k].copy() for k, name in enumerate(SKETCH)}


def _prefix(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many first tokens of a set must hold one of any set that links to it."""
    return np.where(sizes > 0, sizes - (sizes * percent + 99) // 100 + 1, 0)


def _inner(first: np.ndarray, take: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, position) of the first ``take`` tokens of each row."""
    rows = np.repeat(np.arange(len(take)), take)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(take) - take, take)


class _Sets:
    """The shingle sets of one table of documents, read anew from the texts for each step."""

    def __init__(self, documents: DataFrame, words: int, percent: int):
        self.texts = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
        self.kind = documents.schema["doc_id"].dataType.simpleString()
        self.words, self.percent = words, percent
        self.common: list[Broadcast] = []

    def read(self, emit, schema: str, wanted: Broadcast | None = None) -> DataFrame:
        """Rows that ``emit`` makes of (ids, tokens, first token of each row, signatures).

        With a bitmap of ids, other texts are not even split into words.
        """
        words, common = self.words, self.common

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if wanted is not None:
                    key = batch.column("key").to_numpy().view(np.uint64)
                    batch = batch.filter(pa.array(holds(wanted.value, key)))
                for row, end, data, offsets in text_slices(batch.column("text")):
                    yield pa.record_batch(emit(batch.column("doc_id").slice(row, end - row),
                                               *shingle_sets(data, offsets, words,
                                                             [b.value for b in common])))

        return self.texts.mapInArrow(run, schema)

    def sizes(self) -> DataFrame:
        return self.read(lambda ids, tokens, first, sets: {
            "doc_id": ids, "set": sets.view(np.int64), "n": np.diff(first), **_sketches(tokens, first)},
            f"doc_id {self.kind}, set long, n long, " + ", ".join(f"{c} long" for c in SKETCH))

    def token_counts(self) -> DataFrame:
        """In how many documents each token with a low hash occurs."""

        def emit(ids, tokens, first, sets):
            found, counts = np.unique(tokens[tokens < _COUNTED], return_counts=True)
            return {"token": found.view(np.int64), "n": counts}

        return self.read(emit, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))

    def postings(self, shared: Broadcast) -> DataFrame:
        """Index entries of the tokens that more than one document holds, or that were not counted."""
        percent = self.percent

        def emit(ids, tokens, first, sets):
            sizes = np.diff(first)
            rows, at = _inner(first, _prefix(sizes, percent))
            found = tokens[first[rows] + at]
            keep = holds(shared.value, found) | (found & _HASH >= _COUNTED)
            rows, found = rows[keep], found[keep]
            return {"token": found.view(np.int64), "set": sets[rows].view(np.int64), "n": sizes[rows]}

        return self.read(emit, "token long, set long, n long").distinct()

    def tokens(self, sets: DataFrame, first_ids: DataFrame) -> DataFrame:
        """(doc_id, set, tokens) of the ``sets``, each from the first document that has it."""
        first = stage(first_ids.join(sets, "set", "left_semi"), "first_ids")

        def emit(ids, tokens, first, sets):
            content = tokens.tobytes()
            return {"doc_id": ids, "set": sets.view(np.int64),
                    "tokens": pa.array([content[8 * a: 8 * b] for a, b in zip(first, first[1:])], pa.binary())}

        wanted = bitmap_of(first.select(F.xxhash64("doc_id").alias("key")), "key")
        return self.read(emit, f"doc_id {self.kind}, set long, tokens binary", wanted).join(first, ["doc_id", "set"])

    def linked_in_blocks(self, blocks: DataFrame, first_ids: DataFrame) -> DataFrame:
        """Links (a, b) that join the sets of each block (block, set, central) into groups."""
        rows = blocks.join(self.tokens(blocks.select("set"), first_ids), "set")
        percent = self.percent

        def compare(block: pa.Table) -> pa.Table:
            block = block.sort_by([("central", "descending")])
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("tokens")]
            group, links = list(range(len(sets))), []
            for k, one in enumerate(sets):
                for j in range(k):
                    if group[j] != group[k] and _link(one, sets[j], percent):
                        links.append((k, j))
                        old = group[k]
                        group = [group[j] if g == old else g for g in group]
            ends = np.array(links, np.int64).reshape(-1, 2)
            ids = block.column("doc_id")
            return pa.table({"a": ids.take(pa.array(ends[:, 0])), "b": ids.take(pa.array(ends[:, 1]))})

        return stage(rows.select("block", "central", "doc_id", "tokens").groupBy("block").applyInArrow(
            compare, f"a {self.kind}, b {self.kind}"), "linked")

    def linked(self, pairs: DataFrame, first_ids: DataFrame) -> DataFrame:
        """Those pairs of sets (x, y) that link, as the first document of each (a, b)."""
        ends = pairs.select(F.col("x").alias("set")).union(pairs.select("y"))
        sets = stage(self.tokens(ends, first_ids).select("doc_id", "set", "tokens"), "sets")
        percent = self.percent
        both = pairs.join(sets.toDF("a", "x", "left"), "x").join(sets.toDF("b", "y", "right"), "y")

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = [_link(np.frombuffer(left.as_buffer(), np.uint64),
                              np.frombuffer(right.as_buffer(), np.uint64), percent)
                        for left, right in zip(batch.column("left"), batch.column("right"))]
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

        return stage(both.select("a", "b", "left", "right").mapInArrow(
            compare, f"a {self.kind}, b {self.kind}"), "linked")


def _link(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    least, most = sorted((len(one), len(two)))
    if 100 * least < percent * most:
        return False
    shared = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * shared >= percent * (least + most - shared)


def _first_tokens(n: Column, percent: int) -> Column:
    return n - F.ceil(n * percent / 100) + 1


def _shared(postings: DataFrame) -> DataFrame:
    """The index entries of tokens that several sets have, with the number of those ``sets``."""
    lists = postings.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    return postings.join(stage(lists, "lists"), "token")


def _blocks(postings: DataFrame, percent: int) -> DataFrame:
    """Blocks (block, set, central) of about ``BLOCK`` sets that have a token in common.

    Only sets that share much of what they index take part. A list too long for one block is dealt
    out at random, and its ``CENTRAL`` most typical sets, marked by 1, are in all of its blocks.
    """
    first = _first_tokens(F.col("n"), percent)
    own = (postings.groupBy("set", "n")
           .agg(F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("lists"),
                F.sum("sets").alias("met"))
           .filter(F.size("lists") >= 0.3 * first))
    # Most lists of a family's member are the family's, so the middle one tells how long those are.
    usual = F.element_at("lists", (F.size("lists") / 2 + 1).cast("int"))["sets"]
    alike = F.filter("lists", lambda x: x["sets"].between(usual * 0.7, usual * 1.5))
    chosen = stage(own.select("set", (F.col("met") / first).alias("typical"), F.array_min(F.transform(
        alike, lambda x: F.struct(x["token"], x["sets"]))).alias("list"))
        .select("set", "typical", "list.*")
        .withColumn("part", F.pmod(F.xxhash64("set"), F.ceil(F.col("sets") / BLOCK))), "chosen")
    parts = stage(chosen.filter(F.col("sets") > BLOCK).select("token", "part").distinct(), "parts")
    central = (postings.select("token", "set").join(parts.select("token").distinct(), "token")
               .join(chosen.select("set", "typical"), "set")
               .groupBy("token", F.pmod(F.xxhash64("set", F.lit(1)), F.lit(CENTRAL)).alias("place"))
               .agg(F.max(F.struct("typical", "set"))["set"].alias("set")))
    dealt = (chosen.select("token", "part", "set", F.lit(0).alias("central"))
             .union(parts.join(central, "token").select("token", "part", "set", F.lit(1)))
             .groupBy(F.xxhash64("token", "part").alias("block"), "set")
             .agg(F.max("central").alias("central")))
    dealt = stage(dealt, "blocks")
    return dealt.join(dealt.groupBy("block").count().filter("count > 1").select("block"), "block")


def _mixed(entries: DataFrame) -> DataFrame:
    """The (token, block) that have, with the blocks beside them, sets of more than one group."""
    spans = (entries.groupBy("token", "block").agg(F.min("group").alias("least"), F.max("group").alias("most"))
             .groupBy("token").agg(F.collect_list(F.struct("block", "least", "most")).alias("spans")))

    def meets(one: Column) -> Column:
        return F.exists("spans", lambda two: (F.abs(one["block"] - two["block"]) <= 1) & (
            (one["least"] != two["least"]) | (one["least"] != two["most"])))

    return spans.select("token", F.explode(F.filter("spans", meets)["block"]).alias("block"))


def _between_groups(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different groups that the index cannot rule out."""
    # A size and the largest that can link to it lie in one block or in neighbouring ones.
    block = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / percent)) + 1e-9)
    entries = stage(postings.join(groups.select("set", "group"), "set").select(
        "token", block.alias("block"), "set", "n", "group"), "entries")
    # Sketches are large, so only entries that can meet another group get one.
    entries = stage(entries.join(_mixed(entries), ["token", "block"]).join(
        groups.select("set", *SKETCH), "set"), "sketched_entries")
    block = F.col("block")

    def side(name: str, blocks: Column) -> DataFrame:
        return entries.select("token", blocks.alias("block"), F.col("set").alias(name),
                              *[F.col(c).alias(f"{c}_{name}") for c in ("n", "group", *SKETCH)])

    n_x, n_y = F.col("n_x"), F.col("n_y")
    behind = F.greatest(n_x - _first_tokens(n_x, percent), n_y - _first_tokens(n_y, percent))
    apart = reduce(add, [F.bit_count(F.col(f"{c}_x").bitwiseXOR(F.col(f"{c}_y"))) for c in SKETCH])
    return (side("x", F.explode(F.array(block, block + 1)))
            .join(side("y", block), ["token", "block"])
            .filter((F.struct("n_x", "x") < F.struct("n_y", "y"))
                    & (F.col("group_x") != F.col("group_y")) & (100 * n_x >= percent * n_y)
                    & ((100 + percent) * apart <= (100 - percent) * (n_x + n_y)))
            .groupBy("x", "y", "n_x", "n_y").agg(F.count(F.lit(1)).alias("shared"))
            .filter((100 + percent) * (F.col("shared") + behind) >= percent * (n_x + n_y))
            .select("x", "y"))


def group_similar(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    ``component_id`` is the least doc_id that links reach, the document's own included. Words are
    runs of bytes other than ASCII white space, A-Z lower-cased; a text of fewer than ``words``
    words has one shingle, its whole sequence. Texts without words and null texts link with
    nothing. Repeated rows each get a row. A row without an id takes its group's id, if any.
    Other columns are ignored.
    """
    sets = _Sets(documents, words, percent)
    rows = stage(sets.sizes(), "set_sizes")
    distinct = stage(rows.filter("n > 0").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), *[F.max(c).alias(c) for c in SKETCH]), "distinct_sets")
    first_ids = distinct.select("set", "doc_id")
    counts = stage(sets.token_counts().filter("n > 1"), "token_counts")
    sets.common = [bitmap_of(counts.filter(F.col("n") > n), "token", _COMMON_BITS) for n in COMMON]
    held = bitmap_of(counts, "token")
    postings = settled(lambda: _shared(stage(sets.postings(held), "postings")), "shared_postings")
    links = settled(lambda: sets.linked_in_blocks(_blocks(postings, percent), first_ids), "links_in_blocks")
    found = components(links)
    groups = distinct.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set", F.coalesce("component", "doc_id").alias("group"), *SKETCH)
    groups = stage(groups, "groups")
    pairs = settled(lambda: _between_groups(postings, groups, percent), "pairs")
    more = settled(lambda: sets.linked(pairs, first_ids), "links_between_groups")
    found = components(links.union(more))
    names = first_ids.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set", F.coalesce("component", "doc_id").alias("component_id"))
    own = rows.filter("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return (rows.filter("n > 0").join(stage(names, "names"), "set")
            .select("doc_id", "n", "component_id").union(own)
            .withColumnRenamed("n", "n_shingles"))


def keep_one_of_each_group(documents: DataFrame, words: int = WORDS,
                           percent: int = PERCENT) -> DataFrame:
    """``documents`` with only the least id of each group of similar texts."""
    others = settled(lambda: group_similar(documents, words, percent).filter(
        "doc_id != component_id").select("doc_id").distinct(), "copies")
    return documents.join(others, "doc_id", "left_anti").select(
        documents.columns)
