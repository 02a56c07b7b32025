"""Drop lines whose template recurs across documents, with a fixed-depth log-template tree.

A line descends the tree by its number of tokens and then by its leading tokens, in which
anything with a digit counts as variable. The lines of one leaf are generalised together: a
token that enough documents have at the same place stays, any other becomes a variable. Lines
that keep most of their tokens and whose template recurs in enough documents are dropped.

Copies of one document would make every line of it look recurrent. Documents therefore count by
a signature of their own lines: those that few documents share, be it with a word changed. What
many pages of a site have in common never decides it. Where a document's other lines are all
shared ones, it is taken for a copy and counts by the longest word of them. A line that has no
other beside it, or only shared ones while it is the document's own, counts once per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartflow.sources.scratch import settled, stage

LEADING_TOKENS = 3
LEAST_DOCUMENTS = 10
#: Largest share of a line's tokens that may be variable.
VARIABLE = 0.2
#: A line is recognised by any three of so many longest words, so that one may change.
LONGEST_WORDS = 4


def _general(token: Column) -> Column:
    return F.when(token.rlike("[0-9]"), "<*>").otherwise(token)


def _signatures(longest: Column) -> Column:
    """Hashes of a line's longest words: of all for a short line, else of all but one each.

    The first one also stands for the line itself.
    """
    words = [F.get(longest, F.lit(k)) for k in range(LONGEST_WORDS)]
    all_but_one = [F.xxhash64(*words[:k], *words[k + 1:]) for k in reversed(range(LONGEST_WORDS))]
    return F.when(F.size(longest) < LONGEST_WORDS, F.array(F.xxhash64(longest))).otherwise(
        F.array(*all_but_one))


def _recurs(rows: DataFrame, least_documents: int, *keys: str, by: str = "origin") -> DataFrame:
    """The ``keys`` that at least so many documents have, counted ``by`` a column."""
    return rows.select(*keys, by).distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_documents).drop("n")


def _placed_tokens(documents: DataFrame, least_documents: int) -> DataFrame:
    """The tokens of all lines in leaves that recur, with their places and the lines' origins."""
    # Rare white space becomes a space first, so that lines split on one fixed character.
    text = F.regexp_replace("text", r"[\t\x0B\f\r]", " ")
    lines = stage(
        documents.filter("doc_id is not null")
        .select("doc_id", F.posexplode(F.split(text, "\n")).alias("at", "line"))
        .filter(F.trim("line") != "")  # a filter on the tokens would split every line twice
        .select("doc_id", "at", F.array_remove(F.split("line", " "), "").alias("tokens"))
        .withColumn("leaf", F.xxhash64(F.size("tokens"), F.transform(
            F.slice("tokens", 1, LEADING_TOKENS), _general)))
        .withColumn("longest", F.slice(F.sort_array(F.transform(
            F.array_distinct("tokens"), lambda w: F.struct(F.length(w), F.xxhash64(w))), False),
            1, LONGEST_WORDS))
        .select("doc_id", "at", "tokens", "leaf", F.get("longest", F.lit(0)).alias("word"),
                _signatures(F.col("longest")).alias("signatures")), "lines")

    signed = lines.select("doc_id", F.get("signatures", F.lit(0)).alias("line"),
                          F.explode("signatures").alias("signature"), "word")
    shared = stage(_recurs(signed, least_documents, "signature", by="doc_id"), "shared_signatures")
    own = (signed.join(shared.withColumn("shared", F.lit(True)), "signature", "left")
           .groupBy("doc_id", "line").agg(F.count("shared").alias("shared"), F.first("word").alias("word"))
           .select("doc_id", F.struct((F.col("shared") == 0).alias("own"), "word", "line").alias("line")))
    # The two lines that say most about a document, so that one is left beside any line.
    telling = stage(own.groupBy("doc_id").agg(F.slice(F.sort_array(
        F.collect_list("line"), False), 1, 2).alias("telling")), "telling_lines")

    def with_origin(rows: DataFrame) -> DataFrame:
        first, second = F.get("telling", F.lit(0)), F.get("telling", F.lit(1))
        is_first = first["line"] == F.get("signatures", F.lit(0))
        other = F.when(is_first, second).otherwise(first)
        origin = F.when(other["own"], other["line"]).when(
            other.isNull() | (is_first & first["own"]), F.xxhash64("doc_id")).otherwise(
            F.xxhash64(other["word"]))
        return rows.join(telling, "doc_id").withColumn("origin", origin).drop("telling", "signatures")

    leaves = stage(_recurs(with_origin(lines.select("doc_id", "leaf", "signatures")), least_documents, "leaf"),
                   "leaves")
    return with_origin(lines.join(leaves, "leaf").drop("word")).select(
        "doc_id", "origin", "at", "leaf", F.posexplode("tokens").alias("place", "token")).withColumn(
        "token", F.xxhash64(_general(F.col("token"))))


def recurring_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(doc_id, at) of every line with a recurring template; ``at`` counts lines from 0."""
    places = settled(lambda: _placed_tokens(documents, least_documents), "tokens")
    kept = stage(_recurs(places, least_documents, "leaf", "place", "token"), "kept_tokens")
    templates = (places.join(kept.withColumn("kept", F.lit(1)), ["leaf", "place", "token"], "left")
                 .groupBy("doc_id", "at", "origin", "leaf").agg(
                     F.count(F.lit(1)).alias("tokens"), F.count("kept").alias("kept"),
                     F.sum(F.when(F.col("kept") == 1, F.xxhash64("place", "token"))
                           .cast("decimal(38,0)")).alias("template"))
                 .filter(F.col("tokens") - F.col("kept") <= VARIABLE * F.col("tokens")))
    templates = stage(templates.select("doc_id", "at", "origin", "leaf", "template"), "templates")
    return templates.join(stage(_recurs(templates, least_documents, "leaf", "template"), "recurring"),
                          ["leaf", "template"]).select("doc_id", "at")


def drop_recurring_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``documents`` with recurring lines cut from ``text``, and their number as ``dropped_lines``.

    Every row stays, with an empty text if all its lines recur; null and empty texts stay as they
    are. Blank lines never recur. Where a column ``n_chars`` exists it follows the new text. Rows
    that share an id lose the lines found in any of them; rows without an id keep theirs. An
    existing ``dropped_lines`` is replaced.
    """
    found = settled(lambda: recurring_lines(documents, least_documents).groupBy("doc_id").agg(
        F.collect_set("at").alias("_recurring")), "recurring_lines")
    rest = F.array_join(F.filter(F.split("text", "\n"),
                                 lambda line, at: ~F.array_contains("_recurring", at)), "\n")
    # The numbers of lines fit in memory part by part, so that no text has to be sorted.
    rows = documents.join(found.hint("shuffle_hash"), "doc_id", "left")
    text = F.when(F.col("_recurring").isNull(), F.col("text")).otherwise(rest)
    new = {"text": text}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(F.col("_recurring").isNull(), F.col("n_chars")).otherwise(
            F.length(rest)).cast(documents.schema["n_chars"].dataType)
    columns = [new.get(c, F.col(c)).alias(c) for c in documents.columns if c != "dropped_lines"]
    return rows.select(*columns, F.when(F.col("_recurring").isNull(), 0).otherwise(
        F.size("_recurring")).alias("dropped_lines"))
