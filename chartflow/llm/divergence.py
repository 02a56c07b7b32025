"""How far the sources of a language differ in the words they use.

Every document becomes an exact sparse vector of term counts, and the vectors are summed per source
and language. Only terms in a least number of the language's documents count; the vocabulary has no
other limit, so it stays a table like the counts themselves and never meets in one place. A term's
weight in a source is its share of the source's terms, with one occurrence added everywhere, in
parts of a thousand million; all sums are whole numbers.

Two sources differ by ``(p - q)**2 / q``, rounded down, summed over the vocabulary. Most terms are
missing from most sources, where their weight is one constant per source. So only terms that both
sources have are compared term by term; the rest is added up from how often each count occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartflow.sources.scratch import stage

#: A term is a run of ASCII letters and characters beyond ASCII.
NOT_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_DOCUMENTS = 3
#: The share of all terms is measured in these parts.
SCALE = 1_000_000_000


def term_counts(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Occurrences of each term that is in at least ``least_documents`` of a language's documents.

    Columns: lang, source, term, count, everywhere (the count in all sources) and once (true in one
    of the term's sources, to count terms by).
    """
    lang, source, text = (F.coalesce(F.col(c), F.lit("")) for c in ("lang", "source", "text"))
    terms = F.array_remove(F.split(F.translate(text, LETTERS, LETTERS.lower()), NOT_TERM), "")
    # In order, a term's first place in a document is where the one before differs.
    rows = documents.select(lang.alias("lang"), source.alias("source"), F.sort_array(terms).alias("terms"))
    places = F.arrays_zip("terms", F.array_prepend("terms", F.lit("")).alias("before"))
    sums = (rows.select("lang", "source", F.explode(places).alias("x")).filter("x.terms is not null")
            .groupBy("lang", "source", F.col("x.terms").alias("term"))
            .agg(F.count(F.lit(1)).alias("count"), F.count_if(F.expr("x.terms != x.before")).alias("documents")))
    of_term = Window.partitionBy("lang", "term")
    return (sums.withColumn("documents", F.sum("documents").over(of_term))
            .withColumn("everywhere", F.sum("count").over(of_term))
            .withColumn("once", F.col("source") == F.min("source").over(of_term))
            .filter(F.col("documents") >= least_documents).drop("documents"))


def _weight(count: str, total: str) -> Column:
    """The share of a term with ``count`` occurrences among ``total``, one more of every term added."""
    return F.expr(f"1 + (cast({count} + 1 as decimal(20,0)) * {SCALE}) div greatest({total} + terms, 1)")


def _apart(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _pairs(weights: DataFrame, groups: DataFrame) -> DataFrame:
    """Every ordered pair of a language's sources (lang, source, item) and how far they differ (value)."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("none_q"))
    base = _apart("none", "none_q")
    pairs = groups.join(other, "lang").filter("source != item")
    # How often each weight occurs is all that terms found in one source of a pair add.
    usual = stage(weights.groupBy("lang", "source", "none", "p").agg(F.count(F.lit(1)).alias("n")), "weights")
    own = usual.join(other, "lang").filter("source != item").select(
        "lang", "source", "item", (F.col("n") * (_apart("p", "none_q") - base)).alias("value"))
    others = usual.select("lang", F.col("source").alias("item"), F.col("none").alias("none_q"),
                          F.col("p").alias("q"), "n")
    others = groups.join(others, "lang").filter("source != item").select(
        "lang", "source", "item", (F.col("n") * (_apart("none", "q") - base)).alias("value"))
    # What both have was counted in either list; both directions of a pair are done at once.
    right = weights.select("lang", "term", F.col("source").alias("item"), F.col("none").alias("none_q"),
                           F.col("p").alias("q"))
    both = (weights.join(right, ["lang", "term"]).filter("source < item").groupBy("lang", "source", "item").agg(
        F.sum(_apart("p", "q") - _apart("p", "none_q") - _apart("none", "q") + base).alias("there"),
        F.sum(_apart("q", "p") - _apart("q", "none") - _apart("none_q", "p") + _apart("none_q", "none"))
        .alias("back")))
    parts = [pairs.select("lang", "source", "item", (F.col("terms") * base).alias("value")), own, others,
             both.select("lang", "source", "item", "there"),
             both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "back")]
    return reduce(DataFrame.union, parts).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, most_terms: int = 200,
                      least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """How sources of one language differ: lang, source, part, item, value and rank.

    Part ``pair`` ranks every other source of the language by how far it differs; part ``term``
    gives up to ``most_terms`` terms that the source uses more than its language does. Ranks start
    at 1, ties go to the smaller item. Null lang, source and text read as empty. A source without
    terms is compared like any other; where a language keeps no term, all its sources differ by 0.
    Repeated rows count as documents of their own. Other columns are ignored.
    """
    counts = stage(term_counts(documents, least_documents), "term_counts")
    sizes = counts.groupBy("lang").agg(F.count_if("once").alias("terms"), F.sum("count").alias("lang_total"))
    groups = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = groups.join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")),
                         ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0)
    groups = stage(groups.withColumn("none", _weight("0", "total")), "sources")
    weights = stage(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "none", _weight("count", "total").alias("p"),
        _weight("everywhere", "lang_total").alias("q")), "term_weights")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = weights.filter("p > q").select("lang", "source", F.lit("term").alias("part"),
                                           F.col("term").alias("item"), _apart("p", "q").alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most_terms)
    pairs = _pairs(weights.drop("q"), groups.select("lang", "source", "terms", "none"))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn(
        "rank", F.row_number().over(best)).unionByName(terms)
