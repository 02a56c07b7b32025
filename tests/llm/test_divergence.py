"""Source divergence against the rules written out over every term."""

import random
import re
from collections import Counter

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from chartflow.llm import divergence

DOCUMENT = "doc_id long, text string, lang string, source string, term string"
LOWER = str.maketrans(divergence.LETTERS, divergence.LETTERS.lower())


def expected(rows, least, most_terms):
    documents = [(lang or "", source or "", [t.translate(LOWER) for t in re.findall(
        "[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]) for _, text, lang, source, _ in rows]
    found = set()
    for lang in {d[0] for d in documents}:
        counts, seen = {}, Counter()
        for _, source, terms in (d for d in documents if d[0] == lang):
            counts.setdefault(source, Counter()).update(terms)
            seen.update(set(terms))
        kept = [t for t, n in seen.items() if n >= least]

        def weights(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        q = weights(sum(counts.values(), Counter()))
        p = {source: weights(count) for source, count in counts.items()}
        for source, count in counts.items():
            pairs = [(other, sum((p[source][t] - p[other][t]) ** 2 // p[other][t] for t in kept))
                     for other in counts if other != source]
            terms = [(t, (p[source][t] - q[t]) ** 2 // q[t]) for t in kept if count[t] and p[source][t] > q[t]]
            for part, values, most in (("pair", pairs, len(pairs)), ("term", terms, most_terms)):
                ranked = sorted(values, key=lambda x: (-x[1], x[0].encode()))[:most]
                found |= {(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)}
    return found


def made_up_documents():
    rng = random.Random(3)
    words = [f"w{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}" for k in range(60)] + ["Éa", "éa", "中文", "😀"]
    rows = [(i, " ".join(rng.choices(words[: 20 + 4 * (i % 11)], k=rng.randrange(40))) + " X_Y1z",
             ["en", "de", "", None][i % 4], ["a", "b", None, "c", "A"][i % 5], "clash") for i in range(200)]
    return rows + [(None, None, None, "only nulls", None), (1, "", "fr", "x", None), (1, "", "fr", "y", None),
                   (2, "few words", "xx", "z", None), (3, "long " * 30000, "en", "a", None)] + rows[:20]


def test_divergence_matches_the_rules_written_out(spark):
    rows = made_up_documents()
    documents = spark.createDataFrame(rows, DOCUMENT)
    for least, most_terms in ((3, 200), (5, 7)):
        found = divergence.source_divergence(documents, most_terms, least).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == expected(rows, least, most_terms)


def test_term_counts_are_those_of_spark_count_vectors(spark):
    rows = [r for r in made_up_documents() if r[2] == "en"]
    found = divergence.term_counts(spark.createDataFrame(rows, DOCUMENT)).groupBy("term").agg(
        F.sum("count").alias("n"), F.count_if("once").alias("once")).collect()
    words = spark.createDataFrame([(re.findall(r"[^\W\d_]+|😀", r[1].translate(LOWER)),) for r in rows], "terms array<string>")
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=3.0, vocabSize=2 ** 31 - 1).fit(words)
    sums = Counter()
    for row in model.transform(words).select("vector").collect():
        sums.update(dict(zip(map(int, row.vector.indices), row.vector.values)))
    assert {r.term: r.n for r in found} == {model.vocabulary[k]: n for k, n in sums.items()}
    assert all(r.once == 1 for r in found)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCUMENT)).collect() == []
