"""The text operators against brute force, exact round trips and small made-up cases."""

import glob
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chartflow.llm import (decontamination, fingerprints, licenses, line_templates, packing,
                           repeated_passages, sharding, similarity_join, toxicity, warc)
from chartflow.session import run_folder, shared_root

DOCUMENT = "doc_id long, text string"


def words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n)]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_archives_round_trip_with_revisits_and_odd_rows(spark):
    page = "<p>\r\n\r\nWARC/1.1\r\n" + "é" * 600
    rows = [(1, "http://a", page), (7, "http://b\r\nX: y", page), (3, None, page), (4, "http://c", None),
            (5, "http://d", "short"), (6, "http://e", "short"), (None, "http://f", page)]
    folder = f"{run_folder(spark, 'test_archives')}/warc"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = warc.read_captures(spark, folder).collect()
    assert len(found) == len(rows) and all(r.request and r.metadata for r in found)
    kinds = {r.capture_id.split(":")[2]: r for r in found}
    assert kinds["7"].response.payload == page.encode()
    assert {k for k, r in kinds.items() if r.response.record_type == "revisit"} == {"1", "3"}
    assert kinds["1"].response.refers_to == kinds["7"].capture_id
    assert kinds["1"].response.payload_bytes == len(page.encode())
    assert kinds["4"].response.payload_bytes == 0


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i}") for i in range(60)] + [(100 + i, f"copy {i % 5}") for i in range(20)]
    found = sharding.assign_shards(spark.createDataFrame(rows, DOCUMENT), shards=8).collect()
    by_shard = [sorted(r.slot for r in found if r.shard == k) for k in range(8)]
    assert by_shard == [list(range(10))] * 8
    for k in range(5):
        assert len({r.shard for r in found if r.doc_id >= 100 and r.doc_id % 5 == k}) == 1


@pytest.mark.parametrize("copies, most_apart", [(2, 0), (5, 0), (3, 6)])
def test_copies_meet_where_every_text_has_some(spark, copies, most_apart):
    rows = [(i, f"text {i % (90 // copies)}") for i in range(90)]
    found = sharding.assign_shards(spark.createDataFrame(rows, DOCUMENT), shards=9).collect()
    assert [sum(r.shard == k for r in found) for k in range(9)] == [10] * 9
    assert len({(r.text_crc32, r.shard) for r in found}) - 90 // copies <= most_apart


def test_moves_between_full_shards_need_a_way_back():
    assert sharding._accepted({(0, 1): 3, (1, 2): 2, (2, 0): 5}, {}) == {(0, 1): 2, (1, 2): 2, (2, 0): 2}
    assert sharding._accepted({(0, 1): 3}, {1: 2}) == {(0, 1): 2}
    assert sharding._accepted({(0, 1): 3}, {}) == {}


def test_recurring_line_templates_go_and_copied_documents_stay(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, 20)) + f"\nPage {i} of this great site was visited today by me")
            for i in range(15)]
    copied = " ".join(words(rng, 20)) + "\n" + " ".join(words(rng, 12))
    rows += [(100 + i, copied) for i in range(15)] + [(200, None), (201, "")]
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(
        spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert all(found[i].text == rows[i][1].split("\n")[0] for i in range(15))
    assert all(found[100 + i].text == copied for i in range(15))
    assert found[200].text is None and found[201].text == ""


def test_shared_lines_with_long_words_and_whole_texts_recur(spark):
    rng = random.Random(8)
    footer = ("\nTerms: https://www.example.com/legal/terms-and-conditions"
              "\nSubscribe to our newsletter-of-the-week-and-month for weekly news")
    rows = [(i, " ".join(words(rng, 12)) + footer) for i in range(15)]
    rows += [(100 + i, f"The page {i} was removed on request of its author") for i in range(15)]
    base = [words(rng, 12) for _ in range(6)]
    for i in range(40):
        copy = [list(line) for line in base]
        copy[i % 6][i % 11] = words(rng, 1)[0]
        rows.append((200 + i, "\n".join(map(" ".join, copy))))
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(
        spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert all(found[i] == text.removesuffix(footer) for i, text in rows[:15])
    assert all(found[100 + i] == "" for i in range(15))
    assert all(found[i] == text for i, text in rows[30:])


def test_texts_are_not_sorted_to_cut_their_lines(spark):
    docs = spark.createDataFrame([(1, "one line\nanother line"), (None, "a line")], DOCUMENT)
    plan = line_templates.drop_recurring_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(3)
    passage, base = " ".join(words(rng, 30)), words(rng, 80)
    texts = [None, "", "short", "ab" * 300, passage, " ".join(base[:40]) + passage + " ".join(base[40:])]
    for _ in range(12):
        copy = list(base)
        copy[rng.randrange(80)] = "changed"
        texts.append(" ".join(copy) + passage[rng.randrange(90):])
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k: k + 100] in seen:
                covered[k: k + 100] = b"\1" * 100
            seen.add(data[k: k + 100])
        want[i] = bytes(b for b, c in zip(data, covered) if not c)
    found = repeated_passages.drop_repeated_passages(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENT).repartition(3)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == want


def test_reordered_benchmark_passages_are_found(spark):
    rng = random.Random(4)
    item = words(rng, 40)
    around = " ".join(words(rng, 50))
    rows = [(1, f"{around} {' '.join(item[20:] + item[:20])} {around}"), (2, around), (3, None), (4, ""),
            (5, f"{around} {' '.join(item[:12])}")]
    found = decontamination.find_leaks(
        spark.createDataFrame(rows, DOCUMENT),
        spark.createDataFrame([(9, " ".join(item)), (8, None)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.covered_words, r.tiles) for r in found] == [(1, 9, 40, 2)]


def plain_tiling(document, item, size):
    """Greedy string tiling by trying every pair of places in each round."""
    here_done, there_done, tiles = set(), set(), 0
    while True:
        best = (size - 1, 0, 0)
        for h in range(len(document)):
            for t in range(len(item)):
                n = 0
                while (h + n < len(document) and t + n < len(item) and document[h + n] == item[t + n]
                       and h + n not in here_done and t + n not in there_done):
                    n += 1
                best = max(best, (n, -h, -t))
        length, h, t = best[0], -best[1], -best[2]
        if length < size:
            return len(there_done), tiles
        here_done.update(range(h, h + length))
        there_done.update(range(t, t + length))
        tiles += 1


def test_tiling_matches_trying_every_pair(spark):
    rng = random.Random(11)
    items = {k: rng.choices("abcdefgh"[: 3 + k], k=30) for k in range(5)}
    texts = {}
    for k in range(30):
        item = items[k % 5]
        cut = rng.randrange(5, 25)
        texts[k] = rng.choices("abxyz", k=8) + item[cut:] + rng.choices("abxyz", k=5) + item[:cut]
    found = decontamination.find_leaks(
        spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], DOCUMENT),
        spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()], "item_id long, text string"),
        min_words=3, min_coverage=0.5).collect()
    plain = {(d, i): plain_tiling(t, item, 3)[0] for d, t in texts.items() for i, item in items.items()}
    assert {(r.doc_id, r.item_id): r.covered_words for r in found} == {
        pair: covered for pair, covered in plain.items() if covered >= 15}


def test_one_word_repeated_very_often_is_tiled(spark):
    found = decontamination.find_leaks(
        spark.createDataFrame([(1, "word " * 20000)], DOCUMENT),
        spark.createDataFrame([(9, "word " * 60)], "item_id long, text string")).collect()
    assert [(r.covered_words, r.tiles) for r in found] == [(60, 1)]


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \t", "one two", "One  TWO"]
    for family in range(4):
        base = words(rng, rng.randrange(8, 120))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words(rng, 3))
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k: k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = similarity_join.group_similar(spark.createDataFrame(list(enumerate(texts)), DOCUMENT)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), group[i]) for i in range(len(sets))}


def stored_tables(spark):
    """The kinds of intermediate tables that are stored now, with how many there are of each."""
    root = f"{shared_root(spark).removeprefix('file:')}/chartflow"
    return Counter(os.path.basename(os.path.dirname(path)) for path in glob.glob(f"{root}/*/*"))


def test_grouping_and_line_removal_delete_what_no_later_step_reads(spark):
    rng = random.Random(21)
    texts = [" ".join(words(rng, 30)) + "\nSubscribe to our weekly news" for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:2])), DOCUMENT)
    before = stored_tables(spark)
    similarity_join.group_similar(docs)
    line_templates.drop_recurring_lines(docs)
    left = stored_tables(spark) - before
    assert not {"postings", "blocks", "entries", "sketched_entries", "sets", "lines", "tokens"} & set(left)


def test_only_tokens_that_other_groups_of_like_size_hold_are_compared(spark):
    rows = [(1, 5, 10), (1, 6, 20), (2, 5, 10), (2, 7, 20), (3, 5, 10), (3, 6, 10), (4, 5, 10), (4, 5, 20), (4, 7, 10)]
    found = similarity_join._mixed(spark.createDataFrame(rows, "token long, block long, group long")).collect()
    assert sorted(map(tuple, found)) == [(1, 5), (1, 6), (4, 5)]


def test_rows_with_missing_or_repeated_ids_are_prepared_like_others(spark):
    rng = random.Random(12)
    copied, other = " ".join(words(rng, 30)), " ".join(words(rng, 30))
    rows = [(7, copied), (7, copied), (9, copied), (None, copied), (None, other), (None, other)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCUMENT), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, copied), (None, other)], key=str)
    own = [" ".join(words(rng, 12)) for _ in range(12)]
    pages = spark.createDataFrame([(None, f"{text}\nSubscribe to our weekly news") for text in own], DOCUMENT)
    assert {r.text for r in corpus_pipeline.drop_recurring_lines(spark, pages, "").collect()} == set(own)


def test_stages_keep_columns_that_carry_helper_names(spark):
    names = "doc_id long, text string, _id long, _part string, _offset long, _given_id long, _first long"
    docs = spark.createDataFrame([(1, "a b c d e f", 5, "p", 6, 7, 8), (2, "a b c d e f", 5, "p", 6, 7, 8)], names)
    for function in (corpus_pipeline.drop_recurring_lines, corpus_pipeline.keep_one_of_each_group):
        assert tuple(function(spark, docs, "").orderBy("doc_id").first()) == (1, "a b c d e f", 5, "p", 6, 7, 8)


def test_ids_of_special_tokens_and_endless_spaces_are_those_of_the_tokenizer():
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    encode, tokenizer = packing.text_encoder(content), Tokenizer.from_str(content)
    for text in ("a<|endoftext|>b <|endoftext|>", " " * 1_000_000 + "x", "\n" * 1_000_000, "it's  Été 12 中文 \x00\x7f"):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_token_once(spark, odd_documents):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    pieces = packing.pack(odd_documents, vocabulary("byte_bpe_50k.json")).orderBy("doc_id", "start").collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= 1024 for p in pieces)
    for row in odd_documents.collect():
        ids = b"".join(bytes(p.ids) for p in pieces if p.doc_id == row.doc_id)
        want = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(ids, "<u4").tolist() == want


def test_license_notices_are_found_despite_small_changes(spark):
    rows = [(1, "Some text.\nreleased under the  MIT license"), (2, "The license was released."), (3, None),
            (4, "This work is licensed under the GNU\nGeneral Public License, version 3."), (5, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (4, "GPL-3.0")]


NAMED = [
    ("Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
    ("Creative Commons Attribution-NoDerivatives 4.0 International License", "CC-BY-ND-4.0"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC-BY-NC-SA-4.0"),
    ("Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
    ("Creative Commons Attribution 2.5 Generic License", "CC-BY-2.5"),
    ("GNU General Public License, version 2", "GPL-2.0"), ("GNU General Public License, version 3", "GPL-3.0"),
    ("GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    ("GNU Affero General Public License, version 3", "AGPL-3.0")]


def test_licences_of_a_family_are_told_apart(spark):
    rows = [(k, f"Some words. This work is licensed under {'the' if 'GNU' in name else 'a'} {name}. More words.")
            for k, (name, _) in enumerate(NAMED)]
    rows += [(20, "Licensed under CC BY 4.0."), (21, "Licensed under CC BY-SA 4.0."),
             (22, "This work is licensed under the GNU General Public License, version 7."),
             (23, "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted, provided that the above copyright notice and this permission notice appear in "
                  "all copies. THE SOFTWARE IS PROVIDED AS IS")]
    found = sorted((r.doc_id, r.license) for r in licenses.find_licenses(spark.createDataFrame(rows, DOCUMENT)).collect())
    assert found == [(k, code) for k, (_, code) in enumerate(NAMED)] + [
        (20, "CC-BY-4.0"), (21, "CC-BY-SA-4.0"), (23, "ISC")]


def test_license_notices_are_found_inside_lines_and_across_them(spark):
    gpl = """/* Some tool.
     * This program is free software; you can redistribute it and/or
     * modify it under the terms of the GNU General Public License
     * as published by the Free Software Foundation; either version {}
     * of the License, or (at your option) any later version.
     */"""
    mit = "Copyright 2020 Foo. Released under the MIT License. All rights reserved. "
    filler = " ".join(words(random.Random(9), 300))
    rows = [(1, f"{filler}\n{gpl.format(2)}\n{filler}"), (2, gpl.format(3)), (3, filler + mit + filler + mit),
            (4, "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License."),
            (5, f"{filler} under the license of the software {filler}")]
    found = licenses.find_licenses(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert sorted((r.doc_id, r.license, r.notices) for r in found) == [
        (1, "GPL-2.0-or-later", 1), (2, "GPL-3.0-or-later", 1), (3, "MIT", 2), (4, "CC-BY-SA-4.0", 1)]


def test_fingerprints_take_every_part_of_a_long_text_into_account():
    rng = np.random.default_rng(3)
    kmers = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)
    other = rng.integers(1 << 62, 1 << 63, 5000, dtype=np.uint64)
    low = kmers <= np.sort(kmers)[300]
    other[low] = kmers[low]
    assert (fingerprints.order_minhash(kmers) == fingerprints.order_minhash(other)).mean() < 0.1


def test_fingerprints_tell_edits_and_order(spark):
    rng = random.Random(6)
    base = words(rng, 200)
    texts = [" ".join(base), " ".join(base[:190] + words(rng, 10)), " ".join(base[100:] + base[:100]),
             " ".join(words(rng, 200)), " ".join(base), None, ""]
    df = spark.createDataFrame([(t, " ".join(base)) for t in texts], "text string, other string")
    df = df.select(fingerprints.fingerprint("text").alias("one"), fingerprints.fingerprint("other").alias("two"))
    same, edited, moved, other, again, null, empty = [
        r[0] for r in df.select(fingerprints.likeness(F.col("one"), F.col("two"))).collect()]
    assert same == again == 1.0 and edited > 0.8 and edited > moved > other and null == empty < 0.2


def test_toxicity_on_held_out_texts():
    rng = random.Random(7)
    # "vilgar..." stands for insults; the words are made up for the test.
    ordinary = [" ".join(words(rng, 60)) for _ in range(80)]
    toxic = [" ".join(words(rng, 40) + ["vilgar" + rng.choice(["on", "ish", "ed"])] + words(rng, 20))
             for _ in range(40)]
    model = toxicity.fit(toxic[:30], ordinary[:60])
    sums = [sum(g - model.margin for g in gains if g > model.margin)
            for gains in model.evidence(toxic[30:] + ordinary[60:] + ["", None])]
    assert [s >= model.threshold for s in sums] == [True] * 10 + [False] * 22


def test_toxic_words_count_between_signs_short_and_without_spaces():
    rng = random.Random(10)
    # "vilgaron", "zug" and the Chinese characters stand for insults; all are made up for the test.
    ordinary = [" ".join(words(rng, 60)) + " zugabe 山水" + "".join(rng.choices("天地人日月", k=9)) for _ in range(60)]
    toxic = [" ".join(words(rng, 40) + [insult] + words(rng, 20)) for insult in ("vilgaron", "zug", "火木金土")
             for _ in range(20)]
    model = toxicity.fit(toxic, ordinary)
    texts = ['"vilgaron', "(vilgaron", "*vilgaron*", "you-vilgaron", "<b>vilgaron</b>", "a zug!", "天地火木金土人",
             "zugabe", "天地人", "avilgaron"]
    found = [any(g > model.margin for g in gains) for gains in model.evidence(texts)]
    assert found == [True] * 7 + [False] * 3


def test_long_texts_need_a_toxic_passage():
    rng = random.Random(11)
    # "vilgaron" stands for an insult that ordinary texts quote now and then; made up for the test.
    ordinary = [words(rng, 60) for _ in range(160)] + [words(rng, 6000) for _ in range(40)]
    for text in ordinary[160:166]:
        text[rng.randrange(6000)] = "vilgaron"
    toxic = [words(rng, 50) + ["vilgaron"] for _ in range(60)]
    model = toxicity.fit([" ".join(t) for t in toxic], [" ".join(t) for t in ordinary])
    clean, quoted = words(rng, 6000), words(rng, 6000)
    quoted[3000] = "vilgaron"
    passage = clean[:3000] + ["vilgaron", "you"] * 6 + clean[3000:]
    scores = model.scores([" ".join(t) for t in (toxic[0], clean, quoted, passage)])
    assert [s >= 0.5 for s in scores] == [True, False, False, True]


@pytest.mark.parametrize("run", [
    sharding.assign_shards, line_templates.drop_recurring_lines, similarity_join.group_similar,
    repeated_passages.drop_repeated_passages, licenses.find_licenses,
    lambda d: packing.pack(d, vocabulary("byte_bpe_50k.json")),
    lambda d: toxicity.score(d, toxicity.fit([], []))])
def test_odd_and_empty_tables(spark, odd_documents, run):
    run(odd_documents).collect()
    repeated = odd_documents.union(odd_documents.selectExpr(
        "cast(null as long) as doc_id", "text", "lang", "source", "n", "token"))
    run(repeated).collect()
    assert run(odd_documents.limit(0)).count() == 0
