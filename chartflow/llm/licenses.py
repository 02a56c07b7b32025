"""Find licence notices by the Dice coefficient of word bigrams with known templates.

A text is normalised to lower-case words, so notices are found wherever they stand: inside a
longer line, or wrapped over several with comment signs between. Where a text has enough of a
template's bigrams, every run of words between two of them is compared with the template.
Of runs that overlap, the best one counts, so that a notice is not taken for a similar licence.

Licences of one family differ in a word or a number, which hardly changes the coefficient but may turn
a restricted text into a free one. A run therefore has to hold all bigrams of its template that end
in such a telling word or version number.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_DICE = 0.8

#: What the source files of programs under a GNU licence start with.
GNU_HEADER = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU "
              "{} as published by the Free Software Foundation; either version {} of the License, or (at "
              "your option) any later version.")

#: The GNU licences with their versions.
GNU = [("GPL", "program", "General Public License", ["2", "3"]),
       ("LGPL", "library", "Lesser General Public License", ["2.1", "3"]),
       ("AGPL", "program", "Affero General Public License", ["3"])]
#: The Creative Commons licences, and their versions with what each calls itself.
CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
CC_VERSIONS = [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")]


def _families() -> list[tuple[str, str]]:
    """The notices of all GNU and Creative Commons licences."""
    notices = []
    for code, work, name, versions in GNU:
        for version in versions:
            known_as = f"{code}-{version}" if "." in version else f"{code}-{version}.0"
            notices += [(f"{known_as}-or-later", GNU_HEADER.format(work, name, version)),
                        (known_as, f"This work is licensed under the GNU {name}, version {version}.")]
    for code, name in CREATIVE_COMMONS:
        for version, scope in CC_VERSIONS:
            notices += [(f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version} "
                                                 f"{scope} License."),
                        (f"CC-{code}-{version}", f"Licensed under CC {code} {version}.")]
    return notices


#: Common licence notices by SPDX identifier. Full licence texts are known by a passage of theirs.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND "
                   "CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("BSD-2-Clause", "in the documentation and/or other materials provided with the distribution. THIS "
                     "SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in "
                     "the LICENSE file."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be "
                     "used to endorse or promote products derived from this software without specific "
                     "prior written permission."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software "
                "Foundation, Inc."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software "
                "Foundation, Inc."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted, provided that the above copyright notice and this permission notice "
            "appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each "
                "individual or legal entity that creates, contributes to the creation of, or owns "
                "Covered Software."),
    *_families(),
]
#: Words that tell licences of a family apart, and those that a version number follows.
TELLING = ["general", "lesser", "affero", "attribution", "sharealike", "noncommercial", "noderivatives", "by",
           "sa", "nc", "nd"]
VERSION = ["version", "v", *TELLING]


def _pairs(text: str, make: Callable[[Column, Column], Column]) -> Column:
    """What ``make`` gives for each two words of a column that follow each other; null if there are none."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.when(F.size(words) > 1, F.zip_with(
        F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1), make))


def _bigrams(text: str) -> Column:
    """The word bigrams of a column in order, as hashes; null if there are none."""
    return _pairs(text, lambda a, b: F.xxhash64(a, b))


def _is_telling(first: Column, second: Column) -> Column:
    number = "^[0-9]+$"
    return second.isin(TELLING) | (second.rlike(number) & (first.isin(VERSION) | first.rlike(number)))


def template_table(spark: SparkSession, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per template: template, license, its distinct bigrams, and those that must be there."""
    rows = [(k, name, text) for k, (name, text) in enumerate(templates)]
    telling = _pairs("notice", lambda a, b: F.when(_is_telling(a, b), F.xxhash64(a, b)))
    return spark.createDataFrame(rows, "template int, license string, notice string").select(
        "template", "license", F.array_distinct(_bigrams("notice")).alias("bigrams"),
        F.array_distinct(F.array_compact(telling)).alias("telling"))


def _best_run(hit: Column, following: Column, own_size: Column, tells: Column) -> Column:
    """(dice, last) of the best run of words from one hit to itself or one of those after it.

    A run's bigrams are its distinct hits and everything between them; ``tells`` of them are telling.
    """
    def extend(best: Column, other: Column) -> Column:
        hits = best["hits"] + 1
        new = other["before"] < hit["at"]
        shared = best["shared"] + F.when(new, 1).otherwise(0)
        told = best["told"] + F.when(new & other["telling"], 1).otherwise(0)
        size = shared + other["at"] - hit["at"] + 1 - hits
        dice = 2 * shared / (own_size + size)
        better = (dice > best["dice"]) & (told == tells)
        return F.struct(hits.alias("hits"), shared.alias("shared"), told.alias("told"),
                        F.when(better, dice).otherwise(best["dice"]).alias("dice"),
                        F.when(better, other["at"]).otherwise(best["last"]).alias("last"))

    start = F.struct(F.lit(0).alias("hits"), F.lit(0).alias("shared"), F.lit(0).alias("told"),
                     F.lit(0.0).alias("dice"), hit["at"].alias("last"))
    return F.aggregate(following, start, extend)


def find_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  least_dice: float = LEAST_DICE) -> DataFrame:
    """One row per document and licence found: doc_id, license, dice and notices.

    ``dice`` is the best match, ``notices`` the number of places that match. Null and empty texts
    match nothing, nor do rows without an id. Repeated rows count each. Other columns are ignored.
    """
    known = template_table(documents.sparkSession, templates)
    # Of two sets this alike, the smaller has at least this share of the larger.
    span = least_dice / (2 - least_dice)
    index = known.select("template", "license", F.size("bigrams").alias("own_size"), F.size("telling").alias("tells"),
                         "telling", F.explode("bigrams").alias("bigram")).withColumn(
        "telling", F.array_contains("telling", F.col("bigram")))
    own = ["doc_id", "row", "template", "license", "own_size", "tells"]
    hits = (documents.filter("doc_id is not null")
            .select("doc_id", F.monotonically_increasing_id().alias("row"), _bigrams("text").alias("bigrams"))
            .select("doc_id", "row", F.posexplode("bigrams").alias("at", "bigram"))
            .join(F.broadcast(index), "bigram"))
    found = (hits.groupBy(*own, "bigram", "telling")
             .agg(F.sort_array(F.collect_list("at")).alias("places"))
             .groupBy(*own)
             .agg(F.count(F.lit(1)).alias("shared"), F.count_if("telling").alias("told"),
                  F.collect_list(F.struct("places", "telling")).alias("places"))
             .filter((F.col("shared") >= span * F.col("own_size")) & (F.col("told") == F.col("tells"))))
    # Each hit knows where its bigram stood last, so that a run counts it once.
    found = found.withColumn("hits", F.sort_array(F.flatten(F.transform("places", lambda x: F.transform(
        x["places"], lambda at, k: F.struct(at.alias("at"), F.coalesce(
            F.get(x["places"], k - 1), F.lit(-1)).alias("before"), x["telling"].alias("telling")))))))
    longest = F.ceil(F.col("own_size") / span).cast("int")
    runs = F.transform("hits", lambda hit, k: F.struct(hit["at"].alias("first"), _best_run(
        hit, F.filter(F.slice("hits", k + 1, longest * 2), lambda other: other["at"] < hit["at"] + longest * 2),
        F.col("own_size"), F.col("tells")).alias("best")))
    runs = (found.select("doc_id", "row", "template", "license", "own_size", F.explode(runs).alias("run"))
            .filter(F.col("run.best.dice") >= least_dice)
            .select("doc_id", "row", "license", F.struct(
                F.col("run.best.dice").alias("dice"), "own_size", (-F.col("run.first")).alias("less_first"),
                "template", F.col("run.first").alias("first"), F.col("run.best.last").alias("last"),
                "license").alias("run")))
    # Sorted by place, all runs that overlap stand near each other: a template has one for each start.
    near = len(templates) * 2 * math.ceil(max(len(text) for _, text in templates) / 2 / span)
    in_order = runs.groupBy("doc_id", "row").agg(F.sort_array(F.collect_list(
        F.struct(F.col("run.first").alias("first"), "run"))).alias("runs"))

    def is_best(one: Column, k: Column) -> Column:
        run, around = one["run"], F.slice("runs", F.greatest(k + 1 - near, F.lit(1)), 2 * near + 1)
        return ~F.exists(around, lambda other: (other["run"] > run) & (other["first"] <= run["last"])
                         & (other["run"]["last"] >= run["first"]))

    best = in_order.select("doc_id", F.explode(F.filter("runs", is_best)).alias("one")).select("doc_id", "one.run")
    return best.groupBy("doc_id", F.col("run.license").alias("license")).agg(
        F.max("run.dice").alias("dice"), F.count(F.lit(1)).alias("notices"))
