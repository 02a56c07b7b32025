"""Prepare a corpus of documents for training: filter, deduplicate, decontaminate, pack.

Each stage takes what the one before it kept. ``run`` writes every stage's result to the shared
folder and reads it back, so a lost executor never costs more than the stage at work. What a stage
wrote on the way to its result is then deleted.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.llm import (decontamination, line_templates, packing, similarity_join, toxicity)
from chartflow.llm.queries import held_out
from chartflow.operators.sequence import dense_positions, unused_name
from chartflow.sources.scratch import settled
from chartflow.sources.tables import read_table


def _by_row(docs: DataFrame, function: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``function`` of ``docs`` with each row's place as its id, as ids can be missing or repeated.

    Rows without an id follow the others in the order of their texts' hashes, so that they spread
    over all tasks.
    """
    given = unused_name(docs.columns, "_given_id")
    rows = dense_positions(docs.withColumnRenamed("doc_id", given), [],
                           [F.col(given).asc_nulls_last(), F.xxhash64("text")], "doc_id")
    return function(rows).drop("doc_id").withColumnRenamed(given, "doc_id").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labels scores as toxic.

    Null and empty texts are kept. Repeated rows get the same score and stay or go together.
    """
    labels = read_table(spark, sf_dir, "labels")
    return toxicity.drop_toxic(docs, labels.filter(~held_out(F.col("doc_id"))))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines whose template recurs across documents from the texts.

    All documents are kept, null texts as they are. Repeated rows are copies of one document, whose
    lines do not recur for that reason alone.
    """
    return _by_row(docs, line_templates.drop_recurring_lines)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies.

    The one with the least id stays; of repeated rows exactly one. Texts without words, null ones
    included, are no copies of each other and all stay.
    """
    return _by_row(docs, similarity_join.keep_one_of_each_group)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items. Null and short texts hold none and are kept."""
    items = read_table(spark, sf_dir, "benchmark")
    return _by_row(docs, lambda rows: decontamination.drop_leaks(rows, items))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' token ids into training sequences; a null text has its end mark alone."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_recurring_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed training sequences of the documents in a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = settled(partial(function, spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
