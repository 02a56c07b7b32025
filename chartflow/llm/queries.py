"""The package's jobs over a data folder; each returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.llm import (centroids, decontamination, divergence, licenses, line_templates, packing,
                           repeated_passages, sharding, similarity_join, toxicity, vector_search, warc)
from chartflow.session import run_folder
from chartflow.sources.tables import read_table


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fifth of them, by its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page, archived and read back: how it was stored, its payload's size and digest, and
    what its request and metadata records say."""
    folder = run_folder(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), folder)

    def page(record_id: Column) -> Column:
        return F.regexp_extract(record_id, "^<urn:capture:(-?[0-9]+):", 1).try_cast("long")

    response = F.col("response")
    return warc.read_captures(spark, folder).select(
        page(F.col("capture_id")).alias("page_id"), response.payload_bytes.alias("payload_bytes"),
        response.payload_digest.alias("payload_digest"), response.record_type.alias("record_type"),
        page(response.refers_to).alias("refers_to"), F.col("request.head").alias("request"),
        F.col("metadata.head").alias("metadata"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard, with counts at most one apart and copies of a text together."""
    return sharding.assign_shards(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, root, "documents")).select(
        "doc_id", "text", "dropped_lines")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What removing passages of 100 bytes that stand earlier in the corpus leaves of each text."""
    return repeated_passages.drop_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, in whatever order."""
    return decontamination.find_leaks(read_table(spark, root, "documents"),
                                      read_table(spark, root, "benchmark"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts with a shingle similarity of 0.75 or more."""
    return similarity_join.group_similar(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of the documents' token ids and the training sequence that it fills."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(read_table(spark, root, "documents"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that the documents state."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out of training."""
    documents, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    model = toxicity.train(documents, labels.filter(~held_out(F.col("doc_id"))))
    return toxicity.score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ from each other, and each one's telling terms."""
    return divergence.source_divergence(read_table(spark, root, "documents"))


def best_vector_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the greatest inner product for every hundredth vector by id."""
    return vector_search.top_matches(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster after ten rounds of exact k-means."""
    return centroids.cluster_vectors(read_table(spark, root, "embeddings"))
