"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm import decontamination, language_id, lexical_search, line_dedup, mixing, near_duplicates, nearest_neighbours, quality, quality_rules, sharding, substring_dedup, toxicity
from loomkit.llm.samples import labelled_sample
from loomkit.sources.tables import table_path

SHARDS = 8
# Wanted share of tokens by language.
LANGUAGE_TARGETS = {"en": 0.58, "de": 0.16, "fr": 0.15, "es": 0.11}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in eight shards of near-equal bytes."""
    placed = sharding.shard_places(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def distinct_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere, as a digest of what stays."""
    return substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"), digest=True)


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat no earlier line."""
    return line_dedup.kept_lines(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose two-word shingle sets are at least 80 % alike."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=2)


def language_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of documents that annotators have seen, with their language as the domain."""
    known = labels.select("doc_id").join(docs.where("lang is not null").select("doc_id", "lang"), "doc_id")
    sample = labelled_sample(docs, known, "lang", mixing.SAMPLE_DOCUMENTS)
    return sample.select("text", F.col("label").alias("domain"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rate of every document for the target language weights."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    labelled = language_labelled(docs, _table(spark, folder, "labels")).persist()
    return mixing.mixing_rates(docs, labelled, LANGUAGE_TARGETS).select("doc_id", "tokens", "domain_p", "rate", "copies")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document."""
    return language_id.identify_languages(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the alignment score."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def voted_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and keep it if the weighed votes of the quality rules say so."""
    return quality_rules.judge_documents(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
