"""Prepare a training corpus: drop toxic texts, near duplicates and benchmark leaks, mix languages, deal shards.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps.
``run`` writes every stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkit.llm import decontamination, mixing, near_duplicates, queries, sharding, toxicity
from loomkit.session import write_and_read
from loomkit.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity grammar does not reject."""
    return toxicity.drop_toxic(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontamination.drop_leaking(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out languages above their target share of tokens."""
    labelled = queries.language_labelled(docs, spark.read.parquet(table_path(folder, "labels"))).persist()
    return mixing.mix_documents(docs, labelled, queries.LANGUAGE_TARGETS)


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard; shards hold near-equal bytes."""
    return sharding.assign_shards(docs, queries.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, folder), name)
    return docs
