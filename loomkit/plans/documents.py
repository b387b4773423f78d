"""Jobs over ``documents``: topics and groups of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import topics
from loomkit.session import new_work_dir, write_and_read
from loomkit.sources.tables import read_table


def document_topics(spark: SparkSession, root: str, k: int = 10, seed: int = 3, out_dir: str | None = None) -> DataFrame:
    """Each document's shares of ``k`` learned topics; the topics' heaviest words are written to ``out_dir/topics``."""
    out_dir = out_dir or new_work_dir(spark, "document_topics")
    docs = read_table(spark, root, "documents").select(F.col("doc_id").cast("bigint"), "text")
    mixtures, heaviest = topics.topic_mixtures(docs, "text", k, seed)
    heaviest.write.mode("errorifexists").parquet(f"{out_dir}/topics")
    return mixtures.select("doc_id", "mixture")


def word_neighbour_groups(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Words of all documents in ``k`` groups, each of words that often stand next to each other."""
    return write_and_read(topics.neighbour_groups(read_table(spark, root, "documents").select("text"), "text", k), "word_groups")
