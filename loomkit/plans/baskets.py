"""Jobs over ``baskets``: frequent item sets, association rules and schema merging.

Item sets are mined with Spark's parallel FP-growth: baskets are reduced to
their distinct non-null items (null and empty baskets still count towards the
total), the frequent single items are found with one aggregate, and the
conditional trees are grown in parallel per item group.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.session import new_work_dir
from loomkit.sources.tables import read_table

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8

BASKETS_MERGED_SCHEMA_SQL = """
SELECT basket_id,
       CASE WHEN basket_id % 2 = 0 THEN len(items)::INT END AS n_items,
       CASE WHEN basket_id % 2 <> 0 THEN len(list_distinct(list_filter(items, lambda x: x IS NOT NULL)))::INT END AS n_distinct,
       CASE WHEN basket_id % 2 = 0 THEN 1 ELSE 2 END AS key
FROM baskets
"""


def basket_sets(spark: SparkSession, root: str) -> DataFrame:
    """``(basket_id, items)`` with each basket's distinct non-null items; null baskets become empty."""
    items = F.coalesce(F.array_distinct(F.filter("items", lambda x: x.isNotNull())), F.array().cast("array<string>"))
    return read_table(spark, root, "baskets").select("basket_id", items.alias("items"))


def _model(spark: SparkSession, root: str, min_support: float, min_confidence: float = MIN_CONFIDENCE):
    data = basket_sets(spark, root)
    n_partitions = data.rdd.getNumPartitions()
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence, numPartitions=n_partitions)
    return fp.fit(data)


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Item sets contained in at least ``min_support`` of all baskets, items sorted."""
    sets = _model(spark, root, min_support).freqItemsets
    return sets.select(F.sort_array("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))


def association_rules(
    spark: SparkSession, root: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Single-consequent rules from the frequent item sets with confidence, support and lift."""
    rules = _model(spark, root, min_support, min_confidence).associationRules
    return rules.select(
        F.sort_array("antecedent").alias("antecedent"),
        F.element_at("consequent", 1).alias("consequent"),
        "confidence",
        "support",
        "lift",
    )


def basket_recommendations(
    spark: SparkSession, root: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Items that the association rules imply for each basket and that it lacks, with the best confidence.

    A basket meets a rule through the rule's first antecedent item only, so
    each pair of basket and rule is looked at once.
    """
    rules = association_rules(spark, root, min_support, min_confidence)
    rules = rules.select(F.element_at("antecedent", 1).alias("first"), "antecedent", F.col("consequent").alias("item"), "confidence")
    baskets = basket_sets(spark, root).select("basket_id", "items", F.explode("items").alias("first"))
    implied = (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("item"))
    return baskets.join(rules, "first").where(implied).groupBy("basket_id", "item").agg(F.max("confidence").alias("confidence"))


def baskets_merged_schema(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Two differently shaped Parquet folders under one root, read back as one table.

    ``key=1`` holds item counts of even baskets and ``key=2`` distinct-item
    counts of odd baskets; schema merging fills each folder's absent column
    with null and the folder name gives ``key``.
    """
    out_dir = out_dir or new_work_dir(spark, "baskets_merged")
    baskets = read_table(spark, root, "baskets")
    even = baskets.where(F.col("basket_id") % 2 == 0).select("basket_id", F.size("items").alias("n_items"))
    distinct = F.size(F.array_distinct(F.filter("items", lambda x: x.isNotNull())))
    odd = baskets.where(F.col("basket_id") % 2 != 0).select(
        "basket_id", F.when(F.col("items").isNotNull(), distinct).cast("int").alias("n_distinct")
    )
    even = even.withColumn("n_items", F.when(F.col("n_items") >= 0, F.col("n_items")).cast("int"))
    even.write.mode("errorifexists").parquet(f"{out_dir}/key=1")
    odd.write.mode("errorifexists").parquet(f"{out_dir}/key=2")
    merged = spark.read.option("mergeSchema", "true").parquet(out_dir)
    return merged.select("basket_id", "n_items", "n_distinct", F.col("key").cast("int").alias("key"))
