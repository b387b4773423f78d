"""Association rules from item sets whose counts are already known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rules_from_counts(itemsets: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """``(antecedent, consequent, confidence)`` for rules with one consequent, from ``itemsets(items, freq)``.

    Each item of a set in turn becomes the consequent of the others.  The
    antecedent's own count must be among ``itemsets``; otherwise its
    confidence is unknown and there is no rule.  Item sets must be distinct.
    """
    counts = itemsets.select(F.sort_array("items").alias("items"), "freq")
    split = counts.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    split = split.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "freq")
    known = counts.select(F.col("items").alias("antecedent"), F.col("freq").alias("total"))
    rules = split.join(known, "antecedent")
    confidence = F.col("freq").cast("double") / F.col("total")
    return rules.select("antecedent", "consequent", confidence.alias("confidence")).where(F.col("confidence") >= min_confidence)
