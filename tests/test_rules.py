from pyspark.sql import functions as F

from loomkit.operators.rules import rules_from_counts
from loomkit.plans import baskets


def test_rules_from_given_counts(spark):
    counts = spark.createDataFrame([(["a"], 15), (["b"], 35), (["b", "a"], 12)], "items array<string>, freq bigint")
    assert [tuple(r) for r in rules_from_counts(counts, 0.8).collect()] == [(["a"], "b", 0.8)]


def test_rules_match_mined_rules(spark, sf001):
    mined = baskets.association_rules(spark, sf001, min_confidence=0.3)
    mined = {(tuple(r.antecedent), r.consequent): round(r.confidence, 9) for r in mined.collect()}
    found = rules_from_counts(baskets.frequent_itemsets(spark, sf001), 0.3).withColumn("confidence", F.round("confidence", 9))
    assert mined and {(tuple(r.antecedent), r.consequent): r.confidence for r in found.collect()} == mined


def test_recommendations_match_a_plain_loop(spark, sf0001):
    rules = [(set(r.antecedent), r.consequent, r.confidence) for r in baskets.association_rules(spark, sf0001, 0.01, 0.3).collect()]
    expected = {}
    for basket in baskets.basket_sets(spark, sf0001).collect():
        items = set(basket["items"])
        for antecedent, item, confidence in rules:
            if antecedent <= items and item not in items:
                key = basket.basket_id, item
                expected[key] = max(confidence, expected.get(key, 0.0))
    found = baskets.basket_recommendations(spark, sf0001, 0.01, 0.3).collect()
    assert expected and {(r.basket_id, r.item): r.confidence for r in found} == expected and len(found) == len(expected)
