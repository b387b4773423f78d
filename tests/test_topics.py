import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.operators import power_iteration, topics
from loomkit.plans import documents


def _agreement(docs, group):
    """Share of documents in the most frequent language of their group."""
    found = [(r[group], r.lang) for r in docs.where(f"lang is not null and {group} is not null").select(group, "lang").collect()]
    best = {}
    for (g, _), n in Counter(found).items():
        best[g] = max(best.get(g, 0), n)
    return sum(best.values()) / len(found)


def test_topics_follow_languages(spark, sf001, tmp_path):
    out = documents.document_topics(spark, sf001, out_dir=str(tmp_path / "out")).cache()
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert out.count() == docs.count()
    rows = out.where("mixture is not null").collect()
    assert all(len(r.mixture) == 10 and min(r.mixture) >= 0 and abs(sum(r.mixture) - 1) < 1e-6 for r in rows)
    scored = docs.join(out, "doc_id").withColumn("topic", F.array_position("mixture", F.array_max("mixture")))
    assert _agreement(scored, "topic") >= 0.8
    heaviest = spark.read.parquet(str(tmp_path / "out/topics")).collect()
    assert {r.topic for r in heaviest} == set(range(10)) and all(r.weight > 0 for r in heaviest)


def test_texts_without_known_words(spark):
    rows = ["red green blue", "red green", "blue sky", "sky red", "unique", " 12 !", "", None] + ["sky"] * 2
    data = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "id int, text string")
    found = {r.id: r.mixture for r in topics.topic_mixtures(data, "text", 2, 1)[0].collect()}
    assert found[4] == [0.5, 0.5]
    assert found[5] is None and found[6] is None and found[7] is None
    assert sum(found[0]) == pytest.approx(1)


def test_neighbours_are_counted_in_either_order(spark):
    data = spark.createDataFrame([("One two, ONE one 3 two",), ("two",), (None,), ("",)], "text string")
    assert [tuple(r) for r in topics.neighbour_counts(data, "text").collect()] == [("one", "two", 3)]
    assert topics.neighbour_groups(data.where("text = 'two'"), "text", 2).count() == 0


def test_planted_word_groups(spark):
    """Made-up texts, each with words of one of three sets and rarely one of another."""
    draw = random.Random(4)
    sets = [[f"{p}{a}{b}" for a in "aeiou" for b in "klmn"] for p in "xyz"]
    texts = [" ".join(draw.choice(sets[i % 3] if draw.random() < 0.995 else sets[0]) for _ in range(40 + 30 * (i % 3))) for i in range(240)]
    data = spark.createDataFrame([(t,) for t in texts], "text string")
    found = topics.neighbour_groups(data, "text", 3).collect()
    assert len(found) == 60
    groups = {(r.word[0], r.group) for r in found}
    assert len(groups) == 3 and len({g for _, g in groups}) == 3


def test_power_iteration_over_blocks(spark, monkeypatch):
    """Many small blocks give what the whole matrix gives."""
    monkeypatch.setattr(power_iteration, "BLOCK_EDGES", 20)
    draw = np.random.default_rng(3)
    n, matrix = 50, np.zeros((50, 50))
    pairs = {(i, (i + 1) % n) for i in range(n)} | {tuple(p) for p in draw.integers(0, n, (200, 2)).tolist() if p[0] < p[1] - 1 and p != [0, n - 1]}
    edges = [(a, b, float(draw.integers(1, 9))) for a, b in sorted(pairs)]
    for a, b, weight in edges:
        matrix[a, b] = matrix[b, a] = weight
    degree = matrix.sum(1)
    wanted = degree / degree.sum()
    for _ in range(4):
        wanted = matrix @ wanted / degree
        wanted /= wanted.sum()
    found = power_iteration.power_iteration_values(spark.createDataFrame(edges, "src bigint, dst bigint, weight double"), n, 4)
    assert np.allclose([r.value for r in found.orderBy("id").collect()], wanted, rtol=1e-12)


def test_word_groups_follow_languages(spark, sf0001):
    groups = documents.word_neighbour_groups(spark, sf0001)
    assert groups.agg(F.min("group"), F.max("group")).first()[0] >= 0
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "lang", F.explode(topics.letter_words("text")).alias("word"))
    counted = docs.join(groups, "word").groupBy("doc_id", "lang", "group").count()
    assert _agreement(counted.groupBy("doc_id", "lang").agg(F.max_by("group", "count").alias("own")), "own") >= 0.8
