"""Ranked search, against a plain score of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from loomkit.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SHAPE = "doc_id bigint, text string, term string, bundle string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _plain(docs, items, k=10):
    texts = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n, total = len(texts), sum(sum(c.values()) for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    out = set()
    for item, text in items:
        hits = []
        for doc, counts in texts:
            m = 100 - 90 + (90 * sum(counts.values()) * n) // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1_000_000_000 * counts[t]) // (1000 * counts[t] + 8 * m))
                for t in set(_terms(text)) if t in counts
            )
            if score > 0:
                hits.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(hits)[:k], 1)}
    return out


def _texts(draw, n):
    """Invented words, a few of them in almost every text."""
    words = [a + b for a in "ka lo mi ru te É".split() for b in "na si vo xu ze bri qua 7".split()]
    rare = [w + v for w in words for v in words[:9]]
    texts = []
    for _ in range(n):
        size = draw.choice([2, 20, 60, 300])
        texts.append(" ".join(draw.choice(words if draw.random() < 0.7 else rare) + draw.choice(["", ",", "!"]) for _ in range(size)))
    return texts


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(6)
    docs = _texts(draw, 400)
    docs += docs[:30] + ["common word"] * 20 + [None, "", " ... ", "É é", "x" * 50_000, "ab " * 900_000]
    items = _texts(draw, 25) + [docs[3], docs[3].upper(), "common", "word, ab", "nowhere1", None, ""]
    return list(enumerate(docs)), list(enumerate(items))


@pytest.mark.parametrize("slices", [1 << 14, 40])
def test_ranks_match_plain_scores(spark, tables, slices, monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE_DOCUMENTS", slices)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 20)
    docs, items = tables
    left = spark.createDataFrame([(i, t, "own", "own") for i, t in docs], SHAPE).repartition(3)
    right = spark.createDataFrame(items, "item_id bigint, text string")
    found = lexical_search.rank_documents(left, right)
    assert {tuple(r) for r in found.collect()} == _plain(docs, items)


def test_odd_rows(spark):
    docs = [(1, "red green"), (1, "red green"), (None, "red green"), (2, "blue"), (3, "green"), (4, "pink")]
    left = spark.createDataFrame(docs, "doc_id bigint, text string")
    right = spark.createDataFrame([(None, "green"), (7, "red"), (7, "blue")], "item_id bigint, text string")
    found = {(r.item_id, r["rank"], r.doc_id) for r in lexical_search.rank_documents(left, right).collect()}
    assert found == {(None, 1, 3), (None, 2, 1), (7, 1, 2), (7, 2, 1)}


def test_no_documents(spark):
    none = spark.createDataFrame([], SHAPE)
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert lexical_search.rank_documents(none, items).count() == 0
    docs = spark.createDataFrame([(1, "a b", None, None)], SHAPE)
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
