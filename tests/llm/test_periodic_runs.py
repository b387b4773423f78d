"""Runs of repeated words, against a search of every start and period."""

import hashlib
import random
import re

import numpy as np
import pytest

from loomkit.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHAPE = "doc_id bigint, text string, row string, runs string"


def _plain_runs(words):
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def _plain_collapse(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_random_codes():
    draw = random.Random(4)
    for _ in range(1500):
        codes = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(1, 40))]
        for _ in range(draw.randrange(3)):
            at, size = draw.randrange(len(codes) + 1), draw.randrange(1, 9)
            codes[at:at] = codes[at : at + size] * draw.randrange(2, 7)
        found = [tuple(r) for r in periodic_runs.runs_of(np.array(codes)).tolist()]
        assert sorted(found) == _plain_runs(codes), codes


def test_long_runs_stay_fast():
    codes = np.r_[np.zeros(200_000, dtype=np.int64), np.tile(np.arange(1, 50_001), 5)]
    assert periodic_runs.runs_of(codes).tolist() == [[0, 200_000, 1], [200_000, 250_000, 50_000]]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(8)
    texts = []
    for _ in range(80):
        words = [draw.choice("ba bé bi bo bu da de di do".split()) for _ in range(draw.choice([3, 20, 60]))]
        if draw.random() < 0.6:
            at, size = draw.randrange(len(words)), draw.randrange(1, 8)
            words[at:at] = words[at : at + size] * draw.randrange(3, 9)
        texts.append("".join(w + draw.choice([" ", "\n", " \t", "\x0b"]) for w in words))
    texts += [None, "", " \r\n", "one", "a a a a a", "a a a a a a", "é " * 1_200_000, texts[0]]
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1], (None, texts[2], None, None)], SHAPE).repartition(2)


def test_texts_match_plain_search(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = periodic_runs.find_runs(docs).collect()
    assert len(found) == docs.count()
    summary = {r.doc_id: r for r in periodic_runs.summarise_runs(docs).collect()}
    for r in found:
        words = WORD.findall((texts[r.doc_id] or ""))
        wanted = _plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        assert [tuple(x) for x in r.runs] == wanted
        assert r.collapsed == _plain_collapse(words, wanted)
        s = summary[r.doc_id]
        best = min(wanted, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (s.n_runs, s.start, s.length, s.period) == (len(wanted), *best)
        assert s.exponent_milli == (1000 * best[1] // best[2] if wanted else None)
        assert s.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in wanted).encode()).hexdigest()
        assert s.collapsed_sha256 == hashlib.sha256(r.collapsed.encode()).hexdigest()


def test_collapsed_rows_keep_their_columns(docs):
    out = periodic_runs.collapse_runs(docs)
    assert out.columns == docs.columns
    runs = {str(r.doc_id): (r.runs, r.collapsed) for r in periodic_runs.find_runs(docs).collect()}
    before = {str(r.doc_id): r for r in docs.collect()}
    for r in out.collect():
        found, collapsed = runs[str(r.doc_id)]
        assert r.text == (collapsed if found else before[str(r.doc_id)].text)
        assert r.runs == before[str(r.doc_id)].runs


def test_no_documents(spark):
    assert periodic_runs.summarise_runs(spark.createDataFrame([], SHAPE)).count() == 0
