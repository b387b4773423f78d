"""Voting rules on small made-up texts, against a plain count of every measure."""

import random
import re
from collections import Counter

import pytest

from loomkit.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHAPE = "doc_id bigint, text string, row string, words string, n_words string, placed string"


def _prose(draw, n):
    common, rare = "der im zu la on it as of".split(), ["".join(draw.choices("aeioumnrst", k=draw.randint(4, 9))) for _ in range(400)]
    return [draw.choice(common if draw.random() < 0.45 else rare) for _ in range(n)]


def _texts():
    """Invented words: prose, and made-up junk of four kinds."""
    draw = random.Random(5)
    good = [" ".join(_prose(draw, draw.choice([60, 200]))) for _ in range(90)]
    bad = [" ".join(w + draw.choice(["***", "$$$"]) for w in _prose(draw, 80)) for _ in range(6)]
    bad += [" ".join(w.upper() + "!!" for w in _prose(draw, 80)) for _ in range(6)]
    bad += [" | ".join(w for w in _prose(draw, 150) if len(w) > 4) for _ in range(6)]
    bad += ["\n".join([" ".join(_prose(draw, 9))] * 12) for _ in range(6)]
    odd = [None, "", " \n\t ", "one", "a b c d e a b c d e", "x " * 30, "É\x0bé é\r\n\n é", "so it is\n" * 3, " ".join(_prose(draw, 30_000))]
    return good, bad, odd


@pytest.fixture(scope="module")
def docs(spark):
    good, bad, odd = _texts()
    rows = [(i, t, "own", "own", "own", "own") for i, t in enumerate(good + bad + odd)]
    return spark.createDataFrame([*rows, rows[0], (None, good[1], None, None, None, None)], SHAPE).repartition(3)


def _measures(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_measures_match_plain_counts(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = quality_rules.judge_documents(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        wanted = _measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == wanted
        assert r.base_failed == (wanted[0] < 10 or 100 * wanted[4] > 20 * wanted[0])
        assert not (r.kept and r.base_failed)


def test_votes_tell_prose_from_junk(docs):
    good, bad, _ = _texts()
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(docs).collect()}
    assert sum(kept[i] for i in range(len(good))) >= 0.97 * len(good)
    assert not any(kept[i] for i in range(len(good), len(good) + len(bad)))


def test_kept_rows_keep_their_columns(docs):
    left = quality_rules.drop_low_quality(docs)
    assert left.columns == docs.columns
    kept = [r.doc_id for r in quality_rules.judge_documents(docs).where("kept").collect()]
    rows = left.collect()
    assert sorted(map(str, kept)) == sorted(str(r.doc_id) for r in rows)
    assert {r.row for r in rows} == {"own", None}


def test_accuracies_of_planted_rules(spark):
    """Votes drawn with known accuracies give those accuracies back."""
    draw = random.Random(2)
    right = dict(zip(quality_rules.RULES, [0.95, 0.9, 0.85, 0.8, 0.9, 0.75], strict=True))
    rows = []
    for _ in range(6000):
        good = draw.random() < 0.7
        rows.append(tuple((2 if good == (draw.random() < p) else 0) if draw.random() < 0.8 else 1 for p in right.values()))
    votes = spark.createDataFrame(rows, ", ".join(f"vote_{rule} int" for rule in right))
    model = quality_rules.learn_accuracies(votes)
    assert abs(model.good_share - 0.7) < 0.03
    assert all(abs(model.accuracy(rule) - p) < 0.03 for rule, p in right.items())


def test_no_documents(spark):
    assert quality_rules.judge_documents(spark.createDataFrame([], SHAPE)).count() == 0
