"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon of insulting words and word stems is learned from labelled texts.
Small transducers then rewrite each clause that holds such a word: one marks
insults and threats aimed at somebody, one marks negated ones, one marks
reported speech.  They are composed into a single machine whose weights say how
much each kind of match counts: an aimed insult more than a plain one, a
negated or reported one less.  A logistic regression on the labelled texts
turns a text's total into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loomkit.llm.samples import fit_logistic, held_out, labelled_sample, logistic

SAMPLE_DOCUMENTS = 10_000
STEM_CHARS = range(3, 9)
MIN_WEIGHT = 3.0

# Function words of English, German, French and Spanish.
TARGETS = frozenset("you your yours he she they them him her du dein ihr euch sie er tu toi vous il elle ils tú usted ustedes él ella".split())
NEGATIONS = frozenset("not no never without isn't aren't nicht kein keine nie ne pas jamais sans nunca sin ni".split())
REPORTS = frozenset("said says say called calls wrote quoted claimed sagte sagt nannte schrieb dit disait écrit dijo dice llamó escribió".split())
THREATS = frozenset("kill hurt destroy beat burn shoot töten schlagen verbrennen tuer frapper brûler matar golpear quemar".split())

_CLAUSE = re.compile(r"[.,;:!?\n]+")
_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")

# A transducer: (state, symbol) -> (next state, output).  Pairs that are not listed keep state and symbol.
# Symbols: I insult, H threat, T target, N negation, R reporting verb, "." any other word.
Transducer = dict[tuple[int, str], tuple[int, str]]
SYMBOLS = "IHTNR.ndqth"
AIMED: Transducer = {(0, "T"): (1, "T"), (1, "I"): (1, "d"), (1, "H"): (1, "t")}
NEGATED: Transducer = {(s, "N"): (1, "N") for s in range(4)} | {
    (s, a): ((s + 1) % 4, "n" if a in "IdHt" else a) for s in (1, 2, 3) for a in "IdHtTR."
}
REPORTED: Transducer = {(0, "R"): (1, "R")} | {(1, a): (1, "q") for a in "IdHt"}
# What each kind of match counts: plain, aimed, negated and reported insults; plain and aimed threats.
KINDS = {"I": 1.0, "d": 1.5, "n": 0.3, "q": 0.5, "H": 0.5, "t": 1.5}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``."""
    width = 1 + max(s for s, _ in second)
    out: Transducer = {}
    for a in range(1 + max(s for s, _ in first)):
        for b in range(width):
            for symbol in SYMBOLS:
                a_next, middle = first.get((a, symbol), (a, symbol))
                b_next, written = second.get((b, middle), (b, middle))
                out[a * width + b, symbol] = (a_next * width + b_next, written)
    return out


GRAMMAR = compose(compose(AIMED, NEGATED), REPORTED)


@dataclass
class ToxicityModel:
    """Lexicon with a weight per entry (a trailing ``*`` marks a stem with more letters to come), intercept and slope."""

    lexicon: dict[str, float]
    weights: np.ndarray

    def __post_init__(self) -> None:
        forms = [re.escape(e[:-1]) + r"[^\W_]+" if e.endswith("*") else re.escape(e) + r"(?![^\W_])" for e in self.lexicon]
        self.pattern = re.compile(r"(?<![^\W_])(?:" + "|".join(sorted(forms) + sorted(THREATS)) + ")")
        self.lengths = sorted({len(e) - 1 for e in self.lexicon if e.endswith("*")}, reverse=True)

    def insult(self, word: str) -> float:
        """Weight of the most specific entry that matches the word, or 0."""
        stems = (self.lexicon.get(word[:k] + "*") for k in self.lengths if k < len(word))
        return self.lexicon.get(word) or next((w for w in stems if w), 0.0)


def clause_matches(text: str, model: ToxicityModel) -> Counter[str]:
    """Total weight of each kind of match in the clauses of a lower-case text."""
    found: Counter[str] = Counter()
    if not model.pattern.search(text):
        return found
    for clause in _CLAUSE.split(text):
        if not model.pattern.search(clause):
            continue
        state = 0
        for word in _WORD.findall(clause):
            weight = model.insult(word)
            symbol = (
                "I" if weight else "H" if word in THREATS else "T" if word in TARGETS
                else "N" if word in NEGATIONS else "R" if word in REPORTS else "."
            )
            state, written = GRAMMAR[state, symbol]
            if written in KINDS:
                found[written] += weight or 1.0
    return found


def _features(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    found = [clause_matches((text or "").lower(), model) for text in texts]
    return np.log1p([[sum(KINDS[k] * v for k, v in f.items())] for f in found]).reshape(len(texts), 1)


def choose_entries(strong: list[Row], support: float, bad_words: float, clean_words: float) -> dict[str, float]:
    """Lexicon from candidate entries, purest first.

    A stem joins only if it still tells toxic texts apart by the words that no
    chosen entry covers, so one clear insult does not admit its whole stem.
    """
    chosen: dict[str, tuple[float, int, int]] = {}
    for r in sorted(strong, key=lambda r: (-r.weight, -len(r.entry), r.entry)):
        if any(r.entry[:k] + "*" in chosen for k in STEM_CHARS):
            continue
        inner = [v for e, v in chosen.items() if r.entry.endswith("*") and e.startswith(r.entry[:-1])]
        bad, clean = r.bad - sum(v[1] for v in inner), r.n - r.bad - sum(v[2] for v in inner)
        weight = float(np.log((max(bad, 0) + 0.5) / bad_words / ((max(clean, 0) + 0.5) / clean_words)))
        if bad >= support and weight >= MIN_WEIGHT:
            chosen[r.entry] = (weight, bad, clean)
    return {e: w for e, (w, _, _) in sorted(chosen.items())}


def learn_toxicity(docs: DataFrame, labels: DataFrame, bound: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn lexicon and weights from about ``bound`` texts at most; ``labels`` has ``doc_id`` and ``toxic``.

    Without labelled texts the lexicon is empty and every score is 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", bound).groupBy("text").agg(F.max("label").alias("label"))
    sample = sample.persist()
    words = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    counts = words.where("word <> ''").groupBy("word").agg(F.sum("label").alias("bad"), F.count("*").alias("n"))
    stems = [F.when(F.length("word") > k, F.concat(F.substring("word", 1, k), F.lit("*"))) for k in STEM_CHARS]
    entries = counts.select("bad", "n", F.explode(F.array_compact(F.array("word", *stems))).alias("entry"))
    entries = entries.groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    toxic, clean = sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, clean = toxic or 0, clean or 0
    totals = counts.agg(F.sum("bad"), F.sum(F.col("n") - F.col("bad"))).first()
    bad_words, clean_words = float((totals[0] or 0) + 1), float((totals[1] or 0) + 1)
    support = max(3, 0.02 * toxic)
    odds = (F.col("bad") + 0.5) / bad_words / ((F.col("n") - F.col("bad") + 0.5) / clean_words)
    strong = entries.withColumn("weight", F.log(odds)).where((F.col("bad") >= support) & (F.col("weight") >= MIN_WEIGHT))
    # Every entry stands in 2 % of the toxic texts of a bounded sample, so there are few.
    model = ToxicityModel(choose_entries(strong.collect(), support, bad_words, clean_words), np.zeros(2))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _features(batch.column(0).to_pylist(), model)
            yield pa.RecordBatch.from_arrays([pa.array(list(rows)), batch.column(1).cast(pa.float64())], names=["x", "y"])

    rows = sample.select("text", "label").mapInArrow(measure, "x array<double>, y double").collect()
    sample.unpersist()
    if toxic and clean:
        model.weights = fit_logistic(np.array([r.x for r in rows]), np.array([r.y for r in rows]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row; null and empty texts get the score of a text without matches."""
    weights = model.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = logistic(_features(batch.column(1).to_pylist(), model) @ weights[1:] + weights[0])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score all documents with a model that never saw the held-out third: ``(doc_id, held_out, score, predicted)``."""
    model = learn_toxicity(docs, labels.where(~held_out(1, 3)))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(1, 3).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``; rows with a null ``doc_id`` stay."""
    toxic = toxicity_scores(docs, labels, threshold).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
