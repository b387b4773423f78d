"""Keep documents by weak supervision: rules vote, and their estimated accuracies weigh the votes.

No single rule decides.  Each rule looks at one measure of a text and votes
that the document is bad, votes that it is good, or abstains.  How often a
rule is right is not given: expectation-maximisation estimates it from how the
rules agree over all documents, without any label.  A document stays if it is
more likely good than bad given all votes.

The measures are plain SQL expressions over each text.  Rules only see
distinct combinations of votes, at most ``3 ** len(RULES)`` of them, so the
estimation works on a table of that size however many documents there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.session import write_and_read

BAD, ABSTAIN, GOOD = 0, 1, 2
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_short_words"]
# A rule's vote: bad where the first condition holds, else good where the second does, else none.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols = 0"),
    "repeated_lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0"),
    "repeated_words": ("n_repeat_words > 0.1 * n_words", "n_repeat_words = 0"),
    "word_length": ("word_chars < 3 * n_words or word_chars > 6 * n_words", "word_chars between 4 * n_words and 5.6 * n_words"),
    "capitals": ("n_capitals > 0.2 * word_chars", "n_capitals <= 0.04 * word_chars"),
    "short_words": ("n_short_words < 0.15 * n_words", "n_short_words > 0.22 * n_words"),
}


@dataclass
class RuleModel:
    """What the votes say: ``chances[y][rule][vote]`` for bad (0) and good (1) documents, and the share of good ones."""

    good_share: float
    chances: dict[int, dict[str, list[float]]]

    def accuracy(self, rule: str) -> float:
        """Share of the rule's votes that are right."""
        shares = {0: 1 - self.good_share, 1: self.good_share}
        right = shares[0] * self.chances[0][rule][BAD] + shares[1] * self.chances[1][rule][GOOD]
        return right / sum(shares[y] * (self.chances[y][rule][BAD] + self.chances[y][rule][GOOD]) for y in (0, 1))

    def good_probability(self) -> Column:
        """Probability that a document with the vote columns of ``with_votes`` is good."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule in RULES:
            weights = [math.log(self.chances[1][rule][v] / self.chances[0][rule][v]) for v in (BAD, ABSTAIN, GOOD)]
            odds = odds + F.get(F.array(*map(F.lit, weights)), F.col(f"vote_{rule}"))
        return 1 / (1 + F.exp(-odds))


def measured(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` as struct ``row``, and the measures of each text; a null text measures as an empty one.

    ``n_repeat_words`` counts the words inside windows of five words that occur more than once in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"))
    words = F.array_remove(F.split("text", r"[ \t-\r]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    split = texts.select("row", "text", words.alias("words"), lines.alias("lines"))
    hashed = split.select(
        "row",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.size(F.filter("words", lambda w: F.length(w).between(2, 3))).cast("bigint").alias("n_short_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    starts = F.when(F.size("hashes") >= WINDOW, F.sequence(F.lit(0), F.size("hashes") - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    plain = [m for m in MEASURES if m != "n_repeat_words"]
    windowed = hashed.select("row", *plain, windows.alias("windows"))
    # Only texts in which a window recurs, few as a rule, have their windows sorted.
    recurring = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(recurring, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("at")))))
    ordered = windowed.select("row", *plain, placed.alias("placed"))

    def recurs(window: Column, k: Column) -> Column:
        return F.coalesce(window["w"] == F.get("placed", k - 1)["w"], F.lit(False)) | F.coalesce(window["w"] == F.get("placed", k + 1)["w"], F.lit(False))

    at = F.sort_array(F.transform(F.filter("placed", recurs), lambda window: window["at"]))
    # Each recurring window adds the words that the one before it does not reach.
    none = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("total"))
    covered = F.aggregate(
        at, none,
        lambda sums, i: F.struct(i.alias("last"), (sums["total"] + F.least(F.lit(WINDOW), i - sums["last"])).alias("total")),
        lambda sums: sums["total"],
    )
    return ordered.select("row", *plain, F.when(F.size("placed") > 0, covered).otherwise(F.lit(0).cast("bigint")).alias("n_repeat_words"))


def with_votes(measures: DataFrame) -> DataFrame:
    """Add one column ``vote_<rule>`` for each rule: 0 bad, 1 abstain, 2 good.  Texts without words get no votes."""
    def vote(bad: str, good: str) -> Column:
        return F.when(F.col("n_words") == 0, ABSTAIN).when(F.expr(bad), BAD).when(F.expr(good), GOOD).otherwise(ABSTAIN)

    return measures.withColumns({f"vote_{rule}": vote(*conditions) for rule, conditions in RULES.items()})


def learn_accuracies(votes: DataFrame, steps: int = 1000) -> RuleModel:
    """Estimate how the rules vote on good and on bad documents by expectation-maximisation over all rows.

    It starts from the share of good votes of each combination and ends when no probability moves by 1e-9.
    Documents without any vote teach nothing.  Without rows, every rule keeps its prior of two right votes to one wrong.
    """
    columns = [f"vote_{rule}" for rule in RULES]
    found = votes.groupBy(*columns).count().collect()  # 3 ** len(RULES) rows at most
    found = sorted(r for r in found if any(r[c] != ABSTAIN for c in columns))
    cast = np.array([[r[c] for c in columns] for r in found], dtype=int).reshape(len(found), len(columns))
    counts = np.array([r["count"] for r in found], dtype=float)
    shown = np.stack([cast == v for v in (BAD, ABSTAIN, GOOD)], axis=2).astype(float)
    good = ((cast == GOOD).sum(1) + 1) / ((cast != ABSTAIN).sum(1) + 2)
    for _ in range(steps):
        weight = np.stack([counts * (1 - good), counts * good])
        share = (weight.sum(1) + 1) / (counts.sum() + 2)
        chances = np.einsum("yp,prv->yrv", weight, shown) + np.array([[[2, 1, 1]], [[1, 1, 2]]])
        chances /= chances.sum(2, keepdims=True)
        score = np.log(share)[:, None] + np.einsum("yrv,prv->yp", np.log(chances), shown)
        before, good = good, 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
        if not len(found) or np.abs(good - before).max() < 1e-9:
            break
    return RuleModel(float(share[1]), {y: dict(zip(RULES, chances[y].tolist(), strict=True)) for y in (0, 1)})


def base_failed() -> Column:
    """Too short to judge, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row: ``doc_id``, ``MEASURES``, ``base_failed``, ``good_probability``, ``kept``.

    Only ``doc_id`` and ``text`` are read.  Rows with a null text or id, and repeated rows, are judged like all others.
    Very long texts are measured whole.
    """
    votes = write_and_read(with_votes(measured(docs.select("doc_id", "text"))), "votes")
    judged = votes.withColumns({"base_failed": base_failed(), "good_probability": learn_accuracies(votes).good_probability()})
    kept = ~F.col("base_failed") & (F.col("good_probability") >= 0.5)
    return judged.select("row.doc_id", *MEASURES, "base_failed", "good_probability", kept.alias("kept"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns."""
    votes = with_votes(measured(docs))
    model = learn_accuracies(votes)
    # A filter would be evaluated below the measures' projections and compute them anew for every word.
    return votes.select(F.inline(F.when(~base_failed() & (model.good_probability() >= 0.5), F.array("row"))))
