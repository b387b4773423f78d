"""Sampling rates that bring a corpus to target domain weights, with soft domain membership.

A classifier fitted on labelled texts gives every document a probability for
each domain.  A document with rate ``r`` counts ``r`` times its tokens, spread
over the domains by those probabilities.  Projected gradient descent finds
non-negative rates whose expected domain totals meet the targets with the
smallest squared relative error.

Documents with the same (rounded) probabilities get the same rate, so the fit
works on their token sums.  Each step is one small aggregation on the cluster;
only the totals per domain reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.session import write_and_read

SAMPLE_DOCUMENTS = 4_000
BUCKETS = 1 << 12
DECIMALS = 2
STEPS = 40
PRECISE = 1e-4


def fit_domains(labelled: DataFrame, domains: list[str]) -> PipelineModel:
    """Classifier of ``labelled(text, domain)`` over the given domains, in their order."""
    rows = labelled.where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    rows = rows.select("text", (F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1).cast("double").alias("label"))
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[ \t-\r]+")
    counts = HashingTF(inputCol="words", outputCol="counts", numFeatures=BUCKETS)
    shares = Normalizer(inputCol="counts", outputCol="features", p=2.0)
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40, probabilityCol="p", predictionCol="best")
    return Pipeline(stages=[words, counts, shares, model]).fit(rows)


def _rate(steps: list[list[float]], max_rate: float) -> Column:
    """The rate after the given steps, from the column ``domain_p``; every step ends within 0 and ``max_rate``."""
    if not steps:
        return F.lit(1.0)

    def move(rate: Column, step: Column) -> Column:
        change = F.aggregate(F.zip_with("domain_p", step, lambda p, g: p * g), F.lit(0.0), lambda total, v: total + v)
        return F.greatest(F.lit(0.0), F.least(F.lit(float(max_rate)), rate - change))

    return F.aggregate(F.array(*[F.array(*map(F.lit, step)) for step in steps]), F.lit(1.0), move)


def fit_rates(cells: DataFrame, weights: list[float], max_rate: float, budget: float | None = None) -> list[list[float]]:
    """Gradient steps for ``cells(domain_p, tokens)``; ``_rate`` turns them into rates.

    ``budget`` is the number of tokens wanted; by default as many as ``max_rate`` allows at these weights, but no
    more than there are.  A domain without any tokens cannot be met and is left out.
    """
    sums = [F.sum(F.col("domain_p")[k] * F.col("tokens")).alias(f"d{k}") for k in range(len(weights))]
    have = [float(v or 0.0) for v in cells.agg(*sums).first()]
    live = [k for k, v in enumerate(have) if v > 0]
    if not live or not sum(weights[k] for k in live):
        return []
    share = {k: weights[k] / sum(weights[j] for j in live) for k in live}
    wanted = budget or min([sum(have), *(max_rate * have[k] / share[k] for k in live if share[k] > 0)])
    steps: list[list[float]] = []
    for _ in range(STEPS):
        now = cells.withColumn("tokens", F.col("tokens") * _rate(steps, max_rate)).agg(*sums).first()
        # Scaling each domain's error by its tokens keeps a step of length one from overshooting.
        step = [(float(now[k]) - wanted * share[k]) / have[k] if k in share else 0.0 for k in range(len(weights))]
        if max(map(abs, step)) < PRECISE:
            break
        steps.append(step)
    return steps


def _rated(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], max_rate: float) -> DataFrame:
    """Each row of ``docs`` as ``doc``, beside its tokens, domain probabilities, rate and copies."""
    text = F.coalesce("text", F.lit(""))
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), text.alias("text"))
    known = {r.domain for r in labelled.where("text is not null").select("domain").distinct().collect()}
    domains = sorted(d for d in targets if d in known)
    if len(domains) < 2:
        return given.select("doc", F.lit(0).cast("bigint").alias("tokens"), F.array().cast("array<double>").alias("domain_p"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    model = fit_domains(labelled, domains)
    rounded = F.transform(vector_to_array("p"), lambda p: F.round(p, DECIMALS))
    scored = model.transform(given).select("doc", F.size("words").cast("bigint").alias("tokens"), rounded.alias("domain_p"))
    scored = write_and_read(scored, "domains")
    cells = write_and_read(scored.where("tokens > 0").groupBy("domain_p").agg(F.sum("tokens").alias("tokens")), "cells")
    steps = fit_rates(cells, [float(targets[d]) for d in domains], max_rate)
    rate = F.when(F.col("tokens") > 0, _rate(steps, max_rate)).otherwise(1.0)
    draw = F.pmod(F.xxhash64("doc.doc_id", "doc.text", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return scored.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], max_rate: float = 4.0) -> DataFrame:
    """All columns of ``docs`` plus ``tokens``, ``domain_p``, ``rate`` and ``copies``.

    ``docs`` has ``doc_id`` and ``text``; columns named like the new ones are replaced.  ``labelled(text, domain)``
    is a bounded sample.  ``copies`` is the rate rounded up or down at random, repeatably, so that sums keep the
    weights.  Texts that are null or have no words have no tokens and rate 1, as have all documents if fewer than
    two domains are labelled.
    """
    new = ["tokens", "domain_p", "rate", "copies"]
    rated = _rated(docs, labelled, targets, max_rate)
    return rated.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in new], *new)


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], max_rate: float = 1.0) -> DataFrame:
    """The documents at their sampling rates, unchanged in all columns; a rate above 1 repeats a document."""
    mixed = _rated(docs, labelled, targets, max_rate).where("copies > 0")
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")
