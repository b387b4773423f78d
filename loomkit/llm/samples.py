"""Bounded labelled samples for fitting classifiers, and a small calibrator."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(remainder: int, parts: int) -> Column:
    """Whether the checksum of the id, as text, leaves ``remainder`` modulo ``parts``; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """About ``bound`` texts at most, with their ``label``: ``(text, label, draw)``.

    ``labels`` has ``doc_id`` and the label column.  Only the drawn ids are broadcast, so their number,
    not the table's, sets the size.  ``draw`` is a repeatable random number from 0 to 999,999.
    """
    rows = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"))
    n = rows.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)).cast("int")
    rows = rows.withColumn("draw", draw)
    if n > bound:
        rows = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * bound / n))
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(rows), "doc_id").select("text", "label", "draw")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, balanced: bool = False) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, intercept first, by Newton steps.

    Without rows the weights are zero, which predicts 0.5 everywhere.  ``balanced`` lets both labels count the
    same, however many rows each has.
    """
    share = y.mean() if balanced and 0 < y.sum() < len(y) else 0.5
    count = np.where(y > 0, 0.5 / share, 0.5 / (1 - share))
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = logistic(x @ w)
        step = np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (count * (p - y)) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def logistic(z: np.ndarray) -> np.ndarray:
    """The logistic function, safe for large arguments."""
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
