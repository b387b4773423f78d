"""Evaluation of scored predictions: accuracy, error, ROC, AUC and F1 curves.

Curves are built from counts per distinct score, accumulated from the
highest score down with ``running_totals``; a score shared by millions of
rows is one row after the first aggregation.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.operators.ordering import running_totals
from loomkit.session import write_and_read


def accuracy(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Row count, share of correct predictions and test error (1 - accuracy)."""
    hit = (F.col(prediction) == F.col(label)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")).withColumn(
        "test_error", 1.0 - F.col("accuracy")
    )


def rmse(df: DataFrame, prediction: str = "prediction", actual: str = "label") -> DataFrame:
    """Row count and root mean squared error."""
    err = F.pow(F.col(prediction) - F.col(actual), 2)
    return df.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err)).alias("rmse"))


def score_counts(df: DataFrame, score: str, positive: str) -> DataFrame:
    """Positives and negatives per distinct score: ``(threshold, pos, neg)``."""
    pos = F.col(positive).cast("boolean").cast("bigint")
    return df.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.sum(pos).alias("pos"), F.sum(1 - pos).alias("neg")
    )


def cumulative_counts(df: DataFrame, score: str, positive: str, n_buckets: int | None = None):
    """Counts per distinct score with ``cum_pos`` / ``cum_neg``: rows with score >= threshold.

    Returns the DataFrame and the totals ``(P, N)``.
    """
    counts = score_counts(df, score, positive)
    totals = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    p_total, n_total = int(totals["p"] or 0), int(totals["n"] or 0)
    keyed = counts.withColumn("_desc", -F.col("threshold"))
    cum = running_totals(keyed, "_desc", ["pos", "neg"], n_buckets=n_buckets).drop("_desc")
    return cum, p_total, n_total


def roc_curve(df: DataFrame, score: str, positive: str, n_buckets: int | None = None) -> DataFrame:
    """False and true positive rate at every distinct score threshold (score >= t is positive)."""
    cum, p_total, n_total = cumulative_counts(df, score, positive, n_buckets)
    return cum.select(
        "threshold",
        F.try_divide(F.col("cum_neg").cast("double"), F.lit(float(n_total)) if n_total else F.lit(None)).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.lit(float(p_total)) if p_total else F.lit(None)).alias("tpr"),
    )


def auc(df: DataFrame, score: str, positive: str, n_buckets: int | None = None) -> DataFrame:
    """Exact trapezoidal area under the ROC curve over every distinct score.

    Each distinct score adds the trapezoid neg * (2 * tp_above + pos) / (2 P N),
    where tp_above counts the positives with a strictly higher score.
    """
    cum, p_total, n_total = cumulative_counts(df, score, positive, n_buckets)
    area = F.col("neg").cast("double") * (2 * (F.col("cum_pos") - F.col("pos")) + F.col("pos"))
    denom = 2.0 * p_total * n_total
    return cum.agg((F.sum(area) / F.lit(denom) if denom else F.lit(None).cast("double")).alias("auc"))


def auc_binned(df: DataFrame, score: str, positive: str, bins: int = 1000, n_buckets: int | None = None) -> DataFrame:
    """Area under an ROC curve with one point per group of about equal row count.

    Consecutive distinct scores are grouped so that at most ``bins`` groups
    remain; with at most ``bins`` distinct scores the result is exact.
    """
    cum, p_total, n_total = cumulative_counts(df, score, positive, n_buckets)
    distinct = cum.count()
    rows = p_total + n_total
    if distinct <= bins:
        group = F.col("_rank")
        ranked = running_totals(
            cum.withColumn("_one", F.lit(1)).withColumn("_desc", -F.col("threshold")), "_desc", ["_one"],
            n_buckets=n_buckets,
        ).withColumn("_rank", F.col("cum__one"))
    else:
        before = F.col("cum_pos") + F.col("cum_neg") - F.col("pos") - F.col("neg")
        ranked = cum.withColumn("_rank", F.floor(before * bins / F.lit(rows)))
        group = F.col("_rank")
    points = ranked.groupBy(group.alias("g")).agg(
        F.max("cum_neg").alias("fp"), F.max("cum_pos").alias("tp")
    )
    # At most ``bins`` points: a window over them is bounded.
    w = Window.orderBy("g")
    seg = points.select(
        "fp", "tp", F.coalesce(F.lag("fp").over(w), F.lit(0)).alias("fp0"),
        F.coalesce(F.lag("tp").over(w), F.lit(0)).alias("tp0"),
    )
    denom = 2.0 * p_total * n_total
    area = (F.col("fp") - F.col("fp0")).cast("double") * (F.col("tp") + F.col("tp0"))
    return seg.agg((F.sum(area) / F.lit(denom) if denom else F.lit(None).cast("double")).alias("auc"))


def f_measure_by_threshold(df: DataFrame, score: str, positive: str, n_buckets: int | None = None) -> DataFrame:
    """Precision, recall and F1 at every distinct score threshold."""
    cum, p_total, _ = cumulative_counts(df, score, positive, n_buckets)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    recall = F.col("cum_pos") / F.lit(float(p_total)) if p_total else F.lit(0.0)
    out = cum.select(
        "threshold",
        precision.alias("precision"),
        recall.alias("recall"),
        (F.col("cum_pos") + F.col("cum_neg")).alias("_pp"),
    )
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
    )
    return out.withColumn("f_measure", f1)


def best_threshold(df: DataFrame, score: str, positive: str, n_buckets: int | None = None) -> DataFrame:
    """The threshold with the largest F1 (ties to the highest threshold) and its positive count."""
    curve = f_measure_by_threshold(df, score, positive, n_buckets)
    best = curve.agg(F.max(F.struct("f_measure", "threshold", "_pp")).alias("b"))
    return best.select(
        F.col("b.threshold").alias("best_threshold"),
        F.col("b.f_measure").alias("f_measure"),
        F.col("b._pp").cast("bigint").alias("n_predicted_positive"),
    )


def calibrated(df: DataFrame, score: str, positive: str) -> DataFrame:
    """Least-squares fit of the outcome that never falls as the score grows: ``(score, n, positive_share, calibrated)``.

    The fit works on one weighted point per distinct score.  Scores whose fitted values are equal form a pool; only
    pools reach the driver.  As the shares of positives of successive pools are different fractions of whole row
    counts, their number stays below the rows' to the power of two thirds.  Rows with a null score are left out.
    """
    n = F.col("pos") + F.col("neg")
    counts = score_counts(df.where(F.col(score).isNotNull()), score, positive)
    counts = counts.select(F.col("threshold").alias("score"), n.alias("n"), (F.col("pos") / n).alias("positive_share"))
    counts = write_and_read(counts, "scores")
    if counts.isEmpty():
        return counts.withColumn("calibrated", F.lit(0.0))
    points = counts.withColumn("weight", F.col("n").cast("double"))
    fit = IsotonicRegression(featuresCol="score", labelCol="positive_share", weightCol="weight", predictionCol="calibrated")
    return fit.fit(points).transform(points).drop("weight")
