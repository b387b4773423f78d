"""Summaries, correlations, hypothesis tests, kernel density and quantiles.

Statistics are one or two aggregation passes; p-values are evaluated on the
aggregated rows.  Tests that need the empirical distribution (the custom
Kolmogorov-Smirnov test, exact quantiles) first collapse equal values and then
use ``loomkit.operators.ordering.running_totals``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation, KolmogorovSmirnovTest, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.functions.distributions import chi2_sf_udf, ks_p_value_udf
from loomkit.operators.ordering import running_totals
from loomkit.session import write_and_read

SUMMARY_METRICS = ("count", "mean", "variance", "numNonZeros", "max", "min", "normL1", "normL2")


def column_summary(df: DataFrame, vector_col: str) -> DataFrame:
    """Per dimension: count, mean, sample variance, non-zeros, extremes and norms.

    ``Summarizer`` merges one buffer per task (a tree aggregate), so the cost
    is one pass regardless of the row count.
    """
    s = df.select(Summarizer.metrics(*SUMMARY_METRICS).summary(F.col(vector_col)).alias("s"))
    arrays = [vector_to_array(F.col(f"s.{m}")).alias(m) for m in SUMMARY_METRICS if m != "count"]
    flat = s.select(F.col("s.count").alias("count"), *arrays)
    zipped = F.arrays_zip(*[F.col(m) for m in SUMMARY_METRICS if m != "count"])
    return flat.select("count", F.posexplode(zipped).alias("dim", "z")).select(
        F.col("dim").cast("int"),
        F.col("count").cast("bigint"),
        F.col("z.mean").alias("mean"),
        F.col("z.variance").alias("variance"),
        F.col("z.numNonZeros").cast("bigint").alias("num_nonzeros"),
        F.col("z.max").alias("max"),
        F.col("z.min").alias("min"),
        F.col("z.normL1").alias("norm_l1"),
        F.col("z.normL2").alias("norm_l2"),
    )


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation of two columns; null when either is constant or n < 2."""
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return df.agg(F.count(F.lit(1)).alias("n"), r.alias("r"))


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def correlation_matrix(df: DataFrame, vector_col: str, method: str = "pearson") -> DataFrame:
    """Correlation of every ordered pair of dimensions as ``(i, j, r)`` rows.

    ``Correlation.corr`` aggregates the Gram matrix in one distributed pass;
    the d x d result (d dimensions) is the only thing that reaches the driver.
    """
    spark = df.sparkSession
    matrix = Correlation.corr(df.select(vector_col), vector_col, method).first()[0].toArray()
    d = matrix.shape[0]
    # A constant dimension correlates with nothing, itself included.
    spread = df.select(Summarizer.variance(F.col(vector_col))).first()[0].toArray()
    matrix[spread == 0, :] = matrix[:, spread == 0] = math.nan
    rows = [(i, j, None if math.isnan(matrix[i, j]) else float(matrix[i, j])) for i in range(d) for j in range(d)]
    return spark.createDataFrame(rows, "i int, j int, r double")


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Spearman rank correlation (ties share their average rank); rows with a null are left out.

    Equal pairs collapse to one row with their count, and the ranks come from
    running counts per distinct value, so a value shared by many rows is one
    row here.  Null when either column is constant.
    """
    pairs = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    pairs = write_and_read(pairs.groupBy("x", "y").agg(F.count(F.lit(1)).alias("c")), "pairs")
    n = pairs.agg(F.sum("c")).first()[0] or 0
    ranked = pairs
    for key in ("x", "y"):
        counts = pairs.groupBy(key).agg(F.sum("c").alias("k"))
        # The average rank of k equal values, measured from the middle rank.
        rank = F.col("cum_k") - (F.col("k") - 1) / 2 - (n + 1) / 2
        ranked = ranked.join(running_totals(counts, key, ["k"]).select(key, rank.alias(f"rank_{key}")), key)
    products = {"xy": ("rank_x", "rank_y"), "xx": ("rank_x", "rank_x"), "yy": ("rank_y", "rank_y")}
    sums = ranked.agg(*[F.sum(F.col("c") * F.col(a) * F.col(b)).alias(name) for name, (a, b) in products.items()])
    return sums.select(F.lit(n).cast("bigint").alias("n"), F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy")).alias("rho"))


def chisq_goodness_of_fit(df: DataFrame, category: str) -> DataFrame:
    """Chi-square test that all observed categories are equally frequent.

    With counts o over k categories and e = N / k, the statistic
    sum((o - e)^2 / e) equals k^2 * var_pop(o) / N, so one aggregate over the
    per-category counts gives it without a join back to the total.
    """
    counts = df.where(F.col(category).isNotNull()).groupBy(category).agg(F.count(F.lit(1)).alias("o"))
    agg = counts.agg(
        F.sum("o").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("k"),
        F.var_pop("o").alias("v"),
    )
    stat = F.when(F.col("k") > 1, F.col("v") * F.col("k") * F.col("k") / F.col("n")).otherwise(F.lit(0.0))
    return agg.select(
        "n",
        stat.alias("statistic"),
        (F.col("k") - 1).cast("int").alias("df"),
    ).withColumn("p_value", chi2_sf_udf("statistic", F.col("df").cast("double")))


def chisq_independence(df: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Chi-square independence test on the contingency table of two columns.

    With E = R * C / N the statistic is N * (sum over non-empty cells of
    O^2 / (R * C) - 1); empty cells need no row of their own, so the table is
    never densified.
    """
    cells = (
        df.where(F.col(row_key).isNotNull() & F.col(col_key).isNotNull())
        .groupBy(row_key, col_key)
        .agg(F.count(F.lit(1)).alias("o"))
    )
    rows = cells.groupBy(row_key).agg(F.sum("o").alias("_row_total"))
    cols = cells.groupBy(col_key).agg(F.sum("o").alias("_col_total"))
    joined = cells.join(rows, row_key).join(cols, col_key)
    agg = joined.agg(
        F.sum("o").cast("bigint").alias("n"),
        F.sum(F.col("o").cast("double") * F.col("o") / (F.col("_row_total").cast("double") * F.col("_col_total"))).alias("s"),
        F.count_distinct(row_key).alias("nr"),
        F.count_distinct(col_key).alias("nc"),
    )
    dof = ((F.col("nr") - 1) * (F.col("nc") - 1)).cast("int")
    stat = F.when(dof > 0, F.col("n") * (F.col("s") - 1.0)).otherwise(F.lit(0.0))
    return agg.select("n", stat.alias("statistic"), dof.alias("df")).withColumn(
        "p_value", chi2_sf_udf("statistic", F.col("df").cast("double"))
    )


def chisq_features(df: DataFrame, features_col: str, label_col: str) -> DataFrame:
    """Independence test of every vector slot against the label; each distinct value, however many, is a category.

    Only slots that aren't zero become rows.  How often a slot is zero follows from the label's
    total, so sparse vectors are never filled up.  Rows with a null vector or label are left out.
    """
    vector = F.unwrap_udt(features_col)
    rows = df.where(F.col(features_col).isNotNull() & F.col(label_col).isNotNull()).select(F.col(label_col).alias("label"), vector.alias("v"))
    every = F.sequence(F.lit(0), F.size("v.values") - 1)
    slots = F.when(F.col("v.type") == 0, F.col("v.indices")).when(F.size("v.values") > 0, every)
    size = F.coalesce("v.size", F.size("v.values"))
    totals = write_and_read(rows.groupBy("label").agg(F.count("*").alias("total"), F.max(size).alias("size")), "labels")
    n, labels, size = totals.agg(F.sum("total"), F.count("*"), F.max("size")).first()
    cells = rows.select("label", F.inline(F.arrays_zip(slots.alias("feature"), F.col("v.values").alias("value"))))
    cells = cells.where("value <> 0").groupBy("feature", "value", "label").agg(F.count("*").alias("o"))
    cells = write_and_read(cells, "cells").join(totals.select("label", "total"), "label")

    # With R and C a cell's row and column totals, the statistic is n * (sum of o^2 / (R * C) - 1).
    share = F.sum(F.col("o").cast("double") * F.col("o") / F.col("total"))
    values = cells.groupBy("feature", "value").agg(F.sum("o").alias("r"), share.alias("s"))
    values = values.groupBy("feature").agg(F.sum("r").alias("filled"), F.count("*").alias("values"), F.sum(F.col("s") / F.col("r")).alias("s"))
    filled = cells.groupBy("feature", "label", "total").agg(F.sum("o").alias("o")).groupBy("feature").agg(share.alias("zero_s"))
    slots = df.sparkSession.range(size or 0).select(F.col("id").cast("int").alias("feature"))
    found = slots.join(values.join(filled, "feature"), "feature", "left").na.fill(0)
    zeros = F.lit(n).cast("bigint") - F.col("filled")
    # The zeros' own cells hold C - o rows each; their squares over C add up without listing labels that never fill the slot.
    of_zeros = F.when(zeros > 0, (n - 2 * F.col("filled") + F.col("zero_s")) / zeros).otherwise(0.0)
    kinds = F.col("values") + (zeros > 0).cast("int")
    freedom = ((kinds - 1) * ((labels or 0) - 1)).cast("int")
    tests = found.select("feature", (F.col("s") + of_zeros).alias("s"), freedom.alias("df"))
    statistic = F.when(F.col("df") > 0, F.greatest(F.lit(0.0), n * (F.col("s") - 1))).otherwise(0.0)
    tests = tests.select("feature", statistic.alias("statistic"), "df")
    return tests.withColumn("p_value", chi2_sf_udf("statistic", F.col("df").cast("double")))


def ks_test_normal(df: DataFrame, col: str, mean: float = 0.0, sd: float = 1.0) -> DataFrame:
    """One-sample two-sided Kolmogorov-Smirnov test against N(mean, sd^2), by MLlib."""
    sample = df.select(F.col(col).cast("double").alias("x"))
    res = KolmogorovSmirnovTest.test(sample, "x", "norm", float(mean), float(sd)).first()
    n = sample.count()
    return df.sparkSession.createDataFrame(
        [(n, float(res.statistic), float(res.pValue))], "n bigint, statistic double, p_value double"
    )


def exponential_cdf(scale: float) -> Callable[[Column], Column]:
    """CDF of the exponential distribution with mean ``scale``, as a Column function."""
    return lambda x: F.when(x < 0, F.lit(0.0)).otherwise(1.0 - F.exp(-x / F.lit(scale)))


def ks_test(df: DataFrame, col: str, cdf: Callable[[Column], Column], n_buckets: int | None = None) -> DataFrame:
    """One-sample two-sided Kolmogorov-Smirnov test against any CDF given as a Column function.

    Equal values collapse to one row with their count, the empirical CDF is a
    distributed running total, and D is the largest gap on either side of
    each jump.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("x")).agg(
        F.count(F.lit(1)).alias("c")
    )
    cum = running_totals(counts, "x", ["c"], n_buckets=n_buckets)
    total = counts.agg(F.sum("c")).first()[0] or 0
    if total == 0:
        return df.sparkSession.createDataFrame([(0, None, None)], "n bigint, statistic double, p_value double")
    f = cdf(F.col("x"))
    gaps = cum.select(
        F.greatest(F.abs(F.col("cum_c") / total - f), F.abs((F.col("cum_c") - F.col("c")) / total - f)).alias("g")
    )
    return gaps.agg(F.max("g").alias("statistic")).select(
        F.lit(total).cast("bigint").alias("n"), "statistic"
    ).withColumn("p_value", ks_p_value_udf("statistic", F.col("n").cast("double")))


def kernel_density(df: DataFrame, col: str, points: Sequence[float], bandwidth: float = 3.0) -> DataFrame:
    """Gaussian kernel density of a column at given points, in one aggregation pass.

    Each evaluation point is one aggregate column, so the sample is scanned
    once and never joined or replicated.
    """
    norm = bandwidth * math.sqrt(2 * math.pi)
    x = F.col(col).cast("double")
    aggs = [F.avg(F.exp(-F.pow((F.lit(float(p)) - x) / bandwidth, 2) / 2) / norm).alias(f"d{i}") for i, p in enumerate(points)]
    pairs = F.array(*[F.struct(F.lit(float(p)).alias("x"), F.col(f"d{i}").alias("density")) for i, p in enumerate(points)])
    return df.agg(*aggs).select(F.inline(pairs))


def approx_quantiles(df: DataFrame, col: str, probabilities: Sequence[float], relative_error: float = 0.001) -> DataFrame:
    """Quantiles with rank error at most ``relative_error * n`` (Greenwald-Khanna sketches).

    With ``relative_error = 0`` the exact values at rank ceil(p * n) are found
    from distributed running counts instead.
    """
    probs = [float(p) for p in probabilities]
    if relative_error <= 0:
        return exact_quantiles(df, col, probs)
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    q = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "value"
    )


def exact_quantiles(df: DataFrame, col: str, probabilities: Sequence[float]) -> DataFrame:
    """The value at rank ceil(p * n) for each probability, by distributed running counts."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("x")).agg(
        F.count(F.lit(1)).alias("c")
    )
    total = counts.agg(F.sum("c")).first()[0] or 0
    cum = running_totals(counts, "x", ["c"])
    wanted = df.sparkSession.createDataFrame(
        [(float(p), max(1, math.ceil(p * total))) for p in probabilities], "p double, rank bigint"
    )
    hits = cum.join(F.broadcast(wanted), (F.col("cum_c") >= F.col("rank")) & (F.col("cum_c") - F.col("c") < F.col("rank")))
    return hits.select("p", F.col("x").alias("value"))
