"""Welch's two-sample t-test from mergeable group summaries.

A summary holds ``n``, ``mean`` and ``m2`` (sum of squared deviations) of one
group in one slice of the data.  Summaries of any set of slices merge exactly
through the sums ``n``, ``n * mean`` and ``m2 + n * mean^2``, so running and
sliding windows over slices need only running sums of three numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.functions.distributions import t_two_sided_p_udf


def group_summaries(df: DataFrame, keys: list[str], flag: str, value: str) -> DataFrame:
    """Per ``keys`` and flag value: ``n``, ``s`` (sum) and ``q`` (sum of squares about the slice mean + n*mean^2)."""
    agg = df.groupBy(*keys, flag).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.var_pop(value).alias("vp")
    )
    return agg.select(
        *keys, flag, "n",
        (F.col("n") * F.col("mean")).alias("s"),
        (F.col("n") * F.col("vp") + F.col("n") * F.col("mean") * F.col("mean")).alias("q"),
    )


def pivot_groups(summaries: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """One row per ``keys`` with ``n0, s0, q0`` (control) and ``n1, s1, q1`` (experiment)."""
    cols = []
    for g, tag in ((False, "0"), (True, "1")):
        for c in ("n", "s", "q"):
            cols.append(F.sum(F.when(F.col(flag) == g, F.col(c)).otherwise(F.lit(0))).alias(c + tag))
    return summaries.groupBy(*keys).agg(*cols) if keys else summaries.agg(*cols)


def _mean(s: Column, n: Column) -> Column:
    return F.when(n > 0, s / n)


def _var(s: Column, q: Column, n: Column) -> Column:
    return F.when(n > 1, (q - s * s / n) / (n - 1))


def welch_columns(df: DataFrame, with_variances: bool = True) -> list[Column]:
    """Test columns from ``n0, s0, q0, n1, s1, q1``: counts, means, variances, t, df and p_value."""
    n0, n1 = F.col("n0"), F.col("n1")
    m0, m1 = _mean(F.col("s0"), n0), _mean(F.col("s1"), n1)
    v0, v1 = _var(F.col("s0"), F.col("q0"), n0), _var(F.col("s1"), F.col("q1"), n1)
    a, b = v1 / n1, v0 / n0
    ready = (n0 >= 2) & (n1 >= 2)
    t = F.when(ready, F.try_divide(m1 - m0, F.sqrt(a + b)))
    dof = F.when(ready, F.try_divide((a + b) * (a + b), a * a / (n1 - 1) + b * b / (n0 - 1)))
    cols = [n0.cast("bigint").alias("n0"), n1.cast("bigint").alias("n1"), m0.alias("mean0"), m1.alias("mean1")]
    if with_variances:
        cols += [v0.alias("var0"), v1.alias("var1")]
    return cols + [t.alias("t"), dof.alias("df")]


def with_p_value(df: DataFrame) -> DataFrame:
    """Add the two-sided Student's t tail probability of ``t`` at ``df``."""
    return df.withColumn("p_value", t_two_sided_p_udf(F.col("t"), F.col("df")))


def welch_test(samples: DataFrame, flag: str = "is_experiment", value: str = "value") -> DataFrame:
    """One-row Welch test between ``flag`` true (experiment) and false (control)."""
    pivoted = pivot_groups(group_summaries(samples, [], flag, value), [], flag)
    return with_p_value(pivoted.select(*welch_columns(pivoted)))
