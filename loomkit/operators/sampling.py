"""Random and stratified sampling that is repeatable and distributed.

``key_uniform`` derives a draw in [0, 1) from a hash of the seed and key
columns, so a split does not depend on how the data is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def key_uniform(seed: int, *cols) -> Column:
    """A uniform draw in [0, 1) that depends only on ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / float(1 << 53)


def random_split_column(
    df: DataFrame,
    weights: Sequence[float],
    seed: int,
    key_cols: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
    out_col: str = "split",
) -> DataFrame:
    """Label each row with the part it falls into, by normalised weight.

    The draw is a hash of the seed and ``key_cols`` (all columns when none are
    given): rows with equal keys land together, and the result does not depend
    on partitioning or row order, so a recomputed partition splits the same way.
    """
    total = float(sum(weights))
    names = list(names) if names else [str(i) for i in range(len(weights))]
    u = key_uniform(seed, *(key_cols or df.columns))
    withu = df.withColumn("_u", u)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for b, name in reversed(list(zip(bounds, names))):
        expr = F.when(F.col("_u") < b, F.lit(name)).otherwise(expr)
    return withu.withColumn(out_col, expr).drop("_u")


def split_frames(df: DataFrame, weights: Sequence[float], seed: int, key_cols: Sequence[str] | None = None):
    """The parts of ``random_split_column`` as separate DataFrames."""
    names = [str(i) for i in range(len(weights))]
    labelled = random_split_column(df, weights, seed, key_cols, names, out_col="_part")
    return [labelled.where(F.col("_part") == n).drop("_part") for n in names]


def share_split(df: DataFrame, train_share: float, seed: int, key_cols: Sequence[str], relative_error: float = 1e-4):
    """Split into ``(train, test)`` holding ``train_share`` of the rows up to ``relative_error``.

    Each row draws ``key_uniform(seed, key_cols)`` (equal keys draw alike and
    stay together); the cut is the ``train_share`` quantile of the draws,
    found with a distributed quantile sketch instead of a sort, so the shares
    hold on small inputs as well as large ones.
    """
    drawn = df.withColumn("_draw", key_uniform(seed, *key_cols))
    cut = drawn.approxQuantile("_draw", [train_share], relative_error)
    cut = cut[0] if cut else 1.0
    train = drawn.where(F.col("_draw") <= cut).drop("_draw")
    test = drawn.where(F.col("_draw") > cut).drop("_draw")
    return train, test


def _fraction_of(strata_col: str, fractions: Mapping) -> Column:
    pairs = []
    for k, v in fractions.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.element_at(F.create_map(*pairs), F.col(strata_col))


def stratified_sample(df: DataFrame, strata_col: str, fractions: Mapping, seed: int) -> DataFrame:
    """Bernoulli sample per stratum without replacement; sizes are only expected.

    A row is kept when its draw ``key_uniform(seed, all columns, copy number)``
    falls below its stratum's fraction, so copies of a row are drawn one by one.
    The draw depends on the row's values, not on
    partitioning or row order, so a recomputed partition (after a lost
    executor, or behind a shuffle) keeps exactly the same rows.
    """
    rows = df.where(F.col(strata_col).isin(list(fractions))).groupBy(*df.columns).agg(F.count("*").alias("_n"))
    copies = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))))
    u = key_uniform(seed, *df.columns, "_copy")
    return copies.where(u < _fraction_of(strata_col, fractions)).select(df.columns)


def stratified_sample_exact(
    df: DataFrame,
    strata_col: str,
    fractions: Mapping,
    seed: int,
    rows_per_bucket: int = 200_000,
) -> DataFrame:
    """Keep exactly ceil(f * n) rows of each stratum, chosen by random draw.

    Each row gets a draw u from a hash of the seed and its values (so every
    evaluation of the plan assigns the same draws, whatever the partitioning);
    rows of a stratum fall into buckets of u, and only the one bucket where
    the quota is reached is ranked with a window, so no task ever ranks a
    whole stratum.
    """
    strata = list(fractions)
    cand = df.where(F.col(strata_col).isin(strata)).withColumn("_u", key_uniform(seed, *df.columns))
    counts = {r[0]: r[1] for r in cand.groupBy(strata_col).count().collect()}
    quota = {k: math.ceil(counts.get(k, 0) * fractions[k]) for k in strata}
    nbuck = {k: max(1, math.ceil(counts.get(k, 0) / rows_per_bucket)) for k in strata}

    def lookup(d: Mapping) -> Column:
        pairs = []
        for k, v in d.items():
            pairs += [F.lit(k), F.lit(v)]
        return F.element_at(F.create_map(*pairs), F.col(strata_col))

    cand = cand.withColumn("_b", F.floor(F.col("_u") * lookup(nbuck)).cast("bigint"))
    hist = cand.groupBy(strata_col, "_b").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(strata_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("c").over(w)).withColumn("_k", lookup(quota))
    edges = hist.where((F.col("_cum") - F.col("c") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))).collect()
    edge = {r[strata_col]: (r["_b"], int(r["_k"] - (r["_cum"] - r["c"]))) for r in edges}
    keep_below = {k: (edge[k][0] if k in edge else (-1 if quota[k] == 0 else nbuck[k])) for k in strata}
    need = {k: edge[k][1] for k in edge}
    whole = cand.where(F.col("_b") < lookup(keep_below))
    parts = [whole]
    if edge:
        edge_bucket = {k: v[0] for k, v in edge.items()}
        boundary = cand.where(F.col("_b") == lookup(edge_bucket))
        rank = F.row_number().over(Window.partitionBy(strata_col).orderBy("_u"))
        parts.append(boundary.withColumn("_r", rank).where(F.col("_r") <= lookup(need)).drop("_r"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("_u", "_b")
