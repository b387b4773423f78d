"""Exact running totals over a global order, without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves the whole table into
one task.  ``running_totals`` instead cuts the key range into buckets at
approximate quantiles, accumulates inside each bucket with a partitioned
window, and adds the totals of all earlier buckets.  Only the bucket bounds
and the bucket totals (both bounded by ``MAX_BUCKETS``) go to the driver or
to a broadcast.  Equal keys always fall into the same bucket.

Callers should aggregate to one row per key first (for example counts per
distinct score), so that a key repeated a billion times is one row here.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 8_192
_BUCKET = "_rt_bucket"
_KEY = "_rt_key"


def _bucket_column(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Add a bucket number that never decreases as ``key`` grows."""
    keyed = df.withColumn(_KEY, F.col(key).cast("double"))
    if n_buckets <= 1:
        return keyed.withColumn(_BUCKET, F.lit(0.0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = max(10_000, 20 * n_buckets)
    bounds = keyed.agg(F.percentile_approx(_KEY, probs, accuracy).alias("b")).first()["b"]
    inner = sorted({float(b) for b in (bounds or []) if b is not None and not math.isnan(b)})
    splits = [-math.inf] + [b for b in inner if math.isfinite(b)] + [math.inf]
    if len(splits) < 3:
        return keyed.withColumn(_BUCKET, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=_KEY, outputCol=_BUCKET, handleInvalid="keep").transform(keyed)


def running_totals(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    tiebreak: Sequence[str] = (),
    n_buckets: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``prefix + v``: the sum of ``v`` over all rows up to and including this one.

    Rows are ordered by ``key`` (numeric, ascending) then ``tiebreak``; the
    order should be total.  ``n_buckets`` defaults to one bucket per
    ``ROWS_PER_BUCKET`` rows.
    """
    if n_buckets is None:
        n = df.count()
        n_buckets = max(1, min(MAX_BUCKETS, math.ceil(n / ROWS_PER_BUCKET)))
    bucketed = _bucket_column(df, key, n_buckets)
    totals = bucketed.groupBy(_BUCKET).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _BUCKET, *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    within = (
        Window.partitionBy(_BUCKET)
        .orderBy(F.col(key), *[F.col(c) for c in tiebreak])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = bucketed
    for v in values:
        out = out.withColumn(f"_w_{v}", F.sum(v).over(within))
    # At most MAX_BUCKETS rows: a broadcast of proven size.
    out = out.join(F.broadcast(offsets), _BUCKET)
    for v in values:
        out = out.withColumn(prefix + v, F.col(f"_w_{v}") + F.col(f"_o_{v}"))
    return out.drop(_BUCKET, _KEY, *[f"_w_{v}" for v in values], *[f"_o_{v}" for v in values])


def global_index(df: DataFrame, key: str, tiebreak: Sequence[str] = (), out_col: str = "index",
                 n_buckets: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the order ``key, *tiebreak``."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_totals(ones, key, ["_one"], tiebreak, n_buckets=n_buckets)
    return ranked.withColumn(out_col, F.col("cum__one") - 1).drop("_one", "cum__one")
