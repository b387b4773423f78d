import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from loomkit.operators import stats


def _accuracy(df, col):
    return df.agg(F.avg((F.col(col) == F.col("label")).cast("double"))).first()[0]


def test_chisq_of_many_values_and_labels(spark):
    """Sparse and dense rows; one slot has 20,000 distinct values, one is never filled, one never zero."""
    draw = random.Random(1)
    rows = []
    for i in range(20_000):
        values = [float(i + 1), draw.choice([0.0, 1.0, 2.0]), 0.0, 7.0 + i % 2, float(i % 5 == 0)]
        filled = {k: v for k, v in enumerate(values) if v}
        rows.append((float(i % 3), Vectors.dense(values) if i % 4 else Vectors.sparse(5, filled), values))
    data = spark.createDataFrame([*rows, (None, rows[0][1], rows[0][2])], ["label", "features", "values"])
    tests = stats.chisq_features(data, "features", "label").collect()
    assert sorted(r.feature for r in tests) == [0, 1, 2, 3, 4]
    for r in tests:
        one = stats.chisq_independence(data.select(F.col("values")[r.feature].alias("v"), "label"), "v", "label").first()
        assert r.df == one.df
        assert (r.statistic, r.p_value) == pytest.approx((one.statistic, one.p_value), rel=1e-7, abs=1e-7)
