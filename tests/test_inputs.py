"""Rare but valid inputs of the readers and writers."""

from pyspark.sql import functions as F

from loomkit.operators import stats
from loomkit.plans import users


def test_empty_colour_is_not_null(spark, tmp_path):
    rows = [("a", "", [1]), ("b", None, []), ("c", "Red ", None)]
    spark.createDataFrame(rows, "name string, favorite_color string, favorite_numbers array<int>").write.parquet(
        str(tmp_path / "users.parquet")
    )
    found = users.users_partitioned_by_color(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == rows


def test_spearman_with_ties(spark):
    rows = spark.createDataFrame([(1, 10), (1, 20), (2, 20), (3, 5), (3, 5), (None, 7)], "x int, y int")
    expected = rows.dropna().toPandas().rank().corr().iloc[0, 1]
    found = stats.spearman(rows, "x", "y").first()
    assert found.n == 5 and abs(found.rho - expected) < 1e-12
    assert stats.spearman(rows.withColumn("y", F.lit(1)), "x", "y").first().rho is None
