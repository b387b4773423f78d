"""Rare inputs that once gave wrong results or stopped a job."""

import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from loomkit.operators import evaluation, sampling, stats
from loomkit.sources.ab import parse_ab
from loomkit.streaming import ab_test


def test_copies_are_sampled_one_by_one(spark):
    rows = spark.range(1000).select(F.lit("a").alias("k"), F.lit(1.5).alias("v"))
    assert 400 < sampling.stratified_sample(rows, "k", {"a": 0.5}, 1).count() < 600


def test_constant_dimension_has_no_correlation(spark):
    rows = spark.range(10).select(array_to_vector(F.array(F.col("id").cast("double"), F.lit(2.0))).alias("v"))
    found = {(r.i, r.j): r.r for r in stats.correlation_matrix(rows, "v").collect()}
    assert found[0, 0] == 1.0 and found[1, 1] is None and found[0, 1] is None


def test_carriage_return_is_no_decimal(spark):
    lines = spark.createDataFrame([("true,1.5",), ("true,1.5\r",)], "line string")
    assert [r._valid for r in parse_ab(lines).collect()] == [True, False]


def test_every_delivery_counts_and_constant_groups_have_no_test(spark, tmp_path):
    # Made-up deliveries: the second has no valid line, and all values of a group are equal.
    landing, state = str(tmp_path / "in"), str(tmp_path / "state")
    rows = []
    for day, lines in enumerate((["true,1", "true,1", "false,2", "false,2"], ["broken"], ["true,1", "false,2"]), 1):
        rows += [(f"f{day}", line, datetime.datetime(2026, 1, day)) for line in lines]
    spark.createDataFrame(rows, ab_test.LANDED_SCHEMA).coalesce(1).write.parquet(landing)
    ab_test.run_ab_test_stream(spark, landing, state).awaitTermination()
    found = ab_test.windowed_test(ab_test.delivery_summaries(spark, state)).orderBy("batch").collect()
    assert [(r.batch, r.n0, r.n1, r.t) for r in found] == [(1, 2, 2, None), (2, 2, 2, None), (3, 3, 3, None)]


def test_auc_of_perfect_scores(spark):
    rows = spark.range(100).select((F.col("id") / 100).alias("s"), (F.col("id") >= 50).alias("p"))
    assert evaluation.auc(rows, "s", "p").first().auc == 1.0
