"""Cluster centres that follow a stream of observations and gradually forget old ones.

Observations land in numbered deliveries, one folder ``delivery=<number>``
each.  A delivery's rows join the cluster whose centre before the delivery is
nearest; then each centre moves to the mean of its new rows and of its past,
whose weight shrinks by ``decay``.

The centres after every delivery are published under that delivery's number.
An update always starts from the centres of the delivery before and reads the
delivery's whole folder.  So a replayed delivery, or one that gets more files
later, replaces its own update, and the deliveries after it are brought up to
date in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED = "point_id bigint, features array<double>"
CENTRES = "cluster int, n bigint, weight double, centre array<double>"
START = -1


def cluster_sums(rows: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Rows and sums of the observations nearest to each centre; ties go to the earlier one.

    Observations that don't hold exactly one finite value per dimension are left out.
    """
    dims = len(centres[0])
    finite = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where((F.size("features") == dims) & finite)

    def distance(centre: Sequence[float]):
        return sum((F.col("features")[j] - F.lit(float(c))) ** 2 for j, c in enumerate(centre))

    nearest = F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)]))
    sums = F.array(*[F.sum(F.col("features")[j]) for j in range(dims)])
    return valid.groupBy(nearest["cluster"].alias("cluster")).agg(F.count("*").alias("n"), sums.alias("sums"))


def _published(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(f"{CENTRES}, delivery bigint").parquet(f"{state_dir}/centres")


def _follow(landing_dir: str, state_dir: str, decay: float):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = {r.delivery for r in batch.select("delivery").distinct().collect()}
        if not landed:
            return
        published = _published(spark, state_dir)
        later = published.where(F.col("delivery") > min(landed)).select("delivery").distinct().collect()
        last = published.where(F.col("delivery") < min(landed)).agg(F.max("delivery")).first()[0]
        state = sorted(published.where(F.col("delivery") == last).select("cluster", "weight", "centre").collect())
        for delivery in sorted(landed | {r.delivery for r in later}):
            rows = spark.read.schema(LANDED).parquet(f"{landing_dir}/delivery={delivery}")
            found = {r.cluster: r for r in cluster_sums(rows, [r[2] for r in state]).collect()}  # one row per cluster
            if not found:
                continue
            moved = []
            for cluster, weight, centre in state:
                n, sums = (found[cluster].n, found[cluster].sums) if cluster in found else (0, None)
                past = decay * weight
                if n:
                    centre = [(past * c + s) / (past + n) for c, s in zip(centre, sums, strict=True)]
                moved.append((cluster, n, past + n, centre))
            spark.createDataFrame(moved, CENTRES).coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/centres/delivery={delivery}")
            state = [(cluster, weight, centre) for cluster, _, weight, centre in moved]

    return handle


def run_cluster_stream(
    spark: SparkSession, landing_dir: str, state_dir: str, start: Sequence[Sequence[float]], decay: float = 0.5, available_now: bool = True
):
    """Start (or resume) following the deliveries that land in ``landing_dir``; returns the query handle.

    ``start`` holds the first centres; a stream that resumes from ``state_dir`` goes on from its published ones.
    With ``available_now`` the query ends once it has handled everything landed so far.
    """
    first = [(i, 0, 0.0, [float(x) for x in centre]) for i, centre in enumerate(start)]
    spark.createDataFrame(first, CENTRES).coalesce(1).write.mode("ignore").parquet(f"{state_dir}/centres/delivery={START}")
    stream = spark.readStream.schema(f"{LANDED}, delivery bigint").parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(_follow(landing_dir, state_dir, decay)).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def published_centres(spark: SparkSession, state_dir: str) -> DataFrame:
    """Centres after every delivery that held observations: ``(delivery, cluster, n, weight, centre)``."""
    found = _published(spark, state_dir).where(F.col("delivery") > START)
    return found.select("delivery", "cluster", "n", "weight", "centre")
