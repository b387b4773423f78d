"""Streaming A/B test over landed sample files.

The stream reads the landing folder with a declared schema.  Every
micro-batch is handled in ``foreachBatch``: malformed lines are written aside,
and each file delivery (all rows with one ``path`` and ``modified_at``) is
reduced to two small group summaries written to a folder named after the
micro-batch.  Writing by batch id with overwrite makes a replayed batch
replace its own output, so together with the checkpoint every delivery is
counted exactly once across stops and restarts.  Each batch also adds its
sums to the running sums written after the previous batch (one row, kept per
batch id) and writes the test over all samples so far as the latest result,
so the work per batch does not grow with the number of batches.

The per-delivery summaries also serve the windowed test: deliveries are
numbered in ``(modified_at, path)`` order with distributed running sums, and a
window of the last ``W`` deliveries is the difference of two running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.operators import welch
from loomkit.operators.ordering import running_totals
from loomkit.sources.ab import parse_ab

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

DELIVERY = ["path", "modified_at"]
SUMS = ["n0", "s0", "q0", "n1", "s1", "q1"]


def _handle_batch(state_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_ab(batch).persist()
        parsed.where(~F.col("_valid")).select("path", "line").write.mode("overwrite").parquet(
            f"{state_dir}/rejected/batch_id={batch_id}"
        )
        valid = parsed.where("_valid")
        summaries_path = f"{state_dir}/summaries/batch_id={batch_id}"
        summaries = welch.group_summaries(valid, DELIVERY, "is_experiment", "value")
        # A delivery without valid lines still counts as one.
        no_samples = [F.lit(0).cast(summaries.schema[c].dataType).alias(c) for c in ("n", "s", "q")]
        every = parsed.select(*DELIVERY).distinct().select(*DELIVERY, F.lit(False).alias("is_experiment"), *no_samples)
        summaries.unionByName(every).write.mode("overwrite").parquet(summaries_path)
        parsed.unpersist()
        # Running sums: this batch's sums plus those after the previous batch (one row each),
        # so each batch reads a constant amount of state, and a replayed batch rebuilds the same row.
        this = welch.pivot_groups(spark.read.parquet(summaries_path), [], "is_experiment")
        if batch_id > 0:
            this = this.unionByName(spark.read.parquet(f"{state_dir}/totals/batch_id={batch_id - 1}"))
        totals = this.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS])
        totals.write.mode("overwrite").parquet(f"{state_dir}/totals/batch_id={batch_id}")
        written = spark.read.parquet(f"{state_dir}/totals/batch_id={batch_id}")
        result = welch.with_p_value(written.select(*welch.welch_columns(written))).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        result.write.mode("overwrite").parquet(f"{state_dir}/latest")

    return handle


def run_ab_test_stream(
    spark: SparkSession, landing_dir: str, state_dir: str, available_now: bool = True, max_files_per_trigger: int = 64
):
    """Start (or resume) the stream over ``landing_dir`` with state in ``state_dir``.

    With ``available_now`` the query processes every file landed so far and
    stops; otherwise it keeps watching the folder.  Returns the query handle.
    """
    stream = (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(_handle_batch(state_dir)).option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def delivery_summaries(spark: SparkSession, state_dir: str) -> DataFrame:
    """Group summaries per delivery written so far (one folder per micro-batch)."""
    return spark.read.parquet(f"{state_dir}/summaries").drop("batch_id")


def cumulative_test(spark: SparkSession, state_dir: str) -> DataFrame:
    """Welch's test over every sample so far, as written after the latest batch."""
    return spark.read.parquet(f"{state_dir}/latest").drop("batch_id")


def windowed_test(summaries: DataFrame, peace_period: int = 0, window_size: int = 0) -> DataFrame:
    """Per delivery ``b > peace_period``: the test over deliveries ``max(P + 1, b - W + 1)`` to ``b``.

    ``window_size`` 0 means every delivery after the warm-up.  Deliveries are
    numbered from 1 in ``(modified_at, path)`` order.
    """
    per_delivery = welch.pivot_groups(summaries, DELIVERY, "is_experiment")
    per_delivery = per_delivery.withColumn("_one", F.lit(1).cast("bigint")).withColumn(
        "_ts", F.unix_micros(F.col("modified_at").cast("timestamp"))
    )
    sums = ["n0", "s0", "q0", "n1", "s1", "q1"]
    cum = running_totals(per_delivery, "_ts", ["_one", *sums], tiebreak=["path"])
    cum = cum.select(F.col("cum__one").cast("int").alias("batch"), *[F.col(f"cum_{c}").alias(c) for c in sums])
    lo = F.greatest(F.lit(peace_period), F.col("batch") - window_size) if window_size > 0 else F.lit(peace_period)
    current = cum.where(F.col("batch") > peace_period).withColumn("_lo", lo.cast("int"))
    before = cum.select(F.col("batch").alias("_lo"), *[F.col(c).alias(f"_b_{c}") for c in sums])
    joined = current.join(before, "_lo", "left")
    window = joined.select(
        "batch", *[(F.col(c) - F.coalesce(F.col(f"_b_{c}"), F.lit(0))).alias(c) for c in sums]
    )
    return welch.with_p_value(window.select("batch", *welch.welch_columns(window, with_variances=False)))
