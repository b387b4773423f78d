"""Streaming word count per micro-batch over landed text files.

Each micro-batch counts its own words and writes them to a folder named
after the batch id with overwrite, so a batch replayed after a restart
rewrites its counts instead of adding them twice.  No state is carried from
one batch to the next; the checkpoint only records which files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.operators import words

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)


def _handle_batch(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = words.word_count(batch)
        counts.write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")

    return handle


def run_word_count_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, available_now: bool = True, max_files_per_trigger: int = 64
):
    """Start (or resume) the per-batch word count over ``landing_dir``; returns the query handle."""
    stream = (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(_handle_batch(out_dir)).option(
        "checkpointLocation", f"{out_dir}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def batch_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(batch_id, word, n)`` written so far."""
    back = spark.read.parquet(f"{out_dir}/counts")
    return back.select(F.col("batch_id").cast("bigint").alias("batch_id"), "word", F.col("n").cast("bigint").alias("n"))
