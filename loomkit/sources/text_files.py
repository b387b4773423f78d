"""Plain text files: one row per line, and key/count lines written as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """One row per line of the text files at ``path``; only ``\\n`` ends a line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", column)


def format_pairs(df: DataFrame, key: str, value: str) -> DataFrame:
    """Render ``(key,value)`` text lines, the form of a printed Scala tuple."""
    return df.select(
        F.format_string("(%s,%s)", F.col(key), F.col(value).cast("string")).alias("value")
    )


def write_pairs(df: DataFrame, key: str, value: str, path: str, sort: bool = False) -> None:
    """Write ``(key,value)`` lines to a new folder, optionally sorted by key.

    Sorting uses range partitioning, so the output files are globally ordered
    by part number without funnelling the data through one task.
    """
    if sort:
        df = df.orderBy(F.col(key).asc_nulls_first())
    format_pairs(df, key, value).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_pairs(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Parse ``(key,value)`` lines back; the value is the digits after the last comma."""
    return parse_pairs(read_lines(spark, path), key, value).select(key, value)


def parse_pairs(lines: DataFrame, key: str, value: str) -> DataFrame:
    """Add the ``key`` and ``value`` of each ``(key,value)`` text in the column ``line``."""
    pattern = r"(?s)^\((.*),(-?[0-9]+)\)\z"
    return lines.select(
        "*",
        F.regexp_extract("line", pattern, 1).alias(key),
        F.regexp_extract("line", pattern, 2).cast("bigint").alias(value),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(position, line)`` of the text files at ``path``, counted from 1 through the files in name order.

    Lines are numbered within each file split and moved up by the lines of
    all earlier splits; only the table of splits is ordered in one task.
    """
    split = ["file", "start"]
    lines = read_lines(spark, path).select(
        "line", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
    )
    earlier = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.groupBy(*split).agg(F.count(F.lit(1)).alias("n"))
    offsets = offsets.select(*split, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*split).orderBy("at"))
    numbered = lines.withColumn("place", place).join(offsets, split)
    return numbered.select((F.col("place") + F.col("before")).cast("bigint").alias("position"), "line")
