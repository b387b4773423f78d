"""Jobs over ``ab_lines``: parsing experiment samples and Welch's t-test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import welch
from loomkit.session import new_work_dir
from loomkit.sources.ab import parse_ab
from loomkit.sources.tables import read_table

_FIELDS_SQL = """CASE WHEN rtrim(line, ',') = '' AND line <> '' THEN []::VARCHAR[]
     WHEN line = '' THEN [''] ELSE string_split(rtrim(line, ','), ',') END"""
AB_PARSE_SAMPLES_SQL = f"""
SELECT path, lower(f[1]) = 'true' AS is_experiment, f[2]::DOUBLE AS value
FROM (SELECT path, {_FIELDS_SQL} AS f FROM ab_lines)
WHERE len(f) = 2 AND lower(f[1]) IN ('true', 'false')
  AND regexp_full_match(f[2], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
"""


def ab_parse_samples(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Valid samples as ``(path, is_experiment, value)``; malformed lines go to ``out_dir/rejected``."""
    out_dir = out_dir or new_work_dir(spark, "ab_parse")
    parsed = parse_ab(read_table(spark, root, "ab_lines"))
    parsed.where(~F.col("_valid")).select("path", "line").write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return parsed.where("_valid").select("path", "is_experiment", "value")


def ab_test(spark: SparkSession, root: str) -> DataFrame:
    """Welch's t-test over every valid sample of the table at once."""
    samples = parse_ab(read_table(spark, root, "ab_lines")).where("_valid")
    return welch.welch_test(samples)
