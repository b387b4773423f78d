"""Jobs over ``kv_lines``: Ctrl-A delimited key/value lines into a catalog table.

``kv_table_load`` creates the table when it is absent and appends the parsed
lines, so running it again on the same table doubles every row.  Without a
table name a fresh table is created below the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.session import new_work_dir, unique_name, write_report
from loomkit.sources.tables import read_table

SEP = "\u0001"
DEFAULT_FIELDS = ["key", "value"]

_PARTS_SQL = "string_split(line, chr(1))"
KV_TABLE_LOAD_SQL = f"""
SELECT CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END AS key, p[2] AS value
FROM (SELECT {_PARTS_SQL} AS p FROM kv_lines)
"""
KV_ROW_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT key)::BIGINT AS n_keys, count(*) FILTER (WHERE key IS NULL)::BIGINT AS n_null_keys
FROM ({KV_TABLE_LOAD_SQL})
"""
KV_FIELDS_AS_STRINGS_SQL = f"""
SELECT regexp_replace(p[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS key,
       regexp_replace(p[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS value
FROM (SELECT {_PARTS_SQL} AS p FROM kv_lines)
"""


def _parts(line: str = "line") -> Column:
    return F.split(F.col(line), SEP, -1)


def parse_kv(lines: DataFrame) -> DataFrame:
    """``(key int, value string)`` of every line; a key that is not a 32-bit integer is null."""
    parts = _parts()
    first = F.element_at(parts, 1)
    key = F.when(first.rlike("^-?[0-9]+\\z"), F.expr("try_cast(element_at(split(line, '\\u0001', -1), 1) AS INT)"))
    value = F.when(F.size(parts) >= 2, F.element_at(parts, 2))
    return lines.select(key.cast("int").alias("key"), value.alias("value"))


def kv_table_load(spark: SparkSession, root: str, table: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Create ``table (key int, value string)`` if absent, append the parsed lines, return its rows.

    ``out_dir/row_count`` gets the number of rows that the table then holds.
    """
    out_dir = out_dir or new_work_dir(spark, "kv_load")
    if table is None:
        table = unique_name("kv")
        location = new_work_dir(spark, table)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (key INT, value STRING) USING parquet LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (key INT, value STRING) USING parquet")
    parse_kv(read_table(spark, root, "kv_lines")).write.insertInto(table)
    loaded = spark.table(table)
    write_report(spark, [(table, loaded.count())], "table string, n_rows bigint", f"{out_dir}/row_count")
    return loaded


def kv_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct keys and null keys of one load into an empty table."""
    loaded = kv_table_load(spark, root)
    return loaded.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("key").alias("n_keys"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("n_null_keys"),
    )


def _trim_controls(c: Column) -> Column:
    return F.regexp_replace(c, "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def kv_fields_as_strings(spark: SparkSession, root: str, names=None) -> DataFrame:
    """The delimited fields under names given at run time, trimmed of control characters and spaces."""
    names = list(names or DEFAULT_FIELDS)
    parts = _parts()
    return read_table(spark, root, "kv_lines").select(
        *[_trim_controls(F.try_element_at(parts, F.lit(i + 1))).alias(n) for i, n in enumerate(names)]
    )
