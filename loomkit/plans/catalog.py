"""Catalog job: databases, a job database, and the tables and views registered in it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.session import new_work_dir, unique_name
from loomkit.sources.tables import table_path

log = logging.getLogger(__name__)

VIEW_TABLES = ["people_json", "points", "labeled_texts", "link_lines"]
EXTERNAL_TABLE = "cities"


def catalog_listing(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Register views and an external table in a job database and list them with their row counts.

    The job lists the databases, creates ``database`` (a fresh one by
    default) and switches to it, registers one temporary view per table of
    ``VIEW_TABLES`` and an external Parquet table over ``cities``, then lists
    what it registered.  The previous current database is restored.  Rows:
    ``database, name, kind, is_temporary, n_rows``.
    """
    log.info("databases: %s", [d.name for d in spark.catalog.listDatabases()])
    database = database or unique_name("loomkit_db")
    previous = spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{new_work_dir(spark, database)}'")
    spark.catalog.setCurrentDatabase(database)
    try:
        for name in VIEW_TABLES:
            spark.read.parquet(table_path(root, name)).createOrReplaceTempView(name)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {EXTERNAL_TABLE} USING parquet LOCATION '{table_path(root, EXTERNAL_TABLE)}'"
        )
        registered = set(VIEW_TABLES) | {EXTERNAL_TABLE}
        listed = [t for t in spark.catalog.listTables(database) if t.name in registered]
    finally:
        spark.catalog.setCurrentDatabase(previous)
    parts = []
    for t in listed:
        qualified = t.name if t.isTemporary else f"{database}.{t.name}"
        parts.append(
            spark.table(qualified).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(database).alias("database"),
                F.lit(t.name).alias("name"),
                F.lit(t.tableType).alias("kind"),
                F.lit(bool(t.isTemporary)).alias("is_temporary"),
                "n_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
