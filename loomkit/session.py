"""Session helpers: shared work folders, caching and written results.

Jobs that must write (outputs, lineage cuts, landing tables) write below the
shared folder that the cluster names in ``spark.checkpoint.dir``.  That folder
is visible to every executor, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: a job must not fall back to a
    folder that only one machine can see.  Under a ``local`` master the driver
    and its executors share one machine, so an unset setting is filled with a
    fresh folder there (and only there).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="loomkit-shared-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared root for one job run."""
    return f"{shared_root(spark)}/loomkit-work/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A unique SQL identifier for views and tables created by one run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def persist_for_passes(df: DataFrame) -> DataFrame:
    """Keep ``df`` in memory, spilling to disk, for jobs that read it many times (model fitting).

    Parsing and feature building then run once instead of once per pass.
    Callers release it with ``unpersist`` once the passes are done.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


def persist_for_fitting(df: DataFrame) -> DataFrame:
    """Like ``persist_for_passes``, with the rows first dealt into even partitions.

    An estimator passes over its input dozens of times, so one shuffle that
    evens out the tasks pays at every size.  Adaptive execution picks the
    number of partitions.
    """
    return persist_for_passes(df.hint("rebalance"))


def write_and_read(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and return it read back.

    Used for a job's final output when its inputs are cached for the job
    only: the output no longer depends on the cache (or on the lineage
    behind it) once it is written.  ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("errorifexists").options(**(options or {})).parquet(path)
    return spark.read.parquet(path)


def write_report(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> None:
    """Write the few rows that a job reports beside its result, such as a model's coefficients."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)
