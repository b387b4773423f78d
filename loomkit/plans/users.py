"""Jobs over ``users``: Parquet conversion and colour-partitioned folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.session import new_work_dir
from loomkit.sources.tables import read_table

USERS_TO_PARQUET_SQL = "SELECT name, favorite_color FROM users"
USERS_PARTITIONED_BY_COLOR_SQL = "SELECT name, favorite_color, favorite_numbers FROM users"

PARTITIONED_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("favorite_numbers", T.ArrayType(T.IntegerType())),
        T.StructField("favorite_color", T.StringType()),
    ]
)


def users_to_parquet(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Name and favourite colour written to a new Parquet folder (never overwritten) and read back."""
    out_dir = out_dir or new_work_dir(spark, "users")
    read_table(spark, root, "users").select("name", "favorite_color").write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def users_partitioned_by_color(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Users written to one folder per favourite colour and read back with the colour from the folder.

    The write does not shuffle: each task writes one file per colour it holds,
    so a colour shared by a third of the rows is still written by every task.
    Reading with a declared schema keeps the colour a string exactly as
    written (no type inference on folder names).  Folder names carry a leading
    ``=``, which tells an empty colour from a null one.
    """
    out_dir = out_dir or new_work_dir(spark, "users_by_color")
    users = read_table(spark, root, "users").select("name", "favorite_color", "favorite_numbers")
    users = users.withColumn("favorite_color", F.concat(F.lit("="), "favorite_color"))
    users.write.mode("errorifexists").partitionBy("favorite_color").parquet(out_dir)
    back = spark.read.schema(PARTITIONED_SCHEMA).parquet(out_dir)
    return back.select("name", F.expr("substring(favorite_color, 2)").alias("favorite_color"), "favorite_numbers")
