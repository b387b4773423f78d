"""Connected components of a link table, without gathering links or groups in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.session import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every id in ``links(a, b)``; ``component`` is the smallest id reachable.

    Each pass moves every node to the neighbour (or itself) that comes first
    in some order, then drops links that have become loops.  Passes take turns
    between the order of ids, which folds up groups around their smallest id at
    once, and a new random order, which shrinks chains by a constant factor.  Every pass is written to the shared
    folder, so a lost executor costs at most one pass.  An empty link table
    gives an empty result.
    """
    edges = write_and_read(
        links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links"
    )
    roots, turn = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id")), 0
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        order_a, order_b = (F.xxhash64(c, F.lit(turn)) if turn % 2 else F.col(c) for c in "ab")
        first = F.min(F.struct(order_b.alias("order"), F.col("b").alias("to")))
        moves = both.groupBy("a").agg(first.alias("next")).select(
            F.col("a").alias("node"),
            F.when(F.col("next.order") < order_a, F.col("next.to")).otherwise(F.col("a")).alias("to"),
        )
        moves = write_and_read(moves, "moves")
        roots = write_and_read(
            roots.join(moves, F.col("root") == F.col("node"), "left").select("id", F.coalesce("to", "root").alias("root")),
            "roots",
        )
        ends = edges.join(moves.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        ends = ends.join(moves.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        edges = write_and_read(
            ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a < b").distinct(), "links"
        )
        turn += 1
    names = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(names, "root").select("id", "component")
