"""Clusters of a weighted graph's nodes by power iteration, the graph being held as blocks of a matrix."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.session import persist_for_passes, write_and_read

# Edges in one block of the matrix, about.
BLOCK_EDGES = 1 << 19


def _pack(key: tuple, edges: pa.Table) -> pa.Table:
    a, b, weight = (edges[c].to_numpy() for c in ("a", "b", "weight"))
    i, j = (pa.array([k.as_py()], pa.int32()) for k in key)
    return pa.table({"i": i, "j": j, "a": [a.astype(np.int32).tobytes()], "b": [b.astype(np.int32).tobytes()], "weight": [weight.tobytes()]})


def _multiply(key: tuple, block: pa.Table, pieces: pa.Table) -> pa.Table:
    """A block's share of the product; it stands for both directions of its edges."""
    piece = {r["at"]: np.frombuffer(r["values"]) for r in pieces.to_pylist()}
    i, j = (k.as_py() for k in key)
    out = {at: np.zeros(len(values)) for at, values in piece.items()}
    for r in block.to_pylist():
        a, b, weight = np.frombuffer(r["a"], np.int32), np.frombuffer(r["b"], np.int32), np.frombuffer(r["weight"])
        out[i] += np.bincount(a, weight * piece[j][b], len(out[i]))
        out[j] += np.bincount(b, weight * piece[i][a], len(out[j]))
    return pa.table({"at": pa.array(list(out), pa.int32()), "values": pa.array([v.tobytes() for v in out.values()], pa.binary())})


def _total(parts: pa.Table) -> np.ndarray:
    return np.sum([np.frombuffer(v.as_py()) for v in parts["values"]], axis=0)


def _piece(at: int, values: np.ndarray) -> pa.Table:
    return pa.table({"at": pa.array([at], pa.int32()), "values": pa.array([values.tobytes()], pa.binary()), "total": [float(np.abs(values).sum())]})


def _mean(norm: float) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    return lambda key, parts, degrees: _piece(key[0].as_py(), _total(parts) / _total(degrees) / norm)


def _moved(norm: float, norm_after: float) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    return lambda key, old, new: _piece(key[0].as_py(), _total(new) / norm_after - _total(old) / norm)


def power_iteration_values(edges: DataFrame, n: int, rounds: int) -> DataFrame:
    """``(id, value)`` of all ``n`` nodes after ``rounds`` steps: nodes of one cluster have near-equal values.

    ``edges`` holds each undirected edge once: ``(src, dst, weight)``, ids from 0 to ``n - 1``; every node has an edge.
    In each step a node takes the weighted mean of its neighbours' values.  It ends early once the steps no longer
    change in size.
    """
    spark = edges.sparkSession
    width = math.ceil(n / (1 + math.isqrt(edges.count() // BLOCK_EDGES)))
    last = (n - 1) // width
    low, high = F.least("src", "dst"), F.greatest("src", "dst")
    placed = edges.select(
        F.floor(low / width).cast("int").alias("i"), F.floor(high / width).cast("int").alias("j"),
        (low % width).alias("a"), (high % width).alias("b"), "weight",
    )
    blocks = placed.groupBy("i", "j").applyInArrow(_pack, "i int, j int, a binary, b binary, weight binary")
    # Blocks stay where they are; only the pieces of the vector travel.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = persist_for_passes(blocks.repartition(tasks, "i", "j").sortWithinPartitions("i", "j"))

    def product(vector: DataFrame) -> DataFrame:
        pieces = vector.select("at", "values", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("other"))
        pieces = pieces.select(F.least("at", "other").alias("i"), F.greatest("at", "other").alias("j"), "at", "values")
        return blocks.groupBy("i", "j").cogroup(pieces.groupBy("i", "j")).applyInArrow(_multiply, "at int, values binary")

    schema = "at int, values binary, total double"

    def ones(batches):
        for batch in batches:
            for at in batch["id"].to_pylist():
                yield from _piece(at, np.ones(min(width, n - at * width))).to_batches()

    start = spark.range(last + 1).mapInArrow(ones, schema)
    degrees = product(start).groupBy("at").applyInArrow(lambda key, parts: _piece(key[0].as_py(), _total(parts)), schema)
    degrees = write_and_read(degrees, "degrees")
    vector, norm = degrees, degrees.agg(F.sum("total")).first()[0]
    change, least = None, max(1e-5 / n, 1e-8)
    for _ in range(rounds):
        after = product(vector).groupBy("at").cogroup(degrees.groupBy("at")).applyInArrow(_mean(norm), schema)
        after = write_and_read(after, "values")
        norm_after = after.agg(F.sum("total")).first()[0]
        moved = vector.groupBy("at").cogroup(after.groupBy("at")).applyInArrow(_moved(norm, norm_after), schema)
        step = moved.agg(F.sum("total")).first()[0]
        vector, norm = after, norm_after
        if abs(step - (change or 0.0)) <= least:
            break
        change = step
    blocks.unpersist()

    def by_node(batches):
        for batch in batches:
            for at, values in zip(batch["at"].to_pylist(), batch["values"], strict=True):
                values = np.frombuffer(values.as_py()) / norm
                yield pa.record_batch({"id": np.arange(len(values)) + at * width, "value": values})

    return vector.select("at", "values").mapInArrow(by_node, "id bigint, value double")


def power_iteration_clusters(edges: DataFrame, n: int, k: int, rounds: int) -> DataFrame:
    """``(id, cluster)``: the nodes in at most ``k`` clusters by their values after power iteration."""
    values = power_iteration_values(edges, n, rounds)
    points = persist_for_passes(values.select("id", array_to_vector(F.array("value")).alias("features")).repartition("id"))
    model = KMeans(k=k, seed=0, predictionCol="cluster").fit(points)
    found = write_and_read(model.transform(points).select("id", "cluster"), "clusters")
    points.unpersist()
    return found
