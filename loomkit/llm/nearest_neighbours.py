"""Nearest neighbours by inner product, with a vantage-point tree per shard.

Vectors are lifted to a space where a larger inner product is a smaller
Euclidean distance, so the triangle inequality holds.  Every shard holds one
tree.  A search first follows the nearer half of each node down to one leaf,
whose rows bound what can still be a neighbour.  It then visits all parts of the
tree that the triangle inequality does not rule out, each once for all queries
together.  ``relax`` shrinks the distance that still counts as reachable; with
``relax=1``, the default, the search is exact for vectors of any lengths.

Queries are packed into blocks, and every block visits every shard as one row
of a join on the shard number.  Neither queries nor results pass the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import write_and_read

SHARD_ROWS = 16_384
BLOCK_QUERIES = 1_024
LEAF_ROWS = 256


def build_tree(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> tuple:
    """A leaf ``(rows,)`` or a node ``(vantage row, radius, inner, outer)`` whose halves differ by one row at most."""
    if len(rows) <= LEAF_ROWS:
        return (rows,)
    vantage = rows[rng.integers(len(rows))]
    away = np.linalg.norm(points[rows] - points[vantage], axis=1)
    half = len(rows) // 2
    order = np.argpartition(away, half)
    radius = float(away[order[half]])
    return vantage, radius, build_tree(points, rows[order[:half]], rng), build_tree(points, rows[order[half:]], rng)


class _Search:
    """Search of one tree for a block of queries at once, keeping the ``k`` best of each."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, vectors: np.ndarray, longest: float, queries: np.ndarray,
                 query_ids: np.ndarray, k: int, relax: float) -> None:
        self.points, self.ids, self.vectors, self.relax, self.k = points, ids, vectors, relax, k
        self.queries, self.query_ids = queries, query_ids
        lengths = np.linalg.norm(queries, axis=1)
        self.lifted = np.column_stack([queries / lengths[:, None], np.zeros(len(queries))])
        self.scale = lengths * longest
        self.found = np.full((len(queries), k), -1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.bound = np.full(len(queries), -np.inf)

    def run(self, root: tuple) -> None:
        everyone = np.arange(len(self.queries))
        self._descend(root, everyone)
        self._visit(root, everyone)

    def _away(self, vantage: int, who: np.ndarray) -> np.ndarray:
        # Both points have length 1.
        return np.sqrt(np.maximum(0.0, 2 - 2 * (self.lifted[who] @ self.points[vantage])))

    def _scores(self, rows: np.ndarray, who: np.ndarray) -> np.ndarray:
        scores = self.queries[who] @ self.vectors[rows].T
        own = np.flatnonzero(np.isin(self.query_ids[who], self.ids[rows]))
        scores[own] = np.where(self.query_ids[who[own]][:, None] == self.ids[rows], -np.inf, scores[own])
        return scores

    def _descend(self, node: tuple, who: np.ndarray) -> None:
        """Set each query's bound to the ``k``-th best score of its nearest leaf."""
        if not len(who):
            return
        if len(node) == 1:
            if len(node[0]) >= self.k:
                kth = np.partition(self._scores(node[0], who), -self.k, axis=1)[:, -self.k]
                # Sums in another order may differ in the last digits.
                self.bound[who] = kth - 1e-9 * self.scale[who]
            return
        vantage, radius, inner, outer = node
        inside = self._away(vantage, who) < radius
        self._descend(inner, who[inside])
        self._descend(outer, who[~inside])

    def _visit(self, node: tuple, who: np.ndarray) -> None:
        if not len(who):
            return
        if len(node) == 1:
            self._leaf(node[0], who)
            return
        vantage, radius, inner, outer = node
        for half, side in ((inner, 1), (outer, -1)):
            # A half can hold something closer only if the radius lies within reach.
            reach = np.sqrt(np.maximum(0.0, 2 - 2 * self.bound[who] / self.scale[who]))
            self._visit(half, who[side * (self._away(vantage, who) - radius) <= self.relax * reach + 1e-6])

    def _leaf(self, rows: np.ndarray, who: np.ndarray) -> None:
        scores = self._scores(rows, who)
        good = (scores >= self.bound[who][:, None]) & (scores > -np.inf)
        better = np.flatnonzero(good.any(axis=1))
        if not len(better):
            return
        # Only as many columns as the query with the most candidates needs.
        row, column = np.nonzero(good[better])
        counts = np.bincount(row, minlength=len(better))
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        new, hits = np.full((len(better), counts.max()), -np.inf), np.full((len(better), counts.max()), -1)
        new[row, place] = _products(self.queries[who[better[row]]], self.vectors[rows[column]])
        hits[row, place] = rows[column]
        who = who[better]
        new, hits = np.concatenate([self.scores[who], new], axis=1), np.concatenate([self.found[who], hits], axis=1)
        order = np.lexsort((np.where(hits >= 0, self.ids[hits], np.iinfo(np.int64).max), -new), axis=1)[:, : self.k]
        self.scores[who], self.found[who] = np.take_along_axis(new, order, 1), np.take_along_axis(hits, order, 1)
        self.bound[who] = np.maximum(self.bound[who], self.scores[who][:, -1] - 1e-9 * self.scale[who])


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner product of each pair of rows, always summed in the same order, so that equal vectors tie exactly."""
    return (left * right).sum(axis=1)


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0.0, 1 - (scaled**2).sum(axis=1)))
    return np.column_stack([scaled, rest])


def _pack(kind: str):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        data = (rows["vec_id"].to_numpy(np.int64), np.stack(rows["vector"].to_numpy()).astype(np.float64))
        if kind == "tree":
            longest = float(np.linalg.norm(data[1], axis=1).max())
            points = _lift(data[1], longest)
            data += (longest, points, build_tree(points, np.arange(len(points)), np.random.default_rng(5)))
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "data": [pickle.dumps(data)]})

    return run


def _search(k: int, relax: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(batch.column(0), batch.column(1), strict=True):
                ids, vectors, longest, points, root = pickle.loads(tree.as_py())
                query_ids, queries = pickle.loads(block.as_py())
                search = _Search(points, ids, vectors, longest, queries, query_ids, k, relax)
                search.run(root)
                row, place = np.nonzero(search.found >= 0)
                hits = search.found[row, place]
                scores = _products(queries[row], vectors[hits])
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(ids[hits]), pa.array(scores)], names=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, relax: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``(query_id, rank, vec_id, score)``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among its rows.  All rows but the
    query's own id are candidates; ties go to the smaller id.  Null and zero vectors and those with null or
    non-finite components take no part, nor do rows without an id.  Other columns are ignored.
    """
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0)
    rows = vectors.where("vec_id is not null").where(usable).select(F.col("vec_id").cast("bigint"), values.alias("vector"), is_query.alias("asks"))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-asking // BLOCK_QUERIES))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int")

    shape = "part int, data binary"
    trees = rows.select("vec_id", "vector", dealt(shards).alias("part"))
    trees = write_and_read(trees.groupBy("part").applyInPandas(_pack("tree"), shape), "trees")
    asked = rows.where("asks").select("vec_id", "vector", dealt(blocks).alias("part")).groupBy("part").applyInPandas(_pack("block"), shape)
    visits = asked.select(F.col("data").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("part"))
    pairs = trees.join(visits, "part").select(F.col("data").alias("tree"), "block")
    found = pairs.mapInArrow(_search(k, relax), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
