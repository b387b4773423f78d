"""Link-graph operators: distinct edges, adjacency lists and PageRank.

PageRank keeps the edge table hash-partitioned by ``(source, salt)`` and
cached, so the edges are shuffled once; each round shuffles only the ranks
(one row per node, one per salt for hot sources) to meet them, and the rank
contributions, after a map-side partial sum that also absorbs hot targets.
Lineage is cut with a reliable checkpoint in the shared checkpoint folder
every few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.session import persist_for_passes, shared_root


def distinct_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per distinct ``(src, dst)``."""
    return edges.select(src, dst).distinct()


def adjacency_lists(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, targets, out_degree)``: each source's distinct targets sorted ascending.

    Duplicates are removed by a shuffle on the pair before the targets are
    gathered, so a repeated hot edge never inflates one list.
    """
    pairs = distinct_edges(edges, src, dst)
    return pairs.groupBy(src).agg(F.sort_array(F.collect_list(dst)).alias("targets")).select(
        src, "targets", F.size("targets").cast("int").alias("out_degree")
    )


def pagerank(
    edges: DataFrame,
    rounds: int = 10,
    damping: float = 0.85,
    src: str = "src",
    dst: str = "dst",
    num_partitions: int | None = None,
    checkpoint_every: int = 5,
) -> DataFrame:
    """Unnormalised PageRank: ``rank = (1 - damping) + damping * sum(rank_src / out_degree_src)``.

    Every node with an outgoing edge starts at 1.0; each round only nodes that
    received a contribution keep a rank, and nodes without a rank send nothing.
    Returns ``(node, rank)``; with ``checkpoint_every`` set the ranks come
    back checkpointed and the cached edge table is released.

    A source whose out-degree exceeds one partition's fair share of the edges
    is *hot*: its edges are spread over several salts (by a hash of the
    target) and its rank row is replicated once per salt, so no task holds
    all edges of one source.  The hot list has at most ``num_partitions``
    rows and travels inside the plan as a literal map.  Without hot sources
    the edges are partitioned by source alone.
    """
    spark = edges.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The distinct edges feed the degree total, the hot list and the weighted edges;
    # they are kept only until the weighted edges are cached.
    pairs = persist_for_passes(
        distinct_edges(edges, src, dst).select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    )
    # Counting the distinct edges also fills their cache.
    total = pairs.count()
    degrees = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    # Salts per hot source, proportional to its share of all edges.  A hot source
    # holds more than total / n edges, so there are at most n of them.
    hot_rows = degrees.where(F.col("deg") * n > total).select(
        "src", F.least(F.lit(n), F.ceil(F.col("deg") * n / F.lit(max(total, 1)))).cast("int").alias("k")
    ).collect()
    salts = _salt_lookup({r.src: r.k for r in hot_rows})
    keys = ["src", "salt"] if hot_rows else ["src"]
    weighted = pairs.join(degrees, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w"))
    if hot_rows:
        weighted = weighted.withColumn("salt", F.pmod(F.xxhash64("dst"), salts(F.col("src"))).cast("int"))
    # Partitioned and sorted by the join keys once, so no round shuffles or sorts the edges again.
    weighted = persist_for_passes(weighted.repartition(n, *keys).sortWithinPartitions(*keys))
    weighted.count()
    pairs.unpersist()
    if checkpoint_every and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    # From the cached edges: the distinct pairs are released by now.
    ranks = weighted.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))
    for i in range(1, rounds + 1):
        if hot_rows:
            salted = ranks.select(
                F.col("node").alias("src"),
                F.explode(F.sequence(F.lit(0), salts(F.col("node")) - 1)).alias("salt"),
                "rank",
            )
        else:
            salted = ranks.select(F.col("node").alias("src"), "rank")
        contribs = weighted.join(salted, keys).select(
            F.col("dst").alias("node"), (F.col("rank") * F.col("w")).alias("c")
        )
        ranks = contribs.groupBy("node").agg(
            (F.lit(1.0 - damping) + F.lit(damping) * F.sum("c")).alias("rank")
        )
        if checkpoint_every and i % checkpoint_every == 0 and i < rounds:
            ranks = ranks.checkpoint(eager=True)
    if checkpoint_every:
        # The final ranks are materialised before the cached edges are released.
        ranks = ranks.checkpoint(eager=True)
        weighted.unpersist()
    return ranks


def _salt_lookup(salts_by_node: dict):
    """Column function giving each node's number of salts (1 for nodes not listed)."""
    if not salts_by_node:
        return lambda node: F.lit(1)
    pairs = []
    for node, k in salts_by_node.items():
        pairs += [F.lit(node), F.lit(int(k))]
    table = F.create_map(*pairs)
    return lambda node: F.coalesce(F.element_at(table, node), F.lit(1))
