"""Jobs over ``link_lines``: edges, adjacency lists and PageRank of a text edge list.

A line is split at single spaces with trailing empty fields dropped; field 1
is the source and field 2 the target, further fields are ignored, and a line
with fewer than two fields is rejected.  Node ids stay strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.text import space_tokens
from loomkit.operators import graph
from loomkit.session import new_work_dir
from loomkit.sources.tables import read_table

ROUNDS = 10

_FIELDS_SQL = """CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ' '), ' ') END"""
_EDGES_SQL = f"""
e AS (SELECT DISTINCT f[1] AS src, f[2] AS dst FROM (SELECT {_FIELDS_SQL} AS f FROM link_lines) WHERE len(f) >= 2),
d AS (SELECT src, count(*) AS deg FROM e GROUP BY src)"""

LINK_DISTINCT_EDGES_SQL = f"WITH {_EDGES_SQL} SELECT src, dst FROM e"

LINK_ADJACENCY_LISTS_SQL = f"""WITH {_EDGES_SQL}
SELECT src, list_sort(list(dst)) AS targets, count(*)::INT AS out_degree FROM e GROUP BY src"""


def _rounds_sql(rounds: int) -> str:
    steps = ["r0 AS (SELECT src AS node, 1.0::DOUBLE AS rank FROM d)"]
    for k in range(1, rounds + 1):
        steps.append(
            f"r{k} AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / d.deg) AS rank "
            f"FROM e JOIN d USING (src) JOIN r{k - 1} r ON r.node = e.src GROUP BY e.dst)"
        )
    return ",\n".join(steps)


PAGERANK_LINKS_SQL = f"WITH {_EDGES_SQL},\n{_rounds_sql(ROUNDS)}\nSELECT node, rank FROM r{ROUNDS}"
PAGERANK_TOTAL_SQL = (
    f"WITH {_EDGES_SQL},\n{_rounds_sql(ROUNDS)}\nSELECT sum(rank) AS total_rank, count(*)::BIGINT AS n_nodes FROM r{ROUNDS}"
)


def parse_links(lines: DataFrame) -> DataFrame:
    """``(line, src, dst, _valid)`` for every line."""
    fields = space_tokens("line")
    return lines.select(
        "line",
        F.when(F.size(fields) >= 2, fields[0]).alias("src"),
        F.when(F.size(fields) >= 2, fields[1]).alias("dst"),
        (F.size(fields) >= 2).alias("_valid"),
    )


def edges(spark: SparkSession, root: str, rejected_dir: str | None = None) -> DataFrame:
    """Parsed ``(src, dst)`` of every valid line; rejected lines go to ``rejected_dir`` when given."""
    parsed = parse_links(read_table(spark, root, "link_lines"))
    if rejected_dir:
        parsed.where(~F.col("_valid")).select("line").write.mode("errorifexists").parquet(rejected_dir)
    return parsed.where("_valid").select("src", "dst")


def link_distinct_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct edges of the parsed list."""
    return graph.distinct_edges(edges(spark, root))


def link_adjacency_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each source's distinct targets, sorted, with the out-degree."""
    return graph.adjacency_lists(edges(spark, root))


def pagerank_links(spark: SparkSession, root: str, rounds: int = ROUNDS, out_dir: str | None = None) -> DataFrame:
    """Ranks after ``rounds`` rounds, written sorted by node to ``out_dir/ranks`` and read back.

    Rejected lines are written to ``out_dir/rejected``.
    """
    out_dir = out_dir or new_work_dir(spark, "pagerank")
    ranks = graph.pagerank(edges(spark, root, f"{out_dir}/rejected"), rounds)
    ranks.orderBy("node").write.mode("errorifexists").parquet(f"{out_dir}/ranks")
    return spark.read.parquet(f"{out_dir}/ranks")


def pagerank_total(spark: SparkSession, root: str, rounds: int = ROUNDS) -> DataFrame:
    """Sum of the final ranks and the number of ranked nodes."""
    ranks = graph.pagerank(edges(spark, root), rounds)
    return ranks.agg(F.sum("rank").alias("total_rank"), F.count(F.lit(1)).alias("n_nodes"))
