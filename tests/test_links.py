import pytest
from pyspark.sql import functions as F

from loomkit.operators import graph
from loomkit.plans import links as K
from tests.oracle import assert_same_rows

SQL_CASES = [
    ("link_distinct_edges", K.LINK_DISTINCT_EDGES_SQL),
    ("link_adjacency_lists", K.LINK_ADJACENCY_LISTS_SQL),
    ("pagerank_links", K.PAGERANK_LINKS_SQL),
    ("pagerank_total", K.PAGERANK_TOTAL_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_duckdb(spark, name, sql, folder):
    root = f"{__import__('tests.conftest').conftest.data_root()}/{folder}"
    assert_same_rows(getattr(K, name)(spark, root), root, sql)


def _brute_pagerank(pairs, rounds):
    pairs = set(pairs)
    out = {}
    for s, d in pairs:
        out.setdefault(s, []).append(d)
    ranks = {s: 1.0 for s in out}
    for _ in range(rounds):
        got = {}
        for s, r in ranks.items():
            for d in out.get(s, []):
                got[d] = got.get(d, 0.0) + r / len(out[s])
        ranks = {n: 0.15 + 0.85 * c for n, c in got.items()}
    return ranks


def test_pagerank_matches_brute_force_on_small_graph(spark):
    # A made-up graph with a self-loop, a dangling node, a repeated edge and a sink.
    pairs = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "c"), ("d", "c"), ("a", "b"), ("c", "e")]
    df = spark.createDataFrame(pairs, "src string, dst string")
    for rounds in (1, 3, 7):
        got = {r.node: r.rank for r in graph.pagerank(df, rounds, checkpoint_every=2).collect()}
        want = _brute_pagerank(pairs, rounds)
        assert got.keys() == want.keys()
        for k in want:
            assert got[k] == pytest.approx(want[k], rel=1e-12)


def test_rejected_lines_are_written(spark, odd, tmp_path):
    out = str(tmp_path / "pr")
    ranks = K.pagerank_links(spark, odd, out_dir=out)
    rejected = spark.read.parquet(f"{out}/rejected")
    parsed = K.parse_links(spark.read.parquet(f"{odd}/link_lines.parquet"))
    assert rejected.count() == parsed.where(~F.col("_valid")).count()
    nodes = [r.node for r in ranks.collect()]
    assert nodes == sorted(nodes)


def test_pagerank_with_a_hot_source_matches_brute_force(spark):
    # A made-up graph where node "h" holds most edges, so it is split over salts.
    pairs = [("h", f"t{i}") for i in range(60)] + [(f"t{i}", "h") for i in range(0, 60, 3)] + [("t1", "t2"), ("h", "h")]
    df = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.node: r.rank for r in graph.pagerank(df, 4, num_partitions=4, checkpoint_every=2).collect()}
    want = _brute_pagerank(pairs, 4)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)
