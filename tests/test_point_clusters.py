import random

import pytest

from loomkit.streaming import point_clusters

START = [[0.0, 0.0], [10.0, 0.0], [50.0, 50.0]]


def _in_order(deliveries, decay):
    state, out = [(0.0, c) for c in START], {}
    for number in sorted(deliveries):
        rows = [f for f in deliveries[number] if f is not None and len(f) == 2 and None not in f]
        if not rows:
            continue
        joined = [[] for _ in state]
        for f in rows:
            gaps = [sum((a - b) ** 2 for a, b in zip(f, c)) for _, c in state]
            joined[gaps.index(min(gaps))].append(f)
        state = [
            (decay * w + len(own), [(decay * w * c[j] + sum(f[j] for f in own)) / (decay * w + len(own)) for j in range(2)] if own else c)
            for (w, c), own in zip(state, joined)
        ]
        out |= {(number, i): (len(own), *s) for i, (own, s) in enumerate(zip(joined, state))}
    return out


def _land(spark, rows, folder, number):
    spark.createDataFrame(list(enumerate(rows)), point_clusters.LANDED).coalesce(1).write.mode("append").parquet(f"{folder}/delivery={number}")


def _assert_equal(spark, state, deliveries):
    found = {(r.delivery, r.cluster): (r.n, r.weight, r.centre) for r in point_clusters.published_centres(spark, state).collect()}
    wanted = _in_order(deliveries, 0.5)
    assert found.keys() == wanted.keys()
    for key, (n, weight, centre) in wanted.items():
        assert found[key][0] == n
        assert found[key][1] == pytest.approx(weight)
        assert found[key][2] == pytest.approx(centre)


def test_restart_replay_and_late_files(spark, tmp_path):
    draw = random.Random(2)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    deliveries = {}

    def arrive(number, n):
        rows = [[draw.gauss(draw.choice([0, 9]) + number, 1), draw.gauss(0, 1)] for _ in range(n)]
        rows += [None, [1.0], [1.0, None], rows[0]] if n else [None]
        deliveries.setdefault(number, []).extend(rows)
        _land(spark, rows, landing, number)

    for wave in ([(0, 30), (1, 20)], [(2, 25), (4, 0), (5, 10)], [(1, 15)], [(3, 12)]):
        for number, n in wave:
            arrive(number, n)
        point_clusters.run_cluster_stream(spark, landing, state, START).awaitTermination()
        _assert_equal(spark, state, deliveries)
    # A batch handled twice leaves the same centres.
    batch = spark.read.schema(f"{point_clusters.LANDED}, delivery bigint").parquet(landing)
    point_clusters._follow(landing, state, 0.5)(batch.where("delivery = 2"), 9)
    _assert_equal(spark, state, deliveries)
