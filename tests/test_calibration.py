import random
from collections import defaultdict

import pytest

from loomkit.operators import evaluation
from loomkit.plans import points


def _pooled(rows):
    """Pool adjacent violators one by one."""
    sums = defaultdict(lambda: [0, 0])
    for score, positive in rows:
        sums[score][0] += positive
        sums[score][1] += 1
    pools = []
    for score in sorted(sums):
        pools.append([*sums[score], [score]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            p, n, scores = pools.pop()
            pools[-1] = [pools[-1][0] + p, pools[-1][1] + n, pools[-1][2] + scores]
    return {s: (sums[s][1], sums[s][0] / sums[s][1], p / n) for p, n, scores in pools for s in scores}


@pytest.mark.parametrize("seed,distinct", [(1, 5), (2, 40), (3, 900)])
def test_fit_equals_pooling(spark, seed, distinct):
    draw = random.Random(seed)
    rows = [(s, draw.random() < s) for s in (draw.randrange(distinct) / distinct for _ in range(1000))]
    data = spark.createDataFrame([*rows, (None, True)], "score double, positive boolean").repartition(5)
    found = {r.score: (r.n, r.positive_share, r.calibrated) for r in evaluation.calibrated(data, "score", "positive").collect()}
    wanted = _pooled(rows)
    assert found.keys() == wanted.keys()
    assert all(found[s] == pytest.approx(wanted[s], abs=1e-12) for s in wanted)


def test_scores_of_the_observations(spark, sf001):
    rows = points.calibrated_scores(spark, sf001).orderBy("score").collect()
    positives = points.scored_points(spark, sf001).where("positive").count()
    values = [r.calibrated for r in rows]
    assert values == sorted(values) and 0 <= values[0] and values[-1] <= 1
    assert sum(r.n * r.calibrated for r in rows) == pytest.approx(positives)


def test_no_scores(spark):
    none = spark.createDataFrame([], "score double, positive boolean")
    assert evaluation.calibrated(none, "score", "positive").count() == 0
