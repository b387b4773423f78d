import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from loomkit.plans import points as P
from tests.oracle import assert_same_rows, duckdb_rows

SQL_CASES = [
    ("index_category", P.INDEX_CATEGORY_SQL),
    ("index_category_skip_unseen", P.INDEX_CATEGORY_SKIP_UNSEEN_SQL),
    ("index_to_string", P.INDEX_TO_STRING_SQL),
    ("one_hot_category", P.ONE_HOT_CATEGORY_SQL),
    ("r_formula_features", P.R_FORMULA_FEATURES_SQL),
    ("index_vector_slots", P.INDEX_VECTOR_SLOTS_SQL),
    ("vector_dot", P.VECTOR_DOT_SQL),
    ("vector_running_sum", P.VECTOR_RUNNING_SUM_SQL),
    ("vector_slices", P.VECTOR_SLICES_SQL),
    ("binarize_feature", P.BINARIZE_FEATURE_SQL),
    ("bucketize_target", P.BUCKETIZE_TARGET_SQL),
    ("normalize_rows", P.NORMALIZE_ROWS_SQL),
    ("scale_standard", P.SCALE_STANDARD_SQL),
    ("scale_min_max", P.SCALE_MIN_MAX_SQL),
    ("scale_max_abs", P.SCALE_MAX_ABS_SQL),
    ("scale_elementwise", P.SCALE_ELEMENTWISE_SQL),
    ("expand_polynomial", P.EXPAND_POLYNOMIAL_SQL),
    ("expand_interaction", P.EXPAND_INTERACTION_SQL),
    ("dct_features", P.DCT_FEATURES_SQL),
    ("assemble_features", P.ASSEMBLE_FEATURES_SQL),
    ("slice_features", P.SLICE_FEATURES_SQL),
    ("sql_transform_points", P.SQL_TRANSFORM_POINTS_SQL),
    ("matrix_elementwise", P.MATRIX_ELEMENTWISE_SQL),
    ("matrix_reduce", P.MATRIX_REDUCE_SQL),
    ("matrix_line_sums", P.MATRIX_LINE_SUMS_SQL),
    ("matrix_region", P.MATRIX_REGION_SQL),
    ("matrix_reshape", P.MATRIX_RESHAPE_SQL),
    ("matrix_transpose", P.MATRIX_TRANSPOSE_SQL),
    ("matrix_concat", P.MATRIX_CONCAT_SQL),
    ("pearson_correlation", P.PEARSON_CORRELATION_SQL),
    ("spearman_correlation", P.SPEARMAN_CORRELATION_SQL),
    ("correlation_matrix", P.CORRELATION_MATRIX_SQL),
    ("column_summary", P.COLUMN_SUMMARY_SQL),
    ("kernel_density_target", P.KERNEL_DENSITY_TARGET_SQL),
    ("points_first_rows", P.POINTS_FIRST_ROWS_SQL),
    ("eval_roc_curve", P.EVAL_ROC_CURVE_SQL),
    ("eval_auc", P.EVAL_AUC_SQL),
    ("eval_f_measure_by_threshold", P.EVAL_F_MEASURE_BY_THRESHOLD_SQL),
    ("eval_best_threshold", P.EVAL_BEST_THRESHOLD_SQL),
    ("eval_accuracy", P.EVAL_ACCURACY_SQL),
    ("eval_rmse", P.EVAL_RMSE_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_points_job_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(P, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_points_job_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(P, name)(spark, odd), odd, sql)


def test_auc_binned_equals_exact_when_few_scores(spark, sf001):
    exact = P.eval_auc(spark, sf001).first().auc
    assert P.eval_auc_binned(spark, sf001, 1000).first().auc == pytest.approx(exact, abs=1e-12)
    assert P.eval_auc_binned(spark, sf001, 20).first().auc == pytest.approx(exact, abs=0.01)


def test_chisq_independence(spark, sf001):
    row = P.chisq_independence(spark, sf001).first()
    _, rows = duckdb_rows(sf001, "SELECT category, label, count(*) FROM points WHERE category IS NOT NULL "
                                 "AND label IS NOT NULL GROUP BY ALL")
    cats = sorted({r[0] for r in rows})
    labs = sorted({r[1] for r in rows})
    o = np.zeros((len(cats), len(labs)))
    for c, l, n in rows:
        o[cats.index(c), labs.index(l)] = n
    e = o.sum(1, keepdims=True) * o.sum(0, keepdims=True) / o.sum()
    stat = ((o - e) ** 2 / e).sum()
    assert row.df == (len(cats) - 1) * (len(labs) - 1)
    assert row.statistic == pytest.approx(stat, rel=1e-9)


def test_ks_custom_agrees_with_mllib_on_normal(spark, sf001):
    from loomkit.operators import stats

    def cdf(x):
        return 0.5 * (1 + _erf_col(x / math.sqrt(2)))

    df = P.points(spark, sf001).select(((F.col("target") - 15) / 6).alias("z"))
    ours = stats.ks_test(df, "z", cdf, n_buckets=5).first()
    ref = stats.ks_test_normal(df, "z").first()
    assert ours.statistic == pytest.approx(ref.statistic, abs=2e-6)
    assert ours.p_value == pytest.approx(ref.p_value, abs=1e-4)


def _erf_col(x):
    # Abramowitz-Stegun 7.1.26 rational approximation, error below 1.5e-7.
    t = 1 / (1 + 0.3275911 * F.abs(x))
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    y = 1 - poly * F.exp(-x * x)
    return F.when(x >= 0, y).otherwise(-y)


def test_ks_normal(spark, sf001):
    row = P.ks_test_normal(spark, sf001).first()
    assert row.n > 0 and 0 <= row.statistic <= 1 and 0 <= row.p_value <= 1


def test_stratified_exact_counts(spark, sf001):
    df = P.stratified_sample_exact(spark, sf001)
    got = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    _, rows = duckdb_rows(sf001, "SELECT label, count(*) FROM points WHERE label IS NOT NULL GROUP BY label")
    for label, n in rows:
        assert got.get(label, 0) == math.ceil(n * P.DEFAULT_FRACTIONS[label])
    again = P.stratified_sample_exact(spark, sf001)
    assert sorted(df.collect()) == sorted(again.collect())


def test_stratified_exact_multi_bucket(spark):
    from loomkit.operators import sampling
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 3).cast("double").alias("k"))
    out = sampling.stratified_sample_exact(df, "k", {0.0: 0.1, 1.0: 0.5, 2.0: 1.0}, 7, rows_per_bucket=100)
    got = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert got == {0.0: 167, 1.0: 834, 2.0: 1666}
    assert out.select("id").distinct().count() == out.count()


def test_stratified_approx_sizes(spark, sf001):
    df = P.stratified_sample_approx(spark, sf001)
    got = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    _, rows = duckdb_rows(sf001, "SELECT label, count(*) FROM points WHERE label IS NOT NULL GROUP BY label")
    for label, n in rows:
        f = P.DEFAULT_FRACTIONS[label]
        assert abs(got.get(label, 0) - n * f) <= 5 * math.sqrt(n * f * (1 - f))


def test_random_split(spark, sf001):
    df = P.random_split(spark, sf001)
    n = df.count()
    train = df.where("split = 'train'").count()
    assert abs(train - 0.7 * n) <= 5 * math.sqrt(n * 0.21)
    assert sorted(df.collect()) == sorted(P.random_split(spark, sf001).collect())


def test_quantiles(spark, sf001):
    _, rows = duckdb_rows(sf001, "SELECT target FROM points ORDER BY target")
    t = [r[0] for r in rows]
    n = len(t)
    got = P.target_quantiles_approx(spark, sf001).collect()
    for r in got:
        ranks = [i + 1 for i, v in enumerate(t) if v == r.value]
        assert any(abs(k - r.p * n) <= math.ceil(0.001 * n) + 1 for k in ranks)
    exact = P.target_quantiles_approx(spark, sf001, relative_error=0).collect()
    for r in exact:
        assert r.value == t[math.ceil(r.p * n) - 1]


def test_quantile_discretize(spark, sf001):
    rows = P.quantile_discretize_target(spark, sf001).collect()
    by_target = sorted((r.target, r.bucket) for r in rows)
    assert all(b1 <= b2 for (_, b1), (_, b2) in zip(by_target, by_target[1:]))
    counts = np.bincount([int(b) for _, b in by_target])
    assert len(counts) == 3 and counts.min() > len(rows) / 3 * 0.9


def test_pca_matches_numpy_up_to_sign(spark, sf001):
    rows = P.pca_features(spark, sf001).collect()
    _, base = duckdb_rows(sf001, "SELECT features FROM points WHERE len(features) = 4")
    x = np.array([r[0] for r in base])
    w, v = np.linalg.eigh(np.cov(x.T))
    comps = v[:, np.argsort(w)[::-1][:3]]
    proj = x @ comps
    got = np.array([r.projected for r in rows])
    # Same multiset of rows: compare sorted per column magnitude sums.
    for k in range(3):
        assert np.allclose(np.sort(np.abs(got[:, k])), np.sort(np.abs(proj[:, k])), atol=1e-6)
