"""Jobs over ``points``: categorical and numeric features, vector and matrix
arithmetic, statistics, sampling and evaluation of rule-based predictions.

Most jobs use the rows whose ``features`` hold exactly four values; the
matrix jobs use one matrix row per distinct ``point_id``.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions import arrays
from loomkit.operators import evaluation, features, matrices, sampling, stats
from loomkit.sources.tables import read_table

DIMS = 4


def points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "points")


def four_feature_points(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose features hold exactly four values (repeats kept)."""
    return points(spark, root).where(F.size("features") == DIMS)


def labelled_points(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a label and exactly four feature values."""
    return four_feature_points(spark, root).where(F.col("label").isNotNull())


# ---------------------------------------------------------------- categories

INDEX_CATEGORY_SQL = """
SELECT category, n, (row_number() OVER (ORDER BY n DESC, category) - 1)::DOUBLE AS index
FROM (SELECT category, count(*)::BIGINT AS n FROM points WHERE category IS NOT NULL GROUP BY category)
"""

INDEX_CATEGORY_SKIP_UNSEEN_SQL = """
WITH idx AS (
  SELECT category, (row_number() OVER (ORDER BY n DESC, category) - 1)::DOUBLE AS index
  FROM (SELECT category, count(*) AS n FROM points
        WHERE category IS NOT NULL AND label IN (0.0, 1.0) GROUP BY category))
SELECT p.point_id, p.category, idx.index FROM points p JOIN idx USING (category)
"""

INDEX_TO_STRING_SQL = f"""
WITH idx AS ({INDEX_CATEGORY_SQL})
SELECT p.point_id, idx.index, p.category AS restored FROM points p JOIN idx USING (category)
"""

ONE_HOT_CATEGORY_SQL = f"""
WITH idx AS ({INDEX_CATEGORY_SQL}), k AS (SELECT count(*) AS k FROM idx)
SELECT p.point_id, p.category,
       list_transform(range(0, (SELECT k FROM k) - 1), lambda x: CASE WHEN x = idx.index THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS vector
FROM points p JOIN idx USING (category)
"""

R_FORMULA_FEATURES_SQL = """
WITH base AS (SELECT * FROM points WHERE label IS NOT NULL AND category IS NOT NULL AND len(features) = 4),
idx AS (SELECT category, row_number() OVER (ORDER BY n DESC, category) - 1 AS index
        FROM (SELECT category, count(*) AS n FROM base GROUP BY category)),
k AS (SELECT count(*) AS k FROM idx)
SELECT b.point_id,
       list_concat(list_transform(range(0, (SELECT k FROM k) - 1), lambda x: CASE WHEN x = idx.index THEN 1.0 ELSE 0.0 END),
                   [b.features[1]])::DOUBLE[] AS features,
       b.label
FROM base b JOIN idx USING (category)
"""


def _category_counts(df: DataFrame) -> DataFrame:
    return df.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def index_category(spark: SparkSession, root: str) -> DataFrame:
    """Each category value with its count and frequency index (ties by value)."""
    df = points(spark, root).where(F.col("category").isNotNull())
    model, _ = features.index_strings(df, "category", "index")
    return model.transform(_category_counts(df)).select("category", "n", "index")


def index_category_skip_unseen(spark: SparkSession, root: str) -> DataFrame:
    """Index learned on labels 0 and 1 only, applied to all rows; unseen values are dropped."""
    df = points(spark, root).where(F.col("category").isNotNull())
    model, _ = features.index_strings(df.where(F.col("label").isin(0.0, 1.0)), "category", "index", "skip")
    return model.transform(df).select("point_id", "category", "index")


def index_to_string(spark: SparkSession, root: str) -> DataFrame:
    """Index every category, then restore it from the index's own labels."""
    df = points(spark, root).where(F.col("category").isNotNull())
    model, indexed = features.index_strings(df, "category", "index")
    restored = features.index_to_string(indexed, "index", "restored", model.labels)
    return restored.select("point_id", "index", "restored")


def one_hot_category(spark: SparkSession, root: str) -> DataFrame:
    """Indicator vectors of the category index; the last category is all zeros."""
    df = points(spark, root).where(F.col("category").isNotNull())
    _, indexed = features.index_strings(df, "category", "index")
    return features.one_hot(indexed, "index", "vector").select("point_id", "category", "vector")


def r_formula_features(spark: SparkSession, root: str) -> DataFrame:
    """Features and label from the formula ``label ~ category + f0``."""
    df = labelled_points(spark, root).where(F.col("category").isNotNull()).withColumn("f0", F.col("features")[0])
    out = features.r_formula(df.drop("features"), "label ~ category + f0", "features", "_label")
    return out.select("point_id", "features", "label")


# ---------------------------------------------------------------- vector features

INDEX_VECTOR_SLOTS_SQL = """
WITH base AS (SELECT row_number() OVER () AS rid, point_id, features FROM points WHERE len(features) = 4),
cells AS (SELECT rid, point_id, generate_subscripts(features, 1) AS d, unnest(features) AS v FROM base),
vals AS (SELECT DISTINCT d, v FROM cells),
dims AS (SELECT d, count(*) AS k FROM vals GROUP BY d),
codes AS (SELECT d, v, (row_number() OVER (PARTITION BY d ORDER BY CASE WHEN v = 0 THEN 0 ELSE 1 END, v) - 1)::DOUBLE AS code
          FROM vals)
SELECT point_id, list(CASE WHEN dims.k <= 4 THEN codes.code ELSE cells.v END ORDER BY cells.d)::DOUBLE[] AS indexed
FROM cells JOIN dims USING (d) JOIN codes USING (d, v)
GROUP BY rid, point_id
"""


def index_vector_slots(spark: SparkSession, root: str, max_categories: int = 4) -> DataFrame:
    """Re-index dimensions with at most ``max_categories`` distinct values."""
    _, out = features.index_vector_slots(four_feature_points(spark, root), "features", "indexed", max_categories)
    return out.select("point_id", "indexed")


VECTOR_DOT_SQL = """
SELECT point_id,
       features[1] * features[1] + features[2] * features[2] + features[3] * features[3] + features[4] * features[4] AS dot_self,
       features[1] * features[4] + features[2] * features[3] + features[3] * features[2] + features[4] * features[1] AS dot_reversed
FROM points WHERE len(features) = 4
"""

VECTOR_RUNNING_SUM_SQL = """
SELECT point_id, [features[1], features[1] + features[2], features[1] + features[2] + features[3],
                  features[1] + features[2] + features[3] + features[4]] AS running
FROM points WHERE len(features) = 4
"""

VECTOR_SLICES_SQL = """
SELECT point_id, [features[2], features[3]] AS inner, [features[1], features[3]] AS strided,
       list_reverse(features) AS reversed, features[4] AS last,
       [features[1], 0.0, 0.0, features[4]] AS replaced, list_concat(features, features) AS doubled
FROM points WHERE len(features) = 4
"""


def vector_dot(spark: SparkSession, root: str) -> DataFrame:
    """Dot product of each vector with itself and with its reverse."""
    df = four_feature_points(spark, root)
    return df.select(
        "point_id",
        arrays.dot("features", "features").alias("dot_self"),
        arrays.dot("features", F.reverse("features")).alias("dot_reversed"),
    )


def vector_running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative sum along each vector."""
    return four_feature_points(spark, root).select("point_id", arrays.running_sum("features").alias("running"))


def vector_slices(spark: SparkSession, root: str) -> DataFrame:
    """Inclusive, strided and reversed slices, the last element, a range replacement and a concatenation."""
    f = F.col("features")
    return four_feature_points(spark, root).select(
        "point_id",
        arrays.slice_inclusive(f, 1, 2).alias("inner"),
        arrays.slice_inclusive(f, 0, 3, 2).alias("strided"),
        arrays.slice_inclusive(f, -1, 0, -1).alias("reversed"),
        arrays.element(f, -1).alias("last"),
        arrays.replace_range(f, 1, 2, 0.0).alias("replaced"),
        arrays.concat(f, f).alias("doubled"),
    )


BINARIZE_FEATURE_SQL = """
SELECT point_id, features[4] AS value, CASE WHEN features[4] > 0.5 THEN 1.0 ELSE 0.0 END AS binary
FROM points WHERE len(features) = 4
"""

BUCKETIZE_TARGET_SQL = """
SELECT point_id, target,
       CASE WHEN target < -0.5 THEN 0.0 WHEN target < 0 THEN 1.0 WHEN target < 0.5 THEN 2.0 ELSE 3.0 END AS bucket
FROM points
"""

BUCKET_SPLITS = [-math.inf, -0.5, 0.0, 0.5, math.inf]


def binarize_feature(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """The fourth measurement as 1.0 above ``threshold`` and 0.0 otherwise."""
    df = four_feature_points(spark, root).select("point_id", F.col("features")[3].alias("value"))
    return features.binarize(df, "value", "binary", threshold)


def bucketize_target(spark: SparkSession, root: str, splits=None) -> DataFrame:
    """The response assigned to bins given by split points."""
    df = points(spark, root).select("point_id", "target")
    return features.bucketize(df, "target", "bucket", splits or BUCKET_SPLITS)


def quantile_discretize_target(spark: SparkSession, root: str, buckets: int = 3,
                               relative_error: float = 0.001) -> DataFrame:
    """The response binned at approximate quantile splits."""
    df = points(spark, root).select("point_id", "target")
    _, out = features.quantile_discretize(df, "target", "bucket", buckets, relative_error)
    return out


def target_quantiles_approx(spark: SparkSession, root: str, probabilities=(0.25, 0.5, 0.75, 0.99),
                            relative_error: float = 0.001) -> DataFrame:
    """Quantiles of the response with rank error at most ``relative_error * n``."""
    return stats.approx_quantiles(points(spark, root), "target", probabilities, relative_error)


NORMALIZE_ROWS_SQL = """
SELECT point_id,
  CASE WHEN list_sum(list_transform(features, lambda x: abs(x))) = 0 THEN features
       ELSE list_transform(features, lambda x: x / list_sum(list_transform(features, lambda y: abs(y)))) END AS l1,
  CASE WHEN list_max(list_transform(features, lambda x: abs(x))) = 0 THEN features
       ELSE list_transform(features, lambda x: x / list_max(list_transform(features, lambda y: abs(y)))) END AS linf
FROM points WHERE len(features) = 4
"""


def normalize_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each vector scaled by its own 1-norm and maximum norm."""
    df = four_feature_points(spark, root).select("point_id", "features")
    df = features.normalize(df, "features", "l1", 1.0)
    df = features.normalize(df, "features", "linf", math.inf)
    return df.select("point_id", "l1", "linf")


def _per_dim_sql(expr: str) -> str:
    return ", ".join(expr.format(d=d) for d in range(1, DIMS + 1))


SCALE_STANDARD_SQL = f"""
WITH base AS (SELECT point_id, features FROM points WHERE len(features) = 4),
s AS (SELECT {_per_dim_sql("stddev_samp(features[{d}]) AS s{d}")} FROM base)
SELECT point_id, [{_per_dim_sql("CASE WHEN s{d} = 0 OR s{d} IS NULL THEN 0.0 ELSE features[{d}] / s{d} END")}] AS scaled
FROM base, s
"""

SCALE_MIN_MAX_SQL = f"""
WITH base AS (SELECT point_id, features FROM points WHERE len(features) = 4),
s AS (SELECT {_per_dim_sql("min(features[{d}]) AS lo{d}, max(features[{d}]) AS hi{d}")} FROM base)
SELECT point_id, [{_per_dim_sql("CASE WHEN hi{d} = lo{d} THEN 0.5 ELSE (features[{d}] - lo{d}) / (hi{d} - lo{d}) END")}] AS scaled
FROM base, s
"""

SCALE_MAX_ABS_SQL = f"""
WITH base AS (SELECT point_id, features FROM points WHERE len(features) = 4),
s AS (SELECT {_per_dim_sql("max(abs(features[{d}])) AS m{d}")} FROM base)
SELECT point_id, [{_per_dim_sql("CASE WHEN m{d} = 0 THEN 0.0 ELSE features[{d}] / m{d} END")}] AS scaled
FROM base, s
"""

SCALE_ELEMENTWISE_SQL = """
SELECT point_id, [features[1] * 0.0, features[2] * 1.0, features[3] * 2.0, features[4] * 3.0] AS scaled
FROM points WHERE len(features) = 4
"""

EXPAND_POLYNOMIAL_SQL = """
SELECT point_id, [features[1], features[1] * features[1], features[2], features[1] * features[2],
                  features[2] * features[2]] AS expanded
FROM points WHERE len(features) = 4
"""

EXPAND_INTERACTION_SQL = """
SELECT point_id, [target * features[1] * features[3], target * features[1] * features[4],
                  target * features[2] * features[3], target * features[2] * features[4]] AS products
FROM points WHERE len(features) = 4
"""

DCT_FEATURES_SQL = """
SELECT point_id, list_transform(range(0, 4), lambda k: (CASE WHEN k = 0 THEN sqrt(1 / 4) ELSE sqrt(2 / 4) END) *
         list_sum(list_transform(range(0, 4), lambda n: features[n + 1] * cos(pi() / 4 * (n + 0.5) * k)))) AS transformed
FROM points WHERE len(features) = 4
"""

ASSEMBLE_FEATURES_SQL = """
SELECT point_id, list_concat(features, [target, label]) AS assembled
FROM points WHERE len(features) = 4 AND label IS NOT NULL
"""

SLICE_FEATURES_SQL = """
SELECT point_id, [features[2], features[4]] AS sliced FROM points WHERE len(features) = 4
"""

SQL_TRANSFORM_POINTS_SQL = """
SELECT point_id, features[1] AS v1, features[2] AS v2, features[1] + features[2] AS v3,
       features[1] * features[2] AS v4
FROM points WHERE len(features) = 4
"""

DEFAULT_WEIGHTS = [0.0, 1.0, 2.0, 3.0]


def scale_standard(spark: SparkSession, root: str, with_mean: bool = False) -> DataFrame:
    """Each dimension divided by its sample standard deviation."""
    df = four_feature_points(spark, root).select("point_id", "features")
    return features.scale_standard(df, "features", "scaled", with_mean).select("point_id", "scaled")


def scale_min_max(spark: SparkSession, root: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Each dimension rescaled linearly to [lo, hi]."""
    df = four_feature_points(spark, root).select("point_id", "features")
    return features.scale_min_max(df, "features", "scaled", lo, hi).select("point_id", "scaled")


def scale_max_abs(spark: SparkSession, root: str) -> DataFrame:
    """Each dimension divided by its largest absolute value."""
    df = four_feature_points(spark, root).select("point_id", "features")
    return features.scale_max_abs(df, "features", "scaled").select("point_id", "scaled")


def scale_elementwise(spark: SparkSession, root: str, weights=None) -> DataFrame:
    """Each vector multiplied element by element by a weight vector."""
    df = four_feature_points(spark, root).select("point_id", "features")
    return features.scale_elementwise(df, "features", "scaled", weights or DEFAULT_WEIGHTS).select("point_id", "scaled")


def expand_polynomial(spark: SparkSession, root: str) -> DataFrame:
    """Degree-two monomials of the first two measurements."""
    df = four_feature_points(spark, root).select("point_id", F.slice("features", 1, 2).alias("xy"))
    return features.expand_polynomial(df, "xy", "expanded", 2).select("point_id", "expanded")


def expand_interaction(spark: SparkSession, root: str) -> DataFrame:
    """Products of the response with one element of each half of the measurements."""
    f = F.col("features")
    df = four_feature_points(spark, root).select("point_id", "target", *[f[d].alias(f"f{d}") for d in range(DIMS)])
    df = features.assemble(df, ["f0", "f1"], "a", as_array=False)
    df = features.assemble(df, ["f2", "f3"], "b", as_array=False)
    return features.expand_interaction(df, ["target", "a", "b"], "products").select("point_id", "products")


def dct_features(spark: SparkSession, root: str) -> DataFrame:
    """Orthonormal DCT-II of each measurement vector."""
    df = four_feature_points(spark, root).select("point_id", "features")
    return features.cosine_transform(df, "features", "transformed").select("point_id", "transformed")


def pca_features(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Projection onto the top ``k`` principal components."""
    df = four_feature_points(spark, root).select("point_id", "features")
    _, out = features.pca_project(df, "features", "projected", k)
    return out.select("point_id", "projected")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, response and class concatenated into one vector."""
    df = labelled_points(spark, root).select(
        "point_id", array_to_vector("features").alias("fv"), "target", "label"
    )
    return features.assemble(df, ["fv", "target", "label"], "assembled").select("point_id", "assembled")


def slice_features(spark: SparkSession, root: str, indices=(1,), names=("f3",)) -> DataFrame:
    """Dimensions chosen by position, then by slot name (slots are named f0 to f3)."""
    df = four_feature_points(spark, root).select(
        "point_id", *[F.col("features")[d].alias(f"f{d}") for d in range(DIMS)]
    )
    cols = [f"f{d}" for d in range(DIMS)]
    return features.slice_named(df, cols, "sliced", list(indices), list(names)).select("point_id", "sliced")


def sql_transform_points(spark: SparkSession, root: str) -> DataFrame:
    """Sum and product of the first two measurements through a SQL statement stage."""
    df = four_feature_points(spark, root).select(
        "point_id", F.col("features")[0].alias("v1"), F.col("features")[1].alias("v2")
    )
    stmt = "SELECT point_id, v1, v2, v1 + v2 AS v3, v1 * v2 AS v4 FROM __THIS__"
    return features.sql_transform(df, stmt)


# ---------------------------------------------------------------- matrices

_M_SQL = """
M AS (SELECT (dense_rank() OVER (ORDER BY point_id) - 1)::BIGINT AS i, features
      FROM (SELECT DISTINCT ON (point_id) point_id, features FROM points WHERE len(features) = 4)),
C AS (SELECT i, (generate_subscripts(features, 1) - 1)::INT AS j, unnest(features) AS v FROM M)
"""

MATRIX_ELEMENTWISE_SQL = f"""
WITH {_M_SQL}, W AS (SELECT i, j, v AS w FROM C)
SELECT C.i, C.j, v + w2.w AS sum, v * w2.w AS product, CASE WHEN w2.w = 0 THEN NULL ELSE v / w2.w END AS quotient,
       v < w2.w AS less, v = w2.w AS equal, v + 1.0 AS plus_scalar
FROM C JOIN W w2 ON C.i = w2.i AND C.j = 3 - w2.j
"""

MATRIX_REDUCE_SQL = f"""
WITH {_M_SQL}
SELECT (SELECT sum(v) FROM C) AS total, v AS max_value, i AS max_i, j AS max_j,
       (SELECT sum(v) FROM C WHERE i = j) AS trace
FROM C ORDER BY v DESC, j, i LIMIT 1
"""

MATRIX_LINE_SUMS_SQL = f"""
WITH {_M_SQL}
SELECT 'row' AS axis, i AS index, sum(v) AS sum FROM C GROUP BY i
UNION ALL SELECT 'col', j::BIGINT, sum(v) FROM C GROUP BY j
"""

MATRIX_REGION_SQL = f"""
WITH {_M_SQL}
SELECT i, j, CASE WHEN i BETWEEN 0 AND 1 AND j BETWEEN 0 AND 1 THEN 0.0 ELSE v END AS filled,
       CASE WHEN i < 4 AND i >= j THEN v WHEN i < 4 THEN 0.0 END AS lower,
       CASE WHEN i < 4 AND i <= j THEN v WHEN i < 4 THEN 0.0 END AS upper
FROM C
"""

MATRIX_RESHAPE_SQL = f"""
WITH {_M_SQL}, n AS (SELECT count(*) AS n FROM M)
SELECT j * n + i AS k, (j * n + i) % (2 * n) AS i2, ((j * n + i) // (2 * n))::INT AS j2, v
FROM C, n
"""

MATRIX_TRANSPOSE_SQL = f"""
WITH {_M_SQL}
SELECT j AS i, i AS j, v FROM C
"""

MATRIX_CONCAT_SQL = f"""
WITH {_M_SQL}, n AS (SELECT count(*) AS n FROM M)
SELECT 'vertical' AS mode, i, j, v FROM C
UNION ALL SELECT 'vertical', i + n, j, v FROM C, n
UNION ALL SELECT 'horizontal', i, j, v FROM C
UNION ALL SELECT 'horizontal', i, j + 4, v FROM C
"""


def measurement_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Cells of M: row i is the rank of a distinct point_id, column j a measurement."""
    return matrices.from_array_rows(four_feature_points(spark, root), "point_id", "features")


def _reversed_matrix(m: DataFrame) -> DataFrame:
    return m.select("i", (F.lit(DIMS - 1) - F.col("j")).cast("int").alias("j"), "v")


def matrix_elementwise(spark: SparkSession, root: str) -> DataFrame:
    """M combined cell by cell with its column-reversed copy W."""
    m = measurement_matrix(spark, root)
    return matrices.elementwise(m, _reversed_matrix(m), 1.0)


def matrix_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Total, maximum with position, and trace of M."""
    return matrices.reduce(measurement_matrix(spark, root))


def matrix_line_sums(spark: SparkSession, root: str) -> DataFrame:
    """Row and column sums of M."""
    return matrices.line_sums(measurement_matrix(spark, root))


def matrix_region(spark: SparkSession, root: str) -> DataFrame:
    """M with block (0..1, 0..1) filled with 0.0, and the triangles of its leading 4 x 4 block."""
    return matrices.region(measurement_matrix(spark, root), (0, 1), (0, 1), 0.0, DIMS)


def matrix_reshape(spark: SparkSession, root: str) -> DataFrame:
    """M flattened column-major and reshaped to 2n rows and 2 columns."""
    m = measurement_matrix(spark, root)
    n = matrices.row_count(m)
    return matrices.reshape(m, n, 2 * n)


def matrix_transpose(spark: SparkSession, root: str) -> DataFrame:
    """Transpose of M."""
    return matrices.transpose(measurement_matrix(spark, root))


def matrix_concat(spark: SparkSession, root: str) -> DataFrame:
    """M stacked on itself vertically and side by side."""
    m = measurement_matrix(spark, root)
    n = matrices.row_count(m)
    vertical = matrices.concat(m, m, "vertical", n).withColumn("mode", F.lit("vertical"))
    horizontal = matrices.concat(m, m, "horizontal", DIMS).withColumn("mode", F.lit("horizontal"))
    return vertical.unionByName(horizontal).select("mode", "i", "j", "v")


# ---------------------------------------------------------------- statistics

PEARSON_CORRELATION_SQL = """
SELECT count(*)::BIGINT AS n,
       CASE WHEN stddev_samp(features[1]) = 0 OR stddev_samp(target) = 0 THEN NULL
            ELSE covar_samp(features[1], target) / (stddev_samp(features[1]) * stddev_samp(target)) END AS r
FROM points WHERE len(features) = 4
"""

SPEARMAN_CORRELATION_SQL = """
WITH base AS (SELECT features[3] AS x, target AS y FROM points WHERE len(features) = 4),
r AS (SELECT (rank() OVER (ORDER BY x) + count(*) OVER (PARTITION BY x) * 0.5 - 0.5) AS rx,
             (rank() OVER (ORDER BY y) + count(*) OVER (PARTITION BY y) * 0.5 - 0.5) AS ry FROM base)
SELECT count(*)::BIGINT AS n,
       CASE WHEN stddev_samp(rx) = 0 OR stddev_samp(ry) = 0 THEN NULL
            ELSE covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS rho
FROM r
"""

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT {i}::INT AS i, {j}::INT AS j, CASE WHEN stddev_samp(features[{i + 1}]) = 0 OR "
    f"stddev_samp(features[{j + 1}]) = 0 THEN NULL ELSE covar_samp(features[{i + 1}], features[{j + 1}]) / "
    f"(stddev_samp(features[{i + 1}]) * stddev_samp(features[{j + 1}])) END AS r FROM points WHERE len(features) = 4"
    for i in range(DIMS)
    for j in range(DIMS)
)

COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT {d}::INT AS dim, count(*)::BIGINT AS count, avg(features[{d + 1}]) AS mean, "
    f"var_samp(features[{d + 1}]) AS variance, count(*) FILTER (WHERE features[{d + 1}] <> 0)::BIGINT AS num_nonzeros, "
    f"max(features[{d + 1}]) AS max, min(features[{d + 1}]) AS min, sum(abs(features[{d + 1}])) AS norm_l1, "
    f"sqrt(sum(features[{d + 1}] * features[{d + 1}])) AS norm_l2 FROM points WHERE len(features) = 4"
    for d in range(DIMS)
)

KDE_POINTS = [0.0, 5.0, 10.0, 15.0, 20.0, 25.0, 30.0, 40.0]

KERNEL_DENSITY_TARGET_SQL = """
SELECT x, avg(exp(-((x - target) / 3.0) * ((x - target) / 3.0) / 2)) / (3.0 * sqrt(2 * pi())) AS density
FROM points, (VALUES (0.0), (5.0), (10.0), (15.0), (20.0), (25.0), (30.0), (40.0)) AS pts(x)
GROUP BY x
"""


def pearson_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of the first measurement and the response."""
    df = four_feature_points(spark, root).select(F.col("features")[0].alias("x"), "target")
    return stats.pearson(df, "x", "target")


def spearman_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation of the third measurement and the response."""
    df = four_feature_points(spark, root).select(F.col("features")[2].alias("x"), "target")
    return stats.spearman(df, "x", "target")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measurement dimensions."""
    df = four_feature_points(spark, root).select(array_to_vector("features").alias("v"))
    return stats.correlation_matrix(df, "v")


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-dimension count, mean, variance, non-zeros, extremes and norms."""
    df = four_feature_points(spark, root).select(array_to_vector("features").alias("v"))
    return stats.column_summary(df, "v")


def kernel_density_target(spark: SparkSession, root: str, bandwidth: float = 3.0, at=None) -> DataFrame:
    """Gaussian kernel density of the response at fixed evaluation points."""
    return stats.kernel_density(points(spark, root), "target", at or KDE_POINTS, bandwidth)


def ks_test_normal(spark: SparkSession, root: str, mean: float = 0.0, sd: float = 1.0) -> DataFrame:
    """Kolmogorov-Smirnov test of the response against N(mean, sd^2)."""
    return stats.ks_test_normal(points(spark, root), "target", mean, sd)


def ks_test_custom_cdf(spark: SparkSession, root: str, cdf=None) -> DataFrame:
    """Kolmogorov-Smirnov test of the fourth measurement against a caller's CDF (default exponential, mean 1.2)."""
    df = four_feature_points(spark, root).select(F.col("features")[3].alias("x"))
    return stats.ks_test(df, "x", cdf or stats.exponential_cdf(1.2))


def chisq_goodness_of_fit(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test that all category values are equally frequent."""
    return stats.chisq_goodness_of_fit(points(spark, root), "category")


def chisq_independence(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square independence test of category and label."""
    return stats.chisq_independence(points(spark, root), "category", "label")


# ---------------------------------------------------------------- sampling

DEFAULT_FRACTIONS = {0.0: 0.1, 1.0: 0.6, 2.0: 0.3}

POINTS_FIRST_ROWS_SQL = "SELECT * FROM points ORDER BY point_id LIMIT 5"


def points_first_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in point_id order (a top-n: the limit is the feature)."""
    return points(spark, root).orderBy("point_id").limit(n)


def stratified_sample_approx(spark: SparkSession, root: str, fractions=None, seed: int = 42) -> DataFrame:
    """Bernoulli sample per label with the given fractions."""
    df = points(spark, root).where(F.col("label").isNotNull()).select("point_id", "label")
    return sampling.stratified_sample(df, "label", fractions or DEFAULT_FRACTIONS, seed)


def stratified_sample_exact(spark: SparkSession, root: str, fractions=None, seed: int = 42) -> DataFrame:
    """Exactly ceil(f * n) rows of each label."""
    df = points(spark, root).where(F.col("label").isNotNull()).select("point_id", "label")
    return sampling.stratified_sample_exact(df, "label", fractions or DEFAULT_FRACTIONS, seed)


def random_split(spark: SparkSession, root: str, weights=(0.7, 0.3), seed: int = 42) -> DataFrame:
    """Each row assigned to 'train' or 'test' by weight, repeatably."""
    df = points(spark, root).select("point_id")
    return sampling.random_split_column(df, list(weights), seed, ["point_id"], ["train", "test"])


# ---------------------------------------------------------------- evaluation

_SCORED_SQL = """
scored AS (SELECT label, label = 2.0 AS positive, least(1.0, greatest(0.0, features[4] / 2.5)) AS score
           FROM points WHERE label IS NOT NULL AND len(features) = 4),
counts AS (SELECT score AS threshold, count(*) FILTER (WHERE positive) AS pos,
                  count(*) FILTER (WHERE NOT positive) AS neg FROM scored GROUP BY score),
cum AS (SELECT threshold, pos, neg,
               sum(pos) OVER (ORDER BY threshold DESC) AS cp, sum(neg) OVER (ORDER BY threshold DESC) AS cn,
               sum(pos) OVER () AS p, sum(neg) OVER () AS n FROM counts)
"""

EVAL_ROC_CURVE_SQL = f"WITH {_SCORED_SQL} SELECT threshold, cn / n AS fpr, cp / p AS tpr FROM cum"

EVAL_AUC_SQL = f"WITH {_SCORED_SQL} SELECT sum(neg * (2 * (cp - pos) + pos)) / (2.0 * max(p) * max(n)) AS auc FROM cum"

EVAL_F_MEASURE_BY_THRESHOLD_SQL = f"""
WITH {_SCORED_SQL}, pr AS (SELECT threshold, cp / (cp + cn) AS precision, cp / p AS recall FROM cum)
SELECT threshold, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f_measure
FROM pr
"""

EVAL_BEST_THRESHOLD_SQL = f"""
WITH {_SCORED_SQL}, pr AS (SELECT threshold, cp / (cp + cn) AS precision, cp / p AS recall,
                              (cp + cn)::BIGINT AS pp FROM cum),
f AS (SELECT threshold, pp, CASE WHEN precision + recall = 0 THEN 0.0
                                 ELSE 2 * precision * recall / (precision + recall) END AS f FROM pr)
SELECT threshold AS best_threshold, f AS f_measure, pp AS n_predicted_positive FROM f
ORDER BY f DESC, threshold DESC LIMIT 1
"""

EVAL_ACCURACY_SQL = """
WITH b AS (SELECT label, CASE WHEN features[3] >= 4.9 THEN 2.0 WHEN features[3] >= 2.5 THEN 1.0 ELSE 0.0 END AS prediction
           FROM points WHERE label IS NOT NULL AND len(features) = 4)
SELECT count(*)::BIGINT AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS test_error
FROM b
"""

EVAL_RMSE_SQL = """
SELECT count(*)::BIGINT AS n, sqrt(avg((2 * features[3] + 4 * features[4] - target) ^ 2)) AS rmse
FROM points WHERE len(features) = 4
"""


def scored_points(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows scored by the fourth measurement; label 2 is the positive class."""
    df = labelled_points(spark, root)
    return df.select(
        "label",
        (F.col("label") == 2.0).alias("positive"),
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("features")[3] / 2.5)).alias("score"),
    )


def eval_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve at every distinct score."""
    return evaluation.roc_curve(scored_points(spark, root), "score", "positive")


def eval_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under the ROC curve."""
    return evaluation.auc(scored_points(spark, root), "score", "positive")


def eval_auc_binned(spark: SparkSession, root: str, bins: int = 1000) -> DataFrame:
    """Area under the ROC curve with scores grouped into at most ``bins`` groups."""
    return evaluation.auc_binned(scored_points(spark, root), "score", "positive", bins)


def eval_f_measure_by_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 at every distinct score."""
    return evaluation.f_measure_by_threshold(scored_points(spark, root), "score", "positive").drop("_pp")


def eval_best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Threshold with the best F1 and the number of rows it predicts positive."""
    return evaluation.best_threshold(scored_points(spark, root), "score", "positive")


def calibrated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of the positive class at every distinct score, never falling as the score grows."""
    return evaluation.calibrated(scored_points(spark, root), "score", "positive")


def eval_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of a rule on the third measurement as a class prediction."""
    f3 = F.col("features")[2]
    pred = F.when(f3 >= 4.9, 2.0).when(f3 >= 2.5, 1.0).otherwise(0.0)
    df = labelled_points(spark, root).select("label", pred.alias("prediction"))
    return evaluation.accuracy(df)


def eval_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Root mean squared error of a linear rule on the measurements against the response."""
    f = F.col("features")
    df = four_feature_points(spark, root).select(
        (2 * f[2] + 4 * f[3]).alias("prediction"), F.col("target").alias("actual")
    )
    return evaluation.rmse(df, "prediction", "actual")
