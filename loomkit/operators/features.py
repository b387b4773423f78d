"""Feature transformers and estimators from ``pyspark.ml``, applied to array columns.

MLlib stages take vector columns; these helpers convert from and to
``array<double>`` with the JVM-side ``array_to_vector`` / ``vector_to_array``
so results stay plain columns.  Fitted helpers return the model as well, so
it can be applied to new data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import (
    DCT,
    PCA,
    Binarizer,
    Bucketizer,
    ElementwiseProduct,
    IndexToString,
    Interaction,
    MaxAbsScaler,
    MinMaxScaler,
    Normalizer,
    OneHotEncoder,
    PolynomialExpansion,
    QuantileDiscretizer,
    RFormula,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
    VectorSlicer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VEC = "_vec"
_OUT = "_vec_out"


def _through_vector(df: DataFrame, array_col: str, out_col: str, stage) -> DataFrame:
    vec = df.withColumn(_VEC, array_to_vector(F.col(array_col)))
    out = stage.transform(vec) if not hasattr(stage, "fit") else stage.fit(vec).transform(vec)
    return out.withColumn(out_col, vector_to_array(F.col(_OUT))).drop(_VEC, _OUT)


def binarize(df: DataFrame, input_col: str, output_col: str, threshold: float = 0.5) -> DataFrame:
    """1.0 when strictly above ``threshold``, else 0.0."""
    return Binarizer(threshold=threshold, inputCol=input_col, outputCol=output_col).transform(df)


def bucketize(df: DataFrame, input_col: str, output_col: str, splits: Sequence[float]) -> DataFrame:
    """Bin number for ``splits[i] <= v < splits[i+1]``; the last bin includes its upper end."""
    return Bucketizer(splits=list(splits), inputCol=input_col, outputCol=output_col).transform(df)


def quantile_discretize(df: DataFrame, input_col: str, output_col: str, buckets: int = 3,
                        relative_error: float = 0.001, handle_invalid: str = "error"):
    """Learn splits from approximate quantiles and bin; returns ``(model, binned)``."""
    est = QuantileDiscretizer(numBuckets=buckets, relativeError=relative_error, inputCol=input_col,
                              outputCol=output_col, handleInvalid=handle_invalid)
    model = est.fit(df)
    return model, model.transform(df)


def normalize(df: DataFrame, array_col: str, output_col: str, p: float) -> DataFrame:
    """Divide each row by its p-norm; a zero row stays zero."""
    return _through_vector(df, array_col, output_col, Normalizer(p=p, inputCol=_VEC, outputCol=_OUT))


def scale_standard(df: DataFrame, array_col: str, output_col: str, with_mean: bool = False) -> DataFrame:
    """Divide each dimension by its sample standard deviation (0 for a constant dimension)."""
    est = StandardScaler(withMean=with_mean, withStd=True, inputCol=_VEC, outputCol=_OUT)
    return _through_vector(df, array_col, output_col, est)


def scale_min_max(df: DataFrame, array_col: str, output_col: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Rescale each dimension to [lo, hi]; a constant dimension gives the midpoint."""
    return _through_vector(df, array_col, output_col, MinMaxScaler(min=lo, max=hi, inputCol=_VEC, outputCol=_OUT))


def scale_max_abs(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Divide each dimension by its largest absolute value."""
    return _through_vector(df, array_col, output_col, MaxAbsScaler(inputCol=_VEC, outputCol=_OUT))


def scale_elementwise(df: DataFrame, array_col: str, output_col: str, weights: Sequence[float]) -> DataFrame:
    """Multiply element i by ``weights[i]``."""
    stage = ElementwiseProduct(scalingVec=Vectors.dense(list(weights)), inputCol=_VEC, outputCol=_OUT)
    return _through_vector(df, array_col, output_col, stage)


def expand_polynomial(df: DataFrame, array_col: str, output_col: str, degree: int = 2) -> DataFrame:
    """All monomials up to ``degree``: (x, y) gives (x, xx, y, xy, yy)."""
    stage = PolynomialExpansion(degree=degree, inputCol=_VEC, outputCol=_OUT)
    return _through_vector(df, array_col, output_col, stage)


def cosine_transform(df: DataFrame, array_col: str, output_col: str, inverse: bool = False) -> DataFrame:
    """Orthonormal DCT-II of each row (or its inverse)."""
    return _through_vector(df, array_col, output_col, DCT(inverse=inverse, inputCol=_VEC, outputCol=_OUT))


def pca_project(df: DataFrame, array_col: str, output_col: str, k: int = 3):
    """Project onto the top ``k`` principal components (uncentred); returns ``(model, projected)``."""
    vec = df.withColumn(_VEC, array_to_vector(F.col(array_col)))
    model = PCA(k=k, inputCol=_VEC, outputCol=_OUT).fit(vec)
    out = model.transform(vec).withColumn(output_col, vector_to_array(F.col(_OUT))).drop(_VEC, _OUT)
    return model, out


def assemble(df: DataFrame, input_cols: Sequence[str], output_col: str, as_array: bool = True) -> DataFrame:
    """Concatenate numeric, boolean and vector columns into one vector (or array)."""
    out = VectorAssembler(inputCols=list(input_cols), outputCol=output_col if not as_array else _OUT).transform(df)
    if as_array:
        out = out.withColumn(output_col, vector_to_array(F.col(_OUT))).drop(_OUT)
    return out


def expand_interaction(df: DataFrame, input_cols: Sequence[str], output_col: str) -> DataFrame:
    """Every product of one element from each input; the last input varies fastest."""
    out = Interaction(inputCols=list(input_cols), outputCol=_OUT).transform(df)
    return out.withColumn(output_col, vector_to_array(F.col(_OUT))).drop(_OUT)


def slice_named(df: DataFrame, columns: Sequence[str], output_col: str, indices: Sequence[int] = (),
                names: Sequence[str] = ()) -> DataFrame:
    """Assemble ``columns`` (their names become slot names), then select slots by index and name."""
    vec = VectorAssembler(inputCols=list(columns), outputCol=_VEC).transform(df)
    out = VectorSlicer(inputCol=_VEC, outputCol=_OUT, indices=list(indices), names=list(names)).transform(vec)
    return out.withColumn(output_col, vector_to_array(F.col(_OUT))).drop(_VEC, _OUT)


def index_vector_slots(df: DataFrame, array_col: str, output_col: str, max_categories: int = 4):
    """Re-index slots with at most ``max_categories`` values; returns ``(model, indexed)``."""
    vec = df.withColumn(_VEC, array_to_vector(F.col(array_col)))
    model = VectorIndexer(maxCategories=max_categories, inputCol=_VEC, outputCol=_OUT).fit(vec)
    out = model.transform(vec).withColumn(output_col, vector_to_array(F.col(_OUT))).drop(_VEC, _OUT)
    return model, out


def index_strings(df: DataFrame, input_col: str, output_col: str, handle_invalid: str = "error"):
    """Number values by descending frequency (ties by value) from 0; returns ``(model, indexed)``."""
    model = StringIndexer(inputCol=input_col, outputCol=output_col, handleInvalid=handle_invalid,
                          stringOrderType="frequencyDesc").fit(df)
    return model, model.transform(df)


def index_to_string(df: DataFrame, input_col: str, output_col: str, labels: Sequence[str] | None = None) -> DataFrame:
    """Restore labels from an index column, by its metadata or an explicit list."""
    stage = IndexToString(inputCol=input_col, outputCol=output_col)
    if labels is not None:
        stage.setLabels(list(labels))
    return stage.transform(df)


def one_hot(df: DataFrame, input_col: str, output_col: str, drop_last: bool = True) -> DataFrame:
    """Indicator vector of an index column; with ``drop_last`` the last index is all zeros."""
    enc = OneHotEncoder(inputCols=[input_col], outputCols=[_OUT], dropLast=drop_last)
    out = enc.fit(df).transform(df)
    return out.withColumn(output_col, vector_to_array(F.col(_OUT))).drop(_OUT)


def r_formula(df: DataFrame, formula: str, features_col: str = "features", label_col: str = "label_out",
              as_array: bool = True) -> DataFrame:
    """Features and label from an R model formula (string terms are indexed and one-hot encoded)."""
    out = RFormula(formula=formula, featuresCol=_OUT, labelCol=label_col).fit(df).transform(df)
    if as_array:
        return out.withColumn(features_col, vector_to_array(F.col(_OUT))).drop(_OUT)
    return out.withColumnRenamed(_OUT, features_col)


def sql_transform(df: DataFrame, statement: str) -> DataFrame:
    """Apply a SQL statement over ``__THIS__`` as a pipeline stage."""
    return SQLTransformer(statement=statement).transform(df)
