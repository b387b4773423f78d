"""Distributed matrices stored as ``(i, j, v)`` cell tables with every cell present.

Row and column indices start at 0.  Every operation is a projection, a join
on ``(i, j)`` or an aggregate, so a matrix can hold billions of cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators.ordering import global_index


def from_array_rows(df: DataFrame, id_col: str, array_col: str, n_buckets: int | None = None) -> DataFrame:
    """One matrix row per distinct ``id_col`` (row i = rank of the id), one cell per element.

    Rows repeating an id are assumed to be copies; one of them is kept.
    """
    rows = df.select(id_col, array_col).dropDuplicates([id_col])
    indexed = global_index(rows, id_col, out_col="i", n_buckets=n_buckets)
    return indexed.select(
        F.col("i").cast("bigint"), F.posexplode(array_col).alias("j", "v")
    ).select("i", F.col("j").cast("int"), F.col("v").cast("double"))


def elementwise(a: DataFrame, b: DataFrame, scalar: float = 1.0) -> DataFrame:
    """Cell-wise sum, product, quotient (null for a zero divisor), comparisons and a scalar sum."""
    j = a.alias("a").join(b.alias("b"), ["i", "j"])
    v, w = F.col("a.v"), F.col("b.v")
    return j.select(
        "i",
        "j",
        (v + w).alias("sum"),
        (v * w).alias("product"),
        F.when(w == 0, F.lit(None)).otherwise(v / w).alias("quotient"),
        (v < w).alias("less"),
        (v == w).alias("equal"),
        (v + F.lit(scalar)).alias("plus_scalar"),
    )


def reduce(m: DataFrame) -> DataFrame:
    """Total, maximum with its position (first in column-major order) and trace."""
    best = F.max(F.struct(F.col("v").alias("v"), (-F.col("j")).alias("nj"), (-F.col("i")).alias("ni"))).alias("b")
    agg = m.agg(
        F.sum("v").alias("total"), best, F.sum(F.when(F.col("i") == F.col("j"), F.col("v"))).alias("trace")
    )
    return agg.select(
        "total",
        F.col("b.v").alias("max_value"),
        (-F.col("b.ni")).cast("bigint").alias("max_i"),
        (-F.col("b.nj")).cast("int").alias("max_j"),
        F.coalesce("trace", F.lit(0.0)).alias("trace"),
    )


def line_sums(m: DataFrame) -> DataFrame:
    """Row sums (axis 'row') and column sums (axis 'col')."""
    rows = m.groupBy("i").agg(F.sum("v").alias("sum")).select(
        F.lit("row").alias("axis"), F.col("i").cast("bigint").alias("index"), "sum"
    )
    cols = m.groupBy("j").agg(F.sum("v").alias("sum")).select(
        F.lit("col").alias("axis"), F.col("j").cast("bigint").alias("index"), "sum"
    )
    return rows.unionByName(cols)


def region(m: DataFrame, rows: tuple[int, int], cols: tuple[int, int], fill: float, square: int) -> DataFrame:
    """A filled block and the lower/upper triangles of the leading ``square`` x ``square`` block."""
    i, j, v = F.col("i"), F.col("j"), F.col("v")
    inside = i.between(rows[0], rows[1]) & j.between(cols[0], cols[1])
    lead = i < square
    return m.select(
        "i",
        "j",
        F.when(inside, F.lit(fill)).otherwise(v).alias("filled"),
        F.when(lead & (i >= j), v).when(lead, F.lit(0.0)).alias("lower"),
        F.when(lead & (i <= j), v).when(lead, F.lit(0.0)).alias("upper"),
    )


def reshape(m: DataFrame, n_rows: int, new_rows: int) -> DataFrame:
    """Column-major position k of each cell and its place in a ``new_rows``-row reshape."""
    k = F.col("j").cast("bigint") * n_rows + F.col("i")
    return m.select(
        k.alias("k"), (k % new_rows).alias("i2"), (k / new_rows).cast("bigint").cast("int").alias("j2"), "v"
    )


def transpose(m: DataFrame) -> DataFrame:
    """Swap row and column indices."""
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def concat(a: DataFrame, b: DataFrame, axis: str, offset: int) -> DataFrame:
    """Stack ``b`` below ``a`` (axis 'vertical', offset = rows of a) or beside it (offset = columns)."""
    if axis == "vertical":
        shifted = b.select((F.col("i") + offset).alias("i"), "j", "v")
    else:
        shifted = b.select("i", (F.col("j") + offset).cast("int").alias("j"), "v")
    return a.select("i", "j", "v").unionByName(shifted)


def row_count(m: DataFrame) -> int:
    """Number of matrix rows (largest row index + 1)."""
    top = m.agg(F.max("i")).first()[0]
    return 0 if top is None else int(top) + 1
