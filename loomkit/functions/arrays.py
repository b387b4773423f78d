"""Array-column arithmetic with higher-order functions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a, b) -> Column:
    """Dot product of two equally long numeric arrays."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def running_sum(a) -> Column:
    """Element k is the sum of elements 0 to k."""
    a = _col(a)
    return F.transform(
        a, lambda x, i: F.aggregate(F.slice(a, 1, i + 1), F.lit(0.0), lambda acc, y: acc + y)
    )


def _position(a: Column, p: int) -> Column:
    return F.lit(p) if p >= 0 else F.size(a) + p


def slice_inclusive(a, start: int, stop: int, step: int = 1) -> Column:
    """Elements at positions start, start + step, ... up to stop inclusive (-1 is the last)."""
    a = _col(a)
    return F.transform(
        F.sequence(_position(a, start), _position(a, stop), F.lit(step)), lambda p: F.element_at(a, p + 1)
    )


def element(a, p: int) -> Column:
    """Element at 0-based position ``p``; -1 is the last."""
    return F.element_at(_col(a), p + 1 if p >= 0 else p)


def replace_range(a, start: int, stop: int, value: float) -> Column:
    """Positions start to stop (inclusive) set to ``value``."""
    a = _col(a)
    return F.transform(
        a, lambda x, i: F.when((i >= _position(a, start)) & (i <= _position(a, stop)), F.lit(value)).otherwise(x)
    )


def concat(a, b) -> Column:
    """The first array followed by the second."""
    return F.concat(_col(a), _col(b))
