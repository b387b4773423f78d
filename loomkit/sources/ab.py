"""Experiment sample lines ``label,value`` from landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.functions.text import split_dropping_trailing

# A decimal number with an optional exponent.
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def parse_ab(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_valid``, ``is_experiment`` and ``value`` to every line.

    The line is split at commas with trailing empty fields dropped; a valid
    line has exactly two fields, ``true``/``false`` in any case (no spaces)
    and a decimal value.
    """
    fields = split_dropping_trailing(F.col(line_col), ",")
    flag = F.lower(F.element_at(fields, 1))
    ok = (
        (F.size(fields) == 2)
        & flag.isin("true", "false")
        & F.coalesce(F.element_at(fields, 2).rlike(DECIMAL), F.lit(False))
    )
    ok = F.coalesce(ok, F.lit(False))
    return lines.select(
        "*",
        ok.alias("_valid"),
        F.when(ok, flag == "true").alias("is_experiment"),
        F.when(ok, F.element_at(fields, 2).cast("double")).alias("value"),
    )
