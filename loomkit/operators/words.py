"""Word and line counts over a table of text lines.

Tokens follow ``loomkit.functions.text.space_tokens``.  Every count is a
grouped aggregate, so Spark combines map-side before the shuffle and a word
that fills a third of the corpus costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.functions.text import space_token_count, space_tokens


def explode_words(lines: DataFrame, line_col: str = "line", word_col: str = "word") -> DataFrame:
    """One row per token of every line."""
    return lines.select(F.explode(space_tokens(line_col)).alias(word_col))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each token: ``(word, n)``."""
    return explode_words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def with_token_count(lines: DataFrame, line_col: str = "line", out_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each line."""
    return lines.withColumn(out_col, space_token_count(line_col))


def lines_by_token_count(lines: DataFrame, line_col: str = "line", tiebreak: Sequence[str] = ()) -> DataFrame:
    """Every line with its token count, globally sorted by that count ascending.

    The sort key continues with the line text and ``tiebreak`` columns, so the
    range partitioner can split a count (or a line, such as the empty line)
    shared by a large share of all rows over many partitions.
    """
    keyed = lines.select(
        space_token_count(line_col).alias("n_tokens"), F.col(line_col).alias("line"),
        *[F.col(c).alias(f"_tb{i}") for i, c in enumerate(tiebreak)],
    )
    extra = [f"_tb{i}" for i in range(len(tiebreak))]
    return keyed.orderBy("n_tokens", "line", *extra).select("n_tokens", "line")


def longest_line(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The line with the most tokens; a tie goes to the greatest line.

    ``max`` over a ``(count, line)`` struct is a partial aggregate: each task
    keeps one candidate, so no sort of the whole table is needed.
    """
    best = F.max(F.struct(space_token_count(line_col).alias("n"), F.col(line_col).alias("l")))
    return lines.agg(best.alias("b")).select(
        F.col("b.n").alias("n_tokens"), F.col("b.l").alias("line")
    )


def lines_containing(lines: DataFrame, substrings: Sequence[str], line_col: str = "line") -> DataFrame:
    """For each substring, the number of lines that contain it (one pass over the lines)."""
    aggs = [F.count_if(F.col(line_col).contains(s)).alias(f"c{i}") for i, s in enumerate(substrings)]
    counts = lines.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(s).alias("substring"), F.col(f"c{i}").alias("n_lines")) for i, s in enumerate(substrings)]
    )
    return counts.select(F.inline(pairs))


def tokens_per_file(lines: DataFrame, path_col: str = "path", line_col: str = "line") -> DataFrame:
    """Lines and tokens per file path."""
    return lines.groupBy(F.col(path_col).alias("path")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(space_token_count(line_col)).cast("bigint").alias("n_tokens"),
    )
