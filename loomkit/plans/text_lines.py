"""Jobs over ``doc_lines``: word counts written as text, line statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkit.operators import words
from loomkit.session import new_work_dir
from loomkit.sources.tables import read_table
from loomkit.sources.text_files import parse_pairs, read_numbered_lines, read_pairs, write_pairs

# Tokens of a line in DuckDB: split at single spaces, trailing empty tokens dropped,
# an empty line gives one empty token and a line of only spaces gives none.
_TOKENS_SQL = """
CASE WHEN line = '' THEN ['']
     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ' '), ' ') END
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_TOKENS_SQL}) AS word FROM doc_lines)
GROUP BY word
"""

WORD_COUNT_SORTED_TEXT_SQL = f"""
SELECT row_number() OVER (ORDER BY word) AS position, '(' || word || ',' || n || ')' AS line, word, n
FROM ({WORD_COUNT_SQL})
"""

LONGEST_LINE_SQL = f"""
SELECT len({_TOKENS_SQL})::INT AS n_tokens, line
FROM doc_lines
ORDER BY n_tokens DESC, line DESC
LIMIT 1
"""

LINES_CONTAINING_LETTERS_SQL = """
SELECT 'o' AS substring, count(*) FILTER (WHERE contains(line, 'o'))::BIGINT AS n_lines FROM doc_lines
UNION ALL
SELECT 'l', count(*) FILTER (WHERE contains(line, 'l'))::BIGINT FROM doc_lines
"""

LINES_BY_TOKEN_COUNT_SQL = f"""
SELECT len({_TOKENS_SQL})::INT AS n_tokens, line FROM doc_lines
"""

TOKENS_PER_FILE_SQL = f"""
SELECT path, count(*)::BIGINT AS n_lines, sum(len({_TOKENS_SQL}))::BIGINT AS n_tokens
FROM doc_lines GROUP BY path
"""


def word_count_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Count every word of the landed lines and write ``(word,n)`` lines twice.

    ``out_dir/unsorted`` holds the counts in no order and ``out_dir/sorted``
    the same lines sorted by word.  The result is read back from the unsorted
    output, which proves the written text round-trips.
    """
    out_dir = out_dir or new_work_dir(spark, "word_count")
    counts = words.word_count(read_table(spark, root, "doc_lines"))
    write_pairs(counts, "word", "n", f"{out_dir}/unsorted")
    # The sorted copy re-reads what was just written instead of recounting.
    written = read_pairs(spark, f"{out_dir}/unsorted", "word", "n")
    write_pairs(written, "word", "n", f"{out_dir}/sorted", sort=True)
    return written


def word_count_sorted_text(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Word counts written to ``out_dir`` as ``(word,n)`` lines in word order, and the lines read back in place."""
    out_dir = out_dir or new_work_dir(spark, "sorted_word_count")
    write_pairs(words.word_count(read_table(spark, root, "doc_lines")), "word", "n", out_dir, sort=True)
    return parse_pairs(read_numbered_lines(spark, out_dir), "word", "n")


def longest_line(spark: SparkSession, root: str) -> DataFrame:
    """The line with the most words across all landed files."""
    return words.longest_line(read_table(spark, root, "doc_lines"))


def lines_containing_letters(spark: SparkSession, root: str, substrings=("o", "l")) -> DataFrame:
    """Number of lines containing each substring (case-sensitive)."""
    return words.lines_containing(read_table(spark, root, "doc_lines"), list(substrings))


def lines_by_token_count(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its word count, sorted by the count."""
    return words.lines_by_token_count(read_table(spark, root, "doc_lines"), tiebreak=("path", "line_no"))


def tokens_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Lines and words per landed file."""
    return words.tokens_per_file(read_table(spark, root, "doc_lines"))
