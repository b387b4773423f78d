"""Splitting and tokenising text with built-in Column expressions.

Java's ``String.split(regex)`` drops trailing empty tokens while Spark's
``split`` keeps them.  ``split_dropping_trailing`` reproduces the Java rule:
leading and interior empty tokens stay, an empty string gives one empty token
and a string made only of separators gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s class without the Unicode flag: space, tab, line feed, vertical tab,
# form feed and carriage return.
JAVA_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"
# Java's \W class without the Unicode flag: anything but ASCII letters, digits, underscore.
JAVA_NON_WORD = "[^a-zA-Z0-9_]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(text, sep_regex: str) -> Column:
    """Split ``text`` at ``sep_regex`` the way Java's ``String.split`` does."""
    text = _col(text)
    stripped = F.regexp_replace(text, f"(?:{sep_regex})+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep_regex))
    )


def space_tokens(line) -> Column:
    """Tokens of a line split at single spaces (U+0020), trailing empties dropped."""
    return split_dropping_trailing(line, " ")


def space_token_count(line) -> Column:
    """Number of ``space_tokens`` of a line, as int."""
    return F.size(space_tokens(line)).cast("int")


def whitespace_tokens(text) -> Column:
    """Lower-case, then split at each whitespace character (the ``Tokenizer`` rule)."""
    return split_dropping_trailing(F.lower(_col(text)), JAVA_WHITESPACE)


def word_tokens(text) -> Column:
    """Lower-case, split at every non-word character and drop empty tokens.

    This is ``RegexTokenizer(pattern="\\\\W")``: accented letters are separators.
    """
    parts = F.split(F.lower(_col(text)), JAVA_NON_WORD)
    return F.when(_col(text).isNull(), F.lit(None).cast("array<string>")).otherwise(
        F.filter(parts, lambda t: t != "")
    )


def ngrams(words, n: int) -> Column:
    """Every run of ``n`` consecutive words joined by one space; null stays null."""
    words = _col(words)
    size = F.size(words)
    grams = F.transform(
        F.sequence(F.lit(1), size - n + 1),
        lambda i: F.array_join(F.slice(words, i, n), " "),
    )
    return (
        F.when(words.isNull(), F.lit(None).cast("array<string>"))
        .when(size < n, F.array().cast("array<string>"))
        .otherwise(grams)
    )
