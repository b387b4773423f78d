"""Jobs over ``labeled_texts``: tokens, words, stop words, n-grams and term features.

Two tokenisations are used throughout: *tokens* split the lower-cased text at
whitespace (punctuation stays attached, trailing empty tokens dropped) and
*words* split it at every character that is not an ASCII letter, digit or
underscore, with empty words dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions import text as T
from loomkit.operators import text_features as tx
from loomkit.sources.tables import read_table

DEFAULT_VOCABULARY = ["the", "of", "and"]

# DuckDB forms of the two tokenisations.
_TOKENS_SQL = """CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN ['']
     WHEN regexp_replace(lower(text), '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(lower(text), '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]') END"""
_WORDS_SQL = "list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]'), lambda w: w <> '')"

TOKENIZE_TEXTS_SQL = f"""
SELECT text_id, tokens, len(tokens)::INT AS n_tokens FROM (SELECT text_id, {_TOKENS_SQL} AS tokens FROM labeled_texts)
"""

REGEX_TOKENIZE_TEXTS_SQL = f"""
SELECT text_id, words, len(words)::INT AS n_words FROM (SELECT text_id, {_WORDS_SQL} AS words FROM labeled_texts)
"""

TEXT_TOKEN_COUNTS_SQL = f"""
SELECT text_id, len({_TOKENS_SQL})::INT AS n_tokens, len({_WORDS_SQL})::INT AS n_words FROM labeled_texts
"""

NGRAMS_3_SQL = f"""
SELECT text_id, CASE WHEN words IS NULL THEN NULL WHEN len(words) < 3 THEN []::VARCHAR[]
       ELSE list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' ')) END AS ngrams
FROM (SELECT text_id, {_WORDS_SQL} AS words FROM labeled_texts)
"""

_TF_SQL = f"""
tf AS (SELECT text_id, term, count(*)::DOUBLE AS tf
       FROM (SELECT text_id, unnest({_WORDS_SQL}) AS term FROM labeled_texts WHERE text IS NOT NULL)
       GROUP BY text_id, term)
"""

TFIDF_WEIGHTS_SQL = f"""
WITH {_TF_SQL},
d AS (SELECT count(*) AS n FROM labeled_texts WHERE text IS NOT NULL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT text_id, term, tf, tf * ln((d.n + 1.0) / (df.df + 1.0)) AS tfidf FROM tf JOIN df USING (term), d
"""

COUNT_VECTORIZE_SQL = f"""
WITH {_TF_SQL},
v AS (SELECT term, (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INT AS index
      FROM tf GROUP BY term HAVING count(*) >= 2 ORDER BY sum(tf) DESC, term LIMIT 3)
SELECT text_id, term, index, tf AS count FROM tf JOIN v USING (term)
"""

FIXED_VOCABULARY_COUNTS_SQL = f"""
WITH {_TF_SQL}
SELECT text_id, term, (list_position(['the', 'of', 'and'], term) - 1)::INT AS index, tf AS count
FROM tf WHERE term IN ('the', 'of', 'and')
"""


def texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labeled_texts")


def tokenize_texts(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace tokens of each lower-cased text, with their number."""
    tokens = T.whitespace_tokens("text")
    return texts(spark, root).select("text_id", tokens.alias("tokens")).withColumn(
        "n_tokens", F.when(F.col("tokens").isNotNull(), F.size("tokens")).cast("int")
    )


def regex_tokenize_texts(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens of each lower-cased text, with their number."""
    words = T.word_tokens("text")
    return texts(spark, root).select("text_id", words.alias("words")).withColumn(
        "n_words", F.when(F.col("words").isNotNull(), F.size("words")).cast("int")
    )


def text_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace-token and word-token counts side by side."""
    tok = T.whitespace_tokens("text")
    wrd = T.word_tokens("text")
    return texts(spark, root).select(
        "text_id",
        F.when(tok.isNotNull(), F.size(tok)).cast("int").alias("n_tokens"),
        F.when(wrd.isNotNull(), F.size(wrd)).cast("int").alias("n_words"),
    )


def remove_stop_words(spark: SparkSession, root: str, stop_words=None) -> DataFrame:
    """Tokens without English stop words (case-insensitive); punctuated tokens are kept."""
    tokens = tokenize_texts(spark, root).select("text_id", "tokens")
    return tx.remove_stop_words(tokens, "tokens", "filtered", stop_words).select("text_id", "filtered")


def ngrams_3(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Word n-grams of each text joined by one space."""
    words = regex_tokenize_texts(spark, root)
    return words.select("text_id", T.ngrams("words", n).alias("ngrams"))


def hashing_term_frequency(spark: SparkSession, root: str, buckets: int = 1000) -> DataFrame:
    """Token counts per MurmurHash3 bucket; null texts give no rows."""
    tokens = tokenize_texts(spark, root).where(F.col("tokens").isNotNull())
    return tx.hashed_term_counts(tokens, "text_id", "tokens", buckets)


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Term counts weighted by smoothed inverse document frequency."""
    return tx.tfidf(regex_tokenize_texts(spark, root), "text_id", "words")


def count_vectorize(spark: SparkSession, root: str, vocab_size: int = 3, min_df: int = 2) -> DataFrame:
    """Counts of a learned vocabulary of the most frequent words."""
    return tx.count_vectorize(regex_tokenize_texts(spark, root), "text_id", "words", vocab_size, min_df)


def fixed_vocabulary_counts(spark: SparkSession, root: str, vocabulary=None) -> DataFrame:
    """Counts of a given vocabulary's words."""
    vocabulary = list(vocabulary or DEFAULT_VOCABULARY)
    return tx.fixed_vocabulary_counts(regex_tokenize_texts(spark, root), "text_id", "words", vocabulary)


def word2vec_doc_vectors(spark: SparkSession, root: str, vector_size: int = 50) -> DataFrame:
    """Each text as the average of Word2Vec vectors trained on all texts' words."""
    return tx.average_word_vectors(regex_tokenize_texts(spark, root), "text_id", "words", vector_size=vector_size)


def word_vectors(spark: SparkSession, root: str, vector_size: int = 3, min_count: int = 0) -> DataFrame:
    """Vector and count of every word of the texts, split at single spaces."""
    texts = read_table(spark, root, "labeled_texts").select(T.space_tokens("text").alias("words"))
    return tx.word_vectors(texts, "words", vector_size=vector_size, min_count=min_count)
