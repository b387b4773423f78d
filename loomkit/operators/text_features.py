"""Term features of tokenised texts: stop words, hashed counts, TF-IDF, vocabularies.

All operators take a DataFrame with an id column and an ``array<string>``
column of terms and return long-format rows ``(id, term, ...)``.  Term counts
are aggregated per ``(id, term)`` with a map-side partial aggregate, so a hot
term never reaches one task as raw occurrences.  The per-term document
frequencies join back without a hint: adaptive execution measures the
finished aggregate and broadcasts it only when it is small, and otherwise
keeps a shuffle join whose skewed partitions (common terms) it splits.  A
hint would need the table's size up front, which for document frequencies
means computing them twice.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def english_stop_words() -> list[str]:
    """Spark's standard English stop-word list."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(df: DataFrame, tokens_col: str, out_col: str, stop_words=None) -> DataFrame:
    """Drop tokens equal to a stop word, ignoring case; null token arrays stay null."""
    words = [w.lower() for w in (stop_words if stop_words is not None else english_stop_words())]
    stop = F.array(*[F.lit(w) for w in sorted(set(words))])
    kept = F.filter(F.col(tokens_col), lambda t: ~F.array_contains(stop, F.lower(t)))
    return df.withColumn(out_col, kept)


def term_counts(df: DataFrame, id_col: str, terms_col: str) -> DataFrame:
    """``(id, term, tf)``: occurrences of each term in each row, as double."""
    return (
        df.select(id_col, F.explode(terms_col).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).cast("double").alias("tf"))
    )


def hashed_term_counts(df: DataFrame, id_col: str, terms_col: str, buckets: int) -> DataFrame:
    """``(id, bucket, count)``: terms counted into ``buckets`` MurmurHash3 buckets.

    Each row is counted on its own, so nothing is shuffled.  Rows with null terms give none.
    """
    rows = df.where(F.col(terms_col).isNotNull()).select(F.col(id_col), F.col(terms_col).alias("_terms"))
    hashed = HashingTF(inputCol="_terms", outputCol="_counts", numFeatures=buckets).transform(rows)
    vector = hashed.select(id_col, F.unwrap_udt("_counts").alias("v"))
    counts = vector.select(id_col, F.explode(F.arrays_zip("v.indices", "v.values")).alias("c"))
    return counts.select(id_col, F.col("c.indices").alias("bucket"), F.col("c.values").alias("count"))


def document_frequencies(df: DataFrame, terms_col: str) -> DataFrame:
    """``(term, df)``: number of rows whose term array contains each term.

    Each row contributes its distinct terms once, and the count combines
    map-side, so a term found in every row reaches one reducer as one partial
    count per task.
    """
    return (
        df.select(F.explode(F.array_distinct(terms_col)).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def tfidf(df: DataFrame, id_col: str, terms_col: str) -> DataFrame:
    """``(id, term, tf, tfidf)`` with ``idf = ln((D + 1) / (df + 1))`` over the non-null rows."""
    rows = df.where(F.col(terms_col).isNotNull())
    n_docs = rows.count()
    tf = term_counts(rows, id_col, terms_col)
    idf = document_frequencies(rows, terms_col).select(
        "term", F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)).alias("idf")
    )
    return tf.join(idf, "term").select(
        id_col, "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def learn_vocabulary(tf: DataFrame, vocab_size: int, min_df: int) -> DataFrame:
    """``(term, index)``: the ``vocab_size`` most frequent terms seen in at least ``min_df`` rows.

    Ties in total count go to the smaller term.  The ranking is a global top-k:
    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition.
    """
    totals = (
        tf.groupBy("term")
        .agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
        .where(F.col("df") >= min_df)
    )
    top = totals.orderBy(F.col("total").desc(), F.col("term").asc()).limit(vocab_size)
    rank = Window.orderBy(F.col("total").desc(), F.col("term").asc())
    # ``top`` holds at most vocab_size rows, so the unpartitioned window is bounded.
    return top.select("term", (F.row_number().over(rank) - 1).cast("int").alias("index"))


def vocabulary_counts(tf: DataFrame, vocabulary: DataFrame, id_col: str) -> DataFrame:
    """``(id, term, index, count)`` for the terms of ``vocabulary``, a ``(term, index)`` table.

    A learned vocabulary holds at most ``vocab_size`` rows; a vocabulary given
    by the caller is broadcast only after its row count is checked.
    """
    return tf.join(vocabulary, "term").select(id_col, "term", "index", F.col("tf").alias("count"))


def count_vectorize(df: DataFrame, id_col: str, terms_col: str, vocab_size: int = 3, min_df: int = 2) -> DataFrame:
    """Learn a vocabulary of the most frequent terms and count them per row."""
    tf = term_counts(df.where(F.col(terms_col).isNotNull()), id_col, terms_col)
    vocab = learn_vocabulary(tf, vocab_size, min_df)
    return vocabulary_counts(tf, vocab, id_col)


def fixed_vocabulary_counts(df: DataFrame, id_col: str, terms_col: str, vocabulary) -> DataFrame:
    """Count the given vocabulary's terms per row; the index is the position in ``vocabulary``.

    The terms are filtered before counting, so only vocabulary occurrences
    reach the aggregate.
    """
    vocab = F.array(*[F.lit(t) for t in vocabulary])
    hits = df.where(F.col(terms_col).isNotNull()).select(
        id_col, F.filter(terms_col, lambda t: F.array_contains(vocab, t)).alias("_hits")
    )
    tf = term_counts(hits, id_col, "_hits")
    return tf.select(
        id_col, "term", (F.array_position(vocab, F.col("term")) - 1).cast("int").alias("index"), F.col("tf").alias("count")
    )


def average_word_vectors(
    df: DataFrame, id_col: str, terms_col: str, vector_size: int = 50, min_count: int = 0, seed: int = 42,
    max_iter: int = 1,
) -> DataFrame:
    """Train Spark's Word2Vec on the term arrays; each row becomes the mean of its word vectors.

    Returns ``(id, vector array<double>)``; rows whose terms are all out of
    vocabulary get a zero vector, null term arrays are left out.
    """
    rows = df.where(F.col(terms_col).isNotNull()).select(id_col, terms_col)
    n_partitions = max(1, rows.rdd.getNumPartitions())
    model = Word2Vec(
        vectorSize=vector_size, minCount=min_count, seed=seed, maxIter=max_iter,
        numPartitions=n_partitions, inputCol=terms_col, outputCol="_vec",
    ).fit(rows)
    return model.transform(rows).select(id_col, vector_to_array("_vec").alias("vector"))


def word_vectors(
    df: DataFrame, terms_col: str, vector_size: int = 3, min_count: int = 0, max_iter: int = 1, step_size: float = 0.025,
    seed: int = 42,
) -> DataFrame:
    """``(word, n, vector)``: the Word2Vec vector of every word seen at least ``min_count`` times, with its count.

    Spark's Word2Vec keeps the vocabulary and its vectors on the driver.
    """
    rows = df.where(F.col(terms_col).isNotNull()).select(terms_col)
    model = Word2Vec(
        vectorSize=vector_size, minCount=min_count, maxIter=max_iter, stepSize=step_size, seed=seed,
        numPartitions=max(1, rows.rdd.getNumPartitions()), inputCol=terms_col,
    ).fit(rows)
    counts = rows.select(F.explode(terms_col).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(model.getVectors(), "word").select("word", "n", vector_to_array("vector").alias("vector"))
