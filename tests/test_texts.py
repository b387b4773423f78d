import pytest
from pyspark.ml.feature import HashingTF, StopWordsRemover, Word2Vec
from pyspark.sql import functions as F

from loomkit.functions.text import space_tokens
from loomkit.operators import text_features
from loomkit.operators.text_features import hashed_term_counts
from loomkit.plans import texts as X
from tests.oracle import assert_same_rows

SQL_CASES = [
    ("tokenize_texts", X.TOKENIZE_TEXTS_SQL),
    ("regex_tokenize_texts", X.REGEX_TOKENIZE_TEXTS_SQL),
    ("text_token_counts", X.TEXT_TOKEN_COUNTS_SQL),
    ("ngrams_3", X.NGRAMS_3_SQL),
    ("tfidf_weights", X.TFIDF_WEIGHTS_SQL),
    ("count_vectorize", X.COUNT_VECTORIZE_SQL),
    ("fixed_vocabulary_counts", X.FIXED_VOCABULARY_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, name, sql, folder):
    root = f"{__import__('tests.conftest').conftest.data_root()}/{folder}"
    assert_same_rows(getattr(X, name)(spark, root), root, sql)


def test_hashing_matches_known_values(spark):
    rows = spark.createDataFrame([(1, ["", ""]), (2, []), (3, None)], "id int, terms array<string>")
    found = hashed_term_counts(rows, "id", "terms", 1000)
    # The published MurmurHash3 x86_32 of no bytes is 142593372 for seed 42.
    assert [tuple(r) for r in found.collect()] == [(1, 372, 2.0)]
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


def test_hashing_matches_spark_hashing_tf(spark, sf001):
    buckets = 1000
    got = {
        (r.text_id, r.bucket): r["count"]
        for r in X.hashing_term_frequency(spark, sf001, buckets).collect()
    }
    tokens = X.tokenize_texts(spark, sf001).where(F.col("tokens").isNotNull())
    ref = HashingTF(inputCol="tokens", outputCol="v", numFeatures=buckets).transform(tokens)
    want = {}
    for r in ref.select("text_id", "v").collect():
        for i, v in zip(r.v.indices, r.v.values):
            want[(r.text_id, int(i))] = float(v)
    assert got == want


def test_hashing_counts_sum_to_token_counts(spark, odd):
    sums = X.hashing_term_frequency(spark, odd, 7).groupBy("text_id").agg(F.sum("count").alias("s"))
    n = X.tokenize_texts(spark, odd).where(F.col("tokens").isNotNull())
    bad = sums.join(n, "text_id", "full").where(F.coalesce(F.col("s"), F.lit(0.0)) != F.col("n_tokens"))
    # Rows with no tokens at all have no buckets.
    assert bad.where(F.col("n_tokens") != 0).count() == 0


def test_stop_words_match_spark_remover(spark, odd):
    got = {r.text_id: r.filtered for r in X.remove_stop_words(spark, odd).collect()}
    tokens = X.tokenize_texts(spark, odd).where(F.col("tokens").isNotNull())
    ref = StopWordsRemover(inputCol="tokens", outputCol="f", caseSensitive=False, locale="en_US").transform(tokens)
    for r in ref.select("text_id", "f").collect():
        assert got[r.text_id] == r.f
    assert all(v is None for k, v in got.items() if k not in {r.text_id for r in tokens.collect()})


def test_stop_words_keep_punctuated_tokens(spark):
    df = spark.createDataFrame([(1, ["The", "the,", "cat", "AND"])], "id long, tokens array<string>")
    from loomkit.operators.text_features import remove_stop_words

    out = remove_stop_words(df, "tokens", "f").collect()[0].f
    assert out == ["the,", "cat"]


def test_word2vec_vectors_have_one_row_per_text(spark, sf0001):
    out = X.word2vec_doc_vectors(spark, sf0001, vector_size=8)
    n_texts = X.texts(spark, sf0001).where("text IS NOT NULL").count()
    assert out.count() == n_texts
    assert {len(r.vector) for r in out.collect()} == {8}


def test_every_word_has_a_vector(spark, sf0001):
    texts = spark.read.parquet(f"{sf0001}/labeled_texts.parquet").where("text is not null")
    n_words = texts.select(F.explode(space_tokens("text"))).count()
    rows = X.word_vectors(spark, sf0001).collect()
    assert sum(r.n for r in rows) == n_words and len({r.word for r in rows}) == len(rows)
    assert all(len(r.vector) == 3 and any(r.vector) for r in rows)
    frequent = X.word_vectors(spark, sf0001, min_count=5).collect()
    assert {r.word for r in frequent} == {r.word for r in rows if r.n >= 5}


def test_word_vectors_train_on_all_partitions(spark, monkeypatch):
    asked = []

    def watched(**settings):
        asked.append(settings.get("numPartitions", 1))
        return Word2Vec(**settings)

    monkeypatch.setattr(text_features, "Word2Vec", watched)
    rows = spark.createDataFrame([(["red", "blue"],)] * 12, "terms array<string>").repartition(3)
    assert {r.word: r.n for r in text_features.word_vectors(rows, "terms").collect()} == {"red": 12, "blue": 12}
    assert asked == [3]
