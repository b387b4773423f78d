"""Topics of texts, and groups of words that stand together."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.operators.ordering import global_index
from loomkit.operators.power_iteration import power_iteration_clusters
from loomkit.session import persist_for_passes, write_and_read

VOCABULARY = 1 << 16
# Words in more than this share of the texts say little about a topic.
COMMON_SHARE = 0.1
# Words in fewer texts than this are left out as well.
RARE_TEXTS = 3.0
# Texts in each step of the topic fit, at least; every text is expected in one step or more.
STEP_TEXTS = 20_000
STEPS = 20


def letter_words(text: str) -> Column:
    """Runs of letters, in lower case; a null text gives null."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def topic_mixtures(df: DataFrame, text: str, k: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Learn ``k`` topics by latent Dirichlet allocation; return ``df`` with ``mixture``, and the heaviest words by topic.

    ``mixture`` holds the topics' shares of the text: null without any word, equal shares if no word is in the
    vocabulary.  The words come as ``(topic, place, word, weight)``.  Only the topics' word weights reach the driver;
    their size is set by ``VOCABULARY``.
    """
    words = df.withColumn("_words", letter_words(text))
    filled = words.where(F.size("_words") > 0)
    n = filled.count()
    counter = CountVectorizer(inputCol="_words", outputCol="_counts", vocabSize=VOCABULARY, minDF=RARE_TEXTS, maxDF=max(COMMON_SHARE * n, RARE_TEXTS))
    counter = counter.fit(filled)
    if not counter.vocabulary:
        raise ValueError("too few texts share a word, so there is nothing to learn topics from")
    counts = persist_for_passes(counter.transform(filled.select("_words")).select("_counts"))
    rate = min(1.0, max(1 / STEPS, STEP_TEXTS / n))
    model = LDA(k=k, seed=seed, maxIter=STEPS, subsamplingRate=rate, featuresCol="_counts", topicDistributionCol="_topics").fit(counts)
    counts.unpersist()
    shares = vector_to_array("_topics")
    scored = model.transform(counter.transform(words.withColumn("_words", F.coalesce("_words", F.array().cast("array<string>")))))
    known = F.aggregate(shares, F.lit(0.0), lambda total, x: total + x) > 0
    mixture = F.when(F.size("_words") == 0, None).when(known, shares).otherwise(F.array_repeat(F.lit(1.0 / k), k))
    vocabulary = counter.vocabulary
    heaviest = [
        (r.topic, place, vocabulary[i], float(w))
        for r in model.describeTopics(20).collect()
        for place, (i, w) in enumerate(zip(r.termIndices, r.termWeights, strict=True), 1)
    ]
    heaviest = df.sparkSession.createDataFrame(heaviest, "topic int, place int, word string, weight double")
    return scored.select(*df.columns, mixture.alias("mixture")), heaviest


def neighbour_counts(df: DataFrame, text: str) -> DataFrame:
    """How often two different words follow each other, in either order: ``(a, b, n)`` with ``a`` before ``b``."""
    words = df.where(F.col(text).isNotNull()).select(letter_words(text).alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), (a != b).alias("two")))
    return words.select(F.inline(pairs)).where("two").groupBy("a", "b").agg(F.count("*").alias("n"))


def neighbour_groups(df: DataFrame, text: str, k: int, rounds: int = 20) -> DataFrame:
    """Divide the words of all texts into at most ``k`` groups of frequent neighbours: ``(word, group)``.

    Power iteration over the graph of neighbours gives words of one group near-equal values, which are then clustered.
    A word without another word beside it is in no group.
    """
    pairs = write_and_read(neighbour_counts(df, text), "neighbours")
    words = pairs.select(F.explode(F.array("a", "b")).alias("word")).distinct()
    words = write_and_read(words.withColumn("_hash", F.xxhash64("word")), "words")
    if words.isEmpty():
        return words.select("word", F.lit(0).alias("group"))
    numbers = write_and_read(global_index(words, "_hash", ["word"], out_col="id").select("word", "id"), "numbers")
    edges = pairs.join(numbers.select(F.col("word").alias("a"), F.col("id").alias("src")), "a")
    edges = edges.join(numbers.select(F.col("word").alias("b"), F.col("id").alias("dst")), "b")
    edges = write_and_read(edges.select("src", "dst", F.col("n").cast("double").alias("weight")), "edges")
    groups = power_iteration_clusters(edges, numbers.count(), k, rounds)
    return numbers.join(groups, "id").select("word", F.col("cluster").cast("int").alias("group"))
