"""Near-duplicate documents by MinHash with tensored banding, confirmed on the full shingle sets.

A document is the set of its distinct word shingles.  Two documents are
linked when their sets' Jaccard similarity reaches the threshold; the groups
are the connected components of the links.

Banding asks for many hash tables, each keyed by several minimum hashes.
Instead of computing new hashes for every table, two small collections of
``GROUPS`` keys are computed, and every pair of one key from each makes a
table: ``GROUPS ** 2`` tables for the price of ``2 * GROUPS`` keys.  A pair
at similarity 0.8 shares no table with probability 0.0015, at 0.85 with 0.0002.

Documents with equal sets are one representative from the start.  Within a
table's bucket, members are first compared with one leader, then with another
drawn at random per bucket.  Where a bucket's documents are still in different
components, those that share a rare shingle are compared one by one.  A large
group of copies therefore costs a few comparisons per member, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.llm.components import connected_components
from loomkit.llm.wordhash import Words, hash_runs, hash_words, mix
from loomkit.session import write_and_read

GROUPS = 10
HASHES_PER_KEY = 3


def distinct_shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted, and where each row's begin.

    A row with fewer words than ``length`` has its whole sequence as its only
    shingle; a row without words has none.
    """
    counts = np.diff(words.starts)
    per_row = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(len(words)), per_row)
    ends = np.cumsum(per_row)
    at = np.arange(len(rows)) - np.repeat(ends - per_row, per_row) + words.starts[:-1][rows]
    values = np.zeros(len(rows), dtype=np.uint64)
    for n in range(1, length + 1):
        mine = np.minimum(counts[rows], length) == n
        if mine.any():
            values[mine] = hash_runs(words.hashes, n)[at[mine]] + np.uint64(n)
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], np.searchsorted(rows[new], np.arange(len(words) + 1))


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.view(np.int64)))


def _sketches(shingle_words: int):
    odd = np.random.default_rng(11).integers(1, 1 << 62, (2 * GROUPS, HASHES_PER_KEY), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1), lower=True):
                values, starts = distinct_shingles(words, shingle_words)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                keys = np.zeros((len(full), 2 * GROUPS), dtype=np.uint64)
                sums = np.zeros((len(full), 2), dtype=np.uint64)
                if len(full):
                    for g in range(2 * GROUPS):
                        for factor in odd[g]:
                            keys[:, g] = mix(keys[:, g] ^ np.minimum.reduceat(values * factor, starts[full]))
                    for s in range(2):
                        sums[:, s] = np.add.reduceat(mix(values ^ odd[s, 0]), starts[full])
                ids = batch.column(0).slice(words.first, len(words)).take(pa.array(full))
                offsets = np.arange(len(full) + 1) * GROUPS
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes[full]), pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                     _lists(keys[:, :GROUPS].ravel(), offsets), _lists(keys[:, GROUPS:].ravel(), offsets)],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "keys_a", "keys_b"],
                )

    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1), lower=True):
                values, starts = distinct_shingles(words, shingle_words)
                ids = batch.column(0).slice(words.first, len(words))
                yield pa.RecordBatch.from_arrays([ids, _lists(values, starts)], names=["id", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the similarity."""
    both = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    both = both.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
    common = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - common
    return both.where(100 * common >= percent * either).select("a", "b")


def _pairs_sharing_rare_shingles(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs ``(a, b)`` of different components in ``apart(id, component)`` that can reach the similarity.

    Similar sets share one of their rarest shingles (the prefix filter).  A copy edited too much to be linked has
    only its own edits there and meets nobody, however large the group it comes from.
    """
    rows = write_and_read(
        apart.join(sets, "id").select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")), "shingles"
    )
    shared = rows.groupBy("shingle").agg(F.count("*").alias("found")).where("found > 1")
    per_id = Window.partitionBy("id")
    rare = rows.join(shared, "shingle").withColumn("m", F.count("*").over(per_id))
    rare = rare.withColumn("place", F.row_number().over(per_id.orderBy("found", "shingle")))
    # Shingles that nobody shares come first in the order and take up places.
    rare = rare.withColumn("at", F.col("n") - F.col("m") + F.col("place"))
    rare = rare.where(F.col("at") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
    rare = write_and_read(rare.select("shingle", "id", "component", "n", "at"), "rare")
    mixed = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rare = rare.join(mixed.select("shingle"), "shingle")
    # The smaller set needs fewer places to meet the larger one's.
    small = rare.where(F.col("at") <= F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent)) + 1)
    large = rare.select("shingle", F.col("id").alias("b"), F.col("component").alias("other"), F.col("n").alias("m"), F.col("at").alias("b_at"))
    reach = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("b_at")) + 1
    alike = (F.col("component") != F.col("other")) & (F.col("n") <= F.col("m")) & (100 * F.col("n") >= percent * F.col("m"))
    alike &= (100 + percent) * reach >= percent * (F.col("n") + F.col("m"))
    return small.join(large, "shingle").where(alike).select(F.col("id").alias("a"), "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents: ``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.  Words are
    lower-cased for A-Z.  Null and wordless texts have no shingles and stand
    alone.  ``component_id`` is the group's smallest ``doc_id``, and ``kept``
    marks that document.  A null ``doc_id`` is linked with nothing and kept.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = docs.where("doc_id is not null").mapInArrow(
        _sketches(shingle_words),
        "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys_a array<bigint>, keys_b array<bigint>",
    )
    sketches = write_and_read(sketches, "sketches")
    # Equal sets have equal keys: one representative stands for all of them.
    same = sketches.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "keys_a", "keys_b")).alias("r"))
    entries = same.select(F.col("r.doc_id").alias("id"), F.posexplode("r.keys_a").alias("i", "x"), F.col("r.keys_b").alias("ys"))
    entries = entries.select("id", "i", "x", F.posexplode("ys").alias("j", "y"))
    entries = entries.select("id", F.xxhash64("i", "j", "x", "y").alias("bucket"))
    bucket = Window.partitionBy("bucket")
    buckets = entries.select("bucket", "id", F.min("id").over(bucket).alias("leader"), F.max("id").over(bucket).alias("last"))
    buckets = write_and_read(buckets.where("leader < last").drop("last"), "buckets")
    members = buckets.select(F.col("id").alias("doc_id")).distinct()
    sets = write_and_read(docs.join(members, "doc_id", "left_semi").mapInArrow(_sets(shingle_words), "id bigint, shingles array<bigint>"), "sets")

    links = _confirmed(buckets.select(F.col("leader").alias("a"), F.col("id").alias("b")).where("a < b").distinct(), sets, percent)
    links = write_and_read(links, "links")
    groups = write_and_read(connected_components(links), "groups")
    for last in (False, True):
        placed = buckets.select("bucket", "id").join(groups, "id", "left")
        placed = placed.select("bucket", "id", F.coalesce("component", "id").alias("component"))
        # Buckets whose members are still apart.
        placed = placed.withColumn("low", F.min("component").over(bucket)).withColumn("high", F.max("component").over(bucket))
        placed = placed.where("low < high")
        if last:
            pairs = _pairs_sharing_rare_shingles(placed.select("id", "component").distinct(), sets, percent)
        else:
            drawn = F.min(F.struct(F.xxhash64("id", "bucket").alias("order"), "id", "component")).over(bucket)
            pairs = placed.withColumn("leader", drawn).where("component <> leader.component")
            pairs = pairs.select(F.col("leader.id").alias("a"), F.col("id").alias("b"))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        more = write_and_read(_confirmed(pairs, sets, percent), "links")
        if not more.isEmpty():
            links = links.union(more)
            groups = write_and_read(connected_components(links), "groups")

    named = same.select("set_a", "set_b", F.col("r.doc_id").alias("id")).join(groups, "id", "left")
    named = named.select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    named = write_and_read(named, "names")
    found = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"])
    out = docs.select("doc_id").join(found.select("doc_id", "n_shingles", "component_id"), "doc_id", "left")
    out = out.select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).cast("bigint").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate group, with all columns of ``docs``."""
    gone = near_duplicate_groups(docs, shingle_words, percent).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
