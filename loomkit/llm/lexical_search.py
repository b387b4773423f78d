"""Rank all documents for a set of query items by their shared terms, in whole numbers.

The index is partitioned by term: rare, medium and common terms have different
owners.  Items travel in bundles from owner to owner, rare terms first, and
carry a sparse accumulator of document scores.  At each owner, a cogroup brings
a bundle and the owner's postings together and adds their contributions.  A
common term's postings are as long as the corpus, so both sides are also dealt
by slices of the documents; no task sees a whole posting list.

After every owner, a document leaves the accumulator if even the greatest
contributions still ahead can't lift it to the item's ``k``-th best score so
far.  That bound is exact: it never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.llm.wordhash import hash_words
from loomkit.session import write_and_read

# Greatest share of the documents that a term of each owner occurs in.
OWNERS = [0.01, 0.1, 1.0]
# Bits of the filter that keeps terms of no item out of the postings.
SLOTS = 1 << 20
SLICE_DOCUMENTS = 1 << 14
BUNDLE_ITEMS = 512


def _terms(rows: DataFrame, wanted: bytes | None = None, documents: int = 0, total: int = 1) -> DataFrame:
    """Distinct terms of each row of ``(id, text)``: ``(id, term, impact)``.

    ``impact`` grows with a term's count and shrinks with the text's length, measured against the mean of
    ``total`` terms in ``documents`` texts.  Terms are 64-bit hashes.  ``wanted`` is a filter of ``SLOTS`` bits.
    """
    bits = None if wanted is None else np.unpackbits(np.frombuffer(wanted, dtype=np.uint8)).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1), lower=True, punctuation=False):
                sizes = np.diff(words.starts)
                text, terms = np.repeat(np.arange(len(words)), sizes), words.hashes
                if bits is not None:
                    found = bits[(terms & np.uint64(SLOTS - 1)).astype(np.int64)]
                    text, terms = text[found], terms[found]
                order = np.lexsort((terms, text))
                text, terms = text[order], terms[order]
                first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (terms[1:] != terms[:-1])]) if len(text) else order
                count = np.diff(np.r_[first, len(text)])
                text, terms = text[first], terms[first]
                length = 10 + 90 * sizes[text] * documents // total
                impact = 1_000_000_000 * count // (1000 * count + 8 * length)
                ids = batch.column(0).take(pa.array(words.first + text))
                yield pa.RecordBatch.from_arrays([ids, pa.array(terms.view(np.int64)), pa.array(impact)], names=["id", "term", "impact"])

    return rows.mapInArrow(run, "id bigint, term bigint, impact bigint")


def _corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Number of texts with a term, and of all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(0), punctuation=False):
                counts = [[np.count_nonzero(np.diff(words.starts))], [len(words.hashes)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in counts], names=["texts", "terms"])

    texts, terms = docs.select("text").mapInArrow(run, "texts bigint, terms bigint").agg(F.sum("texts"), F.sum("terms")).first()
    return texts or 0, terms or 0


def _filter_bits(terms: DataFrame) -> bytes:
    """One bit for each of ``SLOTS`` groups of terms, set where ``terms`` holds one of the group."""
    bits = np.zeros(SLOTS, dtype=np.uint8)
    found = terms.select(F.col("term").bitwiseAND(SLOTS - 1).alias("slot")).distinct().toArrow()  # SLOTS rows at most
    bits[found.column("slot").to_numpy()] = 1
    return np.packbits(bits).tobytes()


def _slice(document: Column, slices: int) -> Column:
    return F.pmod(F.xxhash64(document), F.lit(slices)).cast("int")


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The values of each row of a list column."""
    lists = column.combine_chunks()
    return np.split(lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))[:-1])


BUNDLE = """bundle int, slice int, item_id bigint, terms array<struct<owner:int,term:bigint,weight:bigint,most:bigint>>,
    floor bigint, docs array<bigint>, scores array<bigint>"""


TERMS = pa.list_(pa.struct([("owner", pa.int32()), ("term", pa.int64()), ("weight", pa.int64()), ("most", pa.int64())]))


def _visit(owner: int, k: int):
    """The work at one owner: add its terms' contributions to the items of a bundle, over one slice of the documents."""
    def add(items: pa.Table, postings: pa.Table) -> pa.Table:
        term, document, impact = (postings.column(c).to_numpy() for c in ("term", "doc_id", "impact"))
        # Rows that share an id count as one document: the best of their contributions per term.
        order = np.lexsort((impact, document, term))
        term, document, impact = term[order], document[order], impact[order]
        best = np.r_[(term[1:] != term[:-1]) | (document[1:] != document[:-1]), True] if len(term) else order
        term, document, impact = (x[best.astype(bool)] for x in (term, document, impact))
        carried = _arrays(items.column("docs"))
        every = np.unique(np.concatenate([document, *carried]))
        place, docs, scores = np.searchsorted(every, document), [], []
        for item, before, known in zip(items.select(["terms", "floor"]).to_pylist(), carried, _arrays(items.column("scores")), strict=True):
            total = np.zeros(len(every), dtype=np.int64)
            total[np.searchsorted(every, before)] = known
            ahead = 0
            for t in item["terms"]:
                if t["owner"] == owner:
                    a, b = np.searchsorted(term, t["term"], "left"), np.searchsorted(term, t["term"], "right")
                    total[place[a:b]] += t["weight"] * impact[a:b]
                elif t["owner"] > owner:
                    ahead += t["weight"] * t["most"]
            floor = max(item["floor"], int(np.partition(total, -k)[-k]) if len(total) >= k else 0, 1)
            left = np.flatnonzero((total > 0) & (total + ahead >= floor))
            docs.append(every[left])
            scores.append(total[left])
        offsets = pa.array(np.r_[0, np.cumsum([len(d) for d in docs])], pa.int32())
        docs, scores = (pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (docs, scores))
        carried = {"terms": items.column("terms").cast(TERMS), "docs": docs, "scores": scores}
        return pa.table([carried.get(c, items.column(c)) for c in items.column_names], names=items.column_names)

    return add


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every item: ``(item_id, rank, doc_id, score)``; equal scores go by smaller ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are not read.  Terms are runs of
    letters and digits, ASCII letters in lower case.  A term weighs more the fewer documents hold it, and counts more
    often it occurs in a document, less so in long ones.  Only scores above 0 are returned.

    Null and empty texts have no terms.  Rows with a null ``doc_id`` count in the statistics but are not ranked; rows that
    share one are ranked once, by the best contribution of each term.  Rows that share an ``item_id`` form one item.
    """
    documents, total = _corpus_size(docs)
    asked = _terms(items.select(F.col("item_id").cast("bigint"), "text")).select(F.col("id").alias("item_id"), "term").distinct()
    asked = write_and_read(asked, "items")
    found = _terms(docs.select(F.col("doc_id").cast("bigint"), "text"), _filter_bits(asked), documents, max(total, 1))
    postings = write_and_read(found.withColumnRenamed("id", "doc_id"), "postings")

    terms = postings.groupBy("term").agg(F.count("*").alias("df"), F.max("impact").alias("most"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1))).cast("bigint")
    owner = sum((F.col("df") > share * documents).cast("int") for share in OWNERS[:-1])
    bundles = -(-asked.select("item_id").distinct().count() // BUNDLE_ITEMS) or 1
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int").alias("bundle")
    weighted = write_and_read(asked.join(terms, "term").select(bundle, "item_id", "term", weight.alias("weight"), "most", owner.alias("owner")), "weights")
    needed = weighted.select(F.col("bundle").alias("to_bundle"), "term", "owner").distinct()

    slices = -(-documents // SLICE_DOCUMENTS) or 1
    none = F.array().cast("array<bigint>")
    carried = weighted.groupBy("bundle", "item_id").agg(F.collect_list(F.struct("owner", "term", "weight", "most")).alias("terms"))
    carried = carried.select(
        "bundle", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "item_id", "terms",
        F.lit(0).cast("bigint").alias("floor"), none.alias("docs"), none.alias("scores"),
    )
    for number in range(len(OWNERS)):
        owned = postings.where("doc_id is not null").join(needed.where(F.col("owner") == number), "term")
        owned = owned.select("to_bundle", _slice(F.col("doc_id"), slices).alias("to_slice"), "term", "doc_id", "impact")
        visited = carried.groupBy("bundle", "slice").cogroup(owned.groupBy("to_bundle", "to_slice")).applyInArrow(_visit(number, k), BUNDLE)
        visited = write_and_read(visited, f"owner-{number}")
        best = visited.select("item_id", F.explode(F.slice(F.sort_array("scores", asc=False), 1, k)).alias("score"))
        place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score")))
        floors = best.select("item_id", "score", place.alias("place")).where(F.col("place") <= k).where(F.col("place") == k)
        floors = floors.select(F.col("item_id").alias("of"), F.col("score").alias("reached"))
        carried = visited.join(floors, F.col("item_id").eqNullSafe(F.col("of")), "left")
        carried = carried.withColumn("floor", F.greatest("floor", F.coalesce("reached", F.lit(0)))).select(visited.columns)
    scored = carried.select("item_id", "floor", F.explode(F.arrays_zip("docs", "scores")).alias("hit")).where("hit.scores >= floor")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = scored.select("item_id", F.col("hit.docs").alias("doc_id"), F.col("hit.scores").alias("score"))
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
