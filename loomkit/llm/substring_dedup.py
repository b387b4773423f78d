"""Remove word passages that occur more than once anywhere, with an FM-index per shard.

A passage is a window of consecutive words.  Every window has an anchor, the
phrase inside it with the smallest hash.  Equal windows have equal anchors, so
dealing the text around each anchor by the anchor's hash brings all copies of
a window to one shard, and no text needs to meet every shard.  Text around an
anchor that occurs only once is never moved.

Each shard indexes its distinct segments and searches their windows backwards
through the index, which keeps exactly those with a second occurrence.

An anchor with more segments than one index takes would gather them all in one
task.  Its windows are dealt by the hashes of their whole text instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.llm.fm_index import FMIndex
from loomkit.llm.wordhash import Words, hash_runs, hash_words, mix
from loomkit.session import write_and_read

PHRASE_WORDS = 12
INDEX_WORDS = 1 << 19


def _segments(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows, and the anchor's hash."""
    phrases = hash_runs(words.hashes, PHRASE_WORDS)
    span = window - PHRASE_WORDS + 1
    n = len(words.hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # Smallest phrase of every window, by doubling; ties go to the first.
    at, width = np.arange(len(phrases)), 1
    while width < span:
        step = min(width, span - width)
        left, right = at[: len(at) - step], at[step:]
        at = np.where(phrases[right] < phrases[left], right, left)
        width += step
    rows = np.searchsorted(words.starts, np.arange(n), "right") - 1
    fits = np.arange(n) + window <= words.starts[rows + 1]
    new = np.ones(n, dtype=bool)
    new[1:] = (at[1:n] != at[: n - 1]) | (fits[1:] != fits[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, n))
    keep = fits[first]
    return first[keep], counts[keep], phrases[at[first[keep]]]


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1)):
                first, _, anchor = _segments(words, window)
                rows = np.searchsorted(words.starts, first, "right") - 1 + words.first
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), _long(anchor)], names=["text_key", "anchor"])

    return run


def _windows(window: int, common: np.ndarray):
    """Every window whose anchor is a common one, with two hashes of its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1)):
                first, counts, anchor = _segments(words, window)
                mine = np.isin(anchor, common)
                first, counts = first[mine], counts[mine]
                at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                rows = np.searchsorted(words.starts, at, "right") - 1
                keys = batch.column(0).take(pa.array(rows + words.first))
                start = pa.array((at - words.starts[rows]).astype(np.int32))
                hashes = [_long(hash_runs(h, window)[at]) for h in (words.hashes, mix(words.hashes + np.uint64(1)))]
                yield pa.RecordBatch.from_arrays([keys, start, *hashes], names=["text_key", "start", "window_a", "window_b"])

    return run


def _cut(window: int, common: np.ndarray):
    """Segments whose anchor is among the text's repeated ones and not a common one, with their words as text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            for words in hash_words(batch.column(1)):
                first, counts, anchor = _segments(words, window)
                rows = np.searchsorted(words.starts, first, "right") - 1
                keep = np.zeros(len(first), dtype=bool)
                for row in np.unique(rows):
                    low, high = np.searchsorted(rows, [row, row + 1])
                    repeated = lists[words.first + int(row)].values.to_numpy().view(np.uint64)
                    keep[low:high] = np.isin(anchor[low:high], repeated)
                keep &= ~np.isin(anchor, common)
                first, counts, anchor, rows = first[keep], counts[keep], anchor[keep], rows[keep]
                last = first + counts + window - 2
                passages = [words.data[words.begin[a] : words.end[b]].tobytes() for a, b in zip(first, last, strict=True)]
                keys = batch.column(0).take(pa.array(rows + words.first))
                start = pa.array((first - words.starts[rows]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([keys, start, _long(anchor), pa.array(passages, pa.string())], names=["text_key", "start", "anchor", "passage"])

    return run


def _search(window: int):
    """Build an index of about ``INDEX_WORDS`` words at a time; an anchor's segments stay together."""
    def search(table: pa.Table) -> Iterator[pa.RecordBatch]:
        parts = []
        for words in hash_words(table["passage"]):
            parts += [words.hashes[words.starts[i] : words.starts[i + 1]] for i in range(len(words))]
        sizes = np.array([len(p) for p in parts])
        numbers = np.unique(np.concatenate(parts), return_inverse=True)[1] + 1
        text = np.zeros(int(sizes.sum()) + len(parts), dtype=np.int64)
        begins = np.cumsum(sizes + 1) - sizes - 1
        owner = np.repeat(np.arange(len(parts)), sizes)
        text[np.arange(len(numbers)) + owner] = numbers
        per_part = sizes - window + 1
        owner = np.repeat(np.arange(len(parts)), per_part)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_part) - per_part, per_part)
        starts = begins[owner] + nth
        sure = table["copies"].to_numpy()[owner] > 1
        found = np.union1d(starts[sure], FMIndex(text, window).repeated(text, starts[~sure], window)).astype(np.int64)
        owner = np.searchsorted(begins, found, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [table["set_a"].combine_chunks().take(pa.array(owner)), table["set_b"].combine_chunks().take(pa.array(owner)), pa.array((found - begins[owner]).astype(np.int32))],
            names=["set_a", "set_b", "offset"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                size += batch.column(4).nbytes // 8
            if size >= INDEX_WORDS:
                table = pa.Table.from_batches(waiting)
                anchors = table["anchor"].to_numpy()
                cut = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if (anchors != anchors[-1]).any() else 0
                if cut:
                    yield from search(table.slice(0, cut))
                    waiting = table.slice(cut).to_batches()
                    size = sum(b.column(4).nbytes for b in waiting) // 8
        if waiting:
            yield from search(pa.Table.from_batches(waiting))

    return run


def _keep(window: int):
    """Per text: number of words, how many go, and the digest of what stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, copies in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                words = text.encode().split()
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                if copies > 1:
                    starts = range(max(0, len(words) - window + 1))
                at = np.array(starts or [], dtype=np.int64)
                np.add.at(gone, at, 1)
                np.add.at(gone, at + window, -1)
                stay = [w for w, g in zip(words, np.cumsum(gone[:-1]), strict=True) if not g]
                out.append((len(words), len(words) - len(stay), b" ".join(stay).decode()))
            n, removed, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["text_key", "n_words", "n_removed", "kept_text"],
            )

    return run


def cut_texts(docs: DataFrame, window: int) -> DataFrame:
    """What stays of each distinct text that may lose words: ``(text_key, n_words, n_removed, kept_text)``.

    ``text_key`` is the text's ``xxhash64``.
    """
    key = F.xxhash64("text").alias("text_key")
    given = docs.where("text is not null")
    anchors = write_and_read(given.select(key, "text").mapInArrow(_anchors(window), "text_key bigint, anchor bigint"), "anchors")
    twice = write_and_read(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchor_counts")
    # Each stands for at least INDEX_WORDS words of text, so they are few.
    common = twice.where(F.col("n") > INDEX_WORDS // window).select("anchor").collect()
    common = np.array([r.anchor for r in common], dtype=np.int64).view(np.uint64)
    # One entry per anchor of one text: never longer than the text.
    mine = anchors.join(twice.select("anchor"), "anchor").groupBy("text_key").agg(F.collect_set("anchor").alias("anchors"))
    texts = given.groupBy(key).agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    texts = write_and_read(texts.join(mine, "text_key"), "texts")
    segments = texts.select("text_key", "text", "anchors").mapInArrow(_cut(window, common), "text_key bigint, start int, anchor bigint, passage string")
    segments = segments.withColumns({"set_a": F.xxhash64(F.lit(1), "passage"), "set_b": F.xxhash64(F.lit(2), "passage")})
    distinct = segments.groupBy("anchor", "set_a", "set_b").agg(F.count("*").alias("copies"), F.first("passage").alias("passage"))
    shards = distinct.repartition("anchor").sortWithinPartitions("anchor")
    found = shards.mapInArrow(_search(window), "set_a bigint, set_b bigint, offset int")
    found = write_and_read(found.groupBy("set_a", "set_b").agg(F.collect_list("offset").alias("offsets")), "repeats")
    places = segments.select("text_key", "start", "set_a", "set_b").join(found, ["set_a", "set_b"])
    places = places.select("text_key", F.transform("offsets", lambda o: F.col("start") + o).alias("starts"))
    if len(common):
        windows = texts.select("text_key", "text").mapInArrow(_windows(window, common), "text_key bigint, start int, window_a bigint, window_b bigint")
        again = windows.groupBy("window_a", "window_b").agg(F.count("*").alias("n")).where("n > 1").select("window_a", "window_b")
        places = places.union(windows.join(again, ["window_a", "window_b"]).select("text_key", F.array("start").alias("starts")))
    places = places.groupBy("text_key").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    cut = texts.join(places, "text_key", "left").select("text_key", "text", "starts", "copies")
    return cut.mapInArrow(_keep(window), "text_key bigint, n_words bigint, n_removed bigint, kept_text string")


def remove_repeated_passages(docs: DataFrame, window: int = 35, digest: bool = False) -> DataFrame:
    """Cut every word covered by a window of ``window`` words that also starts anywhere else.

    Returns ``(doc_id, n_words, n_removed, kept_text)``, one row per row of ``docs``; kept words are joined by one
    space.  Windows are judged on the input, within and across documents.  A null text has no words and an empty
    result.  Rows that repeat a document count as other places, so all of its windows go.  With ``digest``, the last
    column is ``kept_sha256`` instead, and kept texts are not moved.
    """
    def last(text: Column) -> Column:
        return F.sha2(text, 256).alias("kept_sha256") if digest else text.alias("kept_text")

    name = "kept_sha256" if digest else "kept_text"
    cut = cut_texts(docs, window).select("text_key", "n_removed", last(F.col("kept_text")).alias("kept"))
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key"), words.alias("words"))
    rows = rows.select("doc_id", "text_key", F.size("words").cast("bigint").alias("n_words"), last(F.array_join("words", " ")).alias("whole"))
    out = rows.join(cut, "text_key", "left")
    return out.select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("bigint")).alias("n_removed"), F.coalesce("kept", "whole").alias(name))
