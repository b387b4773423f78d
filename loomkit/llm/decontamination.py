"""Benchmark passages inside training texts: shared word pairs, then Smith-Waterman alignment.

A passage is aligned with an item where enough of the item's word pairs lie
close together.  A pair is two words of which at most one word apart; it also
counts when the text changed, added or dropped the word between them.

Enough follows from the least score.  An alignment with ``m`` equal words and
``e`` changed, added or missing ones scores ``2m - e``, so a score of at least
``2sL`` for an item of ``L`` words allows ``e <= 2m - 2sL``.  At most half as
many of the ``m - 1`` steps between equal words hold two or more edits, which
leaves ``sL - 1`` steps that are pairs.  No passage that scores enough is
passed over, however its edits are spread or however often the texts hold it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.wordhash import hash_words, mix

LEAST_WORDS = 5
COMMON = 8
BLOCK_BYTES = 16 << 20
MATCH, MISMATCH, GAP = 2, -1, 1


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and the passage position after its end."""
    steps = GAP * np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, dtype=np.int64), 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] - GAP)
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps) - steps, 0)
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
        above = row
    return best, end


def _item_words(texts: list[str]) -> list[np.ndarray]:
    out = []
    for words in hash_words(pa.array(texts, pa.string()), lower=True, punctuation=False):
        out += [words.hashes[words.starts[i] : words.starts[i + 1]] for i in range(len(words))]
    return out


def _pairs(hashes: np.ndarray, apart: int) -> np.ndarray:
    """Hash of every word with the one ``apart`` places on; the distance itself is no part of it."""
    return mix(hashes[:-apart] * np.uint64(3) + hashes[apart:])


@dataclass
class PairIndex:
    """Items by their word pairs: pair ``keys[i]`` occurs in ``items[starts[i]:starts[i + 1]]``.

    A leak of an item has ``need`` of its pairs within ``reach`` words.
    """

    words: list[np.ndarray]
    ids: list[int]
    least: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    need: np.ndarray
    reach: np.ndarray
    table: np.ndarray


def index_pairs(words: list[np.ndarray], ids: list[int], min_score: float) -> PairIndex:
    """Index the items' pairs, without those that many items share as far as the rest still shows every leak."""
    sizes = np.array([len(w) for w in words])
    least = min_score * MATCH * sizes
    need = np.maximum(1, np.ceil(least / 2 - 1e-9).astype(np.int64) - 1)
    pairs = [Counter(np.concatenate([_pairs(w, 1), _pairs(w, 2)]).tolist()) for w in words]
    shared = Counter(key for item in pairs for key in item)
    keys, items = [], []
    for item, found in enumerate(pairs):
        spare = need[item] // 2
        for key in sorted(found, key=lambda k: (-shared[k], k)):
            # A pair left out takes at most its own occurrences from a leak.
            if shared[key] > COMMON and found[key] <= spare:
                spare -= found[key]
                need[item] -= found[key]
            else:
                keys.append(key)
                items.append(item)
    keys, items = np.array(keys, np.uint64), np.array(items, np.int64)
    order = np.lexsort((items, keys))
    unique, starts = np.unique(keys[order], return_index=True)
    # A small table of the hashes' top bits rules out nearly all positions at once.
    table = np.zeros(1 << 20, dtype=bool)
    table[unique >> np.uint64(44)] = True
    reach = 3 * sizes - np.floor(least).astype(np.int64) + 1
    return PairIndex(words, ids, least, unique, np.append(starts, len(keys)), items[order], need, reach, table)


def _hits(hashes: np.ndarray, index: PairIndex) -> tuple[np.ndarray, np.ndarray]:
    """Items and the positions where one of their pairs starts, in order and each once."""
    found = []
    for apart in (1, 2):
        if len(hashes) <= apart:
            continue
        pairs = _pairs(hashes, apart)
        at = np.flatnonzero(index.table[pairs >> np.uint64(44)])
        which = np.minimum(np.searchsorted(index.keys, pairs[at]), len(index.keys) - 1)
        same = index.keys[which] == pairs[at]
        at, which = at[same], which[same]
        n = index.starts[which + 1] - index.starts[which]
        entry = np.repeat(index.starts[which] - np.cumsum(n) + n, n) + np.arange(n.sum())
        found.append(index.items[entry] * len(hashes) + np.repeat(at, n))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.divmod(np.unique(np.concatenate(found)), len(hashes))


def _align_hits(index: PairIndex):
    def spans(hashes: np.ndarray, starts: np.ndarray) -> dict[tuple[int, int], list[list[int]]]:
        """Stretches of text to align, by row and item."""
        items, at = _hits(hashes, index)
        rows = np.searchsorted(starts, at, "right") - 1
        last = np.arange(len(at)) + index.need[items] - 1
        first = np.flatnonzero(last < len(at))
        last = last[first]
        close = (items[first] == items[last]) & (rows[first] == rows[last]) & (at[last] - at[first] < index.reach[items[first]])
        first, last = first[close], last[close]
        item, row = items[first], rows[first]
        low = np.maximum(starts[row], at[last] - index.reach[item])
        high = np.minimum(starts[row + 1], at[first] + index.reach[item] + 2)
        out: dict[tuple[int, int], list[list[int]]] = {}
        for key_row, key_item, begin, end in zip(row.tolist(), item.tolist(), low.tolist(), high.tolist(), strict=True):
            mine = out.setdefault((key_row, key_item), [])
            if mine and begin <= mine[-1][1]:
                mine[-1][1] = max(mine[-1][1], end)
            else:
                mine.append([begin, end])
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for words in hash_words(batch.column(1), lower=True, punctuation=False):
                for (row, item), stretches in spans(words.hashes, words.starts).items():
                    scored = [(align(index.words[item], words.hashes[low:high]), low) for low, high in stretches]
                    (best, end), low = max(scored, key=lambda s: (s[0][0], -s[1]))
                    if best >= index.least[item]:
                        score = best / (MATCH * len(index.words[item]))
                        out.append((batch.column(0)[words.first + row].as_py(), index.ids[item], score, low + end - int(words.starts[row])))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "item_id", "score", "end_word"]
            )

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item: ``(doc_id, item_id, score, end_word)``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are ignored.
    ``score`` is the alignment score over that of a perfect copy; ``end_word`` counts the document's words up to the
    passage's end.  Words are compared in lower case (A-Z) without ASCII punctuation.  Null texts match nothing, and
    items under ``LEAST_WORDS`` words are too short to tell a copy from chance.  Repeated items are each reported.
    The benchmark is taken in blocks of about ``BLOCK_BYTES``, one pass over ``docs`` each.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("bigint"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    out = spark.createDataFrame([], "doc_id bigint, item_id bigint, score double, end_word bigint")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        long = [(w, r.item_id) for w, r in zip(_item_words([r.text for r in rows]), rows, strict=True) if len(w) >= LEAST_WORDS]
        if not long:
            continue
        words, ids = map(list, zip(*long, strict=True))
        run = _align_hits(index_pairs(words, ids, min_score))
        found = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, out.schema)
        out = found if blocks == 1 else out.union(found)
    return out


def drop_leaking(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item; rows with a null ``doc_id`` stay."""
    leaking = benchmark_leaks(docs, benchmark, min_score).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)
