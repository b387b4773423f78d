"""Find stretches of a text that repeat a few words over and over, and collapse them to one round.

A run is a stretch of words with smallest period ``q`` that no neighbouring
word extends.  Runs are found through squares (a block of words followed by
itself) with an enhanced suffix array, without building tree nodes:

* the suffixes that share exactly their first ``d`` words form an interval of
  the suffix array; if two of them start ``d`` words apart, a square begins at
  the first, and it can't be moved one word to the right;
* only suffixes outside an interval's largest child look for such a partner,
  by its rank, so the work stays near ``n log n``;
* every run has one such square at its end; moved left word by word, it covers
  the run.

The texts of a batch share one suffix array in which words of different texts
differ.  Texts in which no five consecutive words occur twice can't hold a run
of ``MIN_WORDS`` words and ``MIN_ROUNDS`` rounds, and skip it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.wordhash import Words, hash_runs, hash_words, mix

MIN_WORDS = 6
MIN_ROUNDS = 4
BLOCK = 1 << 21
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges ``[begin, end)``, and the number of the range of each."""
    sizes = end - begin
    owner = np.repeat(np.arange(len(begin)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[owner], owner


def _doubled_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Rank of every suffix by its first 1, 2, 4, ... words, until all ranks differ; a -1 stands behind the last word."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    new = np.r_[True, codes[order][1:] != codes[order][:-1]]
    rank = np.full(n + 1, -1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, width = [rank], 1
    open_ = order[~(new & np.r_[new[1:], True])]
    while len(open_):
        first, second = rank[open_], rank[np.minimum(open_ + width, n)]
        order = np.lexsort((second, first))
        open_, first, second = open_[order], first[order], second[order]
        group = np.r_[True, first[1:] != first[:-1]]
        new = group | np.r_[True, second[1:] != second[:-1]]
        at = np.arange(len(open_))
        rank = rank.copy()
        rank[open_] = first + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        levels.append(rank)
        open_, width = open_[~(new & np.r_[new[1:], True])], 2 * width
    return levels


def _shared_lengths(suffixes: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Number of words that each suffix shares with the one before it in the array."""
    shared = np.zeros(len(suffixes), dtype=np.int64)
    at = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    left, right = suffixes[at - 1], suffixes[at]
    for k in reversed(range(len(levels))):
        step = np.where(levels[k][left] == levels[k][right], 1 << k, 0)
        left, right = left + step, right + step
    shared[at] = left - suffixes[at - 1]
    return shared


def _children(shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """Children of all intervals but each one's largest: ``(begin, end, interval's begin, interval's end, depth)``."""
    depths = shared.tolist()
    n = len(depths)
    before, after, outer, last = [0] * n, [n] * n, [0] * n, [True] * n
    stack: list[int] = []
    for k, d in enumerate(depths):
        while stack and depths[stack[-1]] > d:
            after[stack.pop()] = k
        if stack:
            top = before[k] = stack[-1]
            if depths[top] == d:
                last[top], outer[k] = False, outer[top]
            else:
                outer[k] = top
        stack.append(k)
    k = np.flatnonzero(shared)
    ends = k[np.array(last, dtype=bool)[k]]
    after_, outer_ = np.array(after), np.array(outer)
    owner = np.r_[k, ends]
    begin, end = np.r_[np.array(before)[k], ends], np.r_[k, after_[ends]]
    low, high = outer_[owner], after_[owner]
    order = np.lexsort((end - begin, high, low))
    begin, end, low, high, depth = (x[order] for x in (begin, end, low, high, shared[owner]))
    small = np.r_[(low[1:] == low[:-1]) & (high[1:] == high[:-1]), False] if len(low) else np.zeros(0, dtype=bool)
    return begin[small], end[small], low[small], high[small], depth[small]


def _last_squares(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """End and period of every block that stands ``MIN_ROUNDS`` times in a row and can't be moved right."""
    levels = _doubled_ranks(codes)
    n, rank = len(codes), levels[-1]
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank[:n]] = np.arange(n)
    begin, end, low, high, depth = _children(_shared_lengths(suffixes, levels))
    cuts = np.searchsorted(np.cumsum(end - begin), np.arange(0, (end - begin).sum() + BLOCK, BLOCK), "right")
    ends, periods = [], []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        place, owner = _ranges(begin[a:b], end[a:b])
        d, lo, hi = depth[a:b][owner], low[a:b][owner], high[a:b][owner]
        for first in (suffixes[place], suffixes[place] - d):
            good = (first >= (MIN_ROUNDS - 2) * d) & (first + d < n)
            i, q, x, y = first[good], d[good], lo[good], hi[good]
            for k in (1, 0, *range(-1, 1 - MIN_ROUNDS, -1)):
                inside = rank[i + k * q]
                good = (inside >= x) & (inside < y)
                i, q, x, y = i[good], q[good], x[good], y[good]
            behind = i + 2 * q
            branches = (behind >= n) | (codes[np.minimum(behind, n - 1)] != codes[i + q])
            ends.append(behind[branches])
            periods.append(q[branches])
    if not ends:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    found = np.unique(np.stack([np.concatenate(ends), np.concatenate(periods)], axis=1), axis=0)
    return found[:, 0], found[:, 1]


def _extend(codes: np.ndarray, start: int, period: int) -> int:
    """Move ``start`` left as long as words ``period`` apart are equal."""
    width = 64
    while start:
        begin = max(0, start - width)
        differ = np.flatnonzero(codes[begin:start] != codes[begin + period : start + period])
        if len(differ):
            return begin + int(differ[-1]) + 1
        start, width = begin, 2 * width
    return 0


def runs_of(codes: np.ndarray) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs of ``codes``, by start and period."""
    found = []
    last_end, reach = -1, 0
    for end, period in zip(*(x.tolist() for x in _last_squares(codes)), strict=True):
        if end != last_end:
            last_end, reach = end, 0
        if 2 * period <= reach:  # several rounds of a shorter period, already found
            continue
        start = _extend(codes, end - MIN_ROUNDS * period, period)
        reach = end - start
        if reach >= MIN_WORDS:
            found.append((start, reach, period))
    return np.array(sorted((s, p, length) for s, length, p in found), dtype=np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _batch_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number of every run, and its row ``(start, length, period)`` counted over the words of all texts."""
    text = np.repeat(np.arange(len(words)), np.diff(words.starts))
    own = mix(text.astype(np.uint64) + np.uint64(1))
    windows = hash_runs(words.hashes, MIN_WORDS - 1)
    inside = np.flatnonzero(text[: len(windows)] == text[MIN_WORDS - 2 :]) if len(windows) else np.zeros(0, dtype=np.int64)
    keys = windows[inside] ^ own[inside]
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order][1:] == keys[order][:-1]) + 1
    chosen = np.unique(text[inside[order[again]]])
    places, _ = _ranges(words.starts[chosen], words.starts[chosen + 1])
    if not len(places):
        return np.zeros(0, dtype=np.int64), np.zeros((0, 3), dtype=np.int64)
    # Texts stand in order, so runs keep theirs when positions are carried back to the batch.
    runs = runs_of(words.hashes[places] ^ own[places])
    runs[:, 0] = places[runs[:, 0]]
    return text[runs[:, 0]], runs


def _collapse(words: Words, runs: np.ndarray) -> pa.Array:
    """The words of each text joined by one space, without those after the first round of a run."""
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    text = np.searchsorted(words.starts, kept, "right") - 1
    begin, end = words.begin[kept], words.end[kept]
    joined = np.r_[text[1:] == text[:-1], False] if len(kept) else np.zeros(0, dtype=bool)
    data = np.r_[words.data, np.uint8(0)]
    data[end[joined]] = 0x20  # a separator follows every word but a text's last
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[begin] += 1
    edges[end + joined] -= 1
    taken = data[np.cumsum(edges, dtype=np.int8)[:-1] > 0]
    sizes = np.bincount(text, weights=end - begin + joined, minlength=len(words)).astype(np.int64)
    offsets = np.r_[0, np.cumsum(sizes)]
    return pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(taken)).cast(pa.string())


def _search(rows: DataFrame) -> DataFrame:
    """Turn ``(row, text)`` into ``(row, runs, collapsed)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1)):
                text, runs = _batch_runs(words)
                own = np.stack([runs[:, 0] - words.starts[text], runs[:, 1], runs[:, 2]])
                fields = pa.StructArray.from_arrays([pa.array(x) for x in own], fields=list(RUNS.value_type))
                found = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(words) + 1)), pa.int32()), fields)
                row = batch.column(0).slice(words.first, len(words))
                yield pa.RecordBatch.from_arrays([row, found, _collapse(words, runs)], names=["row", "runs", "collapsed"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs of every row of ``docs``: ``(doc_id, runs, collapsed)``.

    ``runs`` holds start (a word's number, from 0), length and period in words, by start and period.
    ``collapsed`` joins by one space the words that are in no run or in the first round of all their runs.
    A null text has no words; null and repeated ids, and other columns, make no difference.
    """
    return _search(docs.select(F.col("doc_id").alias("row"), "text")).withColumnRenamed("row", "doc_id")


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with every run cut to its first round; texts without a run, and all other columns, stay as they are."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = _search(docs.select(row.alias("row"), "text"))
    text = F.when(F.size("runs") > 0, F.col("collapsed")).otherwise(F.col("row.text")).alias("text")
    return found.select(*[text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def summarise_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the smaller period.
    """
    found = find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    out = found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    start, length, period = -F.col("longest.back"), F.col("longest.length"), -F.col("longest.period")
    exponent = F.floor(1000 * length / period)
    return out.select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
