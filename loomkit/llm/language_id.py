"""Language identification by cross-parsing with suffix automata.

Each language has a suffix automaton of sample text: a graph that accepts
exactly the strings occurring in the sample.  A text is parsed greedily into
the longest phrases each automaton accepts.  Text of the sample's language
needs few, long phrases.  A phrase costs the bits that name its place in the
sample and its length, so a longer sample has no advantage from offering longer
phrases; the language with the fewest bits per byte wins.

All texts of a batch are parsed side by side, in pieces of ``PIECE`` bytes:
one array step moves every piece on by one byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.llm.samples import held_out

SAMPLE_TEXTS = 300
SAMPLE_CHARS = 200
PIECE = 512
CHUNK_BYTES = 1 << 22
# A phrase's bits besides its place: about those of one letter, so that a tiny sample is no cheap way to spell a text.
PHRASE_BITS = 6

# Lower-case letters keep their bytes, so do those of other scripts; all other ASCII counts as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


@dataclass
class LanguageModel:
    """Languages with their automata, flattened to ``state * width + symbol``, and each byte's symbol; 0 is an unseen one.

    ``bits`` is the cost of a phrase by language.
    """

    names: list[str]
    symbols: np.ndarray
    tables: list[np.ndarray]
    bits: np.ndarray


def suffix_automaton(codes: list[int], symbols: int) -> np.ndarray:
    """Transition table ``[state, symbol]`` of the automaton of all substrings; state 0 is the start, 0 means none."""
    step: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for c in codes:
        new, p = len(step), last
        step.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if longest[p] + 1 == longest[q]:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.zeros((len(step), symbols), dtype=np.int32)
    for state, moves in enumerate(step):
        for c, to in moves.items():
            table[state, c] = to
    return table


def learn_languages(docs: DataFrame) -> LanguageModel:
    """One automaton per value of ``lang``, from excerpts of ``SAMPLE_TEXTS`` texts each.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows with a null in any of them or an empty text teach nothing.
    Only ids take part in drawing the sample.  A language whose excerpts hold no letter is left out.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = docs.where("doc_id is not null and lang is not null and text is not null and text <> ''")
    drawn = rows.select("lang", "doc_id").withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_TEXTS)
    # SAMPLE_TEXTS ids per language.
    drawn = rows.join(F.broadcast(drawn.select("doc_id").distinct()), "doc_id")
    middle = F.greatest(F.lit(1), (F.length("text") / 2).cast("int") - SAMPLE_CHARS // 2)
    excerpts = drawn.select("lang", F.substring("text", middle, F.lit(SAMPLE_CHARS)).alias("text")).where(F.col("text").rlike(r"\p{L}")).distinct().collect()
    samples: dict[str, list[str]] = {}
    for r in sorted(excerpts):
        samples.setdefault(r.lang, []).append(r.text)
    joined = {lang: _FOLD[np.frombuffer("\n".join(texts).encode(), np.uint8)] for lang, texts in samples.items()}
    seen = np.zeros(256, dtype=bool)
    for text in joined.values():
        seen[text] = True
    width = int(seen.sum()) + 1
    symbols = np.where(seen, np.cumsum(seen), 0).astype(np.int32)
    tables = [suffix_automaton(symbols[t].tolist(), width).ravel() * np.int32(width) for t in joined.values()]
    bits = np.array([np.log2(len(t)) + PHRASE_BITS for t in joined.values()])
    return LanguageModel(list(joined), symbols[_FOLD], tables, bits)


def _phrases(pieces: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Greedy phrases per column of ``pieces``; -1 pads the end."""
    state = np.zeros(pieces.shape[1], dtype=np.int32)
    count = np.ones(pieces.shape[1], dtype=np.int32)
    for symbols in pieces:
        live = symbols >= 0
        to = table[state + np.maximum(symbols, 0)]
        stuck = (to == 0) & live
        count += stuck
        to[stuck] = table[symbols[stuck]]
        state = to
    return count


def _parse(model: LanguageModel):
    names, codes, packed = model.names, model.symbols, model.tables

    def predict(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.diff(bounds)
        per_row = np.maximum(1, -(-lengths // PIECE))
        rows = np.repeat(np.arange(len(lengths)), per_row)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
        begin = bounds[:-1][rows] + nth * PIECE
        size = np.minimum(PIECE, bounds[1:][rows] - begin)
        at = np.arange(PIECE)[:, None]
        padded = np.append(codes[data], np.int32(-1))
        pieces = padded[np.where(at < size, begin + at, len(data))]
        counts = np.array([np.bincount(rows, _phrases(pieces, t)) for t in packed])
        # The last phrase of a piece is cut short by its end and counts half.
        rates = (counts - per_row / 2) * model.bits[:, None] / np.maximum(lengths, 1)
        best = rates.argmin(axis=0)
        first = rates.min(axis=0)
        rest = np.partition(rates, 1, axis=0)[1] if len(packed) > 1 else np.full(len(first), np.inf)
        return best, 1 - first / (first + rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
            row = 0
            while row < len(texts):
                stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
                stop = min(stop, len(texts))
                best, score = predict(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
                langs = pa.array([names[b] for b in best])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row), batch.column(2).slice(row, stop - row), langs, pa.array(score)],
                    names=["doc_id", "has_letter", "lang_pred", "score"],
                )
                row = stop

    return run


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row.

    ``score`` runs from 0.5 (two languages fit equally well) to 1.  Texts that are null or have no letter, and
    all texts if no language was learned, get ``und`` and score 0.  Ties go to the language first in the alphabet.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    )
    if not model.names:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    found = rows.select("doc_id", "text", "has_letter").mapInArrow(_parse(model), "doc_id bigint, has_letter boolean, lang_pred string, score double")
    return found.select(
        "doc_id",
        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
    )


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict all documents' languages from labels outside the held-out fifth: ``(doc_id, held_out, lang_pred, score)``."""
    model = learn_languages(docs.where(~held_out(0, 5)))
    return predict_languages(docs, model).select("doc_id", held_out(0, 5).alias("held_out"), "lang_pred", "score")
