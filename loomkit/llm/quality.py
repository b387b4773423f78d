"""Text quality by compression with dictionaries of good and of bad text.

A text compresses better with a zstandard dictionary trained on texts like it.
The difference between its two compressed sizes, relative to their sum, tells
which side it resembles; a logistic regression on labelled texts turns that
one number into a probability.  Texts are compressed in short blocks, each on
its own: in a long block a text would match its own earlier words and hide
what the dictionaries know.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.samples import fit_logistic, held_out, labelled_sample, logistic

SAMPLE_DOCUMENTS = 4_000
DICTIONARY_BYTES = 32 << 10
BLOCK_BYTES = 256
LEVEL = 3
FOLDS = 4


@dataclass
class QualityModel:
    """Two dictionaries and the calibration: intercept and slope."""

    good: bytes
    bad: bytes
    weights: np.ndarray


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """Dictionary trained on all blocks of the texts; too few to train on serve as they are."""
    blocks = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES]


def _packer(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Compressor whose output holds as little as possible beside the packed text."""
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    bare = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False
    )
    return zstandard.ZstdCompressor(dict_data=known, compression_params=bare)


def size_differences(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """For each text, how much smaller ``good`` makes it than ``bad``, from -1 to 1; 0 for empty texts."""
    if not good or not bad:
        return np.zeros(len(texts))
    packers = _packer(good), _packer(bad)
    out = np.zeros(len(texts))
    for i, blocks in enumerate(map(_blocks, texts)):
        with_good, with_bad = (sum(len(p.compress(b)) for b in blocks) for p in packers)
        out[i] = (with_bad - with_good) / max(1, with_bad + with_good)
    return out


def learn_quality(docs: DataFrame, labels: DataFrame, bound: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Train the dictionaries on about ``bound`` labelled texts at most; ``labels`` has ``doc_id`` and ``quality``.

    The calibration measures each fold of the texts with dictionaries trained on the others.  Both labels count
    the same in it, so a score tells what the text shows and not how common good texts are.  Without texts of
    both labels every score is 0.5.
    """
    rows = labelled_sample(docs, labels, "quality", bound).collect()  # bounded by the sample
    rows.sort(key=lambda r: (r.draw, r.text))

    def train(fold: int | None) -> tuple[bytes, bytes]:
        good, bad = (_dictionary([r.text for r in rows if r.label == k and r.draw % FOLDS != fold]) for k in (1, 0))
        return good, bad

    good, bad = train(None)
    if not good or not bad:
        return QualityModel(good, bad, np.zeros(2))
    folds = [[r for r in rows if r.draw % FOLDS == k] for k in range(FOLDS)]
    x = np.concatenate([size_differences([r.text for r in fold], *train(k)) for k, fold in enumerate(folds)])
    y = np.array([float(r.label) for fold in folds for r in fold])
    return QualityModel(good, bad, fit_logistic(x[:, None], y, ridge=0.01, balanced=True))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row; a null text scores as an empty one, and a long text is read whole."""
    good, bad, weights = model.good, model.bad, model.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = logistic(size_differences(batch.column(1).to_pylist(), good, bad) * weights[1] + weights[0])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score all documents with a model that never saw the held-out third: ``(doc_id, held_out, score, predicted)``."""
    scored = score_quality(docs, learn_quality(docs, labels.where(~held_out(1, 3))))
    return scored.select("doc_id", held_out(1, 3).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
