"""Vectorised word hashing over Arrow string columns.

Words are maximal runs of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  A word's hash is a polynomial over its UTF-8
bytes modulo 2**64, so all words of a batch are hashed by a few array
operations instead of one Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# ASCII without letters and digits.
_PUNCTUATION = _SEPARATORS.copy()
_PUNCTUATION[:128] = [not chr(c).isalnum() for c in range(128)]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


@dataclass
class Words:
    """Hashed words of consecutive rows: row ``first + i`` owns ``hashes[starts[i]:starts[i + 1]]``.

    ``begin`` and ``end`` are each word's byte span in ``data``.
    """

    first: int
    hashes: np.ndarray
    starts: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def hash_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False, punctuation: bool = True) -> Iterator[Words]:
    """Hash the words of a string column, some rows at a time; nulls count as empty.

    ``lower`` maps A-Z to a-z first; without ``punctuation``, ASCII punctuation
    separates words instead of belonging to them.  Memory stays near twenty times
    ``CHUNK_BYTES``, or twenty times the longest text where that is larger.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    separators = _SEPARATORS if punctuation else _PUNCTUATION
    row, forward, back = 0, _powers(_BASE, 0), _powers(_BASE_INVERSE, 0)
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        part = data[offsets[row] : offsets[stop]]
        bounds = offsets[row : stop + 1] - offsets[row]
        if len(forward) < len(part):
            forward, back = _powers(_BASE, len(part)), _powers(_BASE_INVERSE, len(part))
        inside = ~separators[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = bounds[:-1][bounds[:-1] < len(part)]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * forward[: len(part)], out=sums[1:])
        hashes = mix((sums[end] - sums[begin]) * back[begin])
        yield Words(row, hashes, np.searchsorted(begin, bounds), begin, end, part)
        row = stop


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries, by start; shorter inputs give none."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[length:] - sums[:n]) * _powers(_BASE_INVERSE, n))
