"""Hashes of words and of word windows, computed for whole Arrow text columns at once.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashing works on the UTF-8 bytes with NumPy, without a Python object per word.
Memory follows ``CHUNK_BYTES`` or the longest single text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
CHUNK_BYTES = 1 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (every input bit affects every output bit)."""
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=_U))
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, _U)
        p[0] = 1
        out.append(np.cumprod(p, dtype=_U))
    return out[0], out[1]


class Words:
    """The words of a run of texts: ``hashes``, byte ``starts`` and ``ends`` in ``data``, and
    ``offsets``, where the words of text i are ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, bounds = utf8(texts)
        self.data, self.bounds = data, bounds
        n = len(data)
        if n == 0:
            self.hashes = np.zeros(0, _U)
            self.starts = self.ends = np.zeros(0, np.int64)
            self.offsets = np.zeros(len(bounds), np.int64)
            return
        inside = ~_IS_SPACE[data]
        first = np.zeros(n + 1, bool)
        first[bounds] = True  # a text border also parts two words
        before = np.empty(n, bool)
        before[0] = False
        before[1:] = inside[:-1]
        self.starts = np.flatnonzero(inside & (~before | first[:n]))
        after = np.empty(n, bool)
        after[-1] = False
        after[:-1] = inside[1:]
        self.ends = np.flatnonzero(inside & (~after | first[1:])) + 1
        power, inverse = _powers(max(CHUNK_BYTES, 1 << (n - 1).bit_length()))
        sums = np.empty(n + 1, _U)
        sums[0] = 0
        np.cumsum((_LOWER_VALUE if lower else _BYTE_VALUE)[data] * power[:n], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])
        self.offsets = np.searchsorted(self.starts, bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``size`` consecutive words inside one text, and each window's first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, _U), np.zeros(0, np.int64)
        stop = np.repeat(self.offsets[1:], np.diff(self.offsets))
        at = np.flatnonzero(np.arange(n) + size <= stop[:n])
        return _joined(self.hashes, n, size)[at], at

    def anchors(self, size: int, inner: int) -> np.ndarray:
        """For each window of ``size`` words, the least hash of the ``inner`` words' windows inside it."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, _U)
        small = _joined(self.hashes, len(self.hashes) - inner + 1, inner)
        least = small[:n].copy()
        for k in range(1, size - inner + 1):
            np.minimum(least, small[k:n + k], out=least)
        return least[self.windows(size)[1]]

    def whole(self, i: int) -> np.ndarray:
        """The hash of all words of text i as one sequence (for texts shorter than a window)."""
        h = self.hashes[self.offsets[i]:self.offsets[i + 1]]
        return _joined(h, 1, len(h)) ^ _U(len(h))


def _joined(h: np.ndarray, n: int, size: int) -> np.ndarray:
    out = h[:n].copy()
    for k in range(1, size):
        out = out * _U(_BASE) + h[k:n + k]
    return mix(out)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the border before, between and after its texts (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, to be sent to Python in batches of at most ``BATCH_BYTES`` or one row. That holds for the
    whole session, unless it has a limit of its own."""
    settings = texts.sparkSession.conf
    if settings.get(BATCH_SETTING, None) is None:
        settings.set(BATCH_SETTING, BATCH_BYTES)
    return texts


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text comes alone."""
    for batch in batches:
        _, bounds = utf8(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
