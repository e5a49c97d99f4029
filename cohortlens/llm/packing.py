"""Packing of documents into training sequences by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are the powers of two of its token count,
largest first; whole multiples of the longest sequence come before them. Every piece is a sequence
of its own, so no sequence crosses documents and none needs padding: a batch takes sequences of one
length (the ``length`` column is the bucket).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import chunks

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"
MARK = "\x01"
BATCH_BYTES = 8 << 20  # larger batches repeat more of their words


class WordTokenizer:
    """Token ids of texts, from a tokenizer that drops white space and never joins across it.

    Such a tokenizer gives a text the ids of its words in order, so each distinct word is encoded
    once and kept. The kept words are bounded by ``max_words``; beyond it they are forgotten.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer
        self.encode = Tokenizer.from_file(path).encode_batch_fast
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.stops = np.zeros(1 << 16, np.int64)  # word k has ids[stops[k]:stops[k + 1]]

    def _learn(self, words: list[str]) -> None:
        """Encode many words in one text, with a mark between them that has one id of its own."""
        plain = [w for w in words if MARK not in w]
        joined = [f" {MARK} ".join(plain[i:i + 1000]) + f" {MARK}" for i in range(0, len(plain), 1000)]
        odd = [w for w in words if MARK in w]
        mark = self.encode([MARK], add_special_tokens=False)[0].ids
        if len(mark) != 1:
            raise ValueError("the tokenizer needs one id for the mark between words")
        parts = [np.asarray(e.ids, np.uint32) for e in self.encode(joined, add_special_tokens=False)]
        found = np.concatenate([np.zeros(0, np.uint32), *parts])
        ends = np.flatnonzero(found == mark[0])
        lengths = np.diff(ends, prepend=-1) - 1
        more = [np.asarray(e.ids, np.uint32) for e in self.encode(odd, add_special_tokens=False)]
        lengths = np.concatenate([lengths, np.fromiter(map(len, more), np.int64, len(more))])
        new = np.concatenate([found[found != mark[0]], *more])
        n = len(self.known)
        while n + len(words) >= len(self.stops):
            self.stops = np.concatenate([self.stops, np.zeros_like(self.stops)])
        while self.stops[n] + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.stops[n]:self.stops[n] + len(new)] = new
        self.stops[n + 1:n + 1 + len(words)] = self.stops[n] + np.cumsum(lengths)
        self.known.update(zip(plain + odd, range(n, n + len(words)), strict=True))

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with ``end_id`` after each text, and the number of ids per text."""
        if len(self.known) > self.max_words:
            self._forget()
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, distinct))
        if None in found:
            fresh = [i for i, k in enumerate(found) if k is None]
            self._learn([distinct[i] for i in fresh])
            for i in fresh:
                found[i] = self.known[distinct[i]]
        at = np.array(found, np.int64)
        word = at[words.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
        begin, size = self.stops[word], self.stops[word + 1] - self.stops[word]
        per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        last = np.cumsum(per_text)
        tokens = np.concatenate([[0], np.cumsum(size)])
        counts = tokens[last] - tokens[last - per_text]
        flat = np.repeat(begin - tokens[:-1], size) + np.arange(tokens[-1])
        out = np.full(tokens[-1] + len(texts), end_id, np.uint32)
        out[np.arange(tokens[-1]) + np.repeat(np.arange(len(texts)), counts)] = self.ids[flat]
        return out, counts + 1


def binary_lengths(counts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece lengths of each count, largest first, and the index of the count they belong to."""
    powers = longest >> np.arange(longest.bit_length())
    times = (counts[:, None] & powers) > 0
    times = times.astype(np.int64)
    times[:, 0] = counts // longest
    return (np.repeat(np.tile(powers, len(counts)), times.ravel()),
            np.repeat(np.arange(len(counts)), times.sum(axis=1)))


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, longest: int = 4096) -> DataFrame:
    """One row per sequence: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``end_id`` closes every document. A null or empty text is that id alone. Repeated rows are
    packed again, other columns are ignored, and an empty table gives an empty result. ``longest``
    is a power of two; a document of any length is cut into as many pieces as it needs.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in chunks(batches, size=BATCH_BYTES):
            ids, counts = tokenizer(batch.column("text"), end_id)
            length, owner = binary_lengths(counts, longest)
            stops = np.concatenate([[0], np.cumsum(length)])
            start = stops[:-1] - (np.cumsum(counts) - counts)[owner]
            data = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(length), [None, pa.py_buffer(stops * 4), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(start), pa.array(length),
                 data.cast(pa.binary()), pa.array(counts[owner])],
                ["doc_id", "start", "length", "ids", "doc_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)
    return rows.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so later tasks find the words of earlier ones."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]
