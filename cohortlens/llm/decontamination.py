"""Search for benchmark items inside training documents.

Every window of a document that is as long as an item is fingerprinted with SimHash over its words; a
document shorter than the item is one window as a whole.
The fingerprints of the items are indexed in blocks of bits: two fingerprints that differ in at most
``RADIUS`` bits differ in at most one bit of some block, so looking up each block and its one-bit
neighbours finds every item within the radius. A candidate counts only if the shingles of window and
item, weighted by how often they occur, are similar enough.

Only windows that hold enough shingles of the items to reach that similarity are fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import Words, chunks, in_small_batches
from cohortlens.session import materialize

SHINGLE = 5
BLOCKS = 8
RADIUS = 2 * BLOCKS - 1
SPAN = 8192  # words fingerprinted at once
MATCHES = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def simhash(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """64-bit SimHash of the ``size`` words from each of the ``starts``; every word weighs one."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[starts + size] - sums[starts]) > size, axis=1)


class ItemsOfOneSize:
    """The items of ``size`` words: fingerprints, their block index and their weighted shingles."""

    def __init__(self, size: int, ids: list[int], words: list[np.ndarray], shingles: list[np.ndarray]):
        self.size, self.ids = size, ids
        self.weights = [np.unique(s, return_counts=True) for s in shingles]
        self.prints = np.concatenate([simhash(w, np.zeros(1, np.int64), size) for w in words])
        self.lookup: list[list[np.ndarray]] = []
        near = [0, *(1 << b for b in range(8))]
        for block in self.prints.T:
            table: list[list[int]] = [[] for _ in range(256)]
            for item, value in enumerate(block):
                for flip in near:
                    table[int(value) ^ flip].append(item)
            self.lookup.append([np.array(t, np.int64) for t in table])

    def candidates(self, prints: np.ndarray) -> np.ndarray:
        """All (window, item) pairs within the radius."""
        found = []
        for block, table in zip(prints.T, self.lookup, strict=True):
            for value in np.unique(block):
                items = table[value]
                if len(items):
                    at = np.flatnonzero(block == value)
                    found.append(np.column_stack([np.repeat(at, len(items)), np.tile(items, len(at))]))
        if not found:
            return np.zeros((0, 2), np.int64)
        pairs = np.unique(np.concatenate(found), axis=0)
        apart = np.bitwise_count(prints[pairs[:, 0]] ^ self.prints[pairs[:, 1]]).sum(axis=1)
        return pairs[apart <= RADIUS]

    def similarity(self, item: int, shingles: np.ndarray) -> float:
        """Sum of the smaller over sum of the larger weights of all shingles of the two."""
        theirs, weight = self.weights[item]
        ours, count = np.unique(shingles, return_counts=True)
        _, i, j = np.intersect1d(theirs, ours, assume_unique=True, return_indices=True)
        both = np.minimum(weight[i], count[j]).sum()
        return float(both / (weight.sum() + count.sum() - both))


@dataclass
class Items:
    """All items of a block of the benchmark, by size, and their shingles in order."""

    sizes: list[ItemsOfOneSize]
    shingles: np.ndarray

    @staticmethod
    def of(table: pa.Table) -> Items:
        table = table.combine_chunks()
        by_size: dict[int, list[tuple]] = {}
        every = [np.zeros(0, np.uint64)]
        for item, text in zip(table["item_id"].to_pylist(), table["text"].to_pylist(), strict=True):
            words = Words(pa.array([text], pa.string()), lower=True)
            shingles = words.windows(SHINGLE)[0]
            if len(shingles):
                by_size.setdefault(len(words.hashes), []).append((item, words.hashes, shingles))
                every.append(shingles)
        return Items([ItemsOfOneSize(size, *map(list, zip(*found, strict=True))) for size, found in sorted(by_size.items())],
                     np.unique(np.concatenate(every)))

    def matches(self, words: np.ndarray, shingles: np.ndarray, hit: np.ndarray, least: float) -> dict[int, tuple]:
        """Per item its best window in one document: (similarity, first word, number of words)."""
        best: dict[int, tuple] = {}
        hits = np.concatenate([[0], np.cumsum(hit)])
        for items in self.sizes:
            least_hits = np.ceil(least * (items.size - SHINGLE + 1) - 1e-9)
            if least_hits > hits[-1]:
                break
            size = min(items.size, len(words))
            inner = size - SHINGLE + 1
            enough = hits[inner:] - hits[:-inner] >= least_hits
            starts = np.flatnonzero(enough)
            for part in np.split(starts, np.flatnonzero(np.diff(starts // SPAN)) + 1) if len(starts) else []:
                low = part[0]
                prints = simhash(words[low:part[-1] + size], part - low, size)
                for window, item in items.candidates(prints):
                    at = int(part[window])
                    found = (items.similarity(item, shingles[at:at + inner]), -at, size)
                    if found[0] >= least and found > best.get(items.ids[item], (0.0,)):
                        best[items.ids[item]] = found
        return best


def find_benchmark(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, block_items: int = 20_000) -> DataFrame:
    """One row per document and benchmark item it contains: the best window's ``similarity``, its
    ``first_word`` (from 0) and ``n_words``.

    Words compare without the case of A to Z. Items with fewer than five words or no text are not
    searched; null and short documents hold nothing. Repeated documents give repeated rows. The
    benchmark is searched in blocks of ``block_items`` items, each in one pass over all documents that
    ends before the next block is read, so the driver and the executors hold one block at a time.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(
        "item_id is not null and text is not null").distinct()
    blocks = max(1, -(-items.count() // block_items))
    texts = in_small_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))

    def matches(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        return materialize(texts.mapInArrow(_search(Items.of(part.toArrow()), least), MATCHES), "benchmark-matches")

    return reduce(DataFrame.unionByName, map(matches, range(blocks)))


def _search(items: Items, least: float):
    few = min((np.ceil(least * (s.size - SHINGLE + 1) - 1e-9) for s in items.sizes), default=np.inf)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = Words(batch.column("text"), lower=True)
            shingles, first = words.windows(SHINGLE)
            at = np.searchsorted(items.shingles, shingles)
            hit = np.zeros(len(shingles), bool)
            if len(items.shingles):
                hit = items.shingles[np.minimum(at, len(items.shingles) - 1)] == shingles
            borders = np.searchsorted(first, words.offsets)
            sums = np.concatenate([[0], np.cumsum(hit)])
            rows = []
            for i in np.flatnonzero(sums[borders[1:]] - sums[borders[:-1]] >= few):
                lo, hi = borders[i], borders[i + 1]
                best = items.matches(words.hashes[words.offsets[i]:words.offsets[i + 1]], shingles[lo:hi], hit[lo:hi], least)
                doc = batch.column("doc_id")[int(i)].as_py()
                rows += [(doc, item, s, -start, size) for item, (s, start, size) in sorted(best.items())]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()], strict=True)],
                    ["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows with a null id stay."""
    return docs.join(find_benchmark(docs, benchmark, least).select("doc_id").distinct(), "doc_id", "left_anti")
