"""Removal of word passages that an earlier document has too.

A window of ``size`` consecutive words is a repeat when a document with a smaller id has the same
window. Every word that a repeat covers is removed; what remains is joined by single spaces.

Windows are compared by 64-bit hashes, in two passes so that few of them travel:
1. the least hash of the short word runs in a window is its anchor. Equal windows have equal anchors,
   and neighbouring windows mostly share one. Anchors that only one document has are done with;
2. windows with a shared anchor are dealt out by hash, each task sending only its smallest document
   per window, and all but the smallest document overall get the window back as a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import Words, chunks

U = np.uint64
INNER = 5
BIT_WORDS = 1 << 20  # the table of shared anchors: 64 bits each, whatever the input
HELD = 1 << 20  # windows compared within a task before they are sent on


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")


def _per_document(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (value, owner) pairs, by value, then owner."""
    order = np.lexsort((owner, values))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], owner[new]


def shared_anchors(docs: DataFrame, size: int) -> np.ndarray:
    """A bit per group of anchors: whether two documents have one of them."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = Words(batch.column("text"))
            found = words.anchors(size, INNER)
            owner = np.searchsorted(words.offsets, words.windows(size)[1], side="right") - 1
            run = np.ones(len(found), bool)
            run[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            found, owner = _per_document(found[run], owner[run])
            ids = batch.column("doc_id").to_numpy()[owner]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ids)], ["anchor", "doc_id"])

    repeated = (_texts(docs).mapInArrow(anchors, "anchor long, doc_id long").groupBy("anchor")
                .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"))
    bits = repeated.groupBy(F.expr(f"shiftright(anchor, 6) & {BIT_WORDS - 1}L").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(anchor & 63))")).alias("bits")).toArrow()
    table = np.zeros(BIT_WORDS, U)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(U)
    return table


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and ``hash`` of every window that a document with a smaller id has too."""
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(shared_anchors(docs, size))

    def deal(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """Per part the smallest document of each window; the others' windows are repeats already."""
        hashes, ids = _per_document(*map(np.concatenate, zip(*held, strict=True)))
        first = np.ones(len(hashes), bool)
        first[1:] = hashes[1:] != hashes[:-1]
        part = (hashes[first] % U(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        rows = [(p, False, hashes[first][order[lo:hi]].tobytes(), ids[first][order[lo:hi]].tobytes())
                for p, (lo, hi) in enumerate(zip(cuts, cuts[1:], strict=False)) if lo < hi]
        if not first.all():
            known = hashes[~first], ids[~first]
            rows.append((parts + int(known[0][0] % U(parts)), True, known[0].tobytes(), known[1].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64(), pa.bool_(), pa.binary(), pa.binary()], strict=True)],
            ["part", "known", "hashes", "ids"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, n = shared.value, [], 0
        for batch in chunks(batches):
            words = Words(batch.column("text"))
            anchor = words.anchors(size, INNER)
            hit = (table[(anchor >> U(6)) & U(BIT_WORDS - 1)] >> (anchor & U(63))) & U(1) > 0
            hashes, at = words.windows(size)
            owner = np.searchsorted(words.offsets, at[hit], side="right") - 1
            held.append((hashes[hit], batch.column("doc_id").to_numpy()[owner]))
            n += len(owner)
            if n > HELD:
                yield deal(held)
                held, n = [], 0
        if n:
            yield deal(held)

    def compare(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = []
        for batch in group:
            for known, hashes, ids in zip(batch["known"].to_pylist(), batch["hashes"], batch["ids"], strict=True):
                pair = np.frombuffer(hashes.as_buffer(), U), np.frombuffer(ids.as_buffer(), np.int64)
                if known:
                    yield result(*pair)
                else:
                    sent.append(pair)
        if sent:
            hashes, ids = _per_document(*map(np.concatenate, zip(*sent, strict=True)))
            later = np.zeros(len(hashes), bool)
            later[1:] = hashes[1:] == hashes[:-1]
            yield result(hashes[later], ids[later])

    def result(hashes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(hashes.view(np.int64))], ["doc_id", "hash"])

    dealt = _texts(docs).mapInArrow(windows, "part long, known boolean, hashes binary, ids binary")
    return dealt.groupBy("part").applyInArrow(compare, "doc_id long, hash long")


def kept_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    size = np.where(keep, words.ends - words.starts + 1, 0)
    stops = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(words.starts - stops[:-1], size) + np.arange(stops[-1])
    out = np.append(words.data, np.uint8(32))[at]
    out[stops[1:][keep] - 1] = 32
    borders = stops[words.offsets]
    # the space after a text's last word goes
    last = borders[1:][borders[1:] > borders[:-1]] - 1
    out = np.delete(out, last)
    borders = borders - np.searchsorted(last, borders)
    return pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(out))


def drop_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` of every document.

    Words compare as they are. A null, empty or short text has no window and loses nothing; a null
    text becomes empty. Ids must be unique; rows with a null id are left out. Windows are judged on
    the input, not on what other removals leave. An empty table gives an empty result.
    """
    gone = repeated_windows(docs, size).groupBy("doc_id").agg(F.collect_list("hash").alias("gone"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = Words(batch.column("text"))
            hashes, at = words.windows(size)
            borders = np.searchsorted(at, words.offsets)
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            repeats = batch.column("gone")
            for i in np.flatnonzero(repeats.is_valid().to_numpy(zero_copy_only=False)):
                lo, hi = borders[i], borders[i + 1]
                starts = at[lo:hi][np.isin(hashes[lo:hi].view(np.int64), repeats[int(i)].values.to_numpy())]
                edges[starts] += 1
                edges[starts + size] -= 1
            removed = np.cumsum(edges)[:-1] > 0
            sums = np.concatenate([[0], np.cumsum(removed)])[words.offsets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.offsets)), pa.array(np.diff(sums)),
                 kept_words(words, ~removed).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return _texts(docs).join(gone, "doc_id", "left").mapInArrow(
        clean, "doc_id long, n_words long, n_removed long, text string")
