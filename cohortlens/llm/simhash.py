"""Near copies by SimHash fingerprints that differ in few bits, compared many at a time.

A fingerprint has 64 bits. Bit k is set if more than half of the text's word n-grams have it set in
their own hash, so texts with mostly the same n-grams get fingerprints that differ in few bits.

Two fingerprints at most ``RADIUS`` = 2 bits apart agree in at least 6 of their 8 bytes. Every distinct
fingerprint therefore goes to 28 groups, one for each choice of 2 bytes to leave out, and meets all near
ones in some group. A group differs in 16 bits only, so it can't hold more than 65,536 fingerprints
whatever the data. Inside a group the 16 bits are stored as vertical planes: one 64-bit word holds the same
bit of 64 fingerprints. Comparing one fingerprint with 64 others takes a few word operations per plane,
which add the differing bits to 64 two-bit counters at once. Words whose counters have all passed the
radius are dropped early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.words import chunks, in_small_batches
from cohortlens.session import materialize

RADIUS = 2
SEED = 42
LEFT_OUT = list(combinations(range(8), 2))  # the bytes that a group leaves out, counted from the lowest
HASHES_AT_ONCE = 1 << 16
WORDS_AT_ONCE = 1 << 18
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_U = np.uint64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's n-grams of ``shingle`` words, repeats included. A shorter text is one n-gram; a
    text without words has fingerprint 0."""
    words = (text or "").encode().translate(_LOWER).split()
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) >= shingle else iter(
        [b" ".join(words)] if words else [])
    hashes = map(xxhash.xxh64_intdigest, grams, repeat(SEED))
    n, ones = 0, np.zeros(64, np.int64)
    while len(part := np.fromiter((h for h, _ in zip(hashes, range(HASHES_AT_ONCE), strict=False)), ">u8")):
        n += len(part)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">u8")[0])


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit p of 64 consecutive 16-bit values as one word, at ``[values // 64, p]``."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint16)
    padded[:len(values)] = values
    bits = (padded.reshape(-1, 1, 64) >> np.arange(16, dtype=np.uint16).reshape(1, 16, 1)) & np.uint16(1)
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def _near(values: np.ndarray, planes: np.ndarray, query: np.ndarray, word: np.ndarray,
          lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions at most RADIUS bits apart: ``query`` against those ``lanes`` of the plane ``word``."""
    ones, twos, over = (np.zeros(len(query), np.uint64) for _ in range(3))
    for p in range(16):
        differs = planes[word, p] ^ (_U(0) - ((values[query] >> np.uint16(p)) & np.uint16(1)).astype(np.uint64))
        carry = ones & differs
        ones ^= differs
        over |= twos & carry
        twos ^= carry
        if p % 4 == 3:
            within = ~(over | (ones & twos)) & lanes  # counters below 3
            on = np.flatnonzero(within)
            query, word, lanes, ones, twos, over = (x[on] for x in (query, word, lanes, ones, twos, over))
    lane_bits = np.unpackbits((~(over | (ones & twos)) & lanes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, lane = np.nonzero(lane_bits)
    return query[row], word[row] * 64 + lane


def near_pairs(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions whose 16-bit ``values`` are near and lie in the same group. ``ends`` gives the
    end of each value's group; groups follow each other."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    planes, at = bit_planes(values), np.arange(len(values))
    n_words = (ends - 1) // 64 - at // 64 + 1
    before = np.concatenate([[0], np.cumsum(n_words)])
    found, start = [], 0
    while start < len(values):  # at least one value, and so many that about WORDS_AT_ONCE words are compared
        stop = max(start + 1, int(np.searchsorted(before, before[start] + WORDS_AT_ONCE, side="right")) - 1)
        query = np.repeat(at[start:stop], n_words[start:stop])
        word = query // 64 + np.arange(len(query)) - np.repeat(before[start:stop] - before[start], n_words[start:stop])
        later = np.where(word == query // 64, (ALL << (query % 64).astype(np.uint64)) << _U(1), ALL)
        stay = np.minimum(ends[query] - word * 64, 64).astype(np.uint64)
        found.append(_near(values, planes, query, word, later & (ALL >> (_U(64) - stay))))
        start = stop
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the smallest that the pairs (a, b) connect it with."""
    root = np.arange(n)
    while True:
        low, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links(groups: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect the near fingerprints of each group, fewer than it has members."""
    low, high = (np.array([pair[k] for pair in LEFT_OUT], np.uint64) * _U(8) for k in (0, 1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.column("rest")
            sizes = np.diff(rest.offsets.to_numpy())
            values = rest.flatten().to_numpy().astype(np.uint16)
            a, b = near_pairs(values, np.repeat(np.cumsum(sizes), sizes))
            root = smallest_reached(len(values), a, b)
            tied = np.flatnonzero(root != np.arange(len(values)))
            pattern = np.repeat(batch.column("pattern").to_numpy(), sizes)
            kept = np.repeat(batch.column("kept").to_numpy().view(np.uint64), sizes)

            def whole(at: np.ndarray, pattern=pattern, kept=kept, values=values) -> pa.Array:
                value, p = values[at].astype(np.uint64), pattern[at]
                return pa.array((kept[at] | (value & _U(255)) << low[p] | (value >> _U(8)) << high[p]).view(np.int64))

            yield pa.RecordBatch.from_arrays([whole(tied), whole(root[tied])], ["a", "b"])

    return groups.mapInArrow(compare, "a long, b long")


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all values of the long column ``fingerprint`` within the radius."""
    patterns = F.array(*(F.struct(
        F.lit(k).alias("pattern"), F.col("fingerprint").bitwiseAND(F.lit(_signed(~(255 << 8 * i | 255 << 8 * j)))).alias("kept"),
        F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(255).bitwiseOR(
            F.shiftleft(F.shiftrightunsigned("fingerprint", 8 * j).bitwiseAND(255), 8)).cast("int").alias("rest"))
        for k, (i, j) in enumerate(LEFT_OUT)))
    groups = (prints.select(F.inline(patterns)).groupBy("pattern", "kept").agg(F.collect_set("rest").alias("rest"))
              .where(F.size("rest") > 1))
    return _links(in_small_batches(groups))


def _signed(value: int) -> int:
    value &= (1 << 64) - 1
    return value - (1 << 64) if value >> 63 else value


def near_copies(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    Documents link when their fingerprints differ in at most 2 bits; ``component_id`` is the smallest id that
    links reach. Case of A to Z doesn't count. Null, empty and blank texts have fingerprint 0 and link like any
    other. A null id gets the component of its fingerprint, and is never a component's name unless all ids of it
    are null. Repeated rows and extra columns change nothing; an empty table gives an empty result.
    """
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    texts = in_small_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    prints = materialize(texts.mapInArrow(fingerprints, "doc_id long, fingerprint long"), "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = components(near_fingerprints(prints)).withColumnRenamed("node", "fingerprint")
    rooted = materialize(nodes.join(found, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "rooted")
    names = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(names.select("fingerprint", "component_id"), "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id")
