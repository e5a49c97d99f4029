"""Similarity self-join of documents on word n-grams, with token-combination prefixes.

Two sets of hashed n-grams (tokens) that are similar enough miss few of each other's tokens. So in
one order of all tokens, a long enough prefix of each set must share something with the other's:
- rare tokens come first, those with an uncommon word before the others, and are indexed alone;
- frequent tokens follow, the less frequent first, dealt into classes of a few per set, and are
  indexed as pairs within a class. Losing all pairs of a class takes all but one of its tokens, so
  each class extends the prefix by one token. Passages that thousands of documents share thus come
  last and meet on few keys.

Documents with equal sets are one node. Nodes that share a key are candidates. Counts of tokens by the
first bits of their hashes bound how much two sets can have in common, which rules out most pairs
before any set moves; the exact overlap of the sets decides on the others.

An entry also says how many tokens of its set come before its key. If that key is the first that two sets
share, all those tokens are missing from the other set, so an entry only meets sets of sizes that allow it.

To link a large group of near copies without forming all its pairs, each node is first compared with the smallest node of one of its keys, then with those of its other keys, and
only nodes that are still apart from the smallest node of a key meet all others there. No link
between nodes that are not already connected is skipped, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.words import Words, chunks, in_small_batches, mix
from cohortlens.session import materialize

U = np.uint64
COUNT_ROWS = 1 << 21  # tokens counted together in one task before their counts are sent on
MAX_FREQUENT = 1 << 20  # the frequent tokens sent to every task; more count as rare, which only costs time
SMALL = 6  # sets below 2**SMALL tokens have one class
FILTER_WORDS = 1 << 17
SIZE_CLASSES = 25  # sizes of one class differ by a 25th of their logarithm, about 4%
TEXT_BYTES = 1 << 18  # text that a task works on at a time
KEYS_BEFORE = 4
BANDS, STEPS = 3, 32  # frequent tokens have BANDS * STEPS tiers, by the logarithm of their count


class Frequent:
    """Sorted hashes of frequent words and n-grams, with the tier of each (from 2 on)."""

    def __init__(self, hashes: np.ndarray, tiers: np.ndarray):
        self.hashes, self.tiers = hashes, tiers
        self.first_bits = np.zeros(1 << 23, bool)  # rules out most rare hashes without a search
        self.first_bits[hashes >> U(41)] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self.first_bits[hashes >> U(41)]

    def tiers_of(self, hashes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The tier of each hash, or its value in ``others`` if it isn't frequent."""
        tiers = others.astype(np.int8)
        near = np.flatnonzero(self.may_hold(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes[near]), len(self.hashes) - 1)
        held = self.hashes[at] == hashes[near]
        tiers[near[held]] = self.tiers[at[held]]
        return tiers


def token_sets(texts: pa.Array, shingle: int, frequent: Frequent | None = None) -> Iterator[tuple]:
    """The sorted distinct n-gram hashes of each text, and the tier of each: 0 with a rare word, 1 with
    words that are probably all frequent, from 2 on if itself frequent. A text of fewer words is one
    token; a text without words has none."""
    words = Words(texts, lower=True)
    hashes, first = words.windows(shingle)
    tiers = np.zeros(len(hashes), np.int8)
    if frequent is not None and len(frequent.hashes):
        rare_words = np.concatenate([[0], np.cumsum(~frequent.may_hold(words.hashes))])
        tiers = frequent.tiers_of(hashes, rare_words[first + shingle] == rare_words[first])
    borders = np.searchsorted(first, words.offsets)
    for i in range(len(texts)):
        lo, hi = borders[i], borders[i + 1]
        if lo < hi:
            tokens, at = np.unique(hashes[lo:hi], return_index=True)
            yield tokens, tiers[lo:hi][at]
        elif words.offsets[i] < words.offsets[i + 1]:
            yield words.whole(i), np.zeros(1, np.int8)
        else:
            yield hashes[:0], tiers[:0]


def node_of(tokens: np.ndarray) -> int:
    """One 64-bit name per token set."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(tokens).sum(dtype=U) + U(len(tokens))], U)).view(np.int64)[0])


def _class_pairs(tokens: np.ndarray, tiers: np.ndarray, level: int, need: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of frequent tokens (sorted) within classes, from the first class on until ``need`` are covered, and
    how many tokens a set loses if a pair is the first that it keeps."""
    if level < SMALL:  # one class
        first = np.argsort(tiers, kind="stable")[:need + 1]
        tokens, tiers = tokens[first], tiers[first]
        group = np.zeros(len(tokens), U)
    else:
        band = ((tiers - 2) // STEPS).astype(U)
        group = (band << U(level - 2)) | (mix(tokens ^ U(level)) >> U(64 - (level - 2)))
    order = np.argsort((group << U(7)) | tiers.astype(U), kind="stable")
    tokens, group = tokens[order], group[order]
    new = np.concatenate([[True], group[1:] != group[:-1]])
    covered = np.cumsum(~new)  # all but one token of each class
    enough = np.searchsorted(covered, need)
    stop = np.searchsorted(group, group[min(enough, len(group) - 1)], side="right")
    tokens, group = tokens[:stop], group[:stop]
    pairs, lost = [tokens[:0]], [covered[:0]]
    for apart in range(1, len(tokens)):
        same = group[apart:] == group[:-apart]
        if not same.any():
            break
        pairs.append(mix(tokens[:-apart][same] * U(0x9E3779B97F4A7C15) + tokens[apart:][same] + U(level)))
        lost.append(covered[:stop][apart:][same] - 1)
    return np.concatenate(pairs), np.concatenate(lost)


def prefix_keys(tokens: np.ndarray, tiers: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The index keys of a sorted token set with the tier of each token, and for each key how many
    tokens the set has lost to a similar one if no earlier key is shared."""
    n = len(tokens)
    need = n - -(-percent * n // 100) + 1  # more tokens than a similar set can miss
    rare = np.concatenate([tokens[tiers == 0], tokens[tiers == 1]])[:need]
    need -= len(rare)
    keys, lost = [rare], [np.arange(len(rare))]
    if not need:
        return rare, lost[0]
    common = tiers >= 2
    # classes depend on the larger set of a pair, which may be in the next level of size
    for level in {n.bit_length() - 1, (100 * n // percent).bit_length() - 1}:
        if common.sum() > 1:  # a set of one token has equal sets only
            pairs, before = _class_pairs(tokens[common], tiers[common], level, need)
            keys.append(pairs)
            lost.append(before + len(rare))
    return np.concatenate(keys), np.concatenate(lost)


def _texts(docs: DataFrame) -> DataFrame:
    return in_small_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))


def _members(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, number of tokens, node (null: no words) and ``sketch`` of every document: how many
    tokens begin with each byte (null where a count doesn't fit)."""

    def sketch(tokens: np.ndarray) -> np.ndarray | None:
        counts = np.bincount((tokens >> U(56)).astype(np.int64), minlength=256)
        return counts.astype(np.int8) if counts.max() < 128 else None

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=TEXT_BYTES):
            sets = [s for s, _ in token_sets(batch.column("text"), shingle)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([sketch(s) for s in sets], pa.list_(pa.int8()))], ["doc_id", "n", "node", "sketch"])

    return materialize(_texts(docs).mapInArrow(name, "doc_id long, n long, node long, sketch array<tinyint>"), "token-sets")


def frequent_tokens(docs: DataFrame, shingle: int, least: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams and words, as sorted hashes, and the tier of each. Tasks count all of
    them and send on those that repeat."""

    def repeats(parts: list[np.ndarray]) -> pa.RecordBatch:
        tokens, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(tokens[n > 1].view(np.int64)), pa.array(n[n > 1])], ["token", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chunks(batches, size=TEXT_BYTES):
            words = Words(batch.column("text"), lower=True)
            held += [words.hashes, words.windows(shingle)[0]]
            size += 2 * len(words.hashes)
            if size > COUNT_ROWS:
                yield repeats(held)
                held, size = [], 0
        if held:
            yield repeats(held)

    counts = _texts(docs).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "token").limit(MAX_FREQUENT).toArrow()
    tokens, n = top["token"].to_numpy().view(U), np.log(top["n"].to_numpy())
    share = (n - n.min(initial=np.inf)) / max(np.ptp(n), 1e-9) if len(n) else n
    tiers = 2 + np.minimum(share * BANDS * STEPS, BANDS * STEPS - 1).astype(np.int8)
    order = np.argsort(tokens)
    return tokens[order], tiers[order]


def _keys(docs: DataFrame, shingle: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``key``, ``node``, number of tokens and of those ``lost`` before the key, of every index entry."""
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = Frequent(*known.value)
        for batch in chunks(batches, size=TEXT_BYTES):
            sets = [s for s in token_sets(batch.column("text"), shingle, common) if len(s[0])]
            if sets:
                keys, lost = zip(*(prefix_keys(tokens, tiers, percent) for tokens, tiers in sets), strict=True)
                sizes = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array(np.repeat([node_of(tokens) for tokens, _ in sets], sizes)),
                     pa.array(np.repeat([len(tokens) for tokens, _ in sets], sizes)),
                     pa.array(np.concatenate(lost))], ["key", "node", "n", "lost"])

    return _texts(docs).mapInArrow(index, "key long, node long, n long, lost long")


def _sets_of(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``tokens`` of the documents ``ids`` and of a few others. A bit table of fixed
    size picks them before any text moves."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(64 * FILTER_WORDS))
    mask = F.expr(f"shiftleft(1L, int(pmod(xxhash64(doc_id), {64 * FILTER_WORDS}L) & 63))")
    wanted = ids.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(mask).alias("bits"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=TEXT_BYTES):
            sets = [s.view(np.int64) for s, _ in token_sets(batch.column("text"), shingle)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["doc_id", "tokens"])

    texts = _texts(docs).withColumn("word", F.shiftright(bit, 6)).join(F.broadcast(wanted), "word")
    return texts.where(F.col("bits").bitwiseAND(mask) != 0).select("doc_id", "text").mapInArrow(
        read, "doc_id long, tokens array<long>")


def _enough(common: Column, x: Column, y: Column, percent: int) -> Column:
    return common * 100 >= (x + y - common) * percent


def _similar(docs: DataFrame, members: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of documents whose sets are similar enough."""

    def side(of: DataFrame, name: str, **columns: str) -> DataFrame:
        return of.select(F.col("doc_id").alias(name), *(F.col(old).alias(new) for new, old in columns.items()))

    known = (pairs.join(side(members, "a", m="n", x="sketch"), "a")
             .join(side(members, "b", n="n", y="sketch"), "b"))
    most = F.aggregate(F.zip_with("x", "y", lambda i, j: F.least(i, j)), F.lit(0), lambda total, k: total + k)
    likely = materialize(known.where(_enough(F.least("m", "n"), F.col("m"), F.col("n"), percent))
                         .where(F.coalesce(_enough(most, F.col("m"), F.col("n"), percent), F.lit(True)))
                         .select("a", "b"), "likely-pairs")
    sets = _sets_of(docs, likely.select(F.explode(F.array("a", "b")).alias("doc_id")), shingle)
    both = likely.join(side(sets, "a", x="tokens"), "a").join(side(sets, "b", y="tokens"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return materialize(both.where(_enough(common, F.size("x"), F.size("y"), percent)).select("a", "b"), "similar")


def _still_apart(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of documents that share a key, aren't connected yet and may be similar. One
    of the two is apart from the centre of the key. It is sent to the size classes of its possible
    partners only.

    Near copies share many keys. Each entry knows the keys just before it in its document, and two entries
    that both follow a shared key make no pair again. The first of the keys that a pair shares still does."""
    order = Window.partitionBy("doc_id").orderBy("lost", "key")
    placed = placed.withColumn("earlier", F.array_compact(F.array(*(F.lag("key", k).over(order) for k in range(1, KEYS_BEFORE + 1)))))
    size_class = F.floor(F.log("n") * SIZE_CLASSES)
    least, most = F.col("m") * percent / 100 - 0.5, F.col("m") * 100 / percent + 0.5
    apart = (placed.where("root <> centre_root")
             .select("key", F.col("doc_id").alias("a"), F.col("n").alias("m"), F.col("lost").alias("gone"), F.col("root").alias("p"),
                     F.col("earlier").alias("before"))
             .withColumn("size", F.explode(F.sequence(F.floor(F.log(least) * SIZE_CLASSES), F.floor(F.log(most) * SIZE_CLASSES))))
             .where(_enough(F.col("m") - F.col("gone"), F.col("m"), F.exp(F.col("size") / SIZE_CLASSES) - 1, percent)))
    others = placed.where("doc_id <> centre").withColumn("size", size_class)
    common = F.least(F.col("m") - F.col("gone"), F.col("n") - F.col("lost"))
    return (apart.join(others, ["key", "size"])
            .where((F.col("p") != F.col("root")) & _enough(common, F.col("m"), F.col("n"), percent)
                   & ~F.arrays_overlap("before", "earlier"))
            .select(F.greatest("a", "doc_id").alias("a"), F.least("a", "doc_id").alias("b")).distinct())


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of its set of n-grams) and ``component_id`` of every row.

    Two documents link when their sets of distinct n-grams of ``shingle`` words have at least
    ``percent`` hundredths of their union in common; ``component_id`` is the smallest id that links
    reach. Words compare without the case of A to Z. A text of fewer words is one n-gram; null and
    empty texts link with nothing. Ids must be unique; a null id keeps a null component unless its
    text links. Other columns are ignored; an empty table gives an empty result.
    """
    members = _members(docs, shingle)
    first = members.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    keys = materialize(_keys(docs, shingle, percent, frequent_tokens(docs, shingle)), "prefix-keys")
    # Keys with the same nodes, such as all those of one passage, are one key from here on: its nodes meet once. If the
    # hash ever takes different ones for equal, their nodes meet as well, which only costs time.
    several = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.bit_xor(F.xxhash64("node")).alias("all")).where(
        "low < high").select("key", F.xxhash64("low", "high", "all").alias("nodes"))
    merged = keys.join(several, "key").groupBy(F.col("nodes").alias("key"), "node").agg(F.max("n").alias("n"), F.min("lost").alias("lost"))
    # the smallest id of each node stands for it
    shared = materialize(merged.join(first, "node").select("key", "doc_id", "n", "lost"), "shared-keys")
    centres = shared.groupBy("key").agg(F.min("doc_id").alias("centre"))
    placed = materialize(shared.join(centres, "key"), "placed-keys")

    one = placed.where("doc_id <> centre").groupBy("doc_id").agg(F.min("centre").alias("b")).select(
        F.col("doc_id").alias("a"), "b")
    links = _similar(docs, members, one, shingle, percent)
    found = components(links)

    def rooted(rows: DataFrame, node: str, root: str) -> DataFrame:
        names = found.select(F.col("node").alias(node), F.col("root").alias(root))
        return rows.join(names, node, "left").withColumn(root, F.coalesce(root, node))

    stars = placed.where("doc_id <> centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    stars = rooted(rooted(stars, "a", "p"), "b", "q").where("p <> q").select("a", "b").join(one, ["a", "b"], "left_anti")
    links = links.union(_similar(docs, members, stars, shingle, percent))
    found = components(links)

    placed = materialize(rooted(rooted(placed, "doc_id", "root"), "centre", "centre_root"), "rooted-keys")
    rest = _still_apart(placed, percent)
    found = components(links.union(_similar(docs, members, rest, shingle, percent)))

    named = first.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "node", F.coalesce("root", "doc_id").alias("component_id"))
    return members.join(named, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id."""
    copies = similar_documents(docs.where(F.col("doc_id").isNotNull()), shingle, percent).where(
        "component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
