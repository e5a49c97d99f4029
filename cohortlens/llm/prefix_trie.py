"""A prefix trie over conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns. Its digest is chained: it covers the parent's digest and the
node's last turn, so each turn of each conversation names one node and texts needn't move between tasks.

Spark counts the members of every node. Sums over subtrees are built in shards, any runs of conversations:
- the distinct digests of a shard get slots without gaps, from a hash whose hits are checked against the
  whole digest;
- counts go into flat arrays by slot, and an array of parent slots carries them up, the deepest level first.
The smallest member of a node owns its counts. A shard holds the whole path above what it owns, so its sums
are right for that part, and adding up the shards' sums gives the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import in_small_batches
from cohortlens.session import materialize

SHARD_ROWS = 1 << 20
ROOT, ABOVE_ROOT = bytes(16), b"\xff" * 16
WORD = r"[^\x20\x09-\x0D]+"
COLUMNS, KINDS = ["conv_id", "depth", "node", "parent", "words"], [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
SCHEMA = "conv_id long, depth long, node binary, parent binary, words long"
_U = np.uint64
_DIGEST = np.dtype([("high", np.uint64), ("low", np.uint64)])


class Slots:
    """Slots 0 to n-1 for the n distinct digests of ``digests``, and the slot of any digest later.

    Each level is a hash table without chains. Digests that read back as themselves have their slot there;
    those that another one displaced go on to the next level."""

    def __init__(self, digests: np.ndarray):
        self.levels, self.n = [], 0
        rest = digests
        while len(rest):
            table = np.zeros(1 << max(4, (len(rest) - 1).bit_length()), _DIGEST)
            used = np.zeros(len(table), bool)
            at = self._place(rest, len(self.levels), len(table))
            table[at], used[at] = rest, True
            self.levels.append((table, used, self.n + np.cumsum(used) - 1))
            self.n += int(used.sum())
            rest = rest[table[at] != rest]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests["low"] + _U(level) * digests["high"]) * _U(0x9E3779B97F4A7C15)
        return (mixed >> _U(65 - size.bit_length())).astype(np.int64)

    def of(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those without one."""
        slots, rest = np.full(len(digests), -1), np.arange(len(digests))
        for level, (table, used, rank) in enumerate(self.levels):
            at = self._place(digests[rest], level, len(table))
            held = used[at] & (table[at] == digests[rest])
            slots[rest[held]] = rank[at[held]]
            rest = rest[~held]
        return slots


def subtree_sums(node: np.ndarray, parent: np.ndarray, depth: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of a shard's rows and the sums of ``counts`` (one column each) over their subtrees."""
    slots = Slots(node)
    at = slots.of(node)
    nodes, up, level = np.empty(slots.n, _DIGEST), np.empty(slots.n, np.int64), np.empty(slots.n, np.int64)
    nodes[at], up[at], level[at] = node, slots.of(parent), depth
    sums = np.zeros((slots.n, counts.shape[1]), np.int64)
    np.add.at(sums, at, counts)
    order = np.argsort(-level, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        rows = rows[up[rows] >= 0]
        np.add.at(sums, up[rows], sums[rows])
    return nodes, sums


def _digests(column: pa.Array) -> np.ndarray:
    """The values of a binary column of 16 bytes each."""
    return np.frombuffer(b"".join(column.to_pylist()), _DIGEST)


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent`` and ``words`` (of the last turn), for the root and every turn of
    each conversation. One conversation at a time passes by; none is held."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    ordered = (turns.select("conv_id", "turn", said.alias("said"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
               .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "said"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, depth, node = None, 0, ROOT
        for batch in batches:
            rows = []
            for conv, said, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "words")), strict=True):
                if conv != last:
                    last, depth, node = conv, 0, ROOT
                    rows.append((conv, 0, ROOT, ABOVE_ROOT, 0))
                parent, node, depth = node, hashlib.md5(node + said).digest(), depth + 1
                rows.append((conv, depth, node, parent, words))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows, strict=True) if rows else [[]] * 5, KINDS, strict=True)], COLUMNS)

    return in_small_batches(ordered).mapInArrow(chain, SCHEMA)


def _summed(rows: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``node``, ``n_leaves`` and ``saved_tokens`` over its subtree, from prefixes with what each row owns.
    A task adds up about ``shard_rows`` rows at a time."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard(held: list[pa.RecordBatch], carried: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
            table = pa.Table.from_batches(held).combine_chunks()
            node, parent = _digests(table["node"]), _digests(table["parent"])
            counts = np.stack([table["leaf"].to_numpy(), table["saved"].to_numpy()], axis=1)
            counts[0] += carried
            nodes, sums = subtree_sums(node, parent, table["depth"].to_numpy(), counts)
            # a conversation cut off below its first turn takes its sums along, unless another one here has its parent
            top = np.flatnonzero(nodes == node[-1])[0]
            cut = table["depth"][-1].as_py() > 0 and not (nodes == parent[-1]).any()
            return pa.RecordBatch.from_arrays(
                [pa.array([d.tobytes() for d in nodes], pa.binary()), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                ["node", "n_leaves", "saved_tokens"]), sums[top] if cut else np.zeros(2, np.int64)

        held, size, carried = [], 0, np.zeros(2, np.int64)
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= shard_rows:
                out, carried = shard(held, carried)
                yield out
                held, size = [], 0
        if held:
            yield shard(held, carried)[0]

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"))
    return ordered.mapInArrow(add_up, "node binary, n_leaves long, saved_tokens long").groupBy("node").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and where each conversation ends.

    Nodes: ``node`` (a digest), ``conv_id`` (its smallest member), ``depth`` (number of turns, 0 for the root),
    ``parent_conv_id`` (null for the root), ``n_convs`` members, ``n_children``, and over the node's subtree, itself
    included: ``n_leaves`` (nodes without children) and ``saved_tokens`` (words of each node's last turn, once per
    member after the first). Ends: ``conv_id`` and the ``node`` of its last turn.

    Turns are ordered by ``turn``, null first; turns of equal number by a digest of role and text, so equal sets of
    rows take equal paths. Null roles and texts are empty ones. Repeated rows are turns of their own. Rows without
    ``conv_id`` are left out, as are extra columns. ``conversations`` may name further ``conv_id`` without any
    turns, which end at the root. Without any conversation both tables are empty.
    """
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").where("conv_id is not null")
    prefixes = _prefixes(turns)
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(
            turns.select("conv_id").distinct(), "conv_id", "left_anti")
        prefixes = prefixes.unionByName(silent.select(
            "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"),
            F.lit(ABOVE_ROOT).alias("parent"), F.lit(0).cast("long").alias("words")))
    prefixes = materialize(prefixes, "prefixes")

    members = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("words").alias("words"))
    members = materialize(members, "trie-members")
    children = members.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(members.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")

    owned = nodes.select("node", "conv_id", (F.col("n_children") == 0).cast("long").alias("leaf"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    sums = _summed(prefixes.drop("words").join(owned, ["node", "conv_id"], "left").fillna(0, ["leaf", "saved"]))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(sums, "node").join(above, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return found, prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
