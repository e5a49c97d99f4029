"""Shards of tables with very large rows, large groups of copies and repeated rows."""

import random
import zlib
from collections import defaultdict

import pytest

from cohortlens.llm.sharding import shard_by_bytes


def made_up_texts(kind):
    rng = random.Random(kind)
    texts = [f"text {rng.random()} " + "y" * rng.randrange(200) for _ in range(900)]
    if kind == "large rows":
        texts += ["z" * 40_000 + str(k % 12) for k in range(20)]
    if kind == "copies":
        texts += ["one text"] * 600 + [f"copy {k % 40}" for k in range(200)]
    if kind == "empty":
        texts += [None, ""] * 400
    return texts


@pytest.mark.parametrize("kind", ["large rows", "copies", "empty"])
@pytest.mark.parametrize("shards", [1, 8, 40])
def test_every_row_has_a_slot_and_shards_have_equal_bytes(spark, kind, shards):
    rows = [(k if k % 50 else None, t, "s", 1) for k, t in enumerate(made_up_texts(kind))]
    rows += [(7, "the same row", "s", 1)] * 300
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, size int")
    got = shard_by_bytes(docs, shards=shards, ranges_per_shard=4, per_range=8).collect()

    def key(i, text):
        data = (text or "").encode()
        return (i is None, i or 0, len(data) + 1, zlib.crc32(data))

    assert sorted(key(i, t) for i, t, *_ in rows) == sorted((r["doc_id"] is None, r["doc_id"] or 0, r["size"], r["text_crc32"]) for r in got)
    slots, held, groups = defaultdict(list), defaultdict(int), defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        held[r["shard"]] += r["size"]
        groups[r["text_crc32"]].append(r)
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    fair, largest = sum(held.values()) / shards, max(r["size"] for r in got)
    assert all(abs(held[s] - fair) <= largest + 0.03 * fair for s in range(shards))
    for group in groups.values():
        if sum(r["size"] for r in group) <= 0.01 * fair:
            assert len({r["shard"] for r in group}) == 1
