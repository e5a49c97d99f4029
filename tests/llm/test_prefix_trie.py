"""The prefix trie against one built of plain tuples. All conversations here are made up for the tests."""

import random

import numpy as np

from cohortlens.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, words string"


def plain_trie(conversations):
    """(smallest member, depth) of every node, with its counts."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), set()).add(conv)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n: sum(m[:-1] == n for m in members if m) for n in below}
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), children[node],
            sum(c == 0 for c in children.values()), sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n))
    return out


def test_trie_matches_plain_tuples(spark, monkeypatch):
    rng = random.Random(3)
    made = {i: [(rng.choice(["user", ""]), rng.choice(["a b", "a", "", "é  ü\tx"])) for _ in range(rng.choice([0, 1, 3, 5]))]
            for i in range(60)}
    made |= {100: [("user", "long talk")] * 70, 101: [("user", "long talk")] * 90, 102: []}
    rows = [(c, t if t else None, r or None, x or None, "n", "w") for c, turns in made.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "user", "no conversation", "n", "w")], SCHEMA)
    ids = spark.createDataFrame([(c, "x") for c in made], "conv_id long, turn string")
    nodes, ends = prefix_trie.prefix_trie(turns, ids)
    got = {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"])
           for r in nodes.collect()}
    assert got == plain_trie(made)
    depth = {bytes(r["node"]): r["depth"] for r in nodes.collect()}
    assert {r["conv_id"]: depth[bytes(r["node"])] for r in ends.collect()} == {c: len(t) for c, t in made.items()}
    assert prefix_trie.prefix_trie(turns.limit(0))[0].count() == 0


def test_shards_may_end_within_a_conversation(spark):
    """Sums don't depend on where a task cuts its rows into shards."""
    rng = np.random.default_rng(1)
    path = [bytes(16)] + [rng.bytes(16) for _ in range(30)]
    fork = path[:11] + [rng.bytes(16) for _ in range(9)]
    rows = [(conv, d, way[d], way[d - 1] if d else b"\xff" * 16, int(conv < 2 and d == len(way) - 1), 1)
            for conv, way in ((0, path), (1, fork), (2, path)) for d in range(len(way))]
    table = spark.createDataFrame(rows, "conv_id long, depth long, node binary, parent binary, leaf long, saved long")
    found = []
    for size in (1, 7, 20, 1000):
        summed = prefix_trie._summed(table, size)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
        found.append({bytes(r["node"]): (r["n_leaves"], r["saved_tokens"]) for r in summed.collect()})
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found[0] == found[1] == found[2] == found[3]
    assert found[0][path[0]] == (2, len(rows)) and found[0][path[30]] == (1, 2)


def test_slots_have_no_gaps_and_reject_unknown_digests():
    rng = np.random.default_rng(2)
    digests = rng.integers(0, 1 << 63, (5000, 2)).astype(np.uint64).view(prefix_trie._DIGEST).ravel()
    known, unknown = digests[:4000], digests[4000:]
    slots = prefix_trie.Slots(np.concatenate([known, known[:999]]))
    assert slots.n == 4000 and sorted(slots.of(known)) == list(range(4000))
    assert (slots.of(unknown) == -1).all()
