"""SimHash near copies against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from cohortlens.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups_of(prints):
    """The smallest id that links between fingerprints at most 2 bits apart reach, for every id."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] > group[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a], changed = group[b], True
    return group


def test_near_copies_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    texts = {i: None if i == 7 else " ".join(rng.choices(["Ab", "c", "é", "straße", "e f"], k=rng.choice([0, 1, 2, 3, 4, 40])))
             for i in range(80)}
    texts |= {80 + i: " ".join(["one\ttwo  three"] * 30 + ["x"] * i) for i in range(12)} | {99: "long " * 100_000}
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in texts.items()], "doc_id long, text string, root int, fingerprint string")
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.near_copies(docs.repartition(4)).collect()}
    group = groups_of(prints)
    assert got == {i: (prints[i], group[i]) for i in texts}
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_bit_planes_find_all_near_values_of_each_group():
    rng = np.random.default_rng(4)
    sizes = np.array([2, 3, 60, 70, 200, 2, 900])
    values = np.concatenate([rng.choice(1 << 16, n, replace=False) for n in sizes]).astype(np.uint16)
    group = np.repeat(np.arange(len(sizes)), sizes)
    a, b = simhash.near_pairs(values, np.repeat(np.cumsum(sizes), sizes))
    x, y = np.triu_indices(len(values), 1)
    near = (group[x] == group[y]) & (np.bitwise_count(values[x] ^ values[y]) <= 2)
    assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == list(zip(x[near].tolist(), y[near].tolist(), strict=True))


def test_links_connect_fingerprints_that_are_near_in_any_two_bits(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(64) for _ in range(12)]
    every = {i: v for i, v in enumerate(v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in base * 15)}
    rows = spark.createDataFrame([(simhash._signed(v),) for v in every.values()], "fingerprint long")
    root = {v: v for v in every.values()}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for r in simhash.near_fingerprints(rows).collect():
        a, b = r["a"] % (1 << 64), r["b"] % (1 << 64)
        root[max(top(a), top(b))] = min(top(a), top(b))
    group = groups_of(every)
    names = {}
    for i, v in every.items():
        assert names.setdefault(top(v), group[i]) == group[i]
    assert len(names) == len(set(group.values()))
