"""The text operators against plain Python versions, on texts that the tests make up."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import (decontamination, fingerprints, jaccard_join, line_dedup, packing, personal_data,
                            quality_gam, sharding, substring_dedup, warc)

SCHEMA = "doc_id long, text string, node string, score string"  # extra columns with names that clash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random ones, exact and near copies, shared passages, empty and null ones."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "Straße", "The"]
    passage = " ".join(rng.choices(vocabulary, k=30))
    out = {}
    for i in range(60):
        own = rng.choices(vocabulary, k=rng.choice([1, 3, 20, 90, 300]))
        if i % 6 == 1:
            own = words(out[i - 1])[:]
            for _ in range(len(own) // 60):
                own[rng.randrange(len(own))] = "edited"
        text = " ".join(own)
        out[i] = text + (f"\n{passage}" if i % 7 == 0 else "")
    out[60], out[61], out[62], out[63] = None, "", " \n\t", out[0]
    out[64] = "x" * 300_000 + " end"
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "n", "s") for i, t in texts.items()], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_match_a_comparison_of_all_pairs(docs, texts):
    low = {i: words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in texts.items()}
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set() for i, w in low.items()}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] > group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in jaccard_join.similar_documents(docs, 4, 85).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_sets_share_a_key_early_enough_even_if_all_tokens_are_frequent():
    rng = np.random.default_rng(3)
    for n in (2, 7, 13, 40, 55, 64, 70, 130, 900) * 20:
        every = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        tiers = rng.choice([rng.integers(0, 2, len(every)), rng.integers(0, 98, len(every)), rng.integers(2, 98, len(every)),
                            np.full(len(every), 5)]).astype(np.int8)
        lost = len(every) * 15 // 100
        ours = rng.integers(0, lost + 1)  # both sets lack some tokens of their union
        order = rng.permutation(len(every))
        sides = [np.sort(order[ours:]), np.sort(np.concatenate([order[:ours], order[lost:]]))]
        found = []
        for at in sides:
            keys, before = jaccard_join.prefix_keys(every[at], tiers[at], 85)
            found.append(dict(zip(keys.tolist(), before.tolist(), strict=True)))
        common = len(every) - lost
        shared = [k for k in found[0] if k in found[1] and all(
            len(at) - before[k] >= common for at, before in zip(sides, found, strict=True))]
        assert shared or len(every) - lost == 1 or np.array_equal(*sides)


def test_repeated_passages_match_a_plain_search(docs, texts, empty):
    first = {}
    for i, t in texts.items():
        w = words(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    want = {}
    for i, t in texts.items():
        w, gone = words(t), set()
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                gone.update(range(k, k + 13))
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = substring_dedup.drop_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want
    assert substring_dedup.drop_repeated_passages(empty).count() == 0


def test_lines_of_repeated_windows_go_but_first_copies_stay(spark):
    rows = [(1, "a\nb\n\nc\nd", "", ""), (2, "x\na \n b\nc", "", ""), (3, "b\nc\nd\nb", "", ""), (4, "a\nb", "", ""),
            (5, None, "", ""), (6, "", "", "")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in
           line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ("a\nb\n\nc\nd", 0), 2: ("x", 3), 3: ("b", 3), 4: ("a\nb", 0), 5: (None, 0), 6: ("", 0)}


def test_benchmark_items_are_found_with_small_edits(spark, docs, texts):
    item = words(texts[10] + " " + texts[4] + " " + texts[20])[:60] or ["none"]
    item = [f"q{k}" for k in range(50)] if len(item) < 50 else item[:50]
    edited = item[:48] + ["changed"] + item[49:]
    rows = [(100, "before " + " ".join(item).upper().lower() + " after", "", ""), (101, " ".join(edited), "", ""),
            (102, " ".join(item[:25]), "", ""), (103, None, "", "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    more = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in decontamination.find_benchmark(more, benchmark).collect()}
    assert set(got) == {100, 101}
    assert got[100]["similarity"] == 1.0 and got[100]["first_word"] == 1 and got[101]["similarity"] >= 0.8
    assert {r["doc_id"] for r in decontamination.drop_contaminated(more, benchmark).collect()} == {102, 103}


def test_personal_data_and_what_its_context_adds(spark):
    # Made-up identifiers.
    card, bad = "4111 1111 1111 1111", "4111 1111 1111 1112"
    rows = [(1, f"é mail a.b@x.example.org, ip 10.0.0.255 or 1.2.3.256; {card}. {bad} +1 (555) 010-9999", "", ""),
            (2, None, "", ""), (3, "1" * 40_000 + "@", "", "")]
    rows += [(10 + k, f"reach phone: +4420794600{k:02d} now", "", "") for k in range(6)]
    rows += [(20, "reach phone: 02079460099 now", "", "")]
    got = {r["doc_id"]: r for r in personal_data.personal_data(spark.createDataFrame(rows, SCHEMA)).select(
        "doc_id", personal_data.listed(F.col("base")).alias("base"), personal_data.listed(F.col("added")).alias("added")).collect()}
    text = rows[0][1]

    def at(kind, part):
        return f"{kind}:{text.index(part)}:{text.index(part) + len(part)}"

    assert got[1]["base"] == ",".join([at("email", "a.b@x.example.org"), at("ip", "10.0.0.255"), at("card", card),
                                       at("phone", "+1 (555) 010-9999")])
    assert got[2]["base"] == got[3]["base"] == ""
    assert got[20]["base"] == "" and got[20]["added"] == "phone:13:24"


def test_documents_shorter_than_a_benchmark_item_are_compared_as_a_whole(spark):
    item = [f"q{k}" for k in range(46)]
    rows = [(1, " ".join(item[:-1]), "", ""), (2, " ".join(item[1:]), "", ""), (3, " ".join(item[2:-2]), "", ""),
            (4, " ".join(item[:30]), "", ""), (5, "q1 q2", "", "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item[:6]) + " other words")], "item_id long, text string")
    got = {r["doc_id"]: (r["item_id"], r["similarity"], r["first_word"], r["n_words"])
           for r in decontamination.find_benchmark(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert got == {1: (7, 41 / 42, 0, 45), 2: (7, 41 / 42, 0, 45), 3: (7, 38 / 42, 0, 42)}


def test_no_block_of_the_benchmark_stays_in_the_plan(spark):
    texts = [(k, " ".join(f"d{k}w{i}" for i in range(20))) for k in range(12)]
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(texts, "item_id long, text string")
    found = decontamination.find_benchmark(docs, benchmark, block_items=4)
    assert "MapInArrow" not in found._jdf.queryExecution().toString()
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(k, k) for k in range(12)]


def added_spans(spark, texts):
    """The kind and text of everything that context adds."""
    rows = personal_data.personal_data(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)).collect()
    return {(personal_data.KINDS[s["rank"]], texts[r["doc_id"]][s["start"]:s["end"]]) for r in rows for s in r["added"]}


def test_discovered_identifiers_bring_in_further_cues(spark):
    # Made-up addresses. No cue but the first stands before addresses that fixed patterns find.
    texts = [f"mail: {n}@x.example now" for n in "abcdefghi"]
    cues = ["mail:", "kontakt:", "write", "ask", "cc", "via"]
    for k, (cue, following) in enumerate(zip(cues, cues[1:], strict=False)):
        texts += [f"{c} {n}{k}@intranet now" for n in ("ann", "bob", "carl") for c in [cue] + 5 * [following]]
    texts += ["via dora@intranet now", "nothing emil@intranet now"]
    want = {f"{n}{k}@intranet" for n in ("ann", "bob", "carl") for k in range(5)} | {"dora@intranet"}
    assert added_spans(spark, texts) == {("email", n) for n in want}


def test_identifiers_side_by_side_are_found_one_by_one(spark):
    # Made-up addresses and numbers.
    texts = [f"mail: {n}@x.example now" for n in "abcd"] + [f"call +44207946001{n} now" for n in range(4)]
    texts += ["é mail: ann@intranet bob@intranet carl@intranet dora@intranet emil@intranet", "mail: a@b.example fred@intranet",
              "mail: a@b.example,gina@intranet;hans@intranet\nida@intranet 02079460055",
              "call 02079460091 020 79460092 020 7946 0093", "call +442079460019, 10.0.0.1 02079460094"]
    names = ["ann", "bob", "carl", "dora", "emil", "fred", "gina", "hans", "ida"]
    numbers = ["02079460091", "020 79460092", "020 7946 0093", "02079460094"]
    assert added_spans(spark, texts) == {("email", f"{n}@intranet") for n in names} | {("phone", n) for n in numbers}


def test_shards_have_equal_bytes_and_gapless_slots(docs, texts, empty):
    rows = sharding.shard_by_bytes(docs.where("doc_id <> 64"), shards=3).collect()
    assert len(rows) == len(texts) - 1
    size = {s: sum(r["size"] for r in rows if r["shard"] == s) for s in range(3)}
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in rows)
    for s in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(empty).count() == 0


def test_fingerprints_estimate_and_merge(spark):
    rng = random.Random(1)
    a = [f"t{rng.randrange(10**6)}" for _ in range(2000)]
    b = a[:1000] + [f"u{k}" for k in range(1000)]
    f = {n: fingerprints.fingerprint(F.lit(" ".join(t))) for n, t in (("a", a), ("b", b), ("half", a[:1000]), ("none", []))}
    r = spark.range(1).select(*(c.alias(n) for n, c in f.items())).select(
        fingerprints.resemblance(F.col("a"), F.col("b")).alias("near"), fingerprints.containment(F.col("half"), F.col("a")).alias("inside"),
        fingerprints.distinct_shingles(F.col("a")).alias("n"), fingerprints.resemblance(F.col("none"), F.col("none")).alias("empty"),
        (fingerprints.merged(F.col("a"), F.col("half")) == F.col("a")).alias("merged")).first()
    assert r["near"] == pytest.approx(1 / 3, abs=0.15) and r["inside"] > 0.75
    assert r["n"] == pytest.approx(1996, rel=0.3) and r["empty"] == 1.0 and r["merged"]


def test_additive_model_learns_an_interaction_and_scores_every_row(docs, texts):
    rng = np.random.default_rng(0)
    x = rng.random((3000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_gam.fit(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    width = len(quality_gam.FEATURES)
    scored = quality_gam.with_score(docs, quality_gam.fit(np.zeros((0, width)), np.zeros(0))).collect()
    assert len(scored) == len(texts) and {r["score"] for r in scored} == {0.5}


def test_packed_pieces_hold_every_token_once(docs, texts):
    import os

    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    rows = packing.pack(docs, path, longest=64).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, t in texts.items():
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == [*encode(t or "", add_special_tokens=False).ids, 2]
        assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= 64 for r in pieces)


def test_warc_derivatives_refer_to_their_response(spark):
    page = b"<html><head><title>T</title></head><body><p>One &amp; two<script>no()</script><p>three</body>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\n\r\n" + page
    digest = warc.digest(page)
    head = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Target-URI: http://a.example/\r\n"
            f"WARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}\r\n\r\n").encode()
    rows = [(bytearray(head + block + b"\r\n\r\n"),), (None,), (bytearray(b"WARC/1.1\r\nWARC-Type: request\r\n\r\n"),)]
    got = {r["type"]: r for r in warc.derived_records(spark.createDataFrame(rows, "record binary")).collect()}
    assert set(got) == {"metadata", "conversion"} and got["conversion"]["text"] == "One & two\nthree"
    for r in got.values():
        _, fields, body = warc._headers(bytes(r["record"]))
        assert fields["warc-refers-to"] == r["refers_to"] == "<urn:x>" and r["payload_digest"] == digest and r["digest_ok"]
        assert warc.digest(body[:int(fields["content-length"])]) == r["block_digest"]
    assert b"http-x-a: 1" in bytes(got["metadata"]["record"])
    unnamed = head.replace(f"WARC-Payload-Digest: {digest}\r\n".encode(), b"")
    for source in (head, unnamed):
        assert f"\r\npayload-digest: {digest}\r\n".encode() in warc.derive(source + block)[0][-1]


def test_empty_tables_give_empty_results(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert jaccard_join.similar_documents(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert personal_data.personal_data(empty).count() == 0
    assert decontamination.find_benchmark(empty, benchmark).count() == 0


def test_checksums_of_words_do_not_depend_on_batches(texts):
    import pyarrow as pa

    from cohortlens.llm.words import Words
    together = Words(pa.array(list(texts.values()), pa.string()))
    alone = np.concatenate([Words(pa.array([t], pa.string())).hashes for t in texts.values()])
    assert (together.hashes == alone).all() and len(alone) == sum(len(words(t)) for t in texts.values())
    assert hashlib.sha256(alone.tobytes()).hexdigest() == hashlib.sha256(together.hashes.tobytes()).hexdigest()
