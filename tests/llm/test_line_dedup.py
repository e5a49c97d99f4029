"""Removal of repeated passages of lines against a plain search over made-up texts."""

import random

from cohortlens.llm.line_dedup import drop_repeated_lines


def cleaned(texts, size=3):
    """Each text without lines that a window has which started earlier, and how many those are."""
    seen, out = set(), {}
    for i in sorted(texts):
        lines = (texts[i] or "").split("\n")
        filled = [k for k, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for k in range(len(filled) - size + 1):
            window = tuple(lines[j].strip(" ") for j in filled[k:k + size])
            if window in seen:
                gone.update(filled[k:k + size])
            seen.add(window)
        out[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else texts[i], len(gone))
    return out


def test_repeated_passages_match_a_plain_search(spark):
    rng = random.Random(11)
    lines = ["a", " a", "b ", "c", "d", "é", "", "  ", "\t", "long " * 50]
    texts = {k: "\n".join(rng.choices(lines, k=rng.choice([0, 1, 2, 3, 8, 30]))) for k in range(300)}
    texts |= {300: None, 301: "", 302: "only\nhere\ntwice\nonly\nhere\ntwice", 303: "\n".join(f"line {k}" for k in range(5000))}
    texts[304] = texts[303]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, line string").repartition(5)
    got = drop_repeated_lines(docs).collect()
    assert len(got) == len(texts) and {r["line"] for r in got} == {"x"}
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in got} == cleaned(texts)
