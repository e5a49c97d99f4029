"""Repairs against a search through all edits. All conversations here are made up for the tests."""

import random

import pytest

from cohortlens.llm.conversation_repair import FAULTS, repair_plans, repaired_turns, repairs

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}  # what may follow a role


def plain_repair(turns):
    """Cost and edits for (role initial, fault) pairs: the least over all edits, turn by turn."""
    found = {"": (0, "")}
    for role, fault in turns:
        new = {}
        for before, (cost, text) in every_insert(found):
            options = [(before, cost + 3, "D")]
            if fault not in ("blank", "duplicate"):
                for to in AFTER[before]:
                    if to == role or to != "s":
                        options.append((to, cost + (fault == "truncated") + (0 if to == role else 2), "K" if to == role else "R"))
            for to, total, edit in options:
                new.setdefault(to, []).append((total, text + edit))
        found = {to: min(options) for to, options in new.items()}
    return min(f for b, f in every_insert(found) if b in ("", "a"))


def every_insert(found):
    for role, (cost, text) in found.items():
        for n in range(4):
            yield role, (cost + 2 * n, text + "I" * n)
            role = AFTER[role][-1]


def test_repairs_match_a_search_through_all_edits():
    rng = random.Random(8)
    runs = [[(rng.choice("ssuuuaaa?"), rng.choice(["", "", *FAULTS])) for _ in range(rng.choice([1, 2, 5, 9, 40]))] for _ in range(600)]
    runs += [[("u", "")] * 300, [("a", "truncated"), ("u", "truncated")] * 150, [("?", "blank")] * 50]
    codes = [bytes("sua?".index(role) * 4 + FAULTS.index(fault) for role, fault in run) for run in runs]
    assert repairs(codes) == [plain_repair(run) for run in runs]


@pytest.fixture(scope="module")
def talks():
    return {
        1: [("user", "Hello."), ("assistant", "Good day!")],
        2: [("user", "Hello."), ("user", "Hello."), ("assistant", " \n"), ("tool", "Rain?")],
        3: [("assistant", "Well"), ("system", "Be kind.")],
        4: [(None, None)],
        5: [("user", f"Question {i}.") for i in range(30)] + [("user", "x" * 100_000)],
    }


def test_repaired_turns_follow_the_plan(spark, talks):
    rows = [(c, i if i else None, r, x, "extra", 7) for c, turns in talks.items() for i, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", "", 0)],
                                  "conv_id long, turn int, role string, text string, audit string, cost int").repartition(4)
    plans = repair_plans(turns).cache()
    plan = {r["conv_id"]: r for r in plans.collect()}
    assert sorted(plan) == [1, 2, 3, 4, 5]
    assert [plan[c]["audit"] for c in (1, 2, 4)] == ["KK", "KDDR", "D"]
    assert [plan[2][k] for k in ("turns", "blank", "duplicate", "truncated", "illegal", "cost")] == [4, 1, 1, 0, 2, 8]
    after = {}
    for r in sorted(repaired_turns(turns, plans).collect()):
        after.setdefault(r["conv_id"], []).append((r["role"], r["text"], r["edit"]))
    assert after[2] == [("user", "Hello.", "K"), ("assistant", "Rain?", "R")]
    assert 4 not in after
    for conv, found in after.items():
        initials = "".join(role[0] for role, _, _ in found).removeprefix("s")
        assert initials == "ua" * (len(initials) // 2)
        assert "".join(edit for _, _, edit in found) == plan[conv]["audit"].replace("D", "")
    assert repair_plans(turns.limit(0)).count() == 0
