"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn and then user and assistant in turns. Each turn of
a damaged one becomes a symbol of its role and fault. The cheapest edits are a shortest path through the four
states of that rule, and what a run of symbols costs between any two states is a small matrix. The matrix of
two runs in a row is the min-plus product of theirs.

Conversations consist of few patterns, so their symbols are first compressed to a grammar: the most frequent
pair of neighbours becomes a new symbol, again and again. One matrix is worked out per rule of the grammar,
from those of its two halves, and all conversations at hand use it. Each entry also keeps the state between
the halves, a rope from which the list of edits is read when it's needed, and its rank among the entries by
that list, which decides between repairs of equal cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.words import in_small_batches

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs
ROLES = {"u": "user", "a": "assistant"}
# State after the turns so far: none, a system turn, a user turn, an assistant turn. What may follow each:
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
SOUND = (0, 3)
FAR = 1 << 48
SYMBOLS_AT_ONCE = 1 << 18
# A symbol is one letter: the role's place in "sua?" and the fault's in this list.
FAULTS = ["", "blank", "duplicate", "truncated"]
REPORT = "conv_id long, turns long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _inserts(state: int, n: int) -> int:
    """The state after ``n`` inserted turns."""
    for _ in range(n):
        state = next(to for role, to in NEXT[state].items() if role != "s")
    return state


class Grammar:
    """Symbols 0 to 15 for single turns, and rules for pairs of symbols, each with its matrix."""

    def __init__(self):
        self.halves: list[tuple[int, int] | None] = []
        self.cost: list[np.ndarray] = []
        self.rank: list[np.ndarray] = []
        self.rope: list[np.ndarray | list] = []
        for symbol in range(16):
            self._turn("sua?"[symbol // 4], FAULTS[symbol % 4])

    def _turn(self, role: str, fault: str) -> None:
        best = [[(FAR, "")] * 4 for _ in range(4)]
        for start in range(4):
            for n in range(3):  # turns inserted before this one; more lead nowhere new
                at, lead = _inserts(start, n), n * INSERT
                edits = [(at, DELETE, "D")]
                if fault not in ("blank", "duplicate"):
                    extra = TRUNCATED * (fault == "truncated")
                    edits += [(to, extra + (KEEP if r == role else REROLE), "K" if r == role else "R")
                              for r, to in NEXT[at].items() if r == role or r != "s"]
                for to, cost, edit in edits:
                    best[start][to] = min(best[start][to], (lead + cost, "I" * n + edit))
        texts = [[text for _, text in row] for row in best]
        self.halves.append(None)
        self.cost.append(np.array([[cost for cost, _ in row] for row in best]))
        self.rank.append(np.unique(np.array(texts).ravel(), return_inverse=True)[1].reshape(4, 4))
        self.rope.append(texts)

    def join(self, left: int, right: int) -> int:
        """A new rule for ``left`` followed by ``right``. No list of edits over the same turns begins another one,
        as each ends with a turn's own edit, so comparing the halves one after the other compares the whole."""
        cost = np.minimum(self.cost[left][:, :, None] + self.cost[right][None], FAR)
        order = self.rank[left][:, :, None] * 16 + self.rank[right][None]
        rope = (cost * 256 + order).argmin(1)
        pick = (np.arange(4)[:, None], rope, np.arange(4)[None])
        self.halves.append((left, right))
        self.cost.append(cost[pick])
        self.rank.append(np.unique(order[pick].ravel(), return_inverse=True)[1].reshape(4, 4))
        self.rope.append(rope)
        return len(self.halves) - 1

    def edits(self, symbol: int, start: int, end: int) -> str:
        out, todo = [], [(symbol, start, end)]
        while todo:
            symbol, start, end = todo.pop()
            if self.halves[symbol] is None:
                out.append(self.rope[symbol][start][end])
            else:
                between = int(self.rope[symbol][start][end])
                todo += [(self.halves[symbol][1], between, end), (self.halves[symbol][0], start, between)]
        return "".join(out)

    def compress(self, runs: list[np.ndarray]) -> list[np.ndarray]:
        """The runs with frequent pairs replaced by rules, until no pair is a 256th of what is left."""
        breaks = np.full(1, -1)
        text = np.concatenate([part for run in runs for part in (run, breaks)])
        while len(text) > 1:
            a, b = text[:-1], text[1:]
            names, n = np.unique(np.where((a < 0) | (b < 0), -1, a << 32 | b), return_counts=True)
            n[names < 0] = 0
            top = int(n.argmax())
            if n[top] < max(2, len(text) // 256):
                break
            left, right = int(names[top]) >> 32, int(names[top]) & 0xFFFFFFFF
            at = np.flatnonzero((a == left) & (b == right))
            if left == right:  # of a longer repetition, every other pair
                first = np.concatenate([[True], np.diff(at) > 1])
                at = at[(at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0]
            text[at] = self.join(left, right)
            text = np.delete(text, at + 1)
        return [part[:-1] for part in np.split(text, np.flatnonzero(text < 0) + 1)[:-1]]

    def repair(self, run: np.ndarray) -> tuple[int, str]:
        """Cost and edits of the cheapest repair; of several, the first in ASCII order."""
        cost, rank, back = np.array([0, FAR, FAR, FAR]), np.zeros(4, np.int64), []
        for symbol in run:
            total = np.minimum(cost[:, None] + self.cost[symbol], FAR)
            order = rank[:, None] * 16 + self.rank[symbol]
            before = (total * 256 + order).argmin(0)
            back.append(before)
            cost, order = total[before, range(4)], order[before, range(4)]
            rank = np.unique(order, return_inverse=True)[1]
        close = [next(n for n in range(3) if _inserts(state, n) in SOUND) if state else 0 for state in range(4)]
        state = min(range(4), key=lambda s: (cost[s] + INSERT * close[s], rank[s]))
        total, edits = int(cost[state]) + INSERT * close[state], ["I" * close[state]]
        for symbol, before in zip(run[::-1], back[::-1], strict=True):
            edits.append(self.edits(symbol, int(before[state]), state))
            state = int(before[state])
        return total, "".join(edits[::-1])


def repairs(runs: list[bytes]) -> list[tuple[int, str]]:
    """Cost and edits for each run of symbols (a byte each). Equal runs are worked out once."""
    distinct = list(dict.fromkeys(runs))
    grammar = Grammar()
    short = grammar.compress([np.frombuffer(run, np.uint8).astype(np.int64) for run in distinct])
    found = {run: grammar.repair(symbols) for run, symbols in zip(distinct, short, strict=True)}
    return [found[run] for run in runs]


def _ordered(turns: DataFrame, *columns: str) -> DataFrame:
    """The turns of each conversation in one order: by number, null first, then by a digest of role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("said"))
    return rows.select("conv_id", "turn", "said", *columns)


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its faults and the cheapest repair.

    ``blank`` (no character but white space), ``duplicate`` (role and text as in an earlier turn) and ``truncated`` (the
    last character isn't ``.``, ``!`` or ``?``) count turns by their first fault, ``illegal`` the neighbours that aren't
    system and user, user and assistant, or assistant and user. ``audit`` has a letter per edit: K keeps a turn, R (2)
    makes it a user's or an assistant's, D (3) deletes it, as blank and duplicate ones must be, and I (2) inserts an
    empty turn. Truncated turns that stay add 1 to ``cost``. Of several cheapest lists the first in ASCII order counts.

    Null turns come first, and turns of equal number in the order of a digest. Null roles and texts are empty; roles
    count by their first letter. Rows without ``conv_id`` and extra columns are ignored. Only a byte per turn is held.
    """
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    role = F.col("role")
    initial = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)
    copy = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy(F.asc_nulls_first("turn")))
    fault = (F.when(F.col("last") == "", 1).when(F.col("copy") > 1, 2)
             .when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0))
    marked = (_ordered(turns, initial.alias("initial"), last.alias("last")).repartition("conv_id").withColumn("copy", copy)
              .select("conv_id", "turn", "said", "copy", (F.col("initial") * 4 + fault).cast("tinyint").alias("symbol"))
              .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "said", "copy").select("conv_id", "symbol"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, runs, size = [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch.column("conv_id").to_numpy()
            symbols = batch.column("symbol").to_numpy().astype(np.uint8)
            starts = np.flatnonzero(np.diff(conv, prepend=conv[:1] - 1))
            for start, end in zip(starts, [*starts[1:], len(conv)], strict=True):
                if not ids or ids[-1] != conv[start]:
                    if size > SYMBOLS_AT_ONCE:
                        yield report(ids, runs)
                        ids, runs, size = [], [], 0
                    ids.append(int(conv[start]))
                    runs.append(bytearray())
                runs[-1] += symbols[start:end].tobytes()
                size += int(end - start)
        if ids:
            yield report(ids, runs)

    legal = np.zeros((4, 4), bool)
    legal[[0, 1, 2], [1, 2, 1]] = True

    def report(ids: list[int], runs: list[bytearray]) -> pa.RecordBatch:
        runs = [bytes(run) for run in runs]
        rows = []
        for conv, run, (cost, audit) in zip(ids, runs, repairs(runs), strict=True):
            symbols = np.frombuffer(run, np.uint8)
            counts = np.bincount(symbols % 4, minlength=4).tolist()
            illegal = int((~legal[symbols[:-1] // 4, symbols[1:] // 4]).sum())
            rows.append((conv, len(run), *counts[1:], illegal, cost, audit))
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)],
                                          [field.split()[0] for field in REPORT.split(", ")])

    return in_small_batches(marked).mapInArrow(plan, REPORT)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit`` (K, R or I) of every turn after the repair.

    ``plans`` is the result of :func:`repair_plans` for the same turns. Texts are moved once. The rows of a conversation
    follow each other within one partition, and none is held while they pass."""
    text = _ordered(turns, F.lit(None).cast("string").alias("audit"), "role", "text")
    audit = plans.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                         F.lit(None).cast("binary").alias("said"), "audit",
                         F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    rows = audit.union(text).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "said").select("conv_id", "audit", "role", "text")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, last, at, place, state = "", 0, 0, 0, 0
        for batch in batches:
            out = []
            for conv, audit, role, text in zip(*(batch.column(c) for c in ("conv_id", "audit", "role", "text")), strict=True):
                if audit.is_valid:
                    edits, at, place, state = audit.as_py(), 0, 0, 0
                    last = len(edits.rstrip("I"))
                    continue
                stop = at + 1
                while edits[stop - 1] == "I":
                    stop += 1
                if stop == last:  # what is inserted after the last turn comes with it
                    stop = len(edits)
                pending, at = edits[at:stop], stop
                for edit in pending:
                    if edit == "D":
                        continue
                    if edit == "K":
                        new, said = role.as_py(), text.as_py()
                    else:
                        new = ROLES[next(r for r in NEXT[state] if r != "s")]
                        said = text.as_py() if edit == "R" else ""
                    state = NEXT[state][new[0]]
                    out.append((conv.as_py(), place, new, said, edit))
                    place += 1
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*out, strict=True) if out else [[]] * 5,
                [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()], strict=True)],
                ["conv_id", "place", "role", "text", "edit"])

    return in_small_batches(rows).mapInArrow(follow, "conv_id long, place long, role string, text string, edit string")
