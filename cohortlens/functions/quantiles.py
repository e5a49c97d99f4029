"""Exact quantiles without gathering a column into one task.

The value at a rank is found by narrowing: approximate quantiles give a bracket around the
wanted ranks, two counts place it exactly, and the bracket shrinks until it holds at most
``max_rows`` values; only that slice is ranked in one window. Each round is a scan plus a
mergeable summary, so memory per task stays bounded at any row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def values_at_ranks(df: DataFrame, col: str, ranks: list[int], n: int, max_rows: int = 200_000) -> dict[int, float]:
    """Values at 0-based ranks of ``col`` in ascending order (nulls excluded, ``n`` non-null values)."""
    lo_rank, hi_rank = min(ranks), max(ranks)
    sub = df.select(F.col(col).alias("x")).where(F.col("x").isNotNull())
    below = 0                       # values strictly below the current slice
    size = n
    lo_val = hi_val = None
    margin = 0.01
    while size > max_rows:
        p_lo = max(0.0, (lo_rank - below) / size - margin)
        p_hi = min(1.0, (hi_rank - below) / size + margin)
        a, b = sub.approxQuantile("x", [p_lo, p_hi], margin / 10)
        # Values tied at both ranks need no ranking, however many they are.
        for v in (a, b):
            c = sub.agg(F.count_if(F.col("x") < v).alias("lt"), F.count_if(F.col("x") == v).alias("eq")).first()
            if below + c["lt"] <= lo_rank and hi_rank < below + c["lt"] + c["eq"]:
                return {k: v for k in ranks}
        c = sub.agg(F.count_if(F.col("x") < a).alias("lt"),
                    F.count_if((F.col("x") >= a) & (F.col("x") <= b)).alias("inside")).first()
        if below + c["lt"] <= lo_rank and below + c["lt"] + c["inside"] > hi_rank and c["inside"] < size:
            below += c["lt"]
            size = c["inside"]
            lo_val, hi_val = a, b
            sub = sub.where((F.col("x") >= a) & (F.col("x") <= b))
        else:
            margin *= 2     # the summary missed the ranks: widen the bracket
            if margin >= 1:
                break
    w = Window.orderBy("x")
    # The slice is small by construction (or the whole column when it already was).
    ranked = sub.withColumn("rk", F.row_number().over(w) - 1 + F.lit(below))
    got = {r["rk"]: r["x"] for r in ranked.where(F.col("rk").isin(*ranks)).collect()}
    return {k: got[k] for k in ranks}


def exact_quantile(df: DataFrame, col: str, q: float, max_rows: int = 200_000) -> float | None:
    """The q-quantile by linear interpolation between order statistics at q (n - 1), as NumPy does."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    pos = q * (n - 1)
    k0 = math.floor(pos)
    k1 = min(k0 + 1, n - 1)
    v = values_at_ranks(df, col, sorted({k0, k1}), n, max_rows)
    return v[k0] + (pos - k0) * (v[k1] - v[k0])
