"""Comparison of a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("patients", "encounters", "diagnoses", "injections", "visual_acuity", "landing_files")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_df, con, sql: str, tol: float = 1e-9):
    cols = spark_df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()), key=_key)
    res = con.sql(sql)
    dcols = [c.lower() for c in res.columns]
    want_raw = res.fetchall()
    idx = [dcols.index(c.lower()) for c in cols]
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in want_raw), key=_key)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"\nspark:  {g}\nduckdb: {w}"
