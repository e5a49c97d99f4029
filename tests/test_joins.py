"""Hot-key handling: salted joins and map-side deduplication keep results exact."""

import dataclasses

import pytest

from cohortlens.operators import cohort as C
from cohortlens.operators import curate as K
from cohortlens.operators.joins import keep_first, skew_safe_join
from cohortlens.plans.oracle import COHORT
from cohortlens.study import Study
from tests.compare import assert_same, duck


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # One key holds most rows, some keys are null; made-up ids.
    big = spark.createDataFrame([("hot" if i % 4 else f"k{i % 9}", i) for i in range(400)]
                                + [(None, 1000 + i) for i in range(50)], "k string, v int")
    small = spark.createDataFrame([("hot", "H"), ("k0", "A"), ("k4", "B"), ("k8", None), ("zz", "Z")], "k string, s string")
    plain = sorted(map(tuple, big.join(small, "k", how).collect()), key=str)
    salted = sorted(map(tuple, skew_safe_join(big, small, "k", how, min_rows=7).collect()), key=str)
    assert salted == plain


def test_keep_first_takes_smallest_ordinal(spark):
    df = spark.createDataFrame([("a", 3, "late"), ("a", 1, "first"), (None, 2, "n1"), (None, 0, "n0")],
                               "k string, row_no int, v string")
    got = {r["k"]: r["v"] for r in keep_first(df, ["k"]).collect()}
    assert got == {"a": "first", None: "n0"}


def test_cohort_with_salting_matches_sql(spark, root):
    folder = f"{root}/odd"
    study = dataclasses.replace(Study(), heavy_key_rows=5)
    raw = {t: spark.read.parquet(f"{folder}/{t}.parquet")
           for t in ("patients", "encounters", "diagnoses", "injections", "visual_acuity")}
    cohort = C.build_cohort(K.curate_all(raw, study), study)
    assert_same(cohort, duck(folder), COHORT)


def test_a_table_without_hot_keys_is_not_grouped_by_its_keys(spark, monkeypatch):
    from cohortlens.operators import joins as J
    rows = spark.range(200).selectExpr("concat('k', id % 50) k", "id v")
    assert {(r["k"], r["_salts"]) for r in J.hot_keys(rows, ["k"], 4, groups=3)} == {(f"k{i}", 1) for i in range(50)}
    monkeypatch.setattr(J, "heavy_keys", None)  # would fail if called
    assert J.hot_keys(rows, ["k"], 100) == []


def test_rows_are_sorted_by_a_hash_before_their_text_keys(spark):
    first = keep_first(spark.createDataFrame([("a", 1)], "k string, row_no int"), ["k"])
    plan = first._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in plan.splitlines() if "Sort [" in line]
    assert sorts and all("Sort [_w" in line for line in sorts)


def test_keep_first_passes_over_rows_that_are_not_valid(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 3, "late"), ("a", 2, "first"), ("b", 1, None)], "k string, row_no int, v string")
    assert [tuple(r) for r in keep_first(df, ["k"], valid=df.v.isNotNull()).collect()] == [("a", 2, "first")]
