"""Models against closed forms and small independent NumPy fits (random made-up data)."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.functions.distributions import chi2_sf
from cohortlens.functions.quantiles import exact_quantile
from cohortlens.operators import effects as E
from cohortlens.operators import survival as V
from cohortlens.operators.concordance import _within_bucket, concordance_counts
from cohortlens.operators.design import Design
from cohortlens.operators.glm import fit_logistic
from cohortlens.study import Study

STUDY = Study()


def design_of(spark, rows, schema, numeric=(), indicators=()):
    df = spark.createDataFrame(rows, schema).cache()
    return Design(df, {}, list(numeric), list(indicators), list(indicators), df.count())


def test_crude_odds_ratio_closed_form(spark):
    rows = ([(f"a{i}", "Drug A", 1, 1) for i in range(30)] + [(f"b{i}", "Drug A", 1, 0) for i in range(10)]
            + [(f"c{i}", "Drug B", 0, 1) for i in range(20)] + [(f"d{i}", "Drug B", 0, 0) for i in range(20)])
    d = design_of(spark, rows, "patient_id string, treatment string, exposed int, improved_12mo int")
    r = E.crude_odds_ratio(d, STUDY).first()
    assert r["odds_ratio"] == pytest.approx(3.0)
    assert r["se_log_or"] == pytest.approx(0.483046, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.022945, abs=1e-6)
    fit = fit_logistic(d.frame, "improved_12mo", ["exposed"])
    assert math.exp(fit.coef[1]) == pytest.approx(3.0, rel=1e-8)
    assert fit.se("exposed") == pytest.approx(0.483046, abs=1e-6)


def numpy_logit(X, y):
    b = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        H = X.T @ (X * (p * (1 - p))[:, None])
        step = np.linalg.solve(H, X.T @ (y - p))
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-X @ b))
    return b, np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))


def test_logistic_matches_numpy_and_ignores_partitioning(spark):
    rng = np.random.default_rng(7)
    n = 600
    x1, x2, e = rng.normal(60, 10, n), rng.normal(0.5, 0.2, n), rng.integers(0, 2, n)
    y = (rng.random(n) < 1 / (1 + np.exp(-(-3 + 0.04 * x1 + 1.5 * x2 + 0.7 * e)))).astype(int)
    rows = [(f"p{i}", int(e[i]), float(x1[i]), float(x2[i]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "patient_id string, exposed int, age double, base double, y int")
    b, cov = numpy_logit(np.column_stack([np.ones(n), e, x1, x2]), y)
    for frame in (df, df.repartition(7, "patient_id"), df.orderBy(F.rand(3))):
        fit = fit_logistic(frame.cache(), "y", ["exposed", "age", "base"])
        assert fit.converged
        assert np.allclose(fit.coef, b, atol=1e-7)
        assert np.allclose(np.sqrt(np.diag(fit.cov)), np.sqrt(np.diag(cov)), atol=1e-7)


def test_separation_is_reported_as_not_converged(spark):
    rows = [(f"p{i}", i % 2, i % 2) for i in range(40)]
    df = spark.createDataFrame(rows, "patient_id string, exposed int, y int").cache()
    assert not fit_logistic(df, "y", ["exposed"]).converged


def numpy_efron(X, t, e):
    """Independent Efron fit: loops over distinct event times and the rows at risk."""
    b = np.zeros(X.shape[1])
    for _ in range(100):
        ll, U, I = 0.0, np.zeros_like(b), np.zeros((len(b), len(b)))
        r = np.exp(X @ b)
        for u in np.unique(t[e == 1]):
            risk = t >= u
            dead = (t == u) & (e == 1)
            d = dead.sum()
            for l in range(d):
                w = r[risk].sum() - l / d * r[dead].sum()
                s1 = (r[risk, None] * X[risk]).sum(0) - l / d * (r[dead, None] * X[dead]).sum(0)
                s2 = (np.einsum("i,ij,ik->jk", r[risk], X[risk], X[risk])
                      - l / d * np.einsum("i,ij,ik->jk", r[dead], X[dead], X[dead]))
                ll -= math.log(w)
                U -= s1 / w
                I += s2 / w - np.outer(s1, s1) / w ** 2
            ll += (X[dead] @ b).sum()
            U += X[dead].sum(0)
        step = np.linalg.solve(I, U)
        b = b + step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b, np.linalg.inv(I)


def brute_concordance(t, e, r):
    comp = conc = tied = 0
    for i in range(len(t)):
        if not e[i]:
            continue
        for j in range(len(t)):
            if t[i] < t[j] or (t[i] == t[j] and not e[j]):
                comp += 1
                conc += r[i] > r[j]
                tied += r[i] == r[j]
    return comp, conc, tied


def test_pairs_stay_whole_beyond_what_doubles_hold():
    n = 2**27 + 1  # its square is odd and above 2**53
    cells = pd.DataFrame({"b": [0.0, 0.0, 0.0], "r": [2.0, 1.0, 2.0], "t": [1, 2, 2], "n": [n, n, 3], "n_ev": [n, 0, 0]})
    found = _within_bucket(cells)
    assert found["concordant"].tolist() == [n * n] and found["tied"].tolist() == [3 * n]


def test_concordance_counts_every_pair_exactly(spark):
    rng = np.random.default_rng(5)
    n = 250
    t, e = rng.integers(1, 30, n), rng.integers(0, 2, n)
    r = np.round(rng.normal(0, 1, n), 1)      # rounded scores: many ties
    df = spark.createDataFrame([(int(t[i]), int(e[i]), float(r[i])) for i in range(n)], "t int, e int, r double")
    comp, conc, tied = brute_concordance(t, e, r)
    for per_bucket in (50_000, 20):            # one bucket, and many buckets
        c = concordance_counts(df, cells_per_bucket=per_bucket)
        assert (c["n_comparable"], c["n_concordant"], c["n_tied_risk"]) == (comp, conc, tied)


def test_kaplan_meier_example(spark):
    rows = [("a", "Drug A", 1, 1), ("b", "Drug A", 2, 1), ("c", "Drug A", 2, 0), ("d", "Drug A", 3, 1)]
    d = design_of(spark, rows, "patient_id string, treatment string, time_to_event_days int, event_observed int")
    km = [r["survival"] for r in V.kaplan_meier(d).orderBy("days").collect()]
    assert km == pytest.approx([0.75, 0.5, 0.0])
    risk = {r["days"]: r["n_at_risk"] for r in V.risk_table(d, STUDY).collect()}
    assert risk[0] == 4 and risk[90] == 0


@pytest.mark.parametrize("max_rows", [200_000, 50])
def test_weight_cap_is_numpy_linear_quantile(spark, max_rows):
    rng = np.random.default_rng(3)
    w = np.concatenate([rng.lognormal(0, 0.5, 3001), np.full(40, 2.5)])   # with a block of ties
    df = spark.createDataFrame([(float(x),) for x in w], "w double").repartition(6)
    for q in (0.99, 0.5, 0.0, 1.0):
        cap = exact_quantile(df, "w", q, max_rows=max_rows)
        assert cap == pytest.approx(float(np.quantile(w, q)), rel=1e-12)


def test_chi_square_tail():
    assert chi2_sf(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert chi2_sf(5.991465, 2) == pytest.approx(0.05, abs=1e-6)
    assert chi2_sf(50.0, 12) == pytest.approx(1.40e-6, rel=0.05)


def test_separated_outcomes_count_as_failed_fits_at_any_scale(spark):
    rows = [(f"p{i}", i % 2, 1 if i % 2 else i % 4 // 2, (i % 7) * 1e-4) for i in range(80)]  # all exposed improve
    df = spark.createDataFrame(rows, "patient_id string, exposed int, improved int, small double").cache()
    assert not fit_logistic(df, "improved", ["exposed"]).converged
    flipped = df.withColumn("y", F.when(F.col("patient_id").isin("p1", "p3"), 0).otherwise(F.col("improved")))
    fit = fit_logistic(flipped, "y", ["exposed", "small"])
    assert fit.converged and abs(fit.coef[2]) > 30  # large only because the column's scale is small


def test_quantile_of_a_large_block_of_ties_needs_no_ranking(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 900, 5.0).otherwise(F.col("id").cast("double")).alias("x"))
    assert exact_quantile(df, "x", 0.5, max_rows=50) == 5.0
