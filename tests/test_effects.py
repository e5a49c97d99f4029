"""Weights, balance and standardisation against plain NumPy, and their results without a propensity model."""

import numpy as np
import pytest

from cohortlens.operators import effects as E
from cohortlens.operators.design import Design
from cohortlens.study import Study

STUDY = Study()
SCHEMA = ("patient_id string, treatment string, sex string, exposed int, improved_12mo int, age_at_index double, baseline_logmar double, "
          "sex_M double, sex_F double, injection_count_yr1 long, logmar_change double, time_to_event_days int, event_observed int")


def made_up(n=400, separated=False):
    rng = np.random.default_rng(21)
    age, base, male = rng.normal(65, 9, n), rng.uniform(0.2, 1, n), rng.random(n) < 0.5
    exposed = age > 65 if separated else rng.random(n) < 1 / (1 + np.exp(-(age - 65) / 6))
    better = rng.random(n) < 1 / (1 + np.exp(-(0.6 * exposed + base - 0.7)))
    return [(f"p{i}", "Drug A" if exposed[i] else "Drug B", "M" if male[i] else "F", int(exposed[i]), int(better[i]), float(age[i]),
             float(base[i]), float(male[i]), float(not male[i]), int(3 + i % 5), 0.1, int(30 + i % 300), int(i % 3 > 0)) for i in range(n)]


def design_of(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
    return Design(frame, {"sex": ["F", "M"]}, ["age_at_index", "baseline_logmar"], ["sex_M"], ["sex_F", "sex_M"], len(rows))


def logit(x, y, w=None):
    b, w = np.zeros(x.shape[1]), np.ones(len(x)) if w is None else w
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b = b + np.linalg.solve(x.T @ (x * (w * p * (1 - p))[:, None]), x.T @ (w * (y - p)))
    return b


@pytest.fixture(scope="module")
def data():
    rows = made_up()
    x = np.array([[1, r[3], r[5], r[6], r[7]] for r in rows], float)
    return rows, x, np.array([r[4] for r in rows], float)


def test_standardised_risks_and_direct_effect(spark, data):
    rows, x, y = data
    b = logit(x, y)
    r1, r0 = (np.mean(1 / (1 + np.exp(-(np.column_stack([x[:, 0], np.full(len(x), e), x[:, 2:]]) @ b)))) for e in (1, 0))
    got = E.g_computation(design_of(spark, rows), STUDY).first()
    assert [got["risk_treated"], got["risk_untreated"], got["risk_ratio"]] == pytest.approx([r1, r0, r1 / r0], rel=1e-8)
    held = logit(np.column_stack([x, [r[9] for r in rows]]), y)
    assert E.direct_effect(design_of(spark, rows), STUDY).first()["odds_ratio"] == pytest.approx(np.exp(held[1]), rel=1e-6)


def test_weights_balance_and_weighted_odds(spark, data):
    rows, x, y = data
    e, z = x[:, 1], x[:, [0, 2, 3, 4]]
    ps = 1 / (1 + np.exp(-z @ logit(z, e)))
    clipped = np.clip(ps, *STUDY.ps_clip)
    raw = np.where(e == 1, e.mean() / clipped, (1 - e.mean()) / (1 - clipped))
    w = np.minimum(raw, np.quantile(raw, 0.99))
    design = design_of(spark, rows)
    got = {r["patient_id"]: r for r in E.iptw_weights(design, STUDY).collect()}
    assert [got[r[0]]["iptw"] for r in rows] == pytest.approx(list(w), rel=1e-7)
    cell = [(w * (e == i) * (y == j)).sum() for i in (1, 0) for j in (1, 0)]
    assert E.iptw_odds_ratio(design, STUDY).first()["odds_ratio"] == pytest.approx(cell[0] * cell[3] / (cell[1] * cell[2]), rel=1e-7)

    def smd(v, w):
        m = [np.average(v[e == i], weights=w[e == i]) for i in (1, 0)]
        s = [np.average((v[e == i] - k) ** 2, weights=w[e == i]) for i, k in zip((1, 0), m, strict=True)]
        return round(abs(m[0] - m[1]) / np.sqrt(sum(s) / 2), 3)

    balance = {r["covariate"]: r for r in E.smd_balance(design, STUDY).collect()}
    assert balance["age_at_index"]["smd_unweighted"] == smd(x[:, 2], np.ones(len(x)))
    assert balance["age_at_index"]["smd_weighted"] == smd(x[:, 2], w)
    free = np.where(e == 1, e.mean() / ps, (1 - e.mean()) / (1 - ps))
    table = {r["covariate"]: r for r in E.balance_table(design, STUDY).collect()}
    means = [np.average(x[e == i, 4], weights=free[e == i]) for i in (1, 0)]
    assert table["sex_M"]["diff_adj"] == pytest.approx(means[0] - means[1], rel=1e-6)
    assert table["ess_Drug A"]["diff_adj"] == pytest.approx(free[e == 1].sum() ** 2 / (free[e == 1] ** 2).sum(), rel=1e-6)
