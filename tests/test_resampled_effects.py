"""Bootstrap intervals and linear models against plain NumPy on made-up patients."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.functions.distributions import t_quantile, two_sided_t_p
from cohortlens.operators import bootstrap as B
from cohortlens.operators.design import Design
from cohortlens.operators.linear import change_effect
from cohortlens.study import Study

STUDY = Study()
SCHEMA = ("patient_id string, treatment string, exposed int, improved_12mo int, age_at_index double, race_Other double, "
          "race_White double, logmar_change double")


@pytest.fixture(scope="module")
def patients():
    rng = np.random.default_rng(12)
    n = 500
    age, race = rng.normal(65, 9, n), rng.choice(3, n, p=[0.5, 0.49, 0.01])
    exposed = rng.random(n) < 1 / (1 + np.exp(-(age - 65) / 9))
    better = rng.random(n) < 1 / (1 + np.exp(-(0.5 * exposed - (age - 65) / 15)))
    change = 0.1 * exposed - 0.004 * (age - 65) + rng.normal(0, 0.2, n)
    return [(f"p{i}", "Drug A" if exposed[i] else "Drug B", int(exposed[i]), int(better[i]), float(age[i]), float(race[i] == 2),
             float(race[i] == 1), float(change[i])) for i in range(n)]


def design_of(spark, rows, races=("race_Other", "race_White")):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
    return Design(frame, {}, ["age_at_index"], list(races), [], len(rows))


def fitted(x, y):
    """Fitted risks and coefficients of a plain logistic fit; columns without values are left out."""
    used = np.abs(x).sum(0) > 0
    x, b = x[:, used], np.zeros(used.sum())
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
        b += step
        if np.abs(step).max() < 1e-10:
            break
    return b, used


def test_replicates_match_fits_on_drawn_tables(spark, patients):
    design = design_of(spark, patients)
    found = B.replicate_effects(design, STUDY, 12)
    hashes = {r["patient_id"]: r["h"] for r in design.frame.select("patient_id", F.xxhash64("patient_id").alias("h")).collect()}
    times = B.draws(np.array([hashes[p[0]] for p in patients]), np.arange(12)).astype(int)
    data = np.array([[1, *p[2:7]] for p in patients], float)[:, [0, 1, 3, 4, 5, 2]]  # ones, exposed, covariates, outcome
    compared = 0
    for k in range(12):
        drawn = np.repeat(data, times[:, k], axis=0)
        x, y, e = drawn[:, :5], drawn[:, 5], drawn[:, 1]
        if drawn[:, 3].sum() and len(set(drawn[drawn[:, 3] == 1, 5])) == 1:
            assert math.isnan(found["risk_difference"][k])  # one race with one outcome has no finite fit
            continue
        b, used = fitted(x, y)
        sides = [np.column_stack([np.ones(len(x)), np.full(len(x), side), x[:, 2:]])[:, used] @ b for side in (1, 0)]
        r1, r0 = (np.mean(1 / (1 + np.exp(-eta))) for eta in sides)
        assert [found[m][k] for m in B.MEASURES[:3]] == pytest.approx([r1 - r0, r1 / r0, r1 / (1 - r1) / (r0 / (1 - r0))], rel=1e-6)
        z = x[:, [0, 2, 3, 4]]
        if not (drawn[:, 3].sum() and len(set(drawn[drawn[:, 3] == 1, 1])) == 1):
            b, used = fitted(z, e)
            ps = np.clip(1 / (1 + np.exp(-z[:, used] @ b)), *STUDY.ps_clip)
            w = np.where(e == 1, e.mean() / ps, (1 - e.mean()) / (1 - ps))
            w = np.minimum(w, np.quantile(w, STUDY.weight_cap_quantile))
            cell = [(w * (e == i) * (y == j)).sum() for i in (1, 0) for j in (1, 0)]
            assert found["iptw_or"][k] == pytest.approx(cell[0] * cell[3] / (cell[1] * cell[2]), rel=1e-5)
            compared += 1
    assert compared


def test_intervals_follow_the_spread_of_replicates(spark, patients):
    design = design_of(spark, [p for p in patients if not p[5]], ["race_White"])
    rows = {r["measure"]: r for r in B.bootstrap_effects(design, STUDY, 60).collect()}
    assert set(rows) == set(B.MEASURES)
    r = rows["risk_ratio"]
    assert r["n_replicates"] == 60 and 0.02 < r["std_error"] < 0.5
    assert r["ci_high"] / r["estimate"] == pytest.approx(math.exp(1.959964 * r["std_error"]), rel=1e-5)


def test_replicates_without_a_contrast_do_not_count(spark, patients):
    rows = {r["measure"]: r for r in B.bootstrap_effects(design_of(spark, [p for p in patients if p[2]]), STUDY, 5).collect()}
    assert all(r["estimate"] is None and r["ci_low"] is None and r["n_replicates"] == 0 for r in rows.values())


def test_change_effect_matches_least_squares(spark, patients):
    got = {r["model"]: r for r in change_effect(design_of(spark, patients), STUDY).collect()}
    data = np.array([[1, p[2], p[4], p[5], p[6], p[7]] for p in patients], float)
    for model, k in (("crude", 2), ("adjusted", 5)):
        x, y = data[:, :k], data[:, 5]
        b, rss, *_ = np.linalg.lstsq(x, y, rcond=None)
        se = math.sqrt(rss[0] / (len(y) - k) * np.linalg.inv(x.T @ x)[1, 1])
        r = got[model]
        assert [r["n"], r["difference"], r["std_error"]] == pytest.approx([500, b[1], se], rel=1e-8)
        assert r["ci_low"] == pytest.approx(b[1] - t_quantile(0.975, len(y) - k) * se)
    assert got["crude"]["difference"] == pytest.approx(data[data[:, 1] == 1, 5].mean() - data[data[:, 1] == 0, 5].mean())


def test_change_effect_is_null_without_a_unique_fit(spark, patients):
    for rows in ([p for p in patients if p[2]], patients[:2]):
        assert [r["difference"] for r in change_effect(design_of(spark, rows), STUDY).collect()] == [None, None]
    twice = [(*p[:6], p[5], p[7]) for p in patients]
    got = {r["model"]: r["difference"] for r in change_effect(design_of(spark, twice), STUDY).collect()}
    assert got["adjusted"] is None and got["crude"] is not None


def test_student_t_tails():
    assert two_sided_t_p(2.228139, 10) == pytest.approx(0.05, abs=1e-7)
    assert two_sided_t_p(12.706205, 1) == pytest.approx(0.05, abs=1e-7)
    assert two_sided_t_p(0.0, 5) == pytest.approx(1.0)
    assert t_quantile(0.975, 1e7) == pytest.approx(1.959964, abs=1e-5)
