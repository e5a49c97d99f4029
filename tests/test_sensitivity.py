"""Sensitivity to missing outcomes, curves from the published cohort, and load volumes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import effects as E
from cohortlens.operators import survival as V
from cohortlens.operators.design import build_design
from cohortlens.operators.sensitivity import missing_outcome_sensitivity
from cohortlens.study import Study

STUDY = Study(covariates=("age_at_index", "baseline_logmar", "sex"), categorical=("sex",))
SCHEMA = ("patient_id string, site_id string, index_date date, treatment string, age_at_index double, sex string, race string, "
          "has_prior_use int, baseline_logmar double, followup_logmar double, logmar_change double, improved_12mo int, "
          "injection_count_yr1 long, days_to_improve int, time_to_event_days int, event_observed int")


@pytest.fixture(scope="module")
def eligible(spark):
    """Made-up patients, a sixth of them without a 12-month measurement."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(300):
        a, base = i % 2, float(rng.uniform(0.2, 1))
        better = None if rng.random() < 1 / 6 else int(rng.random() < 0.3 + 0.2 * a + 0.3 * base)
        day = int(rng.integers(0, 40))
        rows.append((f"p{i}", f"S{i % 4}", None, "Drug A" if a else "Drug B", float(rng.normal(65, 8)), "FM"[i % 3 == 0], "White", 0, base,
                     None if better is None else base, None if better is None else 0.0, better, 4, None, day, int(rng.random() < 0.5)))
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_assumptions_match_fits_on_filled_outcomes(spark, eligible):
    def design(df):
        return build_design(df.withColumn("site_volume_tertile", F.lit("low")), STUDY)

    got = {r["assumption"]: r for r in missing_outcome_sensitivity(
        design(eligible.where("improved_12mo is not null")), eligible, STUDY).collect()}
    missing = eligible.where("improved_12mo is null").count()
    fills = {"none_improved": "0", "all_improved": "1", "worst_for_a": "int(treatment = 'Drug B')", "best_for_a": "int(treatment = 'Drug A')"}
    for name, fill in fills.items():
        filled = eligible.withColumn("improved_12mo", F.expr(f"coalesce(improved_12mo, {fill})"))
        want = E.g_computation(design(filled), STUDY).first()["risk_difference"]
        share = {r["treatment"]: r["s"] for r in filled.groupBy("treatment").agg(F.avg("improved_12mo").alias("s")).collect()}
        assert got[name]["adjusted_difference"] == pytest.approx(want, rel=1e-6)
        assert got[name]["crude_difference"] == pytest.approx(share["Drug A"] - share["Drug B"])
        assert (got[name]["n_patients"], got[name]["n_assumed"]) == (300, missing)
    assert (got["completers"]["n_patients"], got["completers"]["n_assumed"]) == (300 - missing, 0)
    crude = [r["crude_difference"] for r in got.values()]
    assert min(crude) == got["worst_for_a"]["crude_difference"] and max(crude) == got["best_for_a"]["crude_difference"]


def test_published_curves_extend_the_product_limit_to_day_0(eligible):
    cohort = eligible.where("improved_12mo is not null")
    got = {(r["treatment"], r["days"]): r for r in V.incidence_curves(cohort, STUDY).collect()}
    km = V.product_limit(cohort.where("time_to_event_days > 0")).collect()
    assert len(got) == len(km) + 2
    for r in km:
        mine = got[r["treatment"], r["days"]]
        assert mine["cum_incidence"] == pytest.approx(1 - r["survival"])
        assert all(mine[c] == r[c] for c in ("n_at_risk", "n_events", "n_censored"))
    first = got["Drug A", 0]
    assert first["n_at_risk"] == cohort.where("treatment = 'Drug A' and time_to_event_days > 0").count() and first["ci_high"] == 0
