"""Retention and switching on small hand-worked cases."""

from datetime import date, timedelta

from cohortlens.operators.persistence import retention_by_baseline_quartile, treatment_switching
from cohortlens.study import Study

STUDY = Study()
DAY = date(2020, 3, 1)


def test_equal_baselines_share_a_quartile_and_ineligible_patients_do_not_count(spark):
    a, b = STUDY.study_drugs[:2]
    people = [(f"p{i}", a if i % 2 else b, 60.0, "F", 0) for i in range(8)]
    people += [("young", a, 12.0, "F", 0), ("prior", a, 60.0, "M", 1), ("unsexed", a, 60.0, None, 0), ("unmeasured", a, 60.0, "M", 0)]
    sight = [0.1, 0.1, 0.1, 0.3, 0.4, 0.5, 0.9, 0.9]
    parts = {
        "index_demographics": spark.createDataFrame(
            people, "patient_id string, treatment string, age_at_index double, sex string, has_prior_use int"),
        "baseline_measure": spark.createDataFrame(
            [(f"p{i}", v) for i, v in enumerate(sight)] + [("young", 0.0), ("prior", 0.0), ("unsexed", 0.0)],
            "patient_id string, baseline_logmar double"),
        "followup_measure": spark.createDataFrame([("p0",), ("p1",), ("p5",), ("young",)], "patient_id string"),
    }
    got = {(r.quartile, r.treatment): (r.n_patients, r.n_retained, r.share_retained)
           for r in retention_by_baseline_quartile(parts, STUDY).collect()}
    # patients with strictly better sight: 0 0 0 3 4 5 6 6 of 8
    assert got == {(1, b): (2, 1, 0.5), (1, a): (1, 1, 1.0), (2, a): (1, 0, 0.0), (3, b): (1, 0, 0.0), (3, a): (1, 1, 1.0),
                   (4, b): (1, 0, 0.0), (4, a): (1, 0, 0.0)}


def test_switches_count_from_the_day_after_index_to_day_365(spark):
    a, b = STUDY.study_drugs[:2]
    cohort = spark.createDataFrame([(f"p{i}", DAY, a) for i in range(5)] + [("q", DAY, b)],
                                   "patient_id string, index_date date, treatment string")
    given = [("p0", b, 0), ("p1", b, 1), ("p1", b, 9), ("p2", b, 365), ("p3", b, 366), ("p4", a, 30), ("q", b, 40)]
    injections = spark.createDataFrame([(p, m, DAY + timedelta(days=d)) for p, m, d in given],
                                       "patient_id string, medication string, injection_date date")
    got = {r.treatment: tuple(r)[1:] for r in treatment_switching(cohort, injections, STUDY).collect()}
    assert got == {a: (5, 2, 0.4, 183.0), b: (1, 0, 0.0, None)}
