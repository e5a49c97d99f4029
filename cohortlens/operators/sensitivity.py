"""How far the effect depends on patients without a 12-month measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.bootstrap import ReplicateFits, fit_replicates, once
from cohortlens.operators.cohort import enrich_cohort
from cohortlens.operators.design import Design, build_design
from cohortlens.operators.effects import OUTCOME, _rows, _schema, g_computation, outcome_features
from cohortlens.operators.glm import INTERCEPT, LogitFit
from cohortlens.study import Study

# What unmeasured patients on the study drug and on the reference drug are taken to have had.
ASSUMPTIONS = {"none_improved": (0, 0), "all_improved": (1, 1), "worst_for_a": (0, 1), "best_for_a": (1, 0)}


def missing_outcome_sensitivity(completers: Design, eligible: DataFrame, study: Study) -> DataFrame:
    """The crude and adjusted difference in the share improved, under each assumption about unmeasured patients.

    ``completers`` is the design of the cohort. ``eligible`` has the cohort's columns for all who meet its criteria with
    or without a 12-month measurement. The models of the four assumptions are fitted together: each step reads the
    patients once. An arm without patients and a model without a fit give null.
    """
    known = F.col(OUTCOME).isNotNull()
    marked = enrich_cohort(eligible, study).withColumn("assumed", (~known).cast("int")).withColumn(OUTCOME, F.coalesce(OUTCOME, F.lit(0)))
    design = build_design(marked, study, keep=("assumed",))
    frame = design.frame
    for name, (treated, untreated) in ASSUMPTIONS.items():
        guess = F.when(F.col("exposed") == 1, treated).otherwise(untreated)
        frame = frame.withColumn(name, F.when(F.col("assumed") == 1, guess).otherwise(F.col(OUTCOME)))
    frame = frame.cache()

    terms = [INTERCEPT, *outcome_features(design, False, study)]
    models = {name: ReplicateFits(name, terms, 1, "exposed", once) for name in ASSUMPTIONS}
    fit_replicates(frame, list(models.values()))
    shares = {r["exposed"]: r for r in frame.groupBy("exposed").agg(
        F.avg(F.when(F.col("assumed") == 0, F.col(OUTCOME))).alias("completers"), F.sum("assumed").alias("n_assumed"),
        *(F.avg(name).alias(name) for name in ASSUMPTIONS)).collect()}

    def crude(name: str) -> float | None:
        arms = [shares[e][name] if e in shares else None for e in (1, 0)]
        return None if None in arms else arms[0] - arms[1]

    rows = [{"assumption": "completers", "n_patients": completers.n, "n_assumed": 0, "crude_difference": crude("completers"),
             "adjusted_difference": g_computation(completers, study).first()["risk_difference"]}]
    for name, model in models.items():
        row = {"assumption": name, "n_patients": design.n, "n_assumed": sum(r["n_assumed"] for r in shares.values()),
               "crude_difference": crude(name)}
        if model.good[0] and model.basis[0].shape[1] == len(terms):
            fit = LogitFit(terms, model.coef[0], None, float(model.loglik[0]), design.n, True, 0)
            row["adjusted_difference"] = g_computation(design, study, fit).first()["risk_difference"]
        rows.append(row)
    return _rows(frame.sparkSession, rows, _schema(
        ("assumption", "s"), ("n_patients", "l"), ("n_assumed", "l"), ("crude_difference", "d"), ("adjusted_difference", "d")))
