"""The scheduled jobs of a study: validate-and-curate, build-and-analyse, and the whole run.

Each job reads its input, writes its layers under one root folder and returns a small status
frame. The quality gate is decided on the driver from one aggregated row; on FAIL the findings
are written and nothing reaches the curated layer. Every run appends to the audit whatever happens.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cohort as C
from cohortlens.operators import curate as K
from cohortlens.operators import quality as Qa
from cohortlens.operators.intake import table_preflight
from cohortlens.session import materialize
from cohortlens.sources import layers as L
from cohortlens.sources.extract import land_raw
from cohortlens.study import TABLES, Study

STAGES = ("preflight", "land", "validate", "curate", "cohort", "analyze")
ESTIMATE_SCHEMA = "estimate string, value double, ci_low double, ci_high double, p_value double"


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def _count_map(df: DataFrame, key: str, value: str) -> dict:
    return {r[key]: r[value] for r in df.collect()}


def land_with_audit(spark: SparkSession, tables: dict[str, DataFrame], root: str, study: Study,
                    run_id: str) -> tuple[DataFrame, dict[str, int]]:
    """Land the raw tables and record what was landed; returns the proof and the rows per table."""
    landed = materialize(land_raw(spark, tables, L.layer(root, "raw")), "landed")
    counts = _count_map(landed, "table_name", "rows_landed")
    L.append_audit(L.audit_rows(spark, run_id, "land", tables, counts, study), root)
    return landed, counts


def validate_and_curate(spark: SparkSession, tables: dict[str, DataFrame], root: str, study: Study,
                        run_id: str) -> dict:
    """Land, grade and (unless the gate fails) curate. Returns the pieces later stages need."""
    landed, land_counts = land_with_audit(spark, tables, root, study, run_id)
    found = materialize(Qa.findings(tables, study), "findings")
    gate_df = Qa.gate(found)
    out = {"landed": landed, "land_counts": land_counts, "findings": found, "gate_df": gate_df,
           "reports": {"findings": L.write_report(found, root, run_id, "findings"),
                       "gate": L.write_report(gate_df, root, run_id, "gate")}}
    verdict = gate_df.first()["gate"]
    out["gate"] = verdict
    if verdict == "FAIL":
        return out
    # Only patients, which the other tables are matched against, are kept before the layer is written. Later steps read
    # the layer, but patients as curated: there a blank site has become null.
    curated = K.curate_all(tables, study, persist=lambda df, label: materialize(df, label) if label == "curated-patients" else df)
    written = L.write_curated(curated, root)
    curated = L.read_curated(spark, root) | {"patients": curated["patients"]}
    cur_counts = _count_map(written.groupBy("table_name").agg(F.sum("n_rows").alias("n")), "table_name", "n")
    L.append_audit(L.audit_rows(spark, run_id, "curate", curated, cur_counts, study), root)
    # Written as metadata and as reports, worked out once.
    quarantine = materialize(K.quarantine_orphans(tables["encounters"], curated["patients"], study), "quarantine")
    L.write_metadata(quarantine, root, run_id, "quarantine")
    stats = materialize(K.curation_stats(tables, study, curated), "curation-stats")
    L.write_metadata(stats, root, run_id, "curation_stats")
    out["reports"]["curation_stats"] = L.write_report(stats, root, run_id, "curation_stats")
    out["reports"]["quarantine"] = L.write_report(quarantine, root, run_id, "quarantine", fmt="csv")
    out.update(curated=curated, curated_counts=cur_counts, written=written)
    return out


def validate_transform(spark: SparkSession, tables: dict[str, DataFrame], root: str, study: Study,
                       run_id: str | None = None) -> DataFrame:
    """First job: per clinical table, the gate, raw rows, curated rows written and FAIL findings."""
    run_id = run_id or new_run_id()
    res = validate_and_curate(spark, tables, root, study, run_id)
    fails = (res["findings"].where(F.col("status") == "FAIL")
             .groupBy(F.split(F.col("table_name"), r"\.")[0].alias("table_name")).agg(F.count(F.lit(1)).alias("n")))
    fail_map = _count_map(fails, "table_name", "n")
    cur = res.get("curated_counts", {})
    rows = [(t, res["gate"], int(res["land_counts"][t]), int(cur.get(t, 0)), int(fail_map.get(t, 0))) for t in TABLES]
    return spark.createDataFrame(rows, "table_name string, gate string, rows_raw bigint, rows_curated bigint, "
                                       "n_fail_findings bigint")


def estimates(design, study: Study) -> list[tuple]:
    """Every effect estimate as (estimate, value, ci_low, ci_high, p_value)."""
    from cohortlens.operators import cox as X
    from cohortlens.operators import effects as E
    out = []
    crude = E.crude_odds_ratio(design, study).first()
    out.append(("crude_or", crude["odds_ratio"], crude["ci_low"], crude["ci_high"], crude["p_value"]))
    fit = E.fit_outcome_model(design, study)
    adj = E.adjusted_odds_ratio(design, study, fit).first()
    out.append(("adjusted_or", adj["odds_ratio"], adj["ci_low"], adj["ci_high"], adj["p_value"]))
    de = E.direct_effect(design, study).collect()
    if de:
        out.append(("direct_or", de[0]["odds_ratio"], de[0]["ci_low"], de[0]["ci_high"], de[0]["p_value"]))
    g = E.g_computation(design, study, fit).first()
    out += [("marginal_or", g["marginal_or"], None, None, None), ("risk_difference", g["risk_difference"], None, None, None),
            ("risk_ratio", g["risk_ratio"], None, None, None)]
    w = E.iptw_odds_ratio(design, study).first()
    out.append(("iptw_or", w["odds_ratio"], w["ci_low"], w["ci_high"], None))
    hr = X.cox_hazard_ratio(design, study).first()
    out.append(("cox_hr", hr["hr"], hr["ci_low"], hr["ci_high"], hr["p_value"]))
    return out


def build_and_analyze(spark: SparkSession, curated: dict[str, DataFrame], root: str, study: Study, run_id: str) -> dict:
    """Cohort, attrition and publication, then estimation (skipped for an empty cohort)."""
    from cohortlens.operators import design as D
    from cohortlens.operators import effects as E
    from cohortlens.operators import survival as V
    parts = C.cohort_parts(curated, study)
    cohort = materialize(C.assemble_cohort(parts, study), "cohort")
    enriched = C.enrich_cohort(cohort, study)
    published = L.publish_cohort(enriched, root, study)
    n_cohort = published.count()
    L.append_audit(L.audit_rows(spark, run_id, "cohort", {"cohort": published}, {"cohort": n_cohort}, study), root)
    attr = C.attrition(curated, cohort, study)
    reports = {"attrition": L.write_report(attr, root, run_id, "attrition")}
    out = {"cohort": published, "n_cohort": n_cohort, "reports": reports, "estimates": None, "n_analysed": None}
    if n_cohort == 0:
        return out
    design = D.build_design(published, study)
    est = spark.createDataFrame(estimates(design, study), ESTIMATE_SCHEMA)
    reports["estimates"] = L.write_report(est, root, run_id, "estimates")
    L.write_report(E.table_one(design), root, run_id, "table_one")
    L.write_report(V.kaplan_meier(design), root, run_id, "km_curve")
    out.update(estimates=est, n_analysed=design.n)
    return out


def cohort_analyze(spark: SparkSession, root: str, study: Study, run_id: str | None = None) -> DataFrame:
    """Second job: from the curated layer, build and publish the cohort and return the estimates."""
    run_id = run_id or new_run_id()
    res = build_and_analyze(spark, L.read_curated(spark, root), root, study, run_id)
    return res["estimates"] if res["estimates"] is not None else spark.createDataFrame([], ESTIMATE_SCHEMA)


def run_study(spark: SparkSession, tables: dict[str, DataFrame], root: str, study: Study,
              run_id: str | None = None) -> DataFrame:
    """The whole run, stage by stage; stops on an intake FAIL, a gate FAIL or an empty cohort. The audit table, the
    intake report and the latest-run pointer are written even then."""
    run_id = run_id or new_run_id()
    status, n_rows = {}, {}
    reports: dict[str, int] = {}
    pre = table_preflight(spark, tables)
    L.append_audit(L.audit_rows(spark, run_id, "preflight", {}, {}, study), root)  # no rows, but readers find the table
    n_rows["preflight"] = reports["preflight"] = L.write_report(pre, root, run_id, "preflight")
    if pre.where(F.col("status") == "FAIL").count() > 0:
        status["preflight"] = "stopped"
    else:
        status["preflight"] = "done"
        res = validate_and_curate(spark, tables, root, study, run_id)
        reports.update(res["reports"])
        status["land"] = "done"
        n_rows["land"] = sum(int(v) for v in res["land_counts"].values())
        n_rows["validate"] = res["findings"].count()
        if res["gate"] == "FAIL":
            status["validate"] = "stopped"
        else:
            status["validate"] = "done"
            status["curate"] = "done"
            n_rows["curate"] = sum(res["curated_counts"].values())
            built = build_and_analyze(spark, res["curated"], root, study, run_id)
            reports.update(built["reports"])
            n_rows["cohort"] = built["n_cohort"]
            if built["n_cohort"] == 0:
                status["cohort"] = "stopped"
            else:
                status["cohort"] = "done"
                status["analyze"] = "done"
                n_rows["analyze"] = built["n_analysed"]
    rows = [(i + 1, s, status.get(s, "skipped"), n_rows.get(s) if s in status else None) for i, s in enumerate(STAGES)]
    L.write_latest_run(spark, root, run_id, {"stages": {s: st for _, s, st, _ in rows}, "reports": reports})
    return spark.createDataFrame(rows, "stage_no int, stage string, status string, n_rows bigint")


def report_counts(spark: SparkSession, tables: dict[str, DataFrame], root: str, study: Study,
                  run_id: str | None = None) -> DataFrame:
    """Run the study and list the reports written under its run id with their row counts."""
    run_id = run_id or new_run_id()
    run_study(spark, tables, root, study, run_id)
    wanted = ("findings", "gate", "curation_stats", "quarantine", "attrition", "estimates")
    rows = []
    for rep in wanted:
        path = L.layer(root, "results", run_id, rep)
        try:
            reader = spark.read.option("header", "true").csv(path) if rep == "quarantine" else spark.read.json(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue  # the run stopped before this report
        rows.append((rep, reader.count()))
    return spark.createDataFrame(rows, "report string, n_rows bigint")


def audit_of_run(spark: SparkSession, tables: dict[str, DataFrame], root: str, study: Study) -> DataFrame:
    run_id = new_run_id()
    run_study(spark, tables, root, study, run_id)
    return L.read_audit(spark, root).where(F.col("run_id") == run_id)
