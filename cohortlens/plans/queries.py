"""Named queries over a folder of delivered tables: ``fn(spark, folder) -> DataFrame``.

Each reads the registry tables it needs from ``folder/<table>.parquet`` and returns the result of
one job of the library with the default study. They are the entry points a scheduler or notebook
calls; the library functions they wrap take DataFrames and a ``Study``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import cohort as C
from cohortlens.operators import curate as K
from cohortlens.session import materialize
from cohortlens.sources.extract import read_extract as load_extract, read_table
from cohortlens.study import TABLES, Study

STUDY = Study()


def _raw(spark: SparkSession, folder: str, tables=TABLES):
    return load_extract(spark, folder, tables)


# The tables the cohort is built from (visits are not part of it).
COHORT_TABLES = ("patients", "diagnoses", "injections", "visual_acuity")


def _curated(spark, folder, study=STUDY, tables=TABLES):
    return K.curate_all(_raw(spark, folder, tables), study, persist=materialize)


def _written_layer(spark, folder, root):
    """Write the curated layer under ``root``. Its tables go there in one step; only patients, which the others are
    matched against, are kept before."""
    from cohortlens.sources import layers as L
    curated = K.curate_all(_raw(spark, folder), STUDY,
                           persist=lambda df, label: materialize(df, label) if label == "curated-patients" else df)
    return L.write_curated(curated, root)


def _curated_alone(spark, folder, table):
    """One curated table, not written anywhere."""
    return K.curate_all(_raw(spark, folder, ("patients", table)), STUDY)[table]


def _treatment(spark, folder):
    """The cohort steps that need no acuity."""
    return C.treatment_parts(_curated(spark, folder, STUDY, ("patients", "diagnoses", "injections")), STUDY)


def _parts(spark, folder, study=STUDY):
    return C.cohort_parts(_curated(spark, folder, study, COHORT_TABLES), study)


def _cohort(spark, folder, study=STUDY):
    return C.assemble_cohort(_parts(spark, folder, study), study)


def _reported(df, report, write="write_report"):
    """``df``, worked out once and also written as a report or as metadata of a new run."""
    from cohortlens.plans.study_run import new_run_id
    from cohortlens.sources import layers as L
    saved = materialize(df, report)
    getattr(L, write)(saved, _work(df.sparkSession, "run"), new_run_id(), report)
    return saved


# Curation -------------------------------------------------------------------------------------

def curate_patients(spark: SparkSession, folder: str) -> DataFrame:
    return K.curate_patients(read_table(spark, folder, "patients"))


def curate_diagnoses(spark, folder):
    return _curated_alone(spark, folder, "diagnoses")


def curate_encounters(spark, folder):
    return _curated_alone(spark, folder, "encounters")


def curate_injections(spark, folder):
    return _curated_alone(spark, folder, "injections")


def curate_acuity(spark, folder):
    return _curated_alone(spark, folder, "visual_acuity")


def quarantine_orphans(spark, folder):
    raw = _raw(spark, folder, ("patients", "encounters"))
    return _reported(K.quarantine_orphans(raw["encounters"], K.curate_patients(raw["patients"]), STUDY), "quarantine", "write_metadata")


def curation_stats(spark, folder):
    raw = _raw(spark, folder)
    curated = K.curate_all(raw, STUDY, persist=materialize)  # counted and matched against several times
    return _reported(K.curation_stats(raw, STUDY, curated), "curation_stats", "write_metadata")


# Cohort ---------------------------------------------------------------------------------------

def first_diagnosis(spark, folder):
    return C.first_diagnosis(_curated_alone(spark, folder, "diagnoses"), STUDY)


def index_event(spark, folder):
    return _treatment(spark, folder)["index_event"]


def index_treatment(spark, folder):
    return _treatment(spark, folder)["index_treatment"].select("patient_id", "index_date", "treatment")


def washout(spark, folder):
    return _treatment(spark, folder)["washout"]


def index_demographics(spark, folder):
    return _treatment(spark, folder)["index_demographics"]


def baseline_measure(spark, folder):
    return _parts(spark, folder)["baseline_measure"]


def followup_measure(spark, folder):
    return _parts(spark, folder)["followup_measure"]


def time_to_event(spark, folder):
    return _parts(spark, folder)["time_to_event"]


def exposure_count(spark, folder):
    return _treatment(spark, folder)["exposure_count"]


def outcome_change(spark, folder):
    return _parts(spark, folder)["outcome_change"]


def cohort(spark, folder):
    return _cohort(spark, folder)


def site_volume_tertile(spark, folder):
    return C.site_volume_tertile(_cohort(spark, folder))


def age_band(spark, folder):
    return C.age_band(_cohort(spark, folder), STUDY)


def attrition(spark, folder):
    curated = _curated(spark, folder, STUDY, COHORT_TABLES)
    return _reported(C.attrition(curated, C.build_cohort(curated, STUDY), STUDY), "attrition")


def improvement_by_drug(spark, folder):
    return C.improvement_by_drug(_cohort(spark, folder))


# Quality ----------------------------------------------------------------------------------------

def _findings(spark, folder, with_examples=True):
    from cohortlens.operators import quality as Qa
    return Qa.findings(_raw(spark, folder), STUDY, with_examples=with_examples)


def _rule(rule, *tables):
    """The query of one rule, which reads only ``tables`` (all five if none is given)."""
    def run(spark, folder):
        from cohortlens.operators import quality as Qa
        found = Qa.findings(_raw(spark, folder, tables or TABLES), STUDY, with_examples=False, only=(rule,))
        return Qa.rule_rows(found, rule)
    run.__name__ = f"qc_{rule}"
    run.__doc__ = f"Graded findings of the {rule} rule on the raw extract."
    return run


qc_missing_patient_id = _rule("missing_patient_id")
qc_missing_birth_date = _rule("missing_birth_date", "patients")
qc_missing_sex = _rule("missing_sex", "patients")
qc_duplicate_records = _rule("duplicate_records", "patients", "injections", "visual_acuity", "encounters")
qc_orphan_encounters = _rule("orphan_encounters")
qc_unparseable_dates = _rule("unparseable_dates")
qc_treatment_before_diagnosis = _rule("treatment_before_diagnosis", "diagnoses", "injections")
qc_diagnosis_before_birth = _rule("diagnosis_before_birth", "patients", "diagnoses")
qc_va_out_of_range = _rule("va_out_of_range", "visual_acuity")
qc_followup_beyond_cutoff = _rule("followup_beyond_data_cutoff", "visual_acuity", "injections", "encounters")
qc_implausible_age = _rule("implausible_age", "patients")


def qc_schema_drift(spark, folder):
    from cohortlens.operators import quality as Qa
    return Qa.findings(_raw(spark, folder), STUDY, with_examples=False, only=("schema_drift",)).drop("examples")


def qc_findings(spark, folder):
    return _reported(_findings(spark, folder), "findings")


def qc_examples(spark, folder):
    return _findings(spark, folder).select("rule", "table_name", "examples")


def qc_gate(spark, folder):
    from cohortlens.operators import quality as Qa
    return Qa.gate(_reported(_findings(spark, folder), "findings"))


def delivery_quality(spark, folder):
    from cohortlens.operators import quality as Qa
    return Qa.delivery_quality(_raw(spark, folder), STUDY)


# Standardisation maps --------------------------------------------------------------------------


# Estimation -------------------------------------------------------------------------------------

def _enriched(spark, folder, study=STUDY):
    return materialize(C.enrich_cohort(_cohort(spark, folder, study), study), "cohort")


def _design(spark, folder, study=STUDY):
    from cohortlens.operators import design as D
    return D.build_design(_enriched(spark, folder, study), study)


def analysis_design(spark, folder):
    from cohortlens.operators import design as D
    return D.design_long(_design(spark, folder), STUDY)


def table_one(spark, folder):
    from cohortlens.operators import effects as E
    return _reported(E.table_one(_design(spark, folder)), "table_one")


def table_one_unrounded(spark, folder):
    """Table 1 per drug with full precision."""
    from cohortlens.operators import effects as E
    return _reported(E.table_one_unrounded(_design(spark, folder)).withColumnRenamed("arm", "treatment"), "table_one_unrounded")


def retention_by_baseline_quartile(spark, folder):
    """Who has a 12-month measurement, by baseline sight and drug."""
    from cohortlens.operators import persistence as P
    return P.retention_by_baseline_quartile(_parts(spark, folder), STUDY)


def treatment_switching(spark, folder):
    """How many cohort patients got the other study drug within a year."""
    from cohortlens.operators import persistence as P
    parts = _parts(spark, folder)
    return P.treatment_switching(C.assemble_cohort(parts, STUDY), parts["study_injections"], STUDY)


def _effect(fn_name):
    def run(spark, folder):
        from cohortlens.operators import effects as E
        return getattr(E, fn_name)(_design(spark, folder), STUDY)
    run.__name__ = fn_name
    run.__doc__ = f"The {fn_name.replace('_', ' ')} of the default study, from the analysis design."
    return run


crude_odds_ratio = _effect("crude_odds_ratio")
adjusted_odds_ratio = _effect("adjusted_odds_ratio")
direct_effect = _effect("direct_effect")
g_computation = _effect("g_computation")
profile_intervals = _effect("profile_intervals")
propensity_score = _effect("propensity_score")
iptw_weights = _effect("iptw_weights")
weight_cap_approx = _effect("weight_cap_approx")
smd_balance = _effect("smd_balance")
balance_table = _effect("balance_table")
iptw_odds_ratio = _effect("iptw_odds_ratio")


def change_effect(spark, folder):
    """Mean difference in 12-month acuity change between the drugs."""
    from cohortlens.operators.linear import change_effect as effect
    return effect(_design(spark, folder), STUDY)


def bootstrap_effects(spark, folder):
    """Standardised and weighted effects with bootstrap intervals."""
    from cohortlens.operators.bootstrap import bootstrap_effects as effects
    return effects(_design(spark, folder), STUDY)


def missing_outcome_sensitivity(spark, folder):
    """The effect under different assumptions about patients without a 12-month measurement."""
    from cohortlens.operators import design as D
    from cohortlens.operators.sensitivity import missing_outcome_sensitivity as sensitivity
    parts = _parts(spark, folder)
    completers = D.build_design(C.enrich_cohort(materialize(C.assemble_cohort(parts, STUDY), "cohort"), STUDY), STUDY)
    eligible = materialize(C.assemble_cohort(parts, STUDY, with_followup=False), "eligible")
    return sensitivity(completers, eligible, STUDY)


def published_cohort_curves(spark, folder):
    """Event curves with bands and numbers at risk, from the published CSV alone."""
    from cohortlens.operators import survival as V
    from cohortlens.sources import layers as L
    root = _work(spark, "layers")
    schema = L.publish_cohort(_enriched(spark, folder), root, STUDY).schema
    return _reported(V.incidence_curves(L.read_published_csv(spark, root, STUDY, schema), STUDY), "incidence_curves")


def kaplan_meier(spark, folder):
    from cohortlens.operators import survival as V
    return _reported(V.kaplan_meier(_design(spark, folder)), "km_curve")


def cumulative_incidence(spark, folder):
    from cohortlens.operators import survival as V
    return V.cumulative_incidence(V.kaplan_meier(_design(spark, folder)), STUDY)


def risk_table(spark, folder):
    from cohortlens.operators import survival as V
    return V.risk_table(_design(spark, folder), STUDY)


# Intake, storage layers and jobs ----------------------------------------------------------------

def _work(spark, label):
    from cohortlens.session import new_work_dir
    return new_work_dir(spark, label)


def read_extract(spark, folder):
    from cohortlens.sources.extract import profile_extract
    return profile_extract(_raw(spark, folder))


def land_raw(spark, folder):
    from cohortlens.plans.study_run import land_with_audit, new_run_id
    return land_with_audit(spark, _raw(spark, folder), _work(spark, "run"), STUDY, new_run_id())[0]


def write_curated(spark, folder):
    return _written_layer(spark, folder, _work(spark, "layers"))


def read_curated(spark, folder):
    from cohortlens.sources import layers as L
    root = _work(spark, "layers")
    _written_layer(spark, folder, root)
    return L.profile_curated(L.read_curated(spark, root))


def publish_cohort(spark, folder):
    from cohortlens.sources import layers as L
    return L.publish_cohort(_enriched(spark, folder), _work(spark, "layers"), STUDY)


def study_run(spark, folder):
    from cohortlens.plans.study_run import run_study
    return run_study(spark, _raw(spark, folder), _work(spark, "run"), STUDY)


def write_reports(spark, folder):
    from cohortlens.plans.study_run import report_counts
    return report_counts(spark, _raw(spark, folder), _work(spark, "run"), STUDY)


def run_audit(spark, folder):
    from cohortlens.plans.study_run import audit_of_run
    return audit_of_run(spark, _raw(spark, folder), _work(spark, "run"), STUDY)


def validate_transform(spark, folder):
    from cohortlens.plans.study_run import validate_transform as job
    return job(spark, _raw(spark, folder), _work(spark, "run"), STUDY)


def cohort_analyze(spark, folder):
    from cohortlens.plans.study_run import cohort_analyze as job
    root = _work(spark, "run")
    _written_layer(spark, folder, root)
    return job(spark, root, STUDY)


def cox_concordance(spark, folder):
    from cohortlens.operators.concordance import cox_concordance as conc
    return conc(_design(spark, folder), STUDY)
