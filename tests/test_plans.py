"""Plan shape and independence from row order and partitioning."""

from pyspark.sql import functions as F

from cohortlens.operators import cohort as C
from cohortlens.operators import curate as K
from cohortlens.operators import quality as Qa
from cohortlens.plans import queries as Q
from cohortlens.plans.oracle import COHORT
from cohortlens.study import Study
from tests.compare import assert_same, duck

STUDY = Study()
TABLES = ("patients", "encounters", "diagnoses", "injections", "visual_acuity")
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def raw(spark, folder):
    return {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in TABLES}


def test_cohort_and_findings_plans_have_no_python_udf_or_pair_product(spark, root):
    tables = raw(spark, f"{root}/sf0.001")
    for df in (C.build_cohort(K.curate_all(tables, STUDY), STUDY), Qa.findings(tables, STUDY)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not [k for k in FORBIDDEN if k in plan]


def test_reads_prune_columns(spark, root):
    tables = raw(spark, f"{root}/sf0.001")
    plan = K.curate_patients(tables["patients"])._jdf.queryExecution().executedPlan().toString()
    assert "delivery_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_cohort_ignores_row_order_and_partitioning(spark, root):
    folder = f"{root}/odd"
    shuffled = {t: df.repartition(5).orderBy(F.rand(17)) for t, df in raw(spark, folder).items()}
    cohort = C.build_cohort(K.curate_all(shuffled, STUDY), STUDY)
    assert_same(cohort, duck(folder), COHORT)


def scanned(df):
    """The raw tables that a result's plan reads."""
    return {t for path in df.inputFiles() for t in TABLES if f"/{t}.parquet" in path}


def test_queries_read_only_the_tables_they_need(spark, root):
    folder = f"{root}/sf0.001"
    wanted = {
        Q.qc_missing_sex: {"patients"}, Q.qc_implausible_age: {"patients"}, Q.qc_missing_birth_date: {"patients"},
        Q.qc_va_out_of_range: {"visual_acuity"}, Q.qc_treatment_before_diagnosis: {"diagnoses", "injections"},
        Q.qc_diagnosis_before_birth: {"patients", "diagnoses"}, Q.qc_duplicate_records: set(TABLES) - {"diagnoses"},
        Q.qc_followup_beyond_cutoff: {"visual_acuity", "injections", "encounters"},
        Q.first_diagnosis: {"patients", "diagnoses"}, Q.curate_acuity: {"patients", "visual_acuity"},
        Q.curate_encounters: {"patients", "encounters"},
    }
    assert {q.__name__: scanned(q(spark, folder)) for q in wanted} == {q.__name__: tables for q, tables in wanted.items()}


def test_acuity_is_joined_once(spark, root):
    curated = K.curate_all(raw(spark, f"{root}/sf0.001"), STUDY)
    index = C.treatment_parts(curated, STUDY)["index_event"]
    plan = C.acuity_measures(index, curated["visual_acuity"], STUDY)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("measurement_date#") and plan.count("visual_acuity") <= 1 and plan.count("Join Inner") == 1
