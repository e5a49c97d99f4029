"""Storage layers and jobs: exact landing, site partitions, gate blocking, audit and streaming restarts."""

import glob
import os
import tempfile
from cohortlens.plans import study_run
from cohortlens.plans.study_run import  validate_transform
from cohortlens.sources import layers as L
from cohortlens.sources.extract import land_raw
from cohortlens.study import Study

STUDY = Study()


def scratch() -> str:
    return tempfile.mkdtemp(prefix="cohortlens-test-")


def test_published_csv_keeps_outer_white_space(spark):
    root = scratch()
    cohort = spark.createDataFrame([(" K1 ", ""), ("K2", None)], "patient_id string, race string")
    saved = L.publish_cohort(cohort, root, STUDY)
    back = L.read_published_csv(spark, root, STUDY, cohort.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, saved.collect()))
