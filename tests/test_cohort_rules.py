"""Window boundaries and tie rules of the cohort steps, on extracts the tests build."""

from cohortlens.operators import cohort as C
from cohortlens.study import Study

STUDY = Study()


def by_patient(df, col):
    return {r["patient_id"]: r[col] for r in df.collect()}


PT = [("P1", "1960-01-01", "M", "White", "S1")]
DX = [("P1", "E11.311", "2024-01-01", "S1")]


def test_site_tertiles_split_by_position(spark):
    def labels(sizes):
        rows = [(f"P{s}{i}", f"S{s}") for s, n in sizes for i in range(n)]
        df = spark.createDataFrame(rows, "patient_id string, site_id string")
        return [r["tertile"] for r in C.site_volume_tertile(df).orderBy("position").collect()]

    assert labels([("A", 6), ("B", 4), ("C", 2)]) == ["low", "mid", "high"]
    assert labels([(chr(65 + i), i + 1) for i in range(8)]) == ["low"] * 2 + ["mid"] * 3 + ["high"] * 3
    assert labels([("A", 1), ("B", 2)]) == ["mid", "high"]
    assert labels([("A", 1)]) == ["high"]


def test_age_band_is_left_closed(spark):
    df = spark.createDataFrame([("a", 54.99), ("b", 65.0), ("c", 75.0)], "patient_id string, age_at_index double")
    got = {r["patient_id"]: r["age_group"] for r in C.age_band(df, STUDY).collect()}
    assert got == {"a": "<55", "b": "65-74", "c": "75+"}
