import math

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import standardize as S


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


# One calendar day in each layout that sites use, padded or in another case.
DAY_LAYOUTS = ["2021-10-27", "2021/10/27", "10/27/2021", "27/10/2021", "27-Oct-2021", "27-OCT-2021", "\t27-Oct-2021 "]


@pytest.mark.parametrize("raw", DAY_LAYOUTS)
def test_dates_parse_in_every_accepted_layout(spark, raw):
    assert str(one(spark, S.parse_date, raw)) == "2021-10-27"


@pytest.mark.parametrize("raw", [None, " ", "pending", "10/27/21", "2021-10-27T08:30", "31/31/2021", "2021-02-29",
                                 "1066-10-14", "NaT"])
def test_dates_that_do_not_parse_are_null(spark, raw):
    assert one(spark, S.parse_date, raw) is None


def test_month_first_wins_when_both_orders_fit(spark):
    assert str(one(spark, S.parse_date, "11/05/2021")) == "2021-11-05"


@pytest.mark.parametrize("raw,want", [("h3581", "H35.81"), ("H35-81", "H35.81"), (" h35.81", "H35.81"), ("e78", "E78"),
                                      ("  ", None), ("None", None), (None, None)])
def test_codes_normalise(spark, raw, want):
    assert one(spark, S.normalize_code, raw) == want


@pytest.mark.parametrize("raw,want", [("f", "F"), ("MALE", "M"), (" 2", "F"), ("1 ", "M"), ("X", None), ("unk", None),
                                      (None, None)])
def test_sex(spark, raw, want):
    assert one(spark, S.normalize_sex, raw) == want


@pytest.mark.parametrize("top,bottom", [(20, 63), (20, 16), (6, 18), (3, 60)])
def test_snellen_is_the_log_of_the_inverted_fraction(spark, top, bottom):
    for text in (f"{top}/{bottom}", f" {top} / {bottom} "):
        assert one(spark, S.snellen_to_logmar, text) == pytest.approx(math.log10(bottom / top), abs=1e-12)


@pytest.mark.parametrize("raw", ["0/63", "6/0", "HM", "NLP", "20/63+1", " ", None])
def test_invalid_snellen_is_null(spark, raw):
    assert one(spark, S.snellen_to_logmar, raw) is None


def test_letters_fall_as_logmar_rises(spark):
    assert one(spark, S.logmar_to_letters, 0.0, "double") == 85.0
    assert one(spark, S.logmar_to_letters, 1.0, "double") == 35.0
    assert one(spark, S.logmar_to_letters, -math.log10(2), "double") == 100.1


def test_each_date_layout_is_tried_once(spark):
    from pyspark.sql import functions as F

    from cohortlens.functions import standardize as S
    parsed = spark.createDataFrame([("1/2/2020",)], "day string").select(S.parse_date(F.col("day")).alias("day"))
    assert parsed._jdf.queryExecution().analyzed().toString().lower().count("rlike") == len(S.DATE_LAYOUTS)


def test_a_standardized_value_is_worked_out_once_however_often_it_is_used(spark):
    raw = spark.createDataFrame([("1/2/2020",), ("pending",)], "day string")
    typed = S.standardized(raw, day=S.parse_date("day")).where("day is not null and day > '2019-12-31'").selectExpr("day", "day + 1 next")
    assert typed._jdf.queryExecution().optimizedPlan().toString().lower().count("rlike") == len(S.DATE_LAYOUTS)
    assert [tuple(map(str, r)) for r in typed.collect()] == [("2020-01-02", "2020-01-03")]


def test_usual_dates_are_read_without_patterns(spark, monkeypatch):
    monkeypatch.setattr(S, "DATE_LAYOUTS", ((r"(?!)", "-", (1, 2, 3)),))  # a pattern that nothing matches
    texts = ["2024-06-05", "05-jUn-2024", "06/05/2024"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    assert [str(r["d"]) for r in df.select(S.parse_date("c").alias("d")).collect()] == ["2024-06-05"] * 3


def test_texts_that_only_look_like_usual_dates(spark):
    # Made-up damaged dates: a cast would read some of them.
    wrong = ["2024-06-5T", "2024-06-5\x01", "+202-06-05", "2024-06-T1", "05-Jux-2024", "0x-Jun-2024", "05-Jun-202 ", "31-Feb-2024",
             "1 /05/2024", "0:/05/2024", "06/5 /2024", "06/31/2024", "2262-04-12", "21-Sep-1677"]
    right = {" 5-Jun-2024": "2024-06-05", "2024-06-5 ": "2024-06-05", "13/05/2024": "2024-05-13", "2262-04-11": "2262-04-11",
             "22-Sep-1677": "1677-09-22"}
    df = spark.createDataFrame([(t,) for t in [*wrong, *right]], "c string").select("c", S.parse_date("c").cast("string").alias("d"))
    assert {r["c"]: r["d"] for r in df.collect()} == dict.fromkeys(wrong) | right
