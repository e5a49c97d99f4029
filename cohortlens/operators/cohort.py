"""New-user cohort construction from curated tables.

The cohort is one row per eligible patient: first qualifying diagnosis, index injection of a study
drug on or after it, washout, demographics, baseline and 12-month acuity, first-year exposure and
time to a meaningful acuity gain. Every step is keyed on patient_id with one anchor row per
patient, so all joins are linear in the event tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize
from cohortlens.operators.temporal import events_in_window, eye_order
from cohortlens.study import Study

COHORT_COLUMNS = ["patient_id", "site_id", "index_date", "treatment", "age_at_index", "sex", "race", "has_prior_use",
                  "baseline_logmar", "followup_logmar", "logmar_change", "improved_12mo", "injection_count_yr1",
                  "days_to_improve", "time_to_event_days", "event_observed"]


def first_diagnosis(curated_diagnoses: DataFrame, study: Study) -> DataFrame:
    """Earliest qualifying diagnosis date per patient (codes matched exactly, no prefixes)."""
    return (curated_diagnoses.where(F.col("diagnosis_code").isin(*study.qualifying_codes))
            .groupBy("patient_id").agg(F.min("diagnosis_date").alias("first_dx_date")))


def study_injections(curated_injections: DataFrame, study: Study) -> DataFrame:
    """Injections of a study drug; the name must match exactly, case included."""
    return curated_injections.where(F.col("medication").isin(*study.study_drugs)).select(
        "patient_id", "medication", "injection_date")


def index_treatment(first_dx: DataFrame, study_inj: DataFrame, study: Study) -> DataFrame:
    """Index date (first study injection on or after the first diagnosis) and the drug given that day.

    One aggregate gives both: the smallest (date, medication) pair, so a same-day tie goes to the
    alphabetically first drug.
    """
    after = events_in_window(study_inj, first_dx, "patient_id", "injection_date", "first_dx_date", 0, None,
                             heavy_rows=study.heavy_key_rows)
    first = after.groupBy("patient_id").agg(
        F.min(F.struct("injection_date", "medication")).alias("m"), F.first("first_dx_date").alias("first_dx_date"))
    return first.select("patient_id", "first_dx_date", F.col("m.injection_date").alias("index_date"),
                        F.col("m.medication").alias("treatment"))


def index_event(first_dx: DataFrame, study_inj: DataFrame, study: Study) -> DataFrame:
    return index_treatment(first_dx, study_inj, study).select("patient_id", "first_dx_date", "index_date")


def drug_use(index: DataFrame, study_inj: DataFrame, study: Study) -> DataFrame:
    """Study injections around the index date, either drug: whether any falls in [index - washout, index), and how
    many in [index, index + window]. Every index patient has a row."""
    rows = events_in_window(study_inj, index.select("patient_id", "index_date"), "patient_id", "injection_date", "index_date",
                            -study.washout_days, study.exposure_window_days, heavy_rows=study.heavy_key_rows)
    per = rows.groupBy("patient_id").agg(F.max((F.col("day") < 0).cast("int")).alias("has_prior_use"),
                                         F.count_if(F.col("day") >= 0).alias("injection_count_yr1"))
    return index.select("patient_id").join(per, "patient_id", "left").fillna(0)


def index_demographics(index_tx: DataFrame, use: DataFrame, curated_patients: DataFrame) -> DataFrame:
    """Sex, race, the patient's own site, fractional age at index and the washout flag."""
    pts = curated_patients.select("patient_id", "sex", "race", "site_id", "birth_date")
    joined = index_tx.join(use, "patient_id", "left").join(pts, "patient_id", "left")
    age = F.datediff("index_date", "birth_date").cast("double") / F.lit(365.25)
    return joined.select("patient_id", "index_date", "treatment", "sex", "race", "site_id", "birth_date",
                         age.alias("age_at_index"), F.col("has_prior_use").cast("int").alias("has_prior_use"))


def _usable_acuity(curated_acuity: DataFrame) -> DataFrame:
    return curated_acuity.where(F.col("logmar").isNotNull()).select("patient_id", "measurement_date", "eye", "logmar")


def acuity_measures(index: DataFrame, curated_acuity: DataFrame, study: Study) -> DataFrame:
    """What a patient's usable acuity readings around the index date give, from one join.

    ``baseline`` is the latest reading in [index - window, index]; ties go by eye (null last), then smaller value.
    ``followup`` is the one nearest to index + follow-up days within the tolerance; ties go to the earlier date first.
    ``later`` holds day and value of all in (index, index + window]: at most one per day and eye, as curated.
    """
    rows = events_in_window(_usable_acuity(curated_acuity), index.select("patient_id", "index_date"), "patient_id",
                            "measurement_date", "index_date", -study.baseline_window_days, study.followup_window_days,
                            heavy_rows=study.heavy_key_rows)
    day, ties = F.col("day"), [*eye_order(), F.col("logmar")]
    off = F.abs(day - F.lit(study.followup_days))
    reading = F.struct("logmar", "measurement_date")
    return rows.groupBy("patient_id").agg(
        F.min_by(reading, F.when(day <= 0, F.struct(-day, *ties))).alias("baseline"),
        F.min_by(reading, F.when(off <= study.followup_tolerance_days, F.struct(off, day, *ties))).alias("followup"),
        F.collect_list(F.when(day > 0, F.struct("day", "logmar"))).alias("later"))


def baseline_measure(measures: DataFrame) -> DataFrame:
    return measures.where("baseline is not null").select(
        "patient_id", F.col("baseline.logmar").alias("baseline_logmar"), F.col("baseline.measurement_date").alias("baseline_date"))


def followup_measure(measures: DataFrame) -> DataFrame:
    return measures.where("followup is not null").select(
        "patient_id", F.col("followup.logmar").alias("followup_logmar"), F.col("followup.measurement_date").alias("followup_date"))


def time_to_event(measures: DataFrame, study: Study) -> DataFrame:
    """Days to the first gain of at least the improvement threshold in (index, index + window],
    else censoring at the last usable measurement in that window."""
    gains = F.filter("later", lambda r: F.col("baseline.logmar") - r["logmar"] >= F.lit(study.improvement_logmar))
    days = measures.where("baseline is not null").select(
        "patient_id", F.array_min(gains)["day"].alias("days_to_improve"), F.array_max("later")["day"].alias("days_last_obs"))
    return days.select(
        "patient_id", F.col("days_to_improve").cast("int").alias("days_to_improve"),
        F.col("days_last_obs").cast("int").alias("days_last_obs"),
        F.coalesce("days_to_improve", "days_last_obs").cast("int").alias("time_to_event_days"),
        F.when(F.col("days_to_improve").isNotNull(), 1).otherwise(0).cast("int").alias("event_observed"))


def outcome_change(measures: DataFrame, study: Study) -> DataFrame:
    """Change in logMAR (positive is better) and the improvement flag, on unrounded values."""
    j = measures.where("baseline is not null and followup is not null").select(
        "patient_id", F.col("baseline.logmar").alias("baseline_logmar"), F.col("followup.logmar").alias("followup_logmar"))
    change = F.col("baseline_logmar") - F.col("followup_logmar")
    return j.select("patient_id", "baseline_logmar", "followup_logmar", change.alias("logmar_change"),
                    F.when(change >= F.lit(study.improvement_logmar), 1).otherwise(0).cast("int").alias("improved_12mo"))


def treatment_parts(curated: dict[str, DataFrame], study: Study) -> dict[str, DataFrame]:
    """The intermediates of the cohort build that need no acuity: who started which drug when."""
    dx = first_diagnosis(curated["diagnoses"], study)
    inj = study_injections(curated["injections"], study)
    # One row per patient, reused by six steps: materialised once instead of recomputed in each.
    tx = materialize(index_treatment(dx, inj, study))
    index = tx.select("patient_id", "first_dx_date", "index_date")
    use = drug_use(index, inj, study)
    wash = use.select("patient_id", F.col("has_prior_use").cast("int").alias("has_prior_use"))
    return {
        "first_diagnosis": dx, "study_injections": inj, "index_treatment": tx, "index_event": index, "washout": wash,
        "exposure_count": use.select("patient_id", "injection_count_yr1"),
        "index_demographics": index_demographics(tx.select("patient_id", "index_date", "treatment"), use, curated["patients"]),
    }


def cohort_parts(curated: dict[str, DataFrame], study: Study) -> dict[str, DataFrame]:
    """Every intermediate of the cohort build, for reporting and testing."""
    parts = treatment_parts(curated, study)
    measures = materialize(acuity_measures(parts["index_event"], curated["visual_acuity"], study), "acuity-measures")
    return parts | {"baseline_measure": baseline_measure(measures), "followup_measure": followup_measure(measures),
                    "outcome_change": outcome_change(measures, study), "time_to_event": time_to_event(measures, study)}


def assemble_cohort(parts: dict[str, DataFrame], study: Study, with_followup: bool = True) -> DataFrame:
    """Eligible patients: adult and under the upper age, sex known, new users, both measures present. Without
    ``with_followup``, those who lack only the 12-month measurement too, their outcomes null."""
    demo, change = parts["index_demographics"], parts["outcome_change"]
    if not with_followup:
        change = parts["baseline_measure"].select("patient_id", "baseline_logmar").join(
            change.drop("baseline_logmar"), "patient_id", "left")
    j = (demo.join(change, "patient_id", "inner")
         .join(parts["exposure_count"], "patient_id", "left")
         .join(parts["time_to_event"], "patient_id", "left"))
    keep = ((F.col("age_at_index") >= study.min_age) & (F.col("age_at_index") < study.max_age)
            & F.col("sex").isNotNull() & (F.col("has_prior_use") == 0)
            & F.col("baseline_logmar").isNotNull() & (F.col("followup_logmar").isNotNull() | F.lit(not with_followup)))
    return j.where(keep).select(
        *[F.col(c) for c in COHORT_COLUMNS if c != "injection_count_yr1"],
        F.coalesce("injection_count_yr1", F.lit(0)).cast("long").alias("injection_count_yr1"),
    ).select(*COHORT_COLUMNS)


def build_cohort(curated: dict[str, DataFrame], study: Study) -> DataFrame:
    return assemble_cohort(cohort_parts(curated, study), study)


def site_volume_tertile(cohort: DataFrame) -> DataFrame:
    """Sites ordered by (cohort size, site id); position i of k is low below k div 3, mid below 2k div 3.

    The window runs over one row per site, so its single partition is bounded by the number of sites.
    """
    sites = cohort.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_patients"))
    w = Window.orderBy("n_patients", "site_id")
    k = Window.partitionBy(F.lit(1))
    ranked = (sites.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
              .withColumn("k", F.count(F.lit(1)).over(k)))
    third = F.floor(F.col("k") / 3)
    two_thirds = F.floor(F.col("k") * 2 / 3)
    tertile = (F.when(F.col("position") < third, "low").when(F.col("position") < two_thirds, "mid").otherwise("high"))
    return ranked.select("site_id", "n_patients", "position", tertile.alias("tertile"))


def age_group(age, study: Study):
    bins, labels = study.age_bins, study.age_labels
    expr = None
    for lo, hi, label in zip(bins[:-1], bins[1:], labels):
        cond = (age >= lo) & (age < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def age_band(cohort: DataFrame, study: Study) -> DataFrame:
    return cohort.select("patient_id", "age_at_index", age_group(F.col("age_at_index"), study).alias("age_group"))


def enrich_cohort(cohort: DataFrame, study: Study) -> DataFrame:
    """Cohort plus site_volume_tertile and age_group (the published 18 columns)."""
    tert = site_volume_tertile(cohort).select("site_id", F.col("tertile").alias("site_volume_tertile"))
    # One row per site: small by construction, so broadcasting it avoids shuffling the cohort.
    return (cohort.join(F.broadcast(tert), "site_id", "left")
            .withColumn("age_group", age_group(F.col("age_at_index"), study))
            .select(*COHORT_COLUMNS, "site_volume_tertile", "age_group"))


def attrition(curated: dict[str, DataFrame], cohort: DataFrame, study: Study) -> DataFrame:
    """Four steps from source population to final cohort with exclusions and percent retained."""
    src = curated["patients"].select("patient_id").distinct()
    dx = (curated["diagnoses"].where(F.col("diagnosis_code").isin(*study.qualifying_codes))
          .select("patient_id").distinct())
    treated = dx.join(study_injections(curated["injections"], study).select("patient_id").distinct(),
                      "patient_id", "left_semi")
    counts = (src.select(F.lit(1).alias("step_no"))
              .unionByName(dx.select(F.lit(2).alias("step_no")))
              .unionByName(treated.select(F.lit(3).alias("step_no")))
              .unionByName(cohort.select(F.lit(4).alias("step_no"))))
    n = counts.agg(*[F.count_if(F.col("step_no") == i).alias(f"n{i}") for i in (1, 2, 3, 4)])
    names = ["source_population", "qualifying_diagnosis", "treated_with_study_drug", "final_cohort"]
    rows = n.select(F.explode(F.array(*[F.struct(F.lit(i + 1).alias("step_no"), F.lit(nm).alias("step"),
                                                 F.col(f"n{i + 1}").alias("n"),
                                                 (F.col(f"n{i}") if i else F.lit(None).cast("long")).alias("prev"))
                                        for i, nm in enumerate(names)])).alias("r")).select("r.*")
    pct = F.when(F.col("prev") > 0, F.bround(F.lit(100.0) * F.col("n") / F.col("prev"), 1))
    return rows.select(F.col("step_no").cast("int"), "step", F.col("n").cast("long"),
                       (F.col("prev") - F.col("n")).cast("long").alias("excluded"), pct.cast("double").alias("pct_retained"))


def improvement_by_drug(cohort: DataFrame) -> DataFrame:
    """Share of new users improved at 12 months, events and mean change, by drug."""
    return cohort.groupBy("treatment").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.count_if(F.col("improved_12mo") == 1).alias("n_improved"),
        (F.count_if(F.col("improved_12mo") == 1) / F.count(F.lit(1))).alias("share_improved"),
        F.count_if(F.col("event_observed") == 1).alias("n_events"),
        F.avg("logmar_change").alias("mean_change"))
