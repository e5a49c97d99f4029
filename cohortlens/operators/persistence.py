"""Who stays under observation and on the first drug: retention by baseline sight, and drug switches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.temporal import events_in_window
from cohortlens.study import Study


def retention_by_baseline_quartile(parts: dict[str, DataFrame], study: Study) -> DataFrame:
    """Share of otherwise eligible patients with a 12-month measurement, by baseline quartile and drug.

    A patient's quartile follows from the share of patients with strictly better sight, so equal
    values share a quartile. ``parts`` are the steps of the cohort build.
    """
    eligible = parts["index_demographics"].where(
        (F.col("age_at_index") >= study.min_age) & (F.col("age_at_index") < study.max_age)
        & F.col("sex").isNotNull() & (F.col("has_prior_use") == 0)).select("patient_id", "treatment")
    retained = parts["followup_measure"].select("patient_id", F.lit(1).alias("retained"))
    counts = (eligible.join(parts["baseline_measure"].select("patient_id", "baseline_logmar"), "patient_id")
              .join(retained, "patient_id", "left")
              .groupBy("baseline_logmar", "treatment")
              .agg(F.count(F.lit(1)).alias("n"), F.count("retained").alias("kept")))
    # One row per acuity value and drug from here on, however many patients there are.
    better = F.sum("n").over(Window.orderBy("baseline_logmar").rangeBetween(Window.unboundedPreceding, 0)) - F.sum(
        "n").over(Window.partitionBy("baseline_logmar"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return (counts.withColumn("quartile", (F.floor(4 * better / total) + 1).cast("int"))
            .groupBy("quartile", "treatment")
            .agg(F.sum("n").alias("n_patients"), F.sum("kept").alias("n_retained"))
            .withColumn("share_retained", F.col("n_retained") / F.col("n_patients")))


def treatment_switching(cohort: DataFrame, study_inj: DataFrame, study: Study) -> DataFrame:
    """Share of each arm that got the other study drug within a year after the index date, and the median
    days until then. The other drug on the index date itself is no switch."""
    index = cohort.select("patient_id", "index_date", "treatment")
    later = events_in_window(study_inj, index, "patient_id", "injection_date", "index_date", 1, 365,
                             heavy_rows=study.heavy_key_rows).where(F.col("medication") != F.col("treatment"))
    first = later.groupBy("patient_id").agg(F.min(F.datediff("injection_date", "index_date")).alias("days"))
    return index.join(first, "patient_id", "left").groupBy("treatment").agg(
        F.count(F.lit(1)).alias("n_patients"), F.count("days").alias("n_switched"),
        (F.count("days") / F.count(F.lit(1))).alias("share_switched"), F.median("days").alias("median_days"))
