"""Kaplan-Meier curves, cumulative incidence with Greenwood bands, and risk tables.

Patients are first reduced to counts per (arm, day); durations are whole days inside the
follow-up window, so that table has at most a few hundred rows per arm whatever the cohort size.
Running sums and products are windows over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.design import Design
from cohortlens.study import Study


def survival_input(design: Design) -> DataFrame:
    """Analysed patients with a positive duration."""
    return design.frame.where(F.col("time_to_event_days").isNotNull() & (F.col("time_to_event_days") > 0))


def day_counts(surv: DataFrame, group: str = "treatment") -> DataFrame:
    return surv.groupBy(group, F.col("time_to_event_days").cast("int").alias("days")).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("event_observed") == 1).alias("n_events"))


def kaplan_meier(design: Design, group: str = "treatment") -> DataFrame:
    """Per arm and observed day: at risk, events, censored and the product-limit survival."""
    return product_limit(survival_input(design), group)


def product_limit(patients: DataFrame, group: str = "treatment") -> DataFrame:
    """The Kaplan-Meier curves of ``patients`` (``time_to_event_days`` and ``event_observed``), one per ``group``."""
    c = day_counts(patients, group)
    later = Window.partitionBy(group).orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.partitionBy(group).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("n_at_risk", F.sum("n_total").over(later))
    factor = F.lit(1.0) - F.col("n_events") / F.col("n_at_risk")
    c = (c.withColumn("_zero", F.sum(F.when(factor <= 0, 1).otherwise(0)).over(upto))
         .withColumn("_log", F.sum(F.when(factor > 0, F.log(factor)).otherwise(0.0)).over(upto)))
    surv = F.when(F.col("_zero") > 0, F.lit(0.0)).otherwise(F.exp("_log"))
    return c.select(F.col(group).alias("treatment"), "days", F.col("n_at_risk").cast("long"),
                    F.col("n_events").cast("long"), (F.col("n_total") - F.col("n_events")).cast("long").alias("n_censored"),
                    surv.alias("survival"))


def cumulative_incidence(km: DataFrame, study: Study) -> DataFrame:
    """1 - survival with a 95% band from Greenwood's variance on the log scale.

    The band is null where survival is 0 or a Greenwood term divides by zero, and stays null after.
    """
    upto = Window.partitionBy("treatment").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    bad = (F.col("n_at_risk") - F.col("n_events")) <= 0
    term = F.when(~bad, F.col("n_events") / (F.col("n_at_risk") * (F.col("n_at_risk") - F.col("n_events"))))
    k = (km.withColumn("_g", F.sum(F.coalesce(term, F.lit(0.0))).over(upto))
         .withColumn("_bad", F.sum(F.when(bad | (F.col("survival") <= 0), 1).otherwise(0)).over(upto)))
    z = F.lit(study.z)
    root = F.sqrt(F.col("_g"))
    upper = F.least(F.col("survival") * F.exp(z * root), F.lit(1.0))
    lower = F.col("survival") * F.exp(-z * root)
    ok = F.col("_bad") == 0
    return k.select("treatment", "days", (F.lit(1.0) - F.col("survival")).alias("cum_incidence"),
                    F.when(ok, F.lit(1.0) - upper).alias("ci_low"), F.when(ok, F.lit(1.0) - lower).alias("ci_high"))


def incidence_curves(cohort: DataFrame, study: Study) -> DataFrame:
    """Cumulative incidence with its band and the numbers at risk per arm and day, from a published cohort alone.

    Each arm starts with a row for day 0, when all its patients are at risk and none has improved."""
    patients = cohort.where("improved_12mo is not null and baseline_logmar is not null and time_to_event_days > 0")
    km = product_limit(patients)
    curve = km.drop("survival").join(cumulative_incidence(km, study), ["treatment", "days"])
    none, start = F.lit(0).cast("long"), F.lit(0.0)
    first = km.groupBy("treatment").agg(F.lit(0).alias("days"), F.max("n_at_risk").alias("n_at_risk")).select(
        "treatment", "days", "n_at_risk", none.alias("n_events"), none.alias("n_censored"), start.alias("cum_incidence"),
        start.alias("ci_low"), start.alias("ci_high"))
    return first.unionByName(curve)


def risk_table(design: Design, study: Study) -> DataFrame:
    """Patients still at risk per arm at each listed day (0 where none remain)."""
    c = day_counts(survival_input(design))
    days = F.array(*[F.lit(int(d)) for d in study.risk_table_days])
    grid = c.select("treatment", "days", "n_total", F.explode(days).alias("d"))
    return grid.groupBy("treatment", F.col("d").alias("days")).agg(
        F.sum(F.when(F.col("days") >= F.col("d"), F.col("n_total")).otherwise(0)).cast("long").alias("n_at_risk"))
