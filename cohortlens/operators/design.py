"""The modelling design: one complete-case analysis set shared by every model.

The design is a wide frame with one row per analysed patient: outcome, exposure, numeric
covariates, the mediator, survival columns and one 0/1 indicator per non-reference level of each
category. Category levels are found with one small aggregate (a sorted distinct list per category,
bounded by the number of levels); patient rows never reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize
from cohortlens.study import Study


def q(name: str) -> Column:
    """A column by exact name (names built from data values may hold spaces or dots)."""
    return F.col(f"`{name}`")


@dataclass
class Design:
    frame: DataFrame            # wide, one row per analysed patient, materialised and cached
    levels: dict[str, list[str]]  # every level present, sorted, per category
    numeric: list[str]          # numeric covariates present in the cohort
    indicators: list[str]       # reference-coded indicator names (first level dropped)
    all_levels: list[str]       # indicator names of every level (none dropped)
    n: int

    def confounders(self) -> list[str]:
        return [*self.numeric, *self.indicators]

    def indicators_of(self, category: str) -> list[str]:
        return [f"{category}_{v}" for v in self.levels.get(category, [])[1:]]


def analysis_set(cohort: DataFrame, study: Study) -> DataFrame:
    """Cohort rows with outcome, baseline, treatment and every configured covariate present."""
    needed = ["improved_12mo", "baseline_logmar", "treatment",
              *[c for c in study.covariates if c in cohort.columns]]
    cond = F.lit(True)
    for c in dict.fromkeys(needed):
        cond = cond & F.col(c).isNotNull()
    return cohort.where(cond)


def build_design(cohort: DataFrame, study: Study, keep: tuple[str, ...] = ()) -> Design:
    """Materialise the wide design of the analysis set of ``cohort`` (the enriched cohort), with the columns ``keep``."""
    aset = analysis_set(cohort, study)
    cats = [c for c in study.categorical if c in cohort.columns and c in study.covariates]
    numeric = [c for c in study.covariates if c in cohort.columns and c not in cats]
    levels = {}
    if cats:
        row = aset.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cats]).first()
        levels = {c: list(row[c] or []) for c in cats}
    indicators, all_levels, ind_cols = [], [], []
    for c in cats:
        for i, v in enumerate(levels[c]):
            name = f"{c}_{v}"
            all_levels.append(name)
            if i > 0:
                indicators.append(name)
            ind_cols.append(F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0).alias(name))
    exposed = F.when(F.col("treatment") != F.lit(study.reference_drug), 1).otherwise(0).cast("int")
    extra = [c for c in ("injection_count_yr1", "logmar_change", "time_to_event_days", "event_observed", "site_id", *keep) if c in cohort.columns]
    frame = aset.select(
        "patient_id", "treatment", exposed.alias("exposed"), F.col("improved_12mo").cast("int").alias("improved_12mo"),
        *[F.col(c).cast("double").alias(c) for c in numeric],
        *[F.col(c) for c in cats], *[F.col(c) for c in extra if c not in numeric], *ind_cols)
    frame = materialize(frame, "design").cache()
    n = frame.count()
    return Design(frame, levels, numeric, indicators, all_levels, n)


def design_long(design: Design, study: Study) -> DataFrame:
    """Long form: one row per patient and feature, value as a double."""
    feats = ["exposed", "improved_12mo", *design.numeric]
    if any(m in design.frame.columns for m in study.mediators):
        feats += [m for m in study.mediators if m in design.frame.columns]
    feats += design.indicators
    feats = list(dict.fromkeys(feats))
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), q(f).cast("double").alias("value")) for f in feats])
    return design.frame.select("patient_id", F.explode(pairs).alias("p")).select("patient_id", "p.feature", "p.value")
