"""Curation: typed, standardised, deduplicated tables restricted to known patients.

Steps run in a fixed order per table: keep known patients, standardise, drop rows without the
required values, then keep the first delivered row per key (smallest ``row_no``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import standardize as S
from cohortlens.operators.joins import keep_first, skew_safe_join
from cohortlens.study import DATE_COLUMNS, Study


def curate_patients(patients: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct raw patient id (exact text), from its first delivered row.

    ``scope`` adds key columns (such as delivery_id) so each scope value is curated on its own.
    """
    first = keep_first(patients.select(*scope, "patient_id", "birth_date", "sex", "race", "site_id", "row_no"),
                       [*scope, "patient_id"])
    return first.select(*scope, "patient_id", S.parse_date("birth_date").alias("birth_date"),
                        S.normalize_sex("sex").alias("sex"), "race", "site_id")


def known_patient_ids(curated_patients: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Patient ids a child row may match: exact text, never null or blank."""
    return curated_patients.select(*scope, "patient_id").where(~S.is_blank("patient_id"))


def keep_known(child: DataFrame, curated_patients: DataFrame, study: Study, how: str = "left_semi",
               scope: tuple[str, ...] = ()) -> DataFrame:
    """Child rows whose patient id matches a curated patient (``left_anti`` gives the orphans)."""
    return skew_safe_join(child, known_patient_ids(curated_patients, scope), [*scope, "patient_id"], how,
                          study.heavy_key_rows)


def curate_diagnoses(diagnoses: DataFrame, curated_patients: DataFrame, study: Study,
                     scope: tuple[str, ...] = ()) -> DataFrame:
    raw = diagnoses.select(*scope, "patient_id", "diagnosis_code", "diagnosis_date", "site_id", "row_no")
    typed = keep_known(raw, curated_patients, study, scope=scope).withColumns(
        {"diagnosis_code": S.normalize_code("diagnosis_code"), "diagnosis_date": S.parse_date("diagnosis_date")})
    return keep_first(typed, [*scope, "patient_id", "diagnosis_code", "diagnosis_date"],
                      valid=F.col("diagnosis_code").isNotNull() & F.col("diagnosis_date").isNotNull()).select(
        *scope, "patient_id", "diagnosis_code", "diagnosis_date", "site_id")


def curate_encounters(encounters: DataFrame, curated_patients: DataFrame, study: Study,
                      scope: tuple[str, ...] = ()) -> DataFrame:
    raw = encounters.select(*scope, "row_no", "encounter_id", "patient_id", "encounter_date", "encounter_type", "site_id")
    typed = keep_known(raw, curated_patients, study, scope=scope).withColumn("encounter_date", S.parse_date("encounter_date"))
    return keep_first(typed, [*scope, "encounter_id"], valid=F.col("encounter_date").isNotNull()).select(
        *scope, "encounter_id", "patient_id", "encounter_date", "encounter_type", "site_id")


def curate_injections(injections: DataFrame, curated_patients: DataFrame, study: Study,
                      scope: tuple[str, ...] = ()) -> DataFrame:
    lot = F.col("lot_number") if "lot_number" in injections.columns else F.lit(None).cast("string")
    raw = injections.select(*scope, "patient_id", "medication", "injection_date", "eye", "site_id", lot.alias("lot_number"), "row_no")
    typed = keep_known(raw, curated_patients, study, scope=scope).withColumns(
        {"medication": S.clean_medication("medication"), "injection_date": S.parse_date("injection_date")})
    return keep_first(typed, [*scope, "patient_id", "medication", "injection_date", "eye"],
                      valid=F.col("injection_date").isNotNull()).select(
        *scope, "patient_id", "medication", "injection_date", "eye", "site_id", "lot_number")


def curate_acuity(visual_acuity: DataFrame, curated_patients: DataFrame, study: Study,
                  scope: tuple[str, ...] = ()) -> DataFrame:
    raw = visual_acuity.select(*scope, "patient_id", "measurement_date", "eye", "va_snellen", "site_id", "row_no")
    dated = keep_known(raw, curated_patients, study, scope=scope).withColumn("measurement_date", S.parse_date("measurement_date"))
    first = keep_first(dated, [*scope, "patient_id", "measurement_date", "eye"], valid=F.col("measurement_date").isNotNull())
    typed = first.withColumn("logmar", S.snellen_to_logmar("va_snellen"))
    plausible = F.col("logmar").between(study.logmar_min, study.logmar_max)
    return typed.withColumn("logmar", F.when(plausible, F.col("logmar"))).select(
        *scope, "patient_id", "measurement_date", "eye", "va_snellen", "logmar", "site_id")


def quarantine_orphans(child: DataFrame, curated_patients: DataFrame, study: Study, table: str = "encounters") -> DataFrame:
    """Raw child rows whose patient is unknown (null and blank ids included), dates parsed.

    Taken before any null-dropping or deduplication, so repeated and undated rows appear.
    """
    date_col = DATE_COLUMNS[table]
    cols = [c for c in child.columns if c not in ("delivery_id", "row_no")]
    typed = child.select("row_no", *[S.parse_date(c).alias(c) if c == date_col else F.col(c) for c in cols])
    return keep_known(typed, curated_patients, study, how="left_anti")


def curate_all(tables: dict[str, DataFrame], study: Study, scope: tuple[str, ...] = (),
               persist=None) -> dict[str, DataFrame]:
    """The curated tables of those given (patients is required), each scope value curated on its own.

    ``persist`` (such as ``session.materialize``) is applied to every curated table; the patients
    table is persisted first, so the four child tables match against it instead of recomputing it.
    """
    keep = persist or (lambda df, label=None: df)
    patients = keep(curate_patients(tables["patients"], scope), "curated-patients")
    steps = {"encounters": curate_encounters, "diagnoses": curate_diagnoses, "injections": curate_injections,
             "visual_acuity": curate_acuity}
    out = {"patients": patients}
    for name, step in steps.items():
        if name in tables:
            out[name] = step(tables[name], patients, study, scope)
    return {k: v if k == "patients" else keep(v, f"curated-{k}") for k, v in out.items()}


def curation_stats(tables: dict[str, DataFrame], study: Study, curated: dict[str, DataFrame] | None = None) -> DataFrame:
    """Long-format counts per curated table: rows in and out, and why rows left."""
    curated = curated or curate_all(tables, study)
    patients = curated["patients"]

    def n(df):
        return df.agg(F.count(F.lit(1)).alias("value"))

    def row(table, measure, df_count):
        return df_count.select(F.lit(table).alias("table_name"), F.lit(measure).alias("measure"), "value")

    acuity_known = S.standardized(keep_known(tables["visual_acuity"].select("patient_id", "va_snellen"), patients, study),
                                  logmar=S.snellen_to_logmar("va_snellen"))
    nulled = acuity_known.agg(F.count_if(F.col("logmar").isNotNull() &
                                         ~F.col("logmar").between(study.logmar_min, study.logmar_max)).alias("value"))
    parts = []
    for t in ("patients", "encounters", "diagnoses", "injections", "visual_acuity"):
        parts.append(row(t, "rows_in", n(tables[t])))
        parts.append(row(t, "rows_out", n(curated[t])))
    parts.append(row("encounters", "quarantined_orphans", n(quarantine_orphans(tables["encounters"], patients, study))))
    parts.append(row("visual_acuity", "nulled_implausible", nulled))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Rows that left are the difference of the counted rows; one grouping adds it, so nothing is counted twice.
    left = {"patients": "dropped_duplicates", "diagnoses": "dropped", "injections": "dropped"}
    gone = F.sum(F.when(F.col("measure") == "rows_in", F.col("value")).when(F.col("measure") == "rows_out", -F.col("value")))
    per = out.groupBy("table_name").agg(F.collect_list(F.struct("measure", "value")).alias("counted"), gone.alias("gone"))
    name = F.try_element_at(F.create_map(*[F.lit(x) for pair in left.items() for x in pair]), F.col("table_name"))
    derived = F.filter(F.array(F.struct(name.alias("measure"), F.col("gone").alias("value"))), lambda r: r["measure"].isNotNull())
    return per.select("table_name", F.explode(F.concat("counted", derived)).alias("r")).select("table_name", "r.measure", "r.value")
