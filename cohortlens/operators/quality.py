"""Quality rules, graded findings, examples and the gate.

Every rule runs on the raw tables. Rules are fused: each table gets one row-level flag frame (one
lookup join per child table, on a per-patient table of birth date, first qualifying diagnosis and
whether the patient is known) and one aggregate counting every flag. Grading and examples follow.

All aggregates group by a *scope*: no columns grades the whole extract, ``["delivery_id"]`` grades
every delivery on its own rows in the same jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import standardize as S
from cohortlens.operators.joins import skew_safe_join
from cohortlens.sources.extract import data_columns
from cohortlens.study import DATE_COLUMNS, DECLARED_COLUMNS, Study

STRUCTURAL, CLINICAL = "structural", "clinical"

# The 32 findings of a full run: (rule, tier, table label, source table, example column or None).
FINDINGS: tuple[tuple[str, str, str, str, str | None], ...] = (
    *[("missing_patient_id", STRUCTURAL, t, t, None)
      for t in ("patients", "encounters", "diagnoses", "injections", "visual_acuity")],
    ("missing_birth_date", STRUCTURAL, "patients", "patients", "patient_id"),
    ("missing_sex", STRUCTURAL, "patients", "patients", "sex"),
    ("duplicate_records", STRUCTURAL, "patients", "patients", "patient_id"),
    ("duplicate_records", STRUCTURAL, "injections", "injections", "patient_id"),
    ("duplicate_records", STRUCTURAL, "visual_acuity", "visual_acuity", "patient_id"),
    ("duplicate_records", STRUCTURAL, "encounters", "encounters", "encounter_id"),
    *[("orphan_encounters", STRUCTURAL, t, t, "patient_id")
      for t in ("encounters", "diagnoses", "injections", "visual_acuity")],
    *[("unparseable_dates", STRUCTURAL, f"{t}.{DATE_COLUMNS[t]}", t, DATE_COLUMNS[t])
      for t in ("patients", "encounters", "diagnoses", "injections", "visual_acuity")],
    *[("schema_drift", STRUCTURAL, t, t, None)
      for t in ("patients", "encounters", "diagnoses", "injections", "visual_acuity")],
    ("treatment_before_diagnosis", CLINICAL, "injections", "injections", "patient_id"),
    ("diagnosis_before_birth", CLINICAL, "diagnoses", "diagnoses", "patient_id"),
    ("va_out_of_range", CLINICAL, "visual_acuity", "visual_acuity", "va_snellen"),
    *[("followup_beyond_data_cutoff", CLINICAL, f"{t}.{DATE_COLUMNS[t]}", t, DATE_COLUMNS[t])
      for t in ("visual_acuity", "injections", "encounters")],
    ("implausible_age", CLINICAL, "patients", "patients", "patient_id"),
)

# Keys compared as raw text by the duplicate rule (diagnoses are not checked).
DUPLICATE_KEYS: dict[str, tuple[str, ...]] = {
    "patients": ("patient_id",),
    "injections": ("patient_id", "medication", "injection_date", "eye"),
    "visual_acuity": ("patient_id", "measurement_date", "eye"),
    "encounters": ("encounter_id",),
}

DESCRIPTIONS = {
    "missing_patient_id": "rows with a null or blank patient_id",
    "missing_birth_date": "patients with a blank or unparseable birth_date",
    "missing_sex": "patients whose sex is not M or F",
    "duplicate_records": "rows repeating an earlier row's key",
    "orphan_encounters": "rows whose patient_id matches no patient",
    "unparseable_dates": "non-blank dates that no accepted format parses",
    "treatment_before_diagnosis": "injections before the first qualifying diagnosis",
    "diagnosis_before_birth": "diagnoses dated before the patient's birth",
    "va_out_of_range": "acuity values not convertible or outside the plausible logMAR range",
    "followup_beyond_data_cutoff": "dates after the data cutoff",
    "implausible_age": "patients aged below 0 or above 120 at the data cutoff",
}

# The rules that compare a row with what is known of its patient.
NEEDS_PATIENTS = ("orphan_encounters", "diagnosis_before_birth")
NEEDS_DIAGNOSES = ("treatment_before_diagnosis",)

FINDING_COLUMNS = ["rule", "tier", "table_name", "status", "n_flagged", "n_total", "rate", "threshold_warn",
                   "threshold_fail", "detail", "examples"]


def _column(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def patient_lookup(tables: dict[str, DataFrame], study: Study, scope: list[str], rules: set[str]) -> DataFrame | None:
    """Per scope and raw patient id what ``rules`` need: known flag and birth date of the first delivered row, first
    qualifying diagnosis. One row per key, so every child table joins it without multiplying rows."""
    key, found = [*scope, "patient_id"], None
    if rules & set(NEEDS_PATIENTS):
        pts = tables["patients"]
        found = pts.groupBy(*key).agg(
            F.min_by(S.parse_date(_column(pts, "birth_date")), F.col("row_no")).alias("birth_date"),
            F.max(~S.is_blank("patient_id")).alias("known"))
    if rules & set(NEEDS_DIAGNOSES):
        dx = tables["diagnoses"]
        first_dx = (dx.where(S.normalize_code(_column(dx, "diagnosis_code")).isin(*study.qualifying_codes))
                    .groupBy(*key).agg(F.min(S.parse_date(_column(dx, "diagnosis_date"))).alias("first_dx_date")))
        found = first_dx if found is None else found.join(first_dx, key, "full")
    return found


def flag_frames(tables: dict[str, DataFrame], study: Study, scope: list[str], rules: set[str]) -> dict[str, DataFrame]:
    """Row-level flags per table: one boolean column per finding of ``rules`` evaluated on that table. Tables without
    one are left out, and a table is joined to its patients only where a rule asks for it."""
    lookup = patient_lookup(tables, study, scope, rules)
    cutoff = F.lit(study.data_cutoff).cast("date")
    key = [*scope, "patient_id"]
    out = {}
    wanted = {_finding_id(rule, label) for rule, _tier, label, _t, _ex in FINDINGS if rule in rules}
    for t, df in tables.items():
        date_raw = _column(df, DATE_COLUMNS[t])
        parsed = S.parse_date(date_raw)
        flags = {
            f"missing_patient_id|{t}": S.is_blank("patient_id"),
            f"unparseable_dates|{t}.{DATE_COLUMNS[t]}": ~S.is_blank(date_raw) & parsed.isNull(),
        }
        if t == "patients":
            age = F.datediff(cutoff, parsed) / F.lit(365.25)
            flags["missing_birth_date|patients"] = parsed.isNull()
            flags["missing_sex|patients"] = S.strict_sex_missing(_column(df, "sex"))
            flags["implausible_age|patients"] = F.coalesce((age < 0) | (age > 120), F.lit(False))
        else:
            flags[f"orphan_encounters|{t}"] = ~F.coalesce(F.col("known"), F.lit(False))
        if t in ("visual_acuity", "injections", "encounters"):
            flags[f"followup_beyond_data_cutoff|{t}.{DATE_COLUMNS[t]}"] = F.coalesce(parsed > cutoff, F.lit(False))
        if t == "injections":
            flags["treatment_before_diagnosis|injections"] = F.coalesce(parsed < F.col("first_dx_date"), F.lit(False))
        if t == "diagnoses":
            flags["diagnosis_before_birth|diagnoses"] = F.coalesce(parsed < F.col("birth_date"), F.lit(False))
        if t == "visual_acuity":
            lm = S.snellen_to_logmar(_column(df, "va_snellen"))
            flags["va_out_of_range|visual_acuity"] = F.coalesce(~lm.between(study.logmar_min, study.logmar_max),
                                                                F.lit(True))
        flags = {k: v for k, v in flags.items() if k in wanted}
        if not flags:
            continue
        asks = {k.split("|")[0] for k in flags} & {*NEEDS_PATIENTS, *NEEDS_DIAGNOSES}
        base = skew_safe_join(df, lookup, key, "left", study.heavy_key_rows) if asks else df
        keep = [c for c in {*scope, "row_no", "patient_id", "sex", "va_snellen", "encounter_id", DATE_COLUMNS[t]}
                if c in df.columns]
        out[t] = base.select(*keep, *[v.alias(k) for k, v in flags.items()])
    return out


def _finding_id(rule: str, label: str) -> str:
    return f"{rule}|{label}"


def _union(parts: list[DataFrame]) -> DataFrame | None:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def _duplicate_keys(rules: set[str]) -> dict[str, tuple[str, ...]]:
    return DUPLICATE_KEYS if "duplicate_records" in rules else {}


def _counts(tables, flags, scope, rules) -> DataFrame | None:
    """Long counts (scope, rule, table_name, n_flagged, n_total) for every row-level finding."""
    parts = []
    for t, ff in flags.items():
        fids = [c for c in ff.columns if "|" in c]
        agg = ff.groupBy(*scope).agg(F.count(F.lit(1)).alias("n_total"),
                                     *[F.count_if(F.col(f"`{f}`")).alias(f"c{i}") for i, f in enumerate(fids)])
        rows = F.explode(F.array(*[F.struct(F.lit(f.split("|")[0]).alias("rule"), F.lit(f.split("|")[1]).alias("table_name"),
                                            F.col(f"c{i}").alias("n_flagged")) for i, f in enumerate(fids)]))
        parts.append(agg.select(*scope, "n_total", rows.alias("r")).select(*scope, "r.rule", "r.table_name", "r.n_flagged", "n_total"))
    for t, keys in _duplicate_keys(rules).items():
        df = tables[t]
        groups = df.groupBy(*scope, *[_column(df, k).alias(k) for k in keys]).count()
        dup = groups.groupBy(*scope).agg(F.sum(F.col("count") - 1).alias("n_flagged"), F.sum("count").alias("n_total"))
        parts.append(dup.select(*scope, F.lit("duplicate_records").alias("rule"), F.lit(t).alias("table_name"),
                                F.col("n_flagged").cast("long"), F.col("n_total").cast("long")))
    return _union(parts)


def _examples(tables, flags, scope, rules, limit: int = 5) -> DataFrame | None:
    """First ``limit`` flagged rows per finding in file order, as raw text of the example column.

    One pass per table: every flagged row is emitted once per finding it trips, tagged with that
    finding, and a single top-``limit`` window (reduced per partition before the shuffle) picks
    the earliest rows of every finding together.
    """
    parts = []
    for t, ff in flags.items():
        tagged = []
        for rule, _tier, label, src, ex in FINDINGS:
            if src != t or ex is None or rule not in rules or rule in ("duplicate_records", "schema_drift"):
                continue
            tagged.append(F.when(F.col(f"`{_finding_id(rule, label)}`"),
                                 F.struct(F.lit(rule).alias("rule"), F.lit(label).alias("table_name"),
                                          F.col(ex).cast("string").alias("value"))))
        if not tagged:
            continue
        hits = F.filter(F.array(*tagged), lambda x: x.isNotNull())
        parts.append(ff.select(*scope, "row_no", F.explode(hits).alias("h")).select(
            *scope, "h.rule", "h.table_name", "row_no", "h.value"))
    for t, keys in _duplicate_keys(rules).items():
        df = tables[t]
        # Later occurrences of a key; the window keeps at most limit + 1 rows per key before the shuffle.
        w = Window.partitionBy(*scope, *[_column(df, k) for k in keys]).orderBy("row_no")
        later = df.select(*scope, "row_no", F.col(keys[0]).alias("value"), F.row_number().over(w).alias("rn")).where(
            (F.col("rn") > 1) & (F.col("rn") <= limit + 1))
        parts.append(later.select(*scope, F.lit("duplicate_records").alias("rule"), F.lit(t).alias("table_name"),
                                  "row_no", F.col("value").cast("string")))
    ex = _union(parts)
    if ex is None:
        return None
    w = Window.partitionBy(*scope, "rule", "table_name").orderBy("row_no", "value")
    top = ex.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= limit)
    return top.groupBy(*scope, "rule", "table_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rn", "value"))), lambda s: s["value"]).alias("examples"))


def _drift(tables, scope) -> DataFrame:
    """Schema drift per table: unexpected and missing columns against the declared contract.

    Whole extract: the columns the table has. Per scope: the columns its rows fill (a declared column
    null in every row is missing, an extra column with any value is unexpected); no rows, no drift.
    """
    parts = []
    for t, df in tables.items():
        declared = list(DECLARED_COLUMNS[t])
        actual = data_columns(df)
        extra = sorted(set(actual) - set(declared))
        absent = sorted(set(declared) - set(actual))
        if not scope:
            agg = df.agg(F.count(F.lit(1)).alias("_n"))
            unexpected = F.array(*[F.lit(c) for c in extra]) if extra else F.array().cast("array<string>")
            missing = F.array(*[F.lit(c) for c in absent]) if absent else F.array().cast("array<string>")
        else:
            present = [c for c in declared if c in actual]
            agg = df.groupBy(*scope).agg(*[F.count(c).alias(f"d_{c}") for c in present],
                                         *[F.count(c).alias(f"x_{c}") for c in extra])
            missing = F.filter(F.array(*[F.when(F.col(f"d_{c}") == 0, F.lit(c)) for c in present],
                                       *[F.lit(c) for c in absent]), lambda x: x.isNotNull()) \
                if (present or absent) else F.array().cast("array<string>")
            unexpected = F.filter(F.array(*[F.when(F.col(f"x_{c}") > 0, F.lit(c)) for c in extra]),
                                  lambda x: x.isNotNull()) if extra else F.array().cast("array<string>")
        parts.append(agg.select(*scope, F.lit(t).alias("table_name"), F.array_sort(unexpected).alias("unexpected"),
                                F.array_sort(missing).alias("missing"), F.lit(len(declared)).cast("long").alias("n_total")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)

    def quoted(a):
        return F.array_join(F.transform(F.col(a), lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", ")

    return out.select(
        *scope, F.lit("schema_drift").alias("rule"), "table_name",
        F.when(F.size("missing") > 0, "FAIL").when(F.size("unexpected") > 0, "WARN").otherwise("PASS").alias("status"),
        (F.size("unexpected") + F.size("missing")).cast("long").alias("n_flagged"), "n_total",
        F.concat(F.lit("unexpected=["), quoted("unexpected"), F.lit("] missing=["), quoted("missing"), F.lit("]")).alias("detail"))


def _skeleton(tables, scope, study: Study, rules: set[str]) -> DataFrame:
    """Every scope value times the findings of ``rules``, with their tier and thresholds."""
    items = []
    for rule, tier, label, _t, _ex in FINDINGS:
        if rule not in rules:
            continue
        th = study.thresholds[rule]
        items.append(F.struct(F.lit(rule).alias("rule"), F.lit(tier).alias("tier"), F.lit(label).alias("table_name"),
                              F.lit(th.warn).cast("double").alias("threshold_warn"),
                              F.lit(th.fail).cast("double").alias("threshold_fail")))
    if scope:
        keys = None
        for df in tables.values():
            k = df.select(*scope).distinct()
            keys = k if keys is None else keys.unionByName(k)
        base = keys.distinct()
    else:
        base = next(iter(tables.values())).sparkSession.range(1).select()
    return base.select(*scope, F.explode(F.array(*items)).alias("f")).select(*scope, "f.*")


def findings(tables: dict[str, DataFrame], study: Study, scope: list[str] | None = None,
             with_examples: bool = True, only: tuple[str, ...] | None = None) -> DataFrame:
    """All 32 graded findings (per scope value when a scope is given), or those of the rules ``only``. Tables that
    these don't need are neither read nor required.

    Graded on the unrounded rate: FAIL above the fail threshold, else WARN above warn, else PASS;
    an empty table has rate 0. The reported rate is rounded half to even to 6 places.
    """
    scope = list(scope or [])
    rules = set(only or DESCRIPTIONS) | ({"schema_drift"} if only is None else set())
    flags = flag_frames(tables, study, scope, rules)
    nothing = "rule string, table_name string"
    spark = next(iter(tables.values())).sparkSession
    counts = _counts(tables, flags, scope, rules)
    if counts is None:  # schema drift alone
        counts = spark.createDataFrame([], f"{nothing}, n_flagged long, n_total long")
    drift = _drift(tables, scope) if "schema_drift" in rules else spark.createDataFrame(
        [], "".join(f"{c} string, " for c in scope) + f"{nothing}, status string, n_flagged long, n_total long, detail string")
    sk = _skeleton(tables, scope, study, rules)
    j = sk.join(counts, [*scope, "rule", "table_name"], "left").join(
        drift.select(*scope, "rule", "table_name", F.col("status").alias("drift_status"),
                     F.col("n_flagged").alias("drift_flagged"), F.col("n_total").alias("drift_total"),
                     F.col("detail").alias("drift_detail")), [*scope, "rule", "table_name"], "left")
    is_drift = F.col("rule") == "schema_drift"
    n_flagged = F.coalesce(F.when(is_drift, F.col("drift_flagged")).otherwise(F.col("n_flagged")), F.lit(0)).cast("long")
    n_total = F.coalesce(F.when(is_drift, F.col("drift_total")).otherwise(F.col("n_total")), F.lit(0)).cast("long")
    j = j.withColumn("n_flagged", n_flagged).withColumn("n_total", n_total)
    raw_rate = F.when(F.col("n_total") > 0, F.col("n_flagged") / F.col("n_total")).otherwise(F.lit(0.0))
    graded = (F.when(F.col("threshold_fail").isNotNull() & (raw_rate > F.col("threshold_fail")), "FAIL")
              .when(F.col("threshold_warn").isNotNull() & (raw_rate > F.col("threshold_warn")), "WARN").otherwise("PASS"))
    status = F.when(is_drift, F.coalesce("drift_status", F.lit("PASS"))).otherwise(graded)
    desc = F.create_map(*[x for k, v in DESCRIPTIONS.items() for x in (F.lit(k), F.lit(v))])
    detail = F.when(is_drift, F.coalesce("drift_detail", F.lit("unexpected=[] missing=[]"))).otherwise(
        F.format_string("%d of %d rows: %s", F.col("n_flagged"), F.col("n_total"), F.try_element_at(desc, F.col("rule"))))
    out = j.select(*scope, "rule", "tier", "table_name", status.alias("status"), "n_flagged", "n_total",
                   F.when(is_drift, F.lit(0.0)).otherwise(F.bround(raw_rate, 6)).alias("rate"),
                   "threshold_warn", "threshold_fail", detail.alias("detail"))
    if with_examples:
        none = F.array().cast("array<string>")
        ex = _examples(tables, flags, scope, rules)
        out = out.withColumn("examples", none) if ex is None else out.join(
            ex, [*scope, "rule", "table_name"], "left").withColumn("examples", F.coalesce("examples", none))
    return out


def examples(tables: dict[str, DataFrame], study: Study) -> DataFrame:
    return findings(tables, study).select("rule", "table_name", "examples")


def gate(found: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Gate verdict over graded findings: FAIL if any finding fails, else WARN if any warns, else PASS."""
    scope = list(scope or [])
    g = found.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("n_rules_evaluated"),
        F.count_if(F.col("status") == "PASS").alias("n_pass"),
        F.count_if(F.col("status") == "WARN").alias("n_warn"),
        F.count_if(F.col("status") == "FAIL").alias("n_fail"),
        F.array_sort(F.collect_set(F.when(F.col("status") == "FAIL", F.col("rule")))).alias("failed_rules"))
    verdict = F.when(F.col("n_fail") > 0, "FAIL").when(F.col("n_warn") > 0, "WARN").otherwise("PASS")
    return g.select(*scope, "n_rules_evaluated", "n_pass", "n_warn", "n_fail", verdict.alias("gate"), "failed_rules")


def delivery_quality(tables: dict[str, DataFrame], study: Study) -> DataFrame:
    """Every quality rule graded per delivery on that delivery's rows alone, plus its gate."""
    found = findings(tables, study, scope=["delivery_id"], with_examples=False)
    g = gate(found, ["delivery_id"]).select("delivery_id", "gate")
    return found.join(g, "delivery_id").select("delivery_id", *FINDING_COLUMNS[:9], "gate")


def rule_rows(found: DataFrame, rule: str) -> DataFrame:
    return found.where(F.col("rule") == rule).select(*FINDING_COLUMNS[:9])


class GateFailed(RuntimeError):
    """Raised when the quality gate fails; nothing curated may be written after it."""
