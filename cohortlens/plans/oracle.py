"""DuckDB SQL stating what the relational queries return, over the raw tables as views.

Each constant is a standalone SELECT over views named after the tables (patients, encounters,
diagnoses, injections, visual_acuity). They restate the study rules in plain SQL, independently
of the Spark code, so tests can compare the two on the same extract.
"""

from __future__ import annotations

CUTOFF = "DATE '2025-12-31'"
CODES = "('E11.311', 'E11.321', 'E11.331', 'E11.341', 'E11.351', 'H35.81')"
DRUGS = "('Drug A', 'Drug B')"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def date_of(c: str) -> str:
    """Accepted layouts in order: y-m-d, m/d/y, d-Mon-y, y/m/d, d/m/y; whole value; 1677-2262 only."""
    s = strip(c)
    tries = [(r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"), (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
             (r"\d{1,2}-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"), (r"\d{4}/\d{1,2}/\d{1,2}", "%Y/%m/%d"),
             (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y")]
    parts = ", ".join(f"CASE WHEN regexp_full_match({s}, '{rx}') THEN CAST(try_strptime({s}, '{fmt}') AS DATE) END"
                      for rx, fmt in tries)
    d = f"COALESCE({parts})"
    return f"(CASE WHEN {d} BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN {d} END)"


def code_of(c: str) -> str:
    core = f"regexp_replace(upper({strip(c)}), '[^A-Z0-9]', '', 'g')"
    return (f"(CASE WHEN {core} IS NULL OR {core} IN ('', 'NAN', 'NONE') THEN NULL "
            f"WHEN length({core}) > 3 THEN substr({core}, 1, 3) || '.' || substr({core}, 4) ELSE {core} END)")


def sex_of(c: str) -> str:
    v = f"upper({strip(c)})"
    return f"(CASE WHEN {v} IN ('M', 'MALE', '1') THEN 'M' WHEN {v} IN ('F', 'FEMALE', '2') THEN 'F' END)"


def logmar_of(c: str) -> str:
    rx = r"^\s*(\d+)\s*/\s*(\d+)\s*$"
    num = f"TRY_CAST(regexp_extract({c}, '{rx}', 1) AS DOUBLE)"
    den = f"TRY_CAST(regexp_extract({c}, '{rx}', 2) AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({c}, '{rx}') AND {num} > 0 AND {den} > 0 THEN log10({den} / {num}) END)"


def blank(c: str) -> str:
    return f"({c} IS NULL OR {strip(c)} = '')"


STANDARDIZE_SEX = f"SELECT sex AS raw_value, {sex_of('sex')} AS sex, count(*) AS n_rows FROM patients GROUP BY sex"

STANDARDIZE_CODES = f"""
SELECT diagnosis_code AS raw_value, {code_of('diagnosis_code')} AS code,
       coalesce({code_of('diagnosis_code')} IN {CODES}, false) AS qualifying, count(*) AS n_rows
FROM diagnoses GROUP BY diagnosis_code"""

STANDARDIZE_ACUITY = f"""
SELECT va_snellen AS raw_value, {logmar_of('va_snellen')} AS logmar, count(*) AS n_rows
FROM visual_acuity GROUP BY va_snellen"""

ACUITY_LETTERS = f"""
SELECT raw_value, logmar, round_even(85 - logmar / 0.02, 1) AS letters, n_rows
FROM ({STANDARDIZE_ACUITY}) WHERE logmar IS NOT NULL"""

STANDARDIZE_DATES = f"""
WITH v AS (SELECT birth_date AS raw_value FROM patients UNION ALL SELECT encounter_date FROM encounters
           UNION ALL SELECT diagnosis_date FROM diagnoses UNION ALL SELECT injection_date FROM injections
           UNION ALL SELECT measurement_date FROM visual_acuity)
SELECT raw_value, {date_of('raw_value')} AS parsed_date, count(*) AS n_rows FROM v GROUP BY raw_value"""

# Curated tables as CTEs: first row per key in file order, known patients only.
_CURATED = f"""
cp AS (SELECT patient_id, {date_of('birth_date')} AS birth_date, {sex_of('sex')} AS sex, race, site_id
       FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY row_no) AS rn FROM patients) WHERE rn = 1),
known AS (SELECT patient_id FROM cp WHERE NOT {blank('patient_id')}),
cd AS (SELECT patient_id, code AS diagnosis_code, dt AS diagnosis_date, site_id FROM (
         SELECT *, row_number() OVER (PARTITION BY patient_id, code, dt ORDER BY row_no) AS rn FROM (
           SELECT patient_id, {code_of('diagnosis_code')} AS code, {date_of('diagnosis_date')} AS dt, site_id, row_no
           FROM diagnoses WHERE patient_id IN (SELECT patient_id FROM known))
         WHERE code IS NOT NULL AND dt IS NOT NULL) WHERE rn = 1),
ce AS (SELECT encounter_id, patient_id, dt AS encounter_date, encounter_type, site_id FROM (
         SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY row_no) AS rn FROM (
           SELECT encounter_id, patient_id, {date_of('encounter_date')} AS dt, encounter_type, site_id, row_no
           FROM encounters WHERE patient_id IN (SELECT patient_id FROM known)) WHERE dt IS NOT NULL) WHERE rn = 1),
ci AS (SELECT patient_id, medication, dt AS injection_date, eye, site_id, lot_number FROM (
         SELECT *, row_number() OVER (PARTITION BY patient_id, medication, dt, eye ORDER BY row_no) AS rn FROM (
           SELECT patient_id, {strip('medication')} AS medication, {date_of('injection_date')} AS dt, eye, site_id,
                  lot_number, row_no
           FROM injections WHERE patient_id IN (SELECT patient_id FROM known)) WHERE dt IS NOT NULL) WHERE rn = 1),
ca AS (SELECT patient_id, dt AS measurement_date, eye, va_snellen,
              CASE WHEN lm BETWEEN -0.3 AND 3.0 THEN lm END AS logmar, site_id FROM (
         SELECT *, row_number() OVER (PARTITION BY patient_id, dt, eye ORDER BY row_no) AS rn FROM (
           SELECT patient_id, {date_of('measurement_date')} AS dt, eye, va_snellen, {logmar_of('va_snellen')} AS lm,
                  site_id, row_no
           FROM visual_acuity WHERE patient_id IN (SELECT patient_id FROM known)) WHERE dt IS NOT NULL) WHERE rn = 1)"""

CURATE_PATIENTS = f"WITH {_CURATED} SELECT * FROM cp"
CURATE_DIAGNOSES = f"WITH {_CURATED} SELECT * FROM cd"
CURATE_ENCOUNTERS = f"WITH {_CURATED} SELECT * FROM ce"
CURATE_INJECTIONS = f"WITH {_CURATED} SELECT * FROM ci"
CURATE_ACUITY = f"WITH {_CURATED} SELECT * FROM ca"

QUARANTINE_ORPHANS = f"""
WITH {_CURATED}
SELECT row_no, encounter_id, patient_id, {date_of('encounter_date')} AS encounter_date, encounter_type, site_id
FROM encounters WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM known)"""

# The cohort steps as CTEs over the curated ones.
_COHORT = f"""{_CURATED},
dx AS (SELECT patient_id, min(diagnosis_date) AS first_dx_date FROM cd WHERE diagnosis_code IN {CODES} GROUP BY patient_id),
si AS (SELECT patient_id, medication, injection_date FROM ci WHERE medication IN {DRUGS}),
idx AS (SELECT d.patient_id, d.first_dx_date, min(s.injection_date) AS index_date
        FROM dx d JOIN si s ON s.patient_id = d.patient_id AND s.injection_date >= d.first_dx_date
        GROUP BY d.patient_id, d.first_dx_date),
tx AS (SELECT i.patient_id, i.index_date, min(s.medication) AS treatment
       FROM idx i JOIN si s ON s.patient_id = i.patient_id AND s.injection_date = i.index_date
       GROUP BY i.patient_id, i.index_date),
wo AS (SELECT i.patient_id, CASE WHEN EXISTS (SELECT 1 FROM si s WHERE s.patient_id = i.patient_id
              AND s.injection_date >= i.index_date - 365 AND s.injection_date < i.index_date) THEN 1 ELSE 0 END
              AS has_prior_use FROM idx i),
demo AS (SELECT t.patient_id, t.index_date, t.treatment, p.sex, p.race, p.site_id, p.birth_date,
                CAST(date_diff('day', p.birth_date, t.index_date) AS DOUBLE) / 365.25 AS age_at_index, w.has_prior_use
         FROM tx t LEFT JOIN cp p ON p.patient_id = t.patient_id LEFT JOIN wo w ON w.patient_id = t.patient_id),
va AS (SELECT patient_id, measurement_date, eye, logmar FROM ca WHERE logmar IS NOT NULL),
base AS (SELECT patient_id, logmar AS baseline_logmar, measurement_date AS baseline_date FROM (
           SELECT v.*, row_number() OVER (PARTITION BY v.patient_id ORDER BY v.measurement_date DESC,
                  v.eye ASC NULLS LAST, v.logmar ASC) AS rn
           FROM va v JOIN idx i ON i.patient_id = v.patient_id
           WHERE v.measurement_date BETWEEN i.index_date - 30 AND i.index_date) WHERE rn = 1),
fu AS (SELECT patient_id, logmar AS followup_logmar, measurement_date AS followup_date FROM (
         SELECT v.*, row_number() OVER (PARTITION BY v.patient_id ORDER BY
                abs(date_diff('day', i.index_date + 365, v.measurement_date)), v.measurement_date,
                v.eye ASC NULLS LAST, v.logmar ASC) AS rn
         FROM va v JOIN idx i ON i.patient_id = v.patient_id
         WHERE v.measurement_date BETWEEN i.index_date + 275 AND i.index_date + 455) WHERE rn = 1),
tte AS (SELECT b.patient_id,
               CAST(min(CASE WHEN b.baseline_logmar - v.logmar >= 0.1 THEN date_diff('day', i.index_date, v.measurement_date) END) AS INTEGER) AS days_to_improve,
               CAST(max(date_diff('day', i.index_date, v.measurement_date)) AS INTEGER) AS days_last_obs
        FROM base b JOIN idx i ON i.patient_id = b.patient_id
        LEFT JOIN va v ON v.patient_id = b.patient_id AND v.measurement_date > i.index_date
                       AND v.measurement_date <= i.index_date + 455
        GROUP BY b.patient_id),
ex AS (SELECT i.patient_id, count(s.patient_id) AS injection_count_yr1 FROM idx i
       LEFT JOIN si s ON s.patient_id = i.patient_id AND s.injection_date BETWEEN i.index_date AND i.index_date + 365
       GROUP BY i.patient_id),
oc AS (SELECT b.patient_id, b.baseline_logmar, f.followup_logmar, b.baseline_logmar - f.followup_logmar AS logmar_change,
              CASE WHEN b.baseline_logmar - f.followup_logmar >= 0.1 THEN 1 ELSE 0 END AS improved_12mo
       FROM base b JOIN fu f ON f.patient_id = b.patient_id),
cohort AS (SELECT d.patient_id, d.site_id, d.index_date, d.treatment, d.age_at_index, d.sex, d.race, d.has_prior_use,
                  o.baseline_logmar, o.followup_logmar, o.logmar_change, o.improved_12mo,
                  coalesce(e.injection_count_yr1, 0) AS injection_count_yr1, t.days_to_improve,
                  coalesce(t.days_to_improve, t.days_last_obs) AS time_to_event_days,
                  CASE WHEN t.days_to_improve IS NOT NULL THEN 1 ELSE 0 END AS event_observed
           FROM demo d JOIN oc o ON o.patient_id = d.patient_id
           LEFT JOIN ex e ON e.patient_id = d.patient_id LEFT JOIN tte t ON t.patient_id = d.patient_id
           WHERE d.age_at_index >= 18 AND d.age_at_index < 95 AND d.sex IS NOT NULL AND d.has_prior_use = 0)"""

FIRST_DIAGNOSIS = f"WITH {_COHORT} SELECT * FROM dx"
INDEX_EVENT = f"WITH {_COHORT} SELECT * FROM idx"
INDEX_TREATMENT = f"WITH {_COHORT} SELECT * FROM tx"
WASHOUT = f"WITH {_COHORT} SELECT * FROM wo"
INDEX_DEMOGRAPHICS = f"WITH {_COHORT} SELECT * FROM demo"
BASELINE_MEASURE = f"WITH {_COHORT} SELECT * FROM base"
FOLLOWUP_MEASURE = f"WITH {_COHORT} SELECT * FROM fu"
TIME_TO_EVENT = f"""WITH {_COHORT}
SELECT patient_id, days_to_improve, days_last_obs, coalesce(days_to_improve, days_last_obs) AS time_to_event_days,
       CASE WHEN days_to_improve IS NOT NULL THEN 1 ELSE 0 END AS event_observed FROM tte"""
EXPOSURE_COUNT = f"WITH {_COHORT} SELECT * FROM ex"
OUTCOME_CHANGE = f"WITH {_COHORT} SELECT * FROM oc"
COHORT = f"WITH {_COHORT} SELECT * FROM cohort"

IMPROVEMENT_BY_DRUG = f"""WITH {_COHORT}
SELECT treatment, count(*) AS n_patients, count(*) FILTER (WHERE improved_12mo = 1) AS n_improved,
       count(*) FILTER (WHERE improved_12mo = 1) / count(*) AS share_improved,
       count(*) FILTER (WHERE event_observed = 1) AS n_events, avg(logmar_change) AS mean_change
FROM cohort GROUP BY treatment"""

SITE_VOLUME_TERTILE = f"""WITH {_COHORT},
s AS (SELECT site_id, count(*) AS n_patients FROM cohort GROUP BY site_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n_patients, site_id) - 1 AS INTEGER) AS position,
             count(*) OVER () AS k FROM s)
SELECT site_id, n_patients, position,
       CASE WHEN position < k // 3 THEN 'low' WHEN position < (2 * k) // 3 THEN 'mid' ELSE 'high' END AS tertile
FROM r"""

AGE_BAND = f"""WITH {_COHORT}
SELECT patient_id, age_at_index,
       CASE WHEN age_at_index >= 0 AND age_at_index < 55 THEN '<55' WHEN age_at_index >= 55 AND age_at_index < 65 THEN '55-64'
            WHEN age_at_index >= 65 AND age_at_index < 75 THEN '65-74' WHEN age_at_index >= 75 AND age_at_index < 200 THEN '75+'
       END AS age_group
FROM cohort"""

ATTRITION = f"""WITH {_COHORT},
n AS (SELECT 1 AS step_no, 'source_population' AS step, (SELECT count(DISTINCT patient_id) FROM cp) AS n
      UNION ALL SELECT 2, 'qualifying_diagnosis', (SELECT count(DISTINCT patient_id) FROM cd WHERE diagnosis_code IN {CODES})
      UNION ALL SELECT 3, 'treated_with_study_drug', (SELECT count(DISTINCT patient_id) FROM cd
                WHERE diagnosis_code IN {CODES} AND patient_id IN (SELECT patient_id FROM si))
      UNION ALL SELECT 4, 'final_cohort', (SELECT count(*) FROM cohort)),
l AS (SELECT *, lag(n) OVER (ORDER BY step_no) AS prev FROM n)
SELECT CAST(step_no AS INTEGER) AS step_no, step, n, prev - n AS excluded,
       CASE WHEN prev > 0 THEN round_even(100.0 * n / prev, 1) END AS pct_retained FROM l"""


CURATION_STATS = f"""WITH {_CURATED},
nulled AS (SELECT count(*) AS n FROM (
             SELECT {logmar_of('va_snellen')} AS lm FROM visual_acuity WHERE patient_id IN (SELECT patient_id FROM known))
           WHERE lm IS NOT NULL AND NOT (lm BETWEEN -0.3 AND 3.0)),
c AS (SELECT 'patients' AS table_name, (SELECT count(*) FROM patients) AS rows_in, (SELECT count(*) FROM cp) AS rows_out
      UNION ALL SELECT 'encounters', (SELECT count(*) FROM encounters), (SELECT count(*) FROM ce)
      UNION ALL SELECT 'diagnoses', (SELECT count(*) FROM diagnoses), (SELECT count(*) FROM cd)
      UNION ALL SELECT 'injections', (SELECT count(*) FROM injections), (SELECT count(*) FROM ci)
      UNION ALL SELECT 'visual_acuity', (SELECT count(*) FROM visual_acuity), (SELECT count(*) FROM ca))
SELECT table_name, 'rows_in' AS measure, rows_in AS value FROM c
UNION ALL SELECT table_name, 'rows_out', rows_out FROM c
UNION ALL SELECT 'patients', 'dropped_duplicates', rows_in - rows_out FROM c WHERE table_name = 'patients'
UNION ALL SELECT table_name, 'dropped', rows_in - rows_out FROM c WHERE table_name IN ('diagnoses', 'injections')
UNION ALL SELECT 'encounters', 'quarantined_orphans', count(*) FROM encounters
          WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM known)
UNION ALL SELECT 'visual_acuity', 'nulled_implausible', n FROM nulled"""

# The analysis set: cohort rows with the site tertile and every covariate present.
_ANALYSIS = f"""{_COHORT},
sites AS (SELECT site_id, count(*) AS n_patients FROM cohort GROUP BY site_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY n_patients, site_id) - 1 AS position, count(*) OVER () AS k FROM sites),
tert AS (SELECT site_id, CASE WHEN position < k // 3 THEN 'low' WHEN position < (2 * k) // 3 THEN 'mid' ELSE 'high' END
                AS site_volume_tertile FROM ranked),
aset AS (SELECT c.*, t.site_volume_tertile FROM cohort c JOIN tert t ON t.site_id = c.site_id
         WHERE c.improved_12mo IS NOT NULL AND c.baseline_logmar IS NOT NULL AND c.treatment IS NOT NULL
           AND c.age_at_index IS NOT NULL AND c.sex IS NOT NULL AND c.race IS NOT NULL),
surv AS (SELECT treatment, time_to_event_days AS days, event_observed FROM aset
         WHERE time_to_event_days IS NOT NULL AND time_to_event_days > 0)"""

TABLE_ONE = f"""WITH {_ANALYSIS}
SELECT treatment AS arm, count(*) AS n, round_even(avg(age_at_index), 1) AS age_mean,
       round_even(stddev_samp(age_at_index), 1) AS age_sd,
       round_even(100.0 * avg(CASE WHEN sex = 'F' THEN 1.0 ELSE 0.0 END), 1) AS female_pct,
       round_even(avg(baseline_logmar), 3) AS baseline_logmar_mean,
       round_even(stddev_samp(baseline_logmar), 3) AS baseline_logmar_sd,
       round_even(avg(injection_count_yr1), 1) AS injections_yr1_mean,
       round_even(100.0 * avg(improved_12mo), 1) AS improved_12mo_pct
FROM aset GROUP BY treatment"""

KAPLAN_MEIER = f"""WITH {_ANALYSIS},
d AS (SELECT treatment, days, count(*) AS n_total, count(*) FILTER (WHERE event_observed = 1) AS n_events
      FROM surv GROUP BY treatment, days),
r AS (SELECT *, sum(n_total) OVER (PARTITION BY treatment ORDER BY days DESC) AS n_at_risk FROM d),
f AS (SELECT *, 1.0 - n_events / n_at_risk AS factor FROM r)
SELECT treatment, CAST(days AS INTEGER) AS days, CAST(n_at_risk AS BIGINT) AS n_at_risk, n_events,
       n_total - n_events AS n_censored,
       CASE WHEN sum(CASE WHEN factor <= 0 THEN 1 ELSE 0 END) OVER w > 0 THEN 0.0
            ELSE exp(sum(CASE WHEN factor > 0 THEN ln(factor) ELSE 0 END) OVER w) END AS survival
FROM f WINDOW w AS (PARTITION BY treatment ORDER BY days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

RISK_TABLE = f"""WITH {_ANALYSIS},
grid AS (SELECT DISTINCT s.treatment, g.d FROM surv s, (SELECT unnest([0, 90, 180, 270, 360, 450]) AS d) g)
SELECT g.treatment, CAST(g.d AS INTEGER) AS days,
       (SELECT count(*) FROM surv s WHERE s.treatment = g.treatment AND s.days >= g.d) AS n_at_risk
FROM grid g"""


_DECLARED_LISTS = {
    "patients": "['patient_id', 'birth_date', 'sex', 'race', 'site_id']",
    "encounters": "['encounter_id', 'patient_id', 'encounter_date', 'encounter_type', 'site_id']",
    "diagnoses": "['patient_id', 'diagnosis_code', 'diagnosis_date', 'site_id']",
    "injections": "['patient_id', 'medication', 'injection_date', 'eye', 'site_id']",
    "visual_acuity": "['patient_id', 'va_snellen', 'measurement_date', 'eye', 'site_id']",
}
_DECLARED_OF = "CASE f.table_name " + " ".join(f"WHEN '{t}' THEN {cols}" for t, cols in _DECLARED_LISTS.items()) + " END"

FILE_PREFLIGHT = f"""
WITH files AS (
  SELECT *, list_filter(string_split(trim(object_key, '/'), '/'),
                        lambda x: x IN ('patients', 'encounters', 'diagnoses', 'injections', 'visual_acuity'))[1] AS table_name
  FROM landing_files WHERE string_split(object_key, '/')[-1] NOT IN ('_COMPLETE', '_SUCCESS')),
delivered AS (SELECT delivery_id, 'patients' AS table_name, count(*) AS n FROM patients GROUP BY delivery_id
              UNION ALL SELECT delivery_id, 'encounters', count(*) FROM encounters GROUP BY delivery_id
              UNION ALL SELECT delivery_id, 'diagnoses', count(*) FROM diagnoses GROUP BY delivery_id
              UNION ALL SELECT delivery_id, 'injections', count(*) FROM injections GROUP BY delivery_id
              UNION ALL SELECT delivery_id, 'visual_acuity', count(*) FROM visual_acuity GROUP BY delivery_id),
h AS (SELECT f.*, coalesce(d.n, 0) AS n,
             CASE WHEN header_line IS NOT NULL THEN list_distinct(list_transform(string_split(header_line, ','),
                  lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g'))) END AS hdr,
             {_DECLARED_OF} AS declared
      FROM files f LEFT JOIN delivered d ON d.delivery_id = f.delivery_id AND d.table_name = f.table_name),
c AS (SELECT *, table_name IS NOT NULL AS known, lower(object_key) LIKE '%.csv' AS csv, header_line IS NOT NULL AS has_header,
             list_filter(declared, lambda x: NOT list_contains(hdr, x)) AS missing,
             list_filter(hdr, lambda x: NOT list_contains(declared, x)) AS unexpected FROM h),
g AS (SELECT *, known AND csv AND has_header AS reached,
             CASE WHEN NOT known THEN 'recognised_table' WHEN NOT csv THEN 'file_extension'
                  WHEN NOT has_header THEN 'readable_header' WHEN len(missing) > 0 THEN 'required_columns'
                  WHEN NOT (n >= 10 OR size_bytes >= 1000000) THEN 'minimum_rows' END AS failed_check FROM c)
SELECT object_key, arrived_at, table_name, CASE WHEN failed_check IS NULL THEN 'PASS' ELSE 'FAIL' END AS status,
       failed_check,
       CASE WHEN reached AND len(unexpected) > 0 THEN ['no_unexpected_columns'] ELSE []::VARCHAR[] END AS warnings,
       CASE WHEN reached THEN n END AS n_rows,
       CASE WHEN has_header THEN substr(sha256(array_to_string(list_sort(hdr), '|')), 1, 12) END AS fingerprint
FROM g"""


TABLE_PREFLIGHT = f"""
WITH cols AS (SELECT table_name, list_sort(list(column_name)) AS columns FROM information_schema.columns
              WHERE table_name IN ('patients', 'encounters', 'diagnoses', 'injections', 'visual_acuity')
                AND column_name NOT IN ('delivery_id', 'row_no') GROUP BY table_name),
counts AS (SELECT 'patients' AS table_name, count(*) AS n_rows FROM patients
           UNION ALL SELECT 'encounters', count(*) FROM encounters UNION ALL SELECT 'diagnoses', count(*) FROM diagnoses
           UNION ALL SELECT 'injections', count(*) FROM injections UNION ALL SELECT 'visual_acuity', count(*) FROM visual_acuity),
d AS (SELECT c.table_name, n.n_rows, c.columns,
             {_DECLARED_OF.replace("f.table_name", "c.table_name")} AS declared
      FROM cols c JOIN counts n ON n.table_name = c.table_name),
m AS (SELECT *, list_sort(list_filter(declared, lambda x: NOT list_contains(columns, x))) AS missing,
             list_sort(list_filter(columns, lambda x: NOT list_contains(declared, x))) AS unexpected FROM d)
SELECT table_name, n_rows, columns, missing, unexpected,
       CASE WHEN len(missing) > 0 THEN 'FAIL' WHEN len(unexpected) > 0 THEN 'WARN' ELSE 'PASS' END AS status,
       substr(sha256(array_to_string(columns, '|')), 1, 12) AS fingerprint
FROM m"""


QC_SCHEMA_DRIFT = f"""
WITH p AS ({TABLE_PREFLIGHT})
SELECT 'schema_drift' AS rule, 'structural' AS tier, table_name, status,
       CAST(len(unexpected) + len(missing) AS BIGINT) AS n_flagged, CAST(len(columns) - len(unexpected) + len(missing) AS BIGINT) AS n_total,
       0.0 AS rate, CAST(NULL AS DOUBLE) AS threshold_warn, CAST(NULL AS DOUBLE) AS threshold_fail,
       'unexpected=[' || array_to_string(list_transform(unexpected, lambda x: chr(39) || x || chr(39)), ', ')
       || '] missing=[' || array_to_string(list_transform(missing, lambda x: chr(39) || x || chr(39)), ', ') || ']'
       AS detail
FROM p"""


# Nulls are mapped to a NUL character before unpivoting (which drops nulls) and counted back.
READ_EXTRACT = f"""
SELECT 'patients' AS table_name, column_name, count(*) AS n_rows, count(*) FILTER (WHERE v = chr(0)) AS n_null,
       count(*) FILTER (WHERE v <> chr(0) AND {strip('v')} = '') AS n_blank
FROM (UNPIVOT (SELECT coalesce(COLUMNS(* EXCLUDE (delivery_id, row_no)), chr(0)) FROM patients)
      ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
UNION ALL
SELECT 'encounters' AS table_name, column_name, count(*) AS n_rows, count(*) FILTER (WHERE v = chr(0)) AS n_null,
       count(*) FILTER (WHERE v <> chr(0) AND {strip('v')} = '') AS n_blank
FROM (UNPIVOT (SELECT coalesce(COLUMNS(* EXCLUDE (delivery_id, row_no)), chr(0)) FROM encounters)
      ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
UNION ALL
SELECT 'diagnoses' AS table_name, column_name, count(*) AS n_rows, count(*) FILTER (WHERE v = chr(0)) AS n_null,
       count(*) FILTER (WHERE v <> chr(0) AND {strip('v')} = '') AS n_blank
FROM (UNPIVOT (SELECT coalesce(COLUMNS(* EXCLUDE (delivery_id, row_no)), chr(0)) FROM diagnoses)
      ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
UNION ALL
SELECT 'injections' AS table_name, column_name, count(*) AS n_rows, count(*) FILTER (WHERE v = chr(0)) AS n_null,
       count(*) FILTER (WHERE v <> chr(0) AND {strip('v')} = '') AS n_blank
FROM (UNPIVOT (SELECT coalesce(COLUMNS(* EXCLUDE (delivery_id, row_no)), chr(0)) FROM injections)
      ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
UNION ALL
SELECT 'visual_acuity' AS table_name, column_name, count(*) AS n_rows, count(*) FILTER (WHERE v = chr(0)) AS n_null,
       count(*) FILTER (WHERE v <> chr(0) AND {strip('v')} = '') AS n_blank
FROM (UNPIVOT (SELECT coalesce(COLUMNS(* EXCLUDE (delivery_id, row_no)), chr(0)) FROM visual_acuity)
      ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name"""


# z is the 0.975 normal quantile.
CUMULATIVE_INCIDENCE = f"""
WITH km AS ({KAPLAN_MEIER}),
g AS (SELECT *, sum(CASE WHEN n_at_risk - n_events > 0 THEN n_events / (n_at_risk * (n_at_risk - n_events)) ELSE 0 END)
                  OVER w AS gw,
             sum(CASE WHEN n_at_risk - n_events <= 0 OR survival <= 0 THEN 1 ELSE 0 END) OVER w AS bad
      FROM km WINDOW w AS (PARTITION BY treatment ORDER BY days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT treatment, days, 1 - survival AS cum_incidence,
       CASE WHEN bad = 0 THEN 1 - least(survival * exp(1.959963984540054 * sqrt(gw)), 1.0) END AS ci_low,
       CASE WHEN bad = 0 THEN 1 - survival * exp(-1.959963984540054 * sqrt(gw)) END AS ci_high
FROM g"""


def _rule(rule: str, tier: str, label: str, table: str, flag: str, warn: float, fail: float, source: str | None = None) -> str:
    src = source or table
    return f"""
SELECT '{rule}' AS rule, '{tier}' AS tier, '{label}' AS table_name,
       CASE WHEN r > {fail} THEN 'FAIL' WHEN r > {warn} THEN 'WARN' ELSE 'PASS' END AS status,
       n_flagged, n_total, round_even(r, 6) AS rate, CAST({warn} AS DOUBLE) AS threshold_warn,
       CAST({fail} AS DOUBLE) AS threshold_fail
FROM (SELECT n_flagged, n_total, CASE WHEN n_total > 0 THEN n_flagged / n_total ELSE 0.0 END AS r FROM (
      SELECT count(*) FILTER (WHERE {flag}) AS n_flagged, count(*) AS n_total FROM {src}))"""


def _union(*parts: str) -> str:
    return "\nUNION ALL\n".join(parts)


_TABLES = ("patients", "encounters", "diagnoses", "injections", "visual_acuity")
_DATES = {"patients": "birth_date", "encounters": "encounter_date", "diagnoses": "diagnosis_date",
          "injections": "injection_date", "visual_acuity": "measurement_date"}

QC_MISSING_PATIENT_ID = _union(*[_rule("missing_patient_id", "structural", t, t, blank("patient_id"), 0, 0.001)
                                 for t in _TABLES])
QC_MISSING_BIRTH_DATE = _rule("missing_birth_date", "structural", "patients", "patients",
                              f"{date_of('birth_date')} IS NULL", 0.01, 0.05)
QC_MISSING_SEX = _rule("missing_sex", "structural", "patients", "patients",
                       f"coalesce(upper({strip('sex')}) NOT IN ('M', 'F'), true)", 0.01, 0.05)
_DUP_KEYS = {"patients": "patient_id", "injections": "patient_id, medication, injection_date, eye",
             "visual_acuity": "patient_id, measurement_date, eye", "encounters": "encounter_id"}
QC_DUPLICATE_RECORDS = _union(*[_rule("duplicate_records", "structural", t, t, "rn > 1", 0.005, 0.03,
                                      f"(SELECT row_number() OVER (PARTITION BY {k} ORDER BY row_no) AS rn FROM {t})")
                                for t, k in _DUP_KEYS.items()])
_KNOWN_RAW = f"(SELECT patient_id FROM patients WHERE NOT {blank('patient_id')})"
QC_ORPHAN_ENCOUNTERS = _union(*[_rule("orphan_encounters", "structural", t, t,
                                      f"patient_id IS NULL OR patient_id NOT IN {_KNOWN_RAW}", 0.001, 0.01)
                                for t in ("encounters", "diagnoses", "injections", "visual_acuity")])
QC_UNPARSEABLE_DATES = _union(*[_rule("unparseable_dates", "structural", f"{t}.{c}", t,
                                      f"NOT {blank(c)} AND {date_of(c)} IS NULL", 0.001, 0.01)
                                for t, c in _DATES.items()])
QC_VA_OUT_OF_RANGE = _rule("va_out_of_range", "clinical", "visual_acuity", "visual_acuity",
                           f"coalesce(NOT ({logmar_of('va_snellen')} BETWEEN -0.3 AND 3.0), true)", 0.005, 0.02)
QC_FOLLOWUP_BEYOND_CUTOFF = _union(*[_rule("followup_beyond_data_cutoff", "clinical", f"{t}.{_DATES[t]}", t,
                                           f"coalesce({date_of(_DATES[t])} > {CUTOFF}, false)", 0, 0.001)
                                     for t in ("visual_acuity", "injections", "encounters")])
QC_IMPLAUSIBLE_AGE = _rule("implausible_age", "clinical", "patients", "patients",
                           f"coalesce(date_diff('day', {date_of('birth_date')}, {CUTOFF}) / 365.25 NOT BETWEEN 0 AND 120, false)",
                           0, 0.001)
_FIRST_DX_RAW = (f"(SELECT patient_id AS pid, min({date_of('diagnosis_date')}) AS first_dx FROM diagnoses "
                 f"WHERE {code_of('diagnosis_code')} IN {CODES} GROUP BY patient_id)")
QC_TREATMENT_BEFORE_DIAGNOSIS = _rule(
    "treatment_before_diagnosis", "clinical", "injections", "injections",
    f"coalesce({date_of('injection_date')} < first_dx, false)", 0.01, 0.05,
    f"(SELECT i.*, f.first_dx FROM injections i LEFT JOIN {_FIRST_DX_RAW} f ON f.pid = i.patient_id)")
_BIRTH_RAW = (f"(SELECT patient_id AS pid, {date_of('birth_date')} AS born FROM (SELECT *, row_number() OVER "
              f"(PARTITION BY patient_id ORDER BY row_no) AS rn FROM patients) WHERE rn = 1)")
QC_DIAGNOSIS_BEFORE_BIRTH = _rule(
    "diagnosis_before_birth", "clinical", "diagnoses", "diagnoses",
    f"coalesce({date_of('diagnosis_date')} < born, false)", 0, 0.001,
    f"(SELECT d.*, b.born FROM diagnoses d LEFT JOIN {_BIRTH_RAW} b ON b.pid = d.patient_id)")


_RULE_STATEMENTS = (QC_MISSING_PATIENT_ID, QC_MISSING_BIRTH_DATE, QC_MISSING_SEX, QC_DUPLICATE_RECORDS,
                    QC_ORPHAN_ENCOUNTERS, QC_UNPARSEABLE_DATES, QC_VA_OUT_OF_RANGE, QC_FOLLOWUP_BEYOND_CUTOFF,
                    QC_IMPLAUSIBLE_AGE, QC_TREATMENT_BEFORE_DIAGNOSIS, QC_DIAGNOSIS_BEFORE_BIRTH, QC_SCHEMA_DRIFT)
QC_GATE = "WITH f AS (" + "\nUNION ALL\n".join(f"SELECT rule, status FROM ({q})" for q in _RULE_STATEMENTS) + """)
SELECT count(*) AS n_rules_evaluated, count(*) FILTER (WHERE status = 'PASS') AS n_pass,
       count(*) FILTER (WHERE status = 'WARN') AS n_warn, count(*) FILTER (WHERE status = 'FAIL') AS n_fail,
       CASE WHEN count(*) FILTER (WHERE status = 'FAIL') > 0 THEN 'FAIL'
            WHEN count(*) FILTER (WHERE status = 'WARN') > 0 THEN 'WARN' ELSE 'PASS' END AS gate,
       coalesce(list_sort(list_distinct(list(rule) FILTER (WHERE status = 'FAIL'))), []::VARCHAR[]) AS failed_rules
FROM f"""

LOAD_VOLUME_CHECK = """
WITH loads AS (
  SELECT 'patients' t, site_id, delivery_id FROM patients UNION ALL SELECT 'encounters', site_id, delivery_id FROM encounters
  UNION ALL SELECT 'diagnoses', site_id, delivery_id FROM diagnoses UNION ALL SELECT 'injections', site_id, delivery_id FROM injections
  UNION ALL SELECT 'visual_acuity', site_id, delivery_id FROM visual_acuity),
completed AS (SELECT delivery_id, min(arrived_at) loaded_at FROM landing_files
  WHERE regexp_matches(object_key, '(^|/)(_COMPLETE|_SUCCESS)$') GROUP BY 1),
counted AS (SELECT l.site_id, l.delivery_id, n.t table_name, loaded_at, count(*) FILTER (l.t = n.t) n_rows
  FROM loads l JOIN completed USING (delivery_id), (SELECT DISTINCT t FROM loads) n GROUP BY ALL)
SELECT *, n_rows / nullif(prior_mean, 0) ratio FROM (
SELECT c.*, count(p.n_rows) n_prior, avg(p.n_rows) prior_mean FROM counted c LEFT JOIN counted p ON p.site_id = c.site_id AND p.table_name = c.table_name
  AND (p.loaded_at, p.delivery_id) < (c.loaded_at, c.delivery_id)
GROUP BY ALL)
"""

ORACLE_SQL: dict[str, str] = {
    
    
    "curate_patients": CURATE_PATIENTS, "curate_diagnoses": CURATE_DIAGNOSES, "curate_encounters": CURATE_ENCOUNTERS,
    "curate_injections": CURATE_INJECTIONS, "curate_acuity": CURATE_ACUITY, "quarantine_orphans": QUARANTINE_ORPHANS,
    "first_diagnosis": FIRST_DIAGNOSIS, "index_event": INDEX_EVENT, "index_treatment": INDEX_TREATMENT,
    "washout": WASHOUT, "index_demographics": INDEX_DEMOGRAPHICS, "baseline_measure": BASELINE_MEASURE,
    "followup_measure": FOLLOWUP_MEASURE, "time_to_event": TIME_TO_EVENT, "exposure_count": EXPOSURE_COUNT,
    "outcome_change": OUTCOME_CHANGE, "cohort": COHORT, "improvement_by_drug": IMPROVEMENT_BY_DRUG,
    "site_volume_tertile": SITE_VOLUME_TERTILE, "age_band": AGE_BAND, "attrition": ATTRITION,
    "qc_missing_patient_id": QC_MISSING_PATIENT_ID, "qc_missing_birth_date": QC_MISSING_BIRTH_DATE,
    "qc_missing_sex": QC_MISSING_SEX, "qc_duplicate_records": QC_DUPLICATE_RECORDS,
    "qc_orphan_encounters": QC_ORPHAN_ENCOUNTERS, "qc_unparseable_dates": QC_UNPARSEABLE_DATES,
    "qc_va_out_of_range": QC_VA_OUT_OF_RANGE, "qc_followup_beyond_cutoff": QC_FOLLOWUP_BEYOND_CUTOFF,
    "qc_implausible_age": QC_IMPLAUSIBLE_AGE, "qc_treatment_before_diagnosis": QC_TREATMENT_BEFORE_DIAGNOSIS,
    "qc_diagnosis_before_birth": QC_DIAGNOSIS_BEFORE_BIRTH, "qc_gate": QC_GATE,
    "read_extract": READ_EXTRACT, "qc_schema_drift": QC_SCHEMA_DRIFT, "curation_stats": CURATION_STATS, "table_one": TABLE_ONE, "kaplan_meier": KAPLAN_MEIER,
    "cumulative_incidence": CUMULATIVE_INCIDENCE, "risk_table": RISK_TABLE,
}
