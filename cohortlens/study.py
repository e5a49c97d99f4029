"""Study definition: every threshold, code list, window and covariate a run depends on.

Values here are the defaults of the diabetic-macular-oedema new-user study; every job takes a
``Study`` so another study only changes this object.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass, field

# Declared raw columns per table (the intake contract). Order is irrelevant for checks.
DECLARED_COLUMNS: dict[str, tuple[str, ...]] = {
    "patients": ("patient_id", "birth_date", "sex", "race", "site_id"),
    "encounters": ("encounter_id", "patient_id", "encounter_date", "encounter_type", "site_id"),
    "diagnoses": ("patient_id", "diagnosis_code", "diagnosis_date", "site_id"),
    "injections": ("patient_id", "medication", "injection_date", "eye", "site_id"),
    "visual_acuity": ("patient_id", "va_snellen", "measurement_date", "eye", "site_id"),
}

TABLES: tuple[str, ...] = tuple(DECLARED_COLUMNS)
CHILD_TABLES: tuple[str, ...] = ("encounters", "diagnoses", "injections", "visual_acuity")

# Provenance columns carried by every delivered table; never part of the schema contract.
PROVENANCE_COLUMNS: tuple[str, ...] = ("delivery_id", "row_no")

# The date column of each table.
DATE_COLUMNS: dict[str, str] = {
    "patients": "birth_date",
    "encounters": "encounter_date",
    "diagnoses": "diagnosis_date",
    "injections": "injection_date",
    "visual_acuity": "measurement_date",
}

# Completion markers that close a delivery in the landing zone.
MARKER_NAMES: tuple[str, ...] = ("_COMPLETE", "_SUCCESS")


@dataclass(frozen=True)
class RuleThresholds:
    warn: float | None
    fail: float | None


@dataclass(frozen=True)
class Study:
    """Parameters of one cohort study. Frozen so a run cannot change them midway."""

    study_id: str = "dme_new_user"
    version: str = "v1"
    data_cutoff: str = "2025-12-31"
    qualifying_codes: tuple[str, ...] = ("E11.311", "E11.321", "E11.331", "E11.341", "E11.351", "H35.81")
    study_drugs: tuple[str, ...] = ("Drug A", "Drug B")
    reference_drug: str = "Drug B"
    min_age: float = 18.0
    max_age: float = 95.0
    washout_days: int = 365
    baseline_window_days: int = 30
    followup_days: int = 365
    followup_tolerance_days: int = 90
    improvement_logmar: float = 0.1
    exposure_window_days: int = 365
    logmar_min: float = -0.3
    logmar_max: float = 3.0
    ps_clip: tuple[float, float] = (0.02, 0.98)
    weight_cap_quantile: float = 0.99
    alpha: float = 0.05
    covariates: tuple[str, ...] = ("age_at_index", "sex", "race", "baseline_logmar", "site_volume_tertile")
    categorical: tuple[str, ...] = ("sex", "race", "site_volume_tertile")
    mediators: tuple[str, ...] = ("injection_count_yr1",)
    cox_covariates: tuple[str, ...] = ("exposed", "age_at_index", "baseline_logmar", "sex_M")
    risk_table_days: tuple[int, ...] = (0, 90, 180, 270, 360, 450)
    # Age bands: left-closed bins and their labels.
    age_bins: tuple[float, ...] = (0.0, 55.0, 65.0, 75.0, 200.0)
    age_labels: tuple[str, ...] = ("<55", "55-64", "65-74", "75+")
    # Quality thresholds (rate above warn is WARN, above fail is FAIL).
    thresholds: dict = field(
        default_factory=lambda: {
            "missing_patient_id": RuleThresholds(0.0, 0.001),
            "missing_birth_date": RuleThresholds(0.01, 0.05),
            "missing_sex": RuleThresholds(0.01, 0.05),
            "duplicate_records": RuleThresholds(0.005, 0.03),
            "orphan_encounters": RuleThresholds(0.001, 0.01),
            "unparseable_dates": RuleThresholds(0.001, 0.01),
            "schema_drift": RuleThresholds(None, None),
            "treatment_before_diagnosis": RuleThresholds(0.01, 0.05),
            "diagnosis_before_birth": RuleThresholds(0.0, 0.001),
            "va_out_of_range": RuleThresholds(0.005, 0.02),
            "followup_beyond_data_cutoff": RuleThresholds(0.0, 0.001),
            "implausible_age": RuleThresholds(0.0, 0.001),
        }
    )
    # Rows of one join key above which a join salts that key over several tasks (about this many
    # rows each), so a hot key never lands in a single task.
    heavy_key_rows: int = 1_000_000
    # Minimum rows a landed data file must hold unless its sample is full.
    preflight_min_rows: int = 10
    preflight_sample_bytes: int = 1_000_000

    @property
    def followup_window_days(self) -> int:
        return self.followup_days + self.followup_tolerance_days

    @property
    def z(self) -> float:
        from statistics import NormalDist

        return NormalDist().inv_cdf(1 - self.alpha / 2)

    def config_text(self) -> str:
        def plain(v):
            if isinstance(v, RuleThresholds):
                return [v.warn, v.fail]
            if isinstance(v, dict):
                return {k: plain(x) for k, x in sorted(v.items())}
            if isinstance(v, (tuple, list)):
                return [plain(x) for x in v]
            return v

        return json.dumps({k: plain(v) for k, v in asdict(self).items()}, sort_keys=True)

    def config_sha256(self) -> str:
        return hashlib.sha256(self.config_text().encode()).hexdigest()
