"""Descriptive and causal effect estimates of the exposure on 12-month improvement.

Every estimate starts from the materialised design (one row per analysed patient). Counts,
moments and model steps are Spark aggregates; the driver only combines a few scalars into the
reported row (and evaluates normal tail probabilities, which Spark lacks).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from cohortlens.functions.distributions import two_sided_normal_p
from cohortlens.functions.quantiles import exact_quantile
from cohortlens.operators.design import Design, q
from cohortlens.operators.glm import LogitFit, fit_logistic, linear_predictor, profile_bounds, sigmoid
from cohortlens.study import Study

OUTCOME = "improved_12mo"


def _schema(*fields) -> StructType:
    types = {"s": StringType(), "d": DoubleType(), "l": LongType(), "i": IntegerType(), "b": BooleanType()}
    return StructType([StructField(n, types[t]) for n, t in fields])


def _rows(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def table_one(design: Design) -> DataFrame:
    """Baseline characteristics and outcomes per arm, rounded half to even."""
    d = design.frame
    has_sex = "sex" in d.columns
    return d.groupBy(F.col("treatment").alias("arm")).agg(
        F.count(F.lit(1)).alias("n"),
        F.bround(F.avg("age_at_index"), 1).alias("age_mean"),
        F.bround(F.stddev_samp("age_at_index"), 1).alias("age_sd"),
        F.bround(F.lit(100.0) * F.avg(F.when(F.col("sex") == "F", 1.0).otherwise(0.0)), 1).alias("female_pct")
        if has_sex else F.lit(None).cast("double").alias("female_pct"),
        F.bround(F.avg("baseline_logmar"), 3).alias("baseline_logmar_mean"),
        F.bround(F.stddev_samp("baseline_logmar"), 3).alias("baseline_logmar_sd"),
        F.bround(F.avg("injection_count_yr1"), 1).alias("injections_yr1_mean"),
        F.bround(F.lit(100.0) * F.avg(OUTCOME), 1).alias("improved_12mo_pct"))


def table_one_unrounded(design: Design) -> DataFrame:
    d = design.frame
    return d.groupBy(F.col("treatment").alias("arm")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("age_at_index").alias("age_mean"),
        F.stddev_samp("age_at_index").alias("age_sd"),
        (F.lit(100.0) * F.avg(F.when(F.col("sex") == "F", 1.0).otherwise(0.0))).alias("female_pct"),
        F.avg("baseline_logmar").alias("baseline_logmar_mean"), F.stddev_samp("baseline_logmar").alias("baseline_logmar_sd"),
        F.avg("injection_count_yr1").alias("injections_yr1_mean"), (F.lit(100.0) * F.avg(OUTCOME)).alias("improved_12mo_pct"))


def _two_by_two(a, b, c, d, z):
    if not all(x and x > 0 for x in (a, b, c, d)):
        return {"odds_ratio": None, "se_log_or": None, "ci_low": None, "ci_high": None, "p_value": None}
    orr = (a * d) / (b * c)
    se = math.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    lo = math.log(orr)
    return {"odds_ratio": orr, "se_log_or": se, "ci_low": math.exp(lo - z * se), "ci_high": math.exp(lo + z * se),
            "p_value": two_sided_normal_p(lo / se)}


def _cells(df: DataFrame, weight=None):
    w = weight if weight is not None else F.lit(1)
    e, y = F.col("exposed") == 1, F.col(OUTCOME) == 1
    r = df.agg(F.sum(F.when(e & y, w).otherwise(0)).alias("a"), F.sum(F.when(e & ~y, w).otherwise(0)).alias("b"),
               F.sum(F.when(~e & y, w).otherwise(0)).alias("c"), F.sum(F.when(~e & ~y, w).otherwise(0)).alias("d"),
               F.count(F.lit(1)).alias("n")).first()
    return [float(r[k] or 0) for k in "abcd"], int(r["n"])


def crude_odds_ratio(design: Design, study: Study) -> DataFrame:
    """Unadjusted odds ratio from the 2x2 table (equal to the logistic fit on exposure alone)."""
    (a, b, c, d), n = _cells(design.frame)
    row = {"term": "exposed", "n": n, **_two_by_two(a, b, c, d, study.z)}
    schema = _schema(("term", "s"), ("n", "l"), ("odds_ratio", "d"), ("se_log_or", "d"), ("ci_low", "d"),
                     ("ci_high", "d"), ("p_value", "d"))
    return _rows(design.frame.sparkSession, [row], schema)


def outcome_features(design: Design, with_mediator: bool, study: Study) -> list[str]:
    feats = ["exposed", *design.numeric, *design.indicators]
    if with_mediator:
        feats += [m for m in study.mediators if m in design.frame.columns]
    return feats


def fit_outcome_model(design: Design, study: Study, with_mediator: bool = False) -> LogitFit:
    return fit_logistic(design.frame, OUTCOME, outcome_features(design, with_mediator, study))


_OR_FIELDS = (("n", "l"), ("odds_ratio", "d"), ("se", "d"), ("ci_low", "d"), ("ci_high", "d"), ("p_value", "d"),
              ("converged", "b"))


def adjusted_odds_ratio(design: Design, study: Study, fit: LogitFit | None = None) -> DataFrame:
    fit = fit or fit_outcome_model(design, study)
    row = {"term": "exposed", "n": design.n, "converged": fit.converged, **fit.wald_row("exposed", study.z)}
    return _rows(design.frame.sparkSession, [row], _schema(("term", "s"), *_OR_FIELDS))


def direct_effect(design: Design, study: Study) -> DataFrame:
    """Adjusted odds ratio with the mediator held fixed; no rows when no mediator is configured."""
    schema = _schema(("term", "s"), ("estimand", "s"), *_OR_FIELDS)
    mediators = [m for m in study.mediators if m in design.frame.columns]
    if not mediators:
        return _rows(design.frame.sparkSession, [], schema)
    fit = fit_outcome_model(design, study, with_mediator=True)
    row = {"term": "exposed", "estimand": "controlled_direct_effect", "n": design.n, "converged": fit.converged,
           **fit.wald_row("exposed", study.z)}
    return _rows(design.frame.sparkSession, [row], schema)


def g_computation(design: Design, study: Study, fit: LogitFit | None = None) -> DataFrame:
    """Mean predicted risks with exposure set to 1 and to 0 for everyone, and their contrasts."""
    fit = fit or fit_outcome_model(design, study)
    schema = _schema(("n", "l"), ("risk_treated", "d"), ("risk_untreated", "d"), ("risk_difference", "d"),
                     ("risk_ratio", "d"), ("marginal_or", "d"))
    if not fit.converged:
        return _rows(design.frame.sparkSession, [{"n": design.n}], schema)
    b_exp = float(fit.coef[fit.index("exposed")])
    others = [t for t in fit.terms if t != "exposed"]
    base = linear_predictor(others, [fit.coef[fit.index(t)] for t in others])
    r = design.frame.agg(F.avg(sigmoid(base + F.lit(b_exp))).alias("r1"), F.avg(sigmoid(base)).alias("r0")).first()
    r1, r0 = float(r["r1"]), float(r["r0"])
    row = {"n": design.n, "risk_treated": r1, "risk_untreated": r0, "risk_difference": r1 - r0,
           "risk_ratio": r1 / r0 if r0 else None,
           "marginal_or": (r1 / (1 - r1)) / (r0 / (1 - r0)) if 0 < r0 < 1 and r1 < 1 else None}
    return _rows(design.frame.sparkSession, [row], schema)


def profile_intervals(design: Design, study: Study) -> DataFrame:
    """Crude and adjusted exposure odds ratios with profile-likelihood intervals."""
    from cohortlens.functions.distributions import normal_quantile
    crit = normal_quantile(1 - study.alpha / 2) ** 2
    rows = []
    for model, feats in (("crude", ["exposed"]), ("adjusted", outcome_features(design, False, study))):
        fit = fit_logistic(design.frame, OUTCOME, feats)
        row = {"model": model, "term": "exposed"}
        if fit.converged:
            b, se = float(fit.coef[fit.index("exposed")]), fit.se("exposed")
            lo, hi = profile_bounds(design.frame, OUTCOME, feats, "exposed", fit, crit)
            row.update(odds_ratio=math.exp(b), std_error=se, statistic=b / se, p_value=two_sided_normal_p(b / se),
                       conf_low=math.exp(lo) if lo is not None else None,
                       conf_high=math.exp(hi) if hi is not None else None)
        rows.append(row)
    schema = _schema(("model", "s"), ("term", "s"), ("odds_ratio", "d"), ("std_error", "d"), ("statistic", "d"),
                     ("p_value", "d"), ("conf_low", "d"), ("conf_high", "d"))
    return _rows(design.frame.sparkSession, rows, schema)


def propensity_fit(design: Design) -> LogitFit:
    return fit_logistic(design.frame, "exposed", design.confounders())


def with_propensity(design: Design, study: Study, fit: LogitFit | None = None) -> DataFrame:
    """The design with ``ps_raw``, the fitted probability of exposure, and ``ps``, clipped; null without a fit."""
    fit = fit or propensity_fit(design)
    ps_raw = sigmoid(linear_predictor(fit.terms, fit.coef)) if fit.converged else F.lit(None).cast("double")
    lo, hi = study.ps_clip
    return design.frame.withColumn("ps_raw", ps_raw).withColumn(
        "ps", F.when(F.col("ps_raw").isNotNull(), F.least(F.greatest(F.col("ps_raw"), F.lit(lo)), F.lit(hi))))


def propensity_score(design: Design, study: Study, fit: LogitFit | None = None) -> DataFrame:
    """Fitted probability of exposure given the confounders, raw and clipped."""
    return with_propensity(design, study, fit).select("patient_id", "exposed", "ps_raw", "ps")


def _stabilised(ps: DataFrame, ps_col: str) -> DataFrame:
    share = ps.agg(F.avg("exposed").alias("p")).first()["p"]
    w = F.when(F.col("exposed") == 1, F.lit(share) / F.col(ps_col)).otherwise(F.lit(1 - share) / (F.lit(1.0) - F.col(ps_col)))
    return ps.withColumn("weight_raw", w)


def with_iptw(design: Design, study: Study) -> DataFrame:
    """The design with stabilised weights, ``iptw``, capped (never dropped) at their exact interpolated
    99th percentile ``cap``. They are null without a propensity model.

    The percentile is selected by narrowing brackets (``functions.quantiles``), so no task holds
    every weight.
    """
    w = _stabilised(with_propensity(design, study), "ps").cache()
    cap = F.lit(exact_quantile(w, "weight_raw", study.weight_cap_quantile)).cast("double")
    return w.withColumn("cap", cap).withColumn("iptw", F.least("weight_raw", cap))


def iptw_weights(design: Design, study: Study) -> DataFrame:
    """The weights of :func:`with_iptw`, one row per patient."""
    return with_iptw(design, study).select("patient_id", "exposed", "ps", "weight_raw", "cap", "iptw")


def weight_cap_approx(design: Design, study: Study, accuracy: int = 10_000) -> DataFrame:
    """Approximate 99th-percentile cap for very large cohorts: a mergeable quantile summary, so no
    task holds all weights. The rank error is at most n / accuracy."""
    w = _stabilised(propensity_score(design, study), "ps")
    cap = F.percentile_approx("weight_raw", study.weight_cap_quantile, accuracy)
    r = w.agg(F.count(F.lit(1)).alias("n"), cap.alias("cap")).first()
    n_capped = w.agg(F.count_if(F.col("weight_raw") > F.lit(r["cap"])).alias("c")).first()["c"]
    schema = _schema(("n", "l"), ("cap", "d"), ("n_capped", "l"))
    return _rows(design.frame.sparkSession, [{"n": r["n"], "cap": r["cap"], "n_capped": n_capped}], schema)


def _weighted_moments(df: DataFrame, covariates: list[str], weight) -> dict:
    """Per exposure arm and covariate: sum w, weighted mean and weighted population variance.

    Two passes so the variance is a sum of squared deviations, not a difference of large sums.
    """
    means = df.groupBy("exposed").agg(F.sum(weight).alias("sw"),
                                      *[(F.sum(weight * q(c)) / F.sum(weight)).alias(f"m{i}") for i, c in enumerate(covariates)])
    m = {r["exposed"]: r for r in means.collect()}
    dev = df.groupBy("exposed").agg(*[F.sum(weight * (q(c) - F.when(F.col("exposed") == 1, F.lit(m[1][f"m{i}"] if 1 in m else 0.0))
                                                     .otherwise(F.lit(m[0][f"m{i}"] if 0 in m else 0.0))) ** 2).alias(f"v{i}")
                                      for i, c in enumerate(covariates)])
    v = {r["exposed"]: r for r in dev.collect()}
    out = {}
    for i, c in enumerate(covariates):
        out[c] = {arm: (m[arm][f"m{i}"], v[arm][f"v{i}"] / m[arm]["sw"]) for arm in m}
    return out


def _smd(mom, c):
    if 0 not in mom[c] or 1 not in mom[c]:
        return None
    (m1, v1), (m0, v0) = mom[c][1], mom[c][0]
    den = math.sqrt((v1 + v0) / 2)
    return abs(m1 - m0) / den if den > 0 else 0.0


def smd_balance(design: Design, study: Study) -> DataFrame:
    """Absolute standardised mean differences of age and baseline acuity, unweighted and weighted."""
    df = with_iptw(design, study)
    covs = [c for c in ("age_at_index", "baseline_logmar") if c in design.frame.columns]
    un = _weighted_moments(df, covs, F.lit(1.0))
    fitted = df.where("iptw is not null").take(1)
    wt = _weighted_moments(df, covs, F.col("iptw")) if fitted else {c: {} for c in covs}

    def r3(x):
        return None if x is None else round(x, 3)

    rows = [{"covariate": c, "smd_unweighted": r3(_smd(un, c)), "smd_weighted": r3(_smd(wt, c))} for c in covs]
    return _rows(design.frame.sparkSession, rows, _schema(("covariate", "s"), ("smd_unweighted", "d"), ("smd_weighted", "d")))


def balance_table(design: Design, study: Study) -> DataFrame:
    """Balance before and after uncapped, unclipped stabilised weighting, every level kept, with ESS.
    Without a propensity model, what depends on the weights is null."""
    df = _stabilised(with_propensity(design, study), "ps_raw")
    covs = [*design.numeric, *design.all_levels]
    wcol = F.col("weight_raw")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(wcol).alias("sw"), F.sum(wcol * wcol).alias("sw2")]
    for i, c in enumerate(covs):
        aggs += [F.avg(q(c)).alias(f"m{i}"), F.var_samp(q(c)).alias(f"s{i}"), (F.sum(wcol * q(c)) / F.sum(wcol)).alias(f"w{i}")]
    arms = {r["exposed"]: r for r in df.groupBy("exposed", "treatment").agg(*aggs).collect()}
    names = {r["exposed"]: r["treatment"] for r in arms.values()}
    rows = []
    if 0 in arms and 1 in arms:
        a, b = arms[1], arms[0]
        for i, c in enumerate(covs):
            diff_un = a[f"m{i}"] - b[f"m{i}"]
            diff_adj = a[f"w{i}"] - b[f"w{i}"] if a["sw"] and b["sw"] else None
            if c in design.numeric:
                den = math.sqrt(((a[f"s{i}"] or 0.0) + (b[f"s{i}"] or 0.0)) / 2)
                diff_un, diff_adj = (None if x is None or not den else x / den for x in (diff_un, diff_adj))
            rows.append({"covariate": c, "diff_un": diff_un, "diff_adj": diff_adj,
                         "balanced_adj": None if diff_adj is None else abs(diff_adj) <= 0.1})
    for arm in (1, 0):
        if arm in arms:
            r = arms[arm]
            rows.append({"covariate": f"ess_{names[arm]}", "diff_un": float(r["n"]),
                         "diff_adj": r["sw"] ** 2 / r["sw2"] if r["sw2"] else None, "balanced_adj": None})
    schema = _schema(("covariate", "s"), ("diff_un", "d"), ("diff_adj", "d"), ("balanced_adj", "b"))
    return _rows(design.frame.sparkSession, rows, schema)


def iptw_odds_ratio(design: Design, study: Study) -> DataFrame:
    """Weighted odds ratio with capped stabilised weights treated as frequencies (naive interval)."""
    (a, b, c, d), _n = _cells(with_iptw(design, study), F.col("iptw"))
    est = _two_by_two(a, b, c, d, study.z)
    row = {"term": "exposed", **{k: est[k] for k in ("odds_ratio", "se_log_or", "ci_low", "ci_high")},
           "interval_kind": "naive"}
    schema = _schema(("term", "s"), ("odds_ratio", "d"), ("se_log_or", "d"), ("ci_low", "d"), ("ci_high", "d"),
                     ("interval_kind", "s"))
    return _rows(design.frame.sparkSession, [row], schema)


def quasi_binomial_iptw(design: Design, study: Study) -> dict:
    """Weighted outcome model with uncapped, unclipped stabilised weights and a dispersion scaled by
    the Pearson statistic (quasi-binomial), as a second analysis reports it."""
    propensity = propensity_fit(design)
    if not propensity.converged:
        return {"odds_ratio": None}
    df = _stabilised(with_propensity(design, study, propensity), "ps_raw").cache()
    fit = fit_logistic(df, OUTCOME, ["exposed"], weight="weight_raw")
    if not fit.converged:
        return {"odds_ratio": None}
    eta = linear_predictor(fit.terms, fit.coef)
    p = sigmoid(eta)
    pearson = df.agg(F.sum(F.col("weight_raw") * (F.col(OUTCOME) - p) ** 2 / (p * (F.lit(1.0) - p))).alias("x2")).first()["x2"]
    disp = pearson / (design.n - len(fit.terms))
    b, se = float(fit.coef[1]), math.sqrt(fit.cov[1, 1] * disp)
    return {"odds_ratio": math.exp(b), "se": se, "ci_low": math.exp(b - study.z * se), "ci_high": math.exp(b + study.z * se),
            "p_value": two_sided_normal_p(b / se), "dispersion": disp}
