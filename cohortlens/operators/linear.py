"""Least-squares models from summed cross-products: one pass for the fits, one for the residuals."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.distributions import t_quantile, two_sided_t_p
from cohortlens.operators.design import Design, q
from cohortlens.operators.effects import _rows, _schema, outcome_features
from cohortlens.operators.glm import INTERCEPT, linear_predictor
from cohortlens.study import Study


def cross_products(df: DataFrame, columns: list[str]) -> np.ndarray:
    """Sums of the products of all pairs of ``columns``, after a column of ones."""
    k = len(columns) + 1

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, k))
        for rows in batches:
            x = np.column_stack([np.ones(len(rows)), rows.to_numpy(dtype=float)])
            total += x.T @ x
        yield pd.DataFrame({"i": np.arange(k * k), "x": total.ravel()})

    parts = df.select(*(q(c).cast("double").alias(c) for c in columns)).mapInPandas(part, "i long, x double")
    sums = np.zeros(k * k)
    for row in parts.groupBy("i").agg(F.sum("x").alias("x")).collect():
        sums[row["i"]] = row["x"]
    return sums.reshape(k, k)


def unique_solution(products: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and the inverse of ``products``, or None if the columns don't determine them."""
    scale = np.sqrt(np.diag(products))
    if not scale.all():
        return None
    scaled = products / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] < 1e-11:
        return None
    inverse = np.linalg.inv(scaled) / np.outer(scale, scale)
    return inverse @ targets, inverse


def change_effect(design: Design, study: Study) -> DataFrame:
    """Mean difference in 12-month acuity change between the drugs, crude and adjusted for the covariates.

    A positive difference means that the study drug gains more sight than the reference drug. Standard errors are
    the classical ones, intervals and p-values follow Student's t. A model whose coefficients aren't unique, or
    that has as many as there are patients, reports the number of patients only.
    """
    features = outcome_features(design, False, study)
    products = cross_products(design.frame, [*features, "logmar_change"])
    n, fits = int(round(products[0, 0])), {}
    for model, k in (("crude", 2), ("adjusted", len(features) + 1)):  # exposure comes right after the ones
        found = unique_solution(products[:k, :k], products[:k, -1]) if n > k else None
        if found:
            fits[model] = (n - k, *found)
    squares = {}
    if fits:
        squares = design.frame.agg(*(F.sum((F.col("logmar_change") - linear_predictor([INTERCEPT, *features][:len(coef)], coef)) ** 2).alias(model)
                                     for model, (_, coef, _) in fits.items())).first().asDict()
    rows = []
    for model in ("crude", "adjusted"):
        row = {"model": model, "n": n}
        if model in fits:
            free, coef, inverse = fits[model]
            se = math.sqrt(squares[model] / free * inverse[1, 1])
            reach = t_quantile(1 - study.alpha / 2, free) * se
            row |= {"difference": float(coef[1]), "std_error": se, "ci_low": float(coef[1]) - reach, "ci_high": float(coef[1]) + reach,
                    "p_value": two_sided_t_p(float(coef[1]) / se, free) if se else None}
        rows.append(row)
    return _rows(design.frame.sparkSession, rows, _schema(
        ("model", "s"), ("n", "l"), ("difference", "d"), ("std_error", "d"), ("ci_low", "d"), ("ci_high", "d"), ("p_value", "d")))
