"""Unpenalised maximum-likelihood logistic regression as a sequence of Spark aggregates.

Each Newton step is one ``agg`` over the design: the gradient X'(y - p), the information X'WX
(upper triangle) and the log-likelihood at the current coefficients. Only those p-by-p numbers
reach the driver, so the cost per step is one scan whatever the number of patients. Steps that
lower the likelihood are halved. A fit that does not converge, diverges (separation) or has a
singular information matrix is reported as not converged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.distributions import two_sided_normal_p

INTERCEPT = "(intercept)"


def _x(name: str) -> Column:
    return F.lit(1.0) if name == INTERCEPT else F.col(f"`{name}`").cast("double")


def linear_predictor(terms: list[str], beta, offset: Column | None = None) -> Column:
    eta = F.lit(0.0)
    for t, b in zip(terms, beta):
        eta = eta + _x(t) * F.lit(float(b))
    return eta if offset is None else eta + offset


def sigmoid(eta: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


@dataclass
class LogitFit:
    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray | None
    loglik: float
    n: int
    converged: bool
    iterations: int
    info: np.ndarray | None = field(default=None, repr=False)

    def index(self, term: str) -> int:
        return self.terms.index(term)

    def se(self, term: str) -> float | None:
        if self.cov is None:
            return None
        v = self.cov[self.index(term), self.index(term)]
        return math.sqrt(v) if v >= 0 else None

    def wald_row(self, term: str, z: float) -> dict:
        """Odds ratio, standard error, interval and two-sided p of one term; nulls if not converged."""
        if not self.converged:
            return {"odds_ratio": None, "se": None, "ci_low": None, "ci_high": None, "p_value": None}
        b, se = float(self.coef[self.index(term)]), self.se(term)
        return {"odds_ratio": math.exp(b), "se": se, "ci_low": math.exp(b - z * se), "ci_high": math.exp(b + z * se),
                "p_value": two_sided_normal_p(b / se) if se else None}


def _partial_sums(terms: list[str], beta: np.ndarray, y: str, offset: tuple[str, float] | None,
                  weight: str | None):
    """Per input partition: sum of weights, log-likelihood, gradient and information (NumPy)."""
    k = len(terms)

    def run(batches):
        n, ll, g, h = 0.0, 0.0, np.zeros(k), np.zeros((k, k))
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.column_stack([np.ones(len(pdf)) if t == INTERCEPT else pdf[t].to_numpy(dtype=float)
                                 for t in terms]) if k else np.zeros((len(pdf), 0))
            eta = X @ beta
            if offset is not None:
                eta = eta + pdf[offset[0]].to_numpy(dtype=float) * offset[1]
            yv = pdf[y].to_numpy(dtype=float)
            w = pdf[weight].to_numpy(dtype=float) if weight else np.ones(len(pdf))
            p = 1.0 / (1.0 + np.exp(-eta))
            n += w.sum()
            ll += float(np.sum(w * (yv * eta - np.logaddexp(0.0, eta))))
            g += X.T @ (w * (yv - p))
            h += (X * (w * p * (1.0 - p))[:, None]).T @ X
        yield pd.DataFrame({"v": [np.concatenate([[n, ll], g, h.ravel()]).tolist()]})

    return run


def _step_sums(df: DataFrame, y: str, terms: list[str], beta, offset: tuple[str, float] | None,
               weight: str | None):
    """One pass: partials per partition (NumPy inside the task), summed element-wise by Spark."""
    k = len(terms)
    cols = list(dict.fromkeys([t for t in terms if t != INTERCEPT] + [y] + ([offset[0]] if offset else [])
                              + ([weight] if weight else [])))
    parts = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in cols]).mapInPandas(
        _partial_sums(terms, np.asarray(beta, dtype=float), y, offset, weight), "v array<double>")
    sums = parts.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).collect()
    v = np.zeros(2 + k + k * k)
    for r in sums:
        v[r["i"]] = r["x"]
    return float(v[1]), v[2:2 + k], v[2 + k:].reshape(k, k), float(v[0])


def fit_logistic(df: DataFrame, y: str, features: list[str], offset: tuple[str, float] | None = None,
                 weight: str | None = None, start=None, intercept: bool = True, max_iter: int = 50,
                 tol: float = 1e-10, least_information: float = 1e-7) -> LogitFit:
    """Fit P(y = 1) = sigmoid(b0 + b'x [+ c * offset column]) by Newton-Raphson with step halving.

    ``offset`` is (column, coefficient) and ``weight`` a weight column. ``df`` should be cached:
    every step scans it once. When some direction keeps less than ``least_information`` of the
    information it had at the start, the outcome is separated along it: the likelihood then has no
    maximum, and the fit counts as not converged. The scale of the columns doesn't matter.
    """
    terms = ([INTERCEPT] if intercept else []) + list(features)
    k = len(terms)
    beta = np.zeros(k) if start is None else np.asarray(start, dtype=float).copy()
    ll, g, h, n = _step_sums(df, y, terms, beta, offset, weight)
    converged, it, h_start = False, 0, h
    if n == 0:
        return LogitFit(terms, beta, None, 0.0, 0, False, 0)
    for it in range(1, max_iter + 1):
        try:
            step = np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            break
        new = beta + step
        ll_new, g_new, h_new, _ = _step_sums(df, y, terms, new, offset, weight)
        halvings = 0
        while ll_new < ll - 1e-12 * (1 + abs(ll)) and halvings < 30:
            step = step / 2
            new = beta + step
            ll_new, g_new, h_new, _ = _step_sums(df, y, terms, new, offset, weight)
            halvings += 1
        delta = abs(ll_new - ll)
        beta, ll, g, h = new, ll_new, g_new, h_new
        if np.max(np.abs(step)) < 1e-8 or delta < tol * (1 + abs(ll)):
            converged = True
            break
    cov = None
    if converged and k:
        try:
            kept = np.linalg.eigvals(np.linalg.solve(h_start, h)).real.min()
            cov = np.linalg.inv(h) if kept > least_information else None
        except np.linalg.LinAlgError:
            cov = None
        converged = cov is not None
    return LogitFit(terms, beta, cov, ll, int(round(n)), converged, it, h)


def max_loglik_with_fixed(df: DataFrame, y: str, features: list[str], fixed: str, value: float, start=None):
    """Log-likelihood maximised over every coefficient except ``fixed``, held at ``value``.

    Returns (loglik, score of the fixed term at that maximum, fitted coefficients of the others).
    The fixed term enters as an offset; its score is the derivative of the profile log-likelihood.
    """
    others = [f for f in features if f != fixed]
    fit = fit_logistic(df, y, others, offset=(fixed, float(value)), start=start)
    _ll, g, _h, _n = _step_sums(df, y, [*fit.terms, fixed], np.append(fit.coef, value), None, None)
    return fit.loglik, float(g[-1]), fit.coef


def profile_bounds(df: DataFrame, y: str, features: list[str], term: str, fit: LogitFit, crit: float = 3.841459,
                   max_iter: int = 40) -> tuple[float | None, float | None]:
    """Profile-likelihood interval of ``term``: the two values b where 2 (L_max - L_p(b)) = crit.

    Newton's method on the profile deviance, whose derivative is -2 times the fixed term's score at
    the constrained maximum; each evaluation warm-starts the inner fit from the previous one.
    """
    if not fit.converged:
        return None, None
    b_hat = float(fit.coef[fit.index(term)])
    se = fit.se(term) or 1.0
    others_idx = [i for i, t in enumerate(fit.terms) if t != term]
    out = []
    for sign in (-1.0, 1.0):
        # inside: a value with deviance below crit (starts at the estimate); outside: one above it.
        inside, outside = b_hat, None
        b = b_hat + sign * math.sqrt(crit) * se
        start = fit.coef[others_idx]
        found = None
        for _ in range(max_iter):
            ll, score, start = max_loglik_with_fixed(df, y, features, term, b, start)
            f = 2.0 * (fit.loglik - ll) - crit
            if abs(f) < 1e-9:
                found = b
                break
            if f < 0:
                inside = b
            else:
                outside = b
            deriv = -2.0 * score
            nxt = b - f / deriv if deriv != 0 else None
            if outside is not None:
                if nxt is None or not (min(inside, outside) < nxt < max(inside, outside)):
                    nxt = (inside + outside) / 2
            elif nxt is None or (nxt - inside) * sign <= 0:
                nxt = b + sign * se
            b = nxt
        out.append(found)
    return out[0], out[1]
