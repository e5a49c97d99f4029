"""Bootstrap intervals for treatment effects that need several fits.

All replicates are worked out together. A replicate draws patients with replacement; how often a patient is
drawn follows from a hash of the patient and the replicate, so no drawn table is ever written. One pass over
the analysis set gives every partition's sums for all replicates at once, and the driver takes one Newton step
per replicate from them. Intervals from 200 replicates thus cost about as many passes as a few single fits.
The number of draws per patient is Poisson with mean one, so a replicate's size varies a little around that
of the set. Weighted means and fits don't depend on the size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.design import Design, q
from cohortlens.operators.effects import OUTCOME, _rows, _schema, g_computation, iptw_odds_ratio, outcome_features
from cohortlens.operators.glm import INTERCEPT
from cohortlens.study import Study

ROWS_AT_ONCE = 4096
BINS = 64
MEASURES = ("risk_difference", "risk_ratio", "marginal_or", "iptw_or")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])


def draws(patients: np.ndarray, replicates: np.ndarray) -> np.ndarray:
    """How often each patient (a 64-bit hash) is drawn in each replicate."""
    h = (patients.astype(np.int64).view(np.uint64)[:, None] ^ (replicates.astype(np.uint64) + np.uint64(1)) * _ODD)
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.searchsorted(_POISSON, ((h ^ (h >> np.uint64(32))) >> np.uint64(11)) * 2.0 ** -53).astype(float)


def _sums(frame: DataFrame, columns: list[str], work: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """``work`` of all rows, added up. It gives sums of equal length for any rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for rows in batches:
            for at in range(0, len(rows), ROWS_AT_ONCE):
                part = work(rows.iloc[at:at + ROWS_AT_ONCE])
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"i": np.arange(len(total)), "x": total})

    parts = frame.select(F.xxhash64("patient_id").alias("patient"), *(q(c).cast("double").alias(c) for c in columns))
    sums = parts.mapInPandas(run, "i long, x double").groupBy("i").agg(F.sum("x").alias("x")).toPandas()
    return sums.sort_values("i")["x"].to_numpy()


def _matrix(rows: pd.DataFrame, terms: list[str]) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)) if t == INTERCEPT else rows[t].to_numpy() for t in terms])


def _risk(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ beta.T, -700, 700)))


@dataclass
class ReplicateFits:
    """A logistic model of ``y`` on every replicate, each at its own Newton step."""

    y: str
    terms: list[str]
    n: int
    needed: str | None = None  # a term that a replicate's data must determine
    draw: Callable[[np.ndarray, np.ndarray], np.ndarray] = draws
    coef: np.ndarray = field(init=False)
    good: np.ndarray = field(init=False)

    def __post_init__(self):
        k = len(self.terms)
        self.coef, self.step = np.zeros((self.n, k)), np.zeros((self.n, k))
        self.loglik, self.halved = np.full(self.n, -np.inf), np.zeros(self.n, int)
        self.good, self.open = np.zeros(self.n, bool), np.ones(self.n, bool)
        self.basis: list[np.ndarray | None] = [None] * self.n
        self.first: list[np.ndarray | None] = [None] * self.n

    def sums(self, rows: pd.DataFrame) -> np.ndarray:
        """Log-likelihood, gradient and information of the open replicates, one after the other."""
        todo = np.flatnonzero(self.open)
        x, y = _matrix(rows, self.terms), rows[self.y].to_numpy()[:, None]
        w, tried = self.draw(rows["patient"].to_numpy(), todo), (self.coef + self.step)[todo]
        eta, p = x @ tried.T, _risk(x, tried)
        i, j = np.triu_indices(len(self.terms))
        loglik = (w * (y * eta - np.logaddexp(0, eta))).sum(0)
        return np.column_stack([loglik, (w * (y - p)).T @ x, (w * p * (1 - p)).T @ (x[:, i] * x[:, j])]).ravel()

    def advance(self, sums: np.ndarray, least_information: float = 1e-7) -> None:
        k, todo = len(self.terms), np.flatnonzero(self.open)
        upper = np.triu_indices(k)
        for at, row in zip(todo, sums.reshape(len(todo), -1), strict=True):
            loglik, gradient, info = row[0], row[1:k + 1], np.zeros((k, k))
            info[upper] = row[k + 1:]
            info = info + np.triu(info, 1).T
            if loglik < self.loglik[at] - 1e-12 * (1 + abs(loglik)):
                self.step[at] /= 2
                self.halved[at] += 1
                self.open[at] = self.halved[at] < 30
                continue
            self.coef[at] += self.step[at]
            change, self.loglik[at] = loglik - self.loglik[at], loglik
            if self.basis[at] is None and not self._start(at, info):
                continue
            basis = self.basis[at]
            inner = basis.T @ info @ basis
            if np.isfinite(change) and (np.abs(self.step[at]).max() < 1e-8 or change < 1e-10 * (1 + abs(loglik))):
                kept = np.linalg.eigvals(np.linalg.solve(self.first[at], inner)).real.min()
                self.open[at], self.good[at] = False, kept > least_information
                continue
            try:
                self.step[at] = basis @ np.linalg.solve(inner, basis.T @ gradient)
            except np.linalg.LinAlgError:
                self.open[at] = False

    def _start(self, at: int, info: np.ndarray) -> bool:
        """The directions that the replicate's data determine. Levels that it lacks drop out here."""
        scale = np.sqrt(np.where(np.diag(info) > 0, np.diag(info), 1))
        values, vectors = np.linalg.eigh(info / np.outer(scale, scale))
        vectors = vectors / scale[:, None]
        known = values > 1e-9
        lost = self.needed is not None and np.abs(vectors[self.terms.index(self.needed), ~known]).max(initial=0) * scale[
            self.terms.index(self.needed)] > 1e-6
        self.open[at] = bool(known.any()) and not lost
        if self.open[at]:
            self.basis[at] = vectors[:, known]
            self.first[at] = self.basis[at].T @ info @ self.basis[at]
        return bool(self.open[at])


def once(patients: np.ndarray, replicates: np.ndarray) -> np.ndarray:
    """Every patient as it is, for models that are fitted on the patients themselves."""
    return np.ones((len(patients), len(replicates)))


def fit_replicates(frame: DataFrame, models: list[ReplicateFits], max_iter: int = 60) -> None:
    """Fit all models on all replicates, with one pass over ``frame`` per step."""
    columns = sorted({c for m in models for c in [m.y, *m.terms]} - {INTERCEPT})
    for _ in range(max_iter):
        open_models = [m for m in models if m.open.any()]
        if not open_models:
            break
        sums = _sums(frame, columns, lambda rows: np.concatenate([m.sums(rows) for m in open_models]))
        if not len(sums):
            break
        sizes = [int(m.open.sum()) * (1 + len(m.terms) * (len(m.terms) + 3) // 2) for m in open_models]
        for m, part in zip(open_models, np.split(sums, np.cumsum(sizes)[:-1]), strict=True):
            m.advance(part)


def _weights(rows: pd.DataFrame, model: ReplicateFits, treated: np.ndarray, clip: tuple[float, float]) -> np.ndarray:
    """Stabilised treatment weights of the rows in each replicate."""
    ps = np.clip(_risk(_matrix(rows, model.terms), model.coef), *clip)
    return np.where(rows["exposed"].to_numpy()[:, None] == 1, treated / ps, (1 - treated) / (1 - ps))


def _caps(frame: DataFrame, columns: list[str], model: ReplicateFits, treated: np.ndarray, size: np.ndarray, study: Study) -> np.ndarray:
    """The weight cap of each replicate: its quantile between two ranks, found by halving brackets 64-fold."""
    place = study.weight_cap_quantile * np.maximum(size - 1, 0)
    rank = np.stack([np.floor(place), np.minimum(np.floor(place) + 1, np.maximum(size - 1, 0))])
    low, below = np.zeros_like(rank), np.zeros_like(rank)
    width = 1.001 / min(study.ps_clip[0], 1 - study.ps_clip[1])  # no weight is larger
    replicates = np.arange(model.n)
    while width > 1e-8:
        def count(rows: pd.DataFrame, low=low, width=width) -> np.ndarray:
            w, n = _weights(rows, model, treated, study.ps_clip), draws(rows["patient"].to_numpy(), replicates)
            out = []
            for side in low:
                bin_ = np.floor((w - side) * (BINS / width))
                inside = (bin_ >= 0) & (bin_ < BINS)
                at = (bin_ + replicates * BINS)[inside].astype(np.int64)
                out.append(np.bincount(at, n[inside], model.n * BINS))
            return np.concatenate(out)

        upto = below[:, :, None] + _sums(frame, columns, count).reshape(2, model.n, BINS).cumsum(2)
        held = np.minimum((upto <= rank[:, :, None]).sum(2), BINS - 1)
        before = np.concatenate([below[:, :, None], upto], axis=2)
        below = np.take_along_axis(before, held[:, :, None], 2)[:, :, 0]
        width /= BINS
        low = low + held * width
    return low[0] + (place - rank[0]) * (low[1] - low[0])


def replicate_effects(design: Design, study: Study, replicates: int) -> dict[str, np.ndarray]:
    """Each measure on each replicate, NaN where a fit failed or a cell is empty."""
    frame, every = design.frame, np.arange(replicates)
    outcome = ReplicateFits(OUTCOME, [INTERCEPT, *outcome_features(design, False, study)], replicates, "exposed")
    exposure = ReplicateFits("exposed", [INTERCEPT, *design.confounders()], replicates)
    fit_replicates(frame, [outcome, exposure])
    columns = sorted({OUTCOME, *outcome.terms} - {INTERCEPT})

    def risks(rows: pd.DataFrame) -> np.ndarray:
        w = draws(rows["patient"].to_numpy(), every)
        sides = [_risk(_matrix(rows.assign(exposed=float(side)), outcome.terms), outcome.coef) for side in (1, 0)]
        return np.concatenate([w.sum(0), w.T @ rows["exposed"].to_numpy(), *((w * p).sum(0) for p in sides)])

    found = _sums(frame, columns, risks)
    if not len(found):
        return {name: np.full(replicates, np.nan) for name in MEASURES}
    with np.errstate(divide="ignore", invalid="ignore"):
        size, treated, r1, r0 = found.reshape(4, replicates)
        treated, r1, r0 = treated / size, r1 / size, r0 / size
        cap = _caps(frame, columns, exposure, treated, size, study)

        def cells(rows: pd.DataFrame) -> np.ndarray:
            w = np.minimum(_weights(rows, exposure, treated, study.ps_clip), cap) * draws(rows["patient"].to_numpy(), every)
            e, y = rows["exposed"].to_numpy(), rows[OUTCOME].to_numpy()
            return np.concatenate([w.T @ (side * result) for side in (e, 1 - e) for result in (y, 1 - y)])

        a, b, c, d = _sums(frame, columns, cells).reshape(4, replicates)
        out = {"risk_difference": r1 - r0, "risk_ratio": r1 / r0, "marginal_or": r1 / (1 - r1) / (r0 / (1 - r0)),
               "iptw_or": a * d / (b * c)}
    good = {"iptw_or": exposure.good & (np.minimum.reduce([a, b, c, d]) > 0)}
    return {name: np.where(good.get(name, outcome.good) & np.isfinite(x) & ((x > 0) | (name == "risk_difference")), x, np.nan)
            for name, x in out.items()}


def bootstrap_effects(design: Design, study: Study, replicates: int = 200) -> DataFrame:
    """The standardised and weighted effects with intervals that allow for every fitting step.

    ``std_error`` is the standard deviation over the replicates, for ratios that of their logarithm. Replicates without
    a fit or with an empty cell don't count. An effect that can't be estimated has nulls and its replicates only.
    """
    estimates = g_computation(design, study).first().asDict()
    estimates["iptw_or"] = iptw_odds_ratio(design, study).first()["odds_ratio"]
    found = replicate_effects(design, study, replicates)
    rows = []
    for name in MEASURES:
        value, drawn = estimates[name], found[name][~np.isnan(found[name])]
        row = {"measure": name, "n_replicates": len(drawn)}
        if value is not None:
            row["estimate"] = value
            ratio = name != "risk_difference"
            if len(drawn) > 1 and (value > 0 or not ratio):
                row["std_error"] = se = float(np.std(np.log(drawn) if ratio else drawn, ddof=1))
                middle = math.log(value) if ratio else value
                ends = middle - study.z * se, middle + study.z * se
                row["ci_low"], row["ci_high"] = map(math.exp, ends) if ratio else ends
        rows.append(row)
    return _rows(design.frame.sparkSession, rows, _schema(
        ("measure", "s"), ("estimate", "d"), ("std_error", "d"), ("ci_low", "d"), ("ci_high", "d"), ("n_replicates", "i")))
