"""Exact concordance of a Cox risk score with observed times, over all comparable pairs.

A pair (i, j) is comparable when i had an event and t_i < t_j, or t_i = t_j with j censored; it is
concordant when r_i > r_j and tied when r_i = r_j. Pairs are never formed. Patients are collapsed
to counts per (score, day), then bucketed by score with approximate quantile boundaries (equal
scores always share a bucket):

* pairs in different buckets are ordered by their buckets, so they are counted from a histogram
  of (bucket, day) counts, bounded by buckets times days;
* pairs in one bucket are counted exactly per bucket with sorted counts (``applyInPandas``), one
  search per day of the bucket, so no task holds more than one bucket's distinct (score, day) rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cohortlens.operators.cox import fit_cox, cox_input, full_terms, linear_score
from cohortlens.operators.design import Design
from cohortlens.study import Study

_WITHIN = StructType([StructField("b", DoubleType()), StructField("concordant", LongType()),
                      StructField("tied", LongType())])


def _within_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
    """Concordant and tied pair counts among the (score, day) cells of one bucket."""
    ev = pdf[pdf["n_ev"] > 0]
    conc = tied = 0
    if len(ev):
        r_ev, t_ev, w_ev = ev["r"].to_numpy(), ev["t"].to_numpy(), ev["n_ev"].to_numpy()
        for u, cell in pdf.groupby("t"):
            order = np.argsort(cell["r"].to_numpy(), kind="stable")
            r_u = cell["r"].to_numpy()[order]
            tot = np.concatenate([[0], np.cumsum(cell["n"].to_numpy()[order])])
            cen = np.concatenate([[0], np.cumsum((cell["n"] - cell["n_ev"]).to_numpy()[order])])
            later = t_ev < u          # every row of day u is comparable with these events
            same = t_ev == u          # only censored rows of day u are
            for mask, cum in ((later, tot), (same, cen)):
                if not mask.any():
                    continue
                lo = np.searchsorted(r_u, r_ev[mask], side="left")
                hi = np.searchsorted(r_u, r_ev[mask], side="right")
                conc += int(np.sum(w_ev[mask] * cum[lo]))
                tied += int(np.sum(w_ev[mask] * (cum[hi] - cum[lo])))
    return pd.DataFrame({"b": [float(pdf["b"].iloc[0])], "concordant": [conc], "tied": [tied]})


def concordance_counts(scores: DataFrame, cells_per_bucket: int = 50_000, max_buckets: int = 4096,
                       rel_error: float = 1e-4) -> dict:
    """Counts of comparable, concordant, discordant and tied pairs for rows (t, e, r).

    The number of score buckets grows with the number of distinct (score, day) cells, so each
    bucket holds about ``cells_per_bucket`` cells.
    """
    cells = scores.groupBy("r", "t").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("e") == 1).alias("n_ev")).cache()
    n_cells = cells.count()
    n_buckets = max(1, min(max_buckets, -(-n_cells // cells_per_bucket)))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(cells.approxQuantile("r", probs, rel_error))) if probs else []
    splits = [-float("inf"), *bounds, float("inf")]
    bucketed = (Bucketizer(splits=splits, inputCol="r", outputCol="b").transform(cells) if bounds
                else cells.withColumn("b", F.lit(0.0)))
    hist = bucketed.groupBy("b", "t").agg(F.sum("n").alias("n"), F.sum("n_ev").alias("n_ev")).collect()
    B, days = len(splits) - 1, sorted({int(h["t"]) for h in hist})
    if not days:
        return {"n_comparable": 0, "n_concordant": 0, "n_discordant": 0, "n_tied_risk": 0}
    di = {d: k for k, d in enumerate(days)}
    n = np.zeros((B, len(days)), dtype=np.int64)  # pairs are counted in whole numbers throughout
    ne = np.zeros((B, len(days)), dtype=np.int64)
    for h in hist:
        n[int(h["b"]), di[int(h["t"])]] += h["n"]
        ne[int(h["b"]), di[int(h["t"])]] += h["n_ev"]
    cens = n - ne
    # Rows comparable with an event on day k: all rows on later days plus censored rows on day k.
    later = np.flip(np.cumsum(np.flip(n, 1), 1), 1) - n
    partners = later + cens                                   # per bucket and day
    total_partners = partners.sum(0)
    comparable = int((ne.sum(0) * total_partners).sum())
    below = np.cumsum(partners, 0) - partners                 # partners in lower buckets
    cross = int((ne * below).sum())
    within = bucketed.groupBy("b").applyInPandas(_within_bucket, _WITHIN).agg(
        F.sum("concordant").alias("c"), F.sum("tied").alias("t")).first()
    conc = cross + (within["c"] or 0)
    tied = within["t"] or 0
    return {"n_comparable": comparable, "n_concordant": conc, "n_discordant": comparable - conc - tied, "n_tied_risk": tied}


def cox_concordance(design: Design, study: Study) -> DataFrame:
    fit = fit_cox(cox_input(design), full_terms(design))
    c = concordance_counts(linear_score(design, fit))
    c["concordance"] = (c["n_concordant"] + c["n_tied_risk"] / 2) / c["n_comparable"] if c["n_comparable"] else None
    schema = StructType([StructField(k, LongType()) for k in ("n_comparable", "n_concordant", "n_discordant", "n_tied_risk")]
                        + [StructField("concordance", DoubleType())])
    return design.frame.sparkSession.createDataFrame([tuple(c[f.name] for f in schema.fields)], schema)
