"""A text-quality classifier: a generalised additive model with pairwise interactions.

Boosting cycles over the features of a document. Each step fits one shallow tree on a single
feature's bins (then on the bins of a feature pair) and adds it to that feature's lookup table, so
the fitted model is a set of small tables. Scoring a document is a sum of table entries.

The model is fitted on the driver from a sample of labelled documents of at most ``max_rows`` rows;
everything else runs over all documents on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cohortlens.llm.words import Words, chunks, in_small_batches, utf8

FEATURES = ["log_bytes", "letters", "digits", "spaces", "stops", "symbols", "capitals", "log_lines", "word_bytes",
            "long_words", "symbol_words", "distinct_words", "repeated_words", "line_bytes"]


def _classes() -> np.ndarray:
    """One row per kind of byte: letter, digit, white space, sentence mark, other symbol, capital."""
    b = np.arange(256)
    capital = (b >= 65) & (b <= 90)
    letter = capital | ((b >= 97) & (b <= 122)) | (b >= 128)
    digit = (b >= 48) & (b <= 57)
    space = (b <= 32)
    stop = np.isin(b, [ord(c) for c in ".,;:!?'\"-()"])
    return np.stack([letter, digit, space, stop, ~(letter | digit | space | stop), capital])


_CLASSES = _classes()


def features(texts: pa.Array) -> np.ndarray:
    """The features of each text, one row per text (null: as empty, all zero)."""
    data, bounds = utf8(texts)
    words = Words(texts, lower=True)

    def per_text(hits: np.ndarray, borders: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(hits, dtype=np.int64)])
        return sums[borders[1:]] - sums[borders[:-1]]

    size = np.maximum(np.diff(bounds), 1)
    count = np.diff(words.offsets)
    some = np.maximum(count, 1)
    length = words.ends - words.starts
    shares = [per_text(kind[data], bounds) / size for kind in _CLASSES]
    lines = per_text(data == 10, bounds) + 1
    last = data[words.ends - 1] if len(words.ends) else data
    owner = np.repeat(np.arange(len(count)), count)
    order = np.lexsort((words.hashes, owner))
    same = np.zeros(len(order), bool)
    if len(order):
        h, o = words.hashes[order], owner[order]
        same[1:] = (h[1:] == h[:-1]) & (o[1:] == o[:-1])
    twins = np.zeros(len(length), bool)
    if len(twins):
        twins[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    return np.column_stack([
        np.log1p(np.diff(bounds)), *shares, np.log(lines), per_text(length, words.offsets) / some,
        per_text(length > 20, words.offsets) / some, per_text(_CLASSES[4][last], words.offsets) / some,
        1 - per_text(same, words.offsets) / some, per_text(twins, words.offsets) / some,
        np.diff(bounds) / lines])


@dataclass
class Additive:
    """Bin ``edges`` per feature, a lookup table per feature and one per feature pair."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[b[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _leaf(g: np.ndarray, h: np.ndarray, smooth: float) -> np.ndarray:
    return g / (h + smooth)


def _tree(g: np.ndarray, h: np.ndarray, smooth: float) -> np.ndarray:
    """A depth-two tree on ordered bins: gradient and weight sums per bin to one value per bin."""

    def cut(lo: int, hi: int) -> int:
        """Where a split of bins lo:hi gains most (lo: nowhere)."""
        left_g, left_h = np.cumsum(g[lo:hi])[:-1], np.cumsum(h[lo:hi])[:-1]
        all_g, all_h = g[lo:hi].sum(), h[lo:hi].sum()
        gain = (left_g ** 2 / (left_h + smooth) + (all_g - left_g) ** 2 / (all_h - left_h + smooth)
                - all_g ** 2 / (all_h + smooth))
        return lo + 1 + int(np.argmax(gain)) if len(gain) and gain.max() > 1e-9 else lo

    middle = cut(0, len(g))
    parts = sorted({0, cut(0, middle) if middle else 0, middle, cut(middle, len(g)), len(g)})
    out = np.empty(len(g))
    for lo, hi in zip(parts, parts[1:], strict=False):
        out[lo:hi] = _leaf(g[lo:hi].sum(), h[lo:hi].sum(), smooth)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray, smooth: float) -> tuple[np.ndarray, float]:
    """The best tree with one cut on either feature of a pair (four leaves), and its gain."""
    def quarter(t: np.ndarray) -> np.ndarray:
        c = t.cumsum(0).cumsum(1)
        a, top, left = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return np.stack([a, top - a, left - a, c[-1, -1] - top - left + a])

    qg, qh = quarter(g), quarter(h)
    gain = (qg ** 2 / (qh + smooth)).sum(0)
    r, c = np.unravel_index(int(np.argmax(gain)), gain.shape)
    leaf = _leaf(qg[:, r, c], qh[:, r, c], smooth)
    out = np.empty_like(g)
    out[:r + 1, :c + 1], out[:r + 1, c + 1:], out[r + 1:, :c + 1], out[r + 1:, c + 1:] = leaf
    return out, float(gain[r, c])


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, cycles: int = 150, rate: float = 0.1, pairs: int = 6,
        smooth: float = 2.0) -> Additive:
    """Fit the tables to 0/1 labels. With one label only, the score is that label's smoothed share."""
    share = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0)
             for j in range(x.shape[1])]
    model = Additive(edges, float(np.log(share / (1 - share))))
    model.tables = [np.zeros(len(e) + 1) for e in edges]
    if not 0 < y.sum() < len(y):
        return model
    b = model.bins(x)
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(cycles):
        for j, table in enumerate(model.tables):
            g, h = slopes()
            step = rate * _tree(np.bincount(b[:, j], g, len(table)), np.bincount(b[:, j], h, len(table)), smooth)
            table += step
            total += step[b[:, j]]

    def pair_tree(i: int, j: int) -> tuple[np.ndarray, float]:
        g, h = slopes()
        shape = (len(model.tables[i]), len(model.tables[j]))
        at = b[:, i] * shape[1] + b[:, j]
        size = shape[0] * shape[1]
        return _pair_tree(np.bincount(at, g, size).reshape(shape), np.bincount(at, h, size).reshape(shape), smooth)

    wide = [j for j, t in enumerate(model.tables) if len(t) > 1]
    gains = {(i, j): pair_tree(i, j)[1] for i in wide for j in wide if i < j}
    for i, j in sorted(gains, key=lambda k: (-gains[k], k))[:pairs]:
        model.pairs[i, j] = np.zeros((len(model.tables[i]), len(model.tables[j])))
    for _ in range(cycles // 3):
        for (i, j), table in model.pairs.items():
            step = rate * pair_tree(i, j)[0]
            table += step
            total += step[b[:, i], b[:, j]]
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``max_rows`` labelled documents, chosen by a hash of the id."""
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            x = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(x), pa.list_(pa.float64()))],
                                             ["label", "x"])

    texts = in_small_batches(docs.select("doc_id", F.col("text").cast("string")))
    rows = texts.join(F.broadcast(known), "doc_id").mapInArrow(measure, "label double, x array<double>").toArrow()
    x = np.array(rows["x"].to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # the fit doesn't depend on the order of the rows
    return x[order], rows["label"].to_numpy()[order]


def with_score(docs: DataFrame, model: Additive) -> DataFrame:
    """``docs`` with a column ``score`` (0 to 1, replacing one of that name). Null texts score as
    empty ones; repeated rows score alike; an empty table stays empty."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            score = pa.array(model.score(features(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, "score"])

    rows = in_small_batches(docs.drop("score"))
    return rows.mapInArrow(rate, StructType([*rows.schema, StructField("score", DoubleType())]))
