"""Text quality by a generalised additive model with pairwise interactions.

Every text becomes a row of simple measurements (lengths, shares of kinds of
characters, repetition). The model is a sum of lookup tables: one per
measurement and one per chosen pair of measurements, over quantile bins.
Training boosts shallow trees in turn, feature by feature, so every tree
only adds to its own feature's table; the pairs whose residuals a single
cross-shaped split explains best get tables of their own. Scoring bins the
measurements and adds table entries, for a whole Arrow batch at once.

The model is fitted on the Spark driver from at most `max_rows` labelled
texts' measurements (a few megabytes), chosen by a hash of their id; the
measuring itself, and all scoring, runs in Spark tasks over whole texts.

Defined results for odd rows: a null text is measured like an empty one and
gets a score too; with no labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.sampling import bounded_sample
from innsight.session import ship_by_value

ship_by_value(__name__)

CHARACTER_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"-()?",
    b"!",
    b"|<>{}[]\\/=_~^",
    b"#$%&*@+`",
    b" \t",
    b"\n\r",
)
FEATURES = (
    "characters",
    "words",
    "word_length",
    "distinct_words",
    "top_word",
    "repeated_in_a_row",
    "distinct_lines",
    "line_length",
    *(f"characters_{i}" for i in range(len(CHARACTER_KINDS))),
)


def measure(text: str | None) -> list[float]:
    """The measurements named in FEATURES; shares are of characters (bytes), words or lines."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    counts = Counter(words)
    n, n_words, n_lines = max(len(data), 1), max(len(words), 1), max(len(lines), 1)
    return [
        np.log1p(len(data)),
        np.log1p(len(words)),
        len(data) / n_words,
        len(counts) / n_words,
        max(counts.values(), default=0) / n_words,
        sum(map(eq, words, islice(words, 1, None))) / n_words,
        len(set(lines)) / n_lines,
        np.log1p(len(data) / n_lines),
        *((len(data) - len(data.translate(None, kind))) / n for kind in CHARACTER_KINDS),
    ]


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; `score` gives the probability of label 1."""

    edges: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(self.edges)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        bins = self.bins(rows)
        total = np.full(len(rows), self.intercept)
        for table, b in zip(self.tables, bins):
            total += table[b]
        for table, (i, j) in zip(self.pair_tables, self.pairs):
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    return g * g / (h + ridge)


def _tree(g: np.ndarray, h: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Leaf value per bin of a tree that splits the bins at most `depth` times deep."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h, ridge) + _gain(g.sum() - left_g, h.sum() - left_h, ridge)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum(), ridge) + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1, ridge), _tree(g[cut:], h[cut:], depth - 1, ridge)])
    return np.full(len(g), g.sum() / (h.sum() + ridge))


def _cross(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Best split of a two-way table into four quadrants: its gain, and the value per cell."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)

    def quadrants(c: np.ndarray) -> list[np.ndarray]:
        low = c[:-1, :-1]
        return [low, c[:-1, -1:] - low, c[-1:, :-1] - low, c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + low]

    qg, qh = quadrants(cg), quadrants(ch)
    gains = sum(_gain(a, b, ridge) for a, b in zip(qg, qh))
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    values = [a[i, j] / (b[i, j] + ridge) for a, b in zip(qg, qh)]
    table = np.empty_like(g)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = values
    return float(gains[i, j] - _gain(g.sum(), h.sum(), ridge)), table


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, bins: int = 32, passes: int = 150, pairs: int = 6, rate: float = 0.1, ridge: float = 5.0
) -> AdditiveModel:
    """Boost one shallow tree per feature per pass, then one cross-shaped split per chosen pair per pass."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.empty(0) for c in rows.T]
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), [np.zeros(len(e) + 1) for e in edges])
    if not len(labels):
        return model
    binned = model.bins(rows)
    total = np.full(len(rows), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(passes):
        for table, b in zip(model.tables, binned):
            g, h = slopes()
            step = rate * _tree(np.bincount(b, g, len(table)), np.bincount(b, h, len(table)), 2, ridge)
            table += step
            total += step[b]

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        g, h = slopes()
        shape = (len(model.tables[i]), len(model.tables[j]))
        cells = binned[i] * shape[1] + binned[j]
        size = shape[0] * shape[1]
        return _cross(np.bincount(cells, g, size).reshape(shape), np.bincount(cells, h, size).reshape(shape), ridge)

    wide = [i for i, table in enumerate(model.tables) if len(table) > 1]
    ranked = sorted(((grid(i, j)[0], i, j) for i in wide for j in wide if i < j), reverse=True)[:pairs]
    model.pairs = [(i, j) for _, i, j in ranked]
    model.pair_tables = [np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in model.pairs]
    for _ in range(passes // 3):
        for table, (i, j) in zip(model.pair_tables, model.pairs):
            step = rate * grid(i, j)[1]
            table += step
            total += step[binned[i], binned[j]]
    return model


def measurements(text: Column) -> Column:
    """Column of measurements (array of double, in the order of FEATURES) of a text column."""

    def rows(texts: pa.Array) -> pa.Array:
        return pa.array([measure(t.as_py()) for t in texts], type=pa.list_(pa.float64()))

    return F.arrow_udf(rows, "array<double>")(text)


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit the model on documents (doc_id, text) with labels (doc_id, quality 0 or 1), at most `max_rows` of them."""
    known = bounded_sample(labels.select("doc_id", "quality").dropna(), "doc_id", max_rows)
    known = F.broadcast(known.select(F.col("doc_id").alias("_id"), "quality"))
    rows = (
        docs.select("doc_id", "text")
        .join(known, F.col("doc_id") == F.col("_id"))
        .select("doc_id", "quality", measurements(F.col("text")).alias("m"))
        .toPandas()
        .sort_values("doc_id")
    )
    features = np.array(rows["m"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    return fit_additive_model(features, rows["quality"].to_numpy(dtype=float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Column with the probability (0 to 1) that each text is of good quality."""

    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t.as_py()) for t in texts], dtype=float).reshape(len(texts), len(FEATURES))
        return pa.array(model.score(rows))

    return F.arrow_udf(score, "double")(text)
