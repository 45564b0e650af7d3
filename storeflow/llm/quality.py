"""A quality classifier: a generalised additive model with pairwise interactions.

A document is described by a few measures of its whole text. Each is cut into
bins, and the model is one table of points per measure plus one per chosen
pair of measures. Training goes round the tables again and again; each time
it fits a shallow tree to what is still unexplained and adds a small part of
it to the table. A score is a sum of table lookups, so anyone can read off
why a document scored as it did.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "word_length", "capitals", "digits", "marks", "pipes", "beyond_ascii", "byte_entropy", "line_words",
    "different_words", "commonest_word", "different_lines", "marked_ends", "short_words",
)
#: Labelled rows that the model is trained on, at most.
SAMPLE_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, LEAST_WEIGHT = 300, 0.1, 2.0

_MARKS = np.array([c for c in range(33, 127) if not chr(c).isalnum()])


def measures(text: bytes | None) -> list[float]:
    """The :data:`FEATURES` of a text; null and white-space texts are all zeros."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    seen = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    share = seen[seen > 0] / size
    counts = Counter(words)
    lines = [x for x in text.split(b"\n") if x]
    return [
        math.log1p(n),
        sum(map(len, words)) / n,
        seen[65:91].sum() / size,
        seen[48:58].sum() / size,
        seen[_MARKS].sum() / size,
        seen[124] / n,
        seen[128:].sum() / size,
        float(-(share * np.log2(share)).sum()),
        math.log1p(n / max(1, len(lines))),
        len(counts) / n**0.9,
        max(counts.values()) / n,
        len(set(lines)) / max(1, len(lines)),
        sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n,
        sum(len(w) <= 3 for w in words) / n,
    ]


@dataclass(frozen=True)
class AdditiveModel:
    """Lookup tables over binned measures; the sum of the entries is the log-odds of good quality."""

    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_cuts: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of measures."""
        total = np.full(len(x), self.base)
        for k, (cuts, table) in enumerate(zip(self.cuts, self.tables, strict=True)):
            total += table[np.searchsorted(cuts, x[:, k], side="right")]
        if self.pairs:
            coarse = _binned(x, self.pair_cuts)
            for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
                total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _binned(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, x[:, k], side="right") for k, c in enumerate(cuts)], axis=1)


def _cuts(x: np.ndarray, bins: int) -> list[np.ndarray]:
    steps = np.linspace(0, 1, bins + 1)[1:-1]
    return [np.unique(np.quantile(column, steps)) for column in x.T]


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over ordered bins with sums of gradients ``g`` and weights ``h``: its value in each bin."""
    value = np.full(len(g), g.sum() / (h.sum() + 1.0))
    if depth and len(g) > 1:
        gl, hl = g.cumsum()[:-1], h.cumsum()[:-1]
        gr, hr = g.sum() - gl, h.sum() - hl
        gain = np.where((hl >= LEAST_WEIGHT) & (hr >= LEAST_WEIGHT), gl**2 / (hl + 1) + gr**2 / (hr + 1), -1.0)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g.sum() ** 2 / (h.sum() + 1) + 1e-9:
            value = np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return value


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid into four parts: its gain and its value in each cell."""
    best, found = 0.0, np.zeros_like(g)
    for i in range(1, g.shape[0]):
        for j in range(1, g.shape[1]):
            parts = [(slice(a, b), slice(c, d)) for a, b in ((0, i), (i, None)) for c, d in ((0, j), (j, None))]
            sums = [(g[p].sum(), h[p].sum()) for p in parts]
            if (gain := sum(a * a / (b + 1) for a, b in sums)) > best:
                best, found = gain, np.zeros_like(g)
                for p, (a, b) in zip(parts, sums, strict=True):
                    found[p] = a / (b + 1)
    return best - g.sum() ** 2 / (h.sum() + 1), found


def fit(x: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Train on measures ``x`` and labels ``good`` (0 or 1). Without rows of both labels, the score is their share."""
    share = (good.sum() + 0.5) / (len(good) + 1)
    base = math.log(share / (1 - share))
    cuts = _cuts(x, BINS) if len(x) else [np.empty(0)] * len(FEATURES)
    tables = [np.zeros(len(c) + 1) for c in cuts]
    if len(set(good.tolist())) < 2:
        return AdditiveModel(base, cuts, tables, [], [], [])
    bins, total = _binned(x, cuts), np.full(len(x), base)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, table in enumerate(tables):
            g, h = (np.bincount(bins[:, k], v, minlength=len(table)) for v in unexplained())
            step = RATE * _tree(g, h)
            table += step
            total += step[bins[:, k]]

    pair_cuts = _cuts(x, PAIR_BINS)
    coarse, shape = _binned(x, pair_cuts), [len(c) + 1 for c in pair_cuts]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        cell, size = coarse[:, a] * shape[b] + coarse[:, b], shape[a] * shape[b]
        g, h = (np.bincount(cell, v, minlength=size).reshape(shape[a], shape[b]) for v in unexplained())
        return _quadrants(g, h)

    pairs = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -grid(*p)[0])[:PAIRS]
    pair_tables = [np.zeros((shape[a], shape[b])) for a, b in pairs]
    for _ in range(ROUNDS // 10):
        for (a, b), table in zip(pairs, pair_tables, strict=True):
            step = RATE * grid(a, b)[1]
            table += step
            total += step[coarse[:, a], coarse[:, b]]
    return AdditiveModel(base, cuts, tables, pairs, pair_cuts, pair_tables)


def held_out() -> Column:
    """Whether a document is kept for testing: one in five, by its id. Rows without an id aren't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit the model to at most ``sample_rows`` labelled documents, chosen by a hash of their id, none of them held out.

    ``labels`` needs ``doc_id`` and ``quality`` (0 or 1; rows with another value are left out).
    """
    chosen = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("good"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample_rows)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(measures)

    # The limit above is what bounds the broadcast.
    texts = docs.select(F.col("doc_id"), F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "good", measured("text").alias("x")).limit(2 * sample_rows).toPandas()
    rows = rows.sort_values(["doc_id", "good"], kind="stable")
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(x, rows["good"].to_numpy(dtype=float))


def with_quality(docs: DataFrame, model: AdditiveModel, column: str = "quality_score") -> DataFrame:
    """Add the probability (0 to 1) that a text is good, from its whole text; null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([measures(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))))

    return docs.withColumn(column, score(F.col("text").cast("binary")))
