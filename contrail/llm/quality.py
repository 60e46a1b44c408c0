"""Text quality by a generalised additive model with pairwise interactions.

Features are binned, and a score is the sum of one looked-up number per feature and per chosen
pair of features. The tables are learned by boosting: in turn every feature (then every pair)
gets a small step towards what the sum so far leaves unexplained, smoothed over few leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from zlib import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000
FEATURES = ["log_bytes", "upper", "digits", "punctuation", "symbols", "pipes", "high_bytes", "word_length", "long_words",
            "distinct_words", "distinct_runs", "capital_words", "end_marks", "line_length", "packed"]


def text_features(texts: pd.Series) -> np.ndarray:
    """One row of FEATURES per text, all of them shares or means, so that length alone says little."""
    out = np.zeros((len(texts), len(FEATURES)), np.float32)
    for row, text in zip(out, texts):
        data = (text or "").encode("utf-8", "replace")
        if not data.strip():
            continue
        n = len(data)
        seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        words = data.split()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        runs = list(zip(words, words[1:]))
        row[:] = (
            np.log1p(n), seen[65:91].sum() / n, seen[48:58].sum() / n, seen[[33, 44, 46, 58, 59, 63]].sum() / n,
            seen[[35, 36, 37, 38, 42, 43, 60, 61, 62, 64, 94, 95, 126]].sum() / n, seen[124] / n, seen[128:].sum() / n,
            lengths.mean(), (lengths > 12).mean(), len(set(words)) / len(words), len(set(runs)) / max(1, len(runs)),
            sum(map(bytes.istitle, words)) / len(words), seen[[33, 46, 63]].sum() / len(words), n / (seen[10] + 1),
            len(compress(data, 1)) / n,
        )
    return out


@dataclass
class AdditiveModel:
    """Look-up tables over binned features; ``pair_tables`` are over two features' coarser bins."""

    cuts: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, i], "right") for i, c in enumerate(self.cuts)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        b = self.bins(x)
        total = self.base + sum(t[b[:, i]] for i, t in enumerate(self.tables))
        total = total + sum(t[b[:, i] // 4, b[:, j] // 4] for (i, j), t in zip(self.pairs, self.pair_tables))
        return 1 / (1 + np.exp(-total))


def _step(codes: np.ndarray, size: int, gradient: np.ndarray, weight: np.ndarray, leaves: int) -> tuple[np.ndarray, float]:
    """A Newton step per bin of a tree with few leaves, and its gain.

    The tree splits the bins, in order, where the gain is largest.
    """
    g, h = np.bincount(codes, gradient, size), np.bincount(codes, weight, size)
    edges = [0, size]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
                all_g, all_h = g[a:b].sum(), h[a:b].sum()
                gains = (left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1))
                at = int(np.argmax(gains))
                best = max(best, (float(gains[at]), a + at + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        edges = sorted([*edges, best[1]])
    out, gain = np.zeros(size), 0.0
    for a, b in zip(edges, edges[1:]):
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
        gain += g[a:b].sum() ** 2 / (h[a:b].sum() + 1)
    return out, gain


def fit_additive_model(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, n_pairs: int = 8) -> AdditiveModel:
    """Fit the tables on binary labels; without rows every score is one half."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1])) if len(x) else np.empty(0) for c in x.T]
    share = (y.sum() + 0.5) / (len(y) + 1)
    sizes = [len(c) + 1 for c in cuts]
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [np.zeros(n) for n in sizes], [], [])
    if not len(x):
        return model
    b, total = model.bins(x), np.full(len(y), model.base)

    def boost(codes: np.ndarray, table: np.ndarray, leaves: int) -> None:
        p = 1 / (1 + np.exp(-total))
        step = rate * _step(codes, table.size, y - p, p * (1 - p), leaves)[0]
        table += step.reshape(table.shape)
        total[:] += step[codes]

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            boost(b[:, i], table, 3)
    p = 1 / (1 + np.exp(-total))
    shapes = [-(-n // 4) for n in sizes]
    codes = {(i, j): b[:, i] // 4 * shapes[j] + b[:, j] // 4 for i, j in combinations(range(len(cuts)), 2)}
    gains = {k: _step(c, shapes[k[0]] * shapes[k[1]], y - p, p * (1 - p), 4)[1] for k, c in codes.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pair_tables = [np.zeros((shapes[i], shapes[j])) for i, j in model.pairs]
    for _ in range(rounds // 3):
        for pair, table in zip(model.pairs, model.pair_tables):
            boost(codes[pair], table.reshape(-1), 4)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                        max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Learn from at most ``max_rows`` labelled documents, chosen by a hash of their key.

    The bound keeps the chosen keys and the feature rows that reach the driver small; texts
    don't. Rows with a NULL key or label are left out.
    """
    chosen = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("key"), "key", "label").limit(max_rows)

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_features(texts)), dtype=object)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").select(
        "key", "label", features("text").alias("features")).toPandas().sort_values("key")
    x = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)), np.float32)
    return fit_additive_model(x, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", out: str = "score") -> DataFrame:
    """Adds ``out``, the probability that a text has label 1; NULL scores as an empty text.

    Other columns and all rows stay; a column named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(shared.value.score(text_features(part)))

    return docs.withColumn(out, scored(F.col(text)))
