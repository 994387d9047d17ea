"""A quality classifier from trusted documents and unlabelled web text.

No bad example is needed. The share of good documents in the unlabelled text (the
class prior) is estimated first; then a logistic model minimises the non-negative
risk of positive-unlabelled learning: what the unlabelled text costs as bad, less the
share of it that the good documents among it cause, never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm import textstats
from tasador.llm.textstats import DIGIT, LOWER, NEWLINE, SENTENCE, SYMBOL, UPPER
from tasador.session import scratch


def _features(text: bytes) -> list[float]:
    """Shares that describe a text whatever its length; all zero without a word."""
    words = text.lower().split()
    if not words:
        return [0.0] * 12
    n = len(words)
    kinds = textstats.kind_counts(text)
    letters = max(1, int(kinds[UPPER] + kinds[LOWER]))
    lines = [line for line in text.split(b"\n") if line.strip()]
    triples = list(zip(words, words[1:], words[2:], strict=False))
    return [
        1.0,
        np.log1p(n) / 10,
        kinds[UPPER] / letters,
        min(5.0, kinds[SYMBOL] / n),
        min(5.0, text.count(b"!") / n),
        min(5.0, kinds[DIGIT] / n),
        min(2.0, kinds[SENTENCE] / n),
        min(2.0, len(text) / n / 20),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(set(triples)) / max(1, len(triples)),
        1 - len(set(lines)) / len(lines),
        min(2.0, kinds[NEWLINE] / n * 10),
    ]


def quality_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, features) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_features(t) for t in textstats.text_bytes(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.list_(pa.float64()))],
                                             ["doc_id", "text_hash", "features"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), text_col).mapInArrow(
        run, "doc_id long, text_hash long, features array<double>")


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over standardised features and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that a text is good, 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(_expand(features, self.mean, self.scale) @ self.weights, -30, 30)))


def _expand(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    x = np.clip((features - mean) / scale, -8, 8)
    return np.hstack([np.ones((len(x), 1)), x, x * x / 8])


def _descend(good: np.ndarray, other: np.ndarray, prior: float | None, steps: int, rate: float = 0.1,
             shrink: float = 1e-6) -> np.ndarray:
    """Weights by gradient descent with adaptive steps. Without a prior the unlabelled
    rows count as bad; with one, the non-negative risk is minimised."""
    w, m, v = (np.zeros(good.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        p_good, p_other = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (good, other))
        as_good = good.T @ (p_good - 1) / len(good)
        as_bad, other_bad = good.T @ p_good / len(good), other.T @ p_other / len(other)
        if prior is None:
            slope = as_good + other_bad
        else:
            bad_risk = -np.log1p(-p_other + 1e-12).mean() + prior * np.log1p(-p_good + 1e-12).mean()
            slope = prior * as_good + other_bad - prior * as_bad if bad_risk >= 0 else prior * as_bad - other_bad
        slope = slope + shrink * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope * slope
        w = w - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def estimate_prior(good_scores: np.ndarray, other_scores: np.ndarray) -> float:
    """The share of good rows among the others, from scores that rank good rows high:
    the smallest ratio of the two groups' shares above a threshold, where the sample
    can tell it. Bad rows can only raise the ratio."""
    cuts = np.unique(np.quantile(good_scores, np.linspace(0, 0.99, 200)))
    above_good = 1 - np.searchsorted(np.sort(good_scores), cuts) / len(good_scores)
    above_other = 1 - np.searchsorted(np.sort(other_scores), cuts) / len(other_scores)
    doubt = np.sqrt(np.log(40) / 2) * (len(good_scores) ** -0.5 + len(other_scores) ** -0.5)
    best = int(np.argmin((above_other + doubt) / above_good))
    return float(np.clip(above_other[best] / above_good[best], 0.01, 0.99))


def fit_quality(good: np.ndarray, other: np.ndarray, prior: float | None = None, steps: int = 3000) -> QualityModel:
    """A model from the features of trusted good rows and of unlabelled rows; the class
    prior is estimated unless it is given. Without good or unlabelled rows, every
    text scores one half."""
    if not len(good) or not len(other):
        return QualityModel(np.zeros(12), np.ones(12), np.zeros(25), prior or 0.5)
    both = np.vstack([good, other])
    mean, scale = both.mean(0), both.std(0) + 1e-6
    x_good, x_other = _expand(good, mean, scale), _expand(other, mean, scale)
    if prior is None:
        first = _descend(x_good[::2], x_other[::2], None, steps // 10)  # the other halves are new to it
        prior = estimate_prior(x_good[1::2] @ first, x_other[1::2] @ first) if len(good) > 1 and len(other) > 1 else 0.5
    return QualityModel(mean, scale, _descend(x_good, x_other, prior, steps), prior)


def score_quality(docs: DataFrame, trusted: DataFrame, learn_from: str = "true", max_rows: int = 20_000,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, score) per document; the score from 0 to 1 says how likely the text is
    good. ``trusted`` holds the ids of good documents.

    The model is fitted to ``max_rows`` trusted and as many unlabelled documents at
    most, those whose ids have the smallest hashes; ``learn_from`` is a condition on
    doc_id that both must meet. Every text is read whole, and scored. Null and empty
    texts have all features zero and a score like any other. Only the id and the text
    are used, so other columns may have any names; repeated rows are all returned."""
    spark = docs.sparkSession
    folder = scratch(spark, "quality")
    quality_features(docs, id_col, text_col).write.parquet(folder)
    table = spark.read.parquet(folder)

    def sample(rows: DataFrame) -> np.ndarray:
        taken = rows.where(learn_from).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("features").toArrow()
        return np.array(taken.column(0).to_pylist(), float).reshape(-1, 12)

    trusted = trusted.select(F.col(id_col).cast("long").alias("doc_id"))
    model = fit_quality(sample(table.join(trusted, "doc_id", "left_semi")), sample(table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column(2).flatten().to_numpy().reshape(-1, 12)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(model.score(features))],
                                             ["doc_id", "text_hash", "score"])

    return table.mapInArrow(run, "doc_id long, text_hash long, score double")
