"""Quality scores learned from preference pairs (Bradley-Terry model).

A document's strength is a weighted sum of features of its text. The weights
are those that best explain which document of a pair is preferred: logistic
loss on the difference of the two documents' features. The strength at a
quantile of the training scores becomes the decision threshold, and a logistic
curve through it turns strengths into scores between 0 and 1.

Features are built-in expressions, so scoring is one pass over the texts. Null
and empty texts have feature values too (all zero) and get a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclean.llm.rules import repeated_lines, repeated_words, symbol_count
from sparkclean.llm.text import share_of, word_count, words
from sparkclean.session import new_run_dir

#: Most labelled rows that are used for training, and the number of preference pairs drawn from them.
TRAIN_ROWS = 20_000
PAIRS = 50_000
#: The score that a document at the decision threshold gets.
THRESHOLD = 0.3


def features(text: Column) -> list[Column]:
    """What a document is judged by: symbols, capitals, exclamation marks, repetition and length."""
    t = F.coalesce(text, F.lit(""))
    n = F.greatest(word_count(t), F.lit(1))
    marks = F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit("")))
    return [
        F.least(symbol_count(t) / n, F.lit(1.0)),
        share_of(t, r"\p{Lu}"),
        F.least(marks / n, F.lit(1.0)),
        F.least(repeated_words(words(t)) / n, F.lit(1.0)),
        F.least(F.log1p(word_count(t).cast("double")), F.lit(5.0)),
        F.least(repeated_lines(t) / F.size(F.split(t, "\n")), F.lit(1.0)),
    ]


@dataclass(frozen=True)
class Ranking:
    """Weights per feature, and the strength that scores exactly ``THRESHOLD``."""

    weights: tuple[float, ...]
    cut: float

    def score(self, values: Column) -> Column:
        """Score between 0 and 1 of an array of feature values; higher means more likely preferred."""
        strength = sum((F.get(values, F.lit(i)) * w for i, w in enumerate(self.weights)), F.lit(-self.cut))
        return 1 / (1 + F.exp(-strength) * (1 / THRESHOLD - 1))


def fit_pairs(preferred: np.ndarray, other: np.ndarray, pairs: int = PAIRS, ridge: float = 1e-3) -> np.ndarray:
    """Weights that minimise the logistic loss of ``preferred`` row beats ``other`` row over random pairs."""
    rng = np.random.default_rng(0)
    x = preferred[rng.integers(len(preferred), size=pairs)] - other[rng.integers(len(other), size=pairs)]
    scale = np.sqrt((x**2).mean(axis=0)) + 1e-9
    x = x / scale
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(np.clip(x @ w, -30, 30)))
        slope = -(x * p[:, None]).mean(axis=0) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w / scale


def fit(rows: np.ndarray, labels: np.ndarray) -> Ranking:
    """A ranking from feature rows and 0/1 labels; without both labels every document scores the threshold."""
    good, bad = rows[labels == 1], rows[labels == 0]
    if not len(good) or not len(bad):
        return Ranking((0.0,) * rows.shape[1], 0.0)
    weights = fit_pairs(good, bad)
    strength = rows @ weights
    cuts = np.quantile(strength, np.linspace(0, 1, 401))
    right = [((strength[labels == 1] >= c).mean() + (strength[labels == 0] < c).mean()) for c in cuts]
    best = np.flatnonzero(np.isclose(right, max(right)))
    return Ranking(tuple(weights.tolist()), float(cuts[best].mean()))


def score_documents(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``labels`` holds (doc_id, quality). One document in five, chosen by a
    checksum of its id, is held out of the training. At most ``train_rows`` labelled
    rows are used, chosen by a hash of the id.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "quality_features")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs.select("doc_id", held_out.alias("held_out"), F.array(*features(F.col("text"))).alias("values")).write.parquet(path)
    table = spark.read.parquet(path)
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
    sample = (
        table.filter(~F.col("held_out"))
        .join(known, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .select("values", "quality")
        .limit(train_rows)
        .collect()
    )
    rows = np.array([r["values"] for r in sample]).reshape(len(sample), len(features(F.lit(""))))
    model = fit(rows, np.array([r["quality"] for r in sample]))
    score = model.score(F.col("values"))
    return table.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
