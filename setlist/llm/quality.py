"""Quality grades by ordinal cumulative-link regression on hashed text features.

The model has one weight per feature, shared by all grades, and ordered thresholds:
``P(grade > k) = sigmoid(weights . features - threshold_k)``. From these follow the expected grade
and the tail probability of reaching a wanted grade, which selects documents.

Features are the square-rooted shares of the text's byte trigrams, hashed into ``buckets`` places,
and the share of words that repeat the word before them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.samples import labelled_sample
from setlist.llm.words import slices, text_bytes, word_hashes

_ROWS = 1000  # texts whose features are held at a time


@dataclass(frozen=True)
class QualityModel:
    """``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """``P(grade > grades[k])`` for every row and threshold."""
        return _sigmoid((features @ self.weights.astype(features.dtype))[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_features(column: pa.Array, buckets: int) -> np.ndarray:
    """One row per text, ``buckets + 1`` columns. A null or empty text has only zeros."""
    data, offsets = text_bytes(column)
    n, shift = len(column), np.uint32(32 - buckets.bit_length() + 1)
    padded = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    codes = (padded[:-2] | padded[1:-1] << np.uint32(8) | padded[2:] << np.uint32(16)) * np.uint32(0x9E3779B1) >> shift
    texts = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    inside = np.arange(len(data)) + 2 < offsets[1:][texts]  # a trigram ends within its text
    counts = np.bincount(texts[inside] * buckets + codes[inside], minlength=n * buckets).reshape(n, buckets)
    features = np.zeros((n, buckets + 1), np.float32)
    features[:, :buckets] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    words, starts = word_hashes(column)
    if len(words) > 1:
        owner = np.repeat(np.arange(n), np.diff(starts))
        again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        features[:, buckets] = np.sqrt(np.bincount(owner[1:][again], minlength=n) / np.maximum(np.diff(starts), 1))
    return features


def fit(features: np.ndarray, grades: np.ndarray, steps: int = 200, penalty: float = 1e-5) -> QualityModel:
    """Maximum likelihood by full-batch gradient steps (Adam). Thresholds stay ordered because each
    is the one before plus an exponential. With fewer than two grades every tail is constant."""
    levels = np.unique(grades)
    cuts = len(levels) - 1
    width = features.shape[1]
    if cuts < 1:
        return QualityModel(np.zeros(width), np.zeros(0), levels)
    above = (grades[:, None] > levels[None, :-1]).astype(float)
    start = -np.log((above.mean(0) + 1e-3) / (1 - above.mean(0) + 1e-3))
    free = np.concatenate([np.zeros(width), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    first, second = np.zeros_like(free), np.zeros_like(free)
    index = np.searchsorted(levels, grades)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        gaps = np.exp(free[width + 1 :])
        thresholds = free[width] + np.concatenate([[0.0], np.cumsum(gaps)])
        tail = np.concatenate([np.ones((len(rows), 1)), _sigmoid((features @ free[:width].astype(features.dtype))[:, None] - thresholds), np.zeros((len(rows), 1))], 1)
        chance = np.maximum(tail[rows, index] - tail[rows, index + 1], 1e-9)
        slope = tail * (1 - tail)
        by_score = (slope[rows, index] - slope[rows, index + 1]) / chance  # of the log-likelihood
        by_cut = np.zeros((len(rows), cuts + 2))
        by_cut[rows, index] -= slope[rows, index] / chance
        by_cut[rows, index + 1] += slope[rows, index + 1] / chance
        cut = by_cut[:, 1:-1].mean(0)
        later = np.cumsum(cut[::-1])[::-1]
        gradient = -np.concatenate([by_score.astype(features.dtype) @ features / len(rows) - penalty * free[:width], later[:1], later[1:] * gaps])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        free = free - 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    thresholds = free[width] + np.concatenate([[0.0], np.cumsum(np.exp(free[width + 1 :]))])
    return QualityModel(free[:width], thresholds, levels)


def learn(documents: DataFrame, labels: DataFrame, label: str = "quality", most_documents: int = 5_000, buckets: int = 2048) -> QualityModel:
    """Fit on at most ``most_documents`` rated documents. Spark computes their features; the driver
    receives ``most_documents * buckets`` numbers at most. ``buckets`` is a power of two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", most_rows=_ROWS):
                rows = text_features(part.column("text"), buckets).astype(np.float16)
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "features"])

    sample = labelled_sample(documents, labels, label, most_documents).select("text", "label")
    seen = sample.mapInArrow(run, "label int, features binary").toPandas()
    if not len(seen):
        return QualityModel(np.zeros(buckets + 1), np.zeros(0), np.zeros(1))
    features = np.frombuffer(b"".join(seen["features"]), np.float16).reshape(len(seen), -1).astype(np.float32)
    return fit(features, seen["label"].to_numpy())


def grade(documents: DataFrame, model: QualityModel, wanted: int = 1) -> DataFrame:
    """``(doc_id, expected_grade, tail_probability)`` for every document, whole texts read.

    ``tail_probability`` is the chance of grade ``wanted`` or better. Null and empty texts are graded
    by the thresholds alone. Further columns are not read; repeated rows give repeated results.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = known.value
        for batch in batches:
            for part in slices(batch, "text", most_rows=_ROWS):
                tails = m.tails(text_features(part.column("text"), len(m.weights) - 1))
                expected = m.grades[0] + tails @ np.diff(m.grades)
                below = int(np.searchsorted(m.grades, wanted))  # grades under the wanted one
                if below == 0:
                    tail = np.ones(part.num_rows)
                else:
                    tail = tails[:, below - 1] if below <= tails.shape[1] else np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(expected, pa.float64()), pa.array(tail, pa.float64())],
                    ["doc_id", "expected_grade", "tail_probability"],
                )

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, expected_grade double, tail_probability double")


def keep_good(documents: DataFrame, model: QualityModel, wanted: int = 1, least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose chance of grade ``wanted`` or better reaches
    ``least``. The decision is made row by row next to the scan, so nothing is shuffled."""
    known = documents.sparkSession.sparkContext.broadcast(model)
    below = int(np.searchsorted(model.grades, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = known.value
        for batch in batches:
            for part in slices(batch, "text", most_rows=_ROWS):
                tails = m.tails(text_features(part.column("text"), len(m.weights) - 1))
                if below:
                    tail = tails[:, below - 1] if below <= tails.shape[1] else np.zeros(part.num_rows)
                    part = part.filter(pa.array(tail >= least))
                yield part

    return documents.mapInArrow(run, documents.schema)
