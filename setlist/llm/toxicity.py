"""Toxicity scores from two class-conditional Kneser-Ney models.

One model describes toxic texts, the other ordinary ones. Both spell words byte by byte: an event is
the next byte after those read so far, so inflected or misspelt forms of an expression share the
evidence of its stem. As in Kneser-Ney smoothing, an event counts the distinct word pairs it occurs in
(copies of a text add nothing), a fixed amount is discounted from every count, and the freed mass goes
to a backoff distribution. That distribution is shared: it is estimated from both classes together, so
where evidence is thin both models agree and the log-likelihood ratio is near zero.

A text has two features. The first compares its log-likelihoods under both models, divided by its
number of words. One insult in a long text hardly moves that mean, so the second adds up only the words
whose own ratio passes ``evidence``. A logistic fit turns both into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.samples import labelled_sample
from setlist.llm.words import byte_hashes, slices

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PIECE = 24  # bytes; longer words, as in scripts without spaces, are read in pieces of this size


@dataclass(frozen=True)
class ToxicityModel:
    """``stems``: hashes of the known starts of words, ascending; ``ratios``: log-likelihood ratio of a
    word that leaves the known stems there; ``unknown``: that of a word whose first byte is new;
    ``weights``: of the two features and the constant."""

    stems: np.ndarray
    ratios: np.ndarray
    unknown: float
    evidence: float
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def features(self, column: pa.Array) -> np.ndarray:
        """``[text, 2]``: mean log-likelihood ratio, and the share of telling words on a log scale.
        Both are 0 for a text without words."""
        n = len(column)
        sums, telling, sizes = np.zeros(n), np.zeros(n), np.zeros(n)
        for starts, ends, texts, hashes in byte_hashes(column):
            pieces = -(-(ends - starts) // PIECE)
            place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts, ends, texts = np.repeat(starts, pieces) + PIECE * place, np.repeat(ends, pieces), np.repeat(texts, pieces)
            ratios = np.full(len(starts), self.unknown)
            alive = np.arange(len(starts) if len(self.stems) else 0)
            for length in range(1, PIECE + 1):  # a start is only known if all shorter ones are
                alive = alive[ends[alive] - starts[alive] >= length]
                if not len(alive):
                    break
                keys = hashes(starts[alive], starts[alive] + length)
                at = np.minimum(np.searchsorted(self.stems, keys), len(self.stems) - 1)
                hit = self.stems[at] == keys
                alive = alive[hit]
                ratios[alive] = self.ratios[at[hit]]
            sums += np.bincount(texts, ratios, n)
            telling += np.bincount(texts, np.where(ratios > self.evidence, ratios, 0), n)
            sizes += np.bincount(texts, minlength=n)
        sizes = np.maximum(sizes, 1)
        return np.stack([sums / sizes, np.log1p(1000 * telling / sizes)], 1)

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(column) @ self.weights[:2] + self.weights[2])))


def _stem_counts(texts: DataFrame, discount: float) -> pa.Table:
    """``stem, ordinary, toxic``: distinct word pairs by the first bytes of their second word, for stems
    with evidence left after the discount. Bounded by the sample ``texts``."""
    words = F.filter(F.split(F.translate("text", UPPER, LOWER), "[ \\t-\\r]+"), lambda w: w != "")
    pairs = (
        texts.select("label", words.alias("words"))
        .select("label", F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), F.col("words")).alias("before"), F.col("words").alias("word"))).alias("pair"))
        .where("pair.word IS NOT NULL")
        .select("label", F.xxhash64("pair.before").alias("before"), F.col("pair.word").cast("binary").alias("word"))
        .distinct()
        .groupBy("word")
        .agg(F.count_if(F.col("label") == 0).alias("ordinary"), F.count_if(F.col("label") == 1).alias("toxic"))
    )
    starts = F.sequence(F.lit(1), F.octet_length("word"), F.lit(PIECE))
    pieces = pairs.select("ordinary", "toxic", F.explode(F.transform(starts, lambda at: F.substring("word", at, F.lit(PIECE)))).alias("piece"))
    lengths = F.sequence(F.lit(0), F.octet_length("piece"))
    return (
        pieces.groupBy("piece").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .select("ordinary", "toxic", F.explode(F.transform(lengths, lambda n: F.substring("piece", F.lit(1), n))).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .where(F.col("ordinary") + F.col("toxic") > discount)
        .toArrow()
    )


def stem_ratios(counts: pa.Table, backoff: float, discount: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Hashes of the known stems, ascending; the log-likelihood ratio of the words that leave the known
    stems at each; and that of words whose first byte is new.

    ``counts`` as from :func:`_stem_counts`. Bytes that lead out of the known stems, and the end of the
    word, count as one event. Stems are told apart by their hashes, so there is no Python object for each.
    """
    if not counts.num_rows:
        return np.zeros(0, np.uint64), np.zeros(0), 0.0
    size = pc.binary_length(counts["stem"]).to_numpy()
    order = np.argsort(size, kind="stable")  # the empty stem comes first
    size, ordinary, toxic = size[order], *(counts[name].to_numpy()[order].astype(float) for name in ("ordinary", "toxic"))
    pairs = [(hashes(starts, ends), hashes(starts, ends - 1)) for starts, ends, _, hashes in byte_hashes(counts["stem"].take(pa.array(order)))]
    root = np.zeros(1, np.uint64)  # hash of no bytes
    keys, shorter = (np.concatenate([root, *(pair[k] for pair in pairs)]) for k in (0, 1))
    ascending = np.argsort(keys)
    above = ascending[np.searchsorted(keys, shorter, sorter=ascending)]

    def ratio(ordinary, toxic, all_ordinary, all_toxic):
        shared = (backoff + discount) * (ordinary + toxic + 0.1) / (all_ordinary + all_toxic + 1)
        return np.log((np.maximum(toxic - discount, 0) + shared) / (all_toxic + backoff)) - np.log(
            (np.maximum(ordinary - discount, 0) + shared) / (all_ordinary + backoff)
        )

    own = np.where(size > 0, ratio(ordinary, toxic, ordinary[above], toxic[above]), 0)
    for length in range(1, int(size.max()) + 1):
        here = size == length
        own[here] += own[above[here]]
    left = [x - np.bincount(above[1:], x[1:], len(x)) for x in (ordinary, toxic)]
    ratios = own + np.where(size < PIECE, ratio(*left, ordinary, toxic), 0)
    known = ascending[ascending > 0]
    return keys[known], ratios[known], float(ratios[0])


def learn(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    most_documents: int = 20_000,
    discount: float = 2.0,
    backoff: float = 30.0,
    evidence: float = 2.2,
) -> ToxicityModel:
    """Fit the model on at most ``most_documents`` labelled documents (label 1: toxic).

    The counts come from Spark jobs over that sample; the driver receives the stems with
    evidence, whose number the sample bounds. Without toxic or without ordinary texts the model
    gives every text the share of toxic labels.
    """
    sample = labelled_sample(documents, labels, label, most_documents)
    aside = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    model, partial = (_fit_stems(rows, discount, backoff, evidence) for rows in (sample, sample.where(~aside)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mean, telling = partial.features(batch.column("text"))[:, 0], model.features(batch.column("text"))[:, 1]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(mean), pa.array(telling)], ["label", "mean", "telling"])

    # A model's mean ratio is too good on texts it was learned from, so its weight comes from texts set aside.
    seen = sample.where(aside).select("text", "label").mapInArrow(features, "label int, mean double, telling double").toPandas()
    weights = fit_logistic(seen[["mean", "telling"]].to_numpy(), (seen["label"] > 0).to_numpy(float))
    return replace(model, weights=weights)


def _fit_stems(sample: DataFrame, discount: float, backoff: float, evidence: float) -> ToxicityModel:
    """The two compared models, not yet with weights."""
    stems, ratios, unknown = stem_ratios(_stem_counts(sample, discount), backoff, discount)
    return ToxicityModel(stems, ratios, unknown, evidence)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-5, steps: int = 50) -> tuple[float, ...]:
    """Weights of the columns of ``x`` and the constant of a logistic fit by Newton's method; all 0 without rows."""
    both, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(steps if len(x) else 0):
        p = 1 / (1 + np.exp(-both @ w))
        curve = (both * (p * (1 - p))[:, None]).T @ both + penalty * len(x) * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, both.T @ (y - p) - penalty * len(x) * w), -5, 5)
    return tuple(w.tolist())


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every document: the probability that its text is toxic.

    Whole texts are scored. A null, empty or blank text has no words to compare and gets the
    score of such texts. Further columns of ``documents`` are not read; repeated rows give repeated results.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = known.value.scores(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
