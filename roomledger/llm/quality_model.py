"""A quality classifier: regularised quadratic discriminant analysis on statistics of a text.

Each class is a normal distribution over a few transformed shares and lengths.  A class's covariance is shrunk
towards that of both classes and then towards a sphere, so that it stays well conditioned with few labels.  The
score is the probability of the good class, from the difference of the two log densities; with the Cholesky factors
inverted once, a text costs one small matrix product per class.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.scratch import Scratch
from roomledger.llm.text_stats import COUNTS, counts
from roomledger.llm.words import texts

TO_POOLED, TO_SPHERE = 0.1, 0.01
#: Shares that enter as square roots, which spreads out the small values where ordinary texts differ.
SHARES = (("n_symbols", "n_words"), ("n_marks", "word_chars"), ("n_mark_runs", "n_words"), ("n_lone_marks", "n_words"),
          ("n_capitals", "n_letters"), ("n_stutters", "n_words"), ("n_repeat_words", "n_words"))
N_FEATURES = len(SHARES) + 2


def features(rows: np.ndarray) -> np.ndarray:
    """Features of texts from their counts, one row each; an empty text has zeros."""
    of = dict(zip(COUNTS, rows.T.astype(float), strict=True))
    shares = [np.sqrt(np.minimum(1, of[a] / np.maximum(of[b], 1))) for a, b in SHARES]
    return np.stack([*shares, np.log1p(of["n_words"]) / 10, np.log1p(of["word_chars"] / np.maximum(of["n_words"], 1)) / 3], axis=1)


def _all_features(column: pa.Array) -> pa.Array:
    rows = np.array([counts(text) for text in texts(column)], np.int64).reshape(-1, len(COUNTS))
    return pa.array(list(features(rows)), pa.list_(pa.float64()))


def text_features(text: Column) -> Column:
    return F.arrow_udf(_all_features, "array<double>")(text.cast("string"))


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class (bad, good): mean, inverted Cholesky factor, and log prior minus the log root of the determinant."""
    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of the good class for each row of features."""
        far = [((x - m) @ f.T) for m, f in zip(self.means, self.factors, strict=True)]
        bad, good = (o - (z * z).sum(axis=1) / 2 for o, z in zip(self.offsets, far, strict=True))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))

    def score(self, column: Column) -> Column:
        """The probability as a column expression over a column of features."""
        def scored(x: pa.Array) -> pa.Array:
            return pa.array(self.probability(x.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)))
        return F.arrow_udf(scored, "double")(column)


def fit(labelled: DataFrame) -> QuadraticDiscriminant:
    """The model of ``labelled(features, quality)``, quality 1 for good and 0 for bad; other labels are ignored.

    One aggregation sums each class's features and their products over all rows.  A class without labels gets the
    other's distribution, and without any labels every text scores 0.5.
    """
    pairs = list(combinations_with_replacement(range(N_FEATURES), 2))
    x = F.col("features")
    found = (labelled.where("quality in (0, 1)").groupBy("quality")
             .agg(F.count("*").alias("n"), F.array(*[F.sum(x[i]) for i in range(N_FEATURES)]).alias("sums"),
                  F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect())
    n, means, covariances = np.zeros(2), np.zeros((2, N_FEATURES)), np.zeros((2, N_FEATURES, N_FEATURES))
    for row in found:
        n[row.quality], means[row.quality] = row.n, np.array(row.sums) / row.n
        for (i, j), product in zip(pairs, row.products, strict=True):
            covariances[row.quality, i, j] = covariances[row.quality, j, i] = product / row.n
        covariances[row.quality] -= np.outer(means[row.quality], means[row.quality])
    if not n.all():
        means[:], covariances[:] = means[n.argmax()], covariances[n.argmax()]
    pooled = np.tensordot(n, covariances, 1) / max(n.sum(), 1)
    factors, offsets = [], []
    for k in range(2):
        shrunk = (1 - TO_POOLED) * covariances[k] + TO_POOLED * pooled
        shrunk = (1 - TO_SPHERE) * shrunk + TO_SPHERE * max(np.trace(shrunk) / N_FEATURES, 1e-6) * np.eye(N_FEATURES)
        factor = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(factor))
        offsets.append(np.log((n[k] + 1) / (n.sum() + 2)) - np.log(np.diag(factor)).sum())
    return QuadraticDiscriminant(means, np.array(factors), np.array(offsets))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, which no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _fit_on(featured: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    labels = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    return fit(featured.select("doc_id", "features").join(labels, "doc_id"))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``documents(doc_id, text, ...)``.

    The model learns from the rows of ``labels(doc_id, quality, ...)`` that are not held out.  Null and empty texts are
    scored like any other.  A row without doc_id is scored and never learnt from.
    """
    featured = Scratch(documents.sparkSession, "quality-model").write(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_features(F.col("text")).alias("features")), "features")
    scored = featured.select("doc_id", _fit_on(featured, labels).score(F.col("features")).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def well_written(documents: DataFrame, examples: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows and columns of ``documents`` that score 0.5 or more, by a model of the labelled ``examples``."""
    known = examples.select("doc_id", "text").join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    model = _fit_on(known.select("doc_id", text_features(F.col("text")).alias("features")), labels)
    scored = documents.select(F.struct("*").alias("document"), text_features(F.col("text")).alias("features"))
    return scored.where(model.score(F.col("features")) >= 0.5).select("document.*")
