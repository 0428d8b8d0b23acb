"""A fastText-style quality classifier over learned subword embeddings (Joulin et al., 2016).

Words, word bigrams and within-word character n-grams are hashed into a shared embedding table.
Documents are classified by a softmax layer over their mean embedding. The embeddings and output
layer are trained with stochastic gradient descent, and scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.llm.hashing import (
    BASE,
    WordSpans,
    hash_to_buckets,
    ngram_hashes,
    split_passages,
)
from tillhouse.llm.samples import sample_labelled
from tillhouse.llm.tasks import make_text_udf

BUCKET_BITS = 18
NGRAM_SIZES = (3, 4)


def feature_rows(text: str) -> np.ndarray:
    """Return the embedding row index of each feature. Even empty text has one feature."""
    words = WordSpans(f" {text} ", r"\S")
    hashes = words.hashes()
    # All repeated-word bigrams share one feature, so repetition is learned once for all words.
    bigrams = np.where(hashes[:-1] == hashes[1:], BASE, hashes[:-1] * BASE + hashes[1:])
    indices = [
        np.zeros(1, np.int64),
        hash_to_buckets(hashes, BUCKET_BITS, 1),
        hash_to_buckets(bigrams, BUCKET_BITS, 2),
    ]
    ngrams = ngram_hashes(words.points * words.inside, max(NGRAM_SIZES))
    for size in NGRAM_SIZES:
        count = len(ngrams[size - 1])
        in_word = np.all(
            [words.inside[i : i + count] for i in range(1, size - 1)], axis=0
        )
        indices.append(hash_to_buckets(ngrams[size - 1][in_word], BUCKET_BITS, size))
    return np.concatenate(indices)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


@dataclass(frozen=True)
class QualityModel:
    """Per-feature logits and the output bias.

    The output layer commutes with mean pooling, so it is premultiplied into the embeddings.
    """

    logits: np.ndarray
    bias: np.ndarray

    def score(self, text: str) -> float:
        """Return the probability of label 1, or 0 for empty or whitespace-only text."""
        if not text or text.isspace():
            return 0.0
        total, count = np.zeros(2), 0
        for indices in map(feature_rows, split_passages(text)):
            total += self.logits.take(indices, axis=1).sum(axis=1, dtype=np.float64)
            count += len(indices)
        return float(_softmax(total / count + self.bias)[1])


def _bag_of_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    features = [
        feature_rows(passage).astype(np.int32) for passage in split_passages(text)
    ]
    indices, counts = np.unique(np.concatenate(features), return_counts=True)
    return indices, (counts / counts.sum()).astype(np.float32)


def _train_sgd(
    texts: Sequence[str],
    labels: Sequence[int],
    dimensions: int,
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Train on one text per step, alternating classes and decaying the learning rate to zero."""
    rng = np.random.default_rng(0)
    bags = [
        [_bag_of_ngrams(t) for t, label in zip(texts, labels) if label == class_id]
        for class_id in (0, 1)
    ]
    embeddings = (
        rng.random((1 << BUCKET_BITS, dimensions), np.float32) - 0.5
    ) / dimensions
    output_layer = rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32)
    for step in range(steps):
        label = step % 2
        indices, weights = bags[label][rng.integers(len(bags[label]))]
        vectors = embeddings.take(indices, axis=0)
        mean = weights @ vectors
        error = _softmax(output_layer @ mean)
        error[label] -= 1
        error *= learning_rate * (1 - step / steps)
        # Normalize so the update to the mean embedding is independent of the feature count.
        embeddings[indices] = vectors - np.outer(
            weights / (weights @ weights), error @ output_layer
        )
        output_layer -= np.outer(error, mean)
    return output_layer @ embeddings.T


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 3_000,
    max_bytes: int = 12_000_000,
    dimensions: int = 8,
    steps: int = 10_000,
    learning_rate: float = 0.1,
) -> QualityModel:
    """Train on up to `max_docs` untruncated labelled texts totalling at most `max_bytes`.

    `labels` has `doc_id` and a `label` of 0 or 1; other rows are ignored. Both classes are sampled
    evenly, and the bias restores the class priors. If either class is missing from the sample, the
    model predicts the smoothed prior of label 1, which is 0.5 when there are no labels.
    """
    sample = sample_labelled(docs, labels.where("label IN (0, 1)"), max_docs, max_bytes)
    bias = np.log([sample.population.get(label, 0) + 1.0 for label in (0, 1)])
    if len(set(sample.labels)) < 2:
        return QualityModel(np.zeros((2, 1 << BUCKET_BITS), np.float32), bias)
    return QualityModel(
        _train_sgd(sample.texts, sample.labels, dimensions, steps, learning_rate), bias
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability that the full `text` is high quality.

    Null, empty or blank text scores 0, and identical texts get identical scores. All rows are
    preserved, including duplicates, and an existing `score` column is overwritten.
    """
    return docs.withColumn(
        "score", make_text_udf(docs.sparkSession, model.score, "double")("text")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Filter to rows whose `score_quality` score is at least `min_score`, adding no columns."""
    return docs.where(
        make_text_udf(docs.sparkSession, model.score, "double")("text") >= min_score
    )
