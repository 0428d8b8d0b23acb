"""Nearest-centroid language identification with several TF-IDF centroids per language.

Each text is represented as a unit vector over hashed character n-grams. The training texts of each
language are clustered so that different scripts and registers get their own centroids. A text is
assigned to the centroid with the highest cosine similarity, and is rejected if that similarity is
too low compared with training texts of a similar length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.clustering import kmeans
from tillhouse.llm.hashing import (
    LETTER,
    hash_to_buckets,
    character_class,
    to_code_points,
    lower_case,
    ngram_hashes,
    split_passages,
)
from tillhouse.llm.samples import sample_labelled
from tillhouse.llm.tasks import (
    make_text_udf,
    sanitize_text,
    ship_library,
    slice_by_bytes,
)

UNDETERMINED = "und"
BUCKET_BITS = 14
MAX_NGRAM_SIZE = 3

SparseVector = tuple[np.ndarray, np.ndarray]


def _count_passage_ngrams(text: str) -> np.ndarray:
    code_points = to_code_points(f" {lower_case(text)} ")
    if not character_class(LETTER).take(code_points).any():
        return np.zeros(1 << BUCKET_BITS, np.int64)
    in_word = character_class(r"[\p{L}\p{M}]").take(code_points)
    # Collapse each run of non-word characters into a single space.
    symbols = np.where(in_word, code_points, ord(" "))[
        in_word | np.append(True, in_word[:-1])
    ]
    ngrams = enumerate(ngram_hashes(symbols, MAX_NGRAM_SIZE))
    buckets = np.concatenate(
        [hash_to_buckets(hashes, BUCKET_BITS, family) for family, hashes in ngrams]
    )
    return np.bincount(buckets, minlength=1 << BUCKET_BITS)


def count_ngrams(text: str) -> np.ndarray:
    """Count the n-grams in each hash bucket. All counts are zero if the text has no letters."""
    return reduce(np.add, map(_count_passage_ngrams, split_passages(text)))


def _compute_tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    counts = count_ngrams(text)
    indices = np.flatnonzero(counts > 0)
    weights = (1 + np.log(counts[indices], dtype=np.float32)) * idf[indices]
    return indices, weights / (np.linalg.norm(weights) or 1)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length centroids (one per column), their languages and the rejection thresholds.

    `least_cosines[k]` is the minimum cosine similarity for a text whose distinct n-gram count has
    bit length k.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    least_cosines: np.ndarray

    def identify(self, text: str) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity and whether the match is rejected."""
        indices, weights = _compute_tfidf_vector(text, self.idf)
        if not len(indices) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = weights @ self.centroids.take(indices, axis=0)
        cosine = min(float(cosines.max()), 1.0)
        rejected = cosine < self.least_cosines[len(indices).bit_length()]
        return self.languages[cosines.argmax()], cosine, bool(rejected)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's documents per bucket. An extra bucket holds the total document count."""
    counts = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for texts in slice_by_bytes(batch["text"]):
            for text in texts.to_pylist():
                counts[:-1] += count_ngrams(text) > 0
    buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": buckets, "texts": counts[buckets]})


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each bucket over the whole `text` column."""
    ship_library(docs.sparkSession)
    texts = docs.select(sanitize_text("text").alias("text"))
    partition_counts = texts.mapInArrow(
        _count_document_frequencies, "bucket long, texts long"
    )
    counts = np.zeros((1 << BUCKET_BITS) + 1)
    for bucket, count in partition_counts.groupBy("bucket").sum("texts").collect():
        counts[bucket] = count
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _fit_centroids(vectors: Sequence[SparseVector], num_centroids: int) -> np.ndarray:
    active_buckets = np.unique(np.concatenate([indices for indices, _ in vectors]))
    points = np.zeros((len(vectors), len(active_buckets)), np.float32)
    for point, (indices, weights) in zip(points, vectors):
        point[active_buckets.searchsorted(indices)] = weights
    means = kmeans(points, num_centroids)
    centroids = np.zeros((len(means), 1 << BUCKET_BITS), np.float32)
    centroids[:, active_buckets] = means / np.linalg.norm(means, axis=1, keepdims=True)
    return centroids


def _compute_median_cosines(
    vectors: Sequence[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    """Compute the median cosine similarity to the nearest centroid for each training text size.

    Texts are binned by size because short texts score low against every centroid.
    """
    size_bins = np.array([len(indices).bit_length() for indices, _ in vectors])
    cosines = np.array(
        [(weights @ centroids[indices]).max() for indices, weights in vectors]
    )
    unique_bins = np.unique(size_bins)
    medians = [np.median(cosines[size_bins == size_bin]) for size_bin in unique_bins]
    return np.interp(
        2.0 ** np.arange(BUCKET_BITS + 2), [0, *2.0**unique_bins], [0, *medians]
    )


def fit_languages(
    docs: DataFrame,
    centroids_each: int = 4,
    tolerance: float = 0.5,
    max_docs: int = 2_000,
    max_bytes: int = 12_000_000,
) -> LanguageModel:
    """Fit a model on the rows (`doc_id`, `text`, `lang`) with a non-null `lang`.

    Document frequencies use all labelled rows. Centroids are fitted on a sample of at most
    `max_docs` untruncated texts totalling at most `max_bytes`. The model rejects a text whose
    cosine similarity is below `1 - tolerance` times the median for its size. With no training
    data, it labels every text `und`.
    """
    labelled = docs.select("doc_id", "text", F.col("lang").alias("label")).dropna(
        subset="label"
    )
    idf = compute_idf(labelled)
    sample = sample_labelled(labelled, labelled, max_docs, max_bytes)
    examples: dict[str, list[SparseVector]] = {}
    for text, language in zip(sample.texts, sample.labels):
        if len((vector := _compute_tfidf_vector(text, idf))[0]):
            examples.setdefault(language, []).append(vector)
    clusters = {
        lang: _fit_centroids(examples[lang], centroids_each)
        for lang in sorted(examples)
    }
    languages = [lang for lang, rows in clusters.items() for _ in rows]
    centroids = np.vstack(
        [np.empty((0, len(idf)), np.float32), *clusters.values()]
    ).T.copy()
    medians = _compute_median_cosines(
        [v for vectors in examples.values() for v in vectors], centroids
    )
    return LanguageModel(idf, centroids, languages, (1 - tolerance) * medians)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a `language` struct (`nearest`, `cosine`, `rejected`) predicted from the full `text`.

    Null texts and texts without letters are labelled `und` with cosine 0 and rejected. Ties go to
    the language that sorts first. All rows are kept, including duplicates, and any existing
    `language` column is replaced.
    """
    schema = "struct<nearest:string, cosine:double, rejected:boolean>"
    return docs.withColumn(
        "language", make_text_udf(docs.sparkSession, model.identify, schema)("text")
    )
