"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word as toxic or non-toxic, and spans come from its forward-backward marginals.
The document score is the maximum sliding-window sum of the marginals, calibrated by logistic
regression. A toxic passage therefore has the same weight regardless of document length.

Training requires word-level labels. When only document-level labels are available,
`mark_toxic_words` derives weak labels from stems that are overrepresented in toxic documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.crf import LinearChainCRF, SequenceBatch, fit_crf
from tillhouse.llm.hashing import (
    BASE,
    WordSpans,
    hash_to_buckets,
    lower_case,
    find_true_runs,
)
from tillhouse.llm.samples import sample_labelled
from tillhouse.llm.tasks import make_batch_udf

BUCKET_BITS = 20
STEM_LENGTHS = (4, 5, 7, None)
WINDOW_WORDS = 200
_WORDS_PER_BATCH = 16_000

Span = tuple[int, int]


def _extract_features(words: WordSpans) -> np.ndarray:
    """Hash each word's features: bias, 4/5/7-character prefixes, full word and previous word."""
    stems = [words.hashes(length) for length in STEM_LENGTHS]
    prev_hashes = np.append(BASE, stems[-1])[:-1]
    templates = enumerate([np.zeros(len(words), np.uint64), *stems, prev_hashes])
    return np.array(
        [hash_to_buckets(hashes, BUCKET_BITS, i) for i, hashes in templates], np.int32
    )


def _build_sequence_batch(features: Sequence[np.ndarray]) -> SequenceBatch:
    start_masks = [np.arange(matrix.shape[1]) == 0 for matrix in features]
    return SequenceBatch(np.hstack(features), np.concatenate(start_masks))


def _max_window_sum(marginals: np.ndarray) -> float:
    """Return the maximum expected number of toxic words in any sliding window."""
    prefix_sums = np.append(0.0, np.cumsum(marginals))
    width = min(WINDOW_WORDS, len(marginals))
    return float((prefix_sums[width:] - prefix_sums[: len(prefix_sums) - width]).max())


def _sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and its calibration: logit = intercept + slope * log1p(max window sum)."""

    field: LinearChainCRF
    intercept: float
    slope: float

    def assess(self, texts: pa.Array) -> list[tuple[float, list[Span]]]:
        """Return the toxicity score and toxic spans of each text."""
        tokenized = [WordSpans(lower_case(text)) for text in texts.to_pylist()]
        if not tokenized:
            return []
        all_marginals = self.field.marginals(
            _build_sequence_batch([_extract_features(words) for words in tokenized])
        )
        predictions = []
        for words, marginals in zip(
            tokenized, np.split(all_marginals, np.cumsum([*map(len, tokenized)]))
        ):
            starts, ends = find_true_runs(marginals > 0.5)
            score = _sigmoid(
                self.intercept + self.slope * np.log1p(_max_window_sum(marginals))
            )
            predictions.append(
                (score, list(zip(words.starts[starts], words.ends[ends - 1])))
            )
        return predictions


def _select_toxic_stems(
    stems: np.ndarray, in_toxic_doc: np.ndarray, min_lift: float
) -> np.ndarray:
    """Return stems with a statistically significant lift of at least `min_lift` in toxic texts."""
    base_rate = in_toxic_doc.mean() if len(in_toxic_doc) else 0
    if not 0 < base_rate < 1:
        return stems[:0]
    candidates, n_toxic = np.unique(stems[in_toxic_doc], return_counts=True)
    clean_stems = np.sort(stems[~in_toxic_doc])
    n_clean = clean_stems.searchsorted(candidates, "right") - clean_stems.searchsorted(
        candidates
    )
    toxic_rate = n_toxic / (n_toxic + n_clean)
    # Chernoff bound exponent, tested against a threshold corrected for multiple comparisons.
    exponent = n_toxic * np.log(toxic_rate / base_rate)
    exponent += n_clean * np.log((1 - toxic_rate).clip(1e-12) / (1 - base_rate))
    meets_min_lift = n_toxic / base_rate >= min_lift * n_clean / (1 - base_rate)
    return candidates[meets_min_lift & (exponent >= np.log(len(candidates) + 1))]


def mark_toxic_words(
    texts: Sequence[str], labels: Sequence[int], min_lift: float = 12.0
) -> list[list[Span]]:
    """Return the spans of words with a toxic stem in each text labelled 1; other texts get none.

    Word occurrences are deduplicated by their adjacent words, so copied passages do not inflate
    the stem counts.
    """
    stems = [[np.empty(0, np.uint64)] for _ in STEM_LENGTHS]
    word_spans = []
    for words in map(WordSpans, map(lower_case, texts)):
        word_spans.append(np.column_stack([words.starts, words.ends]).astype(np.int32))
        for hashes, length in zip(stems, STEM_LENGTHS):
            hashes.append(words.hashes(length))
    word_counts = [len(spans) for spans in word_spans]
    in_toxic_doc = np.repeat(np.array(labels, bool), word_counts)
    word_hashes = np.concatenate(stems[-1])
    contexts = (
        (np.roll(word_hashes, 1) * BASE + word_hashes) * BASE + np.roll(word_hashes, -1)
    ) * BASE + in_toxic_doc
    unique_idx = np.unique(contexts, return_index=True)[1]
    has_toxic_stem = np.zeros(len(word_hashes), bool)
    for hashes in map(np.concatenate, stems):
        toxic_stems = _select_toxic_stems(
            hashes[unique_idx], in_toxic_doc[unique_idx], min_lift
        )
        has_toxic_stem |= toxic_stems.searchsorted(
            hashes, "right"
        ) > toxic_stems.searchsorted(hashes)
    masks = np.split(has_toxic_stem & in_toxic_doc, np.cumsum(word_counts, dtype=int))
    return [
        list(map(tuple, spans[mask].tolist())) for spans, mask in zip(word_spans, masks)
    ]


def _iter_tagged_batches(
    texts: Sequence[str], spans: Sequence[Sequence[Span]]
) -> Iterator[tuple[SequenceBatch, np.ndarray, list[int]]]:
    """Yield batches of complete texts as (sequences, per-word tags, per-text word counts)."""
    features, tags, word_counts = [], [], []
    for n_seen, (text, toxic_spans) in enumerate(zip(texts, spans), 1):
        words = WordSpans(lower_case(text))
        features.append(_extract_features(words))
        tags.append(np.zeros(len(words), np.int8))
        word_counts.append(len(words))
        for start, end in toxic_spans:
            tags[-1][
                words.ends.searchsorted(start, "right") : words.starts.searchsorted(end)
            ] = 1
        if sum(word_counts) >= _WORDS_PER_BATCH or n_seen == len(texts):
            yield _build_sequence_batch(features), np.concatenate(tags), word_counts
            features, tags, word_counts = [], [], []


def _fit_logistic_calibration(
    max_sums: Sequence[float], labels: Sequence[int]
) -> tuple[float, float]:
    """Fit logistic regression on log1p(max window sum) by Newton's method with a small L2 penalty."""
    inputs = np.column_stack([np.ones(len(max_sums)), np.log1p(max_sums)])
    weights, l2_penalty = np.zeros(2), 0.1
    for _ in range(30):
        probs = _sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + l2_penalty * np.eye(2)
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probs - labels) + l2_penalty * weights
        )
    return float(weights[0]), float(weights[1])


def fit_tagger(
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    labels: Sequence[int],
    steps: int = 200,
) -> ToxicityModel:
    """Fit the CRF on toxic spans (code point offsets) and calibrate it on document labels."""
    batches = list(_iter_tagged_batches(texts, spans))
    crf = fit_crf(
        [batch[:2] for batch in batches], 1 << BUCKET_BITS, max(steps, len(batches))
    )
    max_sums = [
        _max_window_sum(marginals)
        for sequences, _, word_counts in batches
        for marginals in np.split(crf.marginals(sequences), np.cumsum(word_counts)[:-1])
    ]
    return ToxicityModel(crf, *_fit_logistic_calibration(max_sums, labels))


def _get_spans_for_docs(spans: DataFrame, ids: Sequence[int]) -> list[list[Span]]:
    matched = (
        spans.select("doc_id", "start", "end")
        .dropna()
        .where(F.col("doc_id").isin(*ids))
    )
    by_id = dict(
        matched.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end"))).collect()
    )
    return [by_id.get(doc_id, []) for doc_id in ids]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans: DataFrame | None = None,
    max_docs: int = 3_000,
    max_bytes: int = 8_000_000,
) -> ToxicityModel:
    """Train on up to `max_docs` complete labelled texts, totalling at most `max_bytes`.

    `labels` has `doc_id` and a `label` of 0 or 1 (toxic); rows with other labels are ignored. If
    only one class is present, all scores are biased towards it; with no labels they are 0.5.
    `spans` (`doc_id`, `start`, `end`) marks the toxic words; if omitted, they are derived from
    the labels.
    """
    sample = sample_labelled(docs, labels.where("label IN (0, 1)"), max_docs, max_bytes)
    if spans is None:
        toxic_spans = mark_toxic_words(sample.texts, sample.labels)
    else:
        toxic_spans = _get_spans_for_docs(spans, sample.ids)
    return fit_tagger(sample.texts, toxic_spans, sample.labels)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` struct column with the `score` and toxic `spans` of the full `text`.

    A span (`start`, `end`) covers consecutive words with a toxicity probability above 0.5. Offsets
    are in code points, end-exclusive. Null or empty text has no spans and scores as non-toxic.
    All rows are kept, including duplicates. An existing `toxicity` column is replaced.
    """
    return_type = "struct<score:double, spans:array<struct<start:long, end:long>>>"
    toxicity_udf = make_batch_udf(
        docs.sparkSession, model.assess, return_type, most_bytes=1 << 17
    )
    return docs.withColumn("toxicity", toxicity_udf("text"))
