"""Tests for CRF marginals against brute force and toxicity scores on held-out documents."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, prose, read_sample_rows, table
from tillhouse.llm.crf import LinearChainCRF, SequenceBatch, fit_crf
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import fit_toxicity, mark_toxic_words, score_toxicity

# Synthetic placeholders for real insults.
INSULTS = ["grumpkin", "snarfwit", "dolthead"]
LABELS_SCHEMA = "doc_id long, label int"


def insulting(seed):
    words = prose(seed, 60).split()
    rng = random.Random(seed)
    for index in rng.sample(range(60), 3):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = table(
        spark, [(n, insulting(n) if n % 3 == 0 else prose(n, 60)) for n in range(150)]
    )
    return fit_toxicity(
        docs, table(spark, [(n, int(n % 3 == 0)) for n in range(150)], LABELS_SCHEMA)
    )


def compute_marginals_brute_force(scores, transitions):
    paths = np.array(list(itertools.product([0, 1], repeat=len(scores))))
    weights = np.exp(
        paths @ scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    return weights @ paths / weights.sum()


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 8, 4], [5, 6]])
def test_crf_marginals_match_brute_force(lengths):
    rng = np.random.default_rng(0)
    n_tokens = sum(lengths)
    crf = LinearChainCRF(rng.normal(0, 2, n_tokens), rng.normal(0, 2, (2, 2)))
    start_mask = np.concatenate([np.arange(length) == 0 for length in lengths])
    sequences = np.split(crf.weights, np.cumsum(lengths)[:-1])
    expected = np.concatenate(
        [compute_marginals_brute_force(s, crf.transitions) for s in sequences]
    )
    assert crf.marginals(
        SequenceBatch(np.arange(n_tokens)[None], start_mask)
    ) == pytest.approx(expected)


def test_transitions_propagate_tags_to_ambiguous_tokens():
    batch = SequenceBatch(np.tile([0, 2, 1, 2], 50)[None], np.tile([True, False], 100))
    tags = np.tile([0, 0, 1, 1], 50)
    assert fit_crf([(batch, tags)], 3, 100).marginals(batch) == pytest.approx(
        tags, abs=0.05
    )


def test_weak_labeling_marks_only_insults_despite_duplicate_documents():
    texts = [
        *map(insulting, [0] * 80 + [*range(40)]),
        *(prose(n, 60) for n in range(40, 140)),
    ]
    spans = mark_toxic_words(texts, [1] * 120 + [0] * 100)
    marked_words = [
        [text[start:end] for start, end in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ]
    assert marked_words == [
        [word for word in text.split() if word in INSULTS] for text in texts
    ]


def test_detects_toxic_spans_at_end_of_long_text(model):
    text = f"İ😀 {LONG_TEXT} Grumpkin, ba SNARFWIT ke dolthead!"
    (clean_score, _), (toxic_score, spans) = model.assess(pa.array([LONG_TEXT, text]))
    assert clean_score < 0.1 and toxic_score > 0.9
    assert [text[start:end] for start, end in spans] == [
        "Grumpkin",
        "SNARFWIT",
        "dolthead",
    ]


def test_tags_whole_annotated_phrase_only_in_toxic_context(spark):
    toxic_phrase = "utter grumpkin"
    clean_phrase = "happy grumpkin"
    texts = [
        f"{toxic_phrase if n % 2 else clean_phrase} {prose(n, 30)}" for n in range(100)
    ]
    annotations = [(n, 0, len(toxic_phrase)) for n in range(1, 100, 2)] + [
        (1, None, 3),
        (None, 0, 3),
    ]
    model = fit_toxicity(
        table(spark, enumerate(texts)),
        table(spark, [(n, n % 2) for n in range(100)], LABELS_SCHEMA),
        spans=table(spark, annotations, "doc_id long, start long, end long"),
    )
    toxic_result, clean_result = model.assess(
        pa.array([f"ba {toxic_phrase} ke", f"ba {clean_phrase} ke"])
    )
    assert toxic_result[0] > 0.5 > clean_result[0]
    assert (toxic_result[1], clean_result[1]) == ([(3, 3 + len(toxic_phrase))], [])


def test_handles_edge_cases_and_empty_input(model, odd_docs, no_docs):
    results = [row.toxicity for row in score_toxicity(odd_docs, model).collect()]
    assert len(results) == len(EDGE_CASE_ROWS)
    assert all(0 <= result.score < 0.1 and result.spans == [] for result in results)
    assert score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize(
    ("labels", "side"),
    [([], 0), ([(0, 0), (1, 0)], -1), ([(3, 1), (None, 0), (4, None)], 1)],
)
def test_score_follows_prior_when_a_class_is_missing(spark, odd_docs, labels, side):
    ((score, _),) = fit_toxicity(odd_docs, table(spark, labels, LABELS_SCHEMA)).assess(
        pa.array(["any"])
    )
    assert np.sign(score - 0.5) == side


def test_query_predicts_held_out_labels(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(large_sample_dir, "labels")
    }
    rows = toxicity_scores(spark, large_sample_dir).where("held_out").collect()
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        class_rows = [row for row in rows if labels.get(row.doc_id) == label]
        assert (
            sum(row.predicted == label for row in class_rows)
            >= min_recall * len(class_rows)
            > 0
        )
