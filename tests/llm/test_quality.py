"""Tests for the quality classifier's training data sampling and held-out predictions."""

import zlib
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, prose, read_sample_rows, table
from tillhouse.llm.quality import drop_low_quality, fit_quality, score_quality
from tillhouse.llm.queries import quality_scores
from tillhouse.llm.samples import sample_labelled

LABELS_SCHEMA = "doc_id long, label int"


def junk(seed, n_words):
    # Synthetic text, deliberately corrupted to make it low quality.
    return prose(seed, n_words).replace(" ", "$$ ")


@pytest.fixture(scope="module")
def model(spark):
    docs = table(spark, [(n, (prose if n % 2 else junk)(n, 40)) for n in range(60)])
    labels = [(n, n % 2) for n in range(60)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (99, 0),
        (3, 1),
    ]
    return fit_quality(docs, table(spark, labels, LABELS_SCHEMA), steps=2000)


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    docs = table(
        spark, [(n, "copy" if n % 3 == 0 else prose(n, 10)) for n in range(600)]
    )
    labels = table(spark, [(n, int(n < 590)) for n in range(600)], LABELS_SCHEMA)
    sample = sample_labelled(docs, labels, max_docs=100, max_bytes=2000)
    assert sample.population == {0: 10, 1: 590}
    assert sum(map(len, sample.texts)) <= 2000
    assert max(Counter(zip(sample.texts, sample.labels)).values()) == 1
    assert sample.labels.count(0) == 8
    assert sample == sample_labelled(
        docs.repartition(5), labels.repartition(3), 100, 2000
    )
    assert (
        sample_labelled(docs, labels, max_docs=20, max_bytes=10**6).labels.count(1)
        <= 10
    )


def test_scores_long_text_without_truncation(model):
    assert model.score(prose(100, 3000)) > 0.9
    assert model.score(f"{prose(100, 3000)} {junk(101, 30_000)}") < 0.1


def test_handles_edge_cases_and_empty_input(model, odd_docs, no_docs):
    rows = score_quality(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(row.score == pytest.approx(model.score(row.text or "")) for row in rows)
    assert all(0 <= row.score <= bool((row.text or "").strip()) for row in rows)
    high_quality_rows = drop_low_quality(odd_docs, model, 0.5).collect()
    assert [row.score for row in high_quality_rows] == ["mine"] * sum(
        row.score >= 0.5 for row in rows
    )
    assert score_quality(no_docs, model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (3, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(
    spark, odd_docs, labels, score
):
    assert fit_quality(odd_docs, table(spark, labels, LABELS_SCHEMA)).score(
        "any"
    ) == pytest.approx(score)


def test_query_predicts_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    rows = quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in class_rows)
            >= min_recall * len(class_rows)
            > 0
        )
