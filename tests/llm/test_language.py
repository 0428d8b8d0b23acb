"""Test language identification on held-out, unknown-language and edge-case texts."""

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, prose, read_sample_rows, table
from tillhouse.llm.language import (
    fit_languages,
    identify_languages,
    compute_idf,
    count_ngrams,
)
from tillhouse.llm.queries import predicted_languages

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages; the second is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", SYLLABLES),
    ("bb", "scht prz wyk cz gh ix qu yf".split()),
    ("bb", "да не ко ми лу жи ще".split()),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            prose(n, 10 + n, LANGUAGE_SYLLABLES[n % 3][1]),
            LANGUAGE_SYLLABLES[n % 3][0],
        )
        for n in range(90)
    ]
    edge_cases = [
        (90, None, "aa"),
        (91, "123", "cc"),
        (92, "unlabelled", None),
        (None, "ba", "aa"),
    ]
    return fit_languages(
        table(spark, rows + edge_cases, LABELLED_DOCS_SCHEMA), centroids_each=2
    )


@pytest.mark.parametrize(("language", "syllables"), LANGUAGE_SYLLABLES)
def test_each_language_script_has_a_nearby_centroid(model, language, syllables):
    nearest, cosine, rejected = model.identify(prose(200, 100, syllables).upper())
    assert (nearest, rejected) == (language, False) and cosine > 0.85
    assert model.identify(prose(201, 4, syllables))[::2] == (language, False)


def test_rejects_unknown_language(model):
    assert model.identify(prose(1, 100, "κα λη με ρα σο".split()))[2]
    assert model.identify(prose(1, 100, "ddj ffj jjh dh hhd".split()))[2]


def test_prediction_uses_full_text(model):
    assert (
        model.identify(f"{prose(1, 200)} {prose(2, 20_000, LANGUAGE_SYLLABLES[2][1])}")[
            0
        ]
        == "bb"
    )


def test_idf_includes_all_documents(odd_docs):
    doc_frequencies = sum(count_ngrams(text or "") > 0 for _, text in EDGE_CASE_ROWS)
    expected = 1 + np.log((1 + len(EDGE_CASE_ROWS)) / (1 + doc_frequencies))
    assert np.allclose(compute_idf(odd_docs), expected)


def test_handles_edge_cases_and_empty_input(model, odd_docs, no_docs):
    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.language.nearest in ("aa", "bb") and 0 <= row.language.cosine <= 1
            )
        else:
            assert tuple(row.language) == ("und", 0.0, True)
    assert identify_languages(no_docs, model).collect() == []


def test_handles_ties_and_empty_training_set(spark):
    tied_df = table(spark, [(1, "same", "zz"), (2, "same", "aa")], LABELLED_DOCS_SCHEMA)
    assert fit_languages(tied_df).identify("same")[0] == "aa"
    assert fit_languages(table(spark, [], LABELLED_DOCS_SCHEMA)).identify("any") == (
        "und",
        0.0,
        True,
    )


def test_query_predicts_languages_of_held_out_documents(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = predicted_languages(spark, sample_dir).where("held_out").collect()
    assert (
        sum(row.lang_pred == languages[row.doc_id] for row in rows)
        >= 0.98 * len(rows)
        > 0
    )
    assert sum(row.rejected for row in rows) <= 0.03 * len(rows)
