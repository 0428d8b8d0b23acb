"""Test that each stage is applied, preserves its schema, and handles edge-case and empty input."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import prose, table
from tillhouse.llm.queries import build_checksummed_pieces
from tillhouse.session import shared_folder

BENCHMARK_TEXT = prose(1000, 20)
CLEAN_DOCS = [(n, prose(n, 80)) for n in range(40)]
# The corrupted texts and the email address are synthetic test data.
LOW_QUALITY_DOCS = [(n, prose(n, 80).replace(" ", "## ")) for n in range(40, 60)]
DUPLICATE_DOCS = [(60, CLEAN_DOCS[0][1]), (61, f"{CLEAN_DOCS[1][1]} bake")]
CONTAMINATED_DOC = (62, f"{prose(62, 60)} {BENCHMARK_TEXT}")
PII_DOC = (63, f"{prose(63, 80)} someone@example.org")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": table(
            spark,
            [
                *CLEAN_DOCS,
                *LOW_QUALITY_DOCS,
                *DUPLICATE_DOCS,
                CONTAMINATED_DOC,
                PII_DOC,
            ],
        ),
        "labels": table(
            spark, [(n, int(n < 40)) for n in range(60)], "doc_id long, quality int"
        ),
        "benchmark": table(spark, [(0, BENCHMARK_TEXT)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_packs_only_clean_documents_and_modifies_only_pii(spark, corpus_dir):
    packed = {row.doc_id: row.ids for row in run(spark, corpus_dir).collect()}
    baseline = build_checksummed_pieces(table(spark, [*CLEAN_DOCS, PII_DOC])).collect()
    assert packed.keys() == {row.doc_id for row in baseline}
    assert [row.doc_id for row in baseline if packed[row.doc_id] != row.ids] == [
        PII_DOC[0]
    ]


def test_pipeline_cleans_up_intermediate_outputs(spark, corpus_dir):
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    existing_files = set(shared_dir.rglob("*.parquet"))
    output_files = {
        Path(urlparse(uri).path) for uri in run(spark, corpus_dir).inputFiles()
    }
    assert (
        output_files
        and set(shared_dir.rglob("*.parquet")) == existing_files | output_files
    )


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=dict(STAGES))
def test_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, odd_docs, no_docs, name, stage
):
    result = stage(spark, odd_docs, corpus_dir)
    rows = result.collect()
    assert 10 in {row.doc_id for row in rows}
    if name != STAGES[-1][0]:
        assert result.dtypes == odd_docs.dtypes
        assert set(rows) <= set(odd_docs.collect())
    assert stage(spark, no_docs, corpus_dir).collect() == []
