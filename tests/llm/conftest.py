"""Fixtures for the edge-case and empty corpora that every operator must handle."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, table, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd_corpus") / "documents")
    with_conflicting_columns(table(spark, EDGE_CASE_ROWS)).repartition(2).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])
