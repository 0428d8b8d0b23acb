"""Tests for checkpoint storage, session defaults and concurrent job execution."""

from __future__ import annotations

import time
from unittest.mock import Mock

import pytest

from tests.compare import assert_same_rows
from tests.faults import simulate_executor_data_loss
from tillhouse.registry import all_queries
from tillhouse.session import (
    CHECKPOINT_SETTING,
    default_settings,
    materialize,
    scratch_space,
    shared_folder,
    run_concurrently,
)
from tillhouse.sources.folders import Folder


def make_fake_cluster_session(conf):
    """Return a mock cluster SparkSession. The URLs in these tests are placeholders."""
    session = Mock(conf=conf)
    session.sparkContext.master = "spark://example.invalid:7077"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session(
        {CHECKPOINT_SETTING: "hdfs://example.invalid/shared/"}
    )
    assert shared_folder(session) == "hdfs://example.invalid/shared"


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_fake_cluster_session({}))


@pytest.mark.parametrize(
    "name", ["product_abc_classes", "dashboard_sample", "copurchase_groups"]
)
def test_results_with_truncated_lineage_survive_executor_loss(cluster, odd_dir, name):
    result_df = all_queries()[name](cluster, odd_dir)
    expected = result_df.collect()
    simulate_executor_data_loss(cluster)
    assert expected
    assert_same_rows(result_df, expected)


def test_scratch_space_cleans_up_only_its_own_materialized_data(spark):
    existing_df = materialize(spark.range(3))
    checkpoint_dir = Folder(spark, shared_folder(spark))
    names_before = checkpoint_dir.names()
    with scratch_space(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(existing_df))
        assert scoped_df.count() == 3
    assert (checkpoint_dir.names(), existing_df.count()) == (names_before, 3)


def test_default_settings_preserve_explicit_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("shop.given", "given")
    defaults = {"shop.given": "default", "shop.open": "default"}
    with default_settings(session, defaults):
        assert [session.conf.get(key) for key in defaults] == ["given", "default"]
    assert [session.conf.get(key, None) for key in defaults] == ["given", None]


def test_run_concurrently_raises_after_other_jobs_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished
