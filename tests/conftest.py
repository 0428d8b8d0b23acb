"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from tests.shop import odd_shop, write_shop_inputs
from tillhouse import Lakehouse, RawData, build_session
from tillhouse.plans.history import load_history

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillhouse-tests",
        "local[*]",
        {
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # This time zone has a DST transition on 2024-03-10, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
            # These settings reduce startup overhead, which dominates across thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
            ),
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.shuffle.sort.bypassMergeThreshold": "0",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session that mimics large-input plans: no auto broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_sample_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_shop_inputs(tmp_path_factory.mktemp("odd_shop"), **odd_shop())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_shop_inputs(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture(scope="session")
def raw(spark, odd_dir):
    return RawData(spark, odd_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, tmp_path / "lake")


@pytest.fixture(scope="session")
def loaded_root(raw, tmp_path_factory):
    root = tmp_path_factory.mktemp("loaded")
    load_history(raw, Lakehouse(raw.spark, root))
    return root


@pytest.fixture
def loaded(spark, loaded_root, tmp_path):
    """Return a per-test lakehouse preloaded with the history of the edge-case shop dataset."""
    return Lakehouse(spark, shutil.copytree(loaded_root, tmp_path / "loaded"))
