"""Spark session configuration, shared scratch space and concurrent job execution."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import ScratchFolder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

RECOMMENDED_SETTINGS = {
    # Inventory compresses so well that its on-disk size would let Spark broadcast millions of rows.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Split partitions skewed by best-selling products, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join for small product or inventory partitions to avoid sorting sales.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Bloom-filter stored inventory on the products in a new sales file before the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "64m",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1g",
    # Streaming and caching clone the session; one class loader lets clones reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Compresses sales data much better than Spark's default, Snappy.
PARQUET_CODEC = "zstd"

_NARROW_ROW_BYTES = 64
_MIN_TASK_ROWS = 10_000

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with recommended defaults; cluster config and `settings` take precedence."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    builder = builder.config(map=dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    # By default, Spark launches one listing task per date partition or landed file.
    listing_parallelism = max(spark.sparkContext.defaultParallelism, 8)
    _apply_default_settings(
        spark,
        RECOMMENDED_SETTINGS | {_LISTING_PARALLELISM_SETTING: str(listing_parallelism)},
    )
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def rows_per_task(spark: SparkSession, n_rows: int) -> int:
    """Return the target rows per task for `n_rows` narrow rows, keeping task memory bounded.

    Spark applies its advisory partition size to compressed bytes, which can expand tenfold.
    This applies it to the in-memory size instead, while still spreading work across all cores.
    """
    advisory_size = (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        .strip()
        .lower()
    )
    number, unit = re.match(r"(\d+)([kmgtp]?)", advisory_size).groups()
    max_rows = int(number) * 1024 ** "bkmgtp".index(unit) // _NARROW_ROW_BYTES
    return max(
        min(max_rows, ceil(n_rows / spark.sparkContext.defaultParallelism)),
        _MIN_TASK_ROWS,
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in `spark.checkpoint.dir`.

    Falls back to a local temporary directory only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return (
        f"{_job_folder.get() or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized within the block on exit. Recommended for recurring jobs."""
    folder = ScratchFolder(spark, shared_folder(spark))
    token = _job_folder.set(folder.uri)
    try:
        yield
    finally:
        _job_folder.reset(token)
        folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared directory and read it back, so it survives executor loss.

    This also gives Spark size statistics, which it cannot reliably estimate for an aggregate. In
    a join, the result is broadcast if it fits within `spark.sql.autoBroadcastJoinThreshold`.
    Otherwise Spark uses a shuffle join and splits any skewed partitions.
    """
    path = scratch_folder(df.sparkSession, "rows")
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, wrap_target(job)) for job in jobs]
    return [future.result() for future in futures]
