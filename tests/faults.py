"""Fault injection helpers that simulate node loss: interrupted jobs and lost executor data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from tillhouse import Lakehouse
from tillhouse.sources.folders import Folder
from tillhouse.sources.staging import StagingArea
from tillhouse.sources.tables import TableSpec


@contextmanager
def _inject_failure(
    owner: type, method: str, is_due: Callable[..., bool]
) -> Iterator[None]:
    original = getattr(owner, method)

    def maybe_fail(*args):
        if is_due(*args):
            raise ConnectionError("The machine is gone.")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="machine is gone"
    ):
        patch.setattr(owner, method, maybe_fail)
        yield


def fail_before_publish(table: TableSpec) -> AbstractContextManager[None]:
    """Fail the enclosed job after it writes the table's data files but before publishing them."""
    return _inject_failure(
        StagingArea, "publish", lambda staging: table.name in staging.tables
    )


def fail_after_moves(n_moves: int) -> AbstractContextManager[None]:
    """Fail the enclosed job after it has moved `n_moves` files or directories."""
    call_counter = count()
    return _inject_failure(Folder, "move", lambda *_: next(call_counter) >= n_moves)


def simulate_executor_data_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def get_last_writes(lake: Lakehouse) -> dict[str, str | None]:
    """Return each table's last write, used to detect which tables a job modified."""
    return {name: lake.open(TableSpec(name)).last_write for name in lake.home.names()}
