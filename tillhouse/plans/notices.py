"""Automated loading of files discovered through notifications, a stream or a directory listing."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.incremental import (
    RejectedFilesError,
    append_files,
    refresh_daily_gold_if_loaded,
    loaded_files,
    find_unloaded_files,
)
from tillhouse.sources.lakehouse import REFUSED_FILES, Lakehouse
from tillhouse.sources.landing import Landing
from tillhouse.sources.schemas import MissingColumnsError, SchemaConflictError

_log = logging.getLogger(__name__)


def _record_rejected_files(
    lake: Lakehouse, errors: Mapping[str, SchemaConflictError]
) -> None:
    for name, error in errors.items():
        _log.error("%s is not a sound sales file, and was not loaded. %s", name, error)
    missing_cols = (
        e.columns[0] if isinstance(e, MissingColumnsError) else None
        for e in errors.values()
    )
    rejections = {
        "file_name": list(errors),
        "missing_column": pa.array(missing_cols, pa.string()),
        "reason": [str(error) for error in errors.values()],
    }
    rejections_df = lake.spark.createDataFrame(pa.table(rejections)).coalesce(1)
    lake.open(REFUSED_FILES).append(
        rejections_df.withColumn("refused_at", F.current_timestamp())
    )


def _append_valid_files(
    lake: Lakehouse, landing: Landing, file_names: Sequence[str], new_columns: bool
) -> list[str]:
    while True:
        try:
            return append_files(lake, landing, file_names, new_columns)
        except RejectedFilesError as error:
            _record_rejected_files(lake, error.faults)
            file_names = [name for name in file_names if name not in error.faults]


def load_notified_files(
    lake: Lakehouse,
    landing: Landing,
    notifications: DataFrame,
    files_per_load: int = 1000,
    new_columns: bool = True,
) -> int:
    """Load each unloaded `file_name` in `notifications` and return the number of files loaded.

    Notifications may be duplicated, late, or refer to files that never land. Missing, empty or
    invalid files do not block others and are retried on their next notification; invalid files are
    recorded in the `refused_files` table. A backlog is processed in batches of `files_per_load`.
    """
    pending = find_unloaded_files(lake, notifications).toLocalIterator()
    landed = (row.file_name for row in pending if landing.has(row.file_name))
    n_loaded = 0
    for batch in batched(landed, files_per_load):
        n_loaded += len(_append_valid_files(lake, landing, batch, new_columns))
        refresh_daily_gold_if_loaded(lake)
    if not n_loaded:
        # Even with no new files, an interrupted run may have left gold stale.
        refresh_daily_gold_if_loaded(lake)
    return n_loaded


def file_load_report(
    lake: Lakehouse, notifications: DataFrame, landed_rows: DataFrame
) -> DataFrame:
    """Report the load status of each file that appears in `notifications` or `landed_rows`."""
    notified = notifications.groupBy("file_name").agg(
        F.count_distinct("event_id").alias("n_notices"),
        F.min("arrived_at").alias("first_arrived_at"),
    )
    landed = landed_rows.groupBy("file_name").agg(F.count("*").alias("rows_in_file"))
    loaded = (
        loaded_files(lake)
        .groupBy("file_name")
        .agg(F.sum("rows_appended").alias("rows_appended"))
    )
    status = (
        F.when(F.col("rows_appended").isNotNull(), "loaded")
        .when(F.col("rows_in_file").isNull(), "no_rows")
        .when(F.col("n_notices").isNull(), "not_announced")
        .otherwise("waiting")
    )
    return (
        notified.join(landed, "file_name", "full")
        .join(loaded, "file_name", "left")
        .select(
            "file_name",
            "n_notices",
            "first_arrived_at",
            status.alias("status"),
            "rows_in_file",
            "rows_appended",
        )
        .fillna(0)
    )
