"""Compact the small files produced by frequent appends."""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.sources.folders import escape_glob
from tillhouse.sources.lakehouse import SILVER_SALES, Lakehouse
from tillhouse.sources.tables import Table, TableSpec, skip_write_sort

TARGET_FILE_BYTES = 128 * 2**20


def _parent_folder(path_col: str) -> Column:
    return F.substring_index(F.substring_index(path_col, "/", -2), "/", 1)


def _find_partitions_to_compact(table: Table, target_bytes: int) -> DataFrame:
    """Find partitions whose files under half the target size can be merged into fewer files.

    Returns one row per `folder`, listing its small `files` and the output bin (`share`) of each.
    """
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    small_files = reader.load(escape_glob(table.home.uri)).where(
        2 * F.col("length") < target_bytes
    )
    cumulative_bytes = F.sum("length").over(
        Window.partitionBy("folder").orderBy("path")
    )
    return (
        small_files.withColumn("folder", _parent_folder("path"))
        .withColumn(
            "share", F.floor((cumulative_bytes - F.col("length")) / target_bytes)
        )
        .groupBy("folder")
        .agg(
            F.collect_list(F.struct(table.relative("path"), "share")).alias("files"),
            F.ceil(F.sum("length") / target_bytes).alias("n_needed"),
        )
        .where(F.size("files") > F.col("n_needed"))
    )


def compact(
    lake: Lakehouse, spec: TableSpec, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Merge small files to about `target_bytes` and return the number of partitions compacted.

    Files of at least half that size are skipped, so a few late-arriving sales never trigger a full
    partition rewrite. Readers see the old files until the new ones are complete. Each task streams
    the rows of one output file, so its memory use is independent of partition and table size.
    """
    table = lake.open(replace(spec, rebalance=False))
    partitions = (
        _find_partitions_to_compact(table, target_bytes).collect()
        if table.exists
        else []
    )
    if partitions:
        task_by_bin, task_by_file = {}, {}
        for row in partitions:
            for file, bin_id in row.files:
                task_by_file[file] = task_by_bin.setdefault(
                    (row.folder, bin_id), len(task_by_bin)
                )
        assignments = pa.table(
            {
                "_file": list(task_by_file),
                "_task": pa.array(task_by_file.values(), pa.int32()),
            }
        )
        compacted = (
            table.read_files(task_by_file)
            .withColumn("_file", table.relative(F.input_file_name()))
            .join(F.broadcast(lake.spark.createDataFrame(assignments)), "_file", "left")
            .repartitionById(len(task_by_bin), F.zeroifnull("_task"))
        )
        table.replace_files(
            skip_write_sort(compacted.drop("_file", "_task")), task_by_file
        )
    return len(partitions)


def silver_partition_stats(lake: Lakehouse) -> DataFrame:
    """Return the row count, units, revenue and data file count per silver sales date partition."""
    per_file = (
        lake.read(SILVER_SALES)
        .withColumn("file", F.input_file_name())
        .groupBy(SALE_DATE_COL, "file")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("quantity").alias("units"),
            F.sum("total_sale_amount").alias("revenue"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("n_rows", "units", "revenue")]
    return per_file.groupBy(SALE_DATE_COL).agg(*sums, F.count("*").alias("n_files"))
