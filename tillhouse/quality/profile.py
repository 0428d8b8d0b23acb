"""Column profiling for inspecting data before a load."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from tillhouse.session import default_settings, materialize

# A distinct value takes a few bytes in a file or a shuffle, but about 80 bytes in a hash table.
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
_CELLS_PER_TASK = 2_000_000


def _cell(position: int, field: StructField) -> Column:
    """Wrap a value in a struct with one field per type, so large integers keep their precision.

    NaN is converted to null.
    """
    value = F.col(f"`{field.name}`")
    long_value = F.lit(None)
    double_value = F.lit(None)
    string_value = F.lit(None)
    if isinstance(field.dataType, IntegralType):
        long_value = value
    elif isinstance(field.dataType, NumericType):
        double_value = F.when(~F.isnan(value), value)
    else:
        string_value = value
    return F.struct(
        F.lit(position).alias("position"),
        long_value.cast("long").alias("whole"),
        double_value.cast("double").alias("real"),
        string_value.cast("string").alias("text"),
    )


def _compute_in_small_tasks(stats: DataFrame, n_cells: int) -> DataFrame:
    """Materialize `stats`, scaling the partition count with `n_cells` to bound the task size."""
    spark = stats.sparkSession
    n_partitions = max(
        n_cells // _CELLS_PER_TASK, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partition_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions)
    }
    with default_settings(spark, _SMALL_TASK_SETTINGS | partition_settings):
        return materialize(stats)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row, missing and exact distinct counts, range and max string length.

    Each table is scanned once. Grouping its cells by value distributes a large column across
    all tasks and lets partial aggregation collapse frequent values before the shuffle.
    """
    labels, cell_dfs = [], []
    for table_name, df in tables.items():
        cells = [
            _cell(len(labels) + index, field) for index, field in enumerate(df.schema)
        ]
        cell_dfs.append(df.select(F.inline(F.array(*cells))))
        labels += [F.struct(F.lit(table_name), F.lit(column)) for column in df.columns]

    numeric_value = F.coalesce(F.col("whole").cast("double"), "real")
    is_missing = numeric_value.isNull() & F.col("text").isNull()
    stats = (
        reduce(DataFrame.unionByName, cell_dfs)
        .groupBy("position", "whole", "real", "text")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_missing, F.col("count"))).alias("n_missing"),
            F.count_if(~is_missing).alias("n_distinct"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.max(F.length("text")).cast("long").alias("max_length"),
        )
    )
    n_cells = sum(df.count() * len(df.columns) for df in tables.values())
    column_metadata = (
        stats.sparkSession.range(1)
        .select(F.posexplode(F.array(*labels)))
        .select("pos", "col.*")
        .toDF("position", "table_name", "column_name")
    )
    return (
        column_metadata.join(
            _compute_in_small_tasks(stats, n_cells), "position", "left"
        )
        .fillna(0, ["n_rows", "n_missing", "n_distinct"])
        .drop("position")
    )
