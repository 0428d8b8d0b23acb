"""Repartitioning and explode helpers that keep row fan-out balanced across tasks."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import rows_per_task


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count before a fan-out, so AQE cannot coalesce by the current size."""
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition for an estimated `n_rows`, scaling the number of tasks rather than their size."""
    n_tasks = ceil(n_rows / rows_per_task(df.sparkSession, n_rows))
    return df.repartition(max(n_tasks, 1), *keys)


def explode_range(
    df: DataFrame, limit_col: str, output_col: str, chunk: int = 10_000
) -> DataFrame:
    """Repeat each row with `output_col` running from 1 to `limit_col`, which must be at least 1.

    Large ranges are first split into chunks, which are distributed across the cluster.
    """
    one = F.lit(1).cast("long")
    is_large = F.col(limit_col) > chunk
    chunk_starts = F.explode(F.sequence(one, limit_col, F.lit(chunk)))
    chunk_range = F.sequence("_from", F.least(F.col("_from") + chunk - 1, limit_col))
    return (
        df.where(~is_large)
        .withColumn("_from", one)
        .unionByName(
            spread(df.where(is_large).withColumn("_from", chunk_starts), "_from")
        )
        .withColumn(output_col, F.explode(chunk_range))
        .drop("_from")
    )
