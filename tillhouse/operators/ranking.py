"""Row numbers and running totals for groups of any size.

A window sorts each group in a single task. Here the rows are range-partitioned by both the group
and sort columns, so a large group spans many slices. Each slice is summed independently and
then offset by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.session import materialize

_SALT_BUCKETS = 512


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum for each column name and expression in `totals`.

    `order_by` must leave no ties within a group, and the values must not be null. Null is a
    group of its own; if `group_cols` is empty, all rows form a single group.
    """
    # Range boundaries are sampled, so materialize the partitioned rows to keep them stable.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {"_slice": F.spark_partition_id(), **totals}
        )
    )
    slice_keys = [*group_cols, "_slice"]
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_struct = F.struct(
        *(F.sum(name).over(offset_window).alias(name) for name in totals)
    )
    # Only a slice's first group can continue from an earlier slice, so each has at most one offset.
    offsets = (
        partitioned.groupBy(*slice_keys)
        .agg(*(F.sum(name).alias(name) for name in totals))
        .select(*slice_keys, offset_struct.alias("_carry"))
        .where(F.col("_carry")[next(iter(totals))].isNotNull())
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.sum(name).over(slice_window) + F.zeroifnull(F.col("_carry")[name])
        for name in totals
    }
    with_offsets = join_null_safe(partitioned, F.broadcast(offsets), slice_keys, "left")
    return with_offsets.withColumns(running_totals).drop("_slice", "_carry")


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return with_running_totals(df, group_cols, order_by, {output_col: F.lit(1)})


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their `position`.

    Spark only pushes down window group limits of up to 1,000. Here each group is salted into
    buckets, and only the top rows of each bucket are shuffled to one task for the final ranking.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
    for keys in ([*group_cols, salt], group_cols):
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        df = df.withColumn("position", position).where(F.col("position") <= n)
    return df
