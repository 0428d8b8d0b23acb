"""Co-partitioned joins whose output matches a partitioned table's layout after a single shuffle.

A regular join scatters each day across all tasks, so its wide result needs another shuffle before
it is written. Here the narrow rows are split into equal slices of consecutive days, and the other
sides are replicated to the slices that need them. A large day or a hot key spans several slices.
"""

from __future__ import annotations

from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.session import materialize, rows_per_task

SLICE_COLUMN = "_slice"

_CELLS_PER_PARTITION = 256
_MAX_BROADCAST_BYTES = 64 * 2**20


def join_columns(df: DataFrame, *keys: str) -> list[str]:
    """Return the join keys, including `SLICE_COLUMN` if `df` is partitioned into slices."""
    return [*keys, SLICE_COLUMN] if SLICE_COLUMN in df.columns else [*keys]


def _hashable_columns(rows: DataFrame) -> list[str]:
    return [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if "<" not in dtype and dtype != "variant"
    ]


def _is_broadcastable(rows: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the estimated size, with strings, fits the limit."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    string_bytes = (
        F.octet_length(f"`{name}`") for name, dtype in rows.dtypes if dtype == "string"
    )
    row_bytes = sum(map(F.zeroifnull, string_bytes), F.lit(8 * (len(rows.columns) + 1)))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= _MAX_BROADCAST_BYTES


class SliceLayout:
    """A slice layout for `rows`, based on row counts per `partition_col` and hash bucket of `key`.

    The DataFrames its methods return can be joined on their `join_columns` without another shuffle.
    """

    def __init__(self, rows: DataFrame, partition_col: str, key: str) -> None:
        self._key = key
        self._cell = [partition_col, "_cell"]
        self._keys = rows.select(partition_col, key)
        bucket_sizes = (
            self._with_cell(self._keys)
            .groupBy(*self._cell)
            .agg(F.count("*").alias("_size"))
        )
        cumulative_size = F.sum("_size").over(
            Window.partitionBy(partition_col).orderBy("_cell")
        )
        buckets = materialize(
            bucket_sizes.withColumn("_start", cumulative_size - F.col("_size"))
        )
        partition_sizes = (
            buckets.groupBy(partition_col).agg(F.sum("_size").alias("_size")).toArrow()
        )
        partition_sizes = partition_sizes.sort_by(partition_col)
        row_counts = partition_sizes["_size"].to_pylist()
        self._length = rows_per_task(rows.sparkSession, sum(row_counts))
        offsets = []
        end = 0
        for size in row_counts:
            # Do not split a partition that fits in one slice, since each piece becomes a file.
            remaining_capacity = -end % self._length
            offsets.append(
                end if size <= remaining_capacity else end + remaining_capacity
            )
            end = offsets[-1] + size
        self._n_slices = max(ceil(end / self._length), 1)
        partition_offsets = pa.table(
            {
                partition_col: partition_sizes[partition_col],
                "_origin": pa.array(offsets, pa.int64()),
            }
        )
        with_offsets = join_null_safe(
            buckets,
            rows.sparkSession.createDataFrame(partition_offsets),
            [partition_col],
        )
        global_offset = (F.col("_origin") + F.col("_start")).alias("_start")
        self._cells = broadcast_if_small(
            materialize(with_offsets.select(*self._cell, "_size", global_offset))
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each of the layout's original rows to one slice; added columns are allowed."""
        salt = F.xxhash64(*_hashable_columns(rows), F.spark_partition_id())
        offset = F.col("_start") + F.pmod(salt, "_size")
        return self._gather(self._with_slice(rows, self._slice_at(offset)))

    def by_partition_and_key(self, other: DataFrame) -> DataFrame:
        """Replicate each row of `other` to every slice that may contain its partition and key."""
        return self._gather(self._in_all_slices(other))

    def by_key(self, other: DataFrame) -> DataFrame:
        """Replicate `other` to the slices that may contain its keys, or broadcast it if small."""
        return (
            F.broadcast(other)
            if _is_broadcastable(other)
            else self._gather(self._joined_to_keys(other))
        )

    def by_reference(
        self, key_mapping: DataFrame, other: DataFrame, foreign_key: str
    ) -> DataFrame:
        """Like `by_key`, for a table that `key_mapping` references through `foreign_key`."""
        if _is_broadcastable(other):
            return F.broadcast(other)
        slice_keys = (
            self._joined_to_keys(key_mapping)
            .select(foreign_key, SLICE_COLUMN)
            .distinct()
        )
        # The build side is bounded per slice, and a hash join preserves the slice's row order.
        return self._gather(slice_keys.join(other, foreign_key)).hint("shuffle_hash")

    def _joined_to_keys(self, other: DataFrame) -> DataFrame:
        slice_keys = self._in_all_slices(self._keys).select(self._key, SLICE_COLUMN)
        return slice_keys.distinct().join(other, self._key)

    def _with_cell(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "_cell", F.pmod(F.xxhash64(self._key), F.lit(_CELLS_PER_PARTITION))
        )

    def _slice_at(self, offset: Column) -> Column:
        return F.floor(offset / self._length).cast("int")

    def _with_slice(self, rows: DataFrame, slice_id: Column) -> DataFrame:
        with_offsets = join_null_safe(self._with_cell(rows), self._cells, self._cell)
        return with_offsets.withColumn(SLICE_COLUMN, slice_id).drop(
            "_cell", "_start", "_size"
        )

    def _in_all_slices(self, rows: DataFrame) -> DataFrame:
        first_offset = F.col("_start")
        last_offset = F.col("_start") + F.col("_size") - 1
        return self._with_slice(
            rows,
            F.explode(F.sequence(*map(self._slice_at, (first_offset, last_offset)))),
        )

    def _gather(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._n_slices, F.col(SLICE_COLUMN))
