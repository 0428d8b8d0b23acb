"""File stream readers and exactly-once micro-batch processing."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.plans.compaction import compact
from tillhouse.session import scratch_space
from tillhouse.sources.folders import Folder, escape_glob
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.landing import LANDED_AT, Landing
from tillhouse.sources.schemas import (
    SALES,
    build_dual_case_schema,
    normalize_column_names,
)
from tillhouse.sources.tables import Table, TableSpec, no_rows

_BATCH_BYTES_PER_CORE = 128 * 2**20
# Compact hourly, assuming a one-minute trigger interval.
BATCHES_PER_COMPACTION = 60


class CheckpointMismatchError(RuntimeError):
    """Raised when a checkpoint does not match its table, which could lose or duplicate rows."""


def _build_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(build_dual_case_schema(schema)).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    pattern: str = "*",
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream.

    Only files whose names match `pattern` are read. A backlog is processed in batches of
    `files_per_batch` files if set, or one input split per core otherwise.
    """
    reader = _build_stream_reader(spark, schema, files_per_batch)
    parent, _, name = escape_glob(Folder(spark, str(path)).uri).rpartition("/")
    # Spark can only stream a single file if its path is a glob pattern.
    df = reader.parquet(
        f"{parent}/{{{name}}}" + ("" if pattern == "*" else f"/{pattern}")
    )
    return normalize_column_names(df).select(*schema.names)


def read_landing_stream(landing: Landing, files_per_batch: int) -> DataFrame:
    """Stream sales from the landing directory, with the source file path in `LANDED_AT`."""
    reader = _build_stream_reader(landing.spark, SALES, files_per_batch).option(
        "recursiveFileLookup", True
    )
    df = reader.parquet(f"{escape_glob(landing.folder.uri)}/{{{landing.pattern}}}")
    return normalize_column_names(
        df.withColumn(LANDED_AT, F.col("_metadata.file_path"))
    )


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. Spark may replay the last batch after a restart."""

    rows: DataFrame
    checkpoint_id: str
    number: int

    @property
    def note(self) -> dict[str, list]:
        """The commit metadata to write with this batch so that replays can be detected."""
        return {"last_batch": [self.checkpoint_id, self.number]}

    def is_new_to(self, table: Table) -> bool:
        """Return whether this batch has yet to be committed to `table`.

        Raises `CheckpointMismatchError` unless the table's last batch is this one or the previous
        one from the same checkpoint.
        """
        checkpoint_id, last_batch_id = table.notes.get(
            "last_batch", [self.checkpoint_id, -1]
        )
        if checkpoint_id != self.checkpoint_id or last_batch_id not in (
            self.number - 1,
            self.number,
        ):
            raise CheckpointMismatchError(
                f"{table.spec.name} was not written with this checkpoint. Restore the one that it"
                " was, or move the table's folder away to build it anew."
            )
        return last_batch_id < self.number


def start_stream(
    lake: Lakehouse,
    sink: TableSpec,
    stream_df: DataFrame,
    batch_handler: Callable[[MicroBatch], object],
    every: str | None = None,
    cache: bool = False,
    appends_to: Sequence[TableSpec] = (),
    name: str = "stream",
) -> StreamingQuery:
    """Start a streaming query that calls `batch_handler` for each micro-batch.

    `every` is the trigger interval; without it, the query processes the available files and stops.
    The checkpoint `name` is stored in the `sink` directory, so overwriting the table removes it
    and the stream restarts from the beginning. Enable `cache` if the handler reads each batch more
    than two or three times. The tables in `appends_to` are compacted periodically.
    """
    checkpoint_dir = lake.open(sink).home.subfolder(f"_progress/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The stream's session may have AQE, and therefore skew join handling, disabled. A union
        # inherits the session of its left side, which moves the batch to the lakehouse session.
        batch_df = no_rows(lake.spark, batch_df.schema).unionByName(batch_df)
        checkpoint_id = json.loads(checkpoint_dir.read_text("metadata"))["id"]
        try:
            with scratch_space(lake.spark):
                batch_handler(
                    MicroBatch(
                        batch_df.persist() if cache else batch_df,
                        checkpoint_id,
                        batch_id,
                    )
                )
        finally:
            batch_df.unpersist()
        for spec in appends_to if (batch_id + 1) % BATCHES_PER_COMPACTION == 0 else ():
            compact(lake, spec)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir.uri
    )
    return writer.trigger(**trigger).start()
