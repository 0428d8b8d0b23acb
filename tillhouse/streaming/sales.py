"""Sales streams: silver and gold ingestion, deduplication and sliding window aggregation."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.pricing import select_by_price_tier
from tillhouse.plans.cleaning import filter_timestamped_sales
from tillhouse.plans.incremental import price_new_sales
from tillhouse.plans.notices import load_notified_files
from tillhouse.session import default_settings
from tillhouse.sources.lakehouse import (
    LOADED_FILES,
    SALES_QUARANTINE,
    SILVER_SALES,
    Lakehouse,
)
from tillhouse.sources.landing import LANDED_AT, Landing, file_names_to_df
from tillhouse.sources.schemas import SALE_COLUMNS
from tillhouse.sources.tables import TableSpec
from tillhouse.streaming.runner import MicroBatch, read_landing_stream, start_stream

DISTINCT_SALES = TableSpec("distinct_live_sales")
CATEGORY_WINDOWS = TableSpec(
    "category_windows", "window_day", lambda: F.col("window_start").cast("date")
)

LOAD_TABLES = (SILVER_SALES, SALES_QUARANTINE, LOADED_FILES)

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_into_silver(
    lake: Lakehouse,
    landing: Landing,
    every: str | None = None,
    new_columns: bool = True,
    files_per_batch: int = 1000,
    name: str = "landed_files",
) -> StreamingQuery:
    """Ingest sales files as they arrive and refresh the daily gold table after each batch.

    The loaded files table determines which files are new; the checkpoint `name` is only an
    optimization. No file is duplicated or skipped after loading files by name, losing the
    checkpoint or reloading the history. Each file is read with its own schema and priced from the
    silver tables as of load time.
    """

    def load_batch(batch: MicroBatch) -> None:
        try:
            file_names = batch.rows.distinct().select(landing.file_name()).collect()
            files_df = file_names_to_df(
                lake.spark, [file_name for (file_name,) in file_names]
            )
        except (Py4JJavaError, PySparkException):
            # An unreadable file would fail this batch on every retry. Let the loader isolate it.
            files_df = landing.listing()
        load_notified_files(lake, landing, files_df, new_columns=new_columns)

    source_paths_df = read_landing_stream(landing, files_per_batch).select(LANDED_AT)
    return start_stream(
        lake,
        SILVER_SALES,
        source_paths_df,
        load_batch,
        every,
        appends_to=LOAD_TABLES,
        name=name,
    )


def stream_from_file_notifications(
    lake: Lakehouse,
    landing: Landing,
    notifications_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest sales files from file notifications, without listing the landing directory."""

    def load_batch(batch: MicroBatch) -> None:
        load_notified_files(lake, landing, batch.rows)

    return start_stream(
        lake,
        SILVER_SALES,
        notifications_df,
        load_batch,
        every,
        appends_to=LOAD_TABLES,
        name="announced_files",
    )


def stream_distinct_sales(
    lake: Lakehouse, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each sale and drop duplicates, however late they arrive.

    Sales are first deduplicated within each input partition, so a heavily duplicated sale does not
    skew the task that holds its state. The state includes every sale seen and would outgrow the
    heap, so it is stored in RocksDB unless the session configures another state store.
    """

    def append_batch(batch: MicroBatch) -> None:
        table = lake.open(DISTINCT_SALES)
        if batch.is_new_to(table):
            table.append(batch.rows, batch.note)
        else:
            # A replayed batch must be fully evaluated for its state to be committed.
            batch.rows.count()

    salted_df = sales.select(*SALE_COLUMNS, F.spark_partition_id().alias("salt"))
    deduplicated_df = salted_df.dropDuplicates().drop("salt").dropDuplicates()
    with default_settings(sales.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return start_stream(
            lake,
            DISTINCT_SALES,
            deduplicated_df,
            append_batch,
            every,
            appends_to=[DISTINCT_SALES],
        )


def stream_window_totals(
    lake: Lakehouse,
    sales: DataFrame,
    every: str | None = None,
    length: str = "15 minutes",
    step: str = "5 minutes",
) -> StreamingQuery:
    """Aggregate sale counts, units and revenue by category over sliding windows of sale time.

    A late sale can update any window, so a state store would grow without bound. Totals are
    accumulated in the target table instead, and each batch rewrites only the affected days.
    """
    group_keys = ["window_start", "window_end", "category"]
    metrics = {
        "n_sales": F.count("*"),
        "n_scarce": F.count_if(
            select_by_price_tier(scarce=True, overstock=False, base=False)
        ),
        "units": F.sum("quantity"),
        "revenue": F.sum("total_sale_amount"),
    }

    def assign_windows(df: DataFrame) -> DataFrame:
        window = F.window("sale_time", length, step)
        return df.withColumn("window", window).withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )

    def merge_batch(batch: MicroBatch) -> None:
        table = lake.open(CATEGORY_WINDOWS)
        if not batch.is_new_to(table):
            return
        per_second_df = (
            price_new_sales(lake, batch.rows)
            .groupBy("sale_time", "category")
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
        )
        totals_df = assign_windows(per_second_df).select(*group_keys, *metrics)
        affected_days = []
        if table.exists:
            affected_days = table.partitions_of(
                assign_windows(batch.rows.select("sale_time"))
            )
            totals_df = totals_df.unionByName(table.read(affected_days))
        merged_df = totals_df.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        table.replace_partitions(merged_df, affected_days, batch.note)

    return start_stream(
        lake, CATEGORY_WINDOWS, filter_timestamped_sales(sales), merge_batch, every
    )
