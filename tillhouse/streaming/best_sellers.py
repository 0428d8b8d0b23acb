"""Approximate daily best sellers, tracked with a fixed number of counters.

The counters form a Misra-Gries summary that is merged per micro-batch (Agarwal et al., 2012): add
the batch's exact counts, keep the top `capacity` counters, and subtract the largest evicted counter
from each. A product is undercounted by at most 1 / (`capacity` + 1) of the day's sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import SALE_DATE_COL, week_start
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.plans.cleaning import filter_dated_sales
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import TableSpec
from tillhouse.streaming.runner import MicroBatch, start_stream

SALES_COUNTERS = TableSpec(
    "best_seller_counters", "week", lambda: week_start(SALE_DATE_COL)
)


def merge_counters(
    existing_df: DataFrame | None, sales: DataFrame, capacity: int
) -> DataFrame:
    """Merge sales into the summary, keeping at most `capacity` products per day.

    `counter` determines which products are retained. `seen` counts a product's sales since it last
    entered the summary and is the more accurate estimate. `day_rows` is the exact daily count.
    """
    counters_df = sales.groupBy(SALE_DATE_COL, "product_id").agg(
        F.count("*").alias("counter"), F.count("*").alias("seen")
    )
    daily_totals_df = sales.groupBy(SALE_DATE_COL).agg(F.count("*").alias("day_rows"))
    if existing_df is not None:
        counters_df = (
            counters_df.unionByName(existing_df.drop("day_rows"))
            .groupBy(SALE_DATE_COL, "product_id")
            .agg(F.sum("counter").alias("counter"), F.sum("seen").alias("seen"))
        )
        daily_totals_df = (
            daily_totals_df.unionByName(
                existing_df.select(SALE_DATE_COL, "day_rows").distinct()
            )
            .groupBy(SALE_DATE_COL)
            .agg(F.sum("day_rows").alias("day_rows"))
        )
    is_evicted = F.col("position") > capacity
    max_evicted = F.max(F.when(is_evicted, F.col("counter"))).over(
        Window.partitionBy(SALE_DATE_COL)
    )
    return (
        top_n_per_group(
            counters_df,
            [SALE_DATE_COL],
            [F.desc("counter"), "product_id"],
            capacity + 1,
        )
        .withColumn("counter", F.col("counter") - F.zeroifnull(max_evicted))
        .where(~is_evicted)
        .drop("position")
        .join(daily_totals_df, SALE_DATE_COL)
    )


def stream_sales_counters(
    lake: Lakehouse, sales: DataFrame, every: str | None = None, capacity: int = 2000
) -> StreamingQuery:
    """Start a stream that merges incoming sales into the stored daily summaries."""

    def merge_batch(batch: MicroBatch) -> None:
        table = lake.open(SALES_COUNTERS)
        if batch.is_new_to(table):
            weeks = table.partitions_of(batch.rows) if table.exists else []
            merged_df = merge_counters(
                table.read(weeks) if weeks else None, batch.rows, capacity
            )
            table.replace_partitions(merged_df, weeks, batch.note)

    valid_sales_df = filter_dated_sales(
        sales.where(F.col("product_id").isNotNull())
    ).select(SALE_DATE_COL, "product_id")
    return start_stream(lake, SALES_COUNTERS, valid_sales_df, merge_batch, every)


def read_best_sellers(lake: Lakehouse, top_n: int = 20) -> DataFrame:
    """Return each day's `top_n` products with estimated sale counts and the exact daily total."""
    rank_window = Window.partitionBy(SALE_DATE_COL).orderBy(
        F.desc("seen"), "product_id"
    )
    return (
        lake.read(SALES_COUNTERS)
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .select(
            SALE_DATE_COL,
            F.col("position").cast("long"),
            "product_id",
            F.col("seen").alias("estimated_rows"),
            "day_rows",
        )
    )
