"""Price a stream of sales using a stream of stock counts.

A stream-stream join could only emit a sale once no earlier count can still arrive, but counts can
be arbitrarily late. Instead, each sale is written immediately using the latest applicable count
and repriced whenever a late count arrives that was issued at or before the sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import SALE_DATE_COL, week_start
from tillhouse.operators.asof import join_as_of_second
from tillhouse.operators.joins import allow_skew_join
from tillhouse.plans.cleaning import get_snapshots, filter_timestamped_sales
from tillhouse.plans.enrichment import with_price, with_product, with_stock
from tillhouse.plans.incremental import read_stock_for_sales
from tillhouse.sources.lakehouse import SILVER_PRODUCTS, Lakehouse
from tillhouse.sources.schemas import COUNT_ORDER, STOCK_LEVELS
from tillhouse.sources.tables import Table, TableSpec
from tillhouse.streaming.runner import MicroBatch, start_stream

LIVE_COUNTS = TableSpec(
    "live_stock_counts", "stock_week", lambda: week_start(SALE_DATE_COL)
)
LIVE_PRICED_SALES = TableSpec("live_priced_sales", SALE_DATE_COL)

_JOIN_KEYS = ["product_id", SALE_DATE_COL]
_SALE_COLUMNS = [
    "sales_id",
    "product_id",
    "sale_time",
    SALE_DATE_COL,
    "quantity",
    "discount",
]
_PRICE_INPUT_COLUMNS = [*_SALE_COLUMNS, "base_price", *STOCK_LEVELS]
_COUNT_COLUMNS = [*_JOIN_KEYS, *COUNT_ORDER, "counted"]


def _join_counts_as_of_sale(sales: DataFrame, counts: DataFrame) -> DataFrame:
    return join_as_of_second(
        sales, counts, _JOIN_KEYS, "sale_time", COUNT_ORDER, keyed_by_day=True
    )


def _priced(sales: DataFrame) -> DataFrame:
    """Price sales using the matched stock count, falling back to their existing stock levels."""
    levels = F.coalesce("counted", F.struct(*STOCK_LEVELS))
    with_levels_df = sales.withColumns({name: levels[name] for name in STOCK_LEVELS})
    return with_price(with_levels_df.select(*_PRICE_INPUT_COLUMNS, "update_id"))


def _price_new_sales(lake: Lakehouse, sales: DataFrame, counts: DataFrame) -> DataFrame:
    with_stock_df = with_stock(
        _join_counts_as_of_sale(sales, counts), read_stock_for_sales(lake, sales)
    )
    return _priced(with_product(with_stock_df, lake.read(SILVER_PRODUCTS)))


def _flag_sales_for_repricing(
    existing_df: DataFrame, new_counts_df: DataFrame
) -> DataFrame:
    """Add an `is_due` flag that is true if a new count was issued at or before the sale."""
    earliest_df = allow_skew_join(
        new_counts_df.groupBy(*_JOIN_KEYS).agg(F.min("updated_at").alias("since"))
    )
    needs_repricing = F.col("since").isNotNull() & (
        F.col("sale_time") >= F.col("since")
    )
    return (
        existing_df.join(earliest_df, _JOIN_KEYS, "left")
        .withColumn("is_due", needs_repricing)
        .drop("since")
    )


def _find_stale_files(priced_table: Table, new_counts_df: DataFrame) -> list[str]:
    """Return the files containing sales that need repricing.

    Most counts are recent, so Parquet predicate pushdown skips the earlier sales.
    """
    earliest_df = new_counts_df.groupBy(F.col(SALE_DATE_COL).cast("string")).agg(
        F.min("updated_at").cast("string")
    )
    earliest_by_date = dict(earliest_df.collect())
    lower_bound = F.lit(min(earliest_by_date.values(), default=None)).cast(
        "timestamp_ntz"
    )

    def filter_stale_sales(existing_df: DataFrame) -> DataFrame:
        recent_df = existing_df.where(F.col("sale_time") >= lower_bound)
        return _flag_sales_for_repricing(recent_df, new_counts_df).where("is_due")

    return priced_table.files_with(earliest_by_date.keys(), filter_stale_sales)


def _reprice_sales(
    existing_df: DataFrame, new_counts_df: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return all existing sales, repricing those affected by the new counts."""
    flagged_df = _flag_sales_for_repricing(existing_df, new_counts_df)
    stale_df = _join_counts_as_of_sale(
        flagged_df.where("is_due").select(*_PRICE_INPUT_COLUMNS), counts
    )
    return _priced(stale_df).unionByName(
        flagged_df.where(~F.col("is_due")).drop("is_due")
    )


def stream_live_prices(
    lake: Lakehouse, sales: DataFrame, counts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Price each timestamped sale using the latest count for its product and day as of sale time.

    Sales without such a count fall back to the day's opening stock in the silver inventory.
    """

    def price_batch(batch: MicroBatch) -> None:
        counts_table = lake.open(LIVE_COUNTS)
        priced_table = lake.open(LIVE_PRICED_SALES)
        is_count = F.col("counted").isNotNull()
        new_counts_df = batch.rows.where(is_count).select(*_COUNT_COLUMNS)
        if batch.is_new_to(counts_table):
            counts_table.append(new_counts_df, batch.note)
        if not batch.is_new_to(priced_table):
            return

        all_counts_df = counts_table.read(counts_table.partitions_of(batch.rows))
        priced_df = _price_new_sales(
            lake, batch.rows.where(~is_count).select(*_SALE_COLUMNS), all_counts_df
        )
        stale_files = (
            _find_stale_files(priced_table, new_counts_df)
            if priced_table.exists
            else []
        )
        if stale_files:
            existing_df = priced_table.read_files(stale_files)
            priced_df = priced_df.unionByName(
                _reprice_sales(existing_df, new_counts_df, all_counts_df)
            )
        priced_table.replace_files(priced_df, stale_files, batch.note)

    snapshots_df = (
        get_snapshots(counts, SALE_DATE_COL)
        .withColumn("counted", F.struct(*STOCK_LEVELS))
        .select(*_COUNT_COLUMNS)
    )
    events_df = (
        filter_timestamped_sales(sales)
        .select(*_SALE_COLUMNS)
        .unionByName(snapshots_df, allowMissingColumns=True)
    )
    tables = [LIVE_COUNTS, LIVE_PRICED_SALES]
    return start_stream(
        lake,
        LIVE_PRICED_SALES,
        events_df,
        price_batch,
        every,
        cache=True,
        appends_to=tables,
    )


def read_live_prices(lake: Lakehouse) -> DataFrame:
    """Return the priced sales with the stock count used to price each one."""
    return lake.read(LIVE_PRICED_SALES).select(
        "sales_id",
        "product_id",
        "sale_time",
        "update_id",
        *STOCK_LEVELS,
        "dynamic_unit_price",
        "total_sale_amount",
    )
