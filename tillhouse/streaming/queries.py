"""Run each streaming job to completion over the recorded feeds in a raw data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import gold, incremental, silver
from tillhouse.plans.scratch import lake_with_history, lake_with_price_inputs
from tillhouse.sources.lakehouse import SILVER_SALES, Lakehouse
from tillhouse.sources.landing import Landing
from tillhouse.sources.raw import RawData
from tillhouse.sources.schemas import INVENTORY_UPDATES, SALES
from tillhouse.sources.tables import no_rows
from tillhouse.streaming import best_sellers, live_pricing, sales, stock
from tillhouse.streaming.runner import read_feed


def _read_sales_feed(raw: RawData) -> DataFrame:
    return read_feed(raw.spark, raw.path("live_sales"), SALES)


def _read_inventory_feed(raw: RawData) -> DataFrame:
    return read_feed(raw.spark, raw.path("inventory_updates"), INVENTORY_UPDATES)


def _stream_recorded_sales(lake: Lakehouse, raw: RawData) -> None:
    landing = Landing(raw.spark, raw.folder.uri, "live_sales.parquet")
    sales.stream_into_silver(lake, landing, new_columns=False).awaitTermination()


def stream_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, price and append the live sales to an empty silver table, and return it."""
    raw = RawData(spark, data_dir)
    lake = lake_with_price_inputs(raw)
    _stream_recorded_sales(lake, raw)
    if not lake.open(SILVER_SALES).exists:
        incremental.append_sales(lake, no_rows(spark, SALES))
    return lake.read(SILVER_SALES)


def stream_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the live sales to the historical data and return the final daily gold table."""
    raw = RawData(spark, data_dir)
    lake = lake_with_history(raw)
    gold.refresh_sales_daily(lake)
    _stream_recorded_sales(lake, raw)
    return gold.read_sales_daily(lake)


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated live sales, keeping distinct sales that share an ID."""
    lake = Lakehouse.scratch(spark)
    sales.stream_distinct_sales(
        lake, _read_sales_feed(RawData(spark, data_dir))
    ).awaitTermination()
    return lake.read(sales.DISTINCT_SALES)


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live revenue per category in 15-minute windows that slide every 5 minutes."""
    raw = RawData(spark, data_dir)
    lake = lake_with_price_inputs(raw)
    sales.stream_window_totals(lake, _read_sales_feed(raw)).awaitTermination()
    return lake.read(sales.CATEGORY_WINDOWS)


def stream_inventory_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock, risk status and price after applying the inventory updates."""
    raw = RawData(spark, data_dir)
    lake = lake_with_price_inputs(raw)
    stock.stream_current_stock(lake, _read_inventory_feed(raw)).awaitTermination()
    return lake.read(stock.CURRENT_STOCK).drop("update_id")


def stream_stock_depletion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and times at which live sales depleted a product's opening stock."""
    raw = RawData(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    silver.publish_inventory(lake, raw.inventory)
    stock.stream_depletion_alerts(lake, _read_sales_feed(raw)).awaitTermination()
    return lake.read(stock.DEPLETION_ALERTS)


def stream_live_stock_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live sales, each priced using the latest streamed stock count as of sale time."""
    raw = RawData(spark, data_dir)
    lake = lake_with_price_inputs(raw)
    live_pricing.stream_live_prices(
        lake, _read_sales_feed(raw), _read_inventory_feed(raw)
    ).awaitTermination()
    return live_pricing.read_live_prices(lake)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 20 products per day by number of live sales, using bounded state."""
    lake = Lakehouse.scratch(spark)
    sales_df = _read_sales_feed(RawData(spark, data_dir))
    best_sellers.stream_sales_counters(lake, sales_df).awaitTermination()
    return best_sellers.read_best_sellers(lake)
