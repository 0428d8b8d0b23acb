"""Idempotent cleaning rules applied between the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    CORRUPT_DATE,
    SALE_DATE_COL,
    STRICT_DATE_PATTERN,
    STRICT_TIMESTAMP_PATTERN,
    parse_sale_date,
)
from tillhouse.functions.pricing import is_priced, stock_on_hand
from tillhouse.sources.schemas import STOCK_LEVELS


def _with_parsed_column(
    df: DataFrame, source_col: str, pattern: str, data_type: str, output_col: str
) -> DataFrame:
    """Parse `source_col` into `output_col`, dropping rows that fail the pattern or the cast.

    The pattern is applied as a separate filter so that Spark evaluates it only once per row.
    """
    parsed = df.where(F.col(source_col).rlike(pattern)).withColumn(
        output_col, F.col(source_col).try_cast(data_type)
    )
    return parsed.where(F.col(output_col).isNotNull())


def filter_priced_products(products: DataFrame) -> DataFrame:
    """Return products that have a base price and can therefore be sold."""
    return products.where(is_priced())


def clean_inventory(inventory: DataFrame) -> DataFrame:
    """Clamp negative stock levels to zero, keeping all records."""
    return inventory.withColumn("stock_level", stock_on_hand())


def get_snapshots(inventory: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Return cleaned inventory records that have a valid date, parsed into `date_col`."""
    return _with_parsed_column(
        clean_inventory(inventory),
        "inventory_date",
        STRICT_DATE_PATTERN,
        "date",
        date_col,
    )


def get_latest_snapshots(inventory: DataFrame) -> DataFrame:
    """Return the latest snapshot for each product.

    A product has one snapshot per day, so no tiebreaker is needed.
    """
    latest_levels = [
        F.max_by(name, "snapshot_date").alias(name) for name in STOCK_LEVELS
    ]
    latest_date = F.max("snapshot_date").alias("snapshot_date")
    return (
        get_snapshots(inventory).groupBy("product_id").agg(latest_date, *latest_levels)
    )


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Return the sales accepted by the historical load, with a parsed sale date.

    Only null dates and the point-of-sale corrupt-date sentinel are rejected. Other unparseable
    dates become null so that their revenue is retained. Input that already has the parsed date
    column is treated as validated and returned as is, which preserves partition pruning.
    """
    if SALE_DATE_COL in sales.columns:
        return sales
    return sales.where(F.col("sales_date") != CORRUPT_DATE).withColumn(
        SALE_DATE_COL, parse_sale_date()
    )


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Return sales with a parseable date, as required by incremental loads."""
    return filter_valid_sales(sales).where(F.col(SALE_DATE_COL).isNotNull())


def filter_timestamped_sales(sales: DataFrame) -> DataFrame:
    """Return sales with a valid timestamp, adding `sale_time` and the sale date."""
    parsed = _with_parsed_column(
        sales, "sales_date", STRICT_TIMESTAMP_PATTERN, "timestamp_ntz", "sale_time"
    )
    return parsed.withColumn(SALE_DATE_COL, F.col("sale_time").cast("date"))


def get_goods_receipts(deliveries: DataFrame) -> DataFrame:
    """Return received deliveries with positive units, adding `received_on` and nulling NaN costs."""
    received = deliveries.where(F.col("received_at").isNotNull() & (F.col("units") > 0))
    cost = F.when(is_priced("unit_cost"), F.col("unit_cost"))
    return received.withColumns(
        {"unit_cost": cost, "received_on": F.to_date("received_at")}
    )
