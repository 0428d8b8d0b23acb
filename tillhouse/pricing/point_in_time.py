"""Point-in-time pricing using the data available at the time of each sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.functions.pricing import is_priced
from tillhouse.operators.asof import join_as_of_day, join_as_of_second
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.plans.cleaning import (
    filter_dated_sales,
    get_snapshots,
    filter_timestamped_sales,
)
from tillhouse.plans.enrichment import with_price, with_product, with_stock
from tillhouse.sources.schemas import CHANGE_ORDER
from tillhouse.sources.tables import TableSpec

BASE_PRICE_HISTORY = TableSpec("base_price_history")


def price_from_last_known_stock(
    sales: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Price each dated sale from the latest complete snapshot as of its date, regardless of age."""
    complete_snapshots = (
        get_snapshots(inventory)
        .where(F.col("stock_level").isNotNull() & F.col("reorder_level").isNotNull())
        .drop("inventory_date")
    )
    sales_with_stock = join_as_of_day(
        filter_dated_sales(sales),
        complete_snapshots,
        ["product_id"],
        SALE_DATE_COL,
        "snapshot_date",
    )
    return with_price(with_product(sales_with_stock, products)).select(
        "sales_id",
        "product_id",
        SALE_DATE_COL,
        "snapshot_date",
        "stock_level",
        "reorder_level",
        "dynamic_unit_price",
        "total_sale_amount",
    )


def _listed_price(is_deleted: Column) -> Column:
    """Return the base price, or null if the product is unpriced or deleted."""
    return F.when(is_priced() & ~is_deleted, F.col("base_price"))


def _initial_prices(products: DataFrame, output_col: str) -> DataFrame:
    return products.select("product_id", _listed_price(F.lit(False)).alias(output_col))


def _price_changes(product_updates: DataFrame, output_col: str) -> DataFrame:
    price = _listed_price(F.col("is_deleted")).alias(output_col)
    return product_updates.select("product_id", *CHANGE_ORDER, price)


def price_from_catalog_as_of(
    sales: DataFrame,
    products: DataFrame,
    product_updates: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Price timestamped sales from the base price as of sale time, dropping those without one."""
    sales_with_stock = with_stock(filter_timestamped_sales(sales), inventory)
    sales_with_updates = join_as_of_second(
        sales_with_stock,
        _price_changes(product_updates, "changed_price"),
        ["product_id"],
        "sale_time",
        CHANGE_ORDER,
    )
    is_unchanged = F.col("changed_at").isNull()
    base_price = F.when(is_unchanged, F.col("first_price")).otherwise(
        F.col("changed_price")
    )
    sales_with_base_price = (
        sales_with_updates.join(
            _initial_prices(products, "first_price"), "product_id", "left"
        )
        .withColumn("base_price", base_price)
        .where(F.col("base_price").isNotNull())
    )
    return with_price(sales_with_base_price).select(
        "sales_id",
        "product_id",
        "sale_time",
        "changed_at",
        "base_price",
        "dynamic_unit_price",
        "total_sale_amount",
    )


def build_price_history(products: DataFrame, product_updates: DataFrame) -> DataFrame:
    """Build a gapless, versioned SCD Type 2 base price history; a null price means not for sale.

    A faulty feed can send unbounded updates for one product. To avoid sorting a skewed key in a
    single task, updates are processed in one-minute buckets, and adjacent buckets are then linked
    through a summary with one row per product and minute.
    """
    price_events = _initial_prices(products, "base_price").unionByName(
        _price_changes(product_updates, "base_price"), allowMissingColumns=True
    )
    changed_at = F.col("changed_at")
    minute = (
        F.unix_date(changed_at.cast("date")).cast("long") * 1440
        + F.hour(changed_at) * 60
        + F.minute(changed_at)
    )
    bucket_keys = ["product_id", "minute"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("changed_at")
    # Wrap the minute in a struct to make the join null-safe: initial catalog rows have no minute.
    candidates = (
        get_latest_per_key(price_events, ["product_id", "changed_at"], ["change_id"])
        .withColumn("minute", F.struct(minute))
        .withColumn("opens_minute", F.row_number().over(bucket_window) == 1)
        .withColumn(
            "same_price",
            F.col("base_price").eqNullSafe(F.lag("base_price").over(bucket_window)),
        )
        .where(F.col("opens_minute") | ~F.col("same_price"))
    )
    period_starts = candidates.join(
        _link_minute_buckets(candidates), bucket_keys
    ).where(~F.col("opens_minute") | F.col("opens_period"))
    return period_starts.select(
        "product_id",
        (F.col("earlier_periods") + F.row_number().over(bucket_window)).alias(
            "version"
        ),
        "base_price",
        changed_at.alias("valid_from"),
        F.coalesce(F.lead(changed_at).over(bucket_window), "next_start").alias(
            "valid_to"
        ),
    )


def _link_minute_buckets(candidates: DataFrame) -> DataFrame:
    """Flag buckets whose first row starts a period; add the prior period count and next start."""
    later_start = F.when(~F.col("opens_minute"), F.col("changed_at"))
    buckets = candidates.groupBy("product_id", "minute").agg(
        F.max(F.when(F.col("opens_minute"), F.col("base_price"))).alias("first_price"),
        F.max_by("base_price", F.struct("changed_at")).alias("last_price"),
        F.min("changed_at").alias("first_time"),
        F.min(later_start).alias("first_later_start"),
        F.count(later_start).alias("n_later_starts"),
    )
    asc_window = Window.partitionBy("product_id").orderBy("minute")
    desc_window = Window.partitionBy("product_id").orderBy(F.desc("minute"))
    preceding_frame = (Window.unboundedPreceding, -1)
    is_price_unchanged = F.col("first_price").eqNullSafe(
        F.lag("last_price").over(asc_window)
    )
    is_period_start = F.col("opens_period")
    n_starts = F.col("n_later_starts") + is_period_start.cast("long")
    first_start = F.when(is_period_start, F.col("first_time")).otherwise(
        F.col("first_later_start")
    )
    return buckets.withColumn(
        "opens_period", (F.row_number().over(asc_window) == 1) | ~is_price_unchanged
    ).select(
        "product_id",
        "minute",
        is_period_start,
        F.zeroifnull(
            F.sum(n_starts).over(asc_window.rowsBetween(*preceding_frame))
        ).alias("earlier_periods"),
        F.min(first_start)
        .over(desc_window.rowsBetween(*preceding_frame))
        .alias("next_start"),
    )
