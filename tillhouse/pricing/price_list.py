"""Current and historical dynamic prices derived from inventory snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_between
from tillhouse.functions.pricing import dynamic_price, price_factor, price_tier
from tillhouse.plans.cleaning import (
    get_latest_snapshots,
    filter_priced_products,
    get_snapshots,
)
from tillhouse.plans.enrichment import with_product


def current_prices(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each priced product's price at its latest snapshot, falling back to the base price."""
    return (
        filter_priced_products(products)
        .join(get_latest_snapshots(inventory), "product_id", "left")
        .select(
            "product_id",
            "base_price",
            "snapshot_date",
            "stock_level",
            "reorder_level",
            price_tier().alias("price_tier"),
            dynamic_price().alias("dynamic_unit_price"),
        )
    )


def tier_changes(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each product's price tier changes with the number of days in the previous tier."""
    product_window = Window.partitionBy("product_id").orderBy("change_date")
    changes = (
        get_snapshots(inventory, "change_date")
        .select("product_id", "change_date", price_factor().alias("factor"))
        .withColumn("old_factor", F.lag("factor").over(product_window))
        .where(~F.col("factor").eqNullSafe(F.col("old_factor")))
        .withColumn("held_since", F.lag("change_date").over(product_window))
        .where(F.col("old_factor").isNotNull())
    )
    return with_product(changes, products).select(
        "product_id",
        "change_date",
        (F.col("base_price") * F.col("old_factor")).alias("old_price"),
        (F.col("base_price") * F.col("factor")).alias("new_price"),
        days_between("held_since", "change_date").alias("days_held"),
    )
