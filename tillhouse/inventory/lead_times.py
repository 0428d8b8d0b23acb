"""Replenishment lead times and the reorder levels needed to cover them.

Lead time is inferred from inventory snapshots, so it includes any delay in placing the order. It
runs from the first snapshot below the reorder level to the next one at or above it.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_between
from tillhouse.plans.cleaning import get_snapshots


def _get_stock_movements(inventory: DataFrame) -> DataFrame:
    """Return complete snapshots with lead time (`waited`) and usage (`drawn`) where observable."""
    stock = F.col("stock_level")
    reorder = F.col("reorder_level")
    day = F.col("snapshot_date")
    product_window = Window.partitionBy("product_id").orderBy(day)
    is_low_stock = stock < reorder
    was_low_stock = F.col("was_scarce")
    stock_decrease = F.col("drop")
    low_stock_since = F.max(F.when(is_low_stock & ~was_low_stock, day)).over(
        product_window
    )
    is_consecutive_day = F.datediff(day, F.lag(day).over(product_window)) == 1
    return (
        get_snapshots(inventory.where(stock.isNotNull() & reorder.isNotNull()))
        .withColumns(
            {
                "was_scarce": F.lag(is_low_stock, default=False).over(product_window),
                "drop": F.when(
                    is_consecutive_day, F.lag(stock).over(product_window) - stock
                ),
            }
        )
        .withColumns(
            {
                "waited": F.when(
                    was_low_stock & ~is_low_stock, days_between(low_stock_since, day)
                ),
                # Deliveries and stockouts both mask actual usage.
                "drawn": F.when((stock_decrease >= 0) & (stock > 0), stock_decrease),
            }
        )
    )


def summarize_supplier_lead_times(
    inventory: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return the restock count and lead time statistics for each supplier with a restock."""
    return (
        _get_stock_movements(inventory)
        .where(F.col("waited").isNotNull())
        .join(products, "product_id")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("n_restocks"),
            F.avg("waited").alias("average_days"),
            # Exact median is cheap here: one counter per distinct value, and values are whole days.
            F.median("waited").alias("median_days"),
            F.max("waited").alias("longest_days"),
        )
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
    )


def recommend_reorder_levels(
    inventory: DataFrame, service_level: float = 0.95
) -> DataFrame:
    """Compute the reorder level each product needs to meet the target cycle `service_level`.

    The level is expected lead time demand plus safety stock for demand variability. Every product
    with a snapshot gets a row. Metrics that require a completed restock, or two days of observed
    usage, are null when that history is missing.
    """
    product_ids = get_snapshots(inventory).select("product_id").distinct()
    safety_factor = NormalDist().inv_cdf(service_level)
    lead_time_demand = F.col("daily_draw") * F.col("lead_days")
    return (
        _get_stock_movements(inventory)
        .groupBy("product_id")
        .agg(
            F.max_by("reorder_level", "snapshot_date").alias("reorder_level"),
            F.avg("waited").alias("lead_days"),
            F.avg("drawn").alias("daily_draw"),
            F.stddev_samp("drawn").alias("draw_deviation"),
        )
        .join(product_ids, "product_id", "right")
        .withColumn(
            "safety_stock",
            safety_factor * F.col("draw_deviation") * F.sqrt("lead_days"),
        )
        .withColumn("needed_level", lead_time_demand + F.col("safety_stock"))
    )
