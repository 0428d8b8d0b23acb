"""FIFO aging and cost valuation of on-hand inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_between
from tillhouse.plans.cleaning import get_latest_snapshots, get_goods_receipts
from tillhouse.session import materialize

_PRODUCT_DAY_KEYS = ["product_id", "received_on"]


def allocate_stock_to_receipts(
    inventory: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Allocate each product's latest stock to receipts before the snapshot date, newest first.

    Unallocated stock is returned as a row with a null `delivery_id`. Stock is allocated to daily
    totals first, so only receipts on days with an allocation need to be sorted.
    """
    stock = F.col("stock_level")
    units = F.col("units")
    on_hand = get_latest_snapshots(inventory.where(stock.isNotNull())).where(stock > 0)
    receipts = get_goods_receipts(deliveries).distinct()
    daily_receipts = receipts.groupBy(*_PRODUCT_DAY_KEYS).agg(
        F.sum(units).alias("units")
    )
    eligible_units = F.when(
        F.col("received_on") < F.col("snapshot_date"), units
    ).otherwise(0)
    product_window = Window.partitionBy("product_id")
    cumulative_units = F.sum(eligible_units).over(
        product_window.orderBy(F.desc("received_on"))
    )
    daily_allocations = materialize(
        on_hand.join(daily_receipts, "product_id", "left").select(
            *_PRODUCT_DAY_KEYS,
            "snapshot_date",
            F.least(eligible_units, stock - cumulative_units + eligible_units).alias(
                "day_share"
            ),
            (stock - F.sum(eligible_units).over(product_window)).alias("left_over"),
        )
    )

    receipt_window = Window.partitionBy(*_PRODUCT_DAY_KEYS).orderBy(
        F.desc("received_at"), F.desc("delivery_id")
    )
    allocated_units = F.least(
        units, F.col("day_share") - F.sum(units).over(receipt_window) + units
    )
    allocated = receipts.join(
        daily_allocations.where(F.col("day_share") > 0), _PRODUCT_DAY_KEYS
    ).select(
        "product_id",
        "delivery_id",
        "snapshot_date",
        allocated_units.alias("units_on_hand"),
        days_between("received_on", "snapshot_date").alias("age_days"),
        (allocated_units * F.col("unit_cost")).alias("cost_value"),
    )
    remaining_units = F.col("left_over").alias("units_on_hand")
    unallocated = daily_allocations.select(
        "product_id", "snapshot_date", remaining_units
    ).distinct()
    return allocated.unionByName(unallocated, allowMissingColumns=True).where(
        F.col("units_on_hand") > 0
    )
