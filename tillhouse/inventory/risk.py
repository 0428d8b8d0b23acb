"""Current inventory risk, risk status transitions and stockout periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_between
from tillhouse.functions.pricing import risk_status
from tillhouse.plans.cleaning import get_snapshots


def _product_date_window() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("snapshot_date")


def get_current_risk(inventory: DataFrame) -> DataFrame:
    """Return each product's latest snapshot with its risk status, status start date and age."""
    snapshots = get_snapshots(inventory).withColumn("risk_status", risk_status())
    latest_date = get_snapshots(inventory, "day").agg(F.max("day")).scalar()
    status_changed = ~F.col("risk_status").eqNullSafe(
        F.lag("risk_status").over(_product_date_window())
    )
    return (
        snapshots.withColumns(
            {
                "changed_on": F.when(status_changed, F.col("snapshot_date")),
                "next_count": F.lead("snapshot_date").over(_product_date_window()),
            }
        )
        .withColumn("status_since", F.max("changed_on").over(_product_date_window()))
        .where(F.col("next_count").isNull())
        .select(
            "product_id",
            "snapshot_date",
            "stock_level",
            "reorder_level",
            "risk_status",
            "status_since",
            days_between("snapshot_date", latest_date).alias("age_days"),
        )
    )


def count_status_transitions(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Count day-over-day transitions for each pair of risk statuses, per category."""
    product_transitions = (
        get_snapshots(inventory)
        .withColumn("from_status", risk_status())
        .withColumns(
            {
                "to_status": F.lead("from_status").over(_product_date_window()),
                "next_count": F.lead("snapshot_date").over(_product_date_window()),
            }
        )
        .where(F.datediff("next_count", "snapshot_date") == 1)
        .groupBy("product_id", "from_status", "to_status")
        .count()
    )
    from_status_total = F.sum("n_transitions").over(
        Window.partitionBy("category", "from_status")
    )
    return (
        product_transitions.join(products, "product_id", "left")
        .groupBy("category", "from_status", "to_status")
        .agg(F.sum("count").alias("n_transitions"))
        .withColumn("share", F.col("n_transitions") / from_status_total)
    )


def find_stockout_periods(inventory: DataFrame) -> DataFrame:
    """Return each run of consecutive out-of-stock snapshots and the restock that ended it, if any.

    Missing snapshots and null stock levels do not end a stockout period.
    """
    in_stock = F.col("stock_level") > 0
    stockout_date = F.when(~in_stock, F.col("snapshot_date"))
    # Gaps and islands: a stockout and its restock have the same number of prior in-stock snapshots.
    period_id = F.count_if(in_stock).over(
        _product_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_snapshots(inventory.where(F.col("stock_level").isNotNull()))
        .withColumn("spell", period_id)
        .groupBy("product_id", "spell")
        .agg(
            F.min(stockout_date).alias("start_date"),
            F.max(stockout_date).alias("last_out_date"),
            F.count(stockout_date).alias("n_snapshots"),
            F.max(F.when(in_stock, F.col("snapshot_date"))).alias("restock_date"),
            F.max(F.when(in_stock, F.col("stock_level"))).alias("restock_level"),
        )
        .where(F.col("n_snapshots") > 0)
        .withColumn("days_to_restock", days_between("start_date", "restock_date"))
        .drop("spell")
    )
