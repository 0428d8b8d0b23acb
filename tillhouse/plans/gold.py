"""The gold layer: daily sales and inventory risk for the dashboard.

Daily gold is derived from a table of daily totals. Each load updates those totals incrementally,
so its cost scales with the new rows rather than the full history. Each gold table records its
source version: a refresh is a no-op if the table is current and catches up after an interrupted run.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.functions.pricing import risk_status
from tillhouse.session import run_concurrently
from tillhouse.sources.lakehouse import (
    DAILY_TOTALS,
    GOLD_INVENTORY_RISK,
    GOLD_SALES_DAILY,
    SILVER_INVENTORY,
    SILVER_SALES,
    Lakehouse,
)
from tillhouse.sources.tables import PartitionValue, Table

_SOURCE_VERSION_KEY = "reflects"


def daily_totals(silver_sales: DataFrame) -> DataFrame:
    """Aggregate sales into additive daily totals, which unlike averages can be merged later."""
    return silver_sales.groupBy(SALE_DATE_COL).agg(
        F.count("*").alias("n_sales"),
        F.sum("quantity").alias("units"),
        F.sum("total_sale_amount").alias("revenue"),
        F.sum("dynamic_unit_price").alias("price_sum"),
    )


def daily_metrics(totals: DataFrame) -> DataFrame:
    """Derive the dashboard metrics. The average price is per sale, not weighted by quantity."""
    return totals.select(
        SALE_DATE_COL,
        F.col("revenue").alias("daily_revenue"),
        F.col("units").alias("units_sold"),
        (F.col("price_sum") / F.col("n_sales")).alias("average_selling_price"),
    )


def add_to_totals(
    totals: Table,
    sales: DataFrame,
    replaced_partitions: Collection[PartitionValue] = (),
) -> None:
    """Add new silver sales to the stored totals, first resetting those of `replaced_partitions`."""
    date_key = F.coalesce(F.col(SALE_DATE_COL).cast("string"), F.lit(""))
    retained = totals.read().where(
        ~date_key.isin([value or "" for value in replaced_partitions])
    )
    sums = [
        F.sum(name).alias(name) for name in retained.columns if name != SALE_DATE_COL
    ]
    totals.replace(
        retained.unionByName(daily_totals(sales))
        .coalesce(1)
        .groupBy(SALE_DATE_COL)
        .agg(*sums)
    )


def refresh_sales_daily(lake: Lakehouse, rebuild: bool = False) -> Table:
    """Bring `gold_sales_daily` up to date with silver.

    An externally written table is overwritten, including its schema. After a historical load, or
    when `rebuild` is set, all daily totals are recomputed from silver.
    """
    gold, totals, silver = map(
        lake.open, (GOLD_SALES_DAILY, DAILY_TOTALS, SILVER_SALES)
    )
    lake.show_in_catalog(silver, gold)
    if rebuild or not totals.exists:
        totals.replace(daily_totals(silver.read()))
    if gold.notes.get(_SOURCE_VERSION_KEY) == totals.last_write:
        return gold
    sorted_totals = (
        totals.read().coalesce(1).sortWithinPartitions(F.desc(SALE_DATE_COL))
    )
    return gold.replace(
        daily_metrics(sorted_totals), {_SOURCE_VERSION_KEY: totals.last_write}
    )


def read_sales_daily(lake: Lakehouse) -> DataFrame:
    """Read the gold daily sales, ordered by date descending with nulls last."""
    return lake.read(GOLD_SALES_DAILY).orderBy(F.desc_nulls_last(SALE_DATE_COL))


def restated_days(totals_before: DataFrame, lake: Lakehouse) -> DataFrame:
    """Return dates that gained sales since `totals_before` was read, with old and new metrics."""
    before = totals_before.select(
        SALE_DATE_COL,
        F.col("n_sales").alias("n_before"),
        F.col("revenue").alias("revenue_before"),
        F.col("units").alias("units_before"),
    )
    changes = (
        lake.read(DAILY_TOTALS)
        .join(before, SALE_DATE_COL, "left")
        .select(
            SALE_DATE_COL,
            F.when(F.col("n_before").isNull(), "inserted")
            .otherwise("updated")
            .alias("action"),
            (F.col("n_sales") - F.zeroifnull("n_before")).alias("rows_added"),
            "revenue_before",
            "units_before",
        )
    )
    return changes.where(F.col("rows_added") > 0).join(
        lake.read(GOLD_SALES_DAILY), SALE_DATE_COL
    )


def with_risk_status(inventory: DataFrame) -> DataFrame:
    """Add `risk_status` to each cleaned inventory record."""
    return inventory.withColumn("risk_status", risk_status())


def refresh_inventory_risk(lake: Lakehouse) -> Table:
    """Rebuild `gold_inventory_risk` from the silver inventory, unless it reflects that already."""
    gold = lake.open(GOLD_INVENTORY_RISK)
    silver = lake.open(SILVER_INVENTORY)
    lake.show_in_catalog(silver, gold)
    if gold.exists and gold.notes.get(_SOURCE_VERSION_KEY) == silver.last_write:
        return gold
    return gold.replace(
        with_risk_status(silver.read()), {_SOURCE_VERSION_KEY: silver.last_write}
    )


def upsert_stock(lake: Lakehouse, records: DataFrame, keys: DataFrame) -> None:
    """Upsert cleaned inventory records into silver.

    If gold was up to date, also recompute the risk status for the affected weekly partitions.
    """
    with lake.together() as txn:
        gold = txn.open(GOLD_INVENTORY_RISK)
        silver = txn.open(SILVER_INVENTORY)
        is_current = (
            gold.exists and gold.notes.get(_SOURCE_VERSION_KEY) == silver.last_write
        )
        affected_partitions = silver.upsert(records, keys)
        if is_current:
            inventory_risk = with_risk_status(silver.staged_rows())
            gold.replace_partitions(
                inventory_risk,
                affected_partitions,
                {_SOURCE_VERSION_KEY: silver.last_write},
            )


def refresh_gold(lake: Lakehouse) -> None:
    """Bring both gold tables up to date with the stored silver tables."""
    run_concurrently(
        lake.spark,
        lambda: refresh_sales_daily(lake),
        lambda: refresh_inventory_risk(lake),
    )
