"""Replay recorded sales files, product updates and inventory updates as if in arrival order.

Running thousands of small loads and merges would take as long as the original feeds. Instead, two
as-of joins look up the product and inventory state for each sale at its file's arrival time, and
all files are written in a single load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL, parse_sale_date
from tillhouse.functions.pricing import is_priced
from tillhouse.operators.asof import join_as_of_time
from tillhouse.plans.cleaning import get_snapshots
from tillhouse.plans.enrichment import SILVER_COLUMNS, with_price
from tillhouse.plans.incremental import (
    refresh_daily_gold_if_loaded,
    loaded_files,
    read_stock_for_sales,
    commit_load,
)
from tillhouse.plans.merges import upsert_inventory, upsert_products
from tillhouse.quality.rejects import live_rejection_reason
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.lakehouse import (
    SALES_QUARANTINE,
    SILVER_PRODUCTS,
    SILVER_SALES,
    Lakehouse,
)
from tillhouse.sources.schemas import (
    CHANGE_ORDER,
    COUNT_ORDER,
    SALE_COLUMNS,
    STOCK_LEVELS,
)

_PRODUCT_COLUMNS = ["product_name", "category", "base_price", "supplier_id"]
_STOCK_COLUMNS = ["inventory_date", *STOCK_LEVELS]


def _with_product_as_of(
    sales: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    updated_product = F.when(
        is_priced() & ~F.col("is_deleted"), F.struct(*_PRODUCT_COLUMNS)
    ).alias("changed")
    versions = updates.select("product_id", *CHANGE_ORDER, updated_product)
    baseline = products.select(
        "product_id", F.struct(*_PRODUCT_COLUMNS).alias("stored")
    )
    effective_product = F.when(F.col("changed_at").isNull(), F.col("stored")).otherwise(
        F.col("changed")
    )
    return (
        join_as_of_time(sales, versions, ["product_id"], "arrived_at", CHANGE_ORDER)
        .join(baseline, "product_id", "left")
        .select(
            *sales.columns,
            *(effective_product[name].alias(name) for name in _PRODUCT_COLUMNS),
        )
    )


def _with_stock_as_of(
    sales: DataFrame, inventory: DataFrame, updates: DataFrame
) -> DataFrame:
    join_keys = ["product_id", SALE_DATE_COL]
    versions = get_snapshots(updates, SALE_DATE_COL).select(
        *join_keys, *COUNT_ORDER, F.struct(*_STOCK_COLUMNS).alias("counted")
    )
    baseline = get_snapshots(inventory, SALE_DATE_COL).select(
        *join_keys, F.struct(*_STOCK_COLUMNS).alias("stored")
    )
    effective_stock = F.coalesce("counted", "stored")
    return (
        join_as_of_time(sales, versions, join_keys, "arrived_at", COUNT_ORDER)
        .join(baseline, join_keys, "left")
        .select(
            *sales.columns,
            *(effective_stock[name].alias(name) for name in _STOCK_COLUMNS),
        )
    )


def replay_feeds(
    lake: Lakehouse,
    sales: DataFrame,
    notifications: DataFrame,
    product_updates: DataFrame,
    inventory_updates: DataFrame,
) -> None:
    """Load each file once, as of its first notification, then upsert products and inventory.

    `sales` contains the file rows with their `file_name`, which is preserved in silver. The update
    feeds must include every update sent since the silver products and inventory were built.
    """
    first_notifications = notifications.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    pending_files = materialize(
        first_notifications.join(loaded_files(lake), "file_name", "left_anti")
    )
    new_sales = sales.select(*SALE_COLUMNS, "file_name").join(
        pending_files, "file_name"
    )
    new_sales = new_sales.withColumn(SALE_DATE_COL, parse_sale_date())
    sales_with_stock = materialize(
        _with_stock_as_of(
            new_sales, read_stock_for_sales(lake, new_sales), inventory_updates
        )
    )
    enriched = _with_product_as_of(
        sales_with_stock, lake.read(SILVER_PRODUCTS), product_updates
    )
    enriched = materialize(
        enriched.withColumn("reason", live_rejection_reason(is_priced()))
    )

    is_rejected = F.col("reason").isNotNull()
    commit_load(
        lake,
        priced=with_price(enriched.where(~is_rejected)).select(
            *SILVER_COLUMNS, "file_name"
        ),
        rejected=enriched.where(is_rejected).select(
            *SALE_COLUMNS, "file_name", "reason"
        ),
        files=enriched.groupBy("file_name").agg(F.count("*").alias("rows_in_file")),
    )
    run_concurrently(
        lake.spark,
        lambda: refresh_daily_gold_if_loaded(lake),
        lambda: upsert_products(lake, product_updates),
        lambda: upsert_inventory(lake, inventory_updates),
    )


def row_outcomes(lake: Lakehouse) -> DataFrame:
    """Return replayed silver and quarantined rows, labeled 'loaded', 'undated' or 'no_price'."""
    id_cols = ["file_name", "sales_id", "product_id"]
    price_cols = [
        "base_price",
        *STOCK_LEVELS,
        "dynamic_unit_price",
        "total_sale_amount",
    ]
    loaded = lake.read(SILVER_SALES).select(
        *id_cols, SALE_DATE_COL, F.lit("loaded").alias("outcome"), *price_cols
    )
    outcome = (
        F.when(parse_sale_date().isNull(), "undated")
        .otherwise(F.col("reason"))
        .alias("outcome")
    )
    quarantined = lake.read(SALES_QUARANTINE).select(
        *id_cols, parse_sale_date().alias(SALE_DATE_COL), outcome
    )
    return loaded.unionByName(quarantined, allowMissingColumns=True).where(
        F.col("file_name").isNotNull()
    )
