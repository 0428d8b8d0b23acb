"""Merge redelivered sales, stock counts and catalog changes into the silver tables.

Counts and changes can arrive duplicated and out of order. The latest record per key, including
tombstones, is kept in a separate state table, so a stale record that arrives late has no effect.
Every merge is safe to rerun after an interruption.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.plans.cleaning import (
    clean_inventory,
    filter_dated_sales,
    filter_priced_products,
)
from tillhouse.plans.gold import refresh_inventory_risk, upsert_stock
from tillhouse.plans.incremental import price_new_sales
from tillhouse.plans.silver import write_sales
from tillhouse.session import materialize
from tillhouse.sources.lakehouse import (
    CATALOG_CHANGES,
    SILVER_PRODUCTS,
    SILVER_SALES,
    STOCK_COUNTS,
    Lakehouse,
)
from tillhouse.sources.schemas import (
    CHANGE_ORDER,
    COUNT_ORDER,
    INVENTORY,
    PRODUCTS,
    SALE_COLUMNS,
    STOCK_KEY,
)
from tillhouse.sources.tables import Table


def find_new_sales(silver: Table, sales: DataFrame) -> DataFrame:
    """Return the dated sales not already in silver, reading only their date partitions.

    Those partitions are much larger than an incoming batch, so they are prefiltered by row hash
    during the scan, and only the remaining candidates are compared on all sale columns.
    """
    if not silver.exists:
        return sales
    row_hash = F.xxhash64(*SALE_COLUMNS).alias("fingerprint")
    incoming_hashes = materialize(sales.select(SALE_DATE_COL, row_hash).distinct())
    existing = silver.read(silver.partitions_of(incoming_hashes)).select(
        *SALE_COLUMNS, row_hash
    )
    candidates = existing.join(incoming_hashes, "fingerprint", "left_semi").drop(
        "fingerprint"
    )
    return join_null_safe(
        sales, materialize(candidates.distinct()), SALE_COLUMNS, "left_anti"
    )


def merge_new_sales(lake: Lakehouse, sales: DataFrame) -> Table:
    """Deduplicate incoming sales and insert those not already in silver.

    Distinct sales that share an ID are all kept, and existing rows are never modified.
    """
    new_sales = find_new_sales(
        lake.open(SILVER_SALES), filter_dated_sales(sales.select(*SALE_COLUMNS))
    )
    write_sales(lake, price_new_sales(lake, materialize(new_sales.distinct())))
    return lake.open(SILVER_SALES)


def _upsert_latest(
    table: Table, updates: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Upsert into a staged state table and return the latest record for each key in `updates`."""
    if not table.exists:
        return table.replace(
            get_latest_per_key(updates, key_cols, order_cols)
        ).staged_rows()
    affected_partitions = table.partitions_of(updates)
    latest = get_latest_per_key(
        table.read(affected_partitions).unionByName(updates), key_cols, order_cols
    )
    return (
        table.replace_partitions(latest, affected_partitions)
        .staged_rows()
        .join(updates, key_cols, "semi")
    )


def upsert_stock_counts(txn: Lakehouse, counts: DataFrame) -> DataFrame:
    """Upsert stock counts and return the latest cleaned record for each of their keys.

    Must be called within a `Lakehouse.together` transaction.
    """
    latest_counts = _upsert_latest(
        txn.open(STOCK_COUNTS), counts, STOCK_KEY, COUNT_ORDER
    )
    return clean_inventory(latest_counts.select(*INVENTORY.fieldNames()))


def upsert_inventory(lake: Lakehouse, counts: DataFrame) -> Table:
    """Merge stock counts into the silver inventory and return the refreshed risk table."""
    with lake.together() as txn:
        latest_counts = upsert_stock_counts(txn, counts)
        upsert_stock(txn, latest_counts, latest_counts.select(*STOCK_KEY))
    return refresh_inventory_risk(lake)


def with_upsert_action(
    after: DataFrame, before: DataFrame, counts: DataFrame
) -> DataFrame:
    """Label each inventory record with its upsert `action`: 'kept', 'updated' or 'inserted'."""
    existing_keys = before.select(*STOCK_KEY, F.lit("updated").alias("action"))
    actions = (
        counts.select(*STOCK_KEY).distinct().join(existing_keys, STOCK_KEY, "left")
    )
    labeled = after.join(actions.fillna({"action": "inserted"}), STOCK_KEY, "left")
    return labeled.fillna({"action": "kept"})


def upsert_products(lake: Lakehouse, changes: DataFrame) -> Table:
    """Merge catalog changes into the silver products.

    Deleted or unpriced products are removed from the table; a later change can reinsert them.
    """
    with lake.together() as txn:
        products = txn.open(SILVER_PRODUCTS)
        latest_changes = _upsert_latest(
            txn.open(CATALOG_CHANGES), changes, ["product_id"], CHANGE_ORDER
        )
        active_products = filter_priced_products(
            latest_changes.where(~F.col("is_deleted"))
        ).select(*PRODUCTS.names)
        unchanged = products.read().join(latest_changes, "product_id", "left_anti")
        products.replace(
            unchanged.unionByName(active_products, allowMissingColumns=True)
        )
    return lake.open(SILVER_PRODUCTS)


def products_with_last_change(lake: Lakehouse) -> DataFrame:
    """Return the silver products with `changed_at`, which is null if they never changed."""
    changes = lake.read(CATALOG_CHANGES).select("product_id", "changed_at")
    return lake.read(SILVER_PRODUCTS).join(changes, "product_id", "left")
