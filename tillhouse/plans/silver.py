"""Silver layer: cleaned products, cleaned inventory, and sales with stock-based dynamic prices."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.plans.bronze import read_bronze
from tillhouse.plans.cleaning import (
    clean_inventory,
    filter_priced_products,
    filter_valid_sales,
)
from tillhouse.plans.enrichment import enrich_by_day
from tillhouse.plans.gold import add_to_totals
from tillhouse.session import run_concurrently
from tillhouse.sources.lakehouse import (
    CATALOG_CHANGES,
    DAILY_TOTALS,
    LOADED_FILES,
    REFUSED_FILES,
    SALES_QUARANTINE,
    SILVER_INVENTORY,
    SILVER_PRODUCTS,
    SILVER_SALES,
    STOCK_COUNTS,
    Lakehouse,
)
from tillhouse.sources.tables import PartitionValue, Table, TableSpec, skip_write_sort

# Pre-partitioned sales are clustered by product and compress better without dictionary encoding.
_HIGH_CARDINALITY_COLUMNS = (
    "product_id",
    "customer_id",
    "base_price",
    "dynamic_unit_price",
    "total_sale_amount",
)
_PREPARTITIONED_SALES = replace(
    SILVER_SALES, rebalance=False, plain=_HIGH_CARDINALITY_COLUMNS
)


def _reset_table(
    lake: Lakehouse, spec: TableSpec, df: DataFrame, *state_specs: TableSpec
) -> Table:
    """Overwrite a table and drop its incremental state tables, given by `state_specs`."""
    with lake.together() as txn:
        for state_spec in state_specs:
            txn.open(state_spec).withdraw()
        txn.open(spec).replace(df)
    return lake.open(spec)


def publish_products(lake: Lakehouse, products: DataFrame) -> Table:
    """Overwrite silver products with those that have a price, discarding earlier updates."""
    return _reset_table(
        lake, SILVER_PRODUCTS, filter_priced_products(products), CATALOG_CHANGES
    )


def publish_inventory(lake: Lakehouse, inventory: DataFrame) -> Table:
    """Overwrite silver inventory, clamping negative stock to 0 and discarding earlier updates."""
    spec = SILVER_INVENTORY
    cleaned_inventory = clean_inventory(inventory)
    if lake.open(spec).fills_files(cleaned_inventory):
        spec = replace(spec, rebalance=False)
        cleaned_inventory = skip_write_sort(cleaned_inventory)
    _reset_table(lake, spec, cleaned_inventory, STOCK_COUNTS)
    return lake.open(SILVER_INVENTORY)


def publish_sales(
    lake: Lakehouse, sales: DataFrame, products: DataFrame, inventory: DataFrame
) -> Table:
    """Overwrite silver sales with the cleaned, priced history and reset loaded-file tracking."""
    state_specs = DAILY_TOTALS, LOADED_FILES, REFUSED_FILES, SALES_QUARANTINE
    priced_sales = enrich_by_day(
        filter_valid_sales(sales.drop(SALE_DATE_COL)), products, inventory
    )
    _reset_table(lake, _PREPARTITIONED_SALES, priced_sales, *state_specs)
    return lake.open(SILVER_SALES)


def write_sales(
    lake: Lakehouse,
    priced_sales: DataFrame,
    replacing: Collection[PartitionValue] = (),
    gathered: bool = False,
) -> None:
    """Append priced sales to silver and the daily totals, overwriting the dates in `replacing`.

    Set `gathered` to skip the shuffle when the sales are already partitioned by date.
    """
    spec = _PREPARTITIONED_SALES if gathered else SILVER_SALES
    with lake.together() as txn:
        silver_table = txn.open(spec).replace_partitions(priced_sales, replacing)
        if (totals_table := txn.open(DAILY_TOTALS)).exists:
            add_to_totals(totals_table, silver_table.staged_rows(), replacing)


def publish_price_inputs(
    lake: Lakehouse, products: DataFrame, inventory: DataFrame
) -> None:
    """Overwrite the silver product and inventory tables used to price new sales."""
    run_concurrently(
        lake.spark,
        lambda: publish_products(lake, products),
        lambda: publish_inventory(lake, inventory),
    )


def publish_silver(
    lake: Lakehouse, sales: DataFrame, products: DataFrame, inventory: DataFrame
) -> None:
    """Overwrite all three silver tables."""
    run_concurrently(
        lake.spark,
        lambda: publish_sales(lake, sales, products, inventory),
        lambda: publish_price_inputs(lake, products, inventory),
    )


def build_silver(lake: Lakehouse) -> None:
    """Rebuild the silver layer from the stored bronze tables."""
    publish_silver(
        lake,
        sales=read_bronze(lake, "sales"),
        products=read_bronze(lake, "products"),
        inventory=read_bronze(lake, "inventory"),
    )
