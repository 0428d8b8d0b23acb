"""Enrich cleaned sales for the silver layer. Shared by batch, incremental and streaming loads.

The catalog and inventory both grow with the business, so neither join has a broadcast hint. Spark
broadcasts a side that is small enough and otherwise splits partitions skewed by best sellers. On
the write path, sales are joined in date slices instead, so that only narrow rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.functions.pricing import dynamic_price, sale_amount
from tillhouse.operators.slices import SLICE_COLUMN, SliceLayout, join_columns
from tillhouse.plans.cleaning import filter_priced_products, get_snapshots
from tillhouse.sources.schemas import (
    INVENTORY,
    PRODUCTS,
    SALE_COLUMNS,
    SchemaConflictError,
)

SILVER_COLUMNS = [
    "product_id",
    "sales_id",
    "sales_date",
    "customer_id",
    "quantity",
    "discount",
    SALE_DATE_COL,
    "product_name",
    "category",
    "base_price",
    "supplier_id",
    "inventory_date",
    "stock_level",
    "reorder_level",
    "dynamic_unit_price",
    "total_sale_amount",
]


def with_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join the catalog columns, dropping sales of unknown or unpriced products."""
    catalog = filter_priced_products(products).select(
        join_columns(products, *PRODUCTS.names)
    )
    return sales.join(catalog, join_columns(catalog, "product_id"))


def with_stock(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Left join each sale to its product's inventory snapshot for the sale date."""
    stock = get_snapshots(
        inventory.select(join_columns(inventory, *INVENTORY.names)), SALE_DATE_COL
    )
    # For slices, date comes first so the sort-merge join orders by it and the writer needs no sort.
    join_keys = (
        [SALE_DATE_COL, "product_id", SLICE_COLUMN]
        if SLICE_COLUMN in stock.columns
        else ["product_id", SALE_DATE_COL]
    )
    return sales.join(stock, join_keys, "left")


def with_price(sales: DataFrame) -> DataFrame:
    """Compute the unit price and sale amount from each row's base price and stock levels."""
    priced = sales.withColumn("dynamic_unit_price", dynamic_price())
    return priced.withColumn("total_sale_amount", sale_amount())


def extra_columns(sales: DataFrame) -> list[str]:
    """Return columns outside the sales schema, raising if any collides with a silver column."""
    extra_cols = [name for name in sales.columns if name not in SALE_COLUMNS]
    if reserved := [name for name in extra_cols if name.lower() in SILVER_COLUMNS]:
        raise SchemaConflictError(
            f"Sales must not bring their own {', '.join(reserved)}."
        )
    return extra_cols


def enrich(sales: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Join cleaned sales to products and inventory, then price them. Extra columns are preserved.

    Inventory is joined first so that potentially long product names go through one fewer shuffle.
    If the catalog is sliced, inventory is joined last instead, to leave the rows sorted by date.
    """
    extra_cols = extra_columns(sales.drop(SALE_DATE_COL))
    if SLICE_COLUMN in products.columns:
        joined = with_stock(with_product(sales, products), inventory)
    else:
        joined = with_product(with_stock(sales, inventory), products)
    priced = with_price(joined)
    return priced.select(*SILVER_COLUMNS, *(f"`{name}`" for name in extra_cols))


def build_day_slices(sales: DataFrame) -> SliceLayout:
    """Build the slice layout used to price cleaned sales before a date-partitioned write."""
    return SliceLayout(sales, SALE_DATE_COL, "product_id")


def enrich_in_slices(
    layout: SliceLayout, sales: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Apply `enrich` within slices, retaining `SLICE_COLUMN` for further co-partitioned joins."""
    stock = layout.by_partition_and_key(get_snapshots(inventory, SALE_DATE_COL))
    return enrich(
        layout.deal(sales), layout.by_key(products.select(*PRODUCTS.names)), stock
    )


def enrich_by_day(
    sales: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Apply `enrich` with output clustered by date. Sales are read twice but shuffled only once."""
    return enrich_in_slices(build_day_slices(sales), sales, products, inventory).drop(
        SLICE_COLUMN
    )
