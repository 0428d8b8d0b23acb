"""Data sources for reports and models: raw historical files or the current lakehouse tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.plans.bronze import read_bronze
from tillhouse.plans.cleaning import filter_dated_sales, filter_valid_sales
from tillhouse.plans.priced_sales import PricedSales, UnpricedSales, StoredSales
from tillhouse.sources.lakehouse import (
    CATALOG_CHANGES,
    SILVER_INVENTORY,
    SILVER_SALES,
    Lakehouse,
)
from tillhouse.sources.raw import RawData
from tillhouse.sources.schemas import HISTORY, INVENTORY, PRODUCTS, SALE_COLUMNS


class RawShop(RawData):
    """Shop data backed by raw files."""

    @cached_property
    def priced_sales(self) -> PricedSales:
        """The silver sales that the historical load would produce."""
        return UnpricedSales(self.sales, self.products, self.inventory)

    @cached_property
    def all_priced_sales(self) -> PricedSales:
        """The silver sales that loading the history and all live files would produce."""
        live_sales = filter_dated_sales(self.live_sales.select(*SALE_COLUMNS))
        return UnpricedSales(
            filter_valid_sales(self.sales).union(live_sales),
            self.products,
            self.inventory,
        )


class StoredShop:
    """Shop data backed by a lakehouse, with all loaded sales and inventory and product updates."""

    def __init__(self, lake: Lakehouse) -> None:
        self.lake = lake

    def _bronze(self, dataset: str) -> DataFrame:
        return read_bronze(self.lake, dataset).select(*HISTORY[dataset].names)

    @cached_property
    def priced_sales(self) -> PricedSales:
        """The stored silver sales."""
        return StoredSales(self.lake.read(SILVER_SALES))

    @property
    def all_priced_sales(self) -> PricedSales:
        """Alias for `priced_sales`."""
        return self.priced_sales

    @cached_property
    def sales(self) -> DataFrame:
        """The accepted sales, with their source columns and partition date."""
        return self.priced_sales.rows().select(*SALE_COLUMNS, SALE_DATE_COL)

    @property
    def all_sales(self) -> DataFrame:
        """Alias for `sales`, since silver contains both historical and live sales."""
        return self.sales

    @cached_property
    def products(self) -> DataFrame:
        """The current product catalog, including unpriced products excluded from silver."""
        initial_products = self._bronze("products")
        changes_table = self.lake.open(CATALOG_CHANGES)
        if not changes_table.exists:
            return initial_products
        upserts = (
            changes_table.read().where(~F.col("is_deleted")).select(*PRODUCTS.names)
        )
        return initial_products.join(
            changes_table.read(), "product_id", "left_anti"
        ).unionByName(upserts)

    @cached_property
    def inventory(self) -> DataFrame:
        """The silver inventory records."""
        return self.lake.read(SILVER_INVENTORY).select(*INVENTORY.names)

    @cached_property
    def customers(self) -> DataFrame:
        """The customer accounts."""
        return self._bronze("customers")

    @cached_property
    def suppliers(self) -> DataFrame:
        """The suppliers."""
        return self._bronze("suppliers")


Shop = RawShop | StoredShop


def open_shop(spark: SparkSession, path: str) -> Shop:
    """Open the shop data at `path`, a directory containing either raw files or a lakehouse."""
    lake = Lakehouse(spark, path)
    return (
        StoredShop(lake) if lake.home.has(SILVER_SALES.name) else RawShop(spark, path)
    )
