"""A common reporting interface over stored silver sales and raw sales priced on demand."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self, override

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.functions.pricing import dynamic_price
from tillhouse.operators.slices import SLICE_COLUMN, join_columns
from tillhouse.plans.cleaning import filter_valid_sales
from tillhouse.plans.enrichment import (
    build_day_slices,
    enrich,
    enrich_in_slices,
    with_price,
    with_product,
    with_stock,
)
from tillhouse.plans.product_days import aggregate_product_days
from tillhouse.sources.schemas import SALE_COLUMNS, STOCK_LEVELS

_FILTER_COLUMNS = [
    SALE_DATE_COL,
    "category",
    "sales_id",
    "product_id",
    "customer_id",
    "quantity",
    "discount",
]


def _with_revenue(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "revenue", F.col("charged_units") * F.col("dynamic_unit_price")
    )


@dataclass(frozen=True)
class PricedSales(ABC):
    """Silver sales, available at row level or aggregated to the product-day pricing grain."""

    sales: DataFrame

    def where(self, condition: Column) -> Self:
        """Filter sales by a condition on the point-of-sale source columns."""
        return replace(self, sales=self.sales.where(condition))

    def with_amount(self) -> Self:
        """Keep sales with a non-null quantity and discount, both needed to compute an amount."""
        return self.where(F.col("quantity").isNotNull() & F.col("discount").isNotNull())

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return one row per sale, with the columns of the silver table."""

    @abstractmethod
    def with_parties(self, customers: DataFrame, suppliers: DataFrame) -> DataFrame:
        """Left join `rows` to customers and suppliers, with the result clustered by date."""

    @abstractmethod
    def by_product_day(self, *extra_group_cols: Column | str) -> DataFrame:
        """Return `aggregate_product_days` totals with category, supplier, stock, prices and `revenue`."""

    @abstractmethod
    def pick(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the sales that `filter_fn` selects using `_FILTER_COLUMNS`, with their amounts."""


@dataclass(frozen=True)
class StoredSales(PricedSales):
    """Sales from the silver table, which retain their load-time prices and need no pricing joins."""

    @override
    def rows(self) -> DataFrame:
        return self.sales

    @override
    def with_parties(self, customers: DataFrame, suppliers: DataFrame) -> DataFrame:
        with_customers = self.sales.join(customers, "customer_id", "left")
        return with_customers.join(suppliers, "supplier_id", "left").hint(
            "rebalance", SALE_DATE_COL
        )

    @override
    def by_product_day(self, *extra_group_cols: Column | str) -> DataFrame:
        attribute_cols = [
            "category",
            "supplier_id",
            "base_price",
            *STOCK_LEVELS,
            "dynamic_unit_price",
        ]
        return _with_revenue(
            aggregate_product_days(self.sales, *attribute_cols, *extra_group_cols)
        )

    @override
    def pick(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return filter_fn(self.sales.select(*_FILTER_COLUMNS, "total_sale_amount"))


@dataclass(frozen=True)
class UnpricedSales(PricedSales):
    """Raw sales, aggregated or filtered first to reduce the input to the inventory join."""

    products: DataFrame
    inventory: DataFrame

    @override
    def rows(self) -> DataFrame:
        return enrich(filter_valid_sales(self.sales), self.products, self.inventory)

    @override
    def with_parties(self, customers: DataFrame, suppliers: DataFrame) -> DataFrame:
        # Join customers while the rows are still narrow. All other joins run within date slices.
        sales = filter_valid_sales(self.sales).select(*SALE_COLUMNS, SALE_DATE_COL)
        layout = build_day_slices(sales)
        with_customers = sales.join(customers, "customer_id", "left")
        priced = enrich_in_slices(layout, with_customers, self.products, self.inventory)
        sliced_suppliers = layout.by_reference(self.products, suppliers, "supplier_id")
        return priced.join(
            sliced_suppliers, join_columns(sliced_suppliers, "supplier_id"), "left"
        ).drop(SLICE_COLUMN)

    @override
    def by_product_day(self, *extra_group_cols: Column | str) -> DataFrame:
        totals = with_stock(
            aggregate_product_days(filter_valid_sales(self.sales), *extra_group_cols),
            self.inventory,
        )
        priced = with_product(totals, self.products).withColumn(
            "dynamic_unit_price", dynamic_price()
        )
        return _with_revenue(priced)

    @override
    def pick(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        valid_sales = with_product(filter_valid_sales(self.sales), self.products)
        filtered = filter_fn(valid_sales.select(*_FILTER_COLUMNS, "base_price"))
        return with_price(with_stock(filtered, self.inventory))
