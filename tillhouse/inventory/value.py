"""Inventory valuation and turnover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL, days_between
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.plans.cleaning import (
    filter_dated_sales,
    filter_priced_products,
    get_snapshots,
)
from tillhouse.plans.enrichment import with_product
from tillhouse.plans.product_days import sales_period
from tillhouse.session import materialize

# Sum value deltas as decimals so that a sold-out category totals exactly 0.
_MONEY_DECIMAL_TYPE = "decimal(37,10)"


def compute_daily_stock_value(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily stock units and list value per category, forward-filling missing snapshots.

    Instead of being copied to missing dates, each snapshot is converted to a delta from the
    product's previous snapshot. The running sum of a category's deltas gives its stock.
    """
    snapshots = get_snapshots(
        inventory.where(F.col("stock_level").isNotNull()), "stock_date"
    )
    product_window = Window.partitionBy("product_id").orderBy("stock_date")

    def compute_delta(column: Column) -> Column:
        return column - F.lag(column, default=0).over(product_window)

    stock_value = (F.col("stock_level") * F.col("base_price")).try_cast(
        _MONEY_DECIMAL_TYPE
    )
    delta_columns = {
        "n_counted": F.lit(1),
        "n_products": (F.row_number().over(product_window) == 1).cast("int"),
        "stock_units": compute_delta(F.col("stock_level")),
        "stock_value": compute_delta(stock_value),
    }
    daily_deltas = materialize(
        with_product(snapshots, products)
        .withColumns(delta_columns)
        .groupBy("category", "stock_date")
        .agg(*(F.sum(name).alias(name) for name in delta_columns))
    )
    cumulative_window = Window.partitionBy("category").orderBy("stock_date")
    n_products = F.sum("n_products").over(cumulative_window)
    return (
        fill_missing_days(daily_deltas, ["category"], "stock_date")
        .select(
            "stock_date",
            "category",
            n_products.alias("n_products"),
            (n_products - F.zeroifnull("n_counted")).alias("n_carried"),
            F.sum("stock_units").over(cumulative_window).alias("stock_units"),
            F.sum("stock_value")
            .over(cumulative_window)
            .cast("double")
            .alias("stock_value"),
        )
        .where(F.col("n_products") > 0)
    )


def compute_stock_turnover(
    sales: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Divide units sold by average stock per priced product to find slow-moving and dead stock."""
    first_day, last_day = sales_period(sales)
    product_sales = (
        filter_dated_sales(sales)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.max(F.when(F.col("quantity") > 0, F.col(SALE_DATE_COL))).alias(
                "last_sale_date"
            ),
        )
    )
    average_stock = (
        get_snapshots(inventory)
        .where(F.col("snapshot_date").between(first_day, last_day))
        .groupBy("product_id")
        .agg(F.avg("stock_level").alias("average_stock"))
    )
    return (
        filter_priced_products(products)
        .join(product_sales, "product_id", "left")
        .join(average_stock, "product_id", "left")
        .fillna({"units_sold": 0})
        .select(
            "product_id",
            "units_sold",
            "average_stock",
            F.try_divide("units_sold", "average_stock").alias("turnover"),
            (F.col("average_stock") * F.col("base_price")).alias("average_stock_value"),
            "last_sale_date",
            days_between("last_sale_date", last_day).alias("idle_days"),
        )
    )
