"""Reconciliation of sales with inventory: snapshot gaps, overselling and lost sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL, days_between
from tillhouse.operators.sequences import repartition_by_row_count
from tillhouse.plans.cleaning import (
    filter_dated_sales,
    filter_priced_products,
    get_snapshots,
)
from tillhouse.plans.enrichment import with_product
from tillhouse.plans.product_days import (
    stock_counts_with_demand,
    aggregate_product_days,
)


def find_snapshot_gaps(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Find date gaps between each product's snapshots and count the sales in each gap.

    These sales had no matching snapshot and used the base price. The count is the difference in a
    running total between two snapshots, so each product's days are sorted once and never grouped.
    """
    snapshots = get_snapshots(inventory, SALE_DATE_COL).select(
        "product_id", SALE_DATE_COL, "stock_level"
    )
    daily_sales = aggregate_product_days(filter_dated_sales(sales)).select(
        "product_id", SALE_DATE_COL, "n_sales"
    )
    timeline = snapshots.unionByName(daily_sales, allowMissingColumns=True)
    product_window = Window.partitionBy("product_id").orderBy(SALE_DATE_COL)
    same_day_window = product_window.rangeBetween(Window.currentRow, Window.currentRow)
    sales_count = F.sum(F.zeroifnull("n_sales"))
    prior_sales_count = F.col("sold_by_night") - F.col("sold_that_day")
    return (
        repartition_by_row_count(
            timeline, inventory.count() + sales.count(), "product_id"
        )
        .withColumns(
            {
                "stock_before": F.max("stock_level").over(same_day_window),
                "sold_by_night": sales_count.over(product_window),
                "sold_that_day": sales_count.over(same_day_window),
            }
        )
        .where(F.col("n_sales").isNull())
        .withColumns(
            {
                "gap_end": F.date_sub(F.lead(SALE_DATE_COL).over(product_window), 1),
                "n_sales": F.lead(prior_sales_count).over(product_window)
                - F.col("sold_by_night"),
            }
        )
        .where(F.col("gap_end") > F.col(SALE_DATE_COL))
        .select(
            "product_id",
            F.date_add(SALE_DATE_COL, 1).alias("gap_start"),
            "gap_end",
            days_between(SALE_DATE_COL, "gap_end").alias("n_days"),
            "stock_before",
            "n_sales",
        )
    )


def find_oversold_days(
    sales: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Find the days on which a priced product's units sold exceeded its opening stock."""
    daily_sales = (
        filter_dated_sales(sales)
        .groupBy("product_id", SALE_DATE_COL)
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.count("*").alias("n_sales"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )
    oversold = daily_sales.join(
        get_snapshots(inventory, SALE_DATE_COL), ["product_id", SALE_DATE_COL]
    ).where(F.col("units_sold") > F.col("stock_level"))
    return with_product(oversold, products).select(
        "product_id",
        SALE_DATE_COL,
        "stock_level",
        "units_sold",
        (F.col("units_sold") - F.col("stock_level")).alias("units_short"),
        "n_sales",
        "n_customers",
    )


def estimate_lost_sales(
    sales: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Estimate sales lost to stockouts from each product's average daily demand when in stock."""
    is_stockout = F.col("stock_level") <= 0
    totals = (
        stock_counts_with_demand(sales, inventory)
        .groupBy("product_id")
        .agg(
            F.count_if(is_stockout).alias("out_days"),
            F.count_if(~is_stockout).alias("in_days"),
            F.sum(F.when(is_stockout, F.col("demand"))).alias("out_units"),
            F.sum(F.when(~is_stockout, F.col("demand"))).alias("in_units"),
        )
        .where((F.col("out_days") > 0) & (F.col("in_days") > 0))
    )
    shortfall = F.col("in_units") * F.col("out_days") - F.col("out_units") * F.col(
        "in_days"
    )
    return (
        totals.join(
            filter_priced_products(products).select("product_id", "base_price"),
            "product_id",
        )
        .withColumn("lost_units", F.greatest(shortfall, F.lit(0)) / F.col("in_days"))
        .withColumn("lost_revenue", F.col("lost_units") * F.col("base_price"))
        .drop("base_price")
    )
