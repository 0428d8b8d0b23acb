"""Aggregate sales by product and day, the grain at which prices are set.

All sales of a product on one day share a unit price, so reports can aggregate before joining.
Partial aggregation reduces high-volume products to one row per day before the shuffle, and the
result is already partitioned by the inventory join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.plans.cleaning import (
    filter_dated_sales,
    get_snapshots,
    filter_valid_sales,
)


def aggregate_product_days(
    sales: DataFrame, *extra_group_cols: Column | str
) -> DataFrame:
    """Aggregate cleaned sales by product, sale date (null if undated) and `extra_group_cols`.

    n_sales       row count
    units         sum of quantities, net of returns
    demand        sum of positive quantities, or 0 if there are none
    charged_units sum of quantity * (1 - discount); multiply by the unit price to get revenue
    waived_units  sum of quantity * discount
    """
    quantity = F.col("quantity")
    return sales.groupBy("product_id", SALE_DATE_COL, *extra_group_cols).agg(
        F.count("*").alias("n_sales"),
        F.sum(quantity).alias("units"),
        F.sum(F.greatest(quantity, F.lit(0))).alias("demand"),
        F.sum(quantity * (1 - F.col("discount"))).alias("charged_units"),
        F.sum(quantity * F.col("discount")).alias("waived_units"),
    )


def daily_demand(sales: DataFrame) -> DataFrame:
    """Return `demand` in units per product and day, for days with dated sales."""
    product_days = aggregate_product_days(
        filter_dated_sales(sales.where(F.col("product_id").isNotNull()))
    )
    return product_days.select("product_id", SALE_DATE_COL, "demand")


def sales_period(sales: DataFrame) -> tuple[Column, Column]:
    """Return the min and max sale dates as literals; both are null if no sale has a date."""
    epoch_day = F.unix_date(SALE_DATE_COL)
    min_day, max_day = (
        filter_valid_sales(sales).agg(F.min(epoch_day), F.max(epoch_day)).first()
    )
    return tuple(
        F.date_from_unix_date(F.lit(day).cast("int")) for day in (min_day, max_day)
    )


def stock_counts_with_demand(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Join daily `demand` to the snapshots in the sales period that have a non-null stock level."""
    snapshots = get_snapshots(
        inventory.where(F.col("stock_level").isNotNull()), SALE_DATE_COL
    )
    return (
        snapshots.where(F.col(SALE_DATE_COL).between(*sales_period(sales)))
        .join(daily_demand(sales), ["product_id", SALE_DATE_COL], "left")
        .fillna({"demand": 0})
    )
