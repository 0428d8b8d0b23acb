"""Sales report entry points. All accept a raw data directory; most also accept a lakehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.gold import refresh_gold
from tillhouse.plans.priced_sales import UnpricedSales
from tillhouse.plans.scratch import lake_with_live_sales
from tillhouse.plans.shop import RawShop, StoredShop, open_shop
from tillhouse.reporting import (
    customers,
    dashboard,
    products,
    sketches,
    traffic,
    trends,
)
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.raw import RawData


def dashboard_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales and stock risk from both gold tables, fully loading raw input first."""
    shop = open_shop(spark, data_dir)
    if isinstance(shop, StoredShop):
        return dashboard.daily_overview(shop.lake)
    lake = lake_with_live_sales(shop)
    refresh_gold(lake)
    return dashboard.daily_overview(lake)


def sales_wide_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return silver sales denormalized with customer and supplier attributes."""
    return dashboard.publish_wide_sales(
        Lakehouse.scratch(spark), RawShop(spark, data_dir)
    ).read()


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category, customer segment and supplier country, with all subtotals."""
    shop = open_shop(spark, data_dir)
    return dashboard.sales_cube(
        shop.priced_sales.rows(), shop.customers, shop.suppliers
    )


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 1% sample of sales that covers every day and category."""
    return dashboard.exploration_sample(open_shop(spark, data_dir).priced_sales)


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with a 7-day moving average and week-over-week ratio."""
    return trends.with_trend(
        trends.daily_category_revenue(open_shop(spark, data_dir).priced_sales)
    )


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category, flagging outliers against a rolling baseline."""
    return trends.flag_anomalies(
        trends.daily_category_revenue(open_shop(spark, data_dir).priced_sales)
    )


def channel_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live sales, revenue and discounts by day and sales channel."""
    raw = RawData(spark, data_dir)
    return traffic.sales_by_channel(
        UnpricedSales(raw.live_sales, raw.products, raw.inventory)
    )


def checkout_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical and live checkouts by weekday and hour to find peak and off-peak load."""
    return traffic.checkouts_by_hour(RawData(spark, data_dir).all_sales)


def top_products_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and week."""
    shop = open_shop(spark, data_dir)
    return products.weekly_top_products(shop.priced_sales, shop.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue."""
    return products.abc_classes(open_shop(spark, data_dir).priced_sales)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchasing customer on recency, frequency and monetary value (RFM)."""
    shop = open_shop(spark, data_dir)
    rfm_metrics = customers.compute_rfm_metrics(
        shop.priced_sales.rows(), shop.customers
    )
    return customers.with_rfm_scores(rfm_metrics)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for customer cohorts defined by week of first purchase."""
    return customers.cohort_retention(open_shop(spark, data_dir).priced_sales.rows())


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct buyers from stored daily sketches."""
    raw = RawData(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    sketches.update_buyer_sketches(lake, raw.sales, delivery=1)
    sketches.update_buyer_sketches(lake, raw.live_sales, delivery=2)
    return sketches.estimate_active_buyers(lake)


def approx_sale_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per week and category."""
    return sketches.amount_quantiles(open_shop(spark, data_dir).priced_sales.rows())
