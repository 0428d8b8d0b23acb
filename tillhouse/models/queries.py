"""Entry points that train each model from a raw data directory or a lakehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    customers,
    demand,
    price_factors,
    price_response,
    recommendations,
    stockouts,
)
from tillhouse.plans.shop import open_shop
from tillhouse.reporting.customers import compute_rfm_metrics


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual units for the last seven days of sales."""
    shop = open_shop(spark, data_dir)
    return demand.forecast_last_week(shop.sales, shop.products)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity of demand from surcharges and markdowns."""
    shop = open_shop(spark, data_dir)
    return price_response.estimate_category_elasticity(
        shop.sales, shop.products, shop.inventory
    )


def price_factor_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the surcharge and markdown that maximize each product's revenue from limited stock."""
    shop = open_shop(spark, data_dir)
    return price_factors.optimize_price_factors(
        shop.sales, shop.products, shop.inventory
    )


def stockout_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each in-stock product's three-day-ahead stockout probability and actual outcome."""
    return stockouts.predict_stockouts(open_shop(spark, data_dir).inventory)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by recency, frequency and monetary value (RFM)."""
    shop = open_shop(spark, data_dir)
    return customers.cluster_customers(
        compute_rfm_metrics(shop.priced_sales.rows(), shop.customers)
    )


def repeat_purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's two-week repeat purchase probability and actual outcome."""
    shop = open_shop(spark, data_dir)
    return customers.predict_repeat_purchases(shop.sales, shop.customers)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each customer has not yet purchased, flagging those bought later."""
    shop = open_shop(spark, data_dir)
    return recommendations.recommend_products(shop.sales, shop.customers, shop.products)
