"""Inventory reports that run against a raw data directory or a lakehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.inventory import (
    aging,
    demand_patterns,
    lead_times,
    replenishment,
    risk,
    shortfalls,
    suppliers,
    value,
)
from tillhouse.plans.shop import open_shop
from tillhouse.sources.raw import RawData


def current_inventory_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current risk status, its start date and the snapshot age."""
    return risk.get_current_risk(open_shop(spark, data_dir).inventory)


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count day-over-day risk status transitions per category."""
    shop = open_shop(spark, data_dir)
    return risk.count_status_transitions(shop.inventory, shop.products)


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stockout periods and restock dates."""
    return risk.find_stockout_periods(open_shop(spark, data_dir).inventory)


def stock_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily stock value per category, forward-filling missing snapshots."""
    shop = open_shop(spark, data_dir)
    return value.compute_daily_stock_value(shop.inventory, shop.products)


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of units sold to average stock for each product."""
    shop = open_shop(spark, data_dir)
    return value.compute_stock_turnover(shop.sales, shop.products, shop.inventory)


def inventory_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between inventory snapshots and count the sales that missed dynamic pricing."""
    shop = open_shop(spark, data_dir)
    return shortfalls.find_snapshot_gaps(shop.inventory, shop.sales)


def oversold_product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a product's units sold exceeded its stock level."""
    shop = open_shop(spark, data_dir)
    return shortfalls.find_oversold_days(shop.all_sales, shop.products, shop.inventory)


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units and list-price revenue lost to stockouts for each product."""
    shop = open_shop(spark, data_dir)
    return shortfalls.estimate_lost_sales(shop.sales, shop.products, shop.inventory)


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products and quantities to reorder from each supplier, ranked by urgency."""
    shop = open_shop(spark, data_dir)
    return replenishment.build_reorder_list(shop.sales, shop.products, shop.inventory)


def reorder_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate units sold, units lost, orders and revenue under the reorder level policy."""
    shop = open_shop(spark, data_dir)
    return replenishment.backtest_reordering(shop.sales, shop.products, shop.inventory)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, stock risk and missing prices per supplier."""
    shop = open_shop(spark, data_dir)
    return suppliers.build_supplier_scorecard(
        shop.suppliers, shop.priced_sales, shop.products, shop.inventory
    )


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from falling below the reorder level to restock, per supplier."""
    shop = open_shop(spark, data_dir)
    return lead_times.summarize_supplier_lead_times(
        shop.inventory, shop.products, shop.suppliers
    )


def reorder_level_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's reorder level with a recommendation based on usage and lead time."""
    return lead_times.recommend_reorder_levels(open_shop(spark, data_dir).inventory)


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product by demand frequency and variability."""
    shop = open_shop(spark, data_dir)
    return demand_patterns.classify_demand(shop.sales, shop.products)


def stock_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate on-hand stock to deliveries and return the age and cost of each allocation."""
    raw = RawData(spark, data_dir)
    return aging.allocate_stock_to_receipts(raw.inventory, raw.deliveries)
