"""Pricing queries that run on a raw data directory. Most also run on a lakehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.shop import RawShop, open_shop
from tillhouse.pricing import effects, margins, point_in_time, price_list, returns
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.raw import RawData


def current_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current selling price, based on its latest stock count."""
    shop = open_shop(spark, data_dir)
    return price_list.current_prices(shop.products, shop.inventory)


def dynamic_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a product's stock level moved it into another price tier."""
    shop = open_shop(spark, data_dir)
    return price_list.tier_changes(shop.products, shop.inventory)


def pricing_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split revenue per day and category into list value, surcharges, markdowns and discounts."""
    return effects.revenue_bridge(open_shop(spark, data_dir).priced_sales)


def pricing_rule_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate historical revenue under other surcharges, markdowns and overstock thresholds."""
    return effects.simulate_price_rules(open_shop(spark, data_dir).priced_sales)


def discount_by_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how discounts stack on dynamic prices, per category, price tier and discount."""
    return effects.discounts_by_tier(open_shop(spark, data_dir).priced_sales)


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week price and volume indices for each category."""
    return effects.price_and_volume_index(open_shop(spark, data_dir).priced_sales)


def last_known_stock_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price all sales, falling back to the last known stock level on days without a count."""
    shop = open_shop(spark, data_dir)
    return point_in_time.price_from_last_known_stock(
        shop.all_sales, shop.products, shop.inventory
    )


def return_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each return's refund price with the customer's last purchase price for the product."""
    return returns.match_returns_to_purchases(
        open_shop(spark, data_dir).all_priced_sales
    )


def catalog_asof_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price live sales using the base price in effect at the time of each sale."""
    raw = RawData(spark, data_dir)
    return point_in_time.price_from_catalog_as_of(
        raw.live_sales, raw.products, raw.product_updates, raw.inventory
    )


def base_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every base price with its validity period."""
    raw = RawData(spark, data_dir)
    table = Lakehouse.scratch(spark).open(point_in_time.BASE_PRICE_HISTORY)
    return table.replace(
        point_in_time.build_price_history(raw.products, raw.product_updates)
    ).read()


def gold_margin_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gross margin of all sales per day, category and price tier."""
    shop = RawShop(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    return margins.publish_margins(lake, shop.all_priced_sales, shop.deliveries).read()
