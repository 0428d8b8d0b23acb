"""Revenue impact of surcharges, markdowns and discounts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL, week_start
from tillhouse.functions.pricing import (
    OVERSTOCK_FACTOR,
    LOW_STOCK_FACTOR,
    select_by_price_tier,
    reported_price_tier,
)
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.priced_sales import PricedSales
from tillhouse.session import materialize


def revenue_bridge(sales: PricedSales) -> DataFrame:
    """Break down revenue per day and category as list value + surcharge - markdown - discounts.

    Sales with a null amount due to a missing quantity or discount are excluded.
    """
    list_value = F.col("units") * F.col("base_price")
    surcharge_rate = select_by_price_tier(
        scarce=LOW_STOCK_FACTOR - 1, overstock=0.0, base=0.0
    )
    markdown_rate = select_by_price_tier(
        scarce=0.0, overstock=1 - OVERSTOCK_FACTOR, base=0.0
    )
    return (
        sales.with_amount()
        .by_product_day()
        .groupBy(SALE_DATE_COL, "category")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.sum(list_value).alias("list_revenue"),
            F.sum(list_value * surcharge_rate).alias("surcharge"),
            F.sum(list_value * markdown_rate).alias("markdown"),
            F.sum(F.col("waived_units") * F.col("dynamic_unit_price")).alias(
                "discount_given"
            ),
            F.sum("revenue").alias("revenue"),
        )
    )


def simulate_price_rules(
    sales: PricedSales,
    surcharges_pct: Sequence[int] = (0, 10, 20, 30),
    markdowns_pct: Sequence[int] = (0, 10, 20),
    overstock_multiples: Sequence[int] = (2, 3),
) -> DataFrame:
    """Simulate revenue per category for every parameter combination, holding quantities constant.

    Revenue is linear in both percentages, so sales are pre-aggregated once by category and
    tier, and only that small result is exploded into scenarios.
    """
    tier_cols = [
        select_by_price_tier("scarce", "overstock", "base", overstock_multiple=m).alias(
            f"tier_{m}"
        )
        for m in overstock_multiples
    ]
    tier_totals = (
        sales.by_product_day()
        .groupBy("category", *tier_cols)
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.sum(F.col("charged_units") * F.col("base_price")).alias("at_base_price"),
        )
    )
    scenarios = [
        F.struct(
            F.lit(surcharge).alias("surcharge_pct"),
            F.lit(markdown).alias("markdown_pct"),
            F.lit(m).alias("overstock_multiple"),
            F.col(f"tier_{m}").alias("tier"),
        )
        for surcharge, markdown, m in product(
            surcharges_pct, markdowns_pct, overstock_multiples
        )
    ]
    is_scarce = F.col("tier") == "scarce"
    is_overstock = F.col("tier") == "overstock"
    change_pct = F.when(is_scarce, F.col("surcharge_pct")).when(
        is_overstock, -F.col("markdown_pct")
    )
    return (
        tier_totals.select(
            "category", "n_sales", "at_base_price", F.inline(F.array(*scenarios))
        )
        .groupBy("surcharge_pct", "markdown_pct", "overstock_multiple", "category")
        .agg(
            F.sum(F.when(is_scarce, F.col("n_sales")).otherwise(0)).alias("n_scarce"),
            F.sum(F.when(is_overstock, F.col("n_sales")).otherwise(0)).alias(
                "n_overstock"
            ),
            F.sum(F.col("at_base_price") * (1 + change_pct.otherwise(0) / 100)).alias(
                "revenue"
            ),
        )
    )


def discounts_by_tier(sales: PricedSales) -> DataFrame:
    """Return sales count, units, revenue and share of tier by category, price tier and discount."""
    tier_keys = ["category", "price_tier"]
    discount_totals = materialize(
        sales.by_product_day("discount")
        .withColumn("price_tier", reported_price_tier())
        .groupBy(*tier_keys, "discount")
        .agg(*(F.sum(name).alias(name) for name in ("n_sales", "units", "revenue")))
    )
    tier_totals = discount_totals.groupBy(*tier_keys).agg(
        F.sum("n_sales").alias("tier_sales")
    )
    return join_null_safe(discount_totals, tier_totals, tier_keys).select(
        *discount_totals.columns,
        (F.col("n_sales") / F.col("tier_sales")).alias("share_of_tier"),
    )


def price_and_volume_index(sales: PricedSales) -> DataFrame:
    """Decompose each category's week-over-week growth into price and volume indices.

    Both indices cover products sold in both the current and previous week. Price uses a
    Laspeyres index and volume a Paasche index, so their product is the growth in value.
    """
    weekly_sales = (
        sales.where(F.col("quantity") > 0)
        .by_product_day()
        .where(F.col(SALE_DATE_COL).isNotNull())
        .repartition("product_id")
        .groupBy(
            "product_id", "category", week_start(SALE_DATE_COL).alias("week_start")
        )
        .agg(
            F.sum("units").alias("units"),
            F.sum(F.col("units") * F.col("dynamic_unit_price")).alias("value"),
        )
    )
    product_window = Window.partitionBy("product_id", "category").orderBy("week_start")
    old_units_at_new_prices = F.sum(
        F.col("before.units") * F.col("value") / F.col("units")
    )
    return (
        weekly_sales.withColumn(
            "before",
            F.lag(F.struct("week_start", "units", "value")).over(product_window),
        )
        .where(F.datediff("week_start", "before.week_start") == 7)
        .groupBy("category", "week_start")
        .agg(
            F.count("*").alias("n_products"),
            F.try_divide(old_units_at_new_prices, F.sum("before.value")).alias(
                "price_index"
            ),
            F.try_divide(F.sum("value"), old_units_at_new_prices).alias("volume_index"),
        )
    )
