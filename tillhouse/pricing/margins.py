"""Gross margin reporting, including sales that markdowns and discounts push below cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.functions.pricing import reported_price_tier, sale_amount
from tillhouse.operators.asof import join_as_of_day
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.plans.cleaning import get_goods_receipts
from tillhouse.plans.priced_sales import PricedSales
from tillhouse.session import materialize
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table, TableSpec

GOLD_MARGIN_DAILY = TableSpec("gold_margin_daily")
# Per-sale losses within this tolerance are treated as floating-point error.
_LOSS_TOLERANCE = 1e-6


def daily_margins(sales: PricedSales, deliveries: DataFrame) -> DataFrame:
    """Aggregate revenue, cost and margin of dated sales by day, category and price tier.

    Unit cost comes from the product's latest goods receipt before the sale date. Sales
    without such a receipt are uncosted, so revenue = cost + margin + uncosted revenue.
    """
    costed_receipts = get_goods_receipts(deliveries).where(
        F.col("unit_cost").isNotNull()
    )
    effective_costs = costed_receipts.withColumn(
        "cost_from", F.date_add("received_on", 1)
    )
    latest_per_day = get_latest_per_key(
        effective_costs, ["product_id", "cost_from"], ["received_at", "delivery_id"]
    )
    costs = latest_per_day.select("product_id", "cost_from", "unit_cost")

    # Sales with the same product, date, quantity and discount have the same amount and cost.
    grouped_sales = (
        sales.with_amount()
        .by_product_day("quantity", "discount")
        .dropna(subset=SALE_DATE_COL)
    )
    price_cols = reported_price_tier().alias("price_tier"), sale_amount().alias(
        "amount"
    )
    grouped_sales = materialize(
        grouped_sales.select(
            "product_id", SALE_DATE_COL, "category", "n_sales", "quantity", *price_cols
        )
    )

    amount = F.col("amount")
    cost = F.col("quantity") * F.col("unit_cost")
    per_sale_metrics = {
        "n_sales": F.lit(1),
        "revenue": amount,
        "n_uncosted": F.when(cost.isNull(), 1),
        "uncosted_revenue": F.when(cost.isNull(), amount),
        "cost": cost,
        "margin": amount - cost,
        "n_below_cost": F.when(
            (F.col("quantity") > 0) & (cost - amount > _LOSS_TOLERANCE), 1
        ),
    }
    agg_exprs = (
        F.zeroifnull(F.sum(F.col("n_sales") * metric)).alias(name)
        for name, metric in per_sale_metrics.items()
    )
    sales_with_cost = join_as_of_day(
        grouped_sales, costs, ["product_id"], SALE_DATE_COL, "cost_from"
    )
    return sales_with_cost.groupBy(SALE_DATE_COL, "category", "price_tier").agg(
        *agg_exprs
    )


def publish_margins(
    lake: Lakehouse, sales: PricedSales, deliveries: DataFrame
) -> Table:
    """Overwrite `gold_margin_daily` with the result of `daily_margins`."""
    return lake.open(GOLD_MARGIN_DAILY).replace(daily_margins(sales, deliveries))
