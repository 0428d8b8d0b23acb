"""Product rankings by revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL, week_start
from tillhouse.functions.pricing import round_money
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ranking import with_row_number, with_running_totals
from tillhouse.plans.priced_sales import PricedSales
from tillhouse.session import materialize

# Cumulative revenue share thresholds for class A and for classes A and B combined.
A_SHARE, AB_SHARE = 0.80, 0.95


def _revenue_rank_order() -> list[Column]:
    return [round_money("revenue").desc(), F.col("product_id")]


def weekly_top_products(
    sales: PricedSales, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue per category and week, with their previous week's rank."""
    weekly_sales = (
        sales.with_amount()
        .by_product_day()
        .where(F.col(SALE_DATE_COL).isNotNull())
        .groupBy(
            week_start(SALE_DATE_COL).alias("week_start"), "category", "product_id"
        )
        .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    )
    ranked = with_row_number(
        weekly_sales, ["week_start", "category"], _revenue_rank_order()
    )
    previous_ranks = ranked.select(
        "product_id",
        "category",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("position").alias("previous_position"),
    )
    top_products = ranked.where(F.col("position") <= top_n)
    return (
        join_null_safe(
            top_products,
            previous_ranks,
            ["product_id", "category", "week_start"],
            "left",
        )
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .select(
            "week_start",
            "category",
            "position",
            "product_id",
            "product_name",
            "revenue",
            "units",
            "previous_position",
        )
    )


def abc_classes(sales: PricedSales) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    product_revenue = materialize(
        sales.by_product_day()
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("revenue"))
        .where(round_money("revenue") > 0)
    )
    total_revenue = F.lit(product_revenue.agg(F.sum("revenue")).first()[0]).cast(
        "double"
    )
    ranked = with_running_totals(
        product_revenue,
        [],
        _revenue_rank_order(),
        {"position": F.lit(1), "so_far": F.col("revenue")},
    )

    def is_within_cutoff(cutoff: float) -> Column:
        preceding_revenue = F.col("so_far") - F.col("revenue")
        return (F.col("position") == 1) | (
            F.round(preceding_revenue / total_revenue, 12) < cutoff
        )

    abc_class = (
        F.when(is_within_cutoff(A_SHARE), "A")
        .when(is_within_cutoff(AB_SHARE), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        "position",
        (F.col("so_far") / total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
