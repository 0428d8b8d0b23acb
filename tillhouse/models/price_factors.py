"""Per-product surcharge and markdown optimization to maximize revenue from limited stock.

Stock arrives in discrete deliveries, so an early markdown can cause a later stockout. Each
historical replenishment *cycle*, from one delivery to the next, is simulated for every candidate:
stock is depleted through the overstock, base and low-stock tiers at the rate implied by each
tier's price, until the next delivery or a stockout.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.functions.pricing import (
    OVERSTOCK_FACTOR,
    OVERSTOCK_MULTIPLE,
    LOW_STOCK_FACTOR,
    round_money,
)
from tillhouse.models.price_response import fit_demand_curves
from tillhouse.operators.sequences import spread
from tillhouse.plans.cleaning import filter_priced_products
from tillhouse.plans.product_days import stock_counts_with_demand
from tillhouse.session import materialize
from tillhouse.sources.schemas import STOCK_LEVELS

CURRENT_RULE = {
    "surcharge_pct": round(100 * (LOW_STOCK_FACTOR - 1)),
    "markdown_pct": round(100 * (1 - OVERSTOCK_FACTOR)),
}


def _label_stock_cycles(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Label stock counts with `cycle_days` at cycle starts and daily depletion (`drawn`) elsewhere."""
    stock = F.col("stock_level")
    window_asc = Window.partitionBy("product_id").orderBy(SALE_DATE_COL)
    window_desc = Window.partitionBy("product_id").orderBy(F.desc(SALE_DATE_COL))
    depletion = (F.lag(stock).over(window_asc) - stock) / F.datediff(
        SALE_DATE_COL, F.lag(SALE_DATE_COL).over(window_asc)
    )
    is_cycle_start = F.col("fall").isNull() | (F.col("fall") < 0)
    future_window = window_desc.rowsBetween(Window.unboundedPreceding, -1)
    next_cycle_start = F.min(F.when(is_cycle_start, F.col(SALE_DATE_COL))).over(
        future_window
    )
    cycle_end = F.coalesce(
        next_cycle_start, F.date_add(F.max(SALE_DATE_COL).over(window_desc), 1)
    )
    return (
        stock_counts_with_demand(sales, inventory)
        .withColumn("fall", depletion)
        .select(
            "product_id",
            *STOCK_LEVELS,
            "demand",
            F.when(is_cycle_start, F.datediff(cycle_end, SALE_DATE_COL)).alias(
                "cycle_days"
            ),
            # Exclude stockouts, where the observed depletion is censored by the available stock.
            F.when(~is_cycle_start & (stock > 0), F.col("fall")).alias("drawn"),
        )
    )


def _cycle_revenue() -> Column:
    """Return cycle revenue in multiples of the base price, holding other outlets' demand fixed."""
    stock = F.col("stock_level")
    reorder = F.greatest("reorder_level", F.lit(0))
    low_stock = F.least(stock, reorder)
    non_excess_stock = F.least(stock, OVERSTOCK_MULTIPLE * reorder)
    tiers = [
        (stock - non_excess_stock, 1 - F.col("markdown_pct") / 100),
        (non_excess_stock - low_stock, F.lit(1.0)),
        (low_stock, 1 + F.col("surcharge_pct") / 100),
    ]
    other_outlet_demand = F.greatest(F.col("daily_draw") - F.col("rate"), F.lit(0.0))
    # Best sellers are restocked intraday, so their stock counts drop by less than the units sold.
    depletion_ratio = F.least(F.try_divide("daily_draw", "rate"), F.lit(1.0))
    days_left = F.col("cycle_days")
    revenue = F.lit(0.0)
    for units, factor in tiers:
        demand_multiplier = 1 + F.col("sensitivity") * (factor - F.col("mean_factor"))
        demand = F.col("rate") * F.greatest(demand_multiplier, F.lit(0.0))
        depletion = demand * depletion_ratio + other_outlet_demand
        # Null when depletion is zero; `least` skips nulls and returns the remaining days.
        days_of_supply = F.when(units == 0, 0.0).otherwise(
            F.try_divide(units, depletion)
        )
        tier_days = F.least(days_of_supply, days_left)
        days_left = days_left - tier_days
        revenue = revenue + tier_days * demand * factor
    return revenue


def _select_best_factors(
    cycles: DataFrame, candidates: Sequence[tuple[int, int]]
) -> DataFrame:
    """Select each product's `best` candidate by revenue; on ties, the closest to the current rule."""
    grid = F.array(*(F.struct(*map(F.lit, candidate)) for candidate in candidates))
    distance = sum(
        F.abs(F.col(name) - current_pct) for name, current_pct in CURRENT_RULE.items()
    )
    revenue = round_money(F.sum(_cycle_revenue()) * F.col("base_price"))
    return (
        # Repartition before exploding the candidates so both aggregations reuse one shuffle.
        spread(cycles, "product_id")
        .select("*", F.inline(grid).alias(*CURRENT_RULE))
        .groupBy("product_id", "base_price", *CURRENT_RULE)
        .agg(revenue.alias("revenue"))
        .groupBy("product_id")
        .agg(
            F.max(F.struct("revenue", -distance, *CURRENT_RULE)).alias("best"),
            F.max(F.when(distance == 0, F.col("revenue"))).alias("present_revenue"),
        )
    )


def optimize_price_factors(
    sales: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    surcharges_pct: Sequence[int] = range(0, 31, 5),
    markdowns_pct: Sequence[int] = range(0, 21, 5),
) -> DataFrame:
    """Grid-search the surcharge and markdown that maximize each priced product's expected revenue.

    A surcharge helps when demand is inelastic or the product would sell out anyway; a markdown
    helps when demand is elastic and stock is sufficient. Candidates stay near the observed prices,
    because demand is unknown outside that range. Products without data keep the current rule.

    `at_limit` flags products whose optimum is the highest surcharge or markdown in the grid, so a
    wider search might find a better one. `is_extrapolated` flags those whose optimum exceeds the
    current rule, at a price the shop has never charged.

    `sensitivity` is the relative change in demand per relative change in price, estimated from
    `n_days` in-stock days. Both revenue columns are expected totals over the historical cycles,
    before discounts.
    """
    daily_stock = materialize(_label_stock_cycles(sales, inventory))
    stock_stats = daily_stock.groupBy("product_id").agg(
        F.avg("drawn").alias("daily_draw"),
        F.avg("reorder_level").alias("reorder_level"),
    )
    catalog = materialize(
        filter_priced_products(products)
        .select("product_id", "category", "base_price")
        .join(
            fit_demand_curves(daily_stock, products).join(stock_stats, "product_id"),
            "product_id",
            "left",
        )
    )
    cycles = (
        daily_stock.where(F.col("cycle_days").isNotNull())
        .select("product_id", "stock_level", "cycle_days")
        .join(catalog.where(F.col("sensitivity").isNotNull()), "product_id")
    )
    candidates = sorted(
        {*product(surcharges_pct, markdowns_pct), tuple(CURRENT_RULE.values())}
    )
    surcharge = F.col("best.surcharge_pct")
    markdown = F.col("best.markdown_pct")
    max_surcharge, max_markdown = map(max, zip(*candidates))
    current_surcharge, current_markdown = CURRENT_RULE.values()
    at_limit = (surcharge == max_surcharge) | (markdown == max_markdown)
    is_extrapolated = (surcharge > current_surcharge) | (markdown > current_markdown)
    return catalog.join(
        _select_best_factors(cycles, candidates), "product_id", "left"
    ).select(
        "product_id",
        "category",
        "base_price",
        F.zeroifnull("n_days").alias("n_days"),
        "sensitivity",
        *(
            F.coalesce(f"best.{name}", F.lit(pct)).alias(name)
            for name, pct in CURRENT_RULE.items()
        ),
        "present_revenue",
        F.col("best.revenue").alias("optimized_revenue"),
        at_limit.eqNullSafe(True).alias("at_limit"),
        is_extrapolated.eqNullSafe(True).alias("is_extrapolated"),
    )
