"""Replenishment planning per supplier and reorder policy backtesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.functions.pricing import OVERSTOCK_MULTIPLE, price_factor
from tillhouse.operators.ranking import with_row_number
from tillhouse.plans.cleaning import (
    filter_dated_sales,
    get_latest_snapshots,
    get_snapshots,
)
from tillhouse.plans.enrichment import with_product
from tillhouse.plans.product_days import daily_demand, sales_period

COVER_DAYS = 28


def _order_quantity(stock: Column, reorder: Column) -> Column:
    """Return the units needed to reach the overstock threshold, above which markdowns apply."""
    return OVERSTOCK_MULTIPLE * reorder - stock


def get_recent_demand(sales: DataFrame) -> DataFrame:
    """Sum units per product over the last 28 days, scanning only those days of stored sales."""
    _, last_day = sales_period(sales)
    return (
        filter_dated_sales(sales)
        .where(
            (F.col("quantity") > 0) & (F.datediff(last_day, SALE_DATE_COL) < COVER_DAYS)
        )
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_28d"))
    )


def build_reorder_list(
    sales: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return products below their reorder level, ranked by urgency within each supplier."""
    stock = F.col("stock_level")
    reorder = F.col("reorder_level")
    latest = get_latest_snapshots(
        inventory.where(stock.isNotNull() & reorder.isNotNull())
    )
    orders = (
        latest.where(stock < reorder)
        .join(products, "product_id")
        .join(get_recent_demand(sales), "product_id", "left")
        .select(
            "product_id",
            "supplier_id",
            stock,
            reorder,
            F.zeroifnull("units_28d").alias("units_28d"),
            (COVER_DAYS * stock / F.col("units_28d")).alias("days_of_cover"),
            _order_quantity(stock, reorder).alias("order_units"),
        )
    )
    priority_order = [
        F.asc_nulls_last("days_of_cover"),
        F.desc("units_28d"),
        "product_id",
    ]
    return with_row_number(orders, ["supplier_id"], priority_order, "priority")


def _get_initial_snapshots(inventory: DataFrame, last_day: Column) -> DataFrame:
    has_valid_levels = F.col("stock_level").isNotNull() & (F.col("reorder_level") > 0)
    return (
        get_snapshots(inventory.where(has_valid_levels), "first_day")
        .where(F.col("first_day") <= last_day)
        .groupBy("product_id")
        .agg(
            F.min("first_day").alias("first_day"),
            F.min_by("stock_level", "first_day").alias("stock_level"),
            F.min_by("reorder_level", "first_day").alias("reorder_level"),
        )
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _simulate_day(state: Column, entry: Column, lead_days: int) -> Column:
    """Receive any due order, fill demand at the price set by opening stock, and reorder if needed."""
    reorder = F.col("reorder_level")
    is_due = state["due"] <= entry["day"]
    opening_stock = state["stock"] + F.when(is_due, state["on_order"]).otherwise(0)
    sold = F.least(opening_stock, entry["demand"])
    closing_stock = opening_stock - sold
    should_order = is_due & (closing_stock < reorder)
    still_on_order = F.when(is_due, 0).otherwise(state["on_order"])
    return _named_struct(
        stock=closing_stock,
        on_order=F.when(
            should_order, _order_quantity(closing_stock, reorder)
        ).otherwise(still_on_order),
        due=F.when(should_order, F.date_add(entry["day"], lead_days)).otherwise(
            state["due"]
        ),
        sold=state["sold"] + sold,
        demand=state["demand"] + entry["demand"],
        n_orders=state["n_orders"] + should_order.cast("long"),
        base_prices_earned=state["base_prices_earned"]
        + sold * price_factor(opening_stock, reorder),
    )


def backtest_reordering(
    sales: DataFrame, products: DataFrame, inventory: DataFrame, lead_days: int = 3
) -> DataFrame:
    """Replay historical demand against each product's reorder level, from its first snapshot.

    Each day depends on the previous state, so a product's days are processed sequentially while
    products run in parallel. A delivery always raises stock above the reorder level, so days
    without demand trigger no orders and are skipped, except for the first and last day.
    """
    if lead_days < 1:
        raise ValueError("An order takes at least one day to arrive.")
    _, last_day = sales_period(sales)
    first_day = F.col("first_day")
    zero = F.lit(0).cast("long")
    # The array holds at most one entry per calendar day, regardless of sales volume.
    demand_history = (
        daily_demand(sales)
        .groupBy("product_id")
        .agg(
            F.collect_list(
                _named_struct(day=F.col(SALE_DATE_COL), demand=F.col("demand"))
            ).alias("busy")
        )
    )
    demand_days = F.filter(
        F.coalesce("busy", F.array()), lambda entry: entry["day"] >= first_day
    )
    boundary_days = F.transform(
        F.array_except(F.array(first_day, last_day), demand_days["day"]),
        lambda day: _named_struct(day=day, demand=zero),
    )
    initial_state = _named_struct(
        stock=F.col("stock_level"),
        on_order=zero,
        due=first_day,
        sold=zero,
        demand=zero,
        n_orders=zero,
        base_prices_earned=F.lit(0.0),
    )
    days = F.sort_array(F.concat(demand_days, boundary_days))
    final_state = F.aggregate(
        days, initial_state, lambda state, entry: _simulate_day(state, entry, lead_days)
    )
    return (
        with_product(_get_initial_snapshots(inventory, last_day), products)
        .join(demand_history, "product_id", "left")
        .select("product_id", "base_price", F.inline(F.array(final_state)))
        .select(
            "product_id",
            F.col("sold").alias("units_sold"),
            (F.col("demand") - F.col("sold")).alias("units_lost"),
            "n_orders",
            F.col("stock").alias("final_stock"),
            (F.col("base_prices_earned") * F.col("base_price")).alias("revenue"),
        )
    )
