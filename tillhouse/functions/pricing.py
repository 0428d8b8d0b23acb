"""Column expressions for stock-based dynamic pricing and inventory risk status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base price multipliers, and the multiple of the reorder level above which a product is
# considered overstocked.
LOW_STOCK_FACTOR = 1.2
OVERSTOCK_FACTOR = 0.9
OVERSTOCK_MULTIPLE = 2

# Inventory risk labels shown on dashboards.
OUT_OF_STOCK = "OUT OF STOCK"
HIGH_RISK = "HIGH RISK"
HEALTHY = "HEALTHY"

# Price (2 decimal places) * factor (1) * discount (2) needs five decimal places.
MONEY_DECIMALS = 5


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_priced(price: str = "base_price") -> Column:
    """Return true if the price is neither null nor NaN. The result is never null."""
    return F.col(price).isNotNull() & ~F.isnan(price)


def stock_on_hand(stock: str = "stock_level") -> Column:
    """Clamp negative stock levels to zero, preserving nulls."""
    return F.when(F.col(stock) < 0, 0).otherwise(F.col(stock))


def select_by_price_tier(
    scarce: object,
    overstock: object,
    base: object,
    stock: Column | str = "stock_level",
    reorder: Column | str = "reorder_level",
    overstock_multiple: int = OVERSTOCK_MULTIPLE,
) -> Column:
    """Select a value by price tier. Null levels and stock at either threshold map to `base`."""
    stock = _to_column(stock)
    reorder = _to_column(reorder)
    return (
        F.when(stock < reorder, scarce)
        .when(stock > overstock_multiple * reorder, overstock)
        .otherwise(base)
    )


def price_factor(
    stock: Column | str = "stock_level", reorder: Column | str = "reorder_level"
) -> Column:
    """Return the base price multiplier for the stock level."""
    return select_by_price_tier(LOW_STOCK_FACTOR, OVERSTOCK_FACTOR, 1.0, stock, reorder)


def price_tier() -> Column:
    """Return the price tier label for the stock level."""
    return select_by_price_tier("scarce", "overstock", "base")


def reported_price_tier() -> Column:
    """Return `price_tier`, or 'no_stock_data' if the stock or reorder level is null."""
    missing_stock_data = F.col("stock_level").isNull() | F.col("reorder_level").isNull()
    return F.when(missing_stock_data, "no_stock_data").otherwise(price_tier())


def dynamic_price() -> Column:
    """Return the stock-adjusted unit price before discounts."""
    return F.col("base_price") * price_factor()


def sale_amount() -> Column:
    """Return the net sale amount. `discount` is a fraction of the price."""
    return F.col("quantity") * F.col("dynamic_unit_price") * (1 - F.col("discount"))


def risk_status() -> Column:
    """Return a snapshot's risk label, defaulting to healthy if null levels leave it undetermined."""
    return F.when(F.col("stock_level") <= 0, OUT_OF_STOCK).otherwise(
        select_by_price_tier(scarce=HIGH_RISK, overstock=HEALTHY, base=HEALTHY)
    )


def round_money(amount: Column | str) -> Column:
    """Round an amount so that floating-point error does not affect rankings or ties."""
    return F.round(amount, MONEY_DECIMALS)
