"""Analysis of returns, which the loads price as of the return date instead of the purchase date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL, sale_time
from tillhouse.operators.asof import join_as_of_second
from tillhouse.plans.priced_sales import PricedSales
from tillhouse.session import materialize

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def _sale_time_or_default(default_second_of_day: int) -> Column:
    default_time = F.col(SALE_DATE_COL).cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.lit(default_second_of_day)
    )
    return F.coalesce(sale_time(), default_time)


def match_returns_to_purchases(sales: PricedSales) -> DataFrame:
    """Join each dated return to the customer's latest purchase of the product as of the return.

    A return is a sale with a negative quantity. A missing time defaults to the start of the day
    for purchases and the end of the day for returns. `refunded_too_much` is the excess refund due
    to the change in unit price, before discounts. It is null if no purchase matches.
    """
    quantity = F.col("quantity")
    price = F.col("dynamic_unit_price")
    output_cols = ["sales_id", *_CUSTOMER_PRODUCT_KEY, SALE_DATE_COL, "quantity"]
    returns = materialize(
        sales.where(quantity < 0)
        .rows()
        .where(F.col(SALE_DATE_COL).isNotNull())
        .select(
            *output_cols,
            price.alias("refund_price"),
            _sale_time_or_default(86_399).alias("returned_at"),
        )
    )
    return_keys = materialize(returns.select(*_CUSTOMER_PRODUCT_KEY).distinct())
    purchases = materialize(
        sales.where(quantity > 0)
        .rows()
        .where(F.col(SALE_DATE_COL).isNotNull())
        .join(return_keys, _CUSTOMER_PRODUCT_KEY, "left_semi")
        .select(
            *_CUSTOMER_PRODUCT_KEY,
            _sale_time_or_default(0).alias("bought_at"),
            price.alias("purchase_price"),
        )
    )
    order_cols = ["bought_at", "purchase_price"]
    excess_refund = -quantity * (F.col("refund_price") - F.col("purchase_price"))
    return join_as_of_second(
        returns, purchases, _CUSTOMER_PRODUCT_KEY, "returned_at", order_cols
    ).select(
        *output_cols,
        "refund_price",
        F.to_date("bought_at").alias("purchase_date"),
        "purchase_price",
        excess_refund.alias("refunded_too_much"),
    )
