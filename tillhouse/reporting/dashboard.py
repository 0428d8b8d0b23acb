"""Tables queried directly by reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL, parse_stock_date
from tillhouse.functions.pricing import HEALTHY, HIGH_RISK, OUT_OF_STOCK
from tillhouse.operators.sampling import stratified_sample
from tillhouse.plans.priced_sales import PricedSales
from tillhouse.plans.shop import Shop
from tillhouse.sources.lakehouse import GOLD_INVENTORY_RISK, GOLD_SALES_DAILY, Lakehouse
from tillhouse.sources.tables import Table, TableSpec

SALES_WIDE = TableSpec("gold_sales_wide", SALE_DATE_COL, rebalance=False)


def daily_overview(lake: Lakehouse) -> DataFrame:
    """Combine both gold tables into one row per day, newest first, with month-to-date revenue."""
    sales = lake.read(GOLD_SALES_DAILY).withColumnRenamed(SALE_DATE_COL, "report_date")
    statuses = {
        "n_out_of_stock": OUT_OF_STOCK,
        "n_high_risk": HIGH_RISK,
        "n_healthy": HEALTHY,
    }
    risk_counts = (
        lake.read(GOLD_INVENTORY_RISK)
        .groupBy(parse_stock_date().alias("report_date"))
        .agg(
            *(
                F.count_if(F.col("risk_status") == s).alias(name)
                for name, s in statuses.items()
            )
        )
    )
    month_window = Window.partitionBy(F.trunc("report_date", "month")).orderBy(
        "report_date"
    )
    return (
        sales.join(risk_counts, "report_date", "full")
        .where(F.col("report_date").isNotNull())
        .fillna(0, list(statuses))
        .withColumn("revenue_month_to_date", F.sum("daily_revenue").over(month_window))
        .orderBy(F.desc("report_date"))
    )


def build_wide_sales(
    sales: PricedSales, customers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Denormalize silver sales with customer and supplier attributes, clustered by day.

    The attributes are null for unknown customers and suppliers.
    """
    return sales.with_parties(customers, suppliers).select(
        "sales_id",
        SALE_DATE_COL,
        "product_id",
        "product_name",
        "category",
        "supplier_id",
        "supplier_name",
        "country",
        "customer_id",
        "customer_name",
        "segment",
        "quantity",
        "dynamic_unit_price",
        "total_sale_amount",
    )


def publish_wide_sales(lake: Lakehouse, shop: Shop) -> Table:
    """Overwrite the wide sales table with the result of `build_wide_sales` for the shop."""
    wide_sales = build_wide_sales(shop.priced_sales, shop.customers, shop.suppliers)
    return lake.open(SALES_WIDE).replace(wide_sales)


def sales_cube(
    silver_sales: DataFrame, customers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Aggregate sales for every combination of category, segment and country, with subtotals.

    `total_level` is a bitmask of the rolled-up dimensions: category 4, segment 2 and country 1.

    Each customer has one segment, so after aggregating per customer over the four grouping sets
    of category and country, a plain count gives the distinct customers. Only the finest-grained
    aggregation runs on the individual sales.
    """
    partial_aggs = {
        "n_sales": F.count("*"),
        "units": F.sum("quantity"),
        "revenue": F.sum("total_sale_amount"),
        "price_sum": F.sum("dynamic_unit_price"),
    }
    customer_totals = (
        silver_sales.join(suppliers, "supplier_id", "left")
        .groupBy("customer_id", "category", "country")
        .agg(*(expr.alias(name) for name, expr in partial_aggs.items()))
        .groupingSets(
            [
                ["customer_id", "category", "country"],
                ["customer_id", "category"],
                ["customer_id", "country"],
                ["customer_id"],
            ],
            "customer_id",
            "category",
            "country",
        )
        .agg(
            (4 * F.grouping("category") + F.grouping("country")).alias("level"),
            *(F.sum(name).alias(name) for name in partial_aggs),
        )
    )
    group_cols = ["level", "category", "country"]
    metrics = {
        "n_sales": F.sum("n_sales"),
        "n_customers": F.count("customer_id"),
        "units": F.sum("units"),
        "revenue": F.sum("revenue"),
        "average_selling_price": F.sum("price_sum") / F.sum("n_sales"),
    }
    return (
        customer_totals.join(customers, "customer_id", "left")
        .groupingSets([[*group_cols, "segment"], group_cols], *group_cols, "segment")
        .agg(
            (F.col("level") + 2 * F.grouping("segment"))
            .cast("int")
            .alias("total_level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("total_level", "category", "segment", "country", *metrics)
    )


def exploration_sample(
    sales: PricedSales, downsample_factor: int = 100, seed: int = 0
) -> DataFrame:
    """Return a weighted, stratified sample of silver sales that covers every day and category."""
    strata = [SALE_DATE_COL, "category"]
    sample = sales.pick(
        lambda df: stratified_sample(df, strata, downsample_factor, seed)
    )
    sale_cols = [
        "sales_id",
        "product_id",
        "customer_id",
        "quantity",
        "discount",
        "total_sale_amount",
    ]
    return sample.select(*strata, *sale_cols, "weight")
