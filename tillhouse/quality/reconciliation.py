"""Daily reconciliation to verify that no sales are lost or duplicated between layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL, parse_sale_date
from tillhouse.functions.pricing import HEALTHY
from tillhouse.operators.joins import join_null_safe
from tillhouse.quality.rejects import date_rejection_reason
from tillhouse.sources.lakehouse import (
    GOLD_INVENTORY_RISK,
    GOLD_SALES_DAILY,
    SILVER_PRODUCTS,
    SILVER_SALES,
    Lakehouse,
)
from tillhouse.sources.schemas import STOCK_KEY


def _read_stored_metrics(lake: Lakehouse) -> DataFrame:
    silver_metrics = (
        lake.read(SILVER_SALES)
        .groupBy(SALE_DATE_COL)
        .agg(
            F.count("*").alias("silver_rows"),
            F.count_if(F.col("inventory_date").isNull()).alias("rows_without_stock"),
            F.sum("total_sale_amount").alias("silver_revenue"),
        )
    )
    return join_null_safe(
        silver_metrics, lake.read(GOLD_SALES_DAILY), [SALE_DATE_COL], "left"
    )


def compare_silver_to_gold(lake: Lakehouse) -> DataFrame:
    """Return daily silver row counts and revenue joined to the corresponding gold metrics."""
    return _read_stored_metrics(lake).drop("rows_without_stock")


def reconcile_layers(lake: Lakehouse, all_sales: DataFrame) -> DataFrame:
    """Reconcile daily raw row counts with date and product rejections and the stored metrics.

    In a consistent lakehouse, `raw_rows` = `dropped_date` + `dropped_product` + `silver_rows`,
    and silver revenue matches gold revenue.
    """
    product_counts = all_sales.groupBy(
        parse_sale_date().alias(SALE_DATE_COL), "product_id"
    ).agg(
        F.count("*").alias("raw_rows"),
        F.count(date_rejection_reason()).alias("dropped_date"),
    )
    priced_products = lake.read(SILVER_PRODUCTS).select(
        "product_id", F.lit(True).alias("priced")
    )
    n_product_rejects = F.when(
        F.col("priced").isNull(), F.col("raw_rows") - F.col("dropped_date")
    )
    raw_counts = (
        product_counts.join(priced_products, "product_id", "left")
        .groupBy(SALE_DATE_COL)
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("dropped_date").alias("dropped_date"),
            F.sum(n_product_rejects).alias("dropped_product"),
        )
    )
    return (
        join_null_safe(raw_counts, _read_stored_metrics(lake), [SALE_DATE_COL], "left")
        .fillna(0, ["dropped_product", "silver_rows", "rows_without_stock"])
        .withColumnRenamed("daily_revenue", "gold_revenue")
        .drop("units_sold", "average_selling_price")
    )


def published_gold_totals(spark: SparkSession, root: str) -> DataFrame:
    """Compute control totals for both gold tables, reading plain Parquet as a reporting tool would."""
    n_at_risk = F.count_if(F.col("risk_status") != HEALTHY).alias("n_at_risk")
    tables = {
        GOLD_SALES_DAILY.name: (
            [SALE_DATE_COL],
            "units_sold",
            F.sum("daily_revenue").alias("revenue"),
        ),
        GOLD_INVENTORY_RISK.name: (STOCK_KEY, "stock_level", n_at_risk),
    }
    sales_totals, risk_totals = (
        spark.read.parquet(f"{root}/{name}").agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct(*key)).alias("n_keys"),
            F.sum(units_col).alias("units"),
            table_metric,
        )
        for name, (key, units_col, table_metric) in tables.items()
    )
    return sales_totals.unionByName(risk_totals, allowMissingColumns=True)
