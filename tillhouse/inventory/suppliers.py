"""Sales and stock availability metrics per supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.pricing import HIGH_RISK, OUT_OF_STOCK, is_priced, risk_status
from tillhouse.plans.priced_sales import PricedSales

_CATALOG_COUNT_COLUMNS = ["n_products", "n_unpriced"]
_STOCK_COUNT_COLUMNS = ["n_stock_records", "n_out_of_stock", "n_high_risk"]


def build_supplier_scorecard(
    suppliers: DataFrame, sales: PricedSales, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return product counts, sales totals and the share of at-risk snapshots for every supplier."""
    risk_counts = inventory.groupBy("product_id").agg(
        F.count("*").alias("n_stock_records"),
        F.count_if(risk_status() == OUT_OF_STOCK).alias("n_out_of_stock"),
        F.count_if(risk_status() == HIGH_RISK).alias("n_high_risk"),
    )
    inventory_metrics = (
        products.join(risk_counts, "product_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("n_products"),
            F.count_if(~is_priced()).alias("n_unpriced"),
            *(F.sum(name).alias(name) for name in _STOCK_COUNT_COLUMNS),
        )
    )
    sales_metrics = (
        sales.by_product_day()
        .groupBy("supplier_id")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    n_at_risk = F.col("n_out_of_stock") + F.col("n_high_risk")
    return (
        suppliers.join(inventory_metrics, "supplier_id", "left")
        .join(sales_metrics, "supplier_id", "left")
        .fillna(0, _CATALOG_COUNT_COLUMNS + _STOCK_COUNT_COLUMNS)
        .select(
            "supplier_id",
            "supplier_name",
            "country",
            *_CATALOG_COUNT_COLUMNS,
            "units",
            "revenue",
            *_STOCK_COUNT_COLUMNS,
            F.try_divide(n_at_risk, "n_stock_records").alias("at_risk_share"),
        )
    )
