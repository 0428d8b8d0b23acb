"""Demand pattern classification, used to choose an inventory policy for each product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.plans.product_days import daily_demand
from tillhouse.session import materialize

# Thresholds from Syntetos, Boylan and Croston (2005): average demand interval (ADI) in days, and
# the squared coefficient of variation of units on days with sales.
_ADI_THRESHOLD = 1.32
_CV_SQUARED_THRESHOLD = 0.49


def classify_demand(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Classify each catalog product with sales as 'smooth', 'erratic', 'intermittent' or 'lumpy'.

    The observation period runs from the product's first sale to the last sale of any product.
    """
    demand_stats = materialize(
        daily_demand(sales.where(F.col("quantity") > 0))
        .groupBy("product_id")
        .agg(
            F.min(SALE_DATE_COL).alias("first_day"),
            F.max(SALE_DATE_COL).alias("last_day"),
            F.count("*").alias("selling_days"),
            (F.var_pop("demand") / F.avg("demand") ** 2).alias("variation"),
        )
    )
    days_on_sale = (
        F.datediff(demand_stats.agg(F.max("last_day")).scalar(), "first_day") + 1
    )
    is_sparse = F.col("interval_days") >= _ADI_THRESHOLD
    is_variable = F.round("variation", 12) >= _CV_SQUARED_THRESHOLD
    pattern = (
        F.when(is_sparse & is_variable, "lumpy")
        .when(is_sparse, "intermittent")
        .when(is_variable, "erratic")
    )
    return (
        demand_stats.withColumn("interval_days", days_on_sale / F.col("selling_days"))
        .join(products, "product_id")
        .select("product_id", "category", "selling_days", "interval_days", "variation")
        .withColumn("pattern", pattern.otherwise("smooth"))
    )
