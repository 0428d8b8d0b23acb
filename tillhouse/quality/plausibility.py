"""Checks for data quality issues that pass the cleaning rules and reach the dashboard."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.functions.pricing import price_factor, risk_status
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.plans.cleaning import get_snapshots
from tillhouse.plans.priced_sales import PricedSales
from tillhouse.sources.schemas import COUNT_ORDER


def summarize_implausible_sales(
    sales: PricedSales, bulk_threshold: int = 20
) -> DataFrame:
    """Aggregate silver sales with an implausible quantity or discount by day and `fault`.

    A sale that fails several checks counts only under the first, so the metrics are additive.
    """
    quantity = F.col("quantity")
    discount = F.col("discount")
    fault = (
        F.when(quantity.isNull(), "missing_quantity")
        .when(quantity < 0, "negative_quantity")
        .when(quantity == 0, "zero_quantity")
        .when(quantity >= bulk_threshold, "bulk_quantity")
        .when(discount.isNull(), "missing_discount")
        .when(~discount.between(0, 1), "discount_out_of_range")
    )
    return (
        sales.where(fault.isNotNull())
        .by_product_day(fault.alias("fault"))
        .groupBy(SALE_DATE_COL, "fault")
        .agg(*(F.sum(name).alias(name) for name in ("n_sales", "units", "revenue")))
    )


def find_spelling_variants(tables_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Find labels that differ from a more common label only in case or surrounding spaces.

    Reports compare strings exactly, so each variant appears as a separate group.
    `tables_by_column` maps each column to check to the table that contains it.
    """
    label_dfs = (
        df.select(F.lit(name).alias("column_name"), F.col(name).alias("label"))
        for name, df in tables_by_column.items()
    )
    group_cols = ["column_name", "plain"]
    counts = (
        reduce(DataFrame.unionByName, label_dfs)
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("plain", F.lower(F.trim("label")))
    )
    most_common = F.min_by("label", F.struct(-F.col("n_rows"), "label"))
    return (
        counts.join(
            counts.groupBy(*group_cols).agg(most_common.alias("usual_label")),
            group_cols,
        )
        .where(F.col("label") != F.col("usual_label"))
        .select("column_name", "label", "usual_label", "n_rows")
    )


def summarize_stock_corrections(inventory: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize the records added or restated by later stock counts, per snapshot date."""
    key = ["product_id", "snapshot_date"]
    record = F.struct(
        "stock_level", price_factor().alias("factor"), risk_status().alias("risk")
    )
    original = get_snapshots(inventory).select(*key, record.alias("first"))
    latest = get_latest_per_key(get_snapshots(updates), key, COUNT_ORDER).select(
        *key, record.alias("final")
    )
    stock_delta = F.col("final.stock_level") - F.col("first.stock_level")
    return (
        latest.join(original, key, "left")
        .groupBy("snapshot_date")
        .agg(
            F.count_if(F.col("first").isNull()).alias("n_added"),
            F.count("first").alias("n_restated"),
            F.count_if(F.col("final.factor") != F.col("first.factor")).alias(
                "n_tier_changes"
            ),
            F.count_if(F.col("final.risk") != F.col("first.risk")).alias(
                "n_risk_changes"
            ),
            F.sum(stock_delta).alias("net_units"),
            F.avg(F.abs(stock_delta)).alias("mean_absolute_units"),
        )
    )
