"""Sales volume by channel and hour of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.plans.cleaning import filter_timestamped_sales
from tillhouse.plans.priced_sales import PricedSales
from tillhouse.quality.rejects import sale_source


def sales_by_channel(sales: PricedSales) -> DataFrame:
    """Aggregate sale count, units, revenue and discounts by day and `sales_channel`.

    Sales from files without a channel are grouped under null.
    """
    return (
        sales.by_product_day("sales_channel")
        .where(F.col(SALE_DATE_COL).isNotNull())
        .groupBy(SALE_DATE_COL, "sales_channel")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_sales", "units", "revenue")),
            F.sum(F.col("waived_units") * F.col("dynamic_unit_price")).alias(
                "discount_given"
            ),
        )
    )


def checkouts_by_hour(all_sales: DataFrame) -> DataFrame:
    """Count checkouts, line items and peak checkouts per minute by source, weekday and hour.

    A checkout is a distinct pair of non-null customer ID and timestamp. Weekday 0 is Monday.
    `all_sales` must have a `file_name` column, which is null for historical sales. Each source
    with at least one checkout gets all 168 hours, with empty hours zero-filled.
    """
    hour_of_week = (F.weekday("sale_time") * 24 + F.hour("sale_time")).alias("slot")
    hourly_stats = (
        filter_timestamped_sales(all_sales.where(F.col("customer_id").isNotNull()))
        .groupBy(sale_source().alias("source"), "customer_id", "sale_time")
        .count()
        .groupBy("source", hour_of_week, F.to_date("sale_time"), F.minute("sale_time"))
        .agg(F.count("*").alias("n_checkouts"), F.sum("count").alias("n_lines"))
        .groupBy("source", "slot")
        .agg(
            F.sum("n_checkouts").alias("n_checkouts"),
            F.sum("n_lines").alias("n_lines"),
            F.max("n_checkouts").alias("peak_per_minute"),
        )
    )
    metric_cols = hourly_stats.columns[2:]
    slot = F.col("slot")
    slot_map = F.map_from_entries(
        F.collect_list(F.struct(slot, F.struct(*metric_cols)))
    ).alias("week")
    source_stats = hourly_stats.groupBy("source").agg(slot_map)
    return source_stats.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(167)))
    ).select(
        "source",
        (slot / 24).cast("int").alias("weekday"),
        (slot % 24).alias("hour"),
        *(F.zeroifnull(F.col("week")[slot][name]).alias(name) for name in metric_cols),
    )
