"""Fixed-size sketches that approximate metrics which are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL, week_start
from tillhouse.plans.cleaning import filter_dated_sales
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import TableSpec

BUYER_SKETCHES = TableSpec("daily_buyer_sketches")

# 2^15 HyperLogLog registers: 32 kB per day, with a standard error of about 0.6%.
_LOG2_REGISTERS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def update_buyer_sketches(lake: Lakehouse, sales: DataFrame, delivery: int) -> None:
    """Incrementally merge sales into the daily buyer sketches without rescanning earlier sales.

    `delivery` is a monotonically increasing batch ID. Batches already merged are skipped.
    """
    table = lake.open(BUYER_SKETCHES)
    if table.exists and delivery <= table.notes["delivery"]:
        return
    daily_sketches = (
        filter_dated_sales(sales.where(F.col("customer_id").isNotNull()))
        .groupBy(SALE_DATE_COL)
        .agg(
            F.count("*").alias("n_sales"),
            F.hll_sketch_agg("customer_id", _LOG2_REGISTERS).alias("buyers"),
        )
    )
    if table.exists:
        daily_sketches = (
            daily_sketches.unionByName(table.read())
            .groupBy(SALE_DATE_COL)
            .agg(
                F.sum("n_sales").alias("n_sales"),
                F.hll_union_agg("buyers").alias("buyers"),
            )
        )
    table.replace(daily_sketches, {"delivery": delivery})


def estimate_active_buyers(lake: Lakehouse) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct buyers.

    The window functions run over the stored sketches, one row per day.
    """
    date_window = Window.orderBy(F.unix_date(SALE_DATE_COL))
    hll_union = F.hll_union_agg("buyers")
    return lake.read(BUYER_SKETCHES).select(
        SALE_DATE_COL,
        "n_sales",
        F.hll_sketch_estimate("buyers").alias("buyers_day"),
        F.hll_sketch_estimate(hll_union.over(date_window.rangeBetween(-6, 0))).alias(
            "buyers_7d"
        ),
        F.hll_sketch_estimate(hll_union.over(date_window)).alias("buyers_to_date"),
    )


def amount_quantiles(silver_sales: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 sale amounts per week and category."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "total_sale_amount", list(levels.values()), _QUANTILE_ACCURACY
    )
    return (
        silver_sales.where(
            F.col(SALE_DATE_COL).isNotNull() & F.col("total_sale_amount").isNotNull()
        )
        .groupBy(week_start(SALE_DATE_COL).alias("week_start"), "category")
        .agg(
            F.count("*").alias("n_sales"),
            *(quantiles[index].alias(name) for index, name in enumerate(levels)),
        )
    )
