"""Monitoring of the live sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    SALE_DATE_COL,
    days_between,
    parse_sale_date,
    sale_time,
    seconds_between,
)
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.cleaning import filter_dated_sales
from tillhouse.sources.schemas import SALE_COLUMNS

LATE_AFTER_SECONDS = 60


def _with_arrival_gap(files: DataFrame) -> DataFrame:
    """Add the seconds since the previous arrival, sorting files within daily partitions."""
    files = files.withColumn("arrival_day", F.col("arrived_at").cast("date"))
    last_arrivals = files.groupBy("arrival_day").agg(
        F.max("arrived_at").alias("last_arrival")
    )
    previous_day_arrivals = last_arrivals.select(
        "arrival_day",
        F.lag("last_arrival").over(Window.orderBy("arrival_day")).alias("overnight"),
    )
    day_window = Window.partitionBy("arrival_day").orderBy("arrived_at", "file_name")
    previous_arrival = F.coalesce(F.lag("arrived_at").over(day_window), "overnight")
    return files.join(previous_day_arrivals, "arrival_day", "left").withColumn(
        "pause_seconds", seconds_between(previous_arrival, F.col("arrived_at"))
    )


def feed_health(live_sales: DataFrame, file_arrivals: DataFrame) -> DataFrame:
    """Return each file's arrival gap and its counts of undated, duplicate and late rows.

    Metrics that depend on the arrival time are null for files without an arrival notification.
    """
    first_arrivals = file_arrivals.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    # Most rows in a file share a timestamp, so pre-aggregating leaves few rows to parse and join.
    timestamp_counts = live_sales.groupBy("file_name", "sales_date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.struct(*SALE_COLUMNS)).alias("n_sales"),
    )
    lag = seconds_between(sale_time(), F.col("arrived_at"))
    n_rows = F.col("n_rows")
    file_metrics = (
        timestamp_counts.join(first_arrivals, "file_name", "left")
        .groupBy("file_name", "arrived_at")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(F.when(parse_sale_date().isNull(), n_rows).otherwise(0)).alias(
                "n_undated"
            ),
            F.sum(n_rows - F.col("n_sales")).alias("n_repeats"),
            F.sum(F.when(lag > LATE_AFTER_SECONDS, n_rows).otherwise(0)).alias(
                "n_late"
            ),
            F.max(lag).alias("max_lag_seconds"),
        )
    )
    gaps = _with_arrival_gap(
        first_arrivals.join(live_sales.select("file_name").distinct(), "file_name")
    )
    return file_metrics.join(
        gaps.select("file_name", "pause_seconds"), "file_name", "left"
    ).select(
        "file_name",
        "arrived_at",
        "pause_seconds",
        "n_rows",
        "n_undated",
        "n_repeats",
        F.when(F.col("arrived_at").isNotNull(), F.col("n_late")).alias("n_late"),
        "max_lag_seconds",
    )


def _count_feature_values(
    sales: DataFrame, products: DataFrame, *group_cols: str
) -> DataFrame:
    """Count dated sales by `feature` and `value` for quantity, discount and category."""
    sales = filter_dated_sales(sales)
    # Group before casting to string so that 0.0 and -0.0 count as the same value.
    numeric_counts = sales.groupBy(*group_cols, "quantity", "discount").count()
    string_casts = {
        name: F.col(name).cast("string") for name in ("quantity", "discount")
    }
    product_counts = (
        sales.groupBy(*group_cols, "product_id")
        .count()
        .join(products.select("product_id", "category"), "product_id", "left")
    )
    return (
        numeric_counts.withColumns(string_casts)
        .unpivot([*group_cols, "count"], list(string_casts), "feature", "value")
        .unionByName(
            product_counts.unpivot(
                [*group_cols, "count"], "category", "feature", "value"
            )
        )
        .groupBy(*group_cols, "feature", "value")
        .agg(F.sum("count").alias("count"))
    )


def feed_drift(
    live_sales: DataFrame, history: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare each live day's quantity, discount and category distributions with the history.

    `overlap` is 1 for identical distributions and 0 for disjoint ones; `n_new_values` counts the
    day's values that do not occur in the history.
    """
    live_counts = _count_feature_values(live_sales, products, SALE_DATE_COL)
    baseline_counts = _count_feature_values(history, products)
    daily_totals = live_counts.groupBy(SALE_DATE_COL, "feature").agg(
        F.sum("count").alias("n_rows")
    )
    baseline_totals = baseline_counts.groupBy("feature").agg(
        F.sum("count").alias("past_rows")
    )
    overlap = F.least(
        F.col("count") / F.col("n_rows"), F.zeroifnull("past") / F.col("past_rows")
    )
    return (
        join_null_safe(
            live_counts,
            baseline_counts.withColumnRenamed("count", "past"),
            ["feature", "value"],
            "left",
        )
        .join(daily_totals, [SALE_DATE_COL, "feature"])
        .join(baseline_totals, "feature", "left")
        .groupBy(SALE_DATE_COL, "feature", "n_rows")
        .agg(
            F.sum(F.when(F.col("past_rows").isNotNull(), overlap)).alias("overlap"),
            F.count_if(F.col("past").isNull()).alias("n_new_values"),
        )
        .withColumn(
            "overlap", F.when(F.col("overlap") > 1, 1.0).otherwise(F.col("overlap"))
        )
    )


def arrival_delays(live_sales: DataFrame, file_arrivals: DataFrame) -> DataFrame:
    """Count sales by sale date and arrival delay in days, with the cumulative share received.

    This shows how long late data keeps changing a day's gold metrics. Files without an arrival
    notification are excluded.
    """
    first_arrivals = file_arrivals.groupBy("file_name").agg(
        F.min("arrived_at").cast("date").alias("arrived")
    )
    day_window = Window.partitionBy(SALE_DATE_COL)
    cumulative_sales = F.sum("n_sales").over(day_window.orderBy("days_late"))
    return (
        filter_dated_sales(live_sales)
        .groupBy("file_name", SALE_DATE_COL)
        .count()
        .join(first_arrivals, "file_name")
        .groupBy(
            SALE_DATE_COL, days_between(SALE_DATE_COL, "arrived").alias("days_late")
        )
        .agg(F.count("*").alias("n_files"), F.sum("count").alias("n_sales"))
        .withColumn(
            "share_booked", cumulative_sales / F.sum("n_sales").over(day_window)
        )
    )
