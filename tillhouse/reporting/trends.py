"""Daily revenue time series per category, with trend metrics and anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.plans.priced_sales import PricedSales
from tillhouse.session import materialize

# A deviation below one cent is never flagged, even in a series that has been constant.
_ONE_CENT = 0.01


def daily_category_revenue(sales: PricedSales) -> DataFrame:
    """Return daily `revenue` per category, zero-filling days without sales."""
    daily_revenue = materialize(
        sales.by_product_day()
        .where(F.col(SALE_DATE_COL).isNotNull())
        .groupBy("category", SALE_DATE_COL)
        .agg(F.sum("revenue").alias("revenue"))
    )
    return fill_missing_days(daily_revenue, ["category"], SALE_DATE_COL).withColumn(
        "revenue", F.zeroifnull("revenue")
    )


def with_trend(daily_revenue: DataFrame) -> DataFrame:
    """Add the 7-day moving average, week-over-week ratio and running total."""
    date_window = Window.partitionBy("category").orderBy(SALE_DATE_COL)
    return daily_revenue.withColumns(
        {
            "average_7d": F.avg("revenue").over(date_window.rowsBetween(-6, 0)),
            "ratio_to_week_before": F.try_divide(
                "revenue", F.lag("revenue", 7).over(date_window)
            ),
            "cumulative_revenue": F.sum("revenue").over(date_window),
        }
    )


def _median(values: Column, length: int) -> Column:
    sorted_values = F.sort_array(values)
    return (sorted_values[(length - 1) // 2] + sorted_values[length // 2]) / 2


def flag_anomalies(
    daily_revenue: DataFrame, lookback_days: int = 14, n_mads: float = 5
) -> DataFrame:
    """Flag days more than `n_mads` median absolute deviations (MAD) from the trailing median.

    Medians prevent one promotion or outage from masking the next. The first `lookback_days` days
    of each series have no baseline and are dropped.
    """
    lookback_window = (
        Window.partitionBy("category")
        .orderBy(SALE_DATE_COL)
        .rowsBetween(-lookback_days, -1)
    )
    abs_deviations = F.transform(
        "recent", lambda revenue: F.abs(revenue - F.col("baseline"))
    )
    residual = F.col("revenue") - F.col("baseline")
    threshold = n_mads * F.col("spread") + _ONE_CENT
    flag = (
        F.when(residual > threshold, "high")
        .when(-residual > threshold, "low")
        .otherwise("normal")
    )
    return (
        daily_revenue.withColumn(
            "recent", F.collect_list("revenue").over(lookback_window)
        )
        .where(F.size("recent") == lookback_days)
        .withColumn("baseline", _median(F.col("recent"), lookback_days))
        .withColumn("spread", _median(abs_deviations, lookback_days))
        .withColumn("flag", flag)
        .drop("recent")
    )
