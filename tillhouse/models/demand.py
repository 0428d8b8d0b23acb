"""A top-down forecast of each product's daily units for the coming week.

Product-level sales are too noisy to show the weekly seasonality seen in shop totals. Total units
are therefore forecast per weekday and allocated to products by their recent share of demand.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean, median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.plans.product_days import daily_demand, sales_period
from tillhouse.session import materialize

DAYS_PER_WEEK = 7
# Lookback for the shop-level forecast. The median is robust to a one-off promotion or outage.
_WEEKS_IN_MEDIAN = 4


def _forecast_shop_units(shop_units: dict[int, int], start: int) -> list[float]:
    """Forecast total shop units for the seven days from `start`, using only earlier days."""
    lookback = range(start - _WEEKS_IN_MEDIAN * DAYS_PER_WEEK, start)
    first_day = min((day for day in lookback if day in shop_units), default=start - 1)
    history = {day: shop_units.get(day, 0) for day in range(first_day, start)}
    by_weekday = [
        [
            units
            for day, units in history.items()
            if (day - start) % DAYS_PER_WEEK == offset
        ]
        for offset in range(DAYS_PER_WEEK)
    ]
    return [
        float(median(values)) if values else fmean(history.values())
        for values in by_weekday
    ]


def _forecast_week(
    demand: DataFrame,
    shop_units: dict[int, int],
    start: int,
    half_lives: Sequence[float],
) -> DataFrame:
    """Forecast each product's daily units for the week from `start`.

    Each row has the actual `demand` and a `forecasts` array with one value per half-life.
    """
    age = start - F.col("day")
    levels = [
        F.sum(F.col("demand") * F.pow(0.5, age / half_life)) for half_life in half_lives
    ]
    history = demand.where(age > 0)
    shop_levels = history.agg(*levels).first()
    shares = [
        level / total if total else F.lit(0.0)
        for level, total in zip(levels, shop_levels)
    ]
    shop_forecast = F.posexplode(F.lit(_forecast_shop_units(shop_units, start))).alias(
        "ahead", "shop_units"
    )
    return (
        history.groupBy("product_id")
        .agg(F.array(*shares).alias("shares"))
        .select("*", shop_forecast)
        .select(
            "product_id",
            (F.col("ahead") + start).alias("day"),
            F.transform("shares", lambda share: share * F.col("shop_units")).alias(
                "forecasts"
            ),
        )
        .join(
            demand.where(age.between(1 - DAYS_PER_WEEK, 0)),
            ["product_id", "day"],
            "left",
        )
        .fillna({"demand": 0})
    )


def forecast_last_week(
    sales: DataFrame, products: DataFrame, half_lives: Sequence[float] = (7, 14, 28, 56)
) -> DataFrame:
    """Backtest on the last seven days of sales and return forecast and actual units.

    Product shares weight past sales with exponential decay. The half-life is selected from
    `half_lives` (in days) to minimize the absolute error on the preceding week.
    """
    first_test_day = F.date_sub(sales_period(sales)[1], DAYS_PER_WEEK - 1)
    demand = materialize(
        daily_demand(sales.where(F.col("quantity") > 0))
        .join(products, "product_id", "left_semi")
        .select(
            "product_id",
            F.datediff(SALE_DATE_COL, first_test_day).alias("day"),
            "demand",
        )
    )
    recent = demand.where(
        F.col("day").between(-(_WEEKS_IN_MEDIAN + 1) * DAYS_PER_WEEK, -1)
    )
    shop_units = dict(recent.groupBy("day").sum("demand").collect())

    indices = range(len(half_lives))
    errors = (
        _forecast_week(demand, shop_units, -DAYS_PER_WEEK, half_lives)
        .agg(
            *(
                F.sum(F.abs(F.col("forecasts")[index] - F.col("demand")))
                for index in indices
            )
        )
        .first()
    )
    best_half_life = half_lives[min(indices, key=lambda index: errors[index] or 0)]
    return _forecast_week(demand, shop_units, 0, [best_half_life]).select(
        "product_id",
        F.date_add(first_test_day, "day").alias("forecast_date"),
        F.col("demand").alias("actual_units"),
        F.col("forecasts")[0].alias("forecast_units"),
    )
