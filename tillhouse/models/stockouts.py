"""Predict which in-stock products are about to run out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.models.classifier import fit_probability_model
from tillhouse.plans.cleaning import get_snapshots
from tillhouse.session import materialize

# Stock cover thresholds, in multiples of the horizon. Each gets its own model coefficient.
_STOCK_COVER_THRESHOLDS = (1 / 3, 2 / 3, 1, 4 / 3, 2)


def _build_examples(inventory: DataFrame, horizon_days: int) -> DataFrame:
    """Return in-stock snapshots with their stockout label and point-in-time features."""
    stock = F.col("stock_level")
    product_window = Window.partitionBy("product_id").orderBy("day")
    depletion = F.lag(stock).over(product_window) - stock
    # After a restock, or once stock has run out, the change does not reflect the depletion rate.
    is_valid_interval = (depletion >= 0) & (stock > 0)
    stock_at_horizon = F.first(stock).over(
        product_window.rangeBetween(horizon_days, horizon_days)
    )
    return (
        get_snapshots(inventory.where(stock.isNotNull()))
        .withColumn("day", F.unix_date("snapshot_date"))
        .withColumns(
            {
                "drawn": F.when(is_valid_interval, depletion),
                "days": F.when(
                    is_valid_interval, F.col("day") - F.lag("day").over(product_window)
                ),
            }
        )
        .select(
            "product_id",
            "snapshot_date",
            "day",
            stock,
            "reorder_level",
            (stock_at_horizon <= 0).alias("ran_out"),
            (
                F.sum("drawn").over(product_window) / F.sum("days").over(product_window)
            ).alias("daily_draw"),
            F.avg((stock <= 0).cast("int")).over(product_window).alias("out_share"),
        )
        .where((stock > 0) & F.col("ran_out").isNotNull())
    )


def _build_features(horizon_days: int) -> list[Column]:
    def flag_low_cover(units_col: str, max_days: float) -> Column:
        return F.when(F.col(units_col) <= max_days * F.col("daily_draw"), 1).otherwise(
            0
        )

    # Past stockouts indicate a supplier lead time that is too long for the reorder level.
    sqrt_stockout_rate = F.sqrt("out_share")
    low_cover_flags = [
        flag_low_cover("stock_level", multiple * horizon_days)
        for multiple in _STOCK_COVER_THRESHOLDS
    ]
    low_reorder_flags = [
        flag_low_cover("reorder_level", multiple * horizon_days)
        for multiple in (1, 2, 3)
    ]
    is_low_stock = flag_low_cover("stock_level", horizon_days)
    return [
        F.log("stock_level"),
        sqrt_stockout_rate,
        *low_cover_flags,
        *(flag * sqrt_stockout_rate for flag in low_cover_flags),
        *(flag * is_low_stock for flag in low_reorder_flags),
    ]


def predict_stockouts(
    inventory: DataFrame, horizon_days: int = 3, test_days: int = 17
) -> DataFrame:
    """Predict the stockout probability `horizon_days` after each snapshot in the last `test_days`.

    The model is trained on outcomes observed before that period. Other outlets draw on the same
    stock, so the depletion rate is derived from the snapshots rather than from the shop's sales.
    """
    last_day = (
        get_snapshots(inventory).agg(F.max(F.unix_date("snapshot_date"))).first()[0]
        or 0
    )
    test_start = last_day - test_days + 1
    examples = materialize(_build_examples(inventory, horizon_days))
    train_examples = examples.where(F.col("day") + horizon_days < test_start)
    probability = fit_probability_model(
        train_examples, _build_features(horizon_days), "ran_out"
    )
    return examples.where(F.col("day") >= test_start).select(
        "product_id",
        "snapshot_date",
        "stock_level",
        "ran_out",
        probability.alias("probability"),
    )
