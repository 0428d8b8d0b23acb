"""Price elasticity and demand curve estimation.

The pricing rule acts as a natural experiment: each product is offered at up to three prices as
its stock level changes. Slopes are estimated from within-product variation only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.pricing import price_factor
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.enrichment import with_product
from tillhouse.plans.product_days import stock_counts_with_demand
from tillhouse.session import materialize


def _is_available() -> Column:
    return (F.col("stock_level") > 0) & F.col("reorder_level").isNotNull()


def estimate_category_elasticity(
    sales: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Estimate each category's within-product slope of ln(1 + daily units) on ln(price factor)."""
    x, y = F.log(price_factor()), F.log1p("demand")
    per_product = (
        stock_counts_with_demand(sales, inventory)
        .where(_is_available())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n"),
            (F.min(x) < F.max(x)).alias("varies"),
            F.regr_sxy(y, x).alias("xy"),
            F.regr_sxx(y, x).alias("xx"),
        )
    )
    sxy, sxx = (F.sum(F.when(F.col("varies"), F.col(name))) for name in ("xy", "xx"))
    return (
        with_product(per_product, products)
        .groupBy("category")
        .agg(
            F.sum("n").alias("n_observations"),
            F.count_if("varies").alias("n_varying_products"),
            F.try_divide(sxy, sxx).alias("elasticity"),
        )
    )


def _estimate_category_priors(estimates: DataFrame) -> DataFrame:
    """Estimate each category's mean slope, daily dispersion and between-product variance.

    Uses the method-of-moments estimator of DerSimonian and Laird (1986).
    """
    slope, weight = F.col("slope"), F.col("evidence")
    total_weight = F.sum(weight)
    mean = F.sum(weight * slope) / total_weight
    dispersion = F.sum(weight * F.col("dispersion")) / total_weight
    excess = (
        F.sum(weight * slope * slope)
        - total_weight * mean * mean
        - (F.count("*") - 1) * dispersion
    )
    between_variance = F.try_divide(
        excess, total_weight - F.sum(weight * weight) / total_weight
    )
    return (
        estimates.where((weight > 0) & slope.isNotNull())
        .groupBy("category")
        .agg(
            mean.alias("usual_slope"),
            dispersion.alias("noise"),
            F.greatest(F.when(F.count("*") > 1, between_variance), F.lit(0.0)).alias(
                "variety"
            ),
        )
    )


def fit_demand_curves(daily_stock: DataFrame, products: DataFrame) -> DataFrame:
    """Fit daily demand = rate * (1 + sensitivity * (factor - mean_factor)) for each product.

    Per-product slopes are noisy, so they are shrunk towards the category mean. Shrinkage is
    stronger for products with less data and in categories with lower between-product variance.
    Categories with no price variation are omitted.
    """
    rate, factor = F.avg("demand"), price_factor()
    per_product = (
        daily_stock.where(_is_available())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_days"),
            rate.alias("rate"),
            F.avg(factor).alias("mean_factor"),
            F.try_divide(F.regr_slope("demand", factor), rate).alias("slope"),
            F.try_divide(F.var_samp("demand"), rate).alias("dispersion"),
            (rate * F.regr_sxx("demand", factor)).alias("evidence"),
        )
    )
    estimates = materialize(
        with_product(per_product, products).select(*per_product.columns, "category")
    )
    signal = F.col("variety") * F.col("evidence")
    reliability = F.try_divide(signal, signal + F.col("noise"))
    shrunk_slope = F.col("usual_slope") + F.zeroifnull(
        reliability * (F.col("slope") - F.col("usual_slope"))
    )
    # Cap at zero, since demand is assumed not to increase with price.
    sensitivity = F.least(shrunk_slope, F.lit(0.0)).alias("sensitivity")
    return join_null_safe(
        estimates, materialize(_estimate_category_priors(estimates)), ["category"]
    ).select("product_id", "n_days", "rate", "mean_factor", sensitivity)
