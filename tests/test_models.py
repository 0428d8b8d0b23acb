"""Tests that the models beat naive baselines on holdout periods without data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice
from math import isfinite
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import run_sql, assert_same_rows, expected_rows
from tests.shop import create_df
from tillhouse import RawData
from tillhouse.functions.dates import SALE_DATE_COL, parse_sale_date, parse_stock_date
from tillhouse.functions.pricing import price_factor
from tillhouse.models import queries
from tillhouse.models.customers import cluster_customers, predict_repeat_purchases
from tillhouse.models.demand import forecast_last_week
from tillhouse.models.price_factors import optimize_price_factors
from tillhouse.models.price_response import fit_demand_curves
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.stockouts import predict_stockouts
from tillhouse.plans.product_days import stock_counts_with_demand
from tillhouse.session import materialize
from tillhouse.sources import schemas

DAYS_AGO_SQL = "(SELECT last_day FROM period) - sales_date_only"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_patterns(data_dir, odd_dir):
    """Return whether the dataset has a learnable signal; the rows in `odd_dir` are random."""
    return data_dir != odd_dir


@pytest.fixture(scope="module")
def small_shop(spark, small_sample_dir):
    return RawData(spark, small_sample_dir)


def perturb_last_days(sales_df, n_days):
    """Increment the customer ID, product ID and quantity of sales in the last `n_days` days."""
    last_day = sales_df.agg(F.max(parse_sale_date())).first()[0]
    shift = F.when(parse_sale_date() > last_day - timedelta(n_days), 1).otherwise(0)
    shifted_cols = ("customer_id", "product_id", "quantity")
    return sales_df.withColumns({name: sales_df[name] + shift for name in shifted_cols})


def compute_relative_brier_score(rows, label_col):
    rate = fmean(row[label_col] for row in rows)
    return fmean((row.probability - row[label_col]) ** 2 for row in rows) / (
        rate * (1 - rate)
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, has_patterns):
    demand_sql = "SELECT * FROM demand SEMI JOIN raw_products USING (product_id)"
    units = Counter(
        {(product, day): n for product, day, n in run_sql(data_dir, demand_sql)}
    )
    ((last_day,),) = run_sql(data_dir, "SELECT last_day FROM period")
    test_days = [last_day - timedelta(days_ago) for days_ago in range(7)]
    train_products = {product for product, day in units if day < min(test_days)}

    rows = queries.demand_forecast(spark, data_dir).collect()
    expected = [
        (product, day, units[product, day])
        for product in train_products
        for day in test_days
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(isfinite(row.forecast_units) and row.forecast_units >= 0 for row in rows)
    if has_patterns:
        error = sum(abs(forecast - actual) for *_, actual, forecast in rows)
        baseline_error = sum(
            abs(units[key, day - timedelta(7)] - n) for key, day, n, _ in rows
        )
        assert error <= 0.9 * baseline_error
        actual_total = sum(row.actual_units for row in rows)
        assert sum(row.forecast_units for row in rows) == pytest.approx(
            actual_total, rel=0.2
        )


def test_forecast_has_no_holdout_leakage(small_shop):
    original_df, perturbed_df = (
        forecast_last_week(sales_df, small_shop.products).drop("actual_units")
        for sales_df in (small_shop.sales, perturb_last_days(small_shop.sales, 7))
    )
    assert_same_rows(original_df, perturbed_df)


def test_stockout_prediction_beats_base_rate(spark, data_dir, has_patterns):
    expected = run_sql(
        data_dir,
        """SELECT product_id, now.snapshot_date, now.stock_level, later.stock_level = 0
           FROM snapshots now JOIN snapshots later USING (product_id)
           WHERE later.snapshot_date = now.snapshot_date + 3
               AND now.stock_level > 0 AND later.stock_level IS NOT NULL
               AND now.snapshot_date > (SELECT max(snapshot_date) FROM snapshots) - 17""",
    )
    rows = queries.stockout_prediction(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.probability <= 1 for row in rows)
    if has_patterns:
        assert compute_relative_brier_score(rows, "ran_out") <= 0.92


def test_stockout_prediction_ignores_future_snapshots(small_shop):
    stock_df = small_shop.inventory
    first_test_day = stock_df.agg(F.max(parse_stock_date())).first()[0] - timedelta(16)
    masked_stock = (
        F.when(parse_stock_date() > first_test_day, 0).otherwise(1)
        * stock_df.stock_level
    )
    original_df, perturbed_df = (
        predict_stockouts(df)
        .where(F.col("snapshot_date") == first_test_day)
        .drop("ran_out")
        for df in (stock_df, stock_df.withColumn("stock_level", masked_stock))
    )
    assert not original_df.isEmpty()
    assert_same_rows(original_df, perturbed_df)


def test_repeat_purchase_prediction_beats_base_rate(spark, data_dir, has_patterns):
    expected = run_sql(
        data_dir,
        f"""SELECT customer_id, max(sales_date_only) FILTER ({DAYS_AGO_SQL} >= 14) AS last_purchase,
                bool_or({DAYS_AGO_SQL} < 14)
            FROM history SEMI JOIN raw_customers USING (customer_id)
            GROUP BY 1 HAVING last_purchase IS NOT NULL""",
    )
    rows = queries.repeat_purchase_prediction(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.probability <= 1 for row in rows)
    if has_patterns:
        assert compute_relative_brier_score(rows, "bought_again") <= 0.8


def test_repeat_purchase_prediction_has_no_holdout_leakage(small_shop):
    original_df, perturbed_df = (
        predict_repeat_purchases(sales_df, small_shop.customers).drop("bought_again")
        for sales_df in (small_shop.sales, perturb_last_days(small_shop.sales, 14))
    )
    assert_same_rows(original_df, perturbed_df)


def test_customers_are_assigned_to_nearest_of_five_compact_clusters(
    spark, data_dir, has_patterns
):
    rows = queries.customer_clusters(spark, data_dir).collect()
    rfm_rows = expected_rows(data_dir, "reporting", "customer_rfm")
    assert_same_rows(
        [row[:4] for row in rows], [(row[0], *row[2:5]) for row in rfm_rows]
    )
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == set(range(5))

    points = np.log1p(np.array([row[1:4] for row in rows]).clip(min=0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    if has_patterns:
        assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize(("n_rows", "n_kinds"), [(12, 1), (12, 2), (1, 1), (2, 2)])
def test_identical_customers_share_cluster_with_few_distinct_points(
    spark, n_rows, n_kinds
):
    rows = [
        (customer, 3, 1 + customer % n_kinds, -1.0 - customer)
        for customer in range(n_rows)
    ]
    schema = "customer_id long, recency_days long, frequency long, monetary double"
    clustered = cluster_customers(create_df(spark, rows, schema)).collect()
    assert len({(row.frequency, row.cluster_id) for row in clustered}) == n_kinds
    assert len({row.cluster_id for row in clustered}) == n_kinds


@pytest.mark.parametrize(
    ("data", "gain"), [("large_sample_dir", 1.2), ("sample_dir", 0.7), ("odd_dir", 0)]
)
def test_recommendations_exclude_purchases_and_rival_popularity_baseline(
    request, spark, data, gain
):
    data_dir = request.getfixturevalue(data)
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for customer, product, is_train in run_sql(
        data_dir,
        f"""SELECT DISTINCT customer_id, product_id, {DAYS_AGO_SQL} >= 14 FROM dated_silver
            SEMI JOIN raw_customers USING (customer_id)""",
    ):
        (train_items if is_train else test_items)[customer].add(product)
    n_buyers = Counter(
        product for purchased in train_items.values() for product in purchased
    )
    popularity_ranking = sorted(
        n_buyers, key=lambda product: (-n_buyers[product], product)
    )

    recommendations = defaultdict(list)
    for row in queries.product_recommendations(spark, data_dir).collect():
        recommendations[row.customer_id].append(row)
    assert recommendations.keys() == train_items.keys()
    hits = baseline_hits = 0
    for customer, rows in recommendations.items():
        purchased, recommended = train_items[customer], {row.product_id for row in rows}
        assert len(recommended) == min(10, len(popularity_ranking) - len(purchased))
        assert recommended <= n_buyers.keys() and not recommended & purchased
        rows.sort(key=lambda row: (-row.score, row.product_id))
        assert [row.position for row in rows] == list(range(1, len(recommended) + 1))
        assert {row.product_id for row in rows if row.hit} == recommended & test_items[
            customer
        ]
        hits += sum(row.hit for row in rows)
        candidates = (
            product for product in popularity_ranking if product not in purchased
        )
        baseline_hits += len(test_items[customer].intersection(islice(candidates, 10)))
    assert hits >= gain * baseline_hits


def test_recommendations_have_no_holdout_leakage(small_shop):
    original_df, perturbed_df = (
        recommend_products(sales_df, small_shop.customers, small_shop.products).drop(
            "hit"
        )
        for sales_df in (small_shop.sales, perturb_last_days(small_shop.sales, 14))
    )
    assert_same_rows(original_df, perturbed_df)


def simulate_revenue_by_minute(
    stock, reorder_level, n_days, demand_at, other_outflow, surcharge, markdown
):
    """Simulate one delivery cycle's revenue, in base-price units, repricing on stock each minute."""
    revenue = 0.0
    for _ in range(1440 * n_days):
        change_pct = (
            surcharge
            if stock < reorder_level
            else -markdown if stock > 2 * reorder_level else 0
        )
        if stock > 0:
            revenue += demand_at(change_pct) * (1 + change_pct / 100) / 1440
            stock -= (demand_at(change_pct) + other_outflow) / 1440
    return revenue


def test_price_factors_are_optimal_for_synthetic_demand(spark):
    # Each product is restocked every six days and has a reorder level of 1,000. Its scenario gives
    # the daily stock levels in a cycle and the drop in units sold per 1% price increase.
    high_stock = [2700, 2300, 1900, 1500, 1100, 700]
    low_stock = [2100, 1500, 900, 300, 0, 0]
    scenarios = {1: (high_stock, 0), 2: (high_stock, 3), 3: (low_stock, 6)}
    base_demand = {1: 100, 2: 100, 3: 500}
    sales, inventory = [], []
    for product, (stock_levels, sensitivity) in scenarios.items():
        for offset, stock in enumerate(stock_levels * 5):
            day = str(date(2024, 1, 1) + timedelta(offset))
            change_pct = 20 if stock < 1000 else -10 if stock > 2000 else 0
            units = base_demand[product] - sensitivity * change_pct if stock else 0
            sales.append((1, day, product, 1, units, 0.0))
            inventory.append((day, product, stock, 1000))
    products = [(product, "Saw", f"Kind {product}", 2.0) for product in (1, 2, 3, 4)]
    optimized_df = optimize_price_factors(
        create_df(spark, sales, schemas.SALES),
        create_df(spark, products, schemas.PRODUCTS),
        create_df(spark, inventory, schemas.INVENTORY),
    )
    *observed, no_inventory_row = sorted(optimized_df.collect())
    factors = [
        (row.surcharge_pct, row.markdown_pct) for row in (*observed, no_inventory_row)
    ]
    assert factors == [(30, 0), (0, 20), (30, 0), (20, 10)]
    assert all(row.at_limit and row.is_extrapolated for row in observed)
    assert not no_inventory_row.at_limit and not no_inventory_row.is_extrapolated

    for row in observed:
        stock_levels, sensitivity = scenarios[row.product_id]
        mean_sold = fmean(
            sale[4] for sale in sales if sale[2] == row.product_id and sale[4]
        )
        demand_at = {
            pct: base_demand[row.product_id] - sensitivity * pct
            for pct in range(-20, 31)
        }
        cycle = (
            stock_levels[0],
            1000,
            6,
            demand_at.get,
            stock_levels[0] - stock_levels[1] - mean_sold,
        )
        revenues = {
            (surcharge, markdown): 5
            * 2.0
            * simulate_revenue_by_minute(*cycle, surcharge, markdown)
            for surcharge in range(0, 31, 5)
            for markdown in range(0, 21, 5)
        }
        assert (row.surcharge_pct, row.markdown_pct) == max(revenues, key=revenues.get)
        assert row.optimized_revenue == pytest.approx(max(revenues.values()), rel=1e-3)
        assert row.present_revenue == pytest.approx(revenues[20, 10], rel=1e-3)


def test_demand_curves_beat_constant_rate_on_holdout_days(spark, large_sample_dir):
    raw = RawData(spark, large_sample_dir)
    daily_df = materialize(stock_counts_with_demand(raw.sales, raw.inventory))
    is_holdout = F.unix_date(SALE_DATE_COL) % 4 == 0
    curves_df = fit_demand_curves(daily_df.where(~is_holdout), raw.products)
    demand_multiplier = 1 + F.col("sensitivity") * (
        price_factor() - F.col("mean_factor")
    )
    tiers_df = (
        daily_df.where(
            is_holdout & (F.col("stock_level") > 0) & F.col("reorder_level").isNotNull()
        )
        .join(curves_df, "product_id")
        .groupBy(price_factor())
        .agg(F.sum("demand"), F.sum("rate"), F.sum(F.col("rate") * demand_multiplier))
    )
    # Compare shares of the three price tiers, since overall demand may differ on holdout days.
    _, actual, baseline, predicted = (
        np.divide(units, sum(units)) for units in zip(*tiers_df.collect())
    )
    assert np.abs(predicted - actual).sum() <= 0.5 * np.abs(baseline - actual).sum()


def test_every_priced_product_gets_factors_no_worse_than_current(spark, data_dir):
    rows = queries.price_factor_optimization(spark, data_dir).collect()
    assert_same_rows(
        [row[:1] for row in rows], run_sql(data_dir, "SELECT product_id FROM priced")
    )
    assert all(
        0 <= row.surcharge_pct <= 30 and 0 <= row.markdown_pct <= 20 for row in rows
    )
    assert all(
        row.optimized_revenue >= row.present_revenue for row in rows if row.n_days
    )


def test_estimated_revenue_under_current_pricing_is_close_to_actual(spark, sample_dir):
    gross_revenue_sql = (
        "SELECT sum(quantity * dynamic_unit_price) FROM silver WHERE quantity > 0"
    )
    ((actual,),) = run_sql(sample_dir, gross_revenue_sql)
    factors_df = queries.price_factor_optimization(spark, sample_dir)
    assert factors_df.agg(F.sum("present_revenue")).first()[0] == pytest.approx(
        actual, rel=0.1
    )
