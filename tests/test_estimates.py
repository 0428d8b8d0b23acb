"""Tests that sketch- and sample-based estimates stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import ceil, sqrt

import pytest

from tests.compare import run_sql, assert_same_rows
from tillhouse.reporting import queries as reporting
from tillhouse.reporting import sketches
from tillhouse.streaming import queries as streaming


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_buyer_estimates_are_within_five_percent(spark, data_dir):
    daily_buyers = run_sql(
        data_dir,
        """SELECT sales_date_only, count(*), list(DISTINCT customer_id) FROM sales
           WHERE sales_date_only IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1""",
    )
    estimates = reporting.approx_active_buyers(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in estimates], [row[:2] for row in daily_buyers])
    for as_of_date, _, *window_estimates in estimates:
        for estimate, window_days in zip(window_estimates, (1, 7, 10**6), strict=True):
            window_buyers = (
                buyers
                for day, _, buyers in daily_buyers
                if 0 <= (as_of_date - day).days < window_days
            )
            assert estimate == pytest.approx(
                len(set().union(*window_buyers)), rel=0.05, abs=2
            )


def test_duplicate_sales_add_no_buyers_and_batch_replay_is_idempotent(raw, lake):
    sketches.update_buyer_sketches(lake, raw.sales, delivery=1)
    initial_estimates = sketches.estimate_active_buyers(lake).collect()
    for _ in range(2):
        sketches.update_buyer_sketches(lake, raw.sales, delivery=2)
    expected = [
        (day, 2 * n_sales, *buyers) for day, n_sales, *buyers in initial_estimates
    ]
    assert_same_rows(sketches.estimate_active_buyers(lake), expected)


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = run_sql(
        data_dir,
        """SELECT week_start, category, list(total_sale_amount) FROM dated_silver
           WHERE total_sale_amount IS NOT NULL GROUP BY 1, 2""",
    )
    amounts_by_group = {
        row[:2]: sorted(round(amount, 5) for amount in row[2]) for row in groups
    }
    estimates = reporting.approx_sale_amount_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(list(amounts_by_group))
    for row in estimates:
        amounts = amounts_by_group[row[:2]]
        assert row.n_sales == len(amounts) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            lower_rank = bisect_left(amounts, round(estimate, 5))
            upper_rank = bisect_right(amounts, round(estimate, 5))
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.002) * row.n_sales + 1
            assert upper_rank >= (quantile - 0.002) * row.n_sales - 1


def test_best_sellers_match_exact_top_k_within_error_bound(spark, data_dir):
    counts_by_day = defaultdict(Counter)
    best_sellers_by_day = defaultdict(list)
    for day, product_id in run_sql(
        data_dir, "SELECT sales_date_only, product_id FROM live"
    ):
        if day and product_id is not None:
            counts_by_day[day][product_id] += 1
    for row in streaming.approx_best_sellers(spark, data_dir).collect():
        best_sellers_by_day[row.sales_date_only].append(row)

    assert best_sellers_by_day.keys() == counts_by_day.keys()
    for day, rows in best_sellers_by_day.items():
        counts, error_bound = counts_by_day[day], 0.0005 * counts_by_day[day].total()
        rows.sort(key=lambda row: (-row.estimated_rows, row.product_id))
        assert [row.position for row in rows] == list(
            range(1, min(len(counts), 20) + 1)
        )
        assert {row.day_rows for row in rows} == {counts.total()}
        true_counts = [counts.pop(row.product_id) for row in rows]
        assert [row.estimated_rows for row in rows] == pytest.approx(
            true_counts, abs=error_bound
        )
        assert max(counts.values(), default=0) <= min(true_counts) + 2 * error_bound


def test_dashboard_sample_is_stratified_by_day_and_category(spark, data_dir):
    columns = "sales_date_only, category, sales_id, product_id, customer_id, quantity, discount"
    population = run_sql(data_dir, f"SELECT {columns}, total_sale_amount FROM silver")
    sample = reporting.dashboard_sample(spark, data_dir).collect()
    assert Counter(row[:-1] for row in sample) <= Counter(population)

    stratum_sizes = Counter(row[:2] for row in population)
    quotas = {stratum: ceil(size / 100) for stratum, size in stratum_sizes.items()}
    assert Counter(row[:2] for row in sample) == quotas
    assert all(row.weight == stratum_sizes[row[:2]] / quotas[row[:2]] for row in sample)

    actual_discounted = sum((discount or 0) > 0 for *_, discount, _ in population)
    estimated_discounted = sum(row.weight for row in sample if (row.discount or 0) > 0)
    assert abs(estimated_discounted - actual_discounted) / len(population) <= 3 / sqrt(
        len(sample)
    )
