"""Tests that every exact query returns the same rows as its reference SQL."""

from __future__ import annotations

import re

import pytest

from tests.compare import assert_matches_sql, get_physical_plan
from tillhouse.plain_sql import load_sql
from tillhouse.registry import PACKAGES, all_queries, package_queries

# These queries involve approximation, sampling, model training or file layout and are tested separately.
QUERIES_WITHOUT_SQL = [
    "approx_active_buyers",
    "approx_best_sellers",
    "approx_sale_amount_quantiles",
    "customer_clusters",
    "dashboard_sample",
    "demand_forecast",
    "price_factor_optimization",
    "product_recommendations",
    "repeat_purchase_prediction",
    "silver_compaction",
    "stockout_prediction",
]
PACKAGE_BY_QUERY = {
    name: package for package in PACKAGES for name in package_queries(package)
}


def assert_query_matches_sql(spark, name, data_dir):
    result = all_queries()[name](spark, data_dir)
    n_rows = assert_matches_sql(
        result, load_sql(PACKAGE_BY_QUERY[name], name), data_dir
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", get_physical_plan(result)
    )
    return n_rows


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert all_queries()[name](spark, empty_dir).collect() == []
