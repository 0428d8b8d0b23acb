"""Tests that lakehouse reports match the same reports run on the accepted raw rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.compare import run_sql, assert_same_rows, expected_rows, get_physical_plan
from tests.shop import odd_shop, write_shop_inputs
from tests.test_exact_queries import PACKAGE_BY_QUERY, QUERIES_WITHOUT_SQL
from tillhouse.plans import incremental, merges
from tillhouse.plans.cleaning import filter_priced_products
from tillhouse.plans.shop import StoredShop
from tillhouse.pricing.queries import pricing_revenue_bridge
from tillhouse.registry import all_queries, lakehouse_queries
from tillhouse.sources.lakehouse import SILVER_PRODUCTS, SILVER_SALES
from tillhouse.sources.schemas import SALE_COLUMNS


@pytest.fixture(scope="module")
def accepted_dir(odd_dir, tmp_path_factory):
    accepted_sales = run_sql(odd_dir, f"SELECT {', '.join(SALE_COLUMNS)} FROM silver")
    tables = odd_shop() | {"raw_sales": accepted_sales, "live_sales": []}
    return write_shop_inputs(tmp_path_factory.mktemp("accepted"), **tables)


@pytest.fixture(scope="module")
def results(spark, loaded_root):
    def run_query(name):
        return all_queries()[name](spark, str(loaded_root)).collect()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_query, name) for name in lakehouse_queries()}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", lakehouse_queries())
def test_report_runs_on_stored_tables(results, accepted_dir, name):
    rows = results[name].result()
    assert rows
    if name not in QUERIES_WITHOUT_SQL:
        assert_same_rows(
            rows, expected_rows(accepted_dir, PACKAGE_BY_QUERY[name], name)
        )


def test_reports_reflect_incremental_loads_and_use_stored_prices(raw, loaded):
    incremental.append_sales(loaded, raw.live_sales.select(*SALE_COLUMNS))
    merges.upsert_products(loaded, raw.product_updates)
    assert_same_rows(
        filter_priced_products(StoredShop(loaded).products),
        loaded.read(SILVER_PRODUCTS),
    )

    bridge_df = pricing_revenue_bridge(loaded.spark, loaded.root)
    stored_revenue_df = loaded.read(SILVER_SALES).agg(F.sum("total_sale_amount"))
    assert_same_rows(bridge_df.agg(F.sum("revenue")), stored_revenue_df)
    assert "Join" not in get_physical_plan(bridge_df)
