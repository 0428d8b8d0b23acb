"""Tests for query plan efficiency at scale: scan pruning, shuffle counts, and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan
from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.inventory.replenishment import get_recent_demand
from tillhouse.operators.joins import allow_skew_join
from tillhouse.plans.cleaning import filter_valid_sales
from tillhouse.plans.enrichment import enrich
from tillhouse.plans.shop import StoredShop
from tillhouse.plans.silver import publish_sales
from tillhouse.pricing.point_in_time import (
    price_from_catalog_as_of,
    price_from_last_known_stock,
    build_price_history,
)
from tillhouse.registry import all_queries
from tillhouse.sources.lakehouse import SILVER_SALES, Lakehouse
from tillhouse.sources.raw import RawData

N_SALES = 60_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with thresholds low enough to treat a few thousand rows as a large table."""
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "maxMetadataStringLength": "1000",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.coalescePartitions.minPartitionSize": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


@pytest.fixture(scope="module")
def hot_shop(session):
    """Return sales, products and inventory, with half the sales on one product and timestamp."""
    product_expr = "if(id % 2 = 0, 0, id % 199)"
    sales_df = session.range(N_SALES, numPartitions=16).selectExpr(
        "xxhash64(id) AS sales_id",
        f"concat('2024-03-0', 1 + {product_expr} % 7, ' 10:00:00') AS sales_date",
        f"{product_expr} AS product_id",
        "id AS customer_id",
        "1L AS quantity",
        "0D AS discount",
    )
    products_df = session.range(199).selectExpr(
        "id AS product_id",
        "'Saw' AS product_name",
        "'Tools' AS category",
        "9D AS base_price",
        "1L AS supplier_id",
    )
    inventory_df = session.range(7 * 199).selectExpr(
        "concat('2024-03-0', 1 + id div 199) AS inventory_date",
        "id % 199 AS product_id",
        "id AS stock_level",
        "50L AS reorder_level",
    )
    return sales_df, products_df, inventory_df


def get_max_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == N_SALES
    return max(partition_ids.value_counts().field("counts").to_pylist()) / N_SALES


def test_report_prunes_columns_and_pushes_down_filters(session, odd_dir):
    plan = get_physical_plan(all_queries()["pricing_revenue_bridge"](session, odd_dir))
    assert (
        "struct<sales_date:string,product_id:bigint,quantity:bigint,discount:double>"
        in plan
    )
    assert "struct<product_id:bigint,category:string,base_price:double>" in plan
    assert "Not(EqualTo(sales_date,Invalid_Date_String))" in plan
    assert "IsNotNull(base_price)" in plan


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("silver_sales_enriched", 4),
        ("pricing_revenue_bridge", 5),
        ("current_price_list", 2),
        ("dynamic_price_changes", 2),
        ("stockout_spells", 1),
    ],
)
def test_partitioning_is_reused_when_broadcast_is_disabled(
    session, odd_dir, name, n_shuffles
):
    plan = get_physical_plan(all_queries()[name](session, odd_dir))
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles


def test_date_filter_prunes_partitions(loaded):
    one_day_df = loaded.read(SILVER_SALES).where(f"{SALE_DATE_COL} = '2024-03-05'")
    assert re.search(
        rf"PartitionFilters: \[[^]]*{SALE_DATE_COL}", get_physical_plan(one_day_df)
    )


def test_recent_demand_prunes_partitions(session, loaded):
    shop = StoredShop(Lakehouse(session, loaded.root))
    assert re.search(
        r"PartitionFilters: \[[^]]*datediff",
        get_physical_plan(get_recent_demand(shop.sales)),
    )


def test_duplicate_changes_are_partially_aggregated_before_first_shuffle(
    session, odd_dir
):
    raw = RawData(session, odd_dir)
    lines = get_physical_plan(
        build_price_history(raw.products, raw.product_updates)
    ).splitlines()
    first_scan = next(i for i, line in enumerate(lines) if "FileScan" in line)
    first_shuffle = max(i for i in range(first_scan) if "Exchange" in lines[i])
    assert "partial_max_by" in lines[first_shuffle + 1]


def test_revenue_cube_aggregates_before_expand(session, odd_dir):
    plan = get_physical_plan(all_queries()["revenue_cube"](session, odd_dir))
    assert "partial_count(1)" in plan.rpartition("Expand")[2]


def test_enrichment_splits_hot_key_across_tasks(hot_shop):
    sales_df, products_df, inventory_df = hot_shop
    assert (
        get_max_partition_share(
            enrich(filter_valid_sales(sales_df), products_df, inventory_df)
        )
        < 0.2
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(
    session, hot_shop, tmp_path
):
    silver_df = publish_sales(Lakehouse(session, tmp_path), *hot_shop).read()
    file_counts_df = (
        silver_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert file_counts_df.agg(F.max("count")).first()[0] < 0.2 * N_SALES


def test_as_of_pricing_splits_hot_key_across_tasks(hot_shop):
    sales_df, products_df, inventory_df = hot_shop
    changes_df = products_df.selectExpr(
        "*",
        "1L AS change_id",
        "TIMESTAMP_NTZ '2024-03-01' AS changed_at",
        "false AS is_deleted",
    )
    assert (
        get_max_partition_share(
            price_from_last_known_stock(sales_df, products_df, inventory_df)
        )
        < 0.2
    )
    assert (
        get_max_partition_share(
            price_from_catalog_as_of(sales_df, products_df, changes_df, inventory_df)
        )
        < 0.2
    )


def test_allow_skew_join_splits_skewed_join_with_aggregate(hot_shop):
    sales_df, *_ = hot_shop
    totals_df = sales_df.groupBy("product_id").count()
    assert get_max_partition_share(sales_df.join(totals_df, "product_id")) >= 0.5
    assert (
        get_max_partition_share(sales_df.join(allow_skew_join(totals_df), "product_id"))
        < 0.2
    )
