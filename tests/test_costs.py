"""Tests for shuffle volume and per-task data size in the large jobs."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows, expected_rows
from tests.costs import costs_of
from tests.shop import create_df, write_shop_inputs
from tillhouse import Lakehouse, Landing, RawData
from tillhouse.inventory.shortfalls import find_snapshot_gaps
from tillhouse.models import recommendations
from tillhouse.operators import joins
from tillhouse.plans.cleaning import filter_valid_sales
from tillhouse.plans.compaction import compact
from tillhouse.plans.corrections import reprice_sales
from tillhouse.plans.enrichment import enrich
from tillhouse.plans.incremental import load_sales_files
from tillhouse.plans.scratch import lake_with_history, lake_with_price_inputs
from tillhouse.plans.silver import publish_inventory
from tillhouse.quality.profile import profile_columns
from tillhouse.reporting.queries import sales_wide_mart
from tillhouse.sources import schemas
from tillhouse.sources.lakehouse import SILVER_SALES
from tillhouse.sources.tables import TableSpec

N_SALES = 24_000


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """A shop, made up for the test, in which each customer buys one of ten kits of 20 products."""
    days = [f"2024-03-0{day}" for day in (1, 2, 3)]
    return write_shop_inputs(
        tmp_path_factory.mktemp("busy_shop"),
        raw_sales=[
            (
                sales_id,
                f"{days[sales_id // 20 % 3]} 10:00:00",
                sales_id % 200,
                sales_id // 20,
                1,
                0.0,
            )
            for sales_id in range(N_SALES)
        ],
        raw_products=[
            (product_id, "Saw", "Tools", 10.0, product_id % 3)
            for product_id in range(200)
        ],
        raw_customers=[
            (customer_id, "Ann", "Trade") for customer_id in range(N_SALES // 20)
        ],
        raw_suppliers=[(1, "Works", "Ondrelia")],
        raw_inventory=[
            (day, product_id, 60, 50) for day in days for product_id in range(200)
        ],
        inventory_updates=[
            (n, datetime(2024, 3, 9), day, 7, 1, 50) for n, day in enumerate(days)
        ],
    )


def test_historical_load_prices_and_partitions_by_day_in_one_shuffle(cluster, busy_dir):
    with costs_of(cluster) as costs:
        silver_df = lake_with_history(RawData(cluster, busy_dir)).read(SILVER_SALES)
    assert N_SALES <= costs.shuffled_rows < 1.3 * N_SALES
    assert (silver_df.count(), len(silver_df.inputFiles())) == (N_SALES, 3)


def test_partitioned_pricing_matches_regular_joins_on_edge_cases(cluster, odd_dir):
    raw = RawData(cluster, odd_dir)
    expected = enrich(filter_valid_sales(raw.sales), raw.products, raw.inventory)
    assert_same_rows(lake_with_history(raw).read(SILVER_SALES), expected)


def test_repricing_shuffles_only_sales_affected_by_inventory_updates(cluster, busy_dir):
    raw = RawData(cluster, busy_dir)
    lake = lake_with_history(raw)
    with costs_of(cluster) as costs:
        changes_df = reprice_sales(lake, raw.inventory_updates)
    assert 0 < costs.shuffled_rows < 0.1 * N_SALES
    assert_same_rows(changes_df, expected_rows(busy_dir, "plans", "silver_reprice"))
    price_counts = lake.read(SILVER_SALES).groupBy("dynamic_unit_price").count()
    assert_same_rows(price_counts, [(10.0, N_SALES - 120), (12.0, 120)])


@pytest.mark.parametrize("max_words", [1, 1000])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, max_words):
    df = spark.range(5000).selectExpr("nullif(id, 1) AS id")
    candidate_df, unmatched_df = joins.KeyBloomFilter(
        spark.range(0, 5000, 10), max_words
    ).split(df)
    assert unmatched_df.where("id % 10 = 0").isEmpty()
    assert_same_rows(candidate_df.union(unmatched_df), df)


def test_recommendations_shuffle_volume_is_linear_in_purchases(cluster, busy_dir):
    raw = RawData(cluster, busy_dir)
    recommendations_df = recommendations.recommend_products(
        raw.sales, raw.customers, raw.products, test_days=0
    )
    with costs_of(cluster) as costs:
        assert len(recommendations_df.collect()) == 10 * N_SALES // 20
    assert 0 < costs.shuffled_rows < 4 * N_SALES


def test_splitting_skewed_customer_across_tasks_preserves_recommendations(
    spark, sample_dir, monkeypatch
):
    raw = RawData(spark, sample_dir)
    inputs = raw.sales, raw.customers, raw.products
    single_task_df = recommendations.recommend_products(*inputs)
    monkeypatch.setattr(recommendations, "_MAX_PRODUCTS_IN_A_TASK", 12)
    assert_same_rows(recommendations.recommend_products(*inputs), single_task_df)


def test_wide_mart_is_not_shuffled_after_denormalization(cluster, busy_dir):
    with costs_of(cluster) as costs:
        wide_df = sales_wide_mart(cluster, busy_dir)
    assert N_SALES <= costs.shuffled_rows < 2.5 * N_SALES
    assert len(wide_df.inputFiles()) == 3
    assert_same_rows(wide_df, expected_rows(busy_dir, "reporting", "sales_wide_mart"))


def test_sales_backlog_is_not_shuffled_after_pricing(spark, busy_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    raw = RawData(session, busy_dir)
    lake = lake_with_price_inputs(raw)
    raw.sales.crossJoin(session.range(10)).drop("id").write.parquet(
        str(tmp_path / "backlog")
    )
    with costs_of(session) as costs:
        load_sales_files(lake, Landing(session, tmp_path), "backlog")
    assert 0 < costs.shuffled_rows < 2.1 * 10 * N_SALES
    assert lake.read(SILVER_SALES).where("stock_level = 60").count() == 10 * N_SALES


@pytest.mark.parametrize(("n_records", "n_files"), [(400_000, 4), (4000, 2)])
def test_inventory_is_shuffled_only_to_avoid_small_files(
    spark, lake, n_records, n_files
):
    date_expr = "if(id % 2 = 0, '2024-03-01', '2024-03-08')"
    inventory_df = spark.range(n_records, numPartitions=2).selectExpr(
        date_expr, "id", "-1L", "5L"
    )
    with costs_of(spark) as costs:
        published_df = publish_inventory(
            lake, inventory_df.toDF(*schemas.INVENTORY.names)
        ).read()
    assert costs.shuffled_rows < 5000
    assert published_df.where("stock_level = 0").count() == n_records
    assert len(published_df.inputFiles()) == n_files


def test_gap_detection_parallelism_scales_with_input_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    date_expr = "if(id % 2 = 0, '2024-03-01', '2024-03-08')"
    inventory_df = session.range(200_000).selectExpr(date_expr, "id div 2", "1L", "5L")
    gaps = find_snapshot_gaps(
        inventory_df.toDF(*schemas.INVENTORY.names),
        create_df(session, [], schemas.SALES),
    )
    with costs_of(session) as costs:
        assert gaps.toArrow().num_rows == 100_000
    assert 0 < costs.task_rows < 20_000


def test_gaps_exclude_sales_on_snapshot_days_and_deduplicate_snapshots(spark):
    stock_levels = [(1, 3), (1, 8), (4, None), (4, None), (5, -2), (7, 1)]
    snapshots = [(f"2024-03-0{day}", 1, stock, 5) for day, stock in stock_levels]
    sales = [(1, f"2024-03-0{day}", 1, 1, 1, 0.0) for day in (1, 2, 2, 3, 4, 5, 7, 8)]
    inventory_df = create_df(spark, snapshots, schemas.INVENTORY)
    gaps = find_snapshot_gaps(inventory_df, create_df(spark, sales, schemas.SALES))
    first_gap = (date(2024, 3, 2), date(2024, 3, 3))
    second_gap = (date(2024, 3, 6), date(2024, 3, 6))
    assert_same_rows(gaps, [(1, *first_gap, 2, 8, 3), (1, *second_gap, 1, 0, 0)])


def test_compaction_streams_one_output_file_per_task(spark, tmp_path):
    lake = Lakehouse(spark, tmp_path)
    spec = TableSpec("things", "day", rebalance=False)
    df = spark.range(20_000, numPartitions=3).selectExpr("id", "int(id % 20) AS day")
    lake.open(spec).replace(df)
    with costs_of(spark) as costs:
        assert compact(lake, spec) == 20
    assert (costs.task_rows, costs.writer_bytes) == (1000, 0)
    assert len(lake.read(spec).inputFiles()) == 20
    assert_same_rows(lake.read(spec), df)


def test_profiling_parallelism_scales_with_cardinality(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    original_conf = session.conf.getAll
    with costs_of(session) as costs:
        (profile,) = profile_columns({"things": session.range(6_000_000)}).collect()
    assert (profile.n_distinct, profile.max_number) == (6_000_000, 5_999_999)
    assert 0 < costs.task_rows < 2_500_000
    assert session.conf.getAll == original_conf
