"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest

from tests.compare import run_sql, assert_same_rows, expected_rows
from tests.faults import get_last_writes, fail_before_publish
from tests.shop import create_df, odd_shop, write_parquet_file, write_part_files
from tillhouse import Landing
from tillhouse.plans.gold import refresh_sales_daily
from tillhouse.plans.history import load_history
from tillhouse.plans.incremental import load_sales_files
from tillhouse.plans.merges import upsert_inventory
from tillhouse.plans.silver import publish_price_inputs
from tillhouse.sources import schemas
from tillhouse.sources.lakehouse import GOLD_SALES_DAILY, REFUSED_FILES, SILVER_SALES
from tillhouse.streaming import best_sellers, live_pricing, sales, stock
from tillhouse.streaming.runner import read_feed


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that streams an `odd_shop` table as several files, one per micro-batch."""

    def create_stream(table, schema, n_files=3):
        write_part_files(tmp_path / table, odd_shop()[table], n_files, schema)
        return read_feed(spark, tmp_path / table, schema, files_per_batch=1)

    return create_stream


@pytest.fixture
def run_with_stops(tmp_path):
    """Return a runner that injects a mid-batch failure, then deletes the last commit to force a replay."""

    def run(start_query, failing_table):
        with fail_before_publish(failing_table):
            start_query().awaitTermination()
        start_query().awaitTermination()
        (commits_dir,) = tmp_path.glob("loaded/*/_progress/*/commits")
        last_batch = max(file.name for file in commits_dir.glob("[0-9]"))
        for commit_file in [
            *commits_dir.glob(f"{last_batch}*"),
            *commits_dir.glob(f".{last_batch}*"),
        ]:
            commit_file.unlink()
        replay = start_query()
        replay.awaitTermination()
        replayed_ids = [
            progress.batchId
            for progress in replay.recentProgress
            if "addBatch" in progress.durationMs
        ]
        assert replayed_ids == [int(last_batch)] and (commits_dir / last_batch).exists()

    return run


@pytest.fixture
def corner_shop(spark, lake):
    """Return a lakehouse with one product priced at 100.00 and 10 units of opening stock on March 8."""
    products_df = create_df(spark, [(1, "Saw", "Tools", 100.0, 1)], schemas.PRODUCTS)
    inventory_df = create_df(spark, [("2024-03-08", 1, 10, 8)], schemas.INVENTORY)
    publish_price_inputs(lake, products_df, inventory_df)
    return lake


def at_hour(hour):
    return datetime(2024, 3, 8, hour)


@pytest.fixture
def assert_fully_loaded(odd_dir):
    def check(lake):
        silver_df = lake.read(SILVER_SALES)
        gold_df = lake.read(GOLD_SALES_DAILY)
        assert_same_rows(silver_df, expected_rows(odd_dir, "plans", "incremental_load"))
        assert_same_rows(
            gold_df, expected_rows(odd_dir, "streaming", "stream_gold_daily")
        )

    return check


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes any of the three `odd_shop` live sales files to the landing zone."""

    def write_parts(*parts):
        for part in parts:
            write_parquet_file(
                tmp_path / "in" / f"{part}.parquet", odd_shop()["live_sales"][part::3]
            )
        return Landing(spark, tmp_path / "in")

    return write_parts


def test_stream_accepts_new_columns_and_skips_corrupt_files(
    spark, corner_shop, tmp_path
):
    sale = (1, str(at_hour(9)), 1, 1, 1, 0.0)
    write_parquet_file(tmp_path / "in" / "plain", [sale])
    write_parquet_file(
        tmp_path / "in" / "wider", [(*sale, "web")], schemas.LIVE_SALES[:7]
    )
    # Deliberately write an invalid Parquet file.
    (tmp_path / "in" / "garbled").write_text("made up for the test")
    sales.stream_into_silver(
        corner_shop, Landing(spark, tmp_path / "in")
    ).awaitTermination()
    assert_same_rows(
        corner_shop.read(SILVER_SALES).select("sales_channel"), [(None,), ("web",)]
    )
    assert_same_rows(
        corner_shop.read(REFUSED_FILES).select("file_name"), [("garbled",)]
    )


def test_table_rejects_batches_from_different_checkpoint(spark, corner_shop, tmp_path):
    write_parquet_file(
        tmp_path / "in" / "1.parquet", [(1, str(at_hour(9)), 1, 1, 1, 0.0)]
    )
    sales_stream = read_feed(spark, tmp_path / "in", schemas.SALES)
    sales.stream_window_totals(corner_shop, sales_stream).awaitTermination()
    corner_shop.open(sales.CATEGORY_WINDOWS).home.move(
        "_progress/stream", "_progress/mislaid"
    )
    with pytest.raises(Exception, match="not written with this checkpoint"):
        sales.stream_window_totals(corner_shop, sales_stream).awaitTermination()


def test_stream_compacts_small_files(spark, corner_shop, tmp_path, monkeypatch):
    monkeypatch.setattr("tillhouse.streaming.runner.BATCHES_PER_COMPACTION", 5)
    write_part_files(tmp_path / "in", [(1, str(at_hour(9)), 1, 1, 1, 0.0)] * 5, 5)
    landing = Landing(spark, tmp_path / "in")
    sales.stream_into_silver(corner_shop, landing, files_per_batch=1).awaitTermination()
    assert len(corner_shop.read(SILVER_SALES).inputFiles()) == 1
    assert_same_rows(
        corner_shop.read(GOLD_SALES_DAILY), [(date(2024, 3, 8), 500.0, 5, 100.0)]
    )

    writes_before = get_last_writes(corner_shop)
    refresh_sales_daily(corner_shop)
    assert get_last_writes(corner_shop) == writes_before


def test_running_stream_picks_up_new_files_and_inventory_updates(
    spark, corner_shop, tmp_path
):
    write_parquet_file(
        tmp_path / "in" / "1.parquet", [(1, str(at_hour(9)), 1, 1, 1, 0.0)]
    )
    landing = Landing(spark, tmp_path / "in")
    query = sales.stream_into_silver(corner_shop, landing, every="100 milliseconds")
    try:
        query.processAllAvailable()
        updates_df = create_df(
            spark, [(1, at_hour(10), "2024-03-08", 1, 2, 8)], schemas.INVENTORY_UPDATES
        )
        upsert_inventory(corner_shop, updates_df)
        write_parquet_file(
            tmp_path / "2.parquet", [(2, str(at_hour(11)), 1, 1, 1, 0.0)]
        )
        (tmp_path / "2.parquet").rename(tmp_path / "in" / "2.parquet")
        # The first call may return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        corner_shop.read(GOLD_SALES_DAILY), [(date(2024, 3, 8), 220.0, 2, 110.0)]
    )


def test_deduplicates_across_batches_and_restarts(
    loaded, feed, run_with_stops, odd_dir
):
    sales_stream = feed("live_sales", schemas.SALES)
    run_with_stops(
        lambda: sales.stream_distinct_sales(loaded, sales_stream), sales.DISTINCT_SALES
    )
    expected = expected_rows(odd_dir, "streaming", "stream_sales_dedup")
    assert_same_rows(loaded.read(sales.DISTINCT_SALES), expected)


def test_late_sales_are_assigned_to_event_time_windows(
    loaded, feed, run_with_stops, odd_dir
):
    sales_stream = feed("live_sales", schemas.SALES)
    run_with_stops(
        lambda: sales.stream_window_totals(loaded, sales_stream), sales.CATEGORY_WINDOWS
    )
    expected = expected_rows(odd_dir, "streaming", "stream_category_windows")
    assert_same_rows(loaded.read(sales.CATEGORY_WINDOWS), expected)


def test_current_stock_handles_out_of_order_updates(
    loaded, feed, run_with_stops, odd_dir
):
    inventory_stream = feed("inventory_updates", schemas.INVENTORY_UPDATES)
    run_with_stops(
        lambda: stock.stream_current_stock(loaded, inventory_stream),
        stock.CURRENT_STOCK,
    )
    expected = expected_rows(odd_dir, "streaming", "stream_inventory_risk")
    assert_same_rows(loaded.read(stock.CURRENT_STOCK).drop("update_id"), expected)


def test_single_inventory_update_rewrites_one_current_stock_file(
    spark, loaded, tmp_path
):
    def update_and_list_files(product_id):
        update = (product_id, at_hour(9), "2024-03-11", product_id, 2, 8)
        write_parquet_file(
            tmp_path / "in" / f"{product_id}.parquet",
            [update],
            schemas.INVENTORY_UPDATES,
        )
        inventory_stream = read_feed(spark, tmp_path / "in", schemas.INVENTORY_UPDATES)
        stock.stream_current_stock(loaded, inventory_stream).awaitTermination()
        return set(loaded.read(stock.CURRENT_STOCK).inputFiles())

    before = update_and_list_files(1)
    after = update_and_list_files(2)
    assert len(before - after) == 1 and len(before & after) > 10


def test_depletion_alerts_accumulate_across_batches(
    loaded, feed, run_with_stops, odd_dir
):
    sales_stream = feed("live_sales", schemas.SALES)
    run_with_stops(
        lambda: stock.stream_depletion_alerts(loaded, sales_stream),
        stock.DEPLETION_ALERTS,
    )
    expected = expected_rows(odd_dir, "streaming", "stream_stock_depletion_alerts")
    assert_same_rows(loaded.read(stock.DEPLETION_ALERTS), expected)


@pytest.fixture
def alerts_after(spark, corner_shop, tmp_path):
    def process_sale(hour, units):
        write_parquet_file(
            tmp_path / "in" / f"{hour}.parquet",
            [(1, str(at_hour(hour)), 1, 1, units, 0.0)],
        )
        sales_stream = read_feed(spark, tmp_path / "in", schemas.SALES)
        stock.stream_depletion_alerts(corner_shop, sales_stream).awaitTermination()
        return [row[3:] for row in corner_shop.read(stock.DEPLETION_ALERTS).collect()]

    return process_sale


def test_alert_fires_immediately_and_late_sale_updates_its_timestamp(alerts_after):
    assert alerts_after(hour=10, units=9) == []
    assert alerts_after(hour=12, units=1) == [(at_hour(12), 10, 10)]
    assert alerts_after(hour=8, units=2) == [(at_hour(10), 11, 12)]


def test_skips_history_scan_when_sales_cannot_change_alert_timestamp(
    alerts_after, tmp_path
):
    assert alerts_after(hour=10, units=9) == []
    (file,) = tmp_path.glob(f"lake/{stock.UNITS_BY_SECOND.name}/*/*.parquet")
    # Deliberately corrupt the file so that any read of it fails.
    file.write_text("made up for the test")
    assert alerts_after(hour=12, units=2) == [(at_hour(12), 11, 11)]
    assert alerts_after(hour=14, units=1) == [(at_hour(12), 11, 12)]


@pytest.mark.parametrize(("sale_files", "count_files"), [(1, 3), (3, 2)])
def test_live_prices_are_independent_of_stream_interleaving(
    loaded, feed, run_with_stops, odd_dir, sale_files, count_files
):
    sales_stream = feed("live_sales", schemas.SALES, sale_files)
    inventory_stream = feed("inventory_updates", schemas.INVENTORY_UPDATES, count_files)
    run_with_stops(
        lambda: live_pricing.stream_live_prices(loaded, sales_stream, inventory_stream),
        live_pricing.LIVE_PRICED_SALES,
    )
    expected = expected_rows(odd_dir, "streaming", "stream_live_stock_pricing")
    assert_same_rows(live_pricing.read_live_prices(loaded), expected)


def test_late_inventory_update_rewrites_only_affected_batches(
    spark, corner_shop, tmp_path
):
    def process_batch(file_name, new_sales, inventory_updates):
        write_parquet_file(tmp_path / "sales" / file_name, new_sales)
        write_parquet_file(
            tmp_path / "counts" / file_name,
            inventory_updates,
            schemas.INVENTORY_UPDATES,
        )
        sales_stream = read_feed(spark, tmp_path / "sales", schemas.SALES)
        inventory_stream = read_feed(
            spark, tmp_path / "counts", schemas.INVENTORY_UPDATES
        )
        live_pricing.stream_live_prices(
            corner_shop, sales_stream, inventory_stream
        ).awaitTermination()
        return live_pricing.read_live_prices(corner_shop).select(
            "sale_time", "dynamic_unit_price"
        )

    morning_df = process_batch("morning", [(1, str(at_hour(9)), 1, 1, 1, 0.0)], [])
    process_batch("noon", [(2, str(at_hour(12)), 1, 1, 1, 0.0)], [])
    final_df = process_batch("late", [], [(1, at_hour(12), "2024-03-08", 1, 2, 8)])
    assert_same_rows(final_df, [(at_hour(9), 100.0), (at_hour(12), 120.0)])
    assert set(morning_df.inputFiles()) < set(final_df.inputFiles())


def test_best_seller_estimates_stay_within_error_bound(
    loaded, feed, run_with_stops, odd_dir
):
    sales_stream = feed("live_sales", schemas.SALES)
    capacity = 12
    run_with_stops(
        lambda: best_sellers.stream_sales_counters(
            loaded, sales_stream, capacity=capacity
        ),
        best_sellers.SALES_COUNTERS,
    )
    counters = loaded.read(best_sellers.SALES_COUNTERS).collect()
    assert max(Counter(row.sales_date_only for row in counters).values()) == capacity

    estimated_counts = {
        (row.sales_date_only, row.product_id): row.seen for row in counters
    }
    exact_counts = run_sql(
        odd_dir,
        """SELECT sales_date_only, product_id, count(*),
               sum(count(*)) OVER (PARTITION BY sales_date_only)
           FROM live WHERE sales_date_only IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2""",
    )
    assert {(row.sales_date_only, row.day_rows) for row in counters} == {
        r[::3] for r in exact_counts
    }
    for day, product_id, n_sales, day_rows in exact_counts:
        assert (
            0
            <= n_sales - estimated_counts.get((day, product_id), 0)
            <= day_rows / (capacity + 1)
        )
