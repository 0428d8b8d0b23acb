"""Tests that merges and corrections are idempotent and independent of input order."""

from __future__ import annotations

from datetime import datetime

from tests.compare import assert_same_rows, expected_rows
from tests.faults import fail_before_publish
from tests.shop import create_df, odd_shop, write_part_files
from tillhouse import Landing
from tillhouse.plans import corrections, gold, incremental, merges, replay
from tillhouse.plans.history import load_history
from tillhouse.plans.silver import publish_price_inputs
from tillhouse.pricing.queries import current_price_list
from tillhouse.quality.rejects import quarantine_sales
from tillhouse.session import materialize
from tillhouse.sources import schemas
from tillhouse.sources.lakehouse import (
    GOLD_INVENTORY_RISK,
    GOLD_SALES_DAILY,
    SALES_QUARANTINE,
    SILVER_INVENTORY,
    SILVER_PRODUCTS,
    SILVER_SALES,
)


def split_newer_and_older(spark, table, schema):
    sorted_rows = sorted(odd_shop()[table], key=lambda row: row[1])
    mid = len(sorted_rows) // 2
    return create_df(spark, sorted_rows[mid:], schema), create_df(
        spark, sorted_rows[:mid], schema
    )


def assert_gold_matches_silver(lake):
    expected_df = gold.daily_metrics(gold.daily_totals(lake.read(SILVER_SALES)))
    assert_same_rows(lake.read(GOLD_SALES_DAILY), expected_df)


def test_sales_merge_deduplicates_overlapping_batches(spark, loaded, odd_dir):
    live_sales = odd_shop()["live_sales"]
    for batch in (live_sales[200:], live_sales[:300], live_sales):
        silver = merges.merge_new_sales(
            loaded, create_df(spark, batch, schemas.LIVE_SALES)
        )
    assert_same_rows(
        silver.read(), expected_rows(odd_dir, "plans", "silver_merge_new_sales")
    )


def test_inventory_upsert_ignores_stale_updates(spark, loaded, odd_dir):
    newer_df, older_df = split_newer_and_older(
        spark, "inventory_updates", schemas.INVENTORY_UPDATES
    )
    with fail_before_publish(SILVER_INVENTORY):
        merges.upsert_inventory(loaded, newer_df)
    with fail_before_publish(GOLD_INVENTORY_RISK):
        merges.upsert_inventory(loaded, newer_df)
    for updates_df in (newer_df, older_df):
        merges.upsert_inventory(loaded, updates_df)

    expected = expected_rows(odd_dir, "plans", "inventory_upsert")
    assert_same_rows(loaded.read(SILVER_INVENTORY), [row[:4] for row in expected])
    assert_same_rows(loaded.read(GOLD_INVENTORY_RISK), [row[:5] for row in expected])


def test_stale_update_does_not_overwrite_or_undelete_product(spark, loaded, odd_dir):
    newer_df, older_df = split_newer_and_older(
        spark, "product_updates", schemas.PRODUCT_UPDATES
    )
    with fail_before_publish(SILVER_PRODUCTS):
        merges.upsert_products(loaded, newer_df)
    for updates_df in (newer_df, older_df, older_df):
        merges.upsert_products(loaded, updates_df)
    expected = expected_rows(odd_dir, "plans", "product_upsert")
    assert_same_rows(merges.products_with_last_change(loaded), expected)


def test_repricing_matches_fresh_load_after_inventory_updates(raw, loaded):
    incremental.append_sales(loaded, raw.live_sales.select(*schemas.SALE_COLUMNS))
    before_df = materialize(loaded.read(SILVER_SALES))
    merges.upsert_inventory(loaded, raw.inventory_updates)
    assert not corrections.reprice_sales(loaded, raw.inventory_updates).isEmpty()

    recomputed_df = incremental.price_new_sales(
        loaded, before_df.select(*schemas.SALE_COLUMNS)
    )
    null_date_df = before_df.where("sales_date_only IS NULL")
    assert_same_rows(loaded.read(SILVER_SALES), recomputed_df.union(null_date_df))
    assert_gold_matches_silver(loaded)

    last_write = loaded.open(SILVER_SALES).last_write
    assert corrections.reprice_sales(loaded, raw.inventory_updates).isEmpty()
    assert loaded.open(SILVER_SALES).last_write == last_write


def test_inventory_update_reads_and_rewrites_only_affected_partitions(
    spark, raw, loaded, tmp_path
):
    merges.upsert_inventory(loaded, raw.inventory_updates)
    for file in (tmp_path / "loaded" / SILVER_SALES.name).rglob("*.parquet"):
        if not file.parent.name.endswith("2024-03-04"):
            # Corrupt the file so that any attempt to read it fails.
            file.write_text("made up for the test")
    updates = [(999, datetime(2024, 3, 20), "2024-03-04", 1, 1, 10)]
    risk_files_before = set(loaded.read(GOLD_INVENTORY_RISK).inputFiles())
    for job in (merges.upsert_inventory, corrections.reprice_sales):
        job(loaded, create_df(spark, updates, schemas.INVENTORY_UPDATES))
    (replaced_file,) = risk_files_before - set(
        loaded.read(GOLD_INVENTORY_RISK).inputFiles()
    )
    assert "2024-03-04" in replaced_file


def test_quarantine_recovery_is_idempotent(raw, loaded):
    before_df = loaded.read(SILVER_SALES)
    quarantine_sales(loaded, raw.all_sales, raw.products)
    assert corrections.recover_quarantined_sales(loaded).isEmpty()

    merges.upsert_products(loaded, raw.product_updates)
    recovered_df = corrections.recover_quarantined_sales(loaded)
    assert not recovered_df.isEmpty()
    assert corrections.recover_quarantined_sales(loaded).isEmpty()
    assert_same_rows(
        loaded.read(SILVER_SALES), before_df.union(recovered_df.drop("source"))
    )
    assert_gold_matches_silver(loaded)


def test_each_sale_is_in_silver_or_quarantine_after_product_delete_and_restore(
    spark, raw, loaded, tmp_path
):
    names = write_part_files(tmp_path / "landing", odd_shop()["live_sales"], 3)
    landing = Landing(spark, tmp_path / "landing")
    for i, (name, is_deleted) in enumerate(zip(names, [False, True, False])):
        change = (datetime(2024, 3, 8, i), "Saw", "Tools", 5.0, 1, is_deleted)
        changes = [
            (i, change[0], product_id, *change[1:]) for product_id in (1, 3, 500)
        ]
        merges.upsert_products(
            loaded, create_df(spark, changes, schemas.PRODUCT_UPDATES)
        )
        corrections.recover_quarantined_sales(loaded)
        incremental.load_sales_files(loaded, landing, name)
        unpriced_df = loaded.read(SALES_QUARANTINE).where(
            "reason = 'no_price' AND product_id = 1"
        )
        assert unpriced_df.isEmpty() != is_deleted
    silver_df, quarantine_df = (
        loaded.read(t).to(schemas.SALES) for t in (SILVER_SALES, SALES_QUARANTINE)
    )
    assert_same_rows(silver_df.union(quarantine_df), raw.all_sales.drop("file_name"))
    assert_gold_matches_silver(loaded)


def test_historical_reload_discards_product_and_inventory_updates(
    spark, raw, loaded, odd_dir
):
    merges.upsert_products(loaded, raw.product_updates)
    merges.upsert_inventory(loaded, raw.inventory_updates)
    load_history(raw, loaded)
    expected = expected_rows(odd_dir, "pricing", "current_price_list")
    assert_same_rows(current_price_list(spark, loaded.root), expected)
    assert not {"catalog_changes", "stock_counts"} & set(loaded.home.names())


def test_feed_replay_can_be_rerun_after_failure(raw, lake, odd_dir):
    publish_price_inputs(lake, raw.products, raw.inventory)
    feeds = (
        raw.live_sales,
        raw.file_arrivals,
        raw.product_updates,
        raw.inventory_updates,
    )
    with fail_before_publish(SILVER_INVENTORY):
        replay.replay_feeds(lake, *feeds)
    replay.replay_feeds(lake, *feeds)
    expected = expected_rows(odd_dir, "plans", "live_feeds_replay")
    assert_same_rows(replay.row_outcomes(lake), expected)
    assert_gold_matches_silver(lake)
    expected_risk = [
        row[:5] for row in expected_rows(odd_dir, "plans", "inventory_upsert")
    ]
    assert_same_rows(lake.read(GOLD_INVENTORY_RISK), expected_risk)
