"""Tests for historical and incremental loads: reruns, failure recovery, and schema drift."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import run_sql, assert_same_rows, expected_rows, get_physical_plan
from tests.faults import get_last_writes, fail_before_publish
from tests.shop import (
    create_df,
    odd_shop,
    write_parquet_file,
    write_part_files,
    write_shop_inputs,
)
from tillhouse import Lakehouse, Landing, RawData
from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.plans import gold, incremental, notices, queries
from tillhouse.plans.compaction import compact
from tillhouse.plans.history import control_totals, load_history
from tillhouse.sources import schemas
from tillhouse.sources.lakehouse import (
    GOLD_SALES_DAILY,
    LOADED_FILES,
    REFUSED_FILES,
    SALES_QUARANTINE,
    SILVER_PRODUCTS,
    SILVER_SALES,
)
from tillhouse.sources.landing import file_names_to_df
from tillhouse.sources.tables import TableSpec

SALE = (1, "2024-03-08 10:00:00", 1, 1, 2, 0.0)
SALE_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in schemas.SALES
)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture
def landing(spark, folder):
    write_part_files(folder, odd_shop()["live_sales"], 3)
    return Landing(spark, folder)


@pytest.fixture
def assert_fully_loaded(odd_dir):
    def check(lake):
        silver_df = lake.read(SILVER_SALES)
        daily_df = lake.read(GOLD_SALES_DAILY)
        assert_same_rows(silver_df, expected_rows(odd_dir, "plans", "incremental_load"))
        assert_same_rows(
            daily_df, expected_rows(odd_dir, "plans", "incremental_gold_refresh")
        )

    return check


def copy_in_camel_case(source: Path, target: Path) -> None:
    table = pq.read_table(source)
    names = [
        name.title().replace("_Id", "ID").replace("_", "")
        for name in table.column_names
    ]
    pq.write_table(table.rename_columns(names), target)


def test_historical_load_stops_at_failed_layer_and_completes_on_rerun(
    raw, lake, odd_dir
):
    with fail_before_publish(SILVER_SALES):
        load_history(raw, lake)
    assert not [name for name in get_last_writes(lake) if name.startswith("gold")]
    load_history(raw, lake)
    assert_same_rows(
        control_totals(lake), expected_rows(odd_dir, "plans", "full_refresh")
    )


def test_historical_load_rejects_raw_file_with_missing_column(spark, lake, tmp_path):
    shop_dir = write_shop_inputs(tmp_path / "shop")
    write_parquet_file(
        Path(shop_dir, "raw_products.parquet"), [(1,)], "product_id long"
    )
    with pytest.raises(schemas.SchemaConflictError, match="base_price"):
        load_history(RawData(spark, shop_dir), lake)
    assert not lake.open(SILVER_SALES).exists


def test_daily_gold_is_sorted_by_date_descending_with_nulls_last(loaded):
    *days, last = [
        row[SALE_DATE_COL] for row in gold.read_sales_daily(loaded).collect()
    ]
    assert (days, last) == (sorted(days, reverse=True), None)


def test_reload_appends_already_loaded_file(loaded, landing, folder):
    write_parquet_file(folder / "new", [SALE])
    n_before = loaded.read(SILVER_SALES).count()
    for _ in range(2):
        incremental.load_sales_files(loaded, landing, "new", reload=True)
    assert loaded.read(SILVER_SALES).count() == n_before + 2


def test_unloaded_files_are_found_with_anti_join(spark, loaded, landing):
    log_exprs = (
        "concat('old_', id) AS file_name",
        "1L AS rows_in_file",
        "1L AS rows_appended",
    )
    loaded.open(LOADED_FILES).append(spark.range(50_000).selectExpr(*log_exprs))
    names = [*(f"old_{i}" for i in range(50_000)), "part_0.parquet"]
    plan = get_physical_plan(
        incremental.find_unloaded_files(loaded, file_names_to_df(spark, names))
    )
    assert "LeftAnti" in plan and "old_" not in plan
    assert incremental.load_sales_files(loaded, landing, names) == ["part_0.parquet"]


def test_refresh_replaces_gold_table_with_outdated_schema(loaded, odd_dir):
    outdated_df = loaded.read(SILVER_SALES).selectExpr(
        f"CAST({SALE_DATE_COL} AS string)", "1 AS n_sales"
    )
    loaded.open(GOLD_SALES_DAILY).replace(outdated_df)
    refreshed_df = gold.refresh_sales_daily(loaded).read()
    assert_same_rows(refreshed_df, expected_rows(odd_dir, "plans", "gold_sales_daily"))


@pytest.mark.parametrize("name", ["absent.parquet", "../loaded", "*"])
def test_file_missing_from_landing_zone_raises(loaded, landing, name):
    writes_before = get_last_writes(loaded)
    with pytest.raises(FileNotFoundError):
        incremental.load_sales_files(loaded, landing, [*landing.names(), name])
    assert get_last_writes(loaded) == writes_before


def test_load_log_and_quarantine_preserve_original_file_name(loaded, landing, folder):
    name = "till 1+2%20 [a].parquet"
    write_parquet_file(folder / name, [SALE, (2, None, *SALE[2:])])
    incremental.load_sales_files(loaded, landing, name)
    assert_same_rows(incremental.loaded_files(loaded), [(name, 2, 1)])
    quarantine_df = loaded.read(SALES_QUARANTINE).select(
        "sales_id", "file_name", "reason"
    )
    assert_same_rows(quarantine_df.dropna(subset="file_name"), [(2, name, "null_date")])


def test_new_column_is_added_unless_schema_evolution_is_disabled(
    loaded, landing, folder
):
    for name in ("ignored", "carried [1]"):
        write_parquet_file(
            folder / name, [(name, *SALE)], f"channel string, {SALE_DDL}"
        )
    incremental.load_sales_files(loaded, landing, "ignored", new_columns=False)
    assert "channel" not in loaded.read(SILVER_SALES).columns

    incremental.load_sales_files(loaded, landing, "carried [1]")
    incremental.load_sales_files(loaded, landing, "part_0.parquet")
    sales_df = loaded.read(SILVER_SALES).select("channel", *schemas.SALE_COLUMNS)
    assert_same_rows(sales_df.where("channel IS NOT NULL"), [("carried [1]", *SALE)])


@pytest.mark.parametrize("names", [["bad"], ["part_0.parquet", "bad"]])
def test_file_with_incompatible_column_type_is_rejected(loaded, landing, folder, names):
    write_parquet_file(
        folder / "bad", [(*SALE[:5], "none")], SALE_DDL.replace("double", "string")
    )
    writes_before = get_last_writes(loaded)
    for new_columns in (True, False):
        with pytest.raises(
            schemas.SchemaConflictError, match="bad: Column discount must be double"
        ):
            incremental.load_sales_files(loaded, landing, names, new_columns)
    assert get_last_writes(loaded) == writes_before


def test_notified_load_adds_new_columns_and_rejects_incompatible_files(
    spark, loaded, folder
):
    write_parquet_file(
        folder / "wider", [("web", *SALE)], f"channel string, {SALE_DDL}"
    )
    write_parquet_file(folder / "all null", [(*SALE[:5], None)])
    write_parquet_file(
        folder / "narrow type",
        [SALE],
        SALE_DDL.replace("quantity bigint", "quantity int"),
    )
    write_parquet_file(
        folder / "short", [SALE], SALE_DDL.removesuffix(", discount double")
    )
    write_parquet_file(
        folder / "own price", [(1.0, *SALE)], f"base_price double, {SALE_DDL}"
    )
    landing = Landing(spark, folder)
    assert notices.load_notified_files(loaded, landing, landing.listing()) == 3
    assert loaded.read(SILVER_SALES).where("channel = 'web'").count() == 1
    rejected_df = loaded.read(REFUSED_FILES).select("file_name", "missing_column")
    assert_same_rows(rejected_df, [("short", "discount"), ("own price", None)])


def test_corrupt_table_raises_instead_of_rejecting_input_files(
    spark, loaded, landing, tmp_path
):
    for file in (tmp_path / "loaded" / SILVER_PRODUCTS.name).rglob("*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_text("made up for the test")
    arrivals_df = create_df(
        spark, list(enumerate(landing.names())), schemas.FILE_ARRIVALS
    )
    with pytest.raises(Exception, match=SILVER_PRODUCTS.name):
        notices.load_notified_files(loaded, landing, arrivals_df)


def test_compaction_skips_large_files(spark, loaded):
    def append_and_list_files(n_sales):
        sales_df = create_df(
            spark, [(i, *SALE[1:]) for i in range(n_sales)], schemas.SALES
        )
        incremental.append_sales(loaded, sales_df)
        return set(loaded.open(SILVER_SALES).read(["2024-03-08"]).inputFiles())

    large_files = append_and_list_files(20_000)
    append_and_list_files(1)
    gold.refresh_sales_daily(loaded)
    append_and_list_files(2)
    assert compact(loaded, SILVER_SALES, target_bytes=40_000) == 1
    files = append_and_list_files(0)
    assert large_files < files and len(files - large_files) == 1
    row = (
        gold.refresh_sales_daily(loaded)
        .read()
        .where(f"{SALE_DATE_COL} = '2024-03-08'")
        .first()
    )
    assert row.units_sold == 2 * 20_003


@pytest.mark.parametrize("rows_per_file", [10, 1_100_000], ids=["tiny", "above_8_mb"])
def test_compaction_merges_partition_files_from_single_write(
    spark, lake, rows_per_file
):
    spec = TableSpec("things", "day", rebalance=False)
    df = spark.range(4 * rows_per_file, numPartitions=4)
    table = lake.open(spec).replace(
        df.selectExpr("xxhash64(id) id", "DATE '2024-03-08' day")
    )
    assert len(table.read().inputFiles()) == 4
    assert compact(lake, spec) == 1
    assert (len(lake.read(spec).inputFiles()), lake.read(spec).count()) == (
        1,
        4 * rows_per_file,
    )


def test_small_load_applies_bloom_filter_to_inventory_before_shuffle(
    spark, loaded, landing
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", 1
    )
    sales_df = Landing(session, landing.folder.uri).read(landing.names())
    priced_df = incremental.price_new_sales(Lakehouse(session, loaded.root), sales_df)
    assert re.search(
        r"Filter .*inventory_date.*might_contain", get_physical_plan(priced_df)
    )


def test_camel_case_option_exposes_source_style_column_names(
    spark, raw, tmp_path, odd_dir
):
    load_history(
        raw, Lakehouse(spark, tmp_path / "lake", "export_spelling", camel_case=True)
    )
    daily_df = spark.sql("SELECT * FROM export_spelling.gold_sales_daily")
    assert daily_df.columns == [
        "SalesDateOnly",
        "DailyRevenue",
        "UnitsSold",
        "AverageSellingPrice",
    ]
    assert_same_rows(daily_df, expected_rows(odd_dir, "plans", "gold_sales_daily"))
    assert "ProductID" in spark.table("export_spelling.gold_inventory_risk").columns


def test_compaction_preserves_daily_sales_totals(spark, odd_dir):
    select_list = "sales_date_only, count(*), sum(quantity), sum(total_sale_amount), 1"
    expected = run_sql(odd_dir, f"SELECT {select_list} FROM loaded GROUP BY 1")
    assert_same_rows(queries.silver_compaction(spark, odd_dir), expected)
