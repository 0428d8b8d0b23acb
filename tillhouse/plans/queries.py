"""Load jobs that each read a raw data directory into a new lakehouse in the shared directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.plans import (
    bronze,
    cleaning,
    compaction,
    corrections,
    enrichment,
    gold,
    history,
    incremental,
    merges,
    notices,
    replay,
    silver,
)
from tillhouse.plans.scratch import (
    history_and_landed_files,
    lake_with_history,
    lake_with_live_sales,
    lake_with_price_inputs,
    price_inputs_and_landed_files,
)
from tillhouse.quality.reconciliation import (
    published_gold_totals,
    compare_silver_to_gold,
)
from tillhouse.quality.rejects import quarantine_sales
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.lakehouse import BRONZE, DAILY_TOTALS, SILVER_SALES, Lakehouse
from tillhouse.sources.landing import LANDED_AT
from tillhouse.sources.raw import RawData
from tillhouse.sources.schemas import (
    LIVE_SALES,
    SALE_COLUMNS,
    STOCK_LEVELS,
    evolve_schema,
)


def _load_bronze_table(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    bronze.load_bronze(RawData(spark, data_dir), lake, [dataset])
    return lake.read(BRONZE[dataset])


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest historical sales into bronze and return the table."""
    return _load_bronze_table(spark, data_dir, "sales")


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the product catalog into bronze and return the table."""
    return _load_bronze_table(spark, data_dir, "products")


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer accounts into bronze and return the table."""
    return _load_bronze_table(spark, data_dir, "customers")


def bronze_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest suppliers into bronze and return the table."""
    return _load_bronze_table(spark, data_dir, "suppliers")


def bronze_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest inventory records into bronze and return the table."""
    return _load_bronze_table(spark, data_dir, "inventory")


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the five raw files into bronze and return row and null counts per column."""
    lake = Lakehouse.scratch(spark, in_catalog=True)
    bronze.load_bronze(RawData(spark, data_dir), lake)
    return bronze.bronze_null_counts(lake)


def sales_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that pass the historical load's date validation, with the date if parseable."""
    return cleaning.filter_valid_sales(RawData(spark, data_dir).sales)


def sales_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live sales that pass the incremental load's date validation, with the parsed date."""
    return cleaning.filter_dated_sales(RawData(spark, data_dir).live_sales)


def sales_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales of priced products, enriched with product attributes."""
    raw = RawData(spark, data_dir)
    return enrichment.with_product(cleaning.filter_valid_sales(raw.sales), raw.products)


def sales_with_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join valid sales, priced or not, to their same-day inventory record."""
    raw = RawData(spark, data_dir)
    return enrichment.with_stock(cleaning.filter_valid_sales(raw.sales), raw.inventory)


def silver_sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver sales directly from the raw files to preview a load without writing it."""
    raw = RawData(spark, data_dir)
    return enrichment.enrich(
        cleaning.filter_valid_sales(raw.sales), raw.products, raw.inventory
    )


def dynamic_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's unit price with the base price and stock levels used to compute it."""
    return silver_sales_enriched(spark, data_dir).select(
        "sales_id",
        "product_id",
        SALE_DATE_COL,
        "base_price",
        *STOCK_LEVELS,
        "dynamic_unit_price",
    )


def total_sale_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's amount with the quantity, unit price and discount used to compute it."""
    return silver_sales_enriched(spark, data_dir).select(
        "sales_id", "quantity", "dynamic_unit_price", "discount", "total_sale_amount"
    )


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the products that have a price."""
    products = RawData(spark, data_dir).products
    return silver.publish_products(Lakehouse.scratch(spark), products).read()


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the inventory records, with negative stock clamped to zero."""
    inventory = RawData(spark, data_dir).inventory
    return silver.publish_inventory(Lakehouse.scratch(spark), inventory).read()


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer from bronze and return the sales, priced from same-day inventory."""
    lake = Lakehouse.scratch(spark)
    bronze.load_bronze(
        RawData(spark, data_dir), lake, ["sales", "products", "inventory"]
    )
    silver.build_silver(lake)
    return lake.read(SILVER_SALES)


def gold_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return revenue, units and average price per day, newest day first."""
    raw = RawData(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    silver.publish_sales(lake, raw.sales, raw.products, raw.inventory)
    gold.refresh_sales_daily(lake)
    return gold.read_sales_daily(lake)


def gold_inventory_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the risk label for each inventory record."""
    lake = Lakehouse.scratch(spark)
    silver.publish_inventory(lake, RawData(spark, data_dir).inventory)
    return gold.refresh_inventory_risk(lake).read()


def roundtrip_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the inventory and risk tables twice, then read the risk table via the catalog."""
    raw = RawData(spark, data_dir)
    lake = Lakehouse.scratch(spark, in_catalog=True)
    for _ in range(2):
        silver.publish_inventory(lake, raw.inventory)
        risk_table = gold.refresh_inventory_risk(lake)
    return spark.table(f"{lake.database}.{risk_table.spec.name}")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full historical load and return control totals for its ten tables."""
    lake = Lakehouse.scratch(spark, in_catalog=True)
    history.load_history(RawData(spark, data_dir), lake)
    return history.control_totals(lake)


def incremental_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced rows that the landed files would add to silver, without appending them."""
    lake, landing = price_inputs_and_landed_files(RawData(spark, data_dir))
    return incremental.price_new_sales(
        lake, landing.read(landing.names()).drop(LANDED_AT)
    )


def _history_with_live_sales_appended(raw: RawData) -> Lakehouse:
    lake = lake_with_history(raw)
    incremental.append_sales(lake, raw.live_sales.select(*SALE_COLUMNS))
    return lake


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append live sales to the history without file tracking and return the silver table."""
    return _history_with_live_sales_appended(RawData(spark, data_dir)).read(
        SILVER_SALES
    )


def gold_after_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append live sales, then rebuild daily gold from the full silver table and return it."""
    lake = _history_with_live_sales_appended(RawData(spark, data_dir))
    gold.refresh_sales_daily(lake, rebuild=True)
    return gold.read_sales_daily(lake)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all live sales files on top of the history and return the full silver table."""
    lake, landing = history_and_landed_files(RawData(spark, data_dir))
    incremental.load_sales_files(lake, landing, landing.names(), new_columns=False)
    return lake.read(SILVER_SALES)


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the history, load all live files, and return the refreshed gold table."""
    lake, landing = history_and_landed_files(RawData(spark, data_dir))
    gold.refresh_sales_daily(lake)
    incremental.load_sales_files(lake, landing, landing.names(), new_columns=False)
    return gold.read_sales_daily(lake)


def gold_touched_days_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all live files and return before and after gold totals for the affected dates."""
    lake, landing = history_and_landed_files(RawData(spark, data_dir))
    gold.refresh_sales_daily(lake)
    totals_before = materialize(lake.read(DAILY_TOTALS))
    incremental.load_sales_files(lake, landing, landing.names(), new_columns=False)
    return gold.restated_days(totals_before, lake)


def incremental_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop a load before the gold refresh, then rerun it on all files.

    Return daily totals from the silver and gold tables, which must reconcile.
    """
    lake, landing = history_and_landed_files(RawData(spark, data_dir))
    gold.refresh_sales_daily(lake)
    incremental.append_files(lake, landing, landing.names())

    reopened_lake = Lakehouse(spark, lake.root)
    incremental.load_sales_files(reopened_lake, landing, landing.names())
    return compare_silver_to_gold(reopened_lake)


def silver_append_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load live files, some with `sales_channel`, and return silver with the evolved schema."""
    lake, landing = history_and_landed_files(RawData(spark, data_dir), "sales_channel")
    incremental.load_sales_files(lake, landing, landing.names())
    silver_sales = lake.read(SILVER_SALES)
    # Keep the output schema stable even if no file contains the new column yet.
    return silver_sales.to(
        evolve_schema(silver_sales.schema, StructType([LIVE_SALES["sales_channel"]]))
    )


def triggered_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each notified file once into an empty silver table and return its load status."""
    raw = RawData(spark, data_dir)
    lake, landing = price_inputs_and_landed_files(raw)
    notices.load_notified_files(lake, landing, raw.file_arrivals)
    return notices.file_load_report(lake, raw.file_arrivals, raw.live_sales)


def silver_merge_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge live sales, deduplicating redelivered records, and return the silver table."""
    raw = RawData(spark, data_dir)
    return merges.merge_new_sales(lake_with_history(raw), raw.live_sales).read()


def inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert inventory updates and return the risk table with each record's upsert action."""
    raw = RawData(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    silver.publish_inventory(lake, raw.inventory)
    risk_table = merges.upsert_inventory(lake, raw.inventory_updates)
    return merges.with_upsert_action(
        risk_table.read(), raw.inventory, raw.inventory_updates
    )


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert product updates and return the silver products with their latest change."""
    raw = RawData(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    silver.publish_products(lake, raw.products)
    merges.upsert_products(lake, raw.product_updates)
    return merges.products_with_last_change(lake)


def silver_reprice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice silver sales from late-arriving inventory; return those whose price tier changed."""
    raw = RawData(spark, data_dir)
    lake = lake_with_live_sales(raw)
    gold.refresh_sales_daily(lake)
    return corrections.reprice_sales(lake, raw.inventory_updates)


def rejected_sales_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply product updates, then append and return quarantined sales that can now be priced."""
    raw = RawData(spark, data_dir)
    lake = lake_with_live_sales(raw)
    run_concurrently(
        spark,
        lambda: quarantine_sales(lake, raw.all_sales, raw.products),
        lambda: gold.refresh_sales_daily(lake),
        lambda: merges.upsert_products(lake, raw.product_updates),
    )
    return corrections.recover_quarantined_sales(lake)


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the live files in batches, compact silver, and return stats per date partition."""
    lake, landing = history_and_landed_files(RawData(spark, data_dir))
    file_names = landing.names()
    for batch in (
        file_names[: len(file_names) // 2],
        file_names[len(file_names) // 2 :],
    ):
        incremental.append_files(lake, landing, batch)
    compaction.compact(lake, SILVER_SALES)
    return compaction.silver_partition_stats(lake)


def gold_reporting_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold totals as external readers see them after the history, sales and stock loads."""
    raw = RawData(spark, data_dir)
    lake, landing = history_and_landed_files(raw)
    stages = {
        "history": lambda: gold.refresh_gold(lake),
        "sales": lambda: incremental.load_sales_files(lake, landing, landing.names()),
        "stock": lambda: merges.upsert_inventory(lake, raw.inventory_updates),
    }
    stage_totals = []
    for stage, run_stage in stages.items():
        run_stage()
        totals = published_gold_totals(spark, lake.root)
        stage_totals.append(
            materialize(totals.select(F.lit(stage).alias("stage"), "*"))
        )
    return reduce(DataFrame.unionByName, stage_totals)


def live_feeds_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load notified files using products and inventory as of arrival; return each row's outcome."""
    raw = RawData(spark, data_dir)
    lake = lake_with_price_inputs(raw)
    feeds = (
        raw.live_sales,
        raw.file_arrivals,
        raw.product_updates,
        raw.inventory_updates,
    )
    replay.replay_feeds(lake, *feeds)
    return replay.row_outcomes(lake)
