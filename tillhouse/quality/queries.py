"""Data quality queries that run on a raw data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.gold import refresh_sales_daily
from tillhouse.plans.scratch import lake_with_live_sales
from tillhouse.plans.shop import RawShop
from tillhouse.quality import (
    id_reuse,
    live_feed,
    plausibility,
    profile,
    reconciliation,
    rejects,
)
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.raw import RawData
from tillhouse.sources.schemas import HISTORY


def dq_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that each cleaning rule drops or repairs."""
    raw = RawData(spark, data_dir)
    return rejects.count_rule_violations(raw.sales, raw.products, raw.inventory)


def sales_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical and live sales whose product or customer does not exist."""
    raw = RawData(spark, data_dir)
    return rejects.find_orphaned_sales(raw.all_sales, raw.products, raw.customers)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every sale that the loads reject, with the rejection reason."""
    raw = RawData(spark, data_dir)
    return rejects.quarantine_sales(
        Lakehouse.scratch(spark), raw.all_sales, raw.products
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical and live sales, then reconcile each day from raw to gold."""
    raw = RawData(spark, data_dir)
    lake = lake_with_live_sales(raw)
    refresh_sales_daily(lake)
    return reconciliation.reconcile_layers(lake, raw.all_sales)


def sales_id_reuse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale ids, distinguishing re-sent sales from different sales sharing an id."""
    return id_reuse.find_duplicate_ids(RawData(spark, data_dir).all_sales)


def resent_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much re-sent rows overstate the daily sales, units and revenue in gold."""
    raw = RawData(spark, data_dir)
    return id_reuse.duplicate_sales_by_day(raw.all_sales, raw.products, raw.inventory)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the five raw files: missing and distinct counts, range and length."""
    raw = RawData(spark, data_dir)
    return profile.profile_columns(
        {f"raw_{dataset}": getattr(raw, dataset) for dataset in HISTORY}
    )


def live_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival gap, invalid dates, duplicate rows and late sales for each live file."""
    raw = RawData(spark, data_dir)
    return live_feed.feed_health(raw.live_sales, raw.file_arrivals)


def live_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each live day's drift from the history in quantity, discount and category."""
    raw = RawData(spark, data_dir)
    return live_feed.feed_drift(raw.live_sales, raw.sales, raw.products)


def late_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days late each day's live sales arrive, to show when its metrics are final."""
    raw = RawData(spark, data_dir)
    return live_feed.arrival_delays(raw.live_sales, raw.file_arrivals)


def suspect_sale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily impact of implausible quantities and discounts that pass cleaning."""
    return plausibility.summarize_implausible_sales(
        RawShop(spark, data_dir).all_priced_sales
    )


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category, segment and country spelling variants, each with its most common spelling."""
    raw = RawData(spark, data_dir)
    return plausibility.find_spelling_variants(
        {"category": raw.products, "segment": raw.customers, "country": raw.suppliers}
    )


def stock_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how later counts changed each day's stock records, price tiers and risk statuses."""
    raw = RawData(spark, data_dir)
    return plausibility.summarize_stock_corrections(
        raw.inventory, raw.inventory_updates
    )
