"""Temporary lakehouses seeded from a raw data directory, for queries that need persisted tables."""

from __future__ import annotations

from tillhouse.plans.cleaning import filter_dated_sales
from tillhouse.plans.silver import publish_price_inputs, publish_silver
from tillhouse.session import run_concurrently
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.landing import Landing, unpack_archive
from tillhouse.sources.raw import RawData
from tillhouse.sources.schemas import SALE_COLUMNS


def lake_with_price_inputs(raw: RawData) -> Lakehouse:
    """Create a lakehouse with silver products and inventory, but no sales."""
    lake = Lakehouse.scratch(raw.spark)
    publish_price_inputs(lake, raw.products, raw.inventory)
    return lake


def lake_with_history(raw: RawData) -> Lakehouse:
    """Create a lakehouse with the historical data loaded into silver."""
    lake = Lakehouse.scratch(raw.spark)
    publish_silver(lake, raw.sales, raw.products, raw.inventory)
    return lake


def lake_with_live_sales(raw: RawData) -> Lakehouse:
    """Create a lakehouse and backfill silver with the historical data and all live sales."""
    lake = Lakehouse.scratch(raw.spark)
    live_sales = filter_dated_sales(raw.live_sales).select(*SALE_COLUMNS)
    publish_silver(lake, raw.sales.unionByName(live_sales), raw.products, raw.inventory)
    return lake


def history_and_landed_files(
    raw: RawData, optional_column: str | None = None
) -> tuple[Lakehouse, Landing]:
    """Create a lakehouse with historical data and a landing zone of pending live sales files."""
    lake, landing = run_concurrently(
        raw.spark,
        lambda: lake_with_history(raw),
        lambda: unpack_archive(raw.live_sales, optional_column),
    )
    return lake, landing


def price_inputs_and_landed_files(raw: RawData) -> tuple[Lakehouse, Landing]:
    """Create a lakehouse with only price inputs and a landing zone of pending live sales files."""
    lake, landing = run_concurrently(
        raw.spark,
        lambda: lake_with_price_inputs(raw),
        lambda: unpack_archive(raw.live_sales),
    )
    return lake, landing
