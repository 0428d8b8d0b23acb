"""Streaming jobs that track current stock levels and detect stock depletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.functions.pricing import dynamic_price, risk_status
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.plans.cleaning import (
    get_latest_snapshots,
    get_snapshots,
    filter_timestamped_sales,
)
from tillhouse.plans.enrichment import with_stock
from tillhouse.plans.incremental import read_stock_for_sales
from tillhouse.session import materialize
from tillhouse.sources.lakehouse import SILVER_INVENTORY, SILVER_PRODUCTS, Lakehouse
from tillhouse.sources.schemas import COUNT_ORDER, INVENTORY_UPDATES, STOCK_LEVELS
from tillhouse.sources.tables import Table, TableSpec, no_rows
from tillhouse.streaming.runner import MicroBatch, start_stream

STOCK_BUCKETS = 32

CURRENT_STOCK = TableSpec(
    "current_stock",
    "bucket",
    lambda: F.pmod(F.hash("product_id"), F.lit(STOCK_BUCKETS)),
)
UNITS_BY_DAY = TableSpec("live_units_by_day", SALE_DATE_COL)
UNITS_BY_SECOND = TableSpec("live_units_by_second", SALE_DATE_COL)
DEPLETION_ALERTS = TableSpec("depletion_alerts", SALE_DATE_COL)

# Order by date first, so a correction to an earlier day never overrides a later day. Opening counts
# have a null timestamp, so any update on the same day takes precedence.
_COUNT_PRECEDENCE = ["snapshot_date", *COUNT_ORDER]
_COUNT_COLUMNS = ["product_id", "snapshot_date", *STOCK_LEVELS, *COUNT_ORDER]

_PRODUCT_DAY_KEYS = ["product_id", SALE_DATE_COL]
_DEPLETION_COLUMNS = ["depleted_at", "units_at_depletion"]
_DAILY_TOTALS_SCHEMA = (
    f"product_id long, {SALE_DATE_COL} date, opening_stock long, depleted_at timestamp_ntz,"
    " units_at_depletion long, units_sold long, last_sale_at timestamp_ntz"
)


def _with_risk_and_price(lake: Lakehouse, counts: DataFrame) -> DataFrame:
    prices_df = lake.read(SILVER_PRODUCTS).select("product_id", "base_price")
    return (
        counts.join(prices_df, "product_id", "left")
        .withColumns(
            {"risk_status": risk_status(), "dynamic_unit_price": dynamic_price()}
        )
        .drop("base_price")
    )


def stream_current_stock(
    lake: Lakehouse, counts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each product's current stock, risk and price, seeded from the silver inventory.

    Each batch upserts the latest of the stored and incoming counts per product, so replays are
    idempotent. Only the buckets containing the batch's products are rewritten.
    """
    table = lake.open(CURRENT_STOCK)
    if not table.exists:
        null_update_cols = {
            key: F.lit(None).cast(INVENTORY_UPDATES[key].dataType)
            for key in COUNT_ORDER
        }
        opening_stock_df = get_latest_snapshots(
            lake.read(SILVER_INVENTORY)
        ).withColumns(null_update_cols)
        table.replace(_with_risk_and_price(lake, opening_stock_df))

    def upsert_batch(batch: MicroBatch) -> None:
        stock_table = lake.open(CURRENT_STOCK)
        product_ids_df = batch.rows.select("product_id").distinct()
        affected_buckets_df = stock_table.read(
            stock_table.partitions_of(product_ids_df)
        )
        existing_df = affected_buckets_df.join(
            product_ids_df, "product_id", "left_semi"
        ).select(*_COUNT_COLUMNS)
        latest_df = get_latest_per_key(
            existing_df.unionByName(batch.rows), ["product_id"], _COUNT_PRECEDENCE
        )
        stock_table.upsert(_with_risk_and_price(lake, latest_df), product_ids_df)

    snapshots_df = get_snapshots(counts).select(*_COUNT_COLUMNS)
    return start_stream(lake, CURRENT_STOCK, snapshots_df, upsert_batch, every)


def _find_depletions(per_second_df: DataFrame) -> DataFrame:
    # The default RANGE frame of an ordered window includes all rows with the same timestamp.
    cumulative_units = F.sum("units").over(
        Window.partitionBy(*_PRODUCT_DAY_KEYS).orderBy("sale_time")
    )
    is_depleted = F.col("so_far") >= F.col("opening_stock")
    first_depletion = F.min(F.struct("sale_time", "so_far")).alias("moment")
    running_totals_df = per_second_df.withColumn("so_far", cumulative_units)
    return (
        running_totals_df.where(is_depleted)
        .groupBy(*_PRODUCT_DAY_KEYS)
        .agg(first_depletion)
    )


def _update_daily_totals(existing_df: DataFrame, new_units_df: DataFrame) -> DataFrame:
    """Return updated totals for the products and days in `new_units_df`.

    `may_move` flags the rows whose depletion time must be recomputed.
    """
    batch_totals_df = new_units_df.groupBy(*_PRODUCT_DAY_KEYS).agg(
        F.max("opening_stock").alias("stock"),
        F.sum("units").alias("units"),
        F.min("sale_time").alias("first"),
        F.max("sale_time").alias("last"),
    )
    total_units = F.zeroifnull("units_sold") + F.col("units")
    stock_changed = F.col("stock") != F.col("opening_stock")
    depletion_unchanged = (
        (F.col("first") > F.col("depleted_at")) & ~stock_changed
    ).eqNullSafe(True)
    # Earlier sales can be collapsed into one row unless a sale is late or the opening stock changed.
    needs_history = (
        (F.col("first") < F.col("last_sale_at")) | stock_changed
    ).eqNullSafe(True)
    prior_total = F.struct(
        F.col("last_sale_at").alias("sale_time"), F.col("units_sold").alias("units")
    )
    return batch_totals_df.join(existing_df, _PRODUCT_DAY_KEYS, "left").select(
        *_PRODUCT_DAY_KEYS,
        F.col("stock").alias("opening_stock"),
        *(
            F.when(depletion_unchanged, F.col(name)).alias(name)
            for name in _DEPLETION_COLUMNS
        ),
        total_units.alias("units_sold"),
        F.greatest("last", "last_sale_at").alias("last_sale_at"),
        ((total_units >= F.col("stock")) & ~depletion_unchanged).alias("may_move"),
        needs_history.alias("needs_seconds"),
        prior_total.alias("earlier"),
    )


def _with_depletion_times(
    totals_df: DataFrame, new_units_df: DataFrame, per_second_table: Table
) -> DataFrame:
    """Return the daily totals with depletion times recomputed where they may have changed."""
    recompute_df = totals_df.where("may_move")
    timeline_cols = [*_PRODUCT_DAY_KEYS, "sale_time", "units"]
    prior_totals_df = recompute_df.where(~F.col("needs_seconds")).select(
        *_PRODUCT_DAY_KEYS, "earlier.*"
    )
    timeline_df = new_units_df.select(*timeline_cols).unionByName(
        prior_totals_df.dropna()
    )
    if per_second_table.exists:
        needs_history_df = recompute_df.where("needs_seconds")
        history_df = per_second_table.read(
            per_second_table.partitions_of(needs_history_df)
        ).join(needs_history_df, _PRODUCT_DAY_KEYS, "semi")
        timeline_df = timeline_df.unionByName(history_df.select(*timeline_cols))
    depletions_df = _find_depletions(
        timeline_df.join(
            recompute_df.select(*_PRODUCT_DAY_KEYS, "opening_stock"), _PRODUCT_DAY_KEYS
        )
    )
    depletion_exprs = {
        "depleted_at": F.coalesce("moment.sale_time", "depleted_at"),
        "units_at_depletion": F.coalesce("moment.so_far", "units_at_depletion"),
    }
    return totals_df.join(depletions_df, _PRODUCT_DAY_KEYS, "left").withColumns(
        depletion_exprs
    )


def stream_depletion_alerts(
    lake: Lakehouse, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write an alert once a day's sales reach a product's opening stock, and keep it up to date.

    Each batch updates a running total per product and day. Per-second units are also stored, but
    are only read when a late sale or revised opening stock may change the depletion time.
    """
    schema = StructType.fromDDL(_DAILY_TOTALS_SCHEMA)

    def update_alerts(txn: Lakehouse, batch: MicroBatch) -> None:
        units_df = batch.rows.groupBy(*_PRODUCT_DAY_KEYS, "sale_time").agg(
            F.sum("quantity").alias("units")
        )
        in_stock_df = with_stock(
            units_df, read_stock_for_sales(lake, batch.rows)
        ).where(F.col("stock_level") > 0)
        per_second_df = in_stock_df.select(
            *units_df.columns, F.col("stock_level").alias("opening_stock")
        )
        new_units_df = txn.open(UNITS_BY_SECOND).append(per_second_df).staged_rows()

        totals_table = txn.open(UNITS_BY_DAY)
        affected_days = totals_table.partitions_of(new_units_df)
        existing_df = (
            totals_table.read(affected_days)
            if totals_table.exists
            else no_rows(lake.spark, schema)
        )
        totals_df = materialize(_update_daily_totals(existing_df, new_units_df))
        updates_df = _with_depletion_times(
            totals_df, new_units_df, lake.open(UNITS_BY_SECOND)
        ).to(schema)
        merged_df = existing_df.join(totals_df, _PRODUCT_DAY_KEYS, "anti").unionByName(
            updates_df
        )
        staged_df = totals_table.replace_partitions(
            merged_df, affected_days, batch.note
        ).staged_rows()
        alerts_df = staged_df.where(F.col("depleted_at").isNotNull()).drop(
            "last_sale_at"
        )
        txn.open(DEPLETION_ALERTS).replace_partitions(alerts_df, affected_days)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(lake.open(UNITS_BY_DAY)):
            with lake.together() as txn:
                update_alerts(txn, batch)

    positive_sales_df = filter_timestamped_sales(
        sales.where(F.col("quantity") > 0)
    ).select(*_PRODUCT_DAY_KEYS, "sale_time", "quantity")
    return start_stream(
        lake,
        DEPLETION_ALERTS,
        positive_sales_df,
        process_batch,
        every,
        appends_to=[UNITS_BY_SECOND],
    )
