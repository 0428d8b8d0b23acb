"""Correct stored sales for late-arriving stock counts and catalog prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL, parse_sale_date
from tillhouse.functions.pricing import price_factor
from tillhouse.operators.joins import KeyBloomFilter
from tillhouse.plans.cleaning import get_snapshots
from tillhouse.plans.enrichment import with_price
from tillhouse.plans.gold import refresh_sales_daily
from tillhouse.plans.incremental import price_new_sales
from tillhouse.plans.merges import upsert_stock_counts
from tillhouse.plans.silver import write_sales
from tillhouse.quality.rejects import sale_source
from tillhouse.session import materialize
from tillhouse.sources.lakehouse import (
    SALES_QUARANTINE,
    SILVER_PRODUCTS,
    SILVER_SALES,
    Lakehouse,
)
from tillhouse.sources.schemas import STOCK_LEVELS
from tillhouse.sources.tables import skip_write_sort

_STOCK_COLUMNS = ["inventory_date", *STOCK_LEVELS]


def _apply_stock_counts(sales: DataFrame, stock_updates: DataFrame) -> DataFrame:
    """Reprice silver sales with any matching stock count, retaining the old prices for comparison."""
    existing_stock = F.struct(*_STOCK_COLUMNS)
    audit_cols = {
        "recounted": F.col("counted") != existing_stock,
        "old_factor": price_factor(),
        "old_unit_price": F.col("dynamic_unit_price"),
        "old_amount": F.col("total_sale_amount"),
    }
    stock_cols = {
        name: F.coalesce("counted", existing_stock)[name] for name in _STOCK_COLUMNS
    }
    joined = sales.join(stock_updates, ["product_id", SALE_DATE_COL], "left")
    return with_price(joined.withColumns(audit_cols).withColumns(stock_cols))


def _select_corrected_sales(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("counted").isNotNull() & F.col("recounted")).select(
        "sales_id",
        "product_id",
        SALE_DATE_COL,
        "quantity",
        *STOCK_LEVELS,
        "old_unit_price",
        F.col("dynamic_unit_price").alias("new_unit_price"),
        "old_amount",
        F.col("total_sale_amount").alias("new_amount"),
        (F.col("old_factor") != price_factor()).alias("moved"),
    )


def reprice_sales(lake: Lakehouse, counts: DataFrame) -> DataFrame:
    """Reprice stored sales affected by new stock counts and restate their dates in gold.

    Only the date partitions covered by the counts are read, and only those with a changed sale are
    rewritten, so a rerun writes no sales. Sales without a count bypass the join and are copied
    unchanged. Returns the sales whose price tier changed.
    """
    silver = lake.open(SILVER_SALES)
    id_type = silver.schema["product_id"].dataType
    with lake.together() as txn:
        stock_updates = get_snapshots(
            upsert_stock_counts(txn, counts), SALE_DATE_COL
        ).select(
            "product_id", SALE_DATE_COL, F.struct(*_STOCK_COLUMNS).alias("counted")
        )
        bloom_filter = KeyBloomFilter(
            stock_updates.select(F.col("product_id").cast(id_type), SALE_DATE_COL)
        )
        candidates, _ = bloom_filter.split(
            silver.read(silver.partitions_of(stock_updates))
        )
        repriced = materialize(_apply_stock_counts(candidates, stock_updates))
        changed = _select_corrected_sales(repriced)
        if stale_partitions := silver.partitions_of(changed):
            _, unmatched = bloom_filter.split(silver.read(stale_partitions))
            corrected = repriced.where(
                F.col(SALE_DATE_COL).cast("string").isin(stale_partitions)
            ).to(silver.schema)
            replacement_rows = skip_write_sort(
                unmatched.union(corrected.hint("rebalance", SALE_DATE_COL))
            )
            write_sales(
                txn, replacement_rows, replacing=stale_partitions, gathered=True
            )
    refresh_sales_daily(lake)
    return changed.where("moved").drop("moved")


def recover_quarantined_sales(lake: Lakehouse) -> DataFrame:
    """Move quarantined sales with a valid date and a now-priced product to silver and gold.

    This operation is idempotent. Returns the appended rows with a `source` column of 'history'
    or 'live'.
    """
    priced_products = lake.read(SILVER_PRODUCTS).select(
        "product_id", F.lit(True).alias("_priced")
    )
    quarantined = lake.read(SALES_QUARANTINE).join(
        priced_products, "product_id", "left"
    )
    is_recoverable = F.col("_priced").isNotNull() & parse_sale_date().isNotNull()
    with_source = quarantined.where(is_recoverable).withColumn("_source", sale_source())
    recoverable = materialize(with_source.drop("_priced", "file_name", "reason"))
    recovered = price_new_sales(lake, recoverable)
    if not recoverable.isEmpty():
        with lake.together() as txn:
            write_sales(txn, recovered.drop("_source"))
            quarantine = txn.open(SALES_QUARANTINE)
            quarantine.replace(
                quarantined.where(~is_recoverable).to(quarantine.schema),
                quarantine.notes,
            )
    if lake.open(SILVER_SALES).exists:
        refresh_sales_daily(lake)
    return recovered.withColumnRenamed("_source", "source")
