"""End-to-end historical load, from raw files to the gold layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.bronze import load_bronze
from tillhouse.plans.gold import refresh_gold
from tillhouse.plans.silver import build_silver
from tillhouse.quality.rejects import quarantine_history
from tillhouse.session import run_concurrently
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.raw import RawData
from tillhouse.sources.schemas import normalize_column_names

# Table name -> (units column, revenue column).
_CONTROL_COLUMNS = {
    "bronze_sales": ("quantity", None),
    "bronze_products": (None, None),
    "bronze_customers": (None, None),
    "bronze_suppliers": (None, None),
    "bronze_inventory": ("stock_level", None),
    "silver_sales_enriched": ("quantity", "total_sale_amount"),
    "silver_products": (None, None),
    "silver_inventory": ("stock_level", None),
    "gold_sales_daily": ("units_sold", "daily_revenue"),
    "gold_inventory_risk": ("stock_level", None),
}


def load_history(raw: RawData, lake: Lakehouse) -> None:
    """Build bronze, silver and gold, each from the stored upstream layer.

    A failure in any layer aborts the load. Every table is overwritten, so reruns are safe.
    This also resets incremental state: previously loaded sales files, stock counts and catalog
    changes are treated as unprocessed afterwards. Rejected sales are quarantined.
    """
    load_bronze(raw, lake)
    build_silver(lake)
    run_concurrently(
        lake.spark, lambda: refresh_gold(lake), lambda: quarantine_history(lake)
    )


def control_totals(lake: Lakehouse) -> DataFrame:
    """Return row counts, units and revenue of the ten stored tables to reconcile the layers."""

    def aggregate_table(
        table_name: str, units_col: str | None, revenue_col: str | None
    ) -> DataFrame:
        return normalize_column_names(lake.read(table_name)).agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("n_rows"),
            (F.sum(units_col) if units_col else F.lit(None))
            .cast("long")
            .alias("units"),
            (F.sum(revenue_col) if revenue_col else F.lit(None))
            .cast("double")
            .alias("revenue"),
        )

    table_totals = (
        aggregate_table(table_name, *columns)
        for table_name, columns in _CONTROL_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, table_totals)
