"""Audits of duplicate sale ids and the impact of re-sent sales on daily metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SALE_DATE_COL
from tillhouse.plans.cleaning import filter_valid_sales
from tillhouse.plans.enrichment import enrich
from tillhouse.quality.rejects import date_rejection_reason
from tillhouse.session import materialize
from tillhouse.sources.schemas import SALE_COLUMNS


def find_duplicate_ids(all_sales: DataFrame) -> DataFrame:
    """Classify each duplicate id as 'resent' (same sale), 'reused' (different sales) or 'both'.

    Most ids are unique. A first pass over the id column alone filters those out, so that the
    distinct counts only run on duplicates.
    """
    duplicate_ids = (
        all_sales.groupBy("sales_id").count().where(F.col("count") > 1).drop("count")
    )
    kind = (
        F.when(F.col("n_versions") == 1, "resent")
        .when(F.col("n_versions") == F.col("n_rows"), "reused")
        .otherwise("both")
    )
    # Wrapping in a struct makes count_distinct include nulls, so the history counts as one file.
    return (
        all_sales.join(materialize(duplicate_ids), "sales_id", "left_semi")
        .groupBy("sales_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct(*SALE_COLUMNS)).alias("n_versions"),
            F.count_distinct(F.struct("file_name")).alias("n_files"),
        )
        .withColumn("kind", kind)
    )


def duplicate_sales_by_day(
    all_sales: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return the daily count, units and revenue of duplicate sales that reach silver.

    The first occurrence of each sale is excluded. The loads do not deduplicate, so these are the
    amounts by which daily gold is overstated. Only the duplicated sales are priced.
    """
    n_duplicates = F.col("n_resent")
    duplicates = (
        all_sales.where(date_rejection_reason().isNull())
        .groupBy(*SALE_COLUMNS)
        .agg((F.count("*") - 1).alias("n_resent"))
        .where(n_duplicates > 0)
    )
    return (
        enrich(filter_valid_sales(duplicates), products, inventory)
        .groupBy(SALE_DATE_COL)
        .agg(
            F.sum(n_duplicates).alias("n_resent"),
            F.sum(n_duplicates * F.col("quantity")).alias("units"),
            F.sum(n_duplicates * F.col("total_sale_amount")).alias("revenue"),
        )
    )
