"""Audits of orphaned sales and of the rows that the cleaning rules drop or repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import CORRUPT_DATE, parse_sale_date
from tillhouse.functions.pricing import is_priced
from tillhouse.plans.bronze import read_bronze
from tillhouse.sources.lakehouse import SALES_QUARANTINE, Lakehouse
from tillhouse.sources.schemas import SALE_COLUMNS

_DATE_ERRORS = ("null_date", "sentinel_date", "malformed_date")


def _date_error() -> Column:
    return (
        F.when(F.col("sales_date").isNull(), "null_date")
        .when(F.col("sales_date") == CORRUPT_DATE, "sentinel_date")
        .when(parse_sale_date().isNull(), "malformed_date")
    )


def date_rejection_reason() -> Column:
    """Return why a sale's date is rejected, or null. The historical load keeps malformed dates."""
    should_reject = F.col("file_name").isNotNull() | (_date_error() != "malformed_date")
    return F.when(should_reject, _date_error())


def sale_source() -> Column:
    """Return 'history' if the sale's `file_name` is null, otherwise 'live'."""
    return F.when(F.col("file_name").isNull(), "history").otherwise("live")


def count_rule_violations(
    sales: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Count the rows that violate each of the five cleaning rules, scanning each input once."""

    def count_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
        counts = df.agg(
            *(
                F.count_if(is_violated).alias(rule)
                for rule, is_violated in rules.items()
            )
        )
        return counts.unpivot([], list(rules), "rule", "n_rows")

    return (
        count_violations(products, {"missing_base_price": ~is_priced()})
        .unionByName(
            count_violations(inventory, {"negative_stock": F.col("stock_level") < 0})
        )
        .unionByName(
            count_violations(
                sales, {error: _date_error() == error for error in _DATE_ERRORS}
            )
        )
    )


def find_rejected_sales(all_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return every sale that does not reach silver, with the first `reason` that applies.

    `all_sales` must have a `file_name` column, which is null for historical sales.
    """
    catalog = products.select("product_id", is_priced().alias("priced"))
    product_error = F.when(F.col("priced").isNull(), "unknown_product").when(
        ~F.col("priced"), "missing_base_price"
    )
    return (
        all_sales.join(catalog, "product_id", "left")
        .withColumn("reason", F.coalesce(date_rejection_reason(), product_error))
        .where(F.col("reason").isNotNull())
        .select(*SALE_COLUMNS, "file_name", "reason")
    )


def quarantine_sales(
    lake: Lakehouse, all_sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Overwrite the quarantine table with the result of `find_rejected_sales` and return it."""
    return (
        lake.open(SALES_QUARANTINE)
        .replace(find_rejected_sales(all_sales, products))
        .read()
    )


def live_rejection_reason(has_price: Column) -> Column:
    """Return why an incremental load rejects a sale, or null.

    The load only sees active products, so `no_price` covers unknown, unpriced and withdrawn ones.
    """
    return F.coalesce(_date_error(), F.when(~has_price, "no_price"))


def quarantine_history(lake: Lakehouse) -> DataFrame:
    """Idempotently append rejected historical sales to the quarantine and return the full table."""
    quarantine = lake.open(SALES_QUARANTINE)
    if not quarantine.notes.get("has_history"):
        sales = read_bronze(lake, "sales").withColumn(
            "file_name", F.lit(None).cast("string")
        )
        rejected = find_rejected_sales(sales, read_bronze(lake, "products"))
        quarantine.append(rejected, {"has_history": True})
    return quarantine.read()


def find_orphaned_sales(
    all_sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per sale for each product or customer foreign key that is null or unmatched."""
    sales = all_sales.select(*SALE_COLUMNS, sale_source().alias("source"))

    def find_orphans(entity: str, dimension: DataFrame) -> DataFrame:
        orphans = sales.join(dimension, f"{entity}_id", "left_anti")
        return orphans.select(*sales.columns, F.lit(entity).alias("missing"))

    return find_orphans("product", products).unionByName(
        find_orphans("customer", customers)
    )
