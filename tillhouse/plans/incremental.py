"""Incremental, exactly-once loading of newly landed sales files.

Each load atomically commits four writes: accepted rows to silver, their daily totals, rejected rows
to the quarantine, and file names to `loaded_files`. Explicit, notification-driven and streaming
loads all share that load log. Daily gold is refreshed afterwards, so a run can be interrupted at
any point: the next run neither appends a file twice nor leaves gold stale.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import SALE_DATE_COL, parse_sale_date, week_start
from tillhouse.plans.cleaning import filter_dated_sales
from tillhouse.plans.enrichment import enrich, enrich_by_day, extra_columns
from tillhouse.plans.gold import refresh_sales_daily
from tillhouse.plans.silver import write_sales
from tillhouse.quality.rejects import live_rejection_reason
from tillhouse.session import run_concurrently
from tillhouse.sources.lakehouse import (
    LOADED_FILES,
    SALES_QUARANTINE,
    SILVER_INVENTORY,
    SILVER_PRODUCTS,
    SILVER_SALES,
    Lakehouse,
)
from tillhouse.sources.landing import LANDED_AT, Landing, file_names_to_df
from tillhouse.sources.schemas import (
    SALE_COLUMNS,
    SALES,
    SchemaConflictError,
    evolve_schema,
    normalize_column_names,
)
from tillhouse.sources.tables import no_rows

_LOADED_FILES_SCHEMA = "file_name string, rows_in_file long, rows_appended long"
# Below this row count, computing the slice layout costs more than the shuffles it avoids.
_BULK_LOAD_THRESHOLD = 200_000


class RejectedFilesError(SchemaConflictError):
    """Raised when files fail schema validation; `faults` maps each file name to its error."""

    def __init__(self, errors: Mapping[str, SchemaConflictError]) -> None:
        super().__init__(" ".join(f"{name}: {error}" for name, error in errors.items()))
        self.faults = errors


def _day_and_week(day: Column) -> Column:
    return F.struct(day.cast("string"), week_start(day).cast("string"))


def _read_stock_for_days(lake: Lakehouse, days_and_weeks: set[Row]) -> DataFrame:
    stock = lake.open(SILVER_INVENTORY).read({week for _, week in days_and_weeks})
    return stock.where(F.col("inventory_date").isin([day for day, _ in days_and_weeks]))


def read_stock_for_sales(lake: Lakehouse, sales: DataFrame) -> DataFrame:
    """Read the silver inventory records for the parsed sale dates in `sales`."""
    days = (
        sales.select(SALE_DATE_COL)
        .distinct()
        .select(_day_and_week(F.col(SALE_DATE_COL)))
    )
    return _read_stock_for_days(lake, {row[0] for row in days.collect()})


def price_new_sales(lake: Lakehouse, sales: DataFrame) -> DataFrame:
    """Clean new sales and price them using the silver products and inventory tables."""
    dated_sales = filter_dated_sales(sales)
    return enrich(
        dated_sales, lake.read(SILVER_PRODUCTS), read_stock_for_sales(lake, dated_sales)
    )


def append_sales(lake: Lakehouse, sales: DataFrame) -> None:
    """Append sales with no source file. The load is not tracked, so a rerun creates duplicates."""
    write_sales(lake, price_new_sales(lake, sales))


def loaded_files(lake: Lakehouse) -> DataFrame:
    """Return one row per file load into the current silver table, with its row counts."""
    load_log = lake.open(LOADED_FILES)
    return (
        load_log.read()
        if load_log.exists
        else no_rows(lake.spark, StructType.fromDDL(_LOADED_FILES_SCHEMA))
    )


def find_unloaded_files(lake: Lakehouse, files: DataFrame) -> DataFrame:
    """Return the distinct `file_name` values that are not in the load log."""
    return (
        files.select("file_name")
        .join(loaded_files(lake), "file_name", "left_anti")
        .distinct()
    )


def commit_load(
    lake: Lakehouse,
    priced: DataFrame,
    rejected: DataFrame,
    files: DataFrame,
    is_clustered: bool = False,
) -> None:
    """Atomically commit priced rows, rejected rows and the load log entries for their files.

    `rejected` has `file_name` and `reason`, and `files` has `file_name` and `rows_in_file`.
    `is_clustered` indicates that the priced rows are already clustered by date.
    """

    def write_quarantine_and_log(txn: Lakehouse) -> None:
        quarantined = (
            txn.open(SALES_QUARANTINE).append(rejected.hint("rebalance")).staged_rows()
        )
        entries = files.withColumn("rows_appended", F.col("rows_in_file")).unionByName(
            quarantined.select("file_name", F.lit(-1).alias("rows_appended")),
            allowMissingColumns=True,
        )
        sums = (F.sum(name).alias(name) for name in ("rows_in_file", "rows_appended"))
        txn.open(LOADED_FILES).append(entries.groupBy("file_name").agg(*sums))

    with lake.together() as txn:
        run_concurrently(
            lake.spark,
            lambda: write_sales(txn, priced, gathered=is_clustered),
            lambda: write_quarantine_and_log(txn),
        )


def _validate_silver_schema(lake: Lakehouse, schema: StructType) -> StructType:
    silver = lake.open(SILVER_SALES)
    sales = normalize_column_names(no_rows(lake.spark, schema))
    if extra_columns(sales) and silver.exists:
        evolve_schema(silver.schema, sales.schema)
    return schema


def _validate_file_schemas(
    lake: Lakehouse, landing: Landing, file_names: Iterable[str], new_columns: bool
) -> StructType:
    """Validate each file and return the merged schema, raising RejectedFilesError on conflicts."""
    schema, errors = SALES, {}
    for name in file_names:
        try:
            file_schema = landing.columns([name])
            if new_columns:
                schema = _validate_silver_schema(
                    lake, evolve_schema(schema, file_schema)
                )
        except SchemaConflictError as error:
            errors[name] = error
    if errors:
        raise RejectedFilesError(errors)
    return schema


def _resolve_merged_schema(
    lake: Lakehouse, landing: Landing, file_names: Sequence[str]
) -> StructType:
    try:
        return _validate_silver_schema(lake, landing.columns(file_names))
    except SchemaConflictError:
        return _validate_file_schemas(lake, landing, file_names, new_columns=True)


def _collect_file_stats(landing: Landing, sales: DataFrame) -> list[Row]:
    """Collect the row count, sale dates and an all-null column flag per non-empty part file."""
    file_stats = sales.groupBy(LANDED_AT).agg(
        F.count("*").alias("n_rows"),
        F.transform(F.collect_set(parse_sale_date()), _day_and_week).alias("days"),
        (F.least(*map(F.count, SALE_COLUMNS)) == 0).alias("is_suspect"),
    )
    return file_stats.withColumn("file_name", landing.file_name()).collect()


def append_files(
    lake: Lakehouse,
    landing: Landing,
    file_names: Sequence[str],
    new_columns: bool = True,
) -> list[str]:
    """Append landed files, even if previously loaded, and return their names.

    Gold is not refreshed. Empty files are left out of the load log so they can be loaded if re-sent.
    """
    if not file_names:
        return []
    sales = landing.read(
        file_names,
        _resolve_merged_schema(lake, landing, file_names) if new_columns else None,
    )
    try:
        try:
            file_stats = _collect_file_stats(landing, sales.persist())
        except (Py4JJavaError, PySparkException):
            _validate_file_schemas(lake, landing, file_names, new_columns)
            raise
        # Only the file footer can distinguish a missing column from an all-null one.
        _validate_file_schemas(
            lake,
            landing,
            {p.file_name for p in file_stats if p.is_suspect},
            new_columns,
        )
        if file_stats:
            _append_rows(lake, landing, sales, file_stats)
    finally:
        sales.unpersist()
    return sorted({part.file_name for part in file_stats})


def _append_rows(
    lake: Lakehouse, landing: Landing, sales: DataFrame, file_stats: Sequence[Row]
) -> None:
    products = lake.read(SILVER_PRODUCTS)
    stock = _read_stock_for_days(
        lake, {day for part in file_stats for day in part.days}
    )
    active_products = products.select("product_id", F.lit(True).alias("_on_sale"))
    rejected = (
        sales.join(active_products, "product_id", "left")
        .withColumn("reason", live_rejection_reason(F.col("_on_sale").isNotNull()))
        .where(F.col("reason").isNotNull())
        .withColumn("file_name", landing.file_name())
        .drop("_on_sale", LANDED_AT)
    )
    row_counts = {
        "file_name": [p.file_name for p in file_stats],
        "rows_in_file": [p.n_rows for p in file_stats],
    }
    is_bulk = sum(row_counts["rows_in_file"]) >= _BULK_LOAD_THRESHOLD
    enrich_fn = enrich_by_day if is_bulk else enrich
    priced = enrich_fn(filter_dated_sales(sales.drop(LANDED_AT)), products, stock)
    commit_load(
        lake,
        priced,
        rejected,
        lake.spark.createDataFrame(pa.table(row_counts)),
        is_bulk,
    )


def refresh_daily_gold_if_loaded(lake: Lakehouse) -> None:
    """Refresh daily gold if the silver sales table exists."""
    if lake.open(SILVER_SALES).exists:
        refresh_sales_daily(lake)


def load_sales_files(
    lake: Lakehouse,
    landing: Landing,
    file_names: str | Iterable[str],
    new_columns: bool = True,
    reload: bool = False,
) -> list[str]:
    """Append the given file or files to silver, refresh daily gold, and return the names loaded.

    Previously loaded files are skipped unless `reload` is set, which appends their rows again. Rows
    are never deduplicated, and late-arriving sales always count toward their original sale date.
    `new_columns` enables schema evolution, adding any new columns to silver. If a file lacks a
    required column or changes a column's type, RejectedFilesError is raised and nothing is appended.
    """
    pending = {file_names} if isinstance(file_names, str) else set(file_names)
    if not reload and lake.open(LOADED_FILES).exists:
        pending = {
            row[0]
            for row in find_unloaded_files(
                lake, file_names_to_df(lake.spark, pending)
            ).collect()
        }
    if missing := sorted(name for name in pending if not landing.has(name)):
        raise FileNotFoundError(f"Not in {landing.folder.uri}: {', '.join(missing)}")
    loaded = append_files(lake, landing, sorted(pending), new_columns)
    refresh_daily_gold_if_loaded(lake)
    return loaded
