"""The bronze, silver and gold tables for one shop, stored under a single root directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.functions.dates import SALE_DATE_COL, parse_stock_date, week_start
from tillhouse.session import scratch_folder
from tillhouse.sources import metastore, schemas
from tillhouse.sources.folders import Folder
from tillhouse.sources.staging import StagingArea, apply_pending_moves
from tillhouse.sources.tables import Table, TableSpec


def _stock_week() -> Column:
    return week_start(parse_stock_date())


BRONZE = {dataset: TableSpec(f"bronze_{dataset}") for dataset in schemas.HISTORY}

SILVER_SALES = TableSpec("silver_sales_enriched", SALE_DATE_COL)
SILVER_PRODUCTS = TableSpec("silver_products")
SILVER_INVENTORY = TableSpec("silver_inventory", "stock_week", _stock_week)

GOLD_SALES_DAILY = TableSpec("gold_sales_daily")
GOLD_INVENTORY_RISK = TableSpec(
    "gold_inventory_risk", "stock_week", _stock_week, rebalance=False, flat=True
)

# Rows and files rejected during ingestion.
SALES_QUARANTINE = TableSpec("sales_quarantine")
REFUSED_FILES = TableSpec("refused_files")

# State tables that let incremental loads avoid reprocessing the full history.
DAILY_TOTALS = TableSpec("daily_sales_totals")
LOADED_FILES = TableSpec("loaded_files")
STOCK_COUNTS = TableSpec("stock_counts", "stock_week", _stock_week)
CATALOG_CHANGES = TableSpec("catalog_changes")


class Lakehouse:
    """All tables for one shop, each stored as a plain Parquet directory at `<root>/<table>`.

    If `database` is set, every written table is also registered in the Spark catalog, so SQL users
    and BI tools can query e.g. `<database>.gold_sales_daily`. A database must not be shared between
    lakehouses. With `camel_case`, the catalog exposes column names such as `DailyRevenue` and
    `ProductID`, for compatibility with dashboards built on the shop's export format.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        camel_case: bool = False,
    ) -> None:
        self.spark = spark
        self.home = Folder(spark, str(root))
        self.root = self.home.uri
        self.database = database
        self._camel_case = camel_case
        self._shown: dict[str, str] = {}
        self._joint_staging: StagingArea | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> Lakehouse:
        """Return a new, empty lakehouse in the cluster's shared directory."""
        root = scratch_folder(spark, "lakehouse")
        return cls(
            spark,
            root,
            root.rpartition("/")[2].replace("-", "_") if in_catalog else None,
        )

    def create_namespace(self) -> None:
        """Create the root directory and the catalog database if they do not exist."""
        self.home.create()
        if self.database:
            metastore.create_database(self.spark, self.database, self.root)

    def open(self, spec: TableSpec) -> Table:
        """Open the table in its current state, completing any pending commit first."""
        apply_pending_moves(self.home, spec.name)
        return Table(self.spark, self.home.subfolder(spec.name), spec, self._staging)

    def read(self, table: TableSpec | str) -> DataFrame:
        """Read the current rows of a table."""
        return self.open(TableSpec(table) if isinstance(table, str) else table).read()

    @contextmanager
    def together(self) -> Iterator[Lakehouse]:
        """Yield a transactional view of this lakehouse whose writes commit atomically on exit.

        Each table may be written once. Reads do not see the writes until they are committed.
        """
        with self._staging() as staging:
            transaction = copy(self)
            transaction._joint_staging = staging
            yield transaction

    def show_in_catalog(self, *tables: Table) -> None:
        """Sync the given tables to the catalog database, if one is configured.

        Writes sync automatically, but a job may have failed between the commit and the sync.
        """
        for table in tables if self.database else ():
            if table.exists and table.last_write != self._shown.get(table.spec.name):
                self.create_namespace()
                metastore.register_table(table, self.database, self._camel_case)
                self._shown[table.spec.name] = table.last_write

    @contextmanager
    def _staging(self) -> Iterator[StagingArea]:
        if self._joint_staging:
            yield self._joint_staging
            return
        staging = StagingArea(self.home)
        yield staging
        staging.publish()
        if self.database:
            self.show_in_catalog(
                *(self.open(TableSpec(name)) for name in staging.tables)
            )
