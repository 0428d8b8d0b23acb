"""The shop's raw Parquet inputs, read with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources import schemas
from tillhouse.sources.folders import Folder


class RawData:
    """A directory of historical datasets (`raw_<dataset>.parquet`) and recorded live feeds.

    Historical data may also use the shop's export format: `<dataset>.parquet` with CamelCase
    column names. Each input is a Parquet file or directory and is opened lazily.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, str(data_dir))
        self._is_export = self.folder.has("sales.parquet")

    def path(self, name: str) -> str:
        """Return the path of the named input."""
        return f"{self.folder.uri}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _history(self, dataset: str) -> DataFrame:
        schema = schemas.HISTORY[dataset]
        if self._is_export:
            return schemas.normalize_column_names(self.as_delivered(dataset)).to(schema)
        return self._read(f"raw_{dataset}", schema)

    def as_delivered(self, dataset: str) -> DataFrame:
        """Read a historical dataset as is, validating it against the declared schema."""
        df = self.spark.read.parquet(
            self.path(dataset if self._is_export else f"raw_{dataset}")
        )
        schemas.validate_schema(schemas.HISTORY[dataset], df.schema)
        return df

    @cached_property
    def sales(self) -> DataFrame:
        """The sales history, one row per product sold."""
        return self._history("sales")

    @cached_property
    def products(self) -> DataFrame:
        """The product catalog as of the historical load."""
        return self._history("products")

    @cached_property
    def customers(self) -> DataFrame:
        """The customer accounts."""
        return self._history("customers")

    @cached_property
    def suppliers(self) -> DataFrame:
        """The suppliers."""
        return self._history("suppliers")

    @cached_property
    def inventory(self) -> DataFrame:
        """The opening stock per product and day."""
        return self._history("inventory")

    @cached_property
    def live_sales(self) -> DataFrame:
        """Sales from all files that landed after the historical load, with their `file_name`."""
        return self._read("live_sales", schemas.LIVE_SALES)

    @cached_property
    def file_arrivals(self) -> DataFrame:
        """Storage event notifications for the landed sales files."""
        return self._read("file_arrivals", schemas.FILE_ARRIVALS)

    @cached_property
    def inventory_updates(self) -> DataFrame:
        """Stock counts sent after the historical load; each restates one product and day."""
        return self._read("inventory_updates", schemas.INVENTORY_UPDATES)

    @cached_property
    def product_updates(self) -> DataFrame:
        """Product change events sent after the historical load; each holds a full record."""
        return self._read("product_updates", schemas.PRODUCT_UPDATES)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Shipments ordered from suppliers, with their cost."""
        return self._read("deliveries", schemas.DELIVERIES)

    @cached_property
    def all_sales(self) -> DataFrame:
        """The union of historical and live sales; `file_name` is null for historical rows."""
        live_sales = self.live_sales.select(*schemas.SALE_COLUMNS, "file_name")
        return self.sales.unionByName(live_sales, allowMissingColumns=True)
