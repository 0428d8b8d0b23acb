"""Tables stored as plain Parquet directories that contain only the current data.

    silver_sales_enriched/
        sales_date_only=2024-03-03/part-...parquet
        _table.json

Any Parquet reader can read these directories. `_table.json` stores the schema, which avoids
merging file footers, and the commit metadata written by jobs. Each table supports one writer at a
time. As with any Parquet directory, rewriting files invalidates the DataFrames that read them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import join_null_safe
from tillhouse.session import PARQUET_CODEC
from tillhouse.sources.folders import Folder, escape_glob
from tillhouse.sources.schemas import evolve_schema
from tillhouse.sources.staging import StagingArea

# Spark's directory name for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_METADATA_FILE = "_table.json"
# One more than the number of files Spark packs into a task by default. Above this limit, Spark
# falls back to sorting the remaining rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "33"}
_LARGE_FILE_ROWS = 100_000

PartitionValue = str | None
CommitMetadata = Mapping[str, Any] | None


@dataclass(frozen=True)
class TableSpec:
    """The name and storage layout of a table.

    `partition_by` names a date or integer column; `derive` computes it if it is not in the data.
    `rebalance` shuffles by the partition column before writing and splits oversized partitions.
    A `flat` table encodes the partition in file names instead of directories, so other readers
    do not see a derived column. `plain` lists columns written without dictionary encoding.
    """

    name: str
    partition_by: str | None = None
    derive: Callable[[], Column] | None = None
    rebalance: bool = True
    flat: bool = False
    plain: tuple[str, ...] = ()

    @property
    def has_folders(self) -> bool:
        """Whether the table uses one directory per partition."""
        return bool(self.partition_by) and not self.flat


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)


def skip_write_sort(df: DataFrame) -> DataFrame:
    """Enable concurrent output writers for a DataFrame with few output partitions per task.

    By default, Spark buffers and sorts all of a task's rows before writing. The setting is applied
    to a copy of the session so that it does not affect concurrent write jobs.
    """
    session = df.sparkSession.newSession()
    settings = _CONCURRENT_WRITERS_CONF | df.sparkSession.conf.getAll
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    # A union inherits the session of its left side.
    return no_rows(session, df.schema).union(df)


class Table:
    """A lakehouse table whose writes are committed through a staging area.

    `notes` holds metadata committed together with the data, such as the last micro-batch written.
    It is retained until the whole table is overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: Folder,
        spec: TableSpec,
        staging_factory: Callable[[], AbstractContextManager[StagingArea]],
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.home = table_dir
        self._staging = staging_factory
        self._facts = (
            json.loads(table_dir.read_text(_METADATA_FILE))
            if table_dir.has(_METADATA_FILE)
            else {}
        )
        self._draft = table_dir

    @property
    def exists(self) -> bool:
        """Whether the table has been written, even if it is empty."""
        return bool(self._facts)

    @property
    def schema(self) -> StructType:
        """The table schema, including columns added by later appends."""
        if not self.exists:
            raise FileNotFoundError(f"There is no table in {self.home.uri}.")
        return StructType.fromJson(self._facts["schema"])

    @property
    def folder_column(self) -> dict[str, str]:
        """The name and type of the directory partition column, if any."""
        return self._facts["folder_column"]

    @property
    def notes(self) -> Mapping[str, Any]:
        """The commit metadata recorded by writers."""
        return self._facts.get("notes", {})

    @property
    def last_write(self) -> str | None:
        """The ID of the last write, used to check whether a derived table is stale."""
        return self._facts.get("last_write")

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or list and read only the files of the given partitions."""
        return self.read_files(
            [""] if partitions is None else self._entries_of(partitions)
        )

    def read_files(self, paths: Collection[str]) -> DataFrame:
        """Read the given files or directories of the table."""
        return self._scan(self.home, paths).to(self.schema)

    def staged_rows(self) -> DataFrame:
        """Read back the rows just staged within `Lakehouse.together`, avoiding recomputation."""
        return self._scan(self._draft, [""]).to(self.schema)

    def relative(self, path: Column | str) -> Column:
        """Return a data file's path relative to the table directory."""
        return F.substring_index(path, "/", -2 if self.spec.has_folders else -1)

    def files_with(
        self,
        partitions: Collection[PartitionValue],
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Return the files in `partitions` that contain a row matched by `filter_fn`."""
        if not (entries := self._entries_of(partitions)):
            return []
        relative_path = self.relative("_metadata.file_path")
        matched_df = filter_fn(
            self._scan(self.home, entries).withColumn("_file", relative_path)
        )
        return [row[0] for row in matched_df.select("_file").distinct().collect()]

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values of `df`."""
        if not self.spec.partition_by:
            return [None]
        values_df = self._with_partition(df).select(self.spec.partition_by).distinct()
        return [
            row[0] for row in values_df.select(values_df[0].cast("string")).collect()
        ]

    def fills_files(self, df: DataFrame) -> bool:
        """Return whether `df` would already produce large files, making a shuffle unnecessary."""
        if (n_rows := df.count()) < _LARGE_FILE_ROWS:
            return False
        files_df = self._with_partition(df).select(
            self.spec.partition_by, F.spark_partition_id()
        )
        return n_rows >= _LARGE_FILE_ROWS * files_df.distinct().count()

    def replace(self, df: DataFrame, metadata: CommitMetadata = None) -> Table:
        """Overwrite the entire table directory, including data, schema and commit metadata."""
        with self._staging() as staging:
            self._write(staging, df, metadata or {})
            if self.home.has(""):
                staging.retire(self.spec.name)
            staging.add(self.spec.name)
        return self

    def withdraw(self) -> None:
        """Drop the table from the lakehouse if it exists."""
        if self.exists:
            with self._staging() as staging:
                staging.retire(self.spec.name)

    def append(self, df: DataFrame, metadata: CommitMetadata = None) -> Table:
        """Append rows, matching columns by name. New columns are null for existing rows."""
        return self.replace_files(df, (), metadata)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue],
        metadata: CommitMetadata = None,
    ) -> Table:
        """Remove the given partitions and append `df` in a single commit."""
        return self.replace_files(df, self._entries_of(partitions), metadata)

    def replace_files(
        self, df: DataFrame, paths: Collection[str], metadata: CommitMetadata = None
    ) -> Table:
        """Remove the given files or directories and append `df` in a single commit."""
        if not self.home.has(""):
            return self.replace(df, metadata)
        to_remove = {*paths, _METADATA_FILE} if self.exists else set()
        retained_dirs = (
            set(self.home.names()) - to_remove if self.spec.has_folders else set()
        )
        df = df.to(evolve_schema(self.schema, df.schema)) if self.exists else df
        with self._staging() as staging:
            self._write(staging, df, {**self.notes, **(metadata or {})})
            to_add = {_METADATA_FILE, *self._draft.names()}
            for folder in to_add & retained_dirs:
                to_add.remove(folder)
                to_add.update(
                    f"{folder}/{file}" for file in self._draft.subfolder(folder).names()
                )
            for path in sorted(to_remove | to_add):
                if path in to_remove:
                    staging.retire(f"{self.spec.name}/{path}")
                if path in to_add:
                    staging.add(f"{self.spec.name}/{path}")
        return self

    def upsert(
        self, df: DataFrame, keys_df: DataFrame, metadata: CommitMetadata = None
    ) -> list[PartitionValue]:
        """Delete the existing rows that match `keys_df` and insert `df`.

        Rewrites and returns only the affected partitions, so `keys_df` must include the columns
        that determine the partition.
        """
        affected_partitions = self.partitions_of(keys_df)
        if self.exists:
            retained_df = join_null_safe(
                self.read(affected_partitions), keys_df, keys_df.columns, "left_anti"
            )
            df = retained_df.unionByName(df, allowMissingColumns=True)
        self.replace_partitions(df, affected_partitions, metadata)
        return affected_partitions

    def _entries_of(self, partitions: Collection[PartitionValue]) -> list[str]:
        entries = self.home.names() if partitions and self.exists else []
        if not (partition_col := self.spec.partition_by):
            return entries
        separator = "-" if self.spec.flat else "="
        prefixes = {
            f"{partition_col}{separator}{value or NULL_PARTITION}"
            for value in partitions
        }
        return [entry for entry in entries if entry.partition(".")[0] in prefixes]

    def _scan(self, folder: Folder, paths: Collection[str]) -> DataFrame:
        if not paths:
            return no_rows(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", folder.uri)
        return reader.parquet(*(escape_glob(f"{folder.uri}/{path}") for path in paths))

    def _with_partition(self, df: DataFrame) -> DataFrame:
        spec = self.spec
        return df.withColumn(spec.partition_by, spec.derive()) if spec.derive else df

    def _write(
        self, staging: StagingArea, df: DataFrame, metadata: Mapping[str, Any]
    ) -> None:
        spec = self.spec
        partition_col = self.spec.partition_by
        staged_dir = staging.folder.subfolder(spec.name)
        output_df = self._with_partition(df)
        if partition_col and spec.rebalance:
            output_df = output_df.hint("rebalance", partition_col)
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false" for name in spec.plain
        }
        writer = output_df.write.options(compression=PARQUET_CODEC, **encoding_options)
        if spec.flat:
            nested_dir = f"{spec.name}.nested"
            writer.parquet(
                f"{staging.folder.uri}/{nested_dir}", partitionBy=partition_col
            )
            for folder in staging.folder.subfolder(nested_dir).names():
                for file in staging.folder.subfolder(f"{nested_dir}/{folder}").names():
                    flat_path = f"{spec.name}/{folder.replace('=', '-')}.{file}"
                    staging.folder.move(f"{nested_dir}/{folder}/{file}", flat_path)
            if not staging.folder.has(spec.name):
                no_rows(self.spark, df.schema).write.parquet(staged_dir.uri)
        else:
            writer.parquet(staged_dir.uri, partitionBy=partition_col)
        self._draft = staged_dir
        self._facts = {
            "schema": df.schema.toNullable().jsonValue(),
            "folder_column": (
                {partition_col: dict(output_df.dtypes)[partition_col]}
                if spec.has_folders
                else {}
            ),
            "notes": dict(metadata),
            "last_write": staging.name,
        }
        staged_dir.write_bytes(_METADATA_FILE, json.dumps(self._facts).encode())
