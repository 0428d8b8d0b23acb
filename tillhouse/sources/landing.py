"""The landing zone, where point-of-sale terminals deliver a new sales file every minute."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from fnmatch import fnmatchcase
from typing import override
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.session import scratch_folder
from tillhouse.sources.folders import Folder, escape_glob
from tillhouse.sources.schemas import (
    SALE_COLUMNS,
    SALES,
    SchemaConflictError,
    build_dual_case_schema,
    validate_schema,
    normalize_column_names,
)
from tillhouse.sources.tables import NULL_PARTITION

LANDED_AT = "_landed_at"

_INVALID_PARQUET_MESSAGES = ("is not a Parquet file", "UNABLE_TO_INFER_SCHEMA")


def file_names_to_df(spark: SparkSession, file_names: Iterable[str]) -> DataFrame:
    """Build a `file_name` DataFrame, so callers can filter with a join instead of an IN list."""
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


class Landing:
    """A directory of sales files, each a Parquet file or, if large, a directory of part files.

    Use a glob `pattern` such as `sales_incremental_*` to exclude unrelated entries.
    """

    def __init__(
        self, spark: SparkSession, landing_dir: str, pattern: str = "*"
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, str(landing_dir))
        self.pattern = pattern

    def names(self) -> list[str]:
        """Return the names of all landed files."""
        file_names = map(self._name, self.folder.names())
        return [name for name in file_names if fnmatchcase(name, self.pattern)]

    def has(self, name: str) -> bool:
        """Return whether the file has landed. Always false for paths outside the directory."""
        entry = self._entry(name)
        is_sales_file = fnmatchcase(name, self.pattern) and re.fullmatch(
            r"[^/_.][^/]*", entry
        )
        return bool(is_sales_file) and self.folder.has(entry)

    def listing(self) -> DataFrame:
        """Return the landed file names as a DataFrame with a `file_name` column."""
        return file_names_to_df(self.spark, self.names())

    def read(
        self, file_names: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read only the given files, using the sales schema or a wider `schema`.

        The `LANDED_AT` column holds each row's source path. Use `file_name` to extract the file
        name from it.
        """
        reader = self.spark.read.schema(schema or build_dual_case_schema(SALES))
        df = reader.parquet(*map(self._path, file_names))
        return normalize_column_names(
            df.withColumn(LANDED_AT, F.col("_metadata.file_path"))
        )

    def columns(self, file_names: Sequence[str]) -> StructType:
        """Infer and validate the merged schema of the files from their Parquet footers.

        Raises SchemaConflictError on invalid Parquet, conflicting types or missing sales columns.
        """
        reader = self.spark.read.option("mergeSchema", True)
        try:
            return validate_schema(
                SALES, reader.parquet(*map(self._path, file_names)).schema
            )
        except (Py4JJavaError, PySparkException) as error:
            if "CANNOT_MERGE" in str(error):
                raise SchemaConflictError(
                    "The files disagree on the type of a column."
                ) from error
            if any(message in str(error) for message in _INVALID_PARQUET_MESSAGES):
                raise SchemaConflictError("Not a readable Parquet file.") from error
            raise

    def file_name(self, path_col: str = LANDED_AT) -> Column:
        """Extract the file name from a path. Expensive, so apply it to as few rows as possible."""
        depth = len(re.split("/+", self.folder.uri))
        return _percent_decode(F.split(path_col, "/+")[depth])

    def _path(self, name: str) -> str:
        return escape_glob(f"{self.folder.uri}/{self._entry(name)}")

    def _entry(self, name: str) -> str:
        return name

    def _name(self, entry: str) -> str:
        return entry


class UnpackedArchive(Landing):
    """A landing directory written by Spark, with one `file_name=<name>` partition per file."""

    _PREFIX = "file_name="
    # Characters that Spark percent-encodes in partition directory names.
    _ENCODED = re.compile(r"[\x01-\x1f\"#%'*/:=?\\\x7f{\[\]^]")

    @override
    def file_name(self, path_col: str = LANDED_AT) -> Column:
        encoded = F.substr(super().file_name(path_col), F.lit(len(self._PREFIX) + 1))
        return F.when(encoded == NULL_PARTITION, "").otherwise(_percent_decode(encoded))

    @override
    def _entry(self, name: str) -> str:
        encoded = self._ENCODED.sub(lambda match: f"%{ord(match[0]):02X}", name)
        return self._PREFIX + (encoded or NULL_PARTITION)

    @override
    def _name(self, entry: str) -> str:
        encoded = entry.removeprefix(self._PREFIX)
        return "" if encoded == NULL_PARTITION else unquote(encoded)


def unpack_archive(
    archive: DataFrame,
    optional_column: str | None = None,
    landing_dir: str | None = None,
) -> Landing:
    """Recreate landed files from their archived rows, so that a recorded feed can be replayed.

    A file includes `optional_column` only if it has a non-null value in that column. Files are
    appended to `landing_dir`, which defaults to a new scratch directory.
    """
    landing_dir = landing_dir or scratch_folder(archive.sparkSession, "landing")

    def write_files(df: DataFrame, *extra_cols: str) -> None:
        output_df = df.select(*SALE_COLUMNS, *extra_cols, "file_name").hint(
            "rebalance", "file_name"
        )
        output_df.write.mode("append").partitionBy("file_name").parquet(landing_dir)

    if optional_column:
        files_with_column = (
            archive.where(F.col(optional_column).isNotNull())
            .select("file_name")
            .distinct()
        )
        write_files(archive.join(files_with_column, "file_name", "left_anti"))
        write_files(
            archive.join(files_with_column, "file_name", "left_semi"), optional_column
        )
    else:
        write_files(archive)
    return UnpackedArchive(archive.sparkSession, landing_dir)
