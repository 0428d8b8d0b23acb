"""Register lakehouse directories as external tables in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.sources.schemas import camel_case
from tillhouse.sources.tables import Table


def _name(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the catalog database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_name(database)} LOCATION {_sql_string_literal(location)}"
    )


def _create_external_table(table: Table, name: str) -> None:
    spark = table.spark
    partition_cols = table.folder_column
    data_cols = {
        f.name: f.dataType.simpleString()
        for f in table.schema
        if f.name not in partition_cols
    }
    columns = list((data_cols | partition_cols).items())
    if spark.catalog.tableExists(name) and spark.table(name).dtypes != columns:
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(
                f"{name} belongs to something else than this lakehouse."
            )
        spark.sql(f"DROP TABLE {name}")
    columns_ddl = ", ".join(f"{_name(column)} {dtype}" for column, dtype in columns)
    partition_clause = (
        f"PARTITIONED BY ({_name(*partition_cols)})" if partition_cols else ""
    )
    spark.sql(
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {partition_clause}"
        f" LOCATION {_sql_string_literal(table.home.uri)}"
    )
    spark.sql(
        f"REPAIR TABLE {name} SYNC PARTITIONS"
        if partition_cols
        else f"REFRESH TABLE {name}"
    )


def register_table(table: Table, database: str, use_camel_case: bool = False) -> None:
    """Register the table as `<database>.<table>`, via a view if aliasing columns to CamelCase."""
    name = _name(database, table.spec.name)
    if not use_camel_case:
        _create_external_table(table, name)
        return
    base_table_name = _name(database, f"{table.spec.name}_as_stored")
    _create_external_table(table, base_table_name)
    columns = ", ".join(
        f"{_name(c)} AS {_name(camel_case(c))}" for c in table.schema.names
    )
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {base_table_name}"
    )
