"""The bronze layer: raw historical data, stored exactly as it was delivered."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import run_concurrently
from tillhouse.sources.lakehouse import BRONZE, Lakehouse
from tillhouse.sources.raw import RawData
from tillhouse.sources.schemas import HISTORY, evolve_schema, normalize_column_names


def load_bronze(
    raw: RawData, lake: Lakehouse, datasets: Iterable[str] = tuple(BRONZE)
) -> None:
    """Load the raw files into the bronze tables, overwriting existing data."""

    def load_dataset(dataset: str) -> None:
        lake.open(BRONZE[dataset]).replace(raw.as_delivered(dataset))

    lake.create_namespace()
    run_concurrently(
        lake.spark, *(partial(load_dataset, dataset) for dataset in datasets)
    )


def read_bronze(lake: Lakehouse, dataset: str) -> DataFrame:
    """Read a bronze table conformed to its declared schema, with any extra columns at the end."""
    df = normalize_column_names(lake.read(BRONZE[dataset]))
    return df.to(evolve_schema(HISTORY[dataset], df.schema))


def bronze_null_counts(lake: Lakehouse) -> DataFrame:
    """Return row and null counts for every bronze table column, scanning each table once."""

    def count_nulls(table_name: str) -> DataFrame:
        df = lake.read(table_name)
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("n_rows"),
                F.count_if(F.col(f"`{name}`").isNull()).alias("n_null"),
            )
            for name in df.columns
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return reduce(
        DataFrame.unionByName, (count_nulls(spec.name) for spec in BRONZE.values())
    )
