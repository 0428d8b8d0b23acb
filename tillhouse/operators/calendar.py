"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe


def fill_missing_days(
    series: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return a row for every key and day between the first and last dates of the whole series.

    `series` has one row per key and day, and is scanned several times. Added rows hold nulls.
    """
    date_range = series.agg(F.sequence(F.min(date_col), F.max(date_col))).scalar()
    date_spine = series.select(*keys).distinct().withColumn("_days", date_range)
    date_spine = date_spine.select(*keys, F.explode("_days").alias(date_col))
    return join_null_safe(date_spine, series, [*keys, date_col], "left")
