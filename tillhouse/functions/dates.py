"""Date and timestamp helpers, including parsers for point-of-sale and warehouse date strings.

All timestamps are timezone-naive, so results do not depend on the session time zone.
Unparseable strings return null regardless of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_DATE_COL = "sales_date_only"

# Sentinel value that the point-of-sale system writes when it has no date.
CORRUPT_DATE = "Invalid_Date_String"

STRICT_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
STRICT_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_sale_date(col_name: str = "sales_date") -> Column:
    """Parse the leading date, allowing padding, single-digit fields and any trailing time."""
    return F.col(col_name).try_cast("date")


def sale_time(col_name: str = "sales_date") -> Column:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm:ss` format, returning null if invalid."""
    return F.when(
        F.col(col_name).rlike(STRICT_TIMESTAMP_PATTERN),
        F.col(col_name).try_cast("timestamp_ntz"),
    )


def parse_stock_date(col_name: str = "inventory_date") -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if invalid."""
    return F.when(
        F.col(col_name).rlike(STRICT_DATE_PATTERN), F.col(col_name).try_cast("date")
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(date_col, "week")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from `start` to `end` as a bigint."""
    return F.datediff(end, start).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def ceil_to_second(timestamp: Column) -> Column:
    """Round the timestamp up to a whole second."""
    remainder = F.pmod(-F.date_part(F.lit("SECOND"), timestamp), F.lit(1))
    return timestamp + F.make_dt_interval(secs=remainder)
