"""Declared schemas for all source data, with schema validation and evolution rules."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


SALES = _build_schema(
    sales_id=_LONG,
    sales_date=_TEXT,
    product_id=_LONG,
    customer_id=_LONG,
    quantity=_LONG,
    discount=_DOUBLE,
)
PRODUCTS = _build_schema(
    product_id=_LONG,
    product_name=_TEXT,
    category=_TEXT,
    base_price=_DOUBLE,
    supplier_id=_LONG,
)
CUSTOMERS = _build_schema(customer_id=_LONG, customer_name=_TEXT, segment=_TEXT)
SUPPLIERS = _build_schema(supplier_id=_LONG, supplier_name=_TEXT, country=_TEXT)
INVENTORY = _build_schema(
    inventory_date=_TEXT, product_id=_LONG, stock_level=_LONG, reorder_level=_LONG
)

LIVE_SALES = _build_schema(*SALES, sales_channel=_TEXT, file_name=_TEXT)
FILE_ARRIVALS = _build_schema(event_id=_LONG, file_name=_TEXT, arrived_at=_TIME)
INVENTORY_UPDATES = _build_schema(
    *_build_schema(update_id=_LONG, updated_at=_TIME), *INVENTORY
)
PRODUCT_UPDATES = _build_schema(
    *_build_schema(change_id=_LONG, changed_at=_TIME),
    *PRODUCTS,
    is_deleted=BooleanType(),
)
DELIVERIES = _build_schema(
    delivery_id=_LONG,
    product_id=_LONG,
    supplier_id=_LONG,
    ordered_at=_TIME,
    received_at=_TIME,
    units=_LONG,
    unit_cost=_DOUBLE,
)

# The five datasets in the historical load.
HISTORY = {
    "sales": SALES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "suppliers": SUPPLIERS,
    "inventory": INVENTORY,
}

# Point-of-sale terminals reuse sale IDs, so all six columns form a sale's composite key.
SALE_COLUMNS = SALES.fieldNames()

STOCK_KEY = ["inventory_date", "product_id"]
STOCK_LEVELS = ["stock_level", "reorder_level"]

# Ordering columns for updates to the same key; the latest update takes precedence.
COUNT_ORDER = ["updated_at", "update_id"]
CHANGE_ORDER = ["changed_at", "change_id"]

_SAFE_UPCASTS = {"bigint": {"tinyint", "smallint", "int"}, "double": {"float"}}


class SchemaConflictError(ValueError):
    """Incoming data is missing a required column or has an incompatible column type."""


class MissingColumnsError(SchemaConflictError):
    """Incoming data is missing the required `columns`."""

    def __init__(self, columns: list[str]) -> None:
        super().__init__(f"Missing columns: {', '.join(columns)}.")
        self.columns = columns


def evolve_schema(current: StructType, incoming: StructType) -> StructType:
    """Return `current` plus any new `incoming` columns; shared columns need compatible types."""
    current_types = {
        field.name.lower(): field.dataType.simpleString() for field in current
    }
    new_fields = []
    for field in incoming:
        expected = current_types.get(field.name.lower())
        actual = field.dataType.simpleString()
        if expected is None:
            new_fields.append(StructField(field.name, field.dataType))
        elif actual != expected and actual not in _SAFE_UPCASTS.get(expected, ()):
            raise SchemaConflictError(
                f"Column {field.name} must be {expected}, not {actual}."
            )
    return StructType([*current, *new_fields])


def _to_snake_case(name: str) -> str:
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def camel_case(name: str) -> str:
    """Convert a column name to the shop's export format, e.g. `product_id` to `ProductID`."""
    words = _to_snake_case(name).split("_")
    return "".join("ID" if word == "id" else word.capitalize() for word in words)


def build_dual_case_schema(declared: StructType) -> StructType:
    """Build a read schema with both snake_case (`product_id`) and CamelCase (`ProductID`) names."""
    camel_case_cols = {camel_case(field.name): field.dataType for field in declared}
    return evolve_schema(declared, _build_schema(**camel_case_cols))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to snake_case, coalescing variants of the same name from different files."""
    name_variants = defaultdict(list)
    for name in df.columns:
        name_variants[_to_snake_case(name)].append(f"`{name}`")
    if list(name_variants) == df.columns:
        return df
    return df.select(
        *(F.coalesce(*cols).alias(name) for name, cols in name_variants.items())
    )


def validate_schema(declared: StructType, incoming: StructType) -> StructType:
    """Validate `incoming` against the declared columns and types, and return its read schema."""
    incoming_cols = set(map(_to_snake_case, incoming.names))
    missing_cols = [name for name in declared.names if name not in incoming_cols]
    if missing_cols:
        raise MissingColumnsError(missing_cols)
    return evolve_schema(build_dual_case_schema(declared), incoming)
