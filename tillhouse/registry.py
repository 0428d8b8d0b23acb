"""All ready-made queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "quality",
    "pricing",
    "inventory",
    "reporting",
    "baskets",
    "streaming",
    "models",
)

_REPORT_PACKAGES = ("pricing", "inventory", "reporting", "baskets", "models")
# These need the recorded feeds, which a lakehouse does not keep, or store a table of their own.
_RAW_ONLY_QUERIES = {
    "approx_active_buyers",
    "base_price_history",
    "catalog_asof_pricing",
    "channel_sales_daily",
    "checkout_hours",
    "gold_margin_daily",
    "sales_wide_mart",
    "stock_aging",
}


def package_queries(package: str) -> dict[str, Query]:
    """The public functions of a package's `queries` module; each takes a session and a folder."""
    module = import_module(f"tillhouse.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """The queries of all packages."""
    return {
        name: query
        for package in PACKAGES
        for name, query in package_queries(package).items()
    }


def lakehouse_queries() -> list[str]:
    """The names of the reports and models whose folder may also be the root of a lakehouse."""
    reports = (
        name for package in _REPORT_PACKAGES for name in package_queries(package)
    )
    return [name for name in reports if name not in _RAW_ONLY_QUERIES]
