"""Boundary tests for the cleaning, pricing and inventory risk rules.

The malformed dates are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.shop import NAN, create_df
from tillhouse.functions.dates import (
    SALE_DATE_COL,
    parse_sale_date,
    sale_time,
    parse_stock_date,
)
from tillhouse.plans import cleaning, gold
from tillhouse.plans.enrichment import SILVER_COLUMNS, enrich
from tillhouse.reporting.customers import compute_rfm_metrics
from tillhouse.sources.schemas import (
    CUSTOMERS,
    INVENTORY,
    PRODUCTS,
    SALES,
    SchemaConflictError,
)

MARCH_5 = date(2024, 3, 5)

# Input string, followed by the expected sale date, sale timestamp and stock date.
DATE_CASES = [
    ("2024-03-05 10:20:30", MARCH_5, datetime(2024, 3, 5, 10, 20, 30), None),
    ("2024-03-10 02:30:00", date(2024, 3, 10), datetime(2024, 3, 10, 2, 30), None),
    ("2024-03-05", MARCH_5, None, MARCH_5),
    ("2024-3-5", MARCH_5, None, None),
    (" 2024-03-05 10:20:30 ", MARCH_5, None, None),
    ("2024-03-05T23:30:00-09:00", MARCH_5, None, None),
    ("2024-03-05 24:00:00", MARCH_5, None, None),
    ("2024-03", date(2024, 3, 1), None, None),
    ("2024", date(2024, 1, 1), None, None),
    ("2024-02-30", None, None, None),
    ("2024-03-05x", None, None, None),
    ("05.03.2024", None, None, None),
    ("Invalid_Date_String", None, None, None),
    ("today", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]

# Raw stock and reorder level, then the expected cleaned stock, price (base 100.00) and risk status.
STOCK_CASES = [
    (-50, 10, 0, 120.0, "OUT OF STOCK"),
    (0, 10, 0, 120.0, "OUT OF STOCK"),
    (9, 10, 9, 120.0, "HIGH RISK"),
    (10, 10, 10, 100.0, "HEALTHY"),
    (20, 10, 20, 100.0, "HEALTHY"),
    (21, 10, 21, 90.0, "HEALTHY"),
    (-1, 0, 0, 100.0, "OUT OF STOCK"),
    (1, 0, 1, 90.0, "HEALTHY"),
    (0, None, 0, 100.0, "OUT OF STOCK"),
    (5, None, 5, 100.0, "HEALTHY"),
    (None, 10, None, 100.0, "HEALTHY"),
]


def build_silver_sales(spark, sales, inventory=(), prices=None):
    products = [
        (product_id, "Saw", "Tools", price, 1)
        for product_id, price in (prices or {1: 100.0}).items()
    ]
    return enrich(
        cleaning.filter_valid_sales(create_df(spark, sales, SALES)),
        create_df(spark, products, PRODUCTS),
        create_df(spark, inventory, INVENTORY),
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_date_parsing_is_independent_of_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    input_df = create_df(session, DATE_CASES, "text string")
    parsed_df = input_df.select(
        "text", parse_sale_date("text"), sale_time("text"), parse_stock_date("text")
    )
    assert_same_rows(parsed_df, DATE_CASES)


def test_historical_load_keeps_unparseable_dates_but_incremental_drops_them(spark):
    date_strings = [
        "2024-03-05",
        "soon",
        "invalid_date_string",
        "Invalid_Date_String",
        None,
    ]
    sales_df = create_df(spark, list(enumerate(date_strings)), SALES)
    expected = [(0, MARCH_5), (1, None), (2, None)]
    assert_same_rows(
        cleaning.filter_valid_sales(sales_df).select("sales_id", SALE_DATE_COL),
        expected,
    )
    assert_same_rows(
        cleaning.filter_dated_sales(sales_df).select("sales_id", SALE_DATE_COL),
        expected[:1],
    )


def test_stock_level_determines_price_and_risk_status(spark):
    inventory = [
        ("2024-03-05", product_id, *case[:2])
        for product_id, case in enumerate(STOCK_CASES)
    ]
    sales = [
        (1, "2024-03-05 10:00:00", product_id, 1, 1, 0.0)
        for product_id in range(len(STOCK_CASES))
    ]
    priced_df = build_silver_sales(
        spark, sales, inventory, dict.fromkeys(range(len(STOCK_CASES)), 100.0)
    )
    assert_same_rows(
        priced_df.select("product_id", "stock_level", "dynamic_unit_price"),
        [(product_id, *case[2:4]) for product_id, case in enumerate(STOCK_CASES)],
    )
    risk_df = gold.with_risk_status(
        cleaning.clean_inventory(create_df(spark, inventory, INVENTORY))
    )
    assert_same_rows(
        risk_df.select("product_id", "risk_status"),
        enumerate(case[4] for case in STOCK_CASES),
    )


def test_inventory_join_requires_same_date_in_strict_format(spark):
    inventory = [
        ("2024-03-04", 1, 0, 10),
        ("2024-3-5", 1, 0, 10),
        ("2024-03-05", 2, 0, 10),
    ]
    priced_df = build_silver_sales(spark, [(1, "2024-3-5", 1, 1, 1, 0.0)], inventory)
    assert_same_rows(
        priced_df.select("inventory_date", "dynamic_unit_price"), [(None, 100.0)]
    )


def test_drops_sales_of_unknown_or_unpriced_products(spark):
    sales = [
        (1, "2024-03-05", product_id, 1, 1, 0.0) for product_id in (1, 2, 3, 4, 5, None)
    ]
    priced_df = build_silver_sales(
        spark, sales, prices={1: 0.0, 2: -1.0, 3: None, 4: NAN}
    )
    assert priced_df.columns == SILVER_COLUMNS
    assert_same_rows(priced_df.select("product_id"), [(1,), (2,)])


def test_sale_amount_applies_fractional_discount_without_validating_inputs(spark):
    cases = [(3, 0.1, 270.0), (-1, 0.0, -100.0), (1, 1.5, -50.0)]
    cases += [(None, 0.0, None), (1, None, None)]
    priced_df = build_silver_sales(
        spark, [(1, "2024-03-05", 1, 1, *case[:2]) for case in cases]
    )
    assert_same_rows(
        priced_df.select("quantity", "discount", "total_sale_amount"), cases
    )


def test_daily_metrics_use_unweighted_average_price_and_keep_null_dates(spark):
    sales = [
        (1, "2024-03-05", 1, 1, 9, 0.5),
        (1, "2024-03-05", 2, 1, 1, 0.0),
        (1, "?", 2, 1),
    ]
    daily_df = gold.daily_metrics(
        gold.daily_totals(build_silver_sales(spark, sales, prices={1: 10.0, 2: 30.0}))
    )
    assert_same_rows(daily_df, [(MARCH_5, 75.0, 10, 20.0), (None, None, None, 30.0)])


def test_enrich_rejects_sales_with_base_price_column(raw):
    sales_df = cleaning.filter_valid_sales(raw.sales).selectExpr(
        "*", "1.0 AS base_price"
    )
    with pytest.raises(SchemaConflictError, match="base_price"):
        enrich(sales_df, raw.products, raw.inventory)


def test_recency_ignores_later_sales_to_unknown_customers(spark):
    sales = [
        (1, "2024-03-01", 1, 1),
        (1, "2024-03-05", 1, 2),
        (1, "2024-03-09", 1, 999),
    ]
    rfm_df = compute_rfm_metrics(
        build_silver_sales(spark, sales), create_df(spark, [(1,), (2,)], CUSTOMERS)
    )
    assert_same_rows(rfm_df.select("customer_id", "recency_days"), [(1, 4), (2, 0)])
