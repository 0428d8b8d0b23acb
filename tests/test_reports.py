"""Tests for reports on a dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.shop import write_shop_inputs
from tillhouse.registry import all_queries

FRIDAY = date(2024, 3, 8)
SATURDAY = date(2024, 3, 9)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    # The saw is priced at 100 on Thursday and 120 on Friday; Saturday has no inventory snapshot.
    live_sales = [
        *((n, f"2024-03-08 09:15:0{n}", 1, n, 1, 0.0) for n in (2, 3, 4)),
        (5, "2024-03-08 10:00:00", 1, 1, -1, 0.0),
        (6, "2024-03-08 11:00:00", 1, 1, 1, 0.5),
        (7, "2024-03-09", 1, 1, -2, 0.0),
    ]
    shop_dir = write_shop_inputs(
        tmp_path_factory.mktemp("tiny_shop"),
        raw_products=[(1, "Saw", "Tools", 100.0, 1)],
        raw_inventory=[
            ("2024-03-07", 1, 15, 10),
            ("2024-03-08", 1, 9, 10),
            ("2024-03-08", 2, 4, None),
        ],
        raw_sales=[(1, "2024-03-07 12:00:00", 1, 1, 2, 0.0)],
        live_sales=[(*sale, None, "a.parquet") for sale in live_sales],
        deliveries=[
            (1, 1, 1, None, datetime(2024, 3, 7, 8), 20, 50.0),
            (2, 1, 1, None, datetime(2024, 3, 7, 8), 4, 70.0),
            (3, 1, 1, None, datetime(2024, 3, 8), 30, 10.0),
        ],
    )
    return lambda name: all_queries()[name](spark, shop_dir)


def test_checkout_hours_reports_live_peak_and_zero_fills_empty_hours(report):
    hourly_stats = {row[:3]: row[3:] for row in report("checkout_hours").collect()}
    assert len(hourly_stats) == 2 * 168
    assert hourly_stats["live", 4, 9] == (3, 3, 3)
    assert (hourly_stats["history", 3, 12], hourly_stats["live", 3, 12]) == (
        (1, 1, 1),
        (0, 0, 0),
    )


def test_suspect_values_in_live_sales_are_reported(report):
    issue = "negative_quantity"
    expected = [(FRIDAY, issue, 1, -1, -120.0), (SATURDAY, issue, 1, -2, -200.0)]
    assert_same_rows(report("suspect_sale_values"), expected)


def test_live_return_is_not_matched_to_later_purchase(report):
    expected = [
        (5, 1, 1, FRIDAY, -1, 120.0, date(2024, 3, 7), 100.0, 20.0),
        (7, 1, 1, SATURDAY, -2, 100.0, FRIDAY, 120.0, -40.0),
    ]
    assert_same_rows(report("return_price_gaps"), expected)


def test_reorder_level_review_includes_products_never_restocked(report):
    expected = [(1, 10, None, 6.0, None, None, None), (2, *[None] * 6)]
    assert_same_rows(report("reorder_level_review"), expected)


def test_margin_uses_cost_of_latest_delivery_before_sale_date(report):
    expected = [
        (date(2024, 3, 7), "Tools", "base", 1, 200.0, 1, 200.0, 0.0, 0.0, 0),
        (FRIDAY, "Tools", "scarce", 5, 300.0, 0, 0.0, 210.0, 90.0, 1),
        (SATURDAY, "Tools", "no_stock_data", 1, -200.0, 0, 0.0, -20.0, -180.0, 0),
    ]
    assert_same_rows(report("gold_margin_daily"), expected)


def test_stock_aging_allocates_stock_to_latest_deliveries_before_snapshot(report):
    expected = [(1, 2, FRIDAY, 4, 1, 280.0), (1, 1, FRIDAY, 5, 1, 250.0)]
    assert_same_rows(
        report("stock_aging"), [*expected, (2, None, FRIDAY, 4, None, None)]
    )
