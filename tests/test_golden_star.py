"""The seven reports over a small hand-worked star, and calendar cases.

The star has seven invented lines covering a rank tie, a half-cent rounding,
a loss, an order spanning two categories, a shared product name, an unsold
product, a missing month, a second year, NULLs and an orphan place. Reports
run over it as stored tables, so every dimension is really joined.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from starmart.operators.dimensions import date_rows
from starmart.plans import reports, timeline
from starmart.star import Star


@pytest.fixture(scope="module")
def star(spark):
    customers = spark.createDataFrame(
        [(1, "C1", "Buyer One", "Gold"), (2, "C2", "Buyer Two", "Silver"), (3, "C3", "Buyer Three", None)],
        "customer_key bigint, customer_id string, full_name string, loyalty_tier string",
    )
    products = spark.createDataFrame(
        [(1, "P1", "Kettle", "Kitchen", D("10.00")), (2, "P2", "Toaster", "Kitchen", D("21.00")),
         (3, "P3", "Rake", "Garden", D("5.00")), (4, "P4", "Kettle", "Garden", D("8.00")),
         (5, "P5", "Hose", "Garden", D("7.00"))],
        "product_key bigint, product_id string, product_name string, category string, unit_cost decimal(18,2)",
    )
    places = spark.createDataFrame(
        [(1, "Alder", "Upland", "North", None), (2, "Birch", "Lowland", "South", None)],
        "location_key bigint, city string, state string, region string, pincode string",
    )
    dates = date_rows(spark, dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    d = dt.date
    facts = spark.createDataFrame(
        [
            (1, "ORD000001", 1, 1, d(2023, 1, 1), 1, 2, D("15.00"), D("0.00"), D("30.00"), D("30.00"), D("10.00"), 0),
            (2, "ORD000001", 1, 3, d(2023, 1, 1), 1, 1, D("6.30"), D("0.05"), D("6.30"), D("5.99"), D("0.99"), 1),
            (3, "ORD000002", 2, 2, d(2023, 1, 15), 2, 2, D("25.00"), D("0.20"), D("50.00"), D("40.00"), D("-2.00"), 0),
            (4, "ORD000002", 2, 1, d(2023, 1, 15), 2, 1, D("12.50"), D("0.20"), D("12.50"), D("10.00"), D("0.00"), 1),
            (5, "ORD000003", 3, 4, d(2023, 2, 10), 1, 3, D("10.00"), D("0.10"), D("30.00"), D("27.00"), D("3.00"), 0),
            (6, "ORD000004", 1, 3, d(2023, 4, 1), 2, 1, D("6.00"), None, D("6.00"), D("6.00"), D("1.00"), None),
            (7, "ORD000005", 2, 3, d(2024, 1, 5), 99, 2, D("7.00"), D("0.00"), D("14.00"), D("14.00"), D("4.00"), 0),
        ],
        "order_line_id bigint, order_id string, customer_key bigint, product_key bigint, date_key date, "
        "location_key bigint, quantity int, unit_price decimal(18,2), discount_pct decimal(5,2), "
        "gross_revenue decimal(18,2), net_revenue decimal(18,2), profit decimal(18,2), is_returned int",
    )
    return Star.from_tables(customers, products, places, dates, facts)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_category_performance(star):
    assert rows(reports.category_performance(star)) == [
        ("Kitchen", 2, 5, 80.0, 8.0, 13.3),
        ("Garden", 4, 7, 52.99, 8.99, 5.0),
    ]


def test_monthly_revenue(star):
    assert rows(reports.monthly_revenue(star)) == [
        ("January", 1, 85.99, 2), ("January", 1, 14.0, 1), ("February", 2, 27.0, 1), ("April", 4, 6.0, 1),
    ]


def test_monthly_revenue_by_year(star):
    found = timeline.monthly_revenue_by_year(star).select("year", "month", "net_revenue", "orders")
    assert sorted(rows(found)) == [(2023, 1, 85.99, 2), (2023, 2, 27.0, 1), (2023, 4, 6.0, 1), (2024, 1, 14.0, 1)]


def test_product_revenue_rank(star):
    assert rows(reports.product_revenue_rank(star)) == [
        ("Kettle", "Kitchen", 40.0, 1, 1), ("Toaster", "Kitchen", 40.0, 1, 1),
        ("Kettle", "Garden", 27.0, 3, 1), ("Rake", "Garden", 25.99, 4, 2),
    ]


def test_cumulative_revenue(star):
    assert rows(reports.cumulative_revenue(star)) == [
        ("January", 1, 99.99, 99.99), ("February", 2, 27.0, 126.99), ("April", 4, 6.0, 132.99),
    ]


def test_region_tier_revenue(star):
    assert rows(reports.region_tier_revenue(star)) == [
        ("North", "Gold", 1, 35.99), ("North", None, 1, 27.0), ("South", "Silver", 1, 50.0),
        ("South", "Gold", 1, 6.0),
    ]


def test_product_return_rate(star):
    assert rows(reports.product_return_rate(star)) == [
        ("Kettle", 3, 1, 33.3), ("Rake", 3, 1, 33.3), ("Toaster", 1, 0, 0.0),
    ]


def test_monthly_revenue_change(star):
    assert rows(reports.monthly_revenue_change(star)) == [
        ("January", 1, 99.99, None, None), ("February", 2, 27.0, 99.99, -72.99),
        ("April", 4, 6.0, 27.0, -21.0),
    ]


def test_calendar_rows(spark):
    cal = {r["date_key"]: tuple(r)[1:] for r in date_rows(spark, dt.date(2023, 1, 1), dt.date(2024, 12, 31)).collect()}
    assert cal[dt.date(2023, 1, 1)] == (2023, 1, 1, "January", 52, 1, "Sunday", 1)
    assert cal[dt.date(2023, 1, 2)] == (2023, 1, 1, "January", 1, 2, "Monday", 0)
    assert cal[dt.date(2023, 4, 1)] == (2023, 2, 4, "April", 13, 1, "Saturday", 1)
    assert cal[dt.date(2024, 2, 29)] == (2024, 1, 2, "February", 9, 29, "Thursday", 0)
    assert cal[dt.date(2024, 12, 30)] == (2024, 4, 12, "December", 1, 30, "Monday", 0)
    year = [v for k, v in cal.items() if k.year == 2023]
    assert len(year) == 365 and sum(v[-1] for v in year) == 105
    assert date_rows(spark, dt.date(2024, 1, 2), dt.date(2024, 1, 1)).count() == 0
