"""Steps over all order lines run once, and give what the plain way gives. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starmart import jobs, session
from starmart.operators import facts
from starmart.plans import  pricing, products
from starmart.sources.feeds import FEED_SCHEMAS, ORDER_LINES_SCHEMA
from starmart.star import Star

from .conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feeds(spark):
    """Lines of three orders, one with two buyers and one sent twice, and their dimensions."""
    day = dt.date(2023, 5, 1)

    def line(order, no, customer, product, hour, price="9.00"):
        return (order, no, customer, product, day, "Alder", "Upland", None, 1, D(price), D("0.00"), 0, dt.datetime(2023, 5, 1, hour))

    lines = [line("ORD000001", 1, "C1", "P1", 3), line("ORD000001", 1, "C1", "P1", 1, "8.00"), line("ORD000001", 2, "C2", "P2", 1),
             line("ORD000002", 1, None, "P1", 2), line("ORD000003", 1, "C9", "P9", 2)]
    return (
        spark.createDataFrame(lines, ORDER_LINES_SCHEMA).withColumn("source", F.lit("order_lines")),
        spark.createDataFrame([("C1", 1, "Gold"), ("C2", 2, None)], "customer_id string, customer_key long, loyalty_tier string"),
        spark.createDataFrame([("P1", 1, D("5.00")), ("P2", 2, D("6.00"))], "product_id string, product_key long, unit_cost decimal(18,2)"),
        spark.createDataFrame([("Alder", "Upland", None, 7)], "city string, state string, pincode string, location_key long"),
    )


@pytest.mark.parametrize("small", [True, False])
def test_distinct_lines_find_the_same_keys(feeds, small):
    lines, *dimensions = feeds
    carry = {"customer": ["loyalty_tier"]}
    found = facts.resolve_distinct_lines(lines, *dimensions, broadcast_customers=small, carry=carry)
    plain = facts.resolve_keys(facts.distinct_lines(lines), *dimensions, carry=carry).select(*found.columns)
    assert found.count() == 4
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()


def test_lines_stay_with_their_order_when_customers_are_many(spark, feeds):
    lines, *dimensions = feeds
    found = facts.resolve_distinct_lines(lines, *dimensions, broadcast_products=True, broadcast_locations=True)
    nodes = plan(found.groupBy("order_id").agg(F.sum("customer_key")))
    assert nodes.index("Join") < nodes.index("Exchange")


def test_lines_of_a_popular_product_are_not_dealt_by_product(feeds, monkeypatch):
    # Of five lines three are for P1, which is looked up apart from the less common P2 and P9.
    monkeypatch.setattr(facts, "BROADCAST_ROW_LIMIT", 2)
    lines, *dimensions = feeds
    found = facts.resolve_distinct_lines(lines, *dimensions, rows=5)
    plain = facts.resolve_keys(facts.distinct_lines(lines), *dimensions).select(*found.columns)
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()
    nodes = plan(found).splitlines()
    dealt = [n for n, node in enumerate(nodes) if "hashpartitioning(product_id" in node and "REPARTITION" in node]
    assert dealt and all("unit_price" not in nodes[n + 1] for n in dealt)
    assert sum("LeftAnti" in node for node in nodes) == 2


def test_more_lines_are_shared_by_more_tasks(feeds, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    lines, *dimensions = feeds
    found = facts.resolve_distinct_lines(lines, *dimensions, rows=60)
    plain = facts.resolve_keys(facts.distinct_lines(lines), *dimensions).select(*found.columns)
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()
    assert "order_id" in plan(found) and found.rdd.getNumPartitions() == 30


def test_tasks_stay_small_when_the_session_has_enough_partitions(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    # Eight partitions suffice for sixty rows, yet must not be merged into one.
    dealt = session.dealt_by(spark.range(60), ["id"], 60)
    assert dealt.rdd.getNumPartitions() == 8
    assert session.dealt_by(spark.range(10), ["id"], 10).rdd.getNumPartitions() == 1


@pytest.mark.parametrize(("job", "scans"), [
    ("monthly_revenue_change_by_year", 1), ("product_pair_counts", 0), ("customer_segments", 0), ("top_customers", 0),
    # Required columns and repeats are counted in the feed itself.
    ("star_integrity_summary", 2),
])
def test_the_feed_is_read_once_for_its_lines(spark, job, scans):
    nodes = plan(getattr(jobs, job)(spark, data_dir("sf0.001")))
    assert nodes.count("/order_lines.parquet") == scans


@pytest.fixture(scope="module")
def shop(spark):
    """Two orders, the first of which spans two categories and two regions."""
    day = dt.date(2023, 5, 1)
    lines = [("A", 1, 1, day, 1, D("10.00")), ("A", 2, 1, day, 1, D("20.00")), ("A", 1, 2, day, 1, D("30.00")), ("B", 1, 1, day, 2, D("40.00"))]
    return Star.from_tables(
        None, spark.createDataFrame([(1, "P1", "Toys", D("5.00")), (2, "P2", "Tools", D("6.00"))], "product_key long, product_id string, category string, unit_cost decimal(18,2)"),
        spark.createDataFrame([(1, "North"), (2, "South")], "location_key long, region string"),
        spark.createDataFrame([(day, 2023, 5)], "date_key date, year int, month int"),
        spark.createDataFrame(lines, "order_id string, product_key long, location_key long, date_key date, quantity int, net_revenue decimal(18,2)"),
    )


def test_subtotals_take_sums_and_not_lines(shop):
    found = products.region_category_subtotals(shop)
    assert {(r.level, r.region, r.category): (r.lines, r.orders, r.net_revenue) for r in found.collect()} == {
        ("detail", "North", "Toys"): (2, 2, 50.0), ("detail", "North", "Tools"): (1, 1, 20.0), ("detail", "South", "Toys"): (1, 1, 30.0),
        ("region", "North", None): (3, 2, 70.0), ("region", "South", None): (1, 1, 30.0), ("total", None, None): (4, 2, 100.0),
    }
    expand = [line for line in plan(found).splitlines() if "Expand" in line]
    assert expand and not any("order_id" in line for line in expand)


def test_margins_share_many_lines_among_tasks(spark, shop, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    costs = spark.createDataFrame([], FEED_SCHEMAS["product_feed"])
    found = pricing.product_margin_trend(replace(shop, line_rows=60), costs)
    assert {(r.product_id, r.units, r.cost) for r in found.collect()} == {("P1", 4, D("20.00")), ("P2", 1, D("6.00"))}
    assert re.search(r"hashpartitioning\(product_id#\d+, 30\)", plan(found))


def test_loaded_lines_and_rejects_are_stored_together(feeds):
    lines, *dimensions = feeds
    classified = facts.classify(facts.resolve_distinct_lines(lines, *dimensions))
    stored = facts.with_verdicts_and_ids(
        classified, ["order_line_id", *facts.LINE_KEY, "ingested_at", "date_key", "net_revenue"], ["order_id", "ship_city", "reason"], 10, 5
    )
    # Amounts follow from other columns, so they aren't stored for the numbering.
    assert "net_revenue" not in "".join(re.findall("ReadSchema: [^\n]*", plan(stored)))
    found = {(r.order_id, r.line_no): (r.order_line_id, r.net_revenue, r.ship_city, r.reason) for r in stored.collect()}
    assert found == {
        ("ORD000001", 1): (11, D("8.00"), None, None), ("ORD000001", 2): (12, D("9.00"), None, None),
        ("ORD000002", 1): (13, None, "Alder", "null_customer"), ("ORD000003", 1): (14, None, "Alder", "unknown_customer"),
    }
