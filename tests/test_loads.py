"""Load rules on small invented batches: first wins, reloads, defaults, NULLs, exact IDs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import dimensions as dims
from starmart.operators import facts
from starmart.sources.feeds import conform, tagged_order_lines

T0 = dt.datetime(2024, 1, 1)


def customer_batch(spark, rows):
    df = spark.createDataFrame(
        rows, "customer_id string, full_name string, loyalty_tier string, batch_id long, row_in_batch int"
    )
    for c in ["email", "age_group", "gender"]:
        df = df.withColumn(c, df.loyalty_tier.substr(0, 0))
    return conform(df.withColumn("received_at", F.lit(T0)), "customer_feed")


def test_first_valid_row_wins_and_reloads_change_nothing(spark):
    first = customer_batch(spark, [("C1", "One", "Gold", 1, 1), ("C2", "Two", "Silver", 1, 2),
                                   ("C3", None, "Gold", 1, 3)])
    dim = dims.customer_rows(first).cache()
    assert sorted((r.customer_key, r.customer_id) for r in dim.collect()) == [(1, "C1"), (2, "C2")]
    later = customer_batch(spark, [("C1", "One", "Bronze", 2, 1), ("C4", "Four", "Gold", 2, 2),
                                   ("C3", "Three", None, 2, 3), ("C4", "Four", "Gold", 2, 2),
                                   ("c1", "Lower", "Gold", 2, 4)])
    new = dims.customer_rows(later, existing=dim)
    got = sorted((r.customer_key, r.customer_id, r.loyalty_tier) for r in new.collect())
    # C1 keeps its first row; C3 arrives valid later; IDs compare exactly, so c1 is new.
    assert got == [(3, "C4", "Gold"), (4, "C3", None), (5, "c1", "Gold")]
    both = dim.unionByName(new)
    again = dims.customer_rows(first.unionByName(later), existing=both)
    assert again.count() == 0


def test_one_load_equals_batch_by_batch(spark):
    b1 = customer_batch(spark, [("C1", "One", "Gold", 1, 2), ("C2", "Two", "Gold", 1, 1)])
    b2 = customer_batch(spark, [("C3", "Three", "Gold", 2, 1), ("C1", "Uno", "Silver", 2, 2)])
    whole = dims.customer_rows(b1.unionByName(b2))
    step = dims.customer_rows(b1)
    step = step.unionByName(dims.customer_rows(b2, existing=step))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, step.collect()))


def test_places_with_null_pincodes_are_one_place(spark):
    rows = [("Alder", "Upland", "North", None, 1, 1), ("Alder", "Upland", "South", None, 2, 1),
            ("Alder", "Upland", "North", "111111", 2, 2)]
    df = spark.createDataFrame(rows, "city string, state string, region string, pincode string, "
                                     "batch_id long, row_in_batch int")
    df = conform(df.withColumn("received_at", F.lit(T0)), "ship_locations")
    got = sorted((r.location_key, r.region, r.pincode) for r in dims.location_rows(df).collect())
    assert got == [(1, "North", None), (2, "North", "111111")]


def test_legacy_defaults_and_explicit_nulls(spark):
    base = "order_id string, line_no int, customer_id string, product_id string, order_date date, " \
           "ship_city string, ship_state string, ship_pincode string, quantity int, " \
           "unit_price decimal(18,2)"
    cur = spark.createDataFrame(
        [("ORD000001", 1, "C1", "P1", dt.date(2024, 1, 1), "A", "B", None, 1, Decimal("10.00"), None, None, T0)],
        base + ", discount_pct decimal(5,2), is_returned int, ingested_at timestamp_ntz",
    )
    old = spark.createDataFrame(
        [("ORD500001", 1, "C1", "P1", dt.date(2021, 1, 1), "A", "B", None, 1, Decimal("10.00"), T0)],
        base + ", ingested_at timestamp_ntz",
    )
    rows = {r.order_id: r for r in tagged_order_lines(cur, old).collect()}
    assert rows["ORD000001"].discount_pct is None and rows["ORD000001"].is_returned is None
    assert str(rows["ORD500001"].discount_pct) == "0.00" and rows["ORD500001"].is_returned == 0


def test_rejections_report_the_first_rule(spark):
    lines = spark.createDataFrame(
        [("ORD000001", 1, None, None, None, "current"), ("ORD000002", 1, "C9", "P1", 1, "current"),
         ("ORD000003", 1, "C1", None, 1, "current"), ("ORD000004", 1, "C1", "P1", 1, "current")],
        "order_id string, line_no int, customer_id string, product_id string, quantity int, source string",
    ).selectExpr("*", "CAST(5 AS DECIMAL(18,2)) AS unit_price", "CAST(0 AS DECIMAL(5,2)) AS discount_pct",
                 "'A' AS ship_city", "'B' AS ship_state", "CAST(NULL AS STRING) AS ship_pincode")
    customers = spark.createDataFrame([(1, "C1")], "customer_key bigint, customer_id string")
    products = spark.createDataFrame([(1, "P1", 2)], "product_key bigint, product_id string, unit_cost int") \
        .selectExpr("product_key", "product_id", "CAST(unit_cost AS DECIMAL(18,2)) AS unit_cost")
    places = spark.createDataFrame([], "location_key bigint, city string, state string, pincode string")
    classified = facts.classify(facts.resolve_keys(lines, customers, products, places))
    got = {r.order_id: r.reason for r in classified.collect()}
    assert got == {"ORD000001": "null_quantity", "ORD000002": "unknown_customer",
                   "ORD000003": "null_product", "ORD000004": None}


def test_conform_refuses_missing_columns(spark):
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([("C1",)], "customer_id string"), "customer_feed")
