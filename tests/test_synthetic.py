"""Synthetic orders: the documented distributions, and identical rows on any layout."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starmart import jobs

from .conftest import data_dir


@pytest.fixture(scope="module")
def generated(spark):
    return jobs.synthetic_orders(spark, data_dir("sf0.01")).cache()


def test_lines_per_order_discounts_and_returns(generated):
    lines = generated.count()
    orders = generated.select("order_id").distinct().count()
    assert orders == 20_000
    assert abs(lines / orders - 3.5) <= 0.05
    shares = {r["discount_pct"]: r["n"] / lines
              for r in generated.groupBy("discount_pct").agg(F.count("*").alias("n")).collect()}
    assert abs(float(shares[min(shares)]) - 3 / 7) <= 0.01
    for d, share in shares.items():
        if d != min(shares):
            assert abs(share - 1 / 7) <= 0.01
    returned = generated.agg(F.avg("is_returned")).first()[0]
    assert abs(returned - 0.04) <= 0.01


def test_members_are_drawn_uniformly(generated):
    per_order = generated.select("order_id", "location_key").distinct()
    n = per_order.count()
    counts = [r["n"] for r in per_order.groupBy("location_key").agg(F.count("*").alias("n")).collect()]
    k = len(counts)
    p = 1 / k
    se = math.sqrt(n * p * (1 - p))
    assert all(abs(c - n * p) <= 5 * se for c in counts)


def test_measures_follow_the_line_rules(generated):
    bad = generated.filter(
        (F.col("quantity") < 1) | (F.col("quantity") > 5)
        | (F.col("gross_revenue") != F.round(F.col("quantity") * F.col("unit_price"), 2))
        | (F.col("net_revenue") != F.round(F.col("gross_revenue") * (1 - F.col("discount_pct")), 2))
    )
    assert bad.count() == 0


def test_same_rows_whatever_the_partitioning(spark, generated):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = jobs.synthetic_orders(spark, data_dir("sf0.01"))
        assert again.exceptAll(generated).count() == 0
        assert generated.exceptAll(again).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_second_run_appends_new_order_ids(spark):
    from starmart.warehouse import Warehouse, scratch_root

    wh = Warehouse(spark, scratch_root(spark, "synthetic-test"))
    first = {r["table_name"]: r["row_count"] for r in wh.load_synthetic(data_dir("sf0.001"), 500).collect()}
    second = {r["table_name"]: r["row_count"]
              for r in wh.load_synthetic(data_dir("sf0.001"), 500, first_order_no=501).collect()}
    assert second["dim_customer"] == first["dim_customer"]
    fact = wh.table("fact_orders")
    assert fact.select("order_id").distinct().count() == 1000
    assert fact.select("order_line_id").distinct().count() == second["fact_orders"]
