"""Totals that must agree between jobs on the same feeds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starmart import jobs

from .conftest import data_dir

SOURCE = "sf0.01"


@pytest.fixture(scope="module")
def source():
    return data_dir(SOURCE)


def total(df, col):
    return sum(r[col] or 0 for r in df.collect())


def test_monthly_totals_agree(spark, source):
    cum = jobs.cumulative_revenue(spark, source).collect()
    by_year = total(jobs.monthly_revenue_by_year(spark, source), "net_revenue")
    assert math.isclose(cum[-1]["cumulative_revenue"], by_year, abs_tol=0.01 * len(cum) * 4)
    change = jobs.monthly_revenue_change(spark, source).collect()
    steps = sum(r["change"] for r in change if r["change"] is not None)
    assert math.isclose(steps, change[-1]["revenue"] - change[0]["revenue"], abs_tol=0.01 * len(change))


def test_ytd_ends_at_the_year_total(spark, source):
    rows = jobs.cumulative_revenue_by_year(spark, source).collect()
    for year in {r["year"] for r in rows}:
        months = sorted((r for r in rows if r["year"] == year), key=lambda r: r["month"])
        assert math.isclose(months[-1]["ytd_revenue"], sum(r["monthly_revenue"] for r in months),
                            abs_tol=0.01 * len(months))


def test_weekend_shares_add_to_one_hundred(spark, source):
    rows = jobs.weekend_revenue_split(spark, source).collect()
    for year in {r["year"] for r in rows}:
        shares = [r["revenue_share_pct"] for r in rows if r["year"] == year]
        assert abs(sum(shares) - 100.0) <= 0.1 * len(shares)


def test_line_counts_add_up(spark, source):
    fact = jobs.fact_orders_load(spark, source)
    lines = fact.count()
    assert total(jobs.region_revenue(spark, source), "lines") == lines
    assert total(jobs.discount_band_summary(spark, source), "lines") == lines
    assert total(jobs.order_summary(spark, source), "lines") == lines
    assert total(jobs.fact_monthly_export(spark, source), "rows") == lines
    recon = jobs.feed_reconciliation(spark, source).collect()
    assert sum(r["accepted_lines"] for r in recon) == lines
    distinct = jobs.order_lines_dedup(spark, source).count()
    assert lines + jobs.order_lines_quarantine(spark, source).count() == distinct


def test_money_totals_add_up(spark, source):
    fact_net = float(jobs.fact_orders_load(spark, source).agg(F.sum("net_revenue")).first()[0])
    summary_net = float(jobs.order_summary(spark, source).agg(F.sum("net_revenue")).first()[0])
    assert summary_net == pytest.approx(fact_net, abs=1e-6)
    bands = jobs.discount_band_summary(spark, source).collect()
    assert sum(r["net_revenue"] for r in bands) == pytest.approx(fact_net, abs=0.01 * len(bands))


def test_new_places_add_up_to_the_dimension(spark, source):
    effect = total(jobs.location_reload_effect(spark, source), "new_places")
    assert effect == jobs.location_dim_load(spark, source).count()


def test_running_spend_ends_at_the_customer_total(spark, source):
    spend = jobs.customer_running_spend(spark, source)
    last = spend.groupBy("customer_key").agg(F.max_by("running_revenue", "order_seq").alias("last"),
                                             F.sum("order_revenue").alias("sum"))
    worst = last.select(F.max(F.abs(F.col("last") - F.col("sum")))).first()[0]
    assert worst <= 0.01 * 1000
