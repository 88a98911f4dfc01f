"""Jobs without a fixed answer, checked against exact or brute-force versions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import approx, quality

from .conftest import data_dir


@pytest.fixture(scope="module")
def star(spark):
    return jobs.star(spark, data_dir("sf0.01"))


def test_approximate_distinct_counts_are_close(star):
    got = {(r["year"], r["month"]): r for r in approx.approx_distinct_orders_by_month(star).collect()}
    exact = star.with_date(cols=["date_key", "year", "month"]).groupBy("year", "month").agg(
        F.countDistinct("order_id").alias("o"), F.countDistinct("customer_key").alias("c"))
    exact = {(r["year"], r["month"]): r for r in exact.collect()}
    assert set(got) == set(exact)
    for key, r in exact.items():
        for est, true in ((got[key]["approx_orders"], r["o"]), (got[key]["approx_customers"], r["c"])):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_quantiles_have_the_target_ranks(star):
    per = star.lines.groupBy("order_id").agg(F.sum("net_revenue").cast("double").alias("v"),
                                             F.min("date_key").alias("d"))
    per = per.join(star.dim_date.select(F.col("date_key").alias("d"), "year"), "d").toPandas()
    for r in approx.approx_order_value_quantiles(star).collect():
        values = sorted(per[per["year"] == r["year"]]["v"])
        n = len(values)
        assert r["orders"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_are_exact(star):
    total = star.lines.count()
    got = {r["product_key"]: r["approx_lines"] for r in approx.heavy_hitter_products(star).collect()}
    exact = {r["product_key"]: r["n"] for r in
             star.lines.groupBy("product_key").agg(F.count("*").alias("n")).collect()}
    assert got == {k: v for k, v in exact.items() if v >= 0.005 * total}


def test_sampled_estimate_is_exact_when_everything_is_sampled(star):
    exact = {r["year"]: float(r["t"]) for r in star.with_date(cols=["date_key", "year"])
             .groupBy("year").agg(F.sum("net_revenue").alias("t")).collect()}
    full = {r["year"]: r for r in approx.sampled_revenue_estimate(star, fraction=1.0).collect()}
    for year, total in exact.items():
        assert math.isclose(full[year]["estimate"], total, rel_tol=1e-12)
        assert full[year]["std_error"] == 0.0
    part = approx.sampled_revenue_estimate(star, fraction=0.2, seed=3).collect()
    for r in part:
        assert abs(r["estimate"] - exact[r["year"]]) <= 4 * r["std_error"]


def test_integrity_summary_agrees_with_the_checks(spark):
    source = data_dir("odd")
    summary = {(r["check_name"], r["subject"]): r for r in jobs.star_integrity_summary(spark, source).collect()}
    for r in jobs.check_not_null(spark, source).collect():
        row = summary[("not_null", f"{r['table_name']}.{r['column_name']}")]
        assert row["violations"] == r["null_rows"] and row["passed"] == (r["null_rows"] == 0)
    rejected = {r["reason"]: r["n"] for r in jobs.order_lines_quarantine(spark, source)
                .groupBy("reason").agg(F.count("*").alias("n")).collect()}
    for reason in quality.REJECTION_RULES:
        assert summary[("rejected", reason)]["violations"] == rejected.get(reason, 0)
    recon = {r["source"]: r for r in jobs.feed_reconciliation(spark, source).collect()}
    for src, r in recon.items():
        assert summary[("repeat", src)]["violations"] == r["raw_rows"] - r["distinct_lines"]
        assert r["accepted_lines"] + r["rejected_lines"] == r["distinct_lines"]
