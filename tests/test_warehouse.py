"""The stored warehouse: restarts, repeats and incremental runs equal one clean load."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart import jobs
from starmart.sources.feeds import read_feed, read_order_lines
from starmart.warehouse import LoadStopped, Warehouse, zoneless

from .conftest import data_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("clean")))
    wh.load(data_dir("odd"))
    return wh


@pytest.mark.parametrize("stop", [{"stop_after": "dim_customer"}, {"stop_after": "dim_date"},
                                  {"stop_inside_facts": True}])
def test_stopped_load_resumes_to_the_clean_tables(spark, tmp_path, clean, stop):
    wh = Warehouse(spark, str(tmp_path))
    with pytest.raises(LoadStopped):
        wh.load(data_dir("odd"), **stop)
    wh.load(data_dir("odd"))
    wh.load(data_dir("odd"))
    for name in ["dim_customer", "dim_product", "dim_location", "dim_date", "fact_orders"]:
        assert rows(wh.table(name)) == rows(clean.table(name)), name


def test_stored_tables_equal_the_derived_star(spark, clean):
    source = data_dir("odd")
    assert rows(clean.table("dim_customer")) == rows(jobs.customer_dim_load(spark, source))
    assert rows(clean.table("fact_orders")) == rows(jobs.fact_orders_load(spark, source))


def test_report_rows_match_reports_over_the_derived_star(spark, clean):
    from starmart.plans import reports

    out = {r["report_name"]: r["row_count"] for r in clean.run_reports(reports.REPORTS).collect()}
    derived = jobs.star(spark, data_dir("odd"))
    for name, fn in reports.REPORTS.items():
        assert out[name] == fn(derived).count(), name


STAR_JOBS = [
    jobs.category_performance, jobs.monthly_revenue, jobs.product_revenue_rank, jobs.cumulative_revenue,
    jobs.region_tier_revenue, jobs.product_return_rate, jobs.monthly_revenue_change, jobs.quarterly_revenue,
    jobs.customer_lifetime_value, jobs.rfm_scores, jobs.region_revenue, jobs.order_summary, jobs.unsold_products,
]


@pytest.mark.parametrize("job", STAR_JOBS, ids=lambda job: job.__name__)
def test_jobs_read_a_stored_warehouse(spark, clean, job):
    stored, derived = job(spark, clean), job(spark, data_dir("odd"))
    assert sorted(map(str, stored.collect())) == sorted(map(str, derived.collect()))


def test_sql_names_the_committed_tables(spark, tmp_path, clean):
    clean.create_views("shop_")
    found = spark.sql("SELECT count(*) AS n FROM shop_fact_orders JOIN shop_dim_product USING (product_key)").first().n
    assert found == clean.table("fact_orders").count() > 0
    stopped = Warehouse(spark, str(tmp_path))
    with pytest.raises(LoadStopped):
        stopped.load(data_dir("odd"), stop_inside_facts=True)
    stopped.create_views("stopped_")
    assert spark.table("stopped_fact_orders").count() == 0
    assert spark.table("stopped_dim_product").count() == clean.table("dim_product").count()


def test_feeds_may_be_folders_behind_a_scheme(spark, tmp_path):
    feed = read_feed(spark, data_dir("odd"), "ship_locations")
    feed.write.parquet(str(tmp_path / "ship_locations"))
    assert read_feed(spark, f"file://{tmp_path}", "ship_locations").count() == feed.count()


def test_incremental_runs_equal_one_load(spark):
    source = data_dir("odd")
    assert rows(jobs.customer_dim_incremental(spark, source)) == rows(jobs.customer_dim_load(spark, source))
    assert rows(jobs.fact_append_incremental(spark, source)) == rows(jobs.fact_orders_load(spark, source))


def test_export_rewrites_only_affected_partitions(spark, tmp_path):
    from pyspark.sql import functions as F

    wh = Warehouse(spark, str(tmp_path))
    fact = jobs.fact_orders_load(spark, data_dir("sf0.001"))
    first = wh.export_monthly(fact)
    assert sum(r["rows"] for r in first.collect()) == fact.count()
    one_month = fact.filter((F.year("date_key") == 2022) & (F.month("date_key") == 3))
    again = wh.export_monthly(one_month.limit(1))
    assert [(r["year"], r["month"], r["rows"]) for r in again.collect()] == [(2022, 3, 1)]
    stored = spark.read.parquet(wh.path("exports/fact_monthly"))
    assert stored.count() == fact.count() - one_month.count() + 1


def test_whole_load_after_incremental_runs_completes_the_tables(spark, tmp_path, clean):
    wh = Warehouse(spark, str(tmp_path))
    wh.create()
    source = data_dir("odd")
    wh.load_customers_incremental(read_feed(spark, source, "customer_feed"), up_to_batch=3)
    wh.load(source)
    wh.load_customers_incremental(read_feed(spark, source, "customer_feed"))
    wh.append_facts_incremental(read_order_lines(spark, source))
    wh.load(source)
    for name in ("dim_customer", "dim_product", "dim_location", "dim_date", "fact_orders"):
        assert wh.table(name).count() == clean.table(name).count(), name


def test_marks_do_not_depend_on_the_machines_time_zone(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        moment = dt.datetime(2024, 3, 1, 12, 30, 0, 5)
        found = spark.range(1).select(zoneless(moment).cast("string").alias("m")).first().m
    finally:
        monkeypatch.undo()
        time.tzset()
    assert found == "2024-03-01 12:30:00.000005"
