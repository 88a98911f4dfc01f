"""Physical plans stay on the JVM and never pair rows blindly."""

from __future__ import annotations

import contextlib
import io

import pytest

from starmart import jobs
from starmart.plans.sql import available

from .conftest import data_dir

# Jobs whose plans are read here; loads that write tables are left out.
WRITES = {"warehouse_load", "warehouse_load_restart", "load_row_counts", "reports_run",
          "fact_monthly_export", "customer_dim_incremental", "fact_append_incremental",
          "stream_fact_append", "stream_daily_revenue", "stream_customer_spend",
          "stream_line_dedup", "stream_ingest_hourly_counts"}
PLANNED = [n for n in available() if n not in WRITES]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_cartesian_products_or_python_rows(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in text, (name, word)


def test_feed_scans_read_only_needed_columns(spark):
    text = plan_text(jobs.category_performance(spark, data_dir("sf0.001")))
    customer_scans = [line for line in text.splitlines()
                      if line.startswith("ReadSchema") and "full_name" in line]
    assert all("email" not in line for line in customer_scans)
