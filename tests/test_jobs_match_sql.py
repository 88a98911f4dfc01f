"""Every job with reference SQL equals it on the sample feeds and on the odd copy."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans.sql import available, reference_sql

from .compare import assert_same_rows
from .conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, name, dataset):
    source = data_dir(dataset)
    df = getattr(jobs, name)(spark, source)
    assert_same_rows(df, source, reference_sql(name))
