"""Dimension loads: insert-if-new with first-wins and stable surrogate keys.

Every dimension follows the same rule. Feed rows missing a required value are
skipped. Per natural key, the valid row with the smallest
``(batch_id, row_in_batch)`` wins and later rows for that key are ignored,
even when they change an attribute. Winners whose key is not yet stored get
new surrogate keys above the stored maximum, in ``(batch_id, row_in_batch)``
order. Reloading a batch therefore changes nothing, and loading batches one
at a time in batch order gives the same table as one load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.calendar import calendar_columns
from starmart.operators.dedup import first_rows
from starmart.operators.numbering import batch_buckets, max_key, number_in_buckets

FEED_ORDER = ["batch_id", "row_in_batch"]

CUSTOMER_COLUMNS = ["customer_key", "customer_id", "full_name", "email", "age_group", "gender",
                    "loyalty_tier"]
CUSTOMER_REQUIRED = ["customer_id", "full_name"]

PRODUCT_COLUMNS = ["product_key", "product_id", "product_name", "category", "sub_category",
                   "brand", "unit_cost"]
PRODUCT_REQUIRED = ["product_id", "product_name", "category", "unit_cost"]

LOCATION_COLUMNS = ["location_key", "city", "state", "region", "pincode"]
LOCATION_REQUIRED = ["city", "state", "region"]
LOCATION_NATURAL_KEY = ["city", "state", "pincode"]

DATE_COLUMNS = ["date_key", "year", "quarter", "month", "month_name", "week_of_year",
                "day_of_month", "day_name", "is_weekend"]

# The calendar the reports use unless told otherwise.
DEFAULT_CALENDAR = (dt.date(2021, 1, 1), dt.date(2024, 12, 31))


def all_present(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_rows(feed: DataFrame, required: Sequence[str]) -> DataFrame:
    """Feed rows with every required column present."""
    return feed.filter(all_present(required))


def without_personal_data(customers: DataFrame, erased: Column) -> DataFrame:
    """Customers with name, email, age group and gender blanked where ``erased`` is true.

    The name is never NULL in the dimension, so it becomes ``erased``.
    """
    known = ~F.coalesce(erased, F.lit(False))
    blank = {"full_name": F.lit("erased"), "email": F.lit(None), "age_group": F.lit(None), "gender": F.lit(None)}
    return customers.withColumns({name: F.when(known, F.col(name)).otherwise(value) for name, value in blank.items()})


def feed_winners(feed: DataFrame, required: Sequence[str], natural_key: Sequence[str]) -> DataFrame:
    """Per natural key, the first valid feed row by ``(batch_id, row_in_batch)``."""
    return first_rows(valid_rows(feed, required), natural_key, FEED_ORDER)


def null_safe_match(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def insert_new(
    winners: DataFrame,
    existing: DataFrame | None,
    natural_key: Sequence[str],
    surrogate: str,
    columns: Sequence[str],
) -> DataFrame:
    """Key the winners not yet in ``existing``, continuing above its largest key."""
    start = 0
    fresh = winners
    if existing is not None:
        start = max_key(existing, surrogate)
        known = existing.select(*natural_key)
        fresh = winners.join(known, null_safe_match(winners, known, natural_key), "left_anti")
    keyed = number_in_buckets(fresh, batch_buckets(), FEED_ORDER, surrogate, start)
    return keyed.select(*columns)


def customer_rows(feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New ``dim_customer`` rows from ``customer_feed`` (all rows when nothing is stored)."""
    winners = feed_winners(feed, CUSTOMER_REQUIRED, ["customer_id"])
    return insert_new(winners, existing, ["customer_id"], "customer_key", CUSTOMER_COLUMNS)


def product_rows(feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New ``dim_product`` rows from ``product_feed``; a later cost change is ignored."""
    winners = feed_winners(feed, PRODUCT_REQUIRED, ["product_id"])
    return insert_new(winners, existing, ["product_id"], "product_key", PRODUCT_COLUMNS)


def location_rows(feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New ``dim_location`` rows from ``ship_locations``.

    ``(city, state, pincode)`` is the natural key, a NULL pincode equal to
    another NULL pincode, so re-delivering the same places adds nothing.
    """
    winners = feed_winners(feed, LOCATION_REQUIRED, LOCATION_NATURAL_KEY)
    return insert_new(winners, existing, LOCATION_NATURAL_KEY, "location_key", LOCATION_COLUMNS)


def date_rows(spark: SparkSession, start: dt.date, end: dt.date,
              existing: DataFrame | None = None) -> DataFrame:
    """Calendar rows for every day from ``start`` to ``end``, both included.

    Reversed bounds give no rows; days already stored are left out.
    """
    days = (end - start).days + 1
    spine = spark.range(max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast(T.IntegerType())).alias("date_key")
    )
    calendar = spine.withColumns(calendar_columns("date_key")).select(*DATE_COLUMNS)
    if existing is not None:
        calendar = calendar.join(existing.select("date_key"), "date_key", "left_anti")
    return calendar
