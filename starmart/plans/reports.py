"""The seven business reports of the warehouse.

Each takes a ``Star`` and returns a lazy DataFrame with fixed output types:
money and percentages as doubles rounded half-up only on output, counts as
bigint, month and ranks as int. Sums stay exact decimals until then.

Report semantics worth knowing:

* returned lines count towards revenue, profit and units everywhere; only
  the return-rate report reads the flag;
* order counts are distinct ``order_id`` within a row, so they do not add up
  across rows when an order spans groups;
* products are grouped by name (and category), not by key, so different
  products sharing a name merge;
* the month-number reports fold all years into at most twelve rows;
* nothing is zero-filled: inner joins drop unsold products and empty months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.money import money_out, pct_out, ratio_out
from starmart.plans.aggregates import as_long, order_rollup
from starmart.star import Star

REPORT_NAMES = [
    "category_performance",
    "monthly_revenue",
    "product_revenue_rank",
    "cumulative_revenue",
    "region_tier_revenue",
    "product_return_rate",
    "monthly_revenue_change",
]


def category_performance(star: Star) -> DataFrame:
    """Orders, units, net revenue, profit and mean discount per category."""
    lines = star.with_product(cols=["product_key", "category"])
    agg = order_rollup(
        lines,
        ["category"],
        {"units": "quantity", "net": "net_revenue", "profit": "profit",
         "discount_sum": "discount_pct",
         "discount_lines": F.col("discount_pct").isNotNull().cast(T.LongType())},
        orders="total_orders",
    )
    # The mean discount skips lines without one, as an average does.
    out = agg.select(
        "category",
        as_long("total_orders").alias("total_orders"),
        as_long("units").alias("units_sold"),
        money_out("net").alias("net_revenue"),
        money_out("profit").alias("total_profit"),
        ratio_out("discount_sum", "discount_lines", 1, 100).alias("avg_discount_pct"),
    )
    return out.orderBy(F.desc("net_revenue"), "category")


def _monthly(star: Star, by_year: bool) -> DataFrame:
    keys = ["year", "month", "month_name"] if by_year else ["month", "month_name"]
    lines = star.with_date(cols=["date_key", *keys])
    return lines.groupBy(*keys).agg(F.sum("net_revenue").alias("net"))


def monthly_revenue(star: Star) -> DataFrame:
    """Net revenue and distinct orders per (year, month); the year is not shown."""
    lines = star.with_date(cols=["date_key", "year", "month", "month_name"])
    agg = order_rollup(lines, ["year", "month", "month_name"], {"net": "net_revenue"})
    return agg.orderBy("month", "year").select(
        "month_name",
        "month",
        money_out("net").alias("net_revenue"),
        as_long("orders").alias("orders"),
    )


def top_ranked(groups: DataFrame, measure: str, k: int, ties: list[str],
               partition: list[str]) -> DataFrame:
    """The ``k`` first groups by ``measure`` descending (``ties`` ascending), ranked.

    Every group with a higher measure than a kept group is kept too, so the
    overall rank and the rank within ``partition`` computed over the kept
    groups equal those over all groups. Only ``k`` rows reach the windows.
    """
    top = groups.orderBy(F.desc(measure), *ties).limit(k)
    overall = Window.orderBy(F.desc(measure))
    within = Window.partitionBy(*partition).orderBy(F.desc(measure))
    return top.withColumns(
        {
            "overall_rank": F.rank().over(overall).cast(T.IntegerType()),
            "rank_in_category": F.rank().over(within).cast(T.IntegerType()),
        }
    )


def product_revenue_rank(star: Star, k: int = 10) -> DataFrame:
    """Top ``k`` (product_name, category) groups by net revenue, with two ranks."""
    lines = star.with_product(cols=["product_key", "product_name", "category"])
    groups = lines.groupBy("product_name", "category").agg(F.sum("net_revenue").alias("revenue"))
    ranked = top_ranked(groups, "revenue", k, ["product_name", "category"], ["category"])
    return ranked.orderBy("overall_rank", "product_name", "category").select(
        "product_name",
        "category",
        money_out("revenue").alias("net_revenue"),
        "overall_rank",
        "rank_in_category",
    )


def cumulative_revenue(star: Star) -> DataFrame:
    """Net revenue per month number (years folded) with a running total."""
    monthly = _monthly(star, by_year=False)
    # At most twelve rows reach this window.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cum", F.sum("net").over(running)).orderBy("month").select(
        "month_name",
        "month",
        money_out("net").alias("monthly_revenue"),
        money_out("cum").alias("cumulative_revenue"),
    )


def region_tier_revenue(star: Star) -> DataFrame:
    """Distinct orders and net revenue per (ship-to region, loyalty tier)."""
    lines = star.with_customer(star.with_location(cols=["location_key", "region"]),
                               cols=["customer_key", "loyalty_tier"])
    agg = order_rollup(lines, ["region", "loyalty_tier"], {"net": "net_revenue"})
    out = agg.select(
        "region",
        "loyalty_tier",
        as_long("orders").alias("orders"),
        money_out("net").alias("net_revenue"),
    )
    return out.orderBy("region", F.desc("net_revenue"), "loyalty_tier")


def product_return_rate(star: Star, k: int = 8) -> DataFrame:
    """The ``k`` product names with the highest share of returned lines."""
    lines = star.with_product(cols=["product_key", "product_name"])
    groups = lines.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.sum("is_returned").alias("returned"),
    )
    rated = groups.withColumn("return_rate_pct", pct_out("returned", "total_lines", 1))
    top = rated.orderBy(F.desc_nulls_last("return_rate_pct"), "product_name").limit(k)
    return top.select(
        "product_name",
        as_long("total_lines").alias("total_lines"),
        as_long("returned").alias("returned"),
        "return_rate_pct",
    )


def monthly_revenue_change(star: Star) -> DataFrame:
    """Net revenue per month number with the previous month's and the change."""
    monthly = _monthly(star, by_year=False)
    # At most twelve rows reach this window.
    prev = F.lag("net").over(Window.orderBy("month"))
    return monthly.withColumn("prev", prev).orderBy("month").select(
        "month_name",
        "month",
        money_out("net").alias("revenue"),
        money_out("prev").alias("prev_month_rev"),
        money_out(F.col("net") - F.col("prev")).alias("change"),
    )


REPORTS = {
    "category_performance": category_performance,
    "monthly_revenue": monthly_revenue,
    "product_revenue_rank": product_revenue_rank,
    "cumulative_revenue": cumulative_revenue,
    "region_tier_revenue": region_tier_revenue,
    "product_return_rate": product_return_rate,
    "monthly_revenue_change": monthly_revenue_change,
}
