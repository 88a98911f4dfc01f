"""Revenue over time: by year and month, quarter, ISO week, day and weekday.

All reports join the fact lines to the calendar (an inner join, so NULL and
out-of-calendar dates drop out) and aggregate before any window. Windows only
ever see one row per month or per day of the calendar, whose size is fixed by
the calendar range rather than by the number of order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.money import money_out, pct_out, ratio_out
from starmart.plans.aggregates import as_long, order_rollup
from starmart.star import Star


def _dated(star: Star, cols: list[str]) -> DataFrame:
    return star.with_date(cols=["date_key", *cols])


def monthly_revenue_by_year(star: Star, year: int | None = None) -> DataFrame:
    """Net revenue and distinct orders per calendar (year, month), optionally one year."""
    lines = _dated(star, ["year", "month", "month_name"])
    if year is not None:
        lines = lines.filter(F.col("year") == F.lit(year))
    agg = order_rollup(lines, ["year", "month", "month_name"], {"net": "net_revenue"})
    return agg.orderBy("year", "month").select(
        "year", "month", "month_name", money_out("net").alias("net_revenue"),
        as_long("orders").alias("orders"),
    )


def _year_month_sums(star: Star) -> DataFrame:
    lines = _dated(star, ["year", "month"])
    return lines.groupBy("year", "month").agg(F.sum("net_revenue").alias("net"))


def cumulative_revenue_by_year(star: Star) -> DataFrame:
    """Monthly net revenue with a running total that restarts every calendar year."""
    monthly = _year_month_sums(star)
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("ytd", F.sum("net").over(ytd)).orderBy("year", "month").select(
        "year", "month", money_out("net").alias("monthly_revenue"),
        money_out("ytd").alias("ytd_revenue"),
    )


def monthly_revenue_change_by_year(star: Star) -> DataFrame:
    """Month-over-month change on a true timeline; January compares with December.

    The previous row only counts if its month index is one less, so a month
    without lines is a gap (NULL previous revenue), not skipped.
    """
    monthly = _year_month_sums(star).withColumn("idx", F.col("year") * 12 + F.col("month") - 1)
    # One row per calendar month reaches this window.
    before = Window.orderBy("idx")
    joined = monthly.withColumn("prev", F.when(F.lag("idx").over(before) == F.col("idx") - 1, F.lag("net").over(before)))
    change = F.col("net") - F.col("prev")
    return joined.orderBy("year", "month").select(
        "year", "month",
        money_out("net").alias("revenue"),
        money_out("prev").alias("prev_revenue"),
        money_out(change).alias("change"),
        pct_out(change, "prev", 2).alias("change_pct"),
    )


def quarterly_revenue(star: Star) -> DataFrame:
    """Net revenue, profit, units and distinct orders per calendar (year, quarter)."""
    lines = _dated(star, ["year", "quarter"])
    agg = order_rollup(lines, ["year", "quarter"],
                       {"net": "net_revenue", "profit": "profit", "units": "quantity"})
    return agg.orderBy("year", "quarter").select(
        "year", "quarter", money_out("net").alias("net_revenue"),
        money_out("profit").alias("profit"), as_long("units").alias("units"),
        as_long("orders").alias("orders"),
    )


def weekly_revenue(star: Star) -> DataFrame:
    """Net revenue, orders and active days per (calendar year, ISO week)."""
    lines = _dated(star, ["year", "week_of_year"])
    agg = lines.groupBy("year", "week_of_year").agg(
        F.sum("net_revenue").alias("net"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("date_key").alias("days"),
    )
    return agg.orderBy("year", "week_of_year").select(
        "year", "week_of_year", money_out("net").alias("net_revenue"),
        as_long("orders").alias("orders"), as_long("days").alias("days"),
    )


def daily_revenue(star: Star) -> DataFrame:
    """Net revenue, lines, distinct orders and units for every day with lines."""
    lines = _dated(star, [])
    agg = order_rollup(lines, ["date_key"], {"net": "net_revenue", "units": "quantity"},
                       line_count="lines")
    return agg.orderBy("date_key").select(
        "date_key", as_long("lines").alias("lines"), as_long("orders").alias("orders"),
        as_long("units").alias("units"), money_out("net").alias("net_revenue"),
    )


def day_of_week_revenue(star: Star) -> DataFrame:
    """Net revenue, orders, active days and revenue per active day for each weekday."""
    lines = _dated(star, ["day_name"])
    agg = lines.groupBy("day_name").agg(
        F.sum("net_revenue").alias("net"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("date_key").alias("active_days"),
    )
    return agg.select(
        "day_name", money_out("net").alias("net_revenue"), as_long("orders").alias("orders"),
        as_long("active_days").alias("active_days"),
        ratio_out("net", "active_days", 2).alias("avg_daily_revenue"),
    )


def weekend_revenue_split(star: Star) -> DataFrame:
    """Share of net revenue and orders on weekends versus weekdays per year."""
    lines = _dated(star, ["year", "is_weekend"])
    agg = order_rollup(lines, ["year", "is_weekend"], {"net": "net_revenue"})
    # One row per (year, weekend flag): at most two rows per year partition.
    year_total = F.sum("net").over(Window.partitionBy("year"))
    return agg.withColumn("year_net", year_total).orderBy("year", "is_weekend").select(
        "year", "is_weekend", money_out("net").alias("net_revenue"),
        as_long("orders").alias("orders"),
        pct_out("net", "year_net", 1).alias("revenue_share_pct"),
    )


def category_month_revenue(star: Star) -> DataFrame:
    """Net revenue, profit, units and orders per (category, year, month)."""
    lines = star.with_date(star.with_product(cols=["product_key", "category"]),
                           cols=["date_key", "year", "month"])
    agg = order_rollup(lines, ["category", "year", "month"],
                       {"net": "net_revenue", "profit": "profit", "units": "quantity"})
    return agg.orderBy("category", "year", "month").select(
        "category", "year", "month", money_out("net").alias("net_revenue"),
        money_out("profit").alias("profit"), as_long("units").alias("units"),
        as_long("orders").alias("orders"),
    )


def moving_average_daily_revenue(star: Star, window_days: int = 7) -> DataFrame:
    """Daily net revenue with a trailing moving average over calendar days.

    Days without lines count as zero. The day spine runs from the first to the
    last day with lines and is at most as long as the calendar.
    """
    daily = _dated(star, []).groupBy("date_key").agg(F.sum("net_revenue").alias("net"))
    bounds = daily.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_key"))
    filled = spine.join(daily, "date_key", "left").withColumn(
        "net", F.coalesce(F.col("net"), F.lit(0).cast(T.DecimalType(28, 2)))
    )
    # One row per calendar day reaches this window.
    frame = Window.orderBy("date_key").rowsBetween(-(window_days - 1), Window.currentRow)
    return filled.select(
        "date_key",
        money_out("net").alias("net_revenue"),
        ratio_out(F.sum("net").over(frame), F.count(F.lit(1)).over(frame), 2).alias("avg_7d"),
    ).orderBy("date_key")


def average_order_value(star: Star) -> DataFrame:
    """Per (year, month): orders, mean order value, lines and units per order, largest order."""
    lines = _dated(star, ["year", "month"])
    per_order = lines.groupBy("year", "month", "order_id").agg(
        F.sum("net_revenue").alias("value"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
    )
    agg = per_order.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("value").alias("value"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.max("value").alias("max_value"),
    )
    return agg.orderBy("year", "month").select(
        "year", "month", as_long("orders").alias("orders"),
        ratio_out("value", "orders", 2).alias("avg_order_value"),
        ratio_out("lines", "orders", 2).alias("avg_lines"),
        ratio_out("units", "orders", 2).alias("avg_units"),
        money_out("max_value").alias("max_order_value"),
    )
