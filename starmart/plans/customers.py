"""Customer analytics: lifetime value, ranking, order sequences, cohorts, RFM.

One reseller account places about a tenth of all orders, so nothing here
puts all of a customer's rows in one task:

* per-customer totals are aggregations with partial combining before the
  shuffle;
* order sequences are built in two levels. Orders are counted per
  ``(customer, day)``; a window over a customer's active days (bounded by the
  calendar, not by the order count) gives each day's offset and previous active
  day; then orders are numbered within their ``(customer, day)``;
* first months and cohorts come from one row per active customer-month;
* global ranks come from a range-partitioned numbering, never from a window
  without a partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.calendar import month_start, months_between_starts
from starmart.functions.money import money_out, pct_out, ratio_out
from starmart.operators.numbering import number_globally
from starmart.plans.aggregates import as_long, order_rollup
from starmart.session import checkpoint_dir, stored_once
from starmart.star import Star


def customer_lifetime_value(star: Star) -> DataFrame:
    """Per customer with lines: orders, lines, units, revenue, profit, returns, first and last dates."""
    lines = star.lines
    agg = order_rollup(
        lines, ["customer_key"],
        {"units": "quantity", "net": "net_revenue", "profit": "profit",
         "returned": "is_returned"},
        line_count="lines",
    )
    dates = lines.groupBy("customer_key").agg(
        F.min("date_key").alias("first_order_date"), F.max("date_key").alias("last_order_date")
    )
    ids = star.dim_customer.select("customer_key", "customer_id")
    return agg.join(dates, "customer_key").join(ids, "customer_key").select(
        "customer_key", "customer_id", as_long("orders").alias("orders"),
        as_long("lines").alias("lines"), as_long("units").alias("units"),
        money_out("net").alias("net_revenue"), money_out("profit").alias("profit"),
        F.coalesce(as_long("returned"), F.lit(0).cast(T.LongType())).alias("returned_lines"),
        "first_order_date", "last_order_date",
    )


def top_customers(star: Star, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest net revenue, with rank and share of the total.

    Every customer ranked above a kept one is kept too, so ranks computed over
    the ``k`` rows equal ranks over all customers.
    """
    lines = star.with_customer(cols=["customer_key", "customer_id", "loyalty_tier"])
    # The total and the ranking both need every customer: the lines are derived for them once.
    per = stored_once(order_rollup(lines, ["customer_key", "customer_id", "loyalty_tier"], {"net": "net_revenue"}))
    total = per.agg(F.sum("net")).scalar()
    top = per.orderBy(F.desc("net"), "customer_id").limit(k)
    rank = F.rank().over(Window.orderBy(F.desc("net")))
    return top.select(
        "customer_key", "customer_id", "loyalty_tier", money_out("net").alias("net_revenue"),
        as_long("orders").alias("orders"), rank.cast(T.IntegerType()).alias("rank"),
        pct_out("net", total, 3).alias("share_pct"),
    ).orderBy("rank", "customer_id")


def order_headers(star: Star) -> DataFrame:
    """One row per order with a customer and a date: customer_key, order_id, order_date, revenue.

    The customer is the smallest non-NULL key on the order's lines and the
    date its smallest non-NULL date.
    """
    per_order = star.lines.groupBy("order_id").agg(
        F.min("customer_key").alias("customer_key"),
        F.min("date_key").alias("order_date"),
        F.sum("net_revenue").alias("order_revenue"),
    )
    return per_order.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())


def sequenced_orders(headers: DataFrame) -> DataFrame:
    """Number each customer's orders by (order_date, order_id) and find the previous date.

    Adds order_seq, prev_order_date and running_revenue (the customer's
    revenue up to and including the order).
    """
    days = headers.groupBy("customer_key", "order_date").agg(
        F.count(F.lit(1)).alias("day_orders"), F.sum("order_revenue").alias("day_revenue")
    )
    # A customer's active days: bounded by the length of the order calendar.
    by_day = Window.partitionBy("customer_key").orderBy("order_date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "customer_key", "order_date",
        F.coalesce(F.sum("day_orders").over(earlier), F.lit(0)).alias("seq_offset"),
        F.coalesce(F.sum("day_revenue").over(earlier), F.lit(0)).alias("revenue_offset"),
        F.lag("order_date").over(by_day).alias("prev_active_day"),
    )
    within_day = Window.partitionBy("customer_key", "order_date").orderBy("order_id")
    running_within = within_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.row_number().over(within_day)
    numbered = headers.join(days, ["customer_key", "order_date"]).withColumns(
        {
            "_pos": position,
            "_run": F.sum("order_revenue").over(running_within),
        }
    )
    return numbered.select(
        "customer_key", "order_id", "order_date", "order_revenue",
        (F.col("seq_offset") + F.col("_pos")).cast(T.IntegerType()).alias("order_seq"),
        F.when(F.col("_pos") > 1, F.col("order_date")).otherwise(F.col("prev_active_day"))
        .alias("prev_order_date"),
        (F.col("revenue_offset") + F.col("_run")).alias("running_revenue"),
    )


def customer_order_gaps(star: Star) -> DataFrame:
    """For every order, the days since the same customer's previous order."""
    seq = sequenced_orders(order_headers(star))
    return seq.select(
        "customer_key", "order_id", "order_date", "order_seq", "prev_order_date",
        F.datediff("order_date", "prev_order_date").cast(T.IntegerType()).alias("gap_days"),
    )


def customer_running_spend(star: Star) -> DataFrame:
    """Each customer's cumulative net revenue after every order, in order sequence."""
    seq = sequenced_orders(order_headers(star))
    return seq.select(
        "customer_key", "order_id", "order_seq", money_out("order_revenue").alias("order_revenue"),
        money_out("running_revenue").alias("running_revenue"),
    )


def customer_months(star: Star) -> DataFrame:
    """One row per (customer, active calendar month) with revenue and the first month.

    Only lines with a customer and a calendar date count.
    """
    lines = star.with_date(cols=["date_key"]).filter(F.col("customer_key").isNotNull())
    months = lines.groupBy("customer_key", month_start("date_key").alias("month_start")).agg(
        F.sum("net_revenue").alias("revenue")
    )
    # A customer's active months: at most the months of the calendar.
    first = F.min("month_start").over(Window.partitionBy("customer_key"))
    return months.withColumn("first_month", first)


def new_vs_returning_customers(star: Star) -> DataFrame:
    """Per (year, month): new and returning ordering customers and their revenue."""
    months = customer_months(star)
    is_new = F.col("month_start") == F.col("first_month")
    agg = months.groupBy("month_start").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.sum(F.when(is_new, F.col("revenue"))).alias("new_rev"),
        F.sum(F.when(~is_new, F.col("revenue"))).alias("ret_rev"),
    )
    zero = F.lit(0).cast(T.DecimalType(28, 2))
    return agg.orderBy("month_start").select(
        F.year("month_start").cast(T.IntegerType()).alias("year"),
        F.month("month_start").cast(T.IntegerType()).alias("month"),
        as_long("new_customers").alias("new_customers"),
        as_long("returning_customers").alias("returning_customers"),
        money_out(F.coalesce("new_rev", zero)).alias("new_revenue"),
        money_out(F.coalesce("ret_rev", zero)).alias("returning_revenue"),
    )


def cohort_retention(star: Star) -> DataFrame:
    """Share of each first-month cohort active in each later month."""
    months = customer_months(star).withColumn(
        "months_since", months_between_starts("first_month", "month_start")
    )
    active = months.groupBy("first_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = active.filter(F.col("months_since") == 0).select(
        "first_month", F.col("active_customers").alias("cohort_size")
    )
    return active.join(sizes, "first_month").orderBy("first_month", "months_since").select(
        F.col("first_month").alias("cohort_month"), "months_since",
        as_long("cohort_size").alias("cohort_size"),
        as_long("active_customers").alias("active_customers"),
        pct_out("active_customers", "cohort_size", 2).alias("retention_pct"),
    )


def loyalty_tier_revenue(star: Star) -> DataFrame:
    """Customers, orders, net revenue and average order value per loyalty tier."""
    lines = star.with_customer(cols=["customer_key", "loyalty_tier"])
    agg = lines.groupBy("loyalty_tier").agg(
        F.countDistinct("customer_key").alias("customers"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("net_revenue").alias("net"),
    )
    return agg.select(
        "loyalty_tier", as_long("customers").alias("customers"), as_long("orders").alias("orders"),
        money_out("net").alias("net_revenue"),
        ratio_out("net", "orders", 2).alias("avg_order_value"),
    )


def dormant_customers(star: Star, as_of: dt.date = dt.date(2024, 12, 31), days: int = 180) -> DataFrame:
    """Customers without an order in the ``days`` days before ``as_of``, never-buyers included."""
    lines = star.lines
    last = lines.filter(F.col("date_key") <= F.lit(as_of)).groupBy("customer_key").agg(
        F.max("date_key").alias("last_order_date")
    )
    lifetime = order_rollup(lines, ["customer_key"], orders="lifetime_orders")
    cutoff = F.date_sub(F.lit(as_of), days)
    out = star.dim_customer.select("customer_key", "customer_id", "loyalty_tier").join(
        last, "customer_key", "left"
    ).join(lifetime, "customer_key", "left")
    return out.filter(
        F.col("last_order_date").isNull() | (F.col("last_order_date") < cutoff)
    ).select(
        "customer_key", "customer_id", "loyalty_tier", "last_order_date",
        F.coalesce(as_long("lifetime_orders"), F.lit(0).cast(T.LongType())).alias("lifetime_orders"),
    )


def worst_first_rank(df: DataFrame, value: str, worst_first, name: str) -> DataFrame:
    """Add ``name`` = 1 + number of rows strictly worse on ``value`` (ties share the rank).

    Rows are numbered in worst-first order over a range-partitioned sort, and
    each value takes the smallest position among its rows.
    """
    numbered = number_globally(
        df.select(F.col("customer_key").alias("_row"), F.col(value).alias("_value")), [worst_first("_value"), "_row"], "_pos"
    )
    first_pos = numbered.groupBy("_value").agg(F.min("_pos").alias(name))
    return df.join(first_pos, F.col(value) == F.col("_value")).drop("_value")


def rfm_scores(star: Star, as_of: dt.date = dt.date(2024, 12, 31), buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1 worst to 5 best) per customer."""
    lines = star.with_date(cols=["date_key"]).filter(F.col("customer_key").isNotNull())
    per = order_rollup(lines, ["customer_key"], {"monetary": "net_revenue"},
                       orders="frequency")
    last = lines.groupBy("customer_key").agg(F.max("date_key").alias("last_day"))
    base = per.join(last, "customer_key").withColumn(
        "recency_days", F.datediff(F.lit(as_of), "last_day").cast(T.IntegerType())
    ).drop("last_day")
    checkpoint_dir(star.dim_customer.sparkSession)
    base = base.checkpoint()  # one row per customer, ranked three times
    n = base.agg(F.count(F.lit(1))).scalar()
    ranked = worst_first_rank(base, "recency_days", F.desc, "r_rank")
    ranked = worst_first_rank(ranked, "frequency", F.asc, "f_rank")
    ranked = worst_first_rank(ranked, "monetary", F.asc, "m_rank")

    def score(rank: str):
        return (F.lit(1) + F.floor(F.lit(buckets) * (F.col(rank) - 1) / n)).cast(T.IntegerType())

    return ranked.select(
        "customer_key", "recency_days", as_long("frequency").alias("frequency"),
        money_out("monetary").alias("monetary"),
        score("r_rank").alias("r_score"), score("f_rank").alias("f_score"),
        score("m_rank").alias("m_score"),
    )


def customer_revenue_concentration(star: Star) -> DataFrame:
    """Per year: customers, top customer's share, top 1% share and the Gini coefficient."""
    lines = star.with_date(star.with_customer(cols=["customer_key"]), cols=["date_key", "year"])
    per = lines.groupBy("year", "customer_key").agg(F.sum("net_revenue").alias("x"))
    numbered = number_globally(per, ["year", "x", "customer_key"], "_pos")
    starts = numbered.groupBy("year").agg(F.min("_pos").alias("_start"))
    ranked = numbered.join(starts, "year").withColumn("i", F.col("_pos") - F.col("_start") + 1)
    sizes = ranked.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("total"), F.max("x").alias("top1")
    ).withColumn("top_k", F.ceil(F.col("n") / F.lit(100)))
    joined = ranked.join(sizes, "year")
    agg = joined.groupBy("year", "n", "total", "top1").agg(
        F.sum(F.col("i").cast(T.DecimalType(20, 0)) * F.col("x")).alias("weighted"),
        F.sum(F.when(F.col("i") > F.col("n") - F.col("top_k"), F.col("x"))).alias("top_sum"),
    )
    gini = (
        F.lit(2) * F.col("weighted").cast(T.DoubleType())
        / (F.col("n") * F.col("total").cast(T.DoubleType()))
        - (F.col("n") + 1) / F.col("n")
    )
    return agg.orderBy("year").select(
        "year", as_long("n").alias("customers"),
        pct_out("top1", "total", 2).alias("top1_share_pct"),
        pct_out("top_sum", "total", 2).alias("top1pct_share_pct"),
        F.round(gini, 4).alias("gini"),
    )
