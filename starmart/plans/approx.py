"""Approximate and sampled answers that cost less than exact ones at scale.

* distinct counts use mergeable HyperLogLog sketches, which are also exact
  for small months;
* order-value quantiles use ``percentile_approx`` with a rank error far
  below one percent of the orders;
* heavy hitters are counted exactly, because a grouped count over the
  catalogue is already one cheap partial aggregation;
* the revenue estimate samples whole orders with a seeded hash, so the same
  seed gives the same sample on any cluster.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.aggregates import as_long, over_all
from starmart.star import Star

# log2 of the HyperLogLog buckets: relative error about 1.04 / sqrt(2 ** 14), under 1%.
HLL_LG_K = 14


def approx_distinct_orders_by_month(star: Star, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct orders and customers per calendar (year, month)."""
    lines = star.with_date(cols=["date_key", "year", "month"])
    agg = lines.groupBy("year", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", lg_k)).alias("approx_customers"),
    )
    return agg.orderBy("year", "month").select(
        "year", "month", as_long("approx_orders").alias("approx_orders"),
        as_long("approx_customers").alias("approx_customers"),
    )


def approx_order_value_quantiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Per year: exact order count and approximate median, 90th and 99th percentile order value."""
    per = star.lines.groupBy("order_id").agg(
        F.sum("net_revenue").alias("value"), F.min("date_key").alias("order_date")
    )
    dated = per.join(star._dim("date", star.dim_date.select("date_key", "year")),
                     per["order_date"] == F.col("date_key"))
    agg = dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("value").cast(T.DoubleType()), [0.5, 0.9, 0.99], accuracy)
        .alias("q"),
    )
    return agg.orderBy("year").select(
        "year", as_long("orders").alias("orders"),
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def heavy_hitter_products(star: Star, threshold: float = 0.005) -> DataFrame:
    """Products on at least ``threshold`` of all fact lines, with their line counts."""
    counts = star.lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("approx_lines"))
    counts = counts.withColumn("total", over_all("approx_lines"))
    return counts.filter(F.col("approx_lines") >= F.lit(threshold) * F.col("total")).orderBy(
        F.desc("approx_lines"), "product_key"
    ).select("product_key", as_long("approx_lines").alias("approx_lines"))


def order_sample_flag(order_id, fraction: float, seed: int):
    """True for a seeded pseudo-random ``fraction`` of orders, decided per order."""
    unit = F.xxhash64(F.lit(seed), order_id).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return unit < F.lit(fraction)


def sampled_revenue_estimate(star: Star, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Yearly net revenue estimated from a Bernoulli sample of whole orders.

    The estimate divides the sampled revenue by ``fraction``; its standard
    error under this design is sqrt((1 - f) / f^2 * sum of squared sampled
    order revenues).
    """
    lines = star.with_date(cols=["date_key", "year"]).filter(
        order_sample_flag(F.col("order_id"), fraction, seed)
    )
    per_order = lines.groupBy("year", "order_id").agg(F.sum("net_revenue").alias("y"))
    f = Decimal(repr(fraction))
    agg = per_order.groupBy("year").agg(
        F.count(F.lit(1)).alias("sampled_orders"),
        F.sum("y").alias("y_sum"),
        F.sum(F.col("y").cast(T.DoubleType()) ** 2).alias("y_sq"),
    )
    years = star.with_date(cols=["date_key", "year"]).select("year").distinct()
    out = years.join(agg, "year", "left")
    return out.orderBy("year").select(
        "year", F.coalesce(as_long("sampled_orders"), F.lit(0).cast(T.LongType()))
        .alias("sampled_orders"),
        F.coalesce((F.col("y_sum") / F.lit(f)).cast(T.DoubleType()), F.lit(0.0)).alias("estimate"),
        F.coalesce(F.sqrt(F.col("y_sq") * F.lit((1 - fraction) / fraction ** 2)), F.lit(0.0))
        .alias("std_error"),
    )
