"""Revenue of orders after their cancellations and refunds, as it stands and month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL = T.DecimalType(28, 2)

# The messages of which the latest says whether an order is cancelled.
DECIDING = ["cancelled", "reinstated"]


def kept_revenue(fact_orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Booked revenue, cancellation, refunds and what is kept, for every order with fact lines.

    ``messages`` holds each message once. An order is cancelled if the latest
    of its cancellations and reinstatements by ``(occurred_at, event_id)`` is a
    cancellation, in whatever order they arrived. Case and outer spaces of a
    status don't matter; other statuses have no effect.
    """
    status = F.lower(F.trim("status"))
    decides = F.when(status.isin(DECIDING), F.struct("occurred_at", "event_id"))
    per_order = messages.groupBy("order_id").agg(
        (F.max_by(status, decides) == "cancelled").alias("cancelled"),
        F.sum(F.when(status == "refunded", F.col("refund_amount"))).alias("refunds"),
    )
    booked = fact_orders.groupBy("order_id").agg(F.sum("net_revenue").cast(TOTAL).alias("booked_revenue"))
    joined = booked.join(per_order, "order_id", "left").withColumns({
        "is_cancelled": F.coalesce("cancelled", F.lit(False)), "refunded": F.coalesce("refunds", F.lit(0)).cast(TOTAL),
    })
    kept = F.when(F.col("is_cancelled"), F.lit(0)).otherwise(F.col("booked_revenue") - F.col("refunded")).cast(TOTAL)
    return joined.select("order_id", "booked_revenue", "is_cancelled", "refunded", kept.alias("kept_revenue"))


def monthly_changes(fact_orders: DataFrame, messages: DataFrame) -> DataFrame:
    """By how much the arrivals of each month changed the revenue that orders keep.

    An order's kept revenue at the end of a month follows the rules of
    ``kept_revenue``, from what was ingested until then; without a fact line
    it is 0. One row per month of the orders (that of their first line) and
    month of arrival, for months that changed at least one order.
    """
    month = F.trunc(F.col("ingested_at").cast("date"), "month").alias("posted_month")
    status = F.lower(F.trim("status"))
    decision = F.struct("occurred_at", "event_id", (status == "cancelled").alias("cancelled"))
    sold = fact_orders.select("order_id", month, "net_revenue", F.struct("order_line_id", "date_key").alias("line"))
    told = messages.select(
        "order_id", month, F.when(status == "refunded", F.col("refund_amount")).alias("refund"),
        F.when(status.isin(DECIDING), decision).alias("decision"),
    )
    arrived = sold.unionByName(told, allowMissingColumns=True).groupBy("order_id", "posted_month").agg(
        F.sum("net_revenue").alias("booked"), F.sum("refund").alias("refunds"), F.min("line").alias("line"), F.max("decision").alias("decision")
    )
    by_month = Window.partitionBy("order_id").orderBy("posted_month")
    until = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = arrived.select(
        "order_id", "posted_month", F.min("line").over(until).alias("line"), F.max("decision").over(until).alias("decision"),
        (F.sum("booked").over(until) - F.coalesce(F.sum("refunds").over(until), F.lit(0))).alias("netted"),
    )
    nothing = F.col("line").isNull() | F.coalesce("decision.cancelled", F.lit(False))
    kept = standing.withColumn("kept", F.when(nothing, F.lit(0)).otherwise(F.col("netted")).cast(TOTAL))
    changed = kept.withColumn("change", F.col("kept") - F.lag("kept", 1, 0).over(by_month)).where("change != 0")
    return changed.groupBy(F.trunc("line.date_key", "month").alias("order_month"), "posted_month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("change").cast(TOTAL).alias("amount")
    )
