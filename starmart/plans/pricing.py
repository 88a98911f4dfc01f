"""Costs and prices that hold for a time: margins by dated cost, and an audit against the price list.

Both tables are catalogues, whose size doesn't follow the order history. What
holds for a product is gathered in one row with its dates, so that a line meets
one row at most and is never doubled by periods that overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.money import pct_out
from starmart.operators.dedup import first_rows
from starmart.operators.dimensions import FEED_ORDER, PRODUCT_REQUIRED, valid_rows
from starmart.operators import facts
from starmart.session import dealt_by
from starmart.star import BROADCAST_ROW_LIMIT, Star

TOTAL = T.DecimalType(28, 2)


def cost_versions(product_feed: DataFrame) -> DataFrame:
    """Each product's unit costs and the days on which they apply: ``product_id``, ``version_cost``, ``since``, ``until``.

    A valid delivery applies from the day that it was received, unless a later
    one by ``(batch_id, row_in_batch)`` applies already. ``until`` is the day
    on which the next cost begins, NULL for the latest.
    """
    given = valid_rows(product_feed, PRODUCT_REQUIRED).select(
        "product_id", F.to_date("received_at").alias("since"), F.struct(*FEED_ORDER, "unit_cost").alias("delivery")
    )
    by_day = given.groupBy("product_id", "since").agg(F.max("delivery").alias("delivery"))  # the day's latest
    days = Window.partitionBy("product_id").orderBy("since")
    latest = F.max("delivery").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return by_day.select("product_id", latest["unit_cost"].alias("version_cost"), "since", F.lead("since").over(days).alias("until"))


def product_margin_trend(star: Star, product_feed: DataFrame) -> DataFrame:
    """Units, revenue, cost and margin per product and month, each line at the cost that applied on its day.

    Before its first delivery a product has the cost of the product
    dimension. Lines are summed by product and day before they meet the costs.
    """
    lines = star.with_date(star.with_product(cols=["product_key", "product_id", "unit_cost"]), cols=["date_key", "year", "month"])
    # Once for the sums by day, the costs and the sums by month.
    lines = dealt_by(lines.select("product_id", "unit_cost", "date_key", "year", "month", "quantity", "net_revenue"), ["product_id"], star.line_rows)
    daily = lines.groupBy("product_id", "unit_cost", "date_key", "year", "month").agg(
        F.sum("quantity").alias("units"), F.sum("net_revenue").alias("net")
    )
    versions = cost_versions(product_feed).withColumnRenamed("product_id", "costed_id")
    versions = F.broadcast(versions) if product_feed.count() <= BROADCAST_ROW_LIMIT else versions
    applies = (
        (F.col("product_id") == F.col("costed_id")) & (F.col("date_key") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("date_key") < F.col("until")))
    )
    cost = F.col("units").cast(T.DecimalType(18, 0)) * F.coalesce("version_cost", "unit_cost")
    sums = daily.join(versions, applies, "left").groupBy("product_id", "year", "month").agg(
        F.sum("units").alias("units"), F.sum("net").cast(TOTAL).alias("net_revenue"), F.sum(cost).cast(TOTAL).alias("cost")
    ).withColumn("margin", (F.col("net_revenue") - F.col("cost")).cast(TOTAL))
    return sums.withColumn("margin_pct", pct_out("margin", "net_revenue", 2))


def price_list_audit(star: Star, price_list: DataFrame) -> DataFrame:
    """Fact lines that no regular entry of their product and day admits, with a verdict.

    ``promotion`` if one of a promotion does, and then its name; ``unlisted``
    if no entry holds for the product on that day; else ``error``.
    """
    entries = first_rows(price_list, ["entry_id"], ["valid_from"]).groupBy(F.col("product_id").alias("listed_id")).agg(
        F.collect_list(F.struct("entry_id", "promotion", "min_price", "max_price", "valid_from", "valid_to")).alias("entries")
    )
    entries = F.broadcast(entries) if price_list.count() <= BROADCAST_ROW_LIMIT else entries
    lines = star.lines if "order_line_id" in star.lines.columns else facts.with_line_ids(star.lines, rows_bound=star.line_rows)
    lines = star.with_product(lines, cols=["product_key", "product_id"])

    def holds(e: Column) -> Column:
        return (F.col("date_key") >= e["valid_from"]) & (e["valid_to"].isNull() | (F.col("date_key") <= e["valid_to"]))

    def admits(e: Column) -> Column:
        return F.col("unit_price").between(e["min_price"], e["max_price"])

    valid = F.filter(F.coalesce("entries", F.array()), lambda e: F.coalesce(holds(e), F.lit(False)))
    judged = lines.join(entries, F.col("product_id") == F.col("listed_id"), "left").withColumn("valid", valid)
    irregular = judged.filter(~F.exists("valid", lambda e: e["promotion"].isNull() & admits(e)))
    promotion = F.array_min(F.filter("valid", lambda e: e["promotion"].isNotNull() & admits(e)))  # the smallest entry_id
    return irregular.withColumn("admitting", promotion).select(
        "order_line_id", "product_id", "date_key", "unit_price",
        F.when(F.col("admitting").isNotNull(), "promotion").when(F.size("valid") == 0, "unlisted").otherwise("error").alias("verdict"),
        F.col("admitting.promotion").alias("promotion"),
    )
