"""Daily sales by category, region and loyalty tier, in a form that new lines can be added to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL = T.DecimalType(28, 2)

# One summary row for each combination; NULL is a value of its own.
ROW = ["date_key", "category", "region", "loyalty_tier"]

TOTALS = {
    "lines": T.LongType(), "orders": T.LongType(), "units": T.LongType(),
    "net_revenue": TOTAL, "profit": TOTAL, "returned_lines": T.LongType(),
}

ROW_SCHEMA = T.StructType([T.StructField("date_key", T.DateType()), *(T.StructField(c, T.StringType()) for c in ROW[1:])])
SUMMARY_SCHEMA = T.StructType([*ROW_SCHEMA, *(T.StructField(name, kind) for name, kind in TOTALS.items())])
ORDERS_SCHEMA = T.StructType([*ROW_SCHEMA, T.StructField("order_id", T.StringType())])


def uncounted_orders(lines: DataFrame, counted: DataFrame) -> DataFrame:
    """The orders of ``lines`` in each summary row that ``counted`` doesn't hold there yet."""
    return lines.select(*ROW, "order_id").subtract(counted.select(*ROW, "order_id"))


def with_new_lines(summary: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``summary`` with ``lines`` added; ``orders`` are those that count for the first time in their row."""
    nothing = F.lit(0)
    from_lines = lines.select(
        *ROW, F.lit(1).alias("lines"), nothing.alias("orders"), F.col("quantity").alias("units"), "net_revenue", "profit",
        F.when(F.col("is_returned") == 1, 1).otherwise(0).alias("returned_lines"),
    )
    from_orders = orders.select(*ROW, *((F.lit(1) if name == "orders" else nothing).alias(name) for name in TOTALS))
    parts = [part.select(*ROW, *(F.col(name).cast(kind) for name, kind in TOTALS.items())) for part in (summary, from_lines, from_orders)]
    together = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return together.groupBy(*ROW).agg(*(F.sum(name).cast(kind).alias(name) for name, kind in TOTALS.items()))
