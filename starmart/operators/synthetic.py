"""Seeded stand-in order lines, generated by sampling the loaded dimensions.

Every random choice is a hash of ``(seed, purpose, order number[, line])``,
so the same parameters give the same rows on any cluster and any number of
partitions, and no random state ever passes through the driver. Orders start
as ``spark.range`` rows, fan out to 1-6 lines with ``explode``, and pick
dimension members by a dense index joined back to the (size-checked)
dimensions.

Distributions: customer, date, place and product uniform over the
dimension members; 1-6 lines per order; quantity 1-5; markup uniform in
1.15-1.40 on unit cost; discount 0 with weight 3/7 and 0.05, 0.10, 0.15, 0.20
with 1/7 each; 4% of lines returned.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.ids import order_id as order_id_of
from starmart.functions.money import FRACTION, MONEY, line_amounts
from starmart.operators.numbering import number_globally, range_partitions

# Discount choices, each listed once per unit of weight (0 has weight 3).
DISCOUNT_CHOICES = ["0.00", "0.00", "0.00", "0.05", "0.10", "0.15", "0.20"]
RETURN_RATE = 0.04
MARKUP_LOW, MARKUP_HIGH = 1.15, 1.40
MAX_LINES, MAX_QUANTITY = 6, 5

DEFAULT_RANGE = (dt.date(2023, 1, 1), dt.date(2023, 12, 31))

SYNTHETIC_COLUMNS = [
    "order_id", "customer_key", "product_key", "date_key", "location_key", "quantity",
    "unit_price", "discount_pct", "gross_revenue", "net_revenue", "profit", "is_returned",
]


def _hash(seed: int, tag: str, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(tag), *cols)


def draw(seed: int, tag: str, n: int | Column, *cols: Column) -> Column:
    """A uniform integer in ``[0, n)`` decided by the hash of ``cols``."""
    return F.pmod(_hash(seed, tag, *cols), F.lit(n) if isinstance(n, int) else n).cast(T.IntegerType())


def uniform(seed: int, tag: str, *cols: Column) -> Column:
    """A uniform double in ``[0, 1)`` decided by the hash of ``cols``."""
    bits = _hash(seed, tag, *cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits / F.lit(float(1 << 53))


def dense_index(dim: DataFrame, key: str, bounded: bool) -> DataFrame:
    """(``_idx`` 0..n-1, dimension row) in key order; a single window only for a bounded dimension."""
    if bounded:
        return dim.withColumn("_idx", F.row_number().over(Window.orderBy(key)) - 1)
    numbered = number_globally(dim, [key], "_idx")
    return numbered.withColumn("_idx", F.col("_idx") - 1)


def synthetic_orders(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    n_orders: int = 20_000,
    first_order_no: int = 1,
    seed: int = 42,
    date_range: tuple[dt.date, dt.date] = DEFAULT_RANGE,
    small: dict[str, bool] | None = None,
) -> DataFrame:
    """Generate the lines of ``n_orders`` orders numbered from ``first_order_no``.

    ``small`` names the dimensions whose size the caller has bounded; those
    are broadcast and indexed by one window. Adds ``order_no`` and ``line_no``
    to the output columns so a loader can number the lines.
    """
    small = small or {}
    sizes = {
        "customer": customers.count(),
        "product": products.count(),
        "location": locations.count(),
    }
    if min(sizes.values()) == 0:
        raise ValueError("every dimension needs at least one member to sample from")
    days = (date_range[1] - date_range[0]).days + 1
    if days <= 0:
        raise ValueError("the date range is empty")

    def member(dim: DataFrame, key: str, name: str, keep: list[str]) -> DataFrame:
        indexed = dense_index(dim.select(key, *keep), key, small.get(name, False))
        indexed = indexed.withColumnRenamed("_idx", f"_{name}_idx")
        return F.broadcast(indexed) if small.get(name, False) else indexed

    order_no = F.col("order_no")
    headers = spark.range(first_order_no, first_order_no + n_orders).withColumnRenamed("id", "order_no")
    headers = headers.select(
        "order_no",
        order_id_of(order_no).alias("order_id"),
        draw(seed, "customer", sizes["customer"], order_no).alias("_customer_idx"),
        F.date_add(F.lit(date_range[0]), draw(seed, "date", days, order_no)).alias("date_key"),
        draw(seed, "location", sizes["location"], order_no).alias("_location_idx"),
        (draw(seed, "lines", MAX_LINES, order_no) + 1).alias("_lines"),
    )
    headers = headers.join(member(customers, "customer_key", "customer", []), "_customer_idx")
    headers = headers.join(member(locations, "location_key", "location", []), "_location_idx")
    lines = headers.withColumn("line_no", F.explode(F.sequence(F.lit(1), F.col("_lines"))))
    line = F.col("line_no")
    discounts = F.array(*[F.lit(Decimal(d)).cast(FRACTION) for d in DISCOUNT_CHOICES])
    markup = F.lit(MARKUP_LOW) + F.lit(MARKUP_HIGH - MARKUP_LOW) * uniform(seed, "markup", order_no, line)
    lines = lines.withColumns({
        "_product_idx": draw(seed, "product", sizes["product"], order_no, line),
        "quantity": draw(seed, "quantity", MAX_QUANTITY, order_no, line) + 1,
        "discount_pct": F.element_at(discounts, draw(seed, "discount", len(DISCOUNT_CHOICES), order_no, line) + 1),
        "is_returned": (uniform(seed, "returned", order_no, line) < F.lit(RETURN_RATE)).cast(T.IntegerType()),
        "_markup": markup.cast(T.DecimalType(12, 10)),
    })
    lines = lines.join(member(products, "product_key", "product", ["unit_cost"]), "_product_idx")
    lines = lines.withColumn(
        "unit_price", F.round(F.col("unit_cost") * F.col("_markup"), 2).cast(MONEY)
    ).withColumns(line_amounts())
    return lines.select("order_no", "line_no", *SYNTHETIC_COLUMNS)


def number_synthetic_lines(lines: DataFrame, start: int = 0, n_orders: int | None = None) -> DataFrame:
    """Add ``order_line_id`` numbering lines by (order number, line position) above ``start``."""
    bound = n_orders * MAX_LINES if n_orders else None
    return number_globally(lines, ["order_no", "line_no"], "order_line_id", start,
                           range_partitions(lines, bound))
