"""Fact load: raw order lines to ``fact_orders`` rows.

Steps, all declarative so Catalyst can prune and push filters through them:

1. both order feeds as one set of lines (legacy lines take the schema
   defaults for the discount and return columns they lack);
2. repeated deliveries collapse to the earliest-ingested copy of each
   ``(order_id, line_no)``;
3. natural IDs resolve to surrogate keys by exact match (the ship-to place
   by ``(city, state, pincode)`` with NULLs equal);
4. a line breaking a rule is quarantined with the first rule it breaks;
5. accepted lines get their amounts in exact cents and, when stored, an
   ``order_line_id`` in ``(ingested_at, order_id, line_no)`` order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import line_amounts
from starmart.operators.dedup import first_rows
from starmart.operators.numbering import number_globally, range_partitions
from starmart.session import dealt_by, stored_once
from starmart.sources.feeds import CURRENT, ORDER_LINES_SCHEMA

LINE_KEY = ["order_id", "line_no"]
LINE_ORDER = ["ingested_at", "order_id", "line_no"]

FACT_COLUMNS = [
    "order_line_id", "order_id", "customer_key", "product_key", "date_key", "location_key",
    "quantity", "unit_price", "discount_pct", "gross_revenue", "net_revenue", "profit",
    "is_returned",
]

# Rejection rules in the order they are checked; a line reports the first it breaks.
REJECTION_RULES = [
    "null_quantity", "null_unit_price", "null_discount", "null_customer", "unknown_customer",
    "null_product", "unknown_product",
]

# Dimensions whose feed has at most this many rows (tens of MB in memory) are broadcast to the fact
# join. A dimension never has more rows than its feed, so the row count of the
# feed (read from Parquet footers) bounds what is shipped to every executor.
BROADCAST_ROW_LIMIT = 500_000

QUARANTINE_COLUMNS = ["order_id", "line_no", "ingested_at", "reason"]


def distinct_lines(lines: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per ``(order_id, line_no)``: its earliest-ingested copy; an order's lines stay together."""
    return first_rows(lines, LINE_KEY, ["ingested_at"], together=["order_id"], rows=rows)


def resolve_keys(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    broadcast_customers: bool = False,
    broadcast_products: bool = False,
    broadcast_locations: bool = False,
    carry: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Attach customer, product (with unit cost) and place keys; unmatched keys are NULL.

    NULL IDs never match. Each ``broadcast_*`` flag may only be set by a
    caller that has bounded the size of that dimension. ``carry`` names
    further dimension columns to bring along (keys ``customer``, ``product``,
    ``location``), so reports need not join the dimension again.
    """
    carry = carry or {}
    cust = customers.select("customer_id", "customer_key", *carry.get("customer", []))
    if broadcast_customers:
        cust = F.broadcast(cust)
    prod = products.select("product_id", "product_key", "unit_cost", *carry.get("product", []))
    if broadcast_products:
        prod = F.broadcast(prod)
    out = lines.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    return resolve_places(out, locations, broadcast_locations, carry)


def resolve_places(lines: DataFrame, locations: DataFrame, broadcast_locations: bool = False, carry: dict[str, list[str]] | None = None) -> DataFrame:
    """The part of ``resolve_keys`` that concerns places."""
    loc = locations.select(
        F.col("city").alias("_city"), F.col("state").alias("_state"),
        F.col("pincode").alias("_pincode"), "location_key", *(carry or {}).get("location", []),
    )
    if broadcast_locations:
        loc = F.broadcast(loc)
    place = (
        (lines["ship_city"] == loc["_city"])
        & (lines["ship_state"] == loc["_state"])
        & lines["ship_pincode"].eqNullSafe(loc["_pincode"])
    )
    return lines.join(loc, place, "left").drop("_city", "_state", "_pincode")


def resolve_distinct_lines(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    broadcast_customers: bool = False,
    broadcast_products: bool = False,
    broadcast_locations: bool = False,
    carry: dict[str, list[str]] | None = None,
    rows: int | None = None,
) -> DataFrame:
    """``resolve_keys`` of ``distinct_lines``, with whole lines shuffled once.

    Places are looked up before that shuffle, which then carries their keys in
    place of texts; products and customers are looked up afterwards.
    ``rows``, an upper bound on the lines, sets how many tasks share them.
    """
    carry = carry or {}
    kept = distinct_lines(resolve_places(lines, locations, broadcast_locations, carry), rows)
    prod = products.select("product_id", "product_key", "unit_cost", *carry.get("product", []))
    cust = customers.select("customer_id", "customer_key", *carry.get("customer", []))
    for key, members, small in (("product_id", prod, broadcast_products), ("customer_id", cust, broadcast_customers)):
        kept = kept.join(F.broadcast(members), key, "left") if small else look_up_by_order(kept, lines, key, members, rows)
    return kept


def look_up_by_order(kept: DataFrame, lines: DataFrame, key: str, members: DataFrame, rows: int | None = None) -> DataFrame:
    """``kept`` with the columns of the member that has its ``key``, out of too many members to broadcast.

    ``kept`` are some of ``lines``, dealt by order, and stay where they are.
    Members on many lines are few, so they are broadcast: no task gets all
    lines of a popular product or a large customer. The others are looked up
    once for each order, and the answers join the lines of that order.
    """
    found = [c for c in members.columns if c != key]
    rows = lines.count() if rows is None else rows
    asked = lines.select("order_id", key).where(F.col(key).isNotNull())
    # Fewer than BROADCAST_ROW_LIMIT members can have so large a share of the lines.
    common = stored_once(asked.groupBy(key).agg(F.count(F.lit(1)).alias("_lines")).where(F.col("_lines") > rows / BROADCAST_ROW_LIMIT).select(key))
    frequent = stored_once(members.join(F.broadcast(common), key, "left_semi").select(key, F.struct(*found).alias("_frequent")))
    rare = dealt_by(asked.join(F.broadcast(common), key, "left_anti"), ["order_id"], rows).distinct()
    answers = dealt_by(dealt_by(rare, [key], rows).join(members, key), ["order_id"], rows).groupBy("order_id").agg(
        F.map_from_entries(F.collect_list(F.struct(key, F.struct(*found)))).alias("_answers")
    )
    joined = kept.join(F.broadcast(frequent), key, "left").join(answers, "order_id", "left")
    member = F.coalesce("_frequent", F.col("_answers")[F.col(key)])
    return joined.withColumns({c: member[c] for c in found}).drop("_frequent", "_answers")


def rejection_reason(source: Column | None = None) -> Column:
    """The first rule a resolved line breaks, or NULL for an accepted line.

    A NULL discount only breaks a rule in the current feed, since legacy
    lines carry the schema default.
    """
    current = F.lit(True) if source is None else (source == F.lit(CURRENT))
    return (
        F.when(F.col("quantity").isNull(), "null_quantity")
        .when(F.col("unit_price").isNull(), "null_unit_price")
        .when(F.col("discount_pct").isNull() & current, "null_discount")
        .when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("customer_key").isNull(), "unknown_customer")
        .when(F.col("product_id").isNull(), "null_product")
        .when(F.col("product_key").isNull(), "unknown_product")
    )


def classify(resolved: DataFrame) -> DataFrame:
    """Add ``reason``: the rule a line breaks, NULL when it is accepted."""
    source = F.col("source") if "source" in resolved.columns else None
    return resolved.withColumn("reason", rejection_reason(source))


def accepted_lines(classified: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Accepted lines with their amounts; keeps the line identity columns.

    Columns: order_id, line_no, ingested_at, source, customer_id,
    customer_key, product_key, date_key, location_key, quantity, unit_price,
    discount_pct, unit_cost, gross_revenue, net_revenue, profit, is_returned,
    order_date, plus any ``carried`` dimension columns.
    """
    ok = classified.filter(F.col("reason").isNull())
    return ok.withColumns(line_amounts()).select(
        "order_id", "line_no", "ingested_at", "source", "customer_id",
        "customer_key", "product_key", F.col("order_date").alias("date_key"), "location_key",
        "quantity", "unit_price", "discount_pct", "unit_cost", "gross_revenue", "net_revenue",
        "profit", "is_returned", "order_date", *(carried or []),
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines: identity, ingestion time of the kept copy and the reason."""
    cols = QUARANTINE_COLUMNS + (["source"] if "source" in classified.columns else [])
    return classified.filter(F.col("reason").isNotNull()).select(*cols)


def waiting_times(released: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """What lines released from the quarantine waited for, and until when.

    ``customers`` and ``products`` say since when each natural ID is
    ``known_at``. Returns ``order_id``, ``line_no``, ``quarantined_at``,
    ``waited_for`` (customer, product or both) and ``released_at``.
    """
    since = [
        known.select(f"{name}_id", F.col("known_at").alias(f"{name}_at")) for name, known in (("customer", customers), ("product", products))
    ]
    late = [F.col(f"{name}_at") > F.col("ingested_at") for name in ("customer", "product")]
    return released.join(since[0], "customer_id").join(since[1], "product_id").select(
        *LINE_KEY, F.col("ingested_at").alias("quarantined_at"),
        F.when(late[0] & late[1], "both").when(late[0], "customer").otherwise("product").alias("waited_for"),
        F.greatest("customer_at", "product_at").alias("released_at"),
    )


def with_line_ids(lines: DataFrame, start: int = 0, rows_bound: int | None = None) -> DataFrame:
    """Number accepted lines ``start + 1, start + 2, ...`` by ``(ingested_at, order_id, line_no)``.

    ``rows_bound`` (for example the raw feeds' row count) sizes the range
    partitions of the numbering.
    """
    return number_globally(lines, LINE_ORDER, "order_line_id", start,
                           range_partitions(lines, rows_bound))


def with_verdicts_and_ids(classified: DataFrame, fact: list[str], quarantine: list[str], start: int, rows_bound: int) -> DataFrame:
    """Accepted and rejected lines, derived and stored once, with the columns of both tables.

    Accepted ones come first, so they are numbered as ``with_line_ids`` does.
    Columns of one table only are NULL for lines of the other.
    """
    accepted = F.col("reason").isNull()
    amounts = line_amounts()
    # The amounts follow from these columns, so they are neither sorted nor stored with the lines.
    priced = ["quantity", "unit_price", "discount_pct", "unit_cost"]
    kept = [name for name in fact if name not in ("order_line_id", *amounts)]
    kept += [name for name in priced if name not in kept]
    rows = classified.withColumn("date_key", F.when(accepted, F.col("order_date"))).select(
        *kept, *(F.when(~accepted, F.col(name)).alias(name) for name in quarantine if name not in kept),
    )
    numbered = number_globally(rows, [F.col("reason").isNotNull(), *LINE_ORDER], "order_line_id", start, range_partitions(rows, rows_bound))
    return numbered.withColumns({name: F.when(accepted, value) for name, value in amounts.items()}).select(
        *fact, *(name for name in quarantine if name not in fact)
    )


def fact_rows(lines_with_ids: DataFrame) -> DataFrame:
    """The stored ``fact_orders`` columns."""
    return lines_with_ids.select(*FACT_COLUMNS)


RAW_LINE_COLUMNS = ORDER_LINES_SCHEMA.fieldNames()
