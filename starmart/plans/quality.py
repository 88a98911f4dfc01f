"""Data-quality jobs over the raw feeds and the derived star.

Checks report; they never remove rows. Every check is an aggregation that
runs in one pass per table with partial aggregation before any shuffle, so
the cost is a scan plus a small shuffle of counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.calendar import month_start, whole_days
from starmart.functions.ids import ID_PATTERNS
from starmart.functions.money import money_out, pct_out
from starmart.operators import dimensions as dims
from starmart.operators.dedup import last_rows
from starmart.operators.facts import LINE_KEY, REJECTION_RULES, distinct_lines
from starmart.sources.feeds import CURRENT, LEGACY
from starmart.star import Star

# Required columns of each raw feed, in reporting order.
REQUIRED_COLUMNS = {
    "customer_feed": ["customer_id", "full_name"],
    "product_feed": ["product_id", "product_name", "category", "unit_cost"],
    "ship_locations": ["city", "state", "region"],
    "order_lines": ["order_id", "customer_id", "product_id", "quantity", "unit_price",
                    "discount_pct"],
    "order_lines_legacy": ["order_id", "customer_id", "product_id", "quantity", "unit_price"],
}

# Natural-ID columns checked for their format, per feed.
ID_COLUMNS = {
    "customer_feed": ["customer_id"],
    "product_feed": ["product_id"],
    "order_lines": ["order_id", "customer_id", "product_id"],
    "order_lines_legacy": ["order_id", "customer_id", "product_id"],
}

# Keys of the stored star tables: (table, key columns).
STAR_KEYS = [
    ("dim_customer", ["customer_key"]),
    ("dim_customer", ["customer_id"]),
    ("dim_product", ["product_key"]),
    ("dim_product", ["product_id"]),
    ("dim_date", ["date_key"]),
    ("dim_location", ["location_key"]),
    ("dim_location", ["city", "state", "pincode"]),
    ("fact_orders", ["order_line_id"]),
]

FOREIGN_KEYS = [
    ("customer_key", "dim_customer"),
    ("product_key", "dim_product"),
    ("date_key", "dim_date"),
    ("location_key", "dim_location"),
]


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_counts(feeds: dict[str, DataFrame], required: dict[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """(table_name, column_name, null_rows) for every required column, zero included."""
    frames = []
    for table, columns in required.items():
        counts = feeds[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                          for c in columns])
        frames.append(
            counts.select(F.inline(pairs)).select(
                F.lit(table).alias("table_name"), "column_name",
                F.col("null_rows").cast(T.LongType()).alias("null_rows"),
            )
        )
    return _union_all(frames)


def duplicate_keys(table: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """(table_name, key_name, duplicate_keys, duplicate_rows) for one key of one table.

    Key values group with NULL equal to NULL.
    """
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return per_key.agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("duplicate_keys"),
        F.coalesce(F.sum("n"), F.lit(0)).cast(T.LongType()).alias("duplicate_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_name"),
             "duplicate_keys", "duplicate_rows")


def unique_check(tables: dict[str, DataFrame], keys=STAR_KEYS) -> DataFrame:
    return _union_all([duplicate_keys(t, tables[t], k) for t, k in keys])


def foreign_key_check(fact: DataFrame, dims_by_table: dict[str, DataFrame]) -> DataFrame:
    """(fk_column, orphan_rows, null_rows) for each fact foreign key.

    One pass over the facts: every line contributes its four keys as
    (column, value) pairs, which are counted per distinct value before meeting
    the dimensions' keys in a single anti join.
    """
    spark = fact.sparkSession
    pairs = F.array(*[
        F.struct(F.lit(fk).alias("fk_column"), F.col(fk).cast(T.StringType()).alias("value"))
        for fk, _ in FOREIGN_KEYS
    ])
    per_value = fact.select(F.inline(pairs)).groupBy("fk_column", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    known = _union_all([
        dims_by_table[table].select(F.lit(fk).alias("fk_column"),
                                    F.col(fk).cast(T.StringType()).alias("value"))
        for fk, table in FOREIGN_KEYS
    ])
    orphans = per_value.filter(F.col("value").isNotNull()).join(
        known, ["fk_column", "value"], "left_anti"
    ).groupBy("fk_column").agg(F.sum("n").alias("orphan_rows"))
    nulls = per_value.filter(F.col("value").isNull()).groupBy("fk_column").agg(
        F.sum("n").alias("null_rows")
    )
    columns = spark.createDataFrame([(fk, i) for i, (fk, _) in enumerate(FOREIGN_KEYS)],
                                    "fk_column string, position int")
    zero = F.lit(0).cast(T.LongType())
    return F.broadcast(columns).join(orphans, "fk_column", "left").join(nulls, "fk_column", "left") \
        .orderBy("position").select(
            "fk_column",
            F.coalesce(F.col("orphan_rows").cast(T.LongType()), zero).alias("orphan_rows"),
            F.coalesce(F.col("null_rows").cast(T.LongType()), zero).alias("null_rows"),
        )


def star_tables(star: Star, fact_orders: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_customer": star.dim_customer,
        "dim_product": star.dim_product,
        "dim_date": star.dim_date,
        "dim_location": star.dim_location,
        "fact_orders": fact_orders,
    }


def id_format_violations(feeds: dict[str, DataFrame], columns=ID_COLUMNS) -> DataFrame:
    """(table_name, column_name, value, rows) for each ID value breaking its format."""
    frames = []
    for table, cols in columns.items():
        for c in cols:
            bad = feeds[table].filter(F.col(c).isNotNull() & ~F.col(c).rlike(ID_PATTERNS[c]))
            frames.append(
                bad.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "value",
                    F.col("rows").cast(T.LongType()).alias("rows"),
                )
            )
    return _union_all(frames)


def order_header_conflicts(distinct: DataFrame) -> DataFrame:
    """Orders whose lines disagree on customer, order date or ship-to place.

    NULL counts as a value of its own. An order has a handful of lines, so the
    per-order sets stay tiny.
    """
    place = F.struct("ship_city", "ship_state", "ship_pincode")
    per_order = distinct.groupBy("order_id").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("lines"),
        F.size(F.collect_set(F.struct("customer_id"))).cast(T.LongType()).alias("customers"),
        F.size(F.collect_set(F.struct("order_date"))).cast(T.LongType()).alias("dates"),
        F.size(F.collect_set(place)).cast(T.LongType()).alias("places"),
    )
    return per_order.filter(
        (F.col("customers") > 1) | (F.col("dates") > 1) | (F.col("places") > 1)
    )


def delay_band(days: Column) -> Column:
    return (
        F.when(days < 0, "before_order")
        .when(days == 0, "same_day")
        .when(days == 1, "next_day")
        .when(days <= 7, "late_2_7")
        .when(days <= 30, "late_8_30")
        .otherwise("late_31_plus")
    )


def late_lines_report(distinct: DataFrame) -> DataFrame:
    """Lines per (order month, arrival delay band) with the largest delay."""
    dated = distinct.filter(F.col("order_date").isNotNull()).withColumn(
        "delay_days", whole_days("order_date", "ingested_at")
    )
    return dated.groupBy(
        month_start("order_date").alias("order_month"), delay_band(F.col("delay_days")).alias("band")
    ).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("lines"),
        F.max("delay_days").cast(T.IntegerType()).alias("max_delay_days"),
    )


CUSTOMER_ATTRIBUTES = ["full_name", "email", "age_group", "gender", "loyalty_tier"]


def customer_dropped_changes(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Attribute values that later valid feed rows offered but the load ignored."""
    valid = dims.valid_rows(feed, dims.CUSTOMER_REQUIRED).dropDuplicates(
        ["customer_id", "batch_id", "row_in_batch"]
    )
    kept = stored.select("customer_id", *[F.col(a).alias(f"_stored_{a}") for a in CUSTOMER_ATTRIBUTES])
    winners = dims.feed_winners(feed, dims.CUSTOMER_REQUIRED, ["customer_id"]).select(
        "customer_id", F.col("batch_id").alias("_wb"), F.col("row_in_batch").alias("_wr")
    )
    later = (
        valid.join(winners, "customer_id")
        .filter((F.col("batch_id") != F.col("_wb")) | (F.col("row_in_batch") != F.col("_wr")))
        .join(kept, "customer_id")
    )
    changes = F.array(*[
        F.struct(
            F.lit(a).alias("attribute"),
            F.col(f"_stored_{a}").alias("stored_value"),
            F.col(a).alias("offered_value"),
        )
        for a in CUSTOMER_ATTRIBUTES
    ])
    exploded = later.select("customer_id", "batch_id", "row_in_batch", F.inline(changes))
    return exploded.filter(~F.col("stored_value").eqNullSafe(F.col("offered_value"))).select(
        "customer_id", "attribute", "stored_value", "offered_value", "batch_id", "row_in_batch"
    )


def product_cost_drift(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Products whose latest offered unit cost differs from the stored one."""
    latest = last_rows(dims.valid_rows(feed, dims.PRODUCT_REQUIRED), ["product_id"],
                       dims.FEED_ORDER)
    joined = stored.select("product_id", F.col("unit_cost").alias("stored_cost")).join(
        latest.select("product_id", F.col("unit_cost").alias("latest_cost"),
                      F.col("batch_id").alias("latest_batch_id")),
        "product_id",
    )
    return joined.filter(F.col("latest_cost") != F.col("stored_cost")).select(
        "product_id",
        "stored_cost",
        "latest_cost",
        pct_out(F.col("latest_cost") - F.col("stored_cost"), "stored_cost", 2).alias("change_pct"),
        "latest_batch_id",
    )


def location_reload_effect(feed: DataFrame) -> DataFrame:
    """Per delivery batch: rows, valid rows, new places and plain re-insertions."""
    valid = dims.all_present(dims.LOCATION_REQUIRED)
    per_batch = feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
        F.count_if(valid).cast(T.LongType()).alias("valid_rows"),
    )
    winners = dims.feed_winners(feed, dims.LOCATION_REQUIRED, dims.LOCATION_NATURAL_KEY)
    new = winners.groupBy("batch_id").agg(F.count(F.lit(1)).cast(T.LongType()).alias("new_places"))
    return per_batch.join(new, "batch_id", "left").select(
        "batch_id", "rows", "valid_rows",
        F.coalesce("new_places", F.lit(0)).cast(T.LongType()).alias("new_places"),
        F.col("valid_rows").alias("plain_inserts"),
    )


def customer_tier_history(feed: DataFrame) -> DataFrame:
    """Dated versions of each customer's loyalty tier as successive batches offered it.

    A customer has a handful of feed rows, so the per-customer window is small.
    """
    valid = dims.valid_rows(feed, dims.CUSTOMER_REQUIRED).dropDuplicates(
        ["customer_id", "batch_id", "row_in_batch"]
    )
    by_customer = Window.partitionBy("customer_id").orderBy("batch_id", "row_in_batch")
    prev_tier = F.lag("loyalty_tier").over(by_customer)
    first = F.row_number().over(by_customer) == 1
    starts = valid.withColumn(
        "_starts", first | ~F.col("loyalty_tier").eqNullSafe(prev_tier)
    ).filter("_starts")
    versions = Window.partitionBy("customer_id").orderBy("batch_id", "row_in_batch")
    return starts.select(
        "customer_id",
        F.row_number().over(versions).cast(T.IntegerType()).alias("version"),
        "loyalty_tier",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(versions).alias("valid_to"),
        F.lead("received_at").over(versions).isNull().alias("is_current"),
    )


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """(reason, lines) for every rejection rule, zero included."""
    spark = quarantine.sparkSession
    rules = spark.createDataFrame([(r, i) for i, r in enumerate(REJECTION_RULES)],
                                  "reason string, rule_order int")
    counts = quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    return F.broadcast(rules).join(counts, "reason", "left").select(
        "reason", "rule_order", F.coalesce("lines", F.lit(0)).cast(T.LongType()).alias("lines")
    )


def repeat_counts(raw_lines: DataFrame) -> DataFrame:
    """(source, rows, distinct_lines) of the raw order feeds."""
    per_line = raw_lines.groupBy("source", *LINE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy("source").agg(
        F.sum("copies").cast(T.LongType()).alias("rows"),
        F.count(F.lit(1)).cast(T.LongType()).alias("distinct_lines"),
    )


def star_integrity_summary(
    not_null: DataFrame, unique: DataFrame, foreign: DataFrame, quarantine: DataFrame,
    raw_lines: DataFrame,
) -> DataFrame:
    """One health report: (check_name, subject, violations, passed)."""
    parts = [
        not_null.select(F.lit("not_null").alias("check_name"),
                        F.concat_ws(".", "table_name", "column_name").alias("subject"),
                        F.col("null_rows").alias("violations")),
        unique.select(F.lit("unique").alias("check_name"),
                      F.concat_ws(".", "table_name", "key_name").alias("subject"),
                      F.col("duplicate_rows").alias("violations")),
        foreign.select(F.lit("foreign_key").alias("check_name"),
                       F.concat(F.lit("fact_orders."), F.col("fk_column")).alias("subject"),
                       F.col("orphan_rows").alias("violations")),
        quarantine_counts(quarantine).select(F.lit("rejected").alias("check_name"),
                                             F.col("reason").alias("subject"),
                                             F.col("lines").alias("violations")),
    ]
    sources = raw_lines.sparkSession.createDataFrame([(CURRENT,), (LEGACY,)], "source string")
    repeats = F.broadcast(sources).join(repeat_counts(raw_lines), "source", "left").select(
        F.lit("repeat").alias("check_name"), F.col("source").alias("subject"),
        F.coalesce(F.col("rows") - F.col("distinct_lines"), F.lit(0)).alias("violations"),
    )
    out = _union_all(parts + [repeats])
    return out.select(
        "check_name", "subject", F.col("violations").cast(T.LongType()).alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def feed_reconciliation(raw_lines: DataFrame, star: Star) -> DataFrame:
    """Per order feed: raw rows, distinct lines, accepted, rejected, revenue, unmatched places."""
    spark = raw_lines.sparkSession
    sources = spark.createDataFrame([(CURRENT,), (LEGACY,)], "source string")
    raw = repeat_counts(raw_lines)
    accepted = star.lines.groupBy("source").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("accepted_lines"),
        F.sum("net_revenue").alias("net"),
        F.count_if(F.col("location_key").isNull()).cast(T.LongType()).alias("unmatched_place_lines"),
    )
    rejected = star.quarantine.groupBy("source").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("rejected_lines")
    )
    out = F.broadcast(sources).join(raw, "source", "left").join(accepted, "source", "left").join(
        rejected, "source", "left"
    )
    zero = F.lit(0).cast(T.LongType())
    return out.select(
        "source",
        F.coalesce("rows", zero).alias("raw_rows"),
        F.coalesce("distinct_lines", zero).alias("distinct_lines"),
        F.coalesce("accepted_lines", zero).alias("accepted_lines"),
        F.coalesce("rejected_lines", zero).alias("rejected_lines"),
        F.coalesce(money_out("net"), F.lit(0.0)).alias("net_revenue"),
        F.coalesce("unmatched_place_lines", zero).alias("unmatched_place_lines"),
    )


def dedup_order_lines(raw_lines: DataFrame) -> DataFrame:
    """One row per (order_id, line_no), the earliest-ingested copy, without the source tag."""
    return distinct_lines(raw_lines).drop("source")
