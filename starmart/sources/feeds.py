"""Fixed schemas and readers for the raw retail feeds.

Every feed is read with an explicit schema, so a file that drifts from the
expected layout fails at read time instead of silently changing types, and
Parquet scans prune to the columns a plan actually uses.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
FRACTION = T.DecimalType(5, 2)

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_city", T.StringType()),
        T.StructField("ship_state", T.StringType()),
        T.StructField("ship_pincode", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("discount_pct", FRACTION),
        T.StructField("is_returned", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

LEGACY_ORDER_LINES_SCHEMA = T.StructType(
    [f for f in ORDER_LINES_SCHEMA.fields if f.name not in ("discount_pct", "is_returned")]
)

CUSTOMER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("loyalty_tier", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_in_batch", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

PRODUCT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("unit_cost", MONEY),
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_in_batch", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

SHIP_LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("pincode", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_in_batch", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

ORDER_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("refund_amount", MONEY),
        T.StructField("occurred_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

PRICE_LIST_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("promotion", T.StringType()),
        T.StructField("min_price", MONEY),
        T.StructField("max_price", MONEY),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

# The feeds that the star is made of come first.
STAR_FEEDS = ["order_lines", "order_lines_legacy", "customer_feed", "product_feed", "ship_locations"]

FEED_SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES_SCHEMA,
    "order_lines_legacy": LEGACY_ORDER_LINES_SCHEMA,
    "customer_feed": CUSTOMER_FEED_SCHEMA,
    "product_feed": PRODUCT_FEED_SCHEMA,
    "ship_locations": SHIP_LOCATIONS_SCHEMA,
    "order_status": ORDER_STATUS_SCHEMA,
    "price_list": PRICE_LIST_SCHEMA,
}

# Source tags carried by order lines so reconciliation can split by feed.
CURRENT = "order_lines"
LEGACY = "order_lines_legacy"


def located_feed(spark: SparkSession, source_dir: str, name: str) -> tuple[str, DataFrame]:
    """Path and rows of feed ``name``: ``<name>.parquet`` under ``source_dir``, else the folder ``<name>``.

    Spark looks for the path, so any file system that it can read will do.
    """
    reader = spark.read.schema(FEED_SCHEMAS[name])
    folder = f"{source_dir.rstrip('/')}/{name}"
    try:
        return f"{folder}.parquet", reader.parquet(f"{folder}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return folder, reader.parquet(folder)


def feed_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of feed ``name`` under ``source_dir`` (a file or a folder of parts)."""
    return located_feed(spark, source_dir, name)[0]


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw feed with its fixed schema."""
    return located_feed(spark, source_dir, name)[1]


def with_fact_defaults(legacy: DataFrame) -> DataFrame:
    """Bring legacy lines to the full order-line width.

    The legacy export has no discount or return columns, so they take the
    schema defaults (no discount, not returned). Defaults fill only absent
    columns; an explicit NULL in a feed that has the column stays NULL.
    """
    extra: dict[str, Column] = {}
    if "discount_pct" not in legacy.columns:
        extra["discount_pct"] = F.lit(Decimal("0.00")).cast(FRACTION)
    if "is_returned" not in legacy.columns:
        extra["is_returned"] = F.lit(0).cast(T.IntegerType())
    return legacy.withColumns(extra).select(*ORDER_LINES_SCHEMA.fieldNames())


def without_fact_columns(legacy: DataFrame) -> DataFrame:
    """Bring legacy lines to the full width with the missing columns NULL."""
    extra = {
        "discount_pct": F.lit(None).cast(FRACTION),
        "is_returned": F.lit(None).cast(T.IntegerType()),
    }
    missing = {k: v for k, v in extra.items() if k not in legacy.columns}
    return legacy.withColumns(missing).select(*ORDER_LINES_SCHEMA.fieldNames())


def tagged_order_lines(current: DataFrame, legacy: DataFrame, defaults: bool = True) -> DataFrame:
    """Both order feeds as one DataFrame with a ``source`` column.

    With ``defaults`` the legacy rows get the fact defaults (0 discount, not
    returned); without, the columns they lack are NULL.
    """
    widen = with_fact_defaults if defaults else without_fact_columns
    cur = current.select(*ORDER_LINES_SCHEMA.fieldNames()).withColumn("source", F.lit(CURRENT))
    old = widen(legacy).withColumn("source", F.lit(LEGACY))
    return cur.unionByName(old)


def read_order_lines(spark: SparkSession, source_dir: str, defaults: bool = True) -> DataFrame:
    """Both order feeds from ``source_dir``, tagged with their ``source``."""
    return tagged_order_lines(
        read_feed(spark, source_dir, CURRENT), read_feed(spark, source_dir, LEGACY), defaults
    )


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bind any DataFrame to feed ``name``'s fixed schema: its columns, in order, cast.

    Lets in-memory or differently typed batches (for example from another
    system) go through the same loads as the Parquet feeds. A column the feed
    has but the batch lacks is an error, so nothing is silently defaulted.
    """
    schema = FEED_SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name} batch lacks columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
