"""A restart-safe warehouse: the star stored as Parquet tables under one root folder.

Layout under ``root``::

    dim_customer/  dim_product/  dim_location/  dim_date/   one folder for each written set of rows
    fact_orders/   fact_quarantine/                         the same
    _load_log/                                              one record per committed step
    sales_summary/  sales_summary_orders/                  one folder for each written month
    reports/<name>/  exports/fact_monthly/year=/month=/     outputs of reports and exports

Every step of a load (one table) writes its new rows to a folder of their own
and then appends a record to ``_load_log``. The record names the folders that
it adds to the tables and those that it takes out of them, so that all of it
becomes visible at once. Readers see only folders that the log names: what a
stopped step wrote never shows, and the step runs again from what the log says.
A load that stopped resumes under its own number and skips the steps already
committed; a repeated complete load adds no rows, because dimension loads
insert only new natural keys and the fact load only lines that are neither
stored nor quarantined.

A record may also withdraw a period of ingestion: readers then skip the stored
lines of that period, and loads skip its rows.

All reads and writes go through Spark, so the root may be any shared file
system the cluster can reach.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from starmart.operators import dimensions as dims
from starmart.operators import facts
from starmart.operators.dedup import first_rows
from starmart.operators.numbering import max_key
from starmart.plans import order_status, sales_summary
from starmart.session import checkpoint_dir, COMPRESSION, dealt_by, stored_once
from starmart.sources.feeds import FRACTION, MONEY, ORDER_LINES_SCHEMA, ORDER_STATUS_SCHEMA, read_feed, read_order_lines
from starmart.star import BROADCAST_ROW_LIMIT, Star

STEPS = ["dim_customer", "dim_product", "dim_location", "dim_date", "fact_orders"]

SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": T.StructType(
        [T.StructField("customer_key", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in dims.CUSTOMER_COLUMNS[1:]]
    ),
    "dim_product": T.StructType(
        [T.StructField("product_key", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in dims.PRODUCT_COLUMNS[1:-1]]
        + [T.StructField("unit_cost", MONEY)]
    ),
    "dim_location": T.StructType(
        [T.StructField("location_key", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in dims.LOCATION_COLUMNS[1:]]
    ),
    "dim_date": T.StructType(
        [
            T.StructField("date_key", T.DateType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("quarter", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("month_name", T.StringType()),
            T.StructField("week_of_year", T.IntegerType()),
            T.StructField("day_of_month", T.IntegerType()),
            T.StructField("day_name", T.StringType()),
            T.StructField("is_weekend", T.IntegerType()),
        ]
    ),
    "fact_orders": T.StructType(
        [
            T.StructField("order_line_id", T.LongType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("customer_key", T.LongType()),
            T.StructField("product_key", T.LongType()),
            T.StructField("date_key", T.DateType()),
            T.StructField("location_key", T.LongType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("unit_price", MONEY),
            T.StructField("discount_pct", FRACTION),
            T.StructField("gross_revenue", MONEY),
            T.StructField("net_revenue", MONEY),
            T.StructField("profit", MONEY),
            T.StructField("is_returned", T.IntegerType()),
            # Lineage of the stored line, used to keep each line stored once.
            T.StructField("line_no", T.IntegerType()),
            T.StructField("ingested_at", T.TimestampNTZType()),
            T.StructField("source", T.StringType()),
        ]
    ),
    # Whole lines, so that they can be accepted later without their feed.
    "fact_quarantine": T.StructType(
        [*ORDER_LINES_SCHEMA.fields, T.StructField("source", T.StringType()), T.StructField("reason", T.StringType())]
    ),
    # Messages about orders, and those whose order has no fact line yet.
    "order_status": ORDER_STATUS_SCHEMA,
    "order_status_aside": ORDER_STATUS_SCHEMA,
    # Changes of kept revenue, posted in the month that brought them.
    "revenue_ledger": T.StructType(
        [
            T.StructField("order_month", T.DateType()),
            T.StructField("posted_month", T.DateType()),
            T.StructField("orders", T.LongType()),
            T.StructField("amount", order_status.TOTAL),
        ]
    ),
    # Daily sales, and the orders that each of its rows has counted.
    "sales_summary": sales_summary.SUMMARY_SCHEMA,
    "sales_summary_orders": sales_summary.ORDERS_SCHEMA,
}

# Tables stored month by month, so that a change rewrites only its own months.
MONTHLY = ["sales_summary", "sales_summary_orders"]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.IntegerType()),
        T.StructField("step", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_added", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("high_batch_id", T.LongType()),
        T.StructField("high_ingested_at", T.TimestampNTZType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        # Folders below the root that the step adds to the tables, and those that it takes out.
        T.StructField("added", T.ArrayType(T.StringType())),
        T.StructField("removed", T.ArrayType(T.StringType())),
        # Start of a withdrawn period, which ends before ``high_ingested_at``.
        T.StructField("low_ingested_at", T.TimestampNTZType()),
        # Largest order line ID given or read so far.
        T.StructField("high_line_id", T.LongType()),
    ]
)

PUBLIC_COLUMNS = {
    "dim_customer": dims.CUSTOMER_COLUMNS,
    "dim_product": dims.PRODUCT_COLUMNS,
    "dim_location": dims.LOCATION_COLUMNS,
    "dim_date": dims.DATE_COLUMNS,
    "fact_orders": facts.FACT_COLUMNS,
    "fact_quarantine": facts.QUARANTINE_COLUMNS,
    "order_status": ORDER_STATUS_SCHEMA.fieldNames(),
    "order_status_aside": ORDER_STATUS_SCHEMA.fieldNames(),
    "revenue_ledger": ["order_month", "posted_month", "orders", "amount"],
    "sales_summary": sales_summary.SUMMARY_SCHEMA.fieldNames(),
    "sales_summary_orders": sales_summary.ORDERS_SCHEMA.fieldNames(),
}


class LoadStopped(RuntimeError):
    """Raised by a load asked to stop part-way (used to exercise restarts)."""


def scratch_root(spark: SparkSession, label: str) -> str:
    """A new, unique warehouse folder inside the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


# Compacted tables have a file for each so many rows.
ROWS_PER_FILE = 5_000_000

# Folders whose files have as many rows on average are left alone when others are merged.
ROWS_OF_LARGE_FILE = 500_000

# The log entry with which a load of all tables begins.
WHOLE_LOAD = "whole_load"

# The log entry that takes a period of ingestion out of the stored lines.
WITHDRAWAL = "withdrawal"


def zoneless(moment: dt.datetime) -> Column:
    """A literal without a time zone, whatever zone the machine or the session is in."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def ingested_within(start: dt.datetime, stop: dt.datetime) -> Column:
    """Whether a row was ingested from ``start`` to before ``stop``; never NULL."""
    at = F.col("ingested_at")
    return at.isNotNull() & (at >= zoneless(start)) & (at < zoneless(stop))


def calendar_month(day: str) -> Column:
    """Month of a date as text, which names a folder of a monthly table."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    # Log records, read once and again after each commit.
    _records: list[Row] | None = None
    # Folders that this object wrote, and may remove once no table needs them.
    _written: set[str] = field(default_factory=set)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """The warehouse stored under ``root``; an error if there is none."""
        warehouse = cls(spark, root)
        if not warehouse._committed():
            raise ValueError(f"no stored warehouse: {root}")
        return warehouse

    # Storage -------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def create(self) -> None:
        """Start the log of a new warehouse, whose tables are empty; an existing one is left alone."""
        self.spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(self.path("_load_log"))

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.path("_load_log"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _committed(self) -> list[Row]:
        """The log's records: a handful for each load."""
        if self._records is None:
            self._records = self.log().collect()
        return self._records

    def _sets(self, name: str) -> list[str]:
        """Folders that make up table ``name`` now."""
        gone = {folder for record in self._committed() for folder in record.removed}
        return sorted(
            folder for record in self._committed() for folder in record.added if folder.startswith(f"{name}/") and folder not in gone
        )

    def stored(self, name: str, lineage: bool = False) -> DataFrame:
        """Committed rows of table ``name``; with ``lineage`` also the columns that aren't public."""
        df = self._read(name, self._sets(name))
        if name in ("fact_orders", "fact_quarantine"):
            df = self._not_withdrawn(df)
        return df if lineage else df.select(*PUBLIC_COLUMNS[name])

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        if folders:
            return self.spark.read.schema(SCHEMAS[name]).parquet(*map(self.path, folders))
        return self.spark.createDataFrame([], SCHEMAS[name])

    def _withdrawn_periods(self) -> list[tuple[dt.datetime, dt.datetime]]:
        return [(r.low_ingested_at, r.high_ingested_at) for r in self._committed() if r.step == WITHDRAWAL]

    def _not_withdrawn(self, lines: DataFrame) -> DataFrame:
        """Lines that were ingested outside all withdrawn periods; Parquet skips row groups by this filter."""
        for period in self._withdrawn_periods():
            lines = lines.where(~ingested_within(*period))
        return lines

    def _last_line_id(self) -> int:
        """The largest order line ID ever given, also if its line has been withdrawn."""
        noted = max((r.high_line_id or 0 for r in self._committed()), default=0)
        return max(noted, max_key(self.stored("fact_orders"), "order_line_id"))

    def table(self, name: str) -> DataFrame:
        """The committed contents of a star table, with its public columns."""
        return self.stored(name)

    def star_lines(self) -> DataFrame:
        """Every fact line with its customer, product, calendar day and place; NULL where a place or day is missing."""
        star = self.star()
        lines = star.lines.select("order_line_id", "order_id", "date_key", "quantity", "net_revenue", "profit", "is_returned",
                                  "customer_key", "product_key", "location_key")
        day = star._dim("date", star.dim_date.select("date_key", "year", "month"))
        customer = star._dim("customer", star.dim_customer.select("customer_key", "customer_id", "loyalty_tier"))
        product = star._dim("product", star.dim_product.select("product_key", "product_id", "product_name", "category"))
        place = star._dim("location", star.dim_location.select("location_key", "city", "state", "region"))
        joined = lines.join(customer, "customer_key", "left").join(product, "product_key", "left")
        return joined.join(day, "date_key", "left").join(place, "location_key", "left").select(
            "order_line_id", "order_id", "date_key", "quantity", "net_revenue", "profit", "is_returned", "customer_id", "loyalty_tier",
            "product_id", "product_name", "category", "year", "month", "city", "state", "region",
        )

    def create_views(self, prefix: str = "") -> None:
        """Temporary views of the tables' committed rows, so that SQL can name them (``prefix`` + table name).

        ``star_lines`` is the fact table with all dimensions joined.
        """
        for name in SCHEMAS:
            self.table(name).createOrReplaceTempView(prefix + name)
        self.star_lines().createOrReplaceTempView(f"{prefix}star_lines")

    def _write(self, name: str, rows: DataFrame) -> str:
        """Write rows of table ``name`` to a new folder, which no reader sees before a commit names it."""
        folder = f"{name}/{uuid.uuid4().hex}"
        self._written.add(folder)
        rows.select(*SCHEMAS[name].fieldNames()).write.option("compression", COMPRESSION).parquet(self.path(folder))
        return folder

    def _write_months(self, name: str, rows: DataFrame) -> list[str]:
        """Write materialised rows of a monthly table: one new folder for each month that they have."""
        folder, columns = f"{name}/{uuid.uuid4().hex}", SCHEMAS[name].fieldNames()
        by_month = rows.select(*columns, calendar_month("date_key").alias("month"))
        folders = [f"{folder}/month={row.month}" for row in by_month.select("month").distinct().collect()]
        if folders:
            # Ranges keep a month in few files, and split one that is too large for a task.
            by_month.repartitionByRange("month", *columns).write.option("compression", COMPRESSION).partitionBy("month").parquet(self.path(folder))
            self._written.update(folders)
        return folders

    def _months(self, name: str) -> dict[str, list[str]]:
        """Folders of a monthly table by month."""
        found: dict[str, list[str]] = {}
        for folder in self._sets(name):
            found.setdefault(folder.rpartition("month=")[2], []).append(folder)
        return found

    def _commit(self, load_id: int, step: str, read: int, added: int, rejected: int,
                high_batch: int | None = None, high_ingested: dt.datetime | None = None,
                adds: list[str] | None = None, removes: list[str] | None = None,
                low_ingested: dt.datetime | None = None, high_line: int | None = None) -> None:
        record = self.spark.createDataFrame(
            [(load_id, step, read, added, rejected, high_batch, high_ingested,
              dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), adds or [], removes or [],
              low_ingested, high_line)],
            LOG_SCHEMA,
        )
        record.coalesce(1).write.mode("append").parquet(self.path("_load_log"))
        self._records = None

    def _new_load_id(self) -> int:
        """A number above those of all loads, whole or incremental."""
        self._records = None
        return max((record.load_id for record in self._committed()), default=0) + 1

    def _next_load_id(self, steps: list[str]) -> int:
        """The number of an unfinished whole load to resume, else a new number.

        A whole load first logs that it has begun, so that an incremental
        load, which has one step only, is never taken for an unfinished one.
        """
        fresh = self._new_load_id()
        done: dict[int, set[str]] = {}
        for record in self._committed():
            done.setdefault(record.load_id, set()).add(record.step)
        begun = [load_id for load_id, found in done.items() if WHOLE_LOAD in found]
        if begun and not set(steps) <= done[max(begun)] and max(begun) == fresh - 1:
            return max(begun)
        self._commit(fresh, WHOLE_LOAD, 0, 0, 0)
        return fresh

    def _done(self, load_id: int, step: str) -> bool:
        return any((record.load_id, record.step) == (load_id, step) for record in self._committed())

    # Steps ---------------------------------------------------------------
    def load_dimension(self, name: str, feed: DataFrame, load_id: int,
                       batch_range: tuple[int | None, int | None] = (None, None)) -> None:
        """Insert the feed's new natural keys into dimension ``name`` as load ``load_id``.

        ``batch_range`` limits the feed to batches in ``(low, high]`` for
        incremental loads.
        """
        low, high = batch_range
        if low is not None:
            feed = feed.filter(F.col("batch_id") > low)
        if high is not None:
            feed = feed.filter(F.col("batch_id") <= high)
        existing = self.stored(name)
        required = {"dim_customer": dims.CUSTOMER_REQUIRED, "dim_product": dims.PRODUCT_REQUIRED,
                    "dim_location": dims.LOCATION_REQUIRED}[name]
        stats = feed.agg(
            F.count(F.lit(1)), F.count_if(~dims.all_present(required)), F.max("batch_id")
        ).first()
        rows_in, invalid, high_batch = int(stats[0]), int(stats[1]), stats[2]
        builder = {"dim_customer": dims.customer_rows, "dim_product": dims.product_rows,
                   "dim_location": dims.location_rows}[name]
        new = stored_once(builder(feed, existing))
        added = new.count()
        self._commit(load_id, name, rows_in, added, invalid, high_batch=high_batch, adds=[self._write(name, new)] if added else [])

    def load_dates(self, load_id: int, calendar=dims.DEFAULT_CALENDAR) -> None:
        existing = self.stored("dim_date")
        new = stored_once(dims.date_rows(self.spark, *calendar, existing))
        days = max((calendar[1] - calendar[0]).days + 1, 0)
        added = new.count()
        self._commit(load_id, "dim_date", days, added, 0, adds=[self._write("dim_date", new)] if added else [])

    def extend_calendar(self, order_lines: DataFrame) -> None:
        """Append whole years to dim_date until it holds every day on which something was ordered.

        A date later than the day its line was ingested is a mistake and doesn't count.
        """
        end = self.stored("dim_date").agg(F.max("date_key")).first()[0]
        real = F.col("order_date") <= F.col("ingested_at").cast("date")
        latest = order_lines.where(real).agg(F.max("order_date")).first()[0]
        if latest is not None and (end is None or latest > end):
            start = end + dt.timedelta(days=1) if end else dims.DEFAULT_CALENDAR[0]
            self.load_dates(self._new_load_id(), (start, dt.date(latest.year, 12, 31)))

    def _classified(self, lines: DataFrame, rows: int, known: dict[str, DataFrame] | None = None, seen: DataFrame | None = None) -> DataFrame:
        """Distinct lines with the keys of the stored dimensions and the rule that they break.

        ``rows`` is an upper bound on the lines, and on those of ``seen``.

        Lines that ``seen`` holds (order_id, line_no) are left out.
        ``known`` may say since when a customer or product is ``known_at``;
        a line that was ingested earlier doesn't find it.
        """
        small = {name: self.stored(name).count() <= BROADCAST_ROW_LIMIT for name in ("dim_customer", "dim_product", "dim_location")}
        dimensions = {name: self.stored(f"dim_{name}") for name in ("customer", "product", "location")}
        for name, since in (known or {}).items():
            own = since.select(f"{name}_id", F.col("known_at").alias(f"_{name}_known_at"))
            dimensions[name] = dimensions[name].join(own, f"{name}_id", "left")
        resolved = facts.resolve_distinct_lines(
            lines, *dimensions.values(), carry={name: [f"_{name}_known_at"] for name in known or {}}, rows=rows,
            broadcast_customers=small["dim_customer"], broadcast_products=small["dim_product"],
            broadcast_locations=small["dim_location"],
        )
        if seen is not None:
            # An order's lines are together already; its stored line numbers join them there.
            stored = dealt_by(seen, ["order_id"], rows).groupBy("order_id").agg(F.collect_set("line_no").alias("_stored"))
            resolved = resolved.join(stored, "order_id", "left").where(
                F.col("_stored").isNull() | ~F.array_contains("_stored", F.col("line_no"))
            ).drop("_stored")
        for name in known or {}:
            in_time = F.col(f"_{name}_known_at") <= F.col("ingested_at")
            resolved = resolved.withColumn(f"{name}_key", F.when(in_time, F.col(f"{name}_key"))).drop(f"_{name}_known_at")
        return facts.classify(resolved)

    def load_facts(self, order_lines: DataFrame, load_id: int,
                   ingested_range: tuple[dt.datetime | None, dt.datetime | None] = (None, None),
                   stop_before_commit: bool = False, known: dict[str, DataFrame] | None = None) -> None:
        """Append accepted new lines to fact_orders and rejected new lines to the quarantine.

        Lines whose ``(order_id, line_no)`` is already stored or quarantined
        by an earlier load are skipped, whatever copy of them arrives now, and
        so are rows of withdrawn periods.
        ``known`` as in ``release_quarantine``.
        """
        low, high = ingested_range
        if low is not None:
            order_lines = order_lines.filter(F.col("ingested_at") > zoneless(low))
        if high is not None:
            order_lines = order_lines.filter(F.col("ingested_at") <= zoneless(high))
        order_lines = self._not_withdrawn(order_lines)
        stats = order_lines.agg(F.count(F.lit(1)), F.max("ingested_at")).first()
        rows_read, high_ingested = int(stats[0]), stats[1]
        seen = None
        if rows_read and (self._sets("fact_orders") or self._sets("fact_quarantine")):
            seen = (
                self.stored("fact_orders", lineage=True).select(*facts.LINE_KEY)
                .unionByName(self.stored("fact_quarantine").select(*facts.LINE_KEY))
            )
        adds, added, rejected = [], 0, 0
        if rows_read:
            bound = max(rows_read, sum(r.rows_added + r.rows_rejected for r in self._committed() if r.step == "fact_orders"))
            adds, added, rejected = self._write_lines(self._classified(order_lines, bound, known, seen), rows_read)
        if stop_before_commit:
            raise LoadStopped("stopped after writing fact_orders, before committing it")
        self._commit(load_id, "fact_orders", rows_read, added, rejected, high_ingested=high_ingested, adds=adds)

    def _write_lines(self, classified: DataFrame, rows_bound: int) -> tuple[list[str], int, int]:
        """Write accepted lines with new line IDs, and rejected ones: the folders and both numbers of lines."""
        numbered = facts.with_verdicts_and_ids(
            classified, SCHEMAS["fact_orders"].fieldNames(), SCHEMAS["fact_quarantine"].fieldNames(), self._last_line_id(), rows_bound
        )
        accepted, rejected = numbered.filter(F.col("reason").isNull()), numbered.filter(F.col("reason").isNotNull())
        numbers = accepted.count(), rejected.count()
        tables = zip(("fact_orders", "fact_quarantine"), (accepted, rejected), numbers, strict=True)
        return [self._write(name, rows) for name, rows, number in tables if number], *numbers

    def release_quarantine(self, stop_before_commit: bool = False) -> DataFrame:
        """Accept quarantined lines whose customer or product has been delivered since.

        One commit appends them to fact_orders and leaves the other lines in
        the quarantine, with the first rule that they break now. Returns the
        lines released: ``order_id``, ``line_no``, ``customer_id``,
        ``product_id`` and ``ingested_at``. Without any, nothing is written.
        """
        waiting = self._sets("fact_quarantine")
        held = self.stored("fact_quarantine", lineage=True).drop("reason")
        classified = stored_once(self._classified(held, held.count()))
        released = classified.filter(F.col("reason").isNull()).select(*facts.LINE_KEY, "customer_id", "product_id", "ingested_at")
        number = classified.count()
        if not released.isEmpty():
            adds, added, rejected = self._write_lines(classified, number)
            if stop_before_commit:
                raise LoadStopped("stopped after writing released lines, before committing them")
            self._commit(self._new_load_id(), "release", number, added, rejected, adds=adds, removes=waiting)
        return released

    def withdraw_lines(self, order_lines: DataFrame, start: dt.datetime, stop: dt.datetime, stop_before_commit: bool = False) -> None:
        """Take all lines ingested from ``start`` to before ``stop`` back out, accepted and quarantined ones, for good.

        ``order_lines`` are the feeds' rows: a line that was also sent outside
        the period comes back as its earliest other copy, under a new line ID.
        One log record names the period and adds those lines. From then on
        readers skip stored lines of the period, and loads skip such rows. No
        file is rewritten; ``compact`` drops the lines when it merges theirs.
        The sales summary follows with its next refresh. Closed months of the
        revenue ledger stay as they are.
        """
        if (start, stop) in self._withdrawn_periods():
            return
        withdrawn = stored_once(
            self.stored("fact_orders", lineage=True).select(*facts.LINE_KEY, "ingested_at")
            .unionByName(self.stored("fact_quarantine").select(*facts.LINE_KEY, "ingested_at"))
            .where(ingested_within(start, stop)).select(*facts.LINE_KEY)
        )
        others = self._not_withdrawn(order_lines).where(~ingested_within(start, stop))
        # Few lines have other copies. They are found by their keys alone, before whole lines move.
        again = stored_once(others.select(*facts.LINE_KEY).join(withdrawn, facts.LINE_KEY, "left_semi").distinct())
        number = again.count()
        copies = stored_once(others.join(F.broadcast(again) if number <= BROADCAST_ROW_LIMIT else again, facts.LINE_KEY, "left_semi"))
        classified = stored_once(self._classified(copies, copies.count()))
        last = self._last_line_id()
        adds, added, rejected = self._write_lines(classified, classified.count())
        if stop_before_commit:
            raise LoadStopped("stopped after writing the lines that come back, before committing the withdrawal")
        self._commit(self._new_load_id(), WITHDRAWAL, withdrawn.count(), added, rejected, high_ingested=stop, adds=adds,
                     low_ingested=start, high_line=last + added)

    def load_order_status(self, feed: DataFrame, stop_before_commit: bool = False) -> None:
        """Store each new message about an order once, whatever the order in which messages arrive.

        Messages whose order has no fact line are set aside. Each load tries
        them again, and moves those whose order has arrived since.
        """
        aside = self._sets("order_status_aside")
        known = self.stored("order_status").select("event_id")
        messages = feed.select(*ORDER_STATUS_SCHEMA.fieldNames()).unionByName(self.stored("order_status_aside"))
        fresh = first_rows(messages, ["event_id"], ["ingested_at"]).join(known, "event_id", "left_anti")
        orders = self.stored("fact_orders").select("order_id").distinct().withColumn("found", F.lit(True))
        placed = stored_once(fresh.join(orders, "order_id", "left"))
        tables = {"order_status": placed.filter("found"), "order_status_aside": placed.filter("found IS NULL")}
        numbers = {name: rows.count() for name, rows in tables.items()}
        adds = [self._write(name, rows) for name, rows in tables.items() if numbers[name]]
        if stop_before_commit:
            raise LoadStopped("stopped after writing order_status, before committing it")
        self._commit(self._new_load_id(), "order_status", sum(numbers.values()), *numbers.values(), adds=adds, removes=aside)

    def close_months(self, before: dt.date | None = None, stop_before_commit: bool = False) -> None:
        """Post to the revenue ledger what each month's arrivals changed, for the months not closed yet.

        ``before`` is the first month that stays open; without it all months
        with arrivals are closed. Load the lines and messages of a month
        before closing it: a closed month is never posted again. Only orders
        with arrivals since the last close are read whole.
        """
        lines = self.stored("fact_orders", lineage=True)
        messages = self.stored("order_status").unionByName(self.stored("order_status_aside"))
        arrivals = lines.select("order_id", "ingested_at").unionByName(messages.select("order_id", "ingested_at"))
        if before is None:
            latest = arrivals.agg(F.max("ingested_at")).first()[0]
            if latest is None:
                return
            before = latest.date().replace(day=1) + dt.timedelta(days=31)
        end = dt.datetime(before.year, before.month, 1)
        closed = max((r.high_ingested_at for r in self._committed() if r.step == "revenue_ledger"), default=dt.datetime.min)
        if end <= closed:
            return
        fresh = arrivals.where((F.col("ingested_at") >= zoneless(closed)) & (F.col("ingested_at") < zoneless(end))).select("order_id").distinct()
        known = [df.where(F.col("ingested_at") < zoneless(end)).join(fresh, "order_id", "left_semi") for df in (lines, messages)]
        posted = stored_once(order_status.monthly_changes(*known).where(F.col("posted_month").cast("timestamp_ntz") >= zoneless(closed)))
        number = posted.count()
        adds = [self._write("revenue_ledger", posted.coalesce(1))] if number else []
        if stop_before_commit:
            raise LoadStopped("stopped after writing revenue_ledger, before committing it")
        self._commit(self._new_load_id(), "revenue_ledger", number, number, 0, high_ingested=end, adds=adds)

    def refresh_sales_summary(self, stop_before_commit: bool = False) -> None:
        """Add the fact lines stored since the last refresh to the daily sales summary.

        Line IDs only grow, so the last one summed tells which lines are new.
        An order counts once in a row, however many refreshes its lines take:
        the orders already counted are stored beside the summary, and only
        those of months with new lines are read. Other months keep their
        files. After a withdrawal of lines the summary is built anew.
        """
        withdrawn = max((r.load_id for r in self._committed() if r.step == WITHDRAWAL), default=0)
        summed = max((r.high_line_id for r in self._committed() if r.step == "sales_summary" and r.load_id > withdrawn), default=None)
        new = stored_once(self.star_lines().where(F.col("order_line_id") > (summed or 0)).select(
            *sales_summary.ROW, "order_line_id", "order_id", "quantity", "net_revenue", "profit", "is_returned"
        ))
        if summed is not None and new.isEmpty():
            return
        touched = {row[0] for row in new.select(calendar_month("date_key")).distinct().collect()}
        former = {
            name: [] if summed is None else [folder for month, folders in self._months(name).items() if month in touched for folder in folders]
            for name in MONTHLY
        }
        orders = stored_once(sales_summary.uncounted_orders(new, self._read("sales_summary_orders", former["sales_summary_orders"])))
        summary = stored_once(sales_summary.with_new_lines(self._read("sales_summary", former["sales_summary"]), new, orders))
        adds = self._write_months("sales_summary", summary) + self._write_months("sales_summary_orders", orders)
        removes = former["sales_summary"] if summed is not None else [folder for name in MONTHLY for folder in self._sets(name)]
        if stop_before_commit:
            raise LoadStopped("stopped after writing sales_summary, before committing it")
        number = new.count()
        self._commit(self._new_load_id(), "sales_summary", number, number, 0, adds=adds, removes=removes, high_line=max_key(new, "order_line_id"))

    def erase_dormant_customers(self, limit: dt.date, since: dt.date = dims.DEFAULT_CALENDAR[0], stop_before_commit: bool = False) -> list[str]:
        """Blank the personal data of customers whose orders all date from ``since`` to before ``limit``.

        Customers without fact lines, or with a line whose date is missing or
        outside that range, are left alone. Blanked ones keep their keys, ID
        and loyalty tier, so reports don't change, and later deliveries never
        fill them again. Former files are removed at once if this object wrote
        them; don't call this while others read ``dim_customer``. Returned are
        the folders with former rows that other runs wrote: remove these by
        hand. A call after a stop finishes the work.
        """
        past = F.col("date_key").isNotNull() & (F.col("date_key") >= F.lit(since)) & (F.col("date_key") < F.lit(limit))
        dormant = self.stored("fact_orders").groupBy("customer_key").agg(F.bool_and(past).alias("_dormant"))
        customers = self.stored("dim_customer")
        blanked = stored_once(dims.without_personal_data(customers.join(dormant, "customer_key", "left"), F.col("_dormant")))
        if not blanked.select(*dims.CUSTOMER_COLUMNS).exceptAll(customers).isEmpty():
            former, number = self._sets("dim_customer"), blanked.count()
            written = self._write("dim_customer", blanked)
            if stop_before_commit:
                raise LoadStopped("stopped after writing dim_customer, before committing it")
            self._commit(self._new_load_id(), "erase", number, 0, 0, adds=[written], removes=former)
        self.remove_leftovers()
        return self.leftovers("dim_customer")

    # Upkeep --------------------------------------------------------------
    def _file_paths(self, name: str) -> DataFrame:
        """``path`` of each Parquet file in the folder of table ``name``, whether the table needs it or not."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        try:
            return files.load(self.path(name)).select("path")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], "path string")

    def data_files(self, name: str) -> int:
        """Number of Parquet files in the folder of table ``name``, whether the table needs them or not."""
        return self._file_paths(name).count()

    def leftovers(self, name: str) -> list[str]:
        """Folders below that of table ``name`` whose files no committed row comes from."""
        below = F.substring_index(F.regexp_replace("path", "/[^/]*$", ""), f"/{name}/", -1)
        found = {f"{name}/{row[0]}" for row in self._file_paths(name).select(below).distinct().collect()}
        return sorted(map(self.path, found - set(self._sets(name))))

    def _crowded(self, name: str) -> list[str]:
        """Folders of table ``name`` whose files have few rows each."""
        files = self._read(name, self._sets(name)).groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("rows"))
        folder = F.concat(F.lit(f"{name}/"), F.element_at(F.split("file", "/"), -2))
        large = files.groupBy(folder.alias("folder")).agg(F.avg("rows").alias("rows")).where(F.col("rows") >= ROWS_OF_LARGE_FILE)
        return sorted(set(self._sets(name)) - {row.folder for row in large.collect()})

    def compact(self, stop_before_commit: bool = False) -> None:
        """Merge each table's small files into as few as their rows need, in the order of its key.

        Merged rows replace their former folders in one commit; readers see
        the one or the other. Folders of large files stay as they are. The former files stay until ``remove_leftovers``.
        """
        for name in MONTHLY:
            crowded = [folder for folders in self._months(name).values() if len(folders) > 1 for folder in folders]
            if crowded:
                merged = self._write_months(name, self._read(name, crowded))
                self._commit(self._new_load_id() - 1, f"compact_{name}", 0, 0, 0, adds=merged, removes=crowded)
        for name, schema in SCHEMAS.items():
            if name in MONTHLY:
                continue
            folders = self._crowded(name)
            rows = self._not_withdrawn(self._read(name, folders)) if name in ("fact_orders", "fact_quarantine") else self._read(name, folders)
            needed = max(1, -(-rows.count() // ROWS_PER_FILE))
            if len(rows.inputFiles()) <= needed:
                continue
            merged = self._write(name, rows.repartitionByRange(needed, schema.fieldNames()[0]).sortWithinPartitions(schema.fieldNames()[0]))
            if stop_before_commit:
                raise LoadStopped(f"stopped after merging {name}, before committing it")
            # Under the latest load's number, so that a load that hasn't ended yet is still the latest.
            self._commit(self._new_load_id() - 1, f"compact_{name}", 0, 0, 0, adds=[merged], removes=folders)

    def remove_leftovers(self) -> None:
        """Remove folders that this object wrote and no table needs: those of stopped steps and of merged files.

        Call it when nobody still reads tables that were opened before a
        merge. Leftovers of other runs are never visible and are left alone.
        """
        self._records = None
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for folder in self._written - {folder for name in SCHEMAS for folder in self._sets(name)}:
            path = jvm.org.apache.hadoop.fs.Path(self.path(folder))
            path.getFileSystem(conf).delete(path, True)
            self._written.discard(folder)

    # Whole loads ---------------------------------------------------------
    def load(self, source_dir: str, stop_after: str | None = None,
             stop_inside_facts: bool = False) -> DataFrame:
        """Create missing tables, load the four dimensions, then the facts.

        Returns one row per table: rows read, rows stored and rows rejected
        by the load. ``stop_after`` names a step after which the load stops
        (raising ``LoadStopped``), and ``stop_inside_facts`` stops after the
        fact rows are written but before they are committed; both exist to
        exercise restarts.
        """
        self.create()
        load_id = self._next_load_id(STEPS)
        feeds = {
            "dim_customer": read_feed(self.spark, source_dir, "customer_feed"),
            "dim_product": read_feed(self.spark, source_dir, "product_feed"),
            "dim_location": read_feed(self.spark, source_dir, "ship_locations"),
        }
        for step in STEPS:
            if not self._done(load_id, step):
                if step in feeds:
                    self.load_dimension(step, feeds[step], load_id)
                elif step == "dim_date":
                    self.load_dates(load_id)
                else:
                    self.load_facts(read_order_lines(self.spark, source_dir), load_id,
                                    stop_before_commit=stop_inside_facts)
            if stop_after == step:
                raise LoadStopped(f"stopped after {step}")
        return self.load_report(load_id)

    def load_report(self, load_id: int) -> DataFrame:
        """(table_name, rows_read, rows_stored, rows_rejected) of load ``load_id``."""
        log = self.log().filter(F.col("load_id") == load_id)
        counts = self.row_counts()
        return log.join(counts, log["step"] == counts["table_name"]).select(
            "table_name", "rows_read", F.col("row_count").alias("rows_stored"),
            "rows_rejected",
        )

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) of the five star tables."""
        frames = [
            self.stored(name).agg(F.count(F.lit(1)).cast(T.LongType()).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
            for name in STEPS
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def star(self) -> Star:
        """The committed star, for reports."""
        sizes = {n: self.stored(n).count() for n in ("dim_customer", "dim_product", "dim_location")}
        small = {
            "customer": sizes["dim_customer"] <= BROADCAST_ROW_LIMIT,
            "product": sizes["dim_product"] <= BROADCAST_ROW_LIMIT,
            "location": sizes["dim_location"] <= BROADCAST_ROW_LIMIT,
            "date": True,
        }
        return Star.from_tables(
            self.stored("dim_customer"), self.stored("dim_product"), self.stored("dim_location"),
            self.stored("dim_date"), self.stored("fact_orders"), small,
        )

    def run_reports(self, reports: dict) -> DataFrame:
        """Write each report over the committed star to ``reports/<name>``, replacing it.

        Returns (report_name, row_count) read back from the written outputs.
        The star itself is only read.
        """
        star = self.star()
        rows = []
        for name, fn in reports.items():
            target = self.path(f"reports/{name}")
            fn(star).write.mode("overwrite").parquet(target)
            rows.append((name, self.spark.read.parquet(target).count()))
        return self.spark.createDataFrame(rows, "report_name string, row_count bigint")

    def export_monthly(self, fact_orders: DataFrame) -> DataFrame:
        """Write fact lines partitioned by order year and month; rewrite only those partitions.

        Returns (year, month, rows, net_revenue) for the partitions written.
        """
        target = self.path("exports/fact_monthly")
        out = fact_orders.withColumns({
            "year": F.year("date_key").cast(T.IntegerType()),
            "month": F.month("date_key").cast(T.IntegerType()),
        })
        # One row per written partition: bounded by the months the lines span.
        written = out.select("year", "month").distinct()
        (
            out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month").parquet(target)
        )
        stored = self.spark.read.parquet(target)
        written_keys = written.withColumnsRenamed({"year": "_y", "month": "_m"})
        back = stored.join(
            F.broadcast(written_keys),
            stored["year"].eqNullSafe(written_keys["_y"]) & stored["month"].eqNullSafe(written_keys["_m"]),
            "left_semi",
        )
        return back.groupBy("year", "month").agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
            F.round(F.sum("net_revenue"), 2).cast(T.DoubleType()).alias("net_revenue"),
        )

    # Incremental loads ---------------------------------------------------
    def load_customers_incremental(self, feed: DataFrame, up_to_batch: int | None = None,
                                   stop_before_commit: bool = False) -> None:
        """Load customer batches above the last processed batch (and up to ``up_to_batch``)."""
        self.create()
        log = self.log().filter(F.col("step") == "dim_customer")
        high = log.agg(F.max("high_batch_id")).first()[0]
        load_id = self._new_load_id()
        if stop_before_commit:
            existing = self.stored("dim_customer")
            part = feed.filter(F.col("batch_id") > (high if high is not None else -(1 << 62)))
            if up_to_batch is not None:
                part = part.filter(F.col("batch_id") <= up_to_batch)
            new = stored_once(dims.customer_rows(part, existing))
            self._write("dim_customer", new)
            raise LoadStopped("stopped after writing dim_customer, before committing it")
        self.load_dimension("dim_customer", feed, load_id, (high, up_to_batch))

    def append_facts_incremental(self, order_lines: DataFrame, cutoff: dt.datetime | None = None,
                                 stop_before_commit: bool = False) -> None:
        """Append lines ingested after the stored high-water mark and up to ``cutoff``."""
        log = self.log().filter(F.col("step") == "fact_orders")
        high = log.agg(F.max("high_ingested_at")).first()[0]
        self.load_facts(order_lines, self._new_load_id(), (high, cutoff), stop_before_commit)

    # Synthetic stand-in data ---------------------------------------------
    def load_synthetic(self, source_dir: str, n_orders: int = 20_000, first_order_no: int = 1,
                       seed: int = 42, date_range=None) -> DataFrame:
        """Load the dimensions from the feeds, generate seeded orders and append them as facts.

        Returns (table_name, row_count) of the stored tables. A later run with
        a new ``first_order_no`` appends lines whose order IDs do not collide.
        """
        from starmart.operators import synthetic

        date_range = date_range or synthetic.DEFAULT_RANGE
        self.create()
        load_id = self._next_load_id(STEPS)
        feeds = {
            "dim_customer": read_feed(self.spark, source_dir, "customer_feed"),
            "dim_product": read_feed(self.spark, source_dir, "product_feed"),
            "dim_location": read_feed(self.spark, source_dir, "ship_locations"),
        }
        for step, feed in feeds.items():
            if not self._done(load_id, step):
                self.load_dimension(step, feed, load_id)
        if not self._done(load_id, "dim_date"):
            self.load_dates(load_id, date_range)
        if not self._done(load_id, "fact_orders"):
            sizes = {n: self.stored(n).count() for n in ("dim_customer", "dim_product", "dim_location")}
            small = {
                "customer": sizes["dim_customer"] <= BROADCAST_ROW_LIMIT,
                "product": sizes["dim_product"] <= BROADCAST_ROW_LIMIT,
                "location": sizes["dim_location"] <= BROADCAST_ROW_LIMIT,
            }
            lines = synthetic.synthetic_orders(
                self.spark, self.stored("dim_customer"), self.stored("dim_product"),
                self.stored("dim_location"), n_orders, first_order_no, seed, date_range, small,
            )
            start = self._last_line_id()
            numbered = synthetic.number_synthetic_lines(lines, start, n_orders).withColumns({
                "ingested_at": F.lit(None).cast(T.TimestampNTZType()),
                "source": F.lit("synthetic"),
            })
            added = numbered.count()
            self._commit(load_id, "fact_orders", added, added, 0, adds=[self._write("fact_orders", numbered)])
        return self.row_counts()
