"""The star schema derived from the raw feeds, as lazy DataFrames.

``Star.from_feeds`` applies the dimension loads and the fact load to one set
of feeds without storing anything, which is what the reports read. Loads
into stored tables live in ``starmart.warehouse``; both share the operators,
so a report over a stored star and over a derived star agree.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns
from starmart.operators import dimensions as dims
from starmart.operators import facts
from starmart.operators.facts import BROADCAST_ROW_LIMIT
from starmart.session import stored_once
from starmart.sources.feeds import read_feed, read_order_lines

# Dimension attributes carried onto the fact lines of a star derived from feeds.
CARRIED = {
    "customer": ["loyalty_tier"],
    "product": ["product_name", "category"],
    "location": ["city", "state", "region"],
}


def feed_sizes(feeds: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several feeds in one job (Parquet answers from its footers)."""
    tagged = [df.select(F.lit(name).alias("feed")) for name, df in feeds.items()]
    union = tagged[0]
    for more in tagged[1:]:
        union = union.unionByName(more)
    counts = {row["feed"]: row["rows"] for row in union.groupBy("feed").agg(F.count(F.lit(1)).alias("rows")).collect()}
    return {name: int(counts.get(name, 0)) for name in feeds}


@dataclass
class Star:
    """Four dimensions and the accepted fact lines, plus the quarantine."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    dim_date: DataFrame
    lines: DataFrame
    classified: DataFrame | None = None
    calendar: tuple[dt.date, dt.date] = dims.DEFAULT_CALENDAR
    small: dict[str, bool] = field(default_factory=dict)
    # True when every line's keys were resolved against these dimensions and
    # the lines carry the CARRIED attributes; joins to them can then be skipped.
    resolved: bool = False
    # Upper bound on fact lines (raw order rows), when known; sizes shuffles and global numbering.
    line_rows: int | None = None

    @classmethod
    def from_tables(
        cls,
        dim_customer: DataFrame,
        dim_product: DataFrame,
        dim_location: DataFrame,
        dim_date: DataFrame,
        fact_orders: DataFrame,
        small: dict[str, bool] | None = None,
    ) -> Star:
        """A star over stored tables; ``small`` names dimensions known to be small."""
        return cls(dim_customer, dim_product, dim_location, dim_date, fact_orders,
                   small=dict(small or {}))

    @classmethod
    def from_feeds(
        cls,
        spark: SparkSession,
        source_dir: str,
        calendar: tuple[dt.date, dt.date] = dims.DEFAULT_CALENDAR,
        broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
    ) -> Star:
        customer_feed = read_feed(spark, source_dir, "customer_feed")
        product_feed = read_feed(spark, source_dir, "product_feed")
        location_feed = read_feed(spark, source_dir, "ship_locations")
        current = read_feed(spark, source_dir, "order_lines")
        legacy = read_feed(spark, source_dir, "order_lines_legacy")
        # Counted for every star: a feed that has grown must not be broadcast.
        sizes = feed_sizes(
            {"customer": customer_feed, "product": product_feed, "location": location_feed,
             "current": current, "legacy": legacy}
        )
        line_rows = sizes.pop("current") + sizes.pop("legacy")
        small = {name: rows <= broadcast_row_limit for name, rows in sizes.items()}
        # The calendar has one row per day of a fixed range.
        small["date"] = (calendar[1] - calendar[0]).days + 1 <= broadcast_row_limit
        customers = dims.customer_rows(customer_feed)
        products = dims.product_rows(product_feed)
        locations = dims.location_rows(location_feed)
        dates = dims.date_rows(spark, *calendar)
        resolved = facts.resolve_distinct_lines(
            read_order_lines(spark, source_dir), customers, products, locations,
            broadcast_customers=small["customer"],
            broadcast_products=small["product"],
            broadcast_locations=small["location"],
            carry=CARRIED, rows=line_rows,
        )
        classified = facts.classify(resolved)
        carried = [c for cols in CARRIED.values() for c in cols]
        return cls(customers, products, locations, dates,
                   facts.accepted_lines(classified, carried), classified, calendar, small,
                   resolved=True, line_rows=line_rows)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Rejected lines with their reason (only for a star derived from feeds)."""
        if self.classified is None:
            raise ValueError("a star read from stored tables has no quarantine")
        return facts.rejected_lines(self.classified)

    def fact_orders(self, start: int = 0) -> DataFrame:
        """Stored-form fact rows; lines that have no ``order_line_id`` yet get one."""
        if "order_line_id" in self.lines.columns:
            return facts.fact_rows(self.lines)
        return facts.fact_rows(facts.with_line_ids(self.lines, start, self.line_rows))

    def line_ids(self) -> DataFrame:
        """``order_line_id`` of every fact line, without its other columns."""
        if "order_line_id" in self.lines.columns:
            return self.lines.select("order_line_id")
        return facts.with_line_ids(self.lines.select(*facts.LINE_ORDER), 0, self.line_rows).select("order_line_id")

    def with_stored_lines(self) -> Star:
        """This star with its lines derived once, for jobs that read keys and reasons more than once.

        The lines keep their identity, keys and day; quarantined ones their reason.
        """
        if self.classified is None:
            return self
        kept = stored_once(self.classified.select(
            *facts.LINE_ORDER, "source", "customer_key", "product_key", F.col("order_date").alias("date_key"), "location_key", "reason"
        ))
        return replace(self, lines=kept.filter(F.col("reason").isNull()).drop("reason"), classified=kept, resolved=False)

    # Joins to dimensions, broadcasting only the ones whose size was bounded.
    def _dim(self, name: str, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small.get(name) else df

    def _carried(self, base: DataFrame, cols: list[str]) -> bool:
        return self.resolved and all(c in base.columns for c in cols)

    def with_product(self, lines: DataFrame | None = None, cols=None) -> DataFrame:
        cols = cols or ["product_key", "product_id", "product_name", "category"]
        base = lines if lines is not None else self.lines
        if self._carried(base, cols):
            return base
        dim = self._dim("product", self.dim_product.select(*cols))
        base = base.drop(*[c for c in cols if c != "product_key" and c in base.columns])
        return base.join(dim, "product_key")

    def with_date(self, lines: DataFrame | None = None, cols=None) -> DataFrame:
        """Lines inside the calendar with the requested calendar columns."""
        cols = cols or dims.DATE_COLUMNS
        base = lines if lines is not None else self.lines
        if self.resolved:
            # The derived calendar holds every day of its range, so the inner
            # join is a range filter plus calendar parts of the date key.
            inside = base.filter(F.col("date_key").between(F.lit(self.calendar[0]),
                                                           F.lit(self.calendar[1])))
            parts = calendar_columns("date_key")
            return inside.withColumns({c: parts[c] for c in cols if c != "date_key"})
        dim = self._dim("date", self.dim_date.select(*cols))
        return base.join(dim, "date_key")

    def with_customer(self, lines: DataFrame | None = None, cols=None) -> DataFrame:
        cols = cols or ["customer_key", "loyalty_tier"]
        base = lines if lines is not None else self.lines
        if self._carried(base, cols):
            return base.filter(F.col("customer_key").isNotNull())
        dim = self._dim("customer", self.dim_customer.select(*cols))
        base = base.drop(*[c for c in cols if c != "customer_key" and c in base.columns])
        return base.join(dim, "customer_key")

    def with_location(self, lines: DataFrame | None = None, cols=None, how: str = "inner") -> DataFrame:
        cols = cols or ["location_key", "city", "state", "region"]
        base = lines if lines is not None else self.lines
        if self._carried(base, cols):
            return base.filter(F.col("location_key").isNotNull()) if how == "inner" else base
        dim = self._dim("location", self.dim_location.select(*cols))
        base = base.drop(*[c for c in cols if c != "location_key" and c in base.columns])
        return base.join(dim, "location_key", how)
