"""Readers and fixed schemas for the raw retail feeds."""

from starmart.sources.feeds import (
    CURRENT,
    FEED_SCHEMAS,
    conform,
    LEGACY,
    feed_path,
    read_feed,
    read_order_lines,
    tagged_order_lines,
    with_fact_defaults,
    without_fact_columns,
)

__all__ = [
    "CURRENT",
    "conform",
    "FEED_SCHEMAS",
    "LEGACY",
    "feed_path",
    "read_feed",
    "read_order_lines",
    "tagged_order_lines",
    "with_fact_defaults",
    "without_fact_columns",
]
