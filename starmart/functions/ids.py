"""Formats of the natural IDs carried by the feeds.

Natural IDs are exact text: a value with a stray space or a lower-case letter
is a different ID, so these patterns allow nothing but the prefix and ASCII
digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.money import col_of

# Natural ID formats: customer 'C' + exactly 10 digits, product 'PRD-' +
# exactly 7 digits, order 'ORD' + at least 6 digits.
CUSTOMER_ID_PATTERN = r"^C[0-9]{10}\z"
PRODUCT_ID_PATTERN = r"^PRD-[0-9]{7}\z"
ORDER_ID_PATTERN = r"^ORD[0-9]{6,}\z"

ID_PATTERNS = {
    "customer_id": CUSTOMER_ID_PATTERN,
    "product_id": PRODUCT_ID_PATTERN,
    "order_id": ORDER_ID_PATTERN,
}


def follows_format(value: Column | str, pattern: str) -> Column:
    """True when ``value`` matches ``pattern`` in full; NULL stays NULL."""
    return col_of(value).rlike(pattern)


def order_id(number: Column | str) -> Column:
    """``ORD`` and the order number padded to at least six digits."""
    return F.format_string("ORD%06d", col_of(number))
