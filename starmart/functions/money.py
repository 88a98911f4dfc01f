"""Exact money arithmetic.

Amounts are decimals end to end. Each line amount is rounded half-up to cents
from the previous rounded amount, sums stay exact, and reports round only on
output. A float literal would silently turn a decimal expression into a
double, so every constant here is a ``Decimal``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
FRACTION = T.DecimalType(5, 2)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(value: Column | str) -> Column:
    """Round half-up to cents and store as ``decimal(18,2)``."""
    return F.round(col_of(value), 2).cast(MONEY)


def gross_revenue(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price, in cents."""
    return to_cents(col_of(quantity).cast(T.DecimalType(10, 0)) * col_of(unit_price))


def net_revenue(gross: Column | str, discount_pct: Column | str) -> Column:
    """Gross revenue less its discount fraction, rounded per line."""
    return to_cents(col_of(gross) * (F.lit(Decimal("1")) - col_of(discount_pct)))


def profit(net: Column | str, quantity: Column | str, unit_cost: Column | str) -> Column:
    """Net revenue less the cost of goods; negative when a line loses money."""
    cost = col_of(quantity).cast(T.DecimalType(10, 0)) * col_of(unit_cost)
    return to_cents(col_of(net) - cost)


def line_amounts(quantity="quantity", unit_price="unit_price", discount_pct="discount_pct",
                 unit_cost="unit_cost") -> dict[str, Column]:
    """The three derived amounts of an order line as named columns.

    Each amount is computed from the rounded previous amount, as a row store
    that saves every amount in cents would.
    """
    gross = gross_revenue(quantity, unit_price)
    net = net_revenue(gross, discount_pct)
    return {
        "gross_revenue": gross,
        "net_revenue": net,
        "profit": profit(net, quantity, unit_cost),
    }


def money_out(value: Column | str, places: int = 2) -> Column:
    """Round an exact amount half-up for output, as a double."""
    return F.round(col_of(value), places).cast(T.DoubleType())


def ratio_out(numerator: Column | str, denominator: Column | str, places: int,
              scale: int | Decimal = 1) -> Column:
    """``numerator * scale / denominator`` rounded half-up, NULL on a zero or NULL denominator.

    The division runs in decimals sized so that Spark keeps at least ten
    fractional digits of the exact quotient before the final half-up rounding.
    """
    num = (col_of(numerator) * F.lit(Decimal(scale))).cast(T.DecimalType(26, 6))
    den = col_of(denominator).cast(T.DecimalType(24, 4))
    quotient = F.when(den != 0, num / den)
    return F.round(quotient, places).cast(T.DoubleType())


def pct_out(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """A percentage ``numerator * 100 / denominator`` rounded half-up to ``places``."""
    return ratio_out(numerator, denominator, places, 100)
