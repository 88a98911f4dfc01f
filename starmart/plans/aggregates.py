"""Aggregation building blocks shared by the reports.

``order_rollup`` counts distinct orders together with sums without Spark's
expand-based distinct plan: lines are first summed per ``(group, order_id)``
(a partial aggregate before the shuffle, so an order's lines or a hot
customer's orders never travel one by one), then the per-order rows are
summed and counted per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def order_rollup(
    lines: DataFrame,
    group: Sequence[str],
    sums: dict[str, Column | str] | None = None,
    line_count: str | None = None,
    orders: str = "orders",
    order_key: str = "order_id",
) -> DataFrame:
    """Per ``group``: distinct orders, optional line count and exact sums.

    ``sums`` maps output names to line-level columns (or expressions) to add
    up. NULL summands are skipped; a sum over only NULLs is NULL.
    """
    group = list(group)
    sums = sums or {}
    exprs = {name: (F.col(v) if isinstance(v, str) else v) for name, v in sums.items()}
    inner = [F.sum(e).alias(name) for name, e in exprs.items()]
    if line_count:
        inner.append(F.count(F.lit(1)).alias(line_count))
    per_order = lines.groupBy(*group, order_key).agg(*inner) if inner else (
        lines.select(*group, order_key).distinct()
    )
    outer = [F.count(F.col(order_key)).alias(orders)]
    outer += [F.sum(name).alias(name) for name in exprs]
    if line_count:
        outer.append(F.sum(line_count).cast(T.LongType()).alias(line_count))
    return per_order.groupBy(*group).agg(*outer)


def over_all(amount: str) -> Column:
    """Total of ``amount`` over all rows, on each of them.

    One task sees every row: only for results as small as the catalogue.
    """
    return F.sum(amount).over(Window.partitionBy())


def as_long(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(T.LongType())
