"""First-wins selection: keep one row per key, the first in a given order.

Implemented as ``row_number() = 1`` over a window partitioned by the key,
after hash-partitioning the rows on that key. Spark plans the filter as a
group limit, so each task keeps only the first row per key while it sorts,
and columns a later step does not use are pruned before the scan. The keys
here (a line, a customer, a product, a place) hold a handful of repeats
each, so the rows are shuffled once without a map-side sort.

The ordering columns must determine a row up to exact repeats (the feeds
promise this for ``(batch_id, row_in_batch)`` and for
``(ingested_at, order_id, line_no)``), so the choice is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import dealt_by


def first_rows(df: DataFrame, key: Sequence[str], order: Sequence[str], together: Sequence[str] | None = None,
               rows: int | None = None) -> DataFrame:
    """One row per distinct ``key`` (NULLs group together): the smallest by ``order``.

    Rows equal in ``together``, some of the key columns, end up in the same
    partition, so that later steps on these columns need no further shuffle.
    ``rows``, an upper bound on those of ``df``, keeps partitions small.
    """
    window = Window.partitionBy(*key).orderBy(*[F.col(c).asc() for c in order])
    spread = dealt_by(df, together or key, rows)
    return spread.withColumn("_first", F.row_number().over(window)).filter("_first = 1").drop("_first")


def last_rows(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``key``: the largest by ``order``."""
    window = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    spread = df.repartition(*key)
    return spread.withColumn("_last", F.row_number().over(window)).filter("_last = 1").drop("_last")
