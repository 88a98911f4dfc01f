"""Surrogate keys: number rows consecutively in a given order, as one writer would.

A global ``row_number()`` without a partition moves every row into one task,
which does not survive a large table. Two scalable forms are offered:

``number_in_buckets``
    For orders with a natural, order-preserving bucket (a delivery batch and a
    chunk of its row positions). Rows are counted per bucket, a running total
    over the small bucket table gives each bucket's offset, and rows are
    numbered within their bucket. Everything is lazy and a pure function of
    the data, so a recomputed partition gets the same keys.

``number_globally``
    For any order. Rows are range-partitioned and sorted on the ordering
    columns and stored in the reliable checkpoint folder with their partition
    and position. The position plus the row count of all earlier partitions
    gives the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import partitions_for, shuffle_partitions, stored_once

# Rows per bucket of a delivery batch: bounds the rows one window task numbers.
ROWS_PER_BUCKET = 1 << 20

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _columns(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_in_buckets(
    df: DataFrame,
    buckets: dict[str, Column],
    order: Sequence[Column | str],
    key: str,
    start: int = 0,
) -> DataFrame:
    """Add ``key`` = ``start`` + 1-based position of each row in ``order``.

    ``buckets`` maps helper column names to expressions that never decrease
    along ``order``; every bucket's rows must be numbered by one task, so a
    bucket should stay well below a few million rows.
    """
    names = list(buckets)
    tagged = df.withColumns(buckets)
    counts = tagged.groupBy(*names).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: small and bounded by rows / ROWS_PER_BUCKET + batches.
    offsets = counts.select(
        *names, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    position = F.row_number().over(Window.partitionBy(*names).orderBy(*_columns(order)))
    numbered = tagged.join(F.broadcast(offsets), names).withColumn(
        key, (F.lit(start) + F.col("_offset") + position).cast(T.LongType())
    )
    return numbered.drop(*names, "_offset")


def batch_buckets(batch_col: str = "batch_id", row_col: str = "row_in_batch") -> dict[str, Column]:
    """Buckets for a (batch, row position) order: the batch and a chunk of its rows."""
    return {
        "_bucket_batch": F.col(batch_col),
        "_bucket_chunk": F.floor(F.col(row_col) / F.lit(ROWS_PER_BUCKET)).cast(T.LongType()),
    }


def number_globally(
    df: DataFrame,
    order: Sequence[Column | str],
    key: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = ``start`` + 1-based position of each row in ``order``.

    Rows tied on every ordering column get distinct consecutive keys in an
    unspecified order. The sorted rows are stored with their positions in the
    session's reliable checkpoint folder, so a lost executor changes no key.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    cols = _columns(order)
    ordered = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    tagged = stored_once(ordered.withColumn("_nb_mid", F.monotonically_increasing_id())).withColumns(
        {
            "_nb_part": F.shiftrightunsigned(F.col("_nb_mid"), _POSITION_BITS),
            "_nb_pos": F.col("_nb_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    counts = tagged.groupBy("_nb_part").agg(F.count(F.lit(1)).alias("_nb_rows"))
    before = Window.orderBy("_nb_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted partition.
    offsets = counts.select("_nb_part", F.coalesce(F.sum("_nb_rows").over(before), F.lit(0)).alias("_nb_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_nb_part").withColumn(
        key, (F.lit(start) + F.col("_nb_offset") + F.col("_nb_pos") + 1).cast(T.LongType())
    )
    return numbered.drop("_nb_mid", "_nb_part", "_nb_pos", "_nb_offset")


def range_partitions(df: DataFrame, rows_bound: int | None) -> int:
    """Range partitions for numbering up to ``rows_bound`` rows (at least the shuffle setting)."""
    return partitions_for(df.sparkSession, rows_bound)


def max_key(df: DataFrame, key: str) -> int:
    """Largest value of ``key`` in ``df``, or 0 for an empty table."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def running_totals_globally(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: dict[str, Column | str],
    position: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``amounts`` (and a 1-based ``position``) in ``order``.

    ``order`` must be a total order (end it with a unique column). Rows are
    range-partitioned, sorted and stored; each partition sums its own
    rows with a window over that one partition, and the totals of all earlier
    partitions are added from a table with one row per partition.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    cols = _columns(order)
    amounts = {k: (F.col(v) if isinstance(v, str) else v) for k, v in amounts.items()}
    if position:
        amounts[position] = F.lit(1).cast(T.LongType())
    staged = df.withColumns({f"_amt_{k}": v for k, v in amounts.items()})
    ordered = staged.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    tagged = stored_once(ordered.withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part").orderBy(*cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tagged = tagged.withColumns({f"_run_{k}": F.sum(f"_amt_{k}").over(within) for k in amounts})
    totals = tagged.groupBy("_part").agg(*[F.sum(f"_amt_{k}").alias(f"_tot_{k}") for k in amounts])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted partition.
    offsets = totals.select(
        "_part",
        *[F.coalesce(F.sum(f"_tot_{k}").over(before), F.lit(0)).alias(f"_off_{k}") for k in amounts],
    )
    out = tagged.join(F.broadcast(offsets), "_part").withColumns(
        {k: F.col(f"_off_{k}") + F.col(f"_run_{k}") for k in amounts}
    )
    helpers = ["_part"] + [f"_{p}_{k}" for k in amounts for p in ("amt", "run", "off")]
    return out.drop(*helpers)
