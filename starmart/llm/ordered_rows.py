"""Running sums over keys of any size, joins on frequent keys, and ranks of linked lists.

No key, however many rows it has, is handled by one task: rows lie sorted in
range partitions, and only the sums of whole partitions are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir

# A key that more than this share of all rows have is joined by broadcast; there can't be more of them than its inverse.
FREQUENT_SHARE = 1e-5

# A list is shortened until so many elements are left, which one task follows from end to end.
ELEMENTS_AT_ONCE = 50_000


def laid_out(rows: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """The rows sorted by ``key`` and ``order`` over range partitions, written once; ``part`` is a row's partition."""
    checkpoint_dir(rows.sparkSession)
    placed = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order).checkpoint()
    return placed.withColumn("part", F.spark_partition_id())


def running_sums(laid: DataFrame, key: str, order: list[Column | str], **amounts: Column) -> DataFrame:
    """Add to rows from ``laid_out`` the sums of ``amounts`` over the key's rows up to each row."""
    given = laid.withColumns(amounts)
    within = Window.partitionBy(key, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = given.groupBy(key, "part").agg(*[F.sum(name).alias(name) for name in amounts])
    before = totals.select(key, "part", *[F.sum(name).over(earlier).alias(f"{name}_before") for name in amounts])
    carried = before.where(F.col(f"{next(iter(amounts))}_before").isNotNull())  # one key at most for each partition
    summed = given.withColumns({name: F.sum(name).over(within) for name in amounts}).join(F.broadcast(carried), [key, "part"], "left")
    return summed.withColumns({name: F.col(name) + F.coalesce(f"{name}_before", F.lit(0)) for name in amounts}).drop(
        *[f"{name}_before" for name in amounts]
    )


def join_table(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` to ``table``, which has one row for each ``key``, however often ``rows`` has a key."""
    least = FREQUENT_SHARE * rows.count()
    frequent = F.broadcast(rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > least).select(key))
    few = F.broadcast(table.join(frequent, key, "left_semi"))
    return rows.join(few, key).unionByName(rows.join(frequent, key, "left_anti").join(table, key))


def followed(links: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranks of all elements of a short list."""
    after = {}
    for batch in links:
        after |= dict(zip(batch.column(0).to_pylist(), zip(*(batch.column(i).to_pylist() for i in (1, 2)), strict=True), strict=True))
    at = next(iter(after.keys() - {to for to, _ in after.values()}), None)
    ids, ranks, rank = [], [], 0
    while at is not None:
        ids.append(at)
        ranks.append(rank)
        at, span = after[at]
        rank += span
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(ranks, pa.int64())], names=["id", "rank"])


def list_ranks(links: DataFrame) -> DataFrame:
    """``id`` and ``rank`` (from zero) of each element of a linked list, given as ``id`` and ``next`` (null: the last).

    In each round elements toss a coin. One that shows heads takes the next
    element out of the list if that shows tails, and remembers its distance, so
    about a quarter leaves at a time. The ranks of what remains then give those
    that were taken out theirs, in reverse order.
    """
    checkpoint_dir(links.sparkSession)
    left = links.select("id", "next", F.lit(1).cast("long").alias("span")).checkpoint()
    taken = []
    while left.count() > ELEMENTS_AT_ONCE:
        heads = [F.xxhash64(c, F.lit(len(taken))) % 2 == 0 for c in ("id", "next")]
        takes = heads[0] & ~heads[1] & F.col("next").isNotNull()
        takers = left.where(takes).select(F.col("id").alias("taker"), F.col("next").alias("id"), F.col("span").alias("ahead"))
        met = left.where(~takes).join(takers, "id", "left").checkpoint()
        out = met.where("taker IS NOT NULL")
        taken.append(out.select("id", "taker", "ahead"))
        left = met.where("taker IS NULL").select("id", "next", "span").union(
            out.select("taker", "next", F.col("ahead") + F.col("span"))
        )
    ranks = left.repartition(1).mapInArrow(followed, "id long, rank long").checkpoint()  # at most ELEMENTS_AT_ONCE
    for out in reversed(taken):
        known = ranks.withColumnsRenamed({"id": "taker", "rank": "start"})
        ranks = ranks.union(out.join(known, "taker").select("id", F.col("start") + F.col("ahead"))).checkpoint()
    return ranks
