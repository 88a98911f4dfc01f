"""Mixing sources to target weights by Pareto order sampling.

A source whose target exceeds its size takes every document a whole number of
times. What the target still lacks is drawn, longer documents more likely: each
document gets random odds divided by its inclusion odds, and a fixed number of
those with the smallest ratios is taken. Few further documents, chosen by size,
then settle the target. Sums per slot of the ratio's order find the place where
a draw ends, so no source, however large, is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (1, 2, 3)
MOST_COPIES = 3

# Slots of each source's drawing order. Only the slot where a draw ends is sorted by document.
SLOTS = 1 << 14


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    ends = F.when(F.element_at(parts, 1) == "", 1).otherwise(0) + F.when(
        (F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1
    ).otherwise(0)
    return (F.size(parts) - ends).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``target`` words of each source (``source``, ``source_size``), at most ``most`` times its size.

    Sources in code-point order, null last, take the weights in turn and
    share the sum of all sizes. What exceeds a source's limit goes to the
    others by weight. A source reaches its limit before another if its size
    per weight is smaller, so one pass in that order settles all. The windows
    run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    shared = (
        sizes.withColumn("weight", weight)
        .withColumn("left_over", F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(earlier), F.lit(0)))
        .withColumn("rate", F.col("left_over") / F.sum("weight").over(later))
        .withColumn("full", F.col("rate") * F.col("weight") >= most * F.col("source_size"))
    )
    # Past the last full source the rate no longer changes: it is that of the first source which isn't full.
    first_rate = F.first(F.when(~F.col("full"), F.col("rate")), ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.when(F.col("full"), most * F.col("source_size")).otherwise(first_rate * F.col("weight"))
    return shared.select("source", "source_size", target.cast("double").alias("target"))


def inclusion_odds(sizes: DataFrame) -> DataFrame:
    """For each source, the ``chance`` of a document per word and the ``number`` of documents to draw.

    ``sizes`` has one row for each ``source`` and ``size`` with its ``docs``
    and the source's ``room``, the words to draw. A document's chance grows
    with its size up to certainty, so that the expected words fill the room.
    """
    larger = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    others = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(0, Window.unboundedFollowing)
    words = F.col("docs") * F.col("size").cast("double")
    rated = sizes.withColumn(
        "chance", (F.col("room") - F.coalesce(F.sum(words).over(larger), F.lit(0.0))) / F.sum(words * F.col("size")).over(others)
    )
    uncertain = F.when(F.col("chance") * F.col("size") < 1, F.col("size"))
    chances = rated.groupBy("source").agg(F.max_by("chance", uncertain).alias("chance"))
    joined = sizes.join(chances.withColumnRenamed("source", "rated"), F.col("source").eqNullSafe(F.col("rated")))
    expected = F.sum(F.col("docs") * F.least(F.lit(1.0), F.col("chance") * F.col("size")))
    return joined.groupBy("source").agg(F.first("chance").alias("chance"), F.round(expected).cast("long").alias("number"))


def drawn(rest: DataFrame) -> DataFrame:
    """For each ``pool``, the ``last_rank`` up to which its documents are drawn.

    ``rest`` has ``pool``, ``rank`` (the drawing order) and ``size``, and the
    limits of the pool: ``room`` for the sizes and ``number`` for the documents.
    """
    slotted = rest.withColumn("slot", F.floor(F.col("rank") * SLOTS))
    up_to = Window.partitionBy("pool").orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = slotted.groupBy("pool", "slot").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs"), F.first("room").alias("room"), F.first("number").alias("number")
    )
    summed = slots.withColumns({"sizes": F.sum("size").over(up_to), "all_docs": F.sum("docs").over(up_to)})
    fits = (F.col("sizes") <= F.col("room")) & (F.col("all_docs") <= F.col("number"))
    ends = summed.groupBy("pool").agg(
        F.coalesce(F.max(F.when(fits, F.col("sizes"))), F.lit(0)).alias("whole_sizes"),
        F.coalesce(F.max(F.when(fits, F.col("all_docs"))), F.lit(0)).alias("whole_docs"),
        F.min(F.when(~fits, F.col("slot"))).alias("open_slot"),
    )
    one = slotted.alias("r").join(ends.alias("e"), F.col("r.pool").eqNullSafe(F.col("e.pool")) & (F.col("r.slot") == F.col("e.open_slot")))
    within = Window.partitionBy("r.pool").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = one.withColumns({"sum": F.col("whole_sizes") + F.sum("size").over(within), "place": F.col("whole_docs") + F.count(F.lit(1)).over(within)}).where(
        (F.col("sum") <= F.col("room")) & (F.col("place") <= F.col("number"))
    ).groupBy(F.col("r.pool").alias("last_pool")).agg(F.max("rank").alias("fine_rank"))
    return ends.join(last, F.col("pool").eqNullSafe(F.col("last_pool")), "left").select(
        "pool",
        F.when(F.col("open_slot").isNull(), F.lit(2.0))
        .otherwise(F.coalesce("fine_rank", F.col("open_slot") / SLOTS - 0.5 / SLOTS)).alias("last_rank"),
    )


def settling(left: DataFrame) -> DataFrame:
    """How many more documents of which size bring each source nearest to its target: ``source``, ``size``, ``number``.

    ``left`` has one row for each ``source`` and ``size`` with the ``docs``
    that weren't drawn and the source's ``gap``. From the largest size down,
    as many documents are taken as fit; what remains is then less than any
    document left, and one more of the smallest is taken if that comes nearer.
    """
    listed = left.groupBy("source").agg(
        F.first("gap").alias("gap"), F.sort_array(F.collect_list(F.struct("size", "docs")), asc=False).alias("sizes")
    )
    picks = "array<struct<size:bigint,number:bigint>>"
    start = F.struct(F.col("gap").alias("gap"), F.lit(None).cast("long").alias("spare"), F.array().cast(picks).alias("picks"))

    def take(state, one):
        number = F.greatest(F.lit(0), F.least(one["docs"], F.floor(state["gap"] / one["size"]))).cast("long")
        more = F.array(F.struct(one["size"].alias("size"), number.alias("number")))
        return F.struct(
            (state["gap"] - number * one["size"]).alias("gap"), F.when(one["docs"] > number, one["size"]).otherwise(state["spare"]).alias("spare"),
            F.when(number > 0, F.concat(state["picks"], more)).otherwise(state["picks"]).alias("picks"),
        )

    def settled(state):
        last = F.array(F.struct(state["spare"].alias("size"), F.lit(1).cast("long").alias("number")))
        return F.when(2 * state["gap"] > state["spare"], F.concat(state["picks"], last)).otherwise(state["picks"])

    picked = listed.select("source", F.inline(F.aggregate("sizes", start, take, settled)))
    return picked.groupBy("source", "size").agg(F.sum("number").alias("number"))


def mix_plan(
    docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """How many copies of each document the mix takes so that the sources' words come to their targets.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``copies`` and ``taken`` (words, copies counted) for each
    input row. The draw depends on ids and ``seed`` alone, so reruns agree
    and repeated rows are drawn together. A null source is a source, a text
    without words has no size and is drawn by no one, and an empty table gives
    an empty one. No document is cut: a source misses its target by half the
    smallest document that it could still take, at most; where rows repeat an
    id, by half of all those rows.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    ).checkpoint()
    sizes = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs"))
    targets = source_targets(sizes.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size")))
    certain = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("certain", certain).withColumn("room", F.col("target") - F.col("certain") * F.col("source_size")).checkpoint()

    def by_source(rows: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
        """``rows`` with columns of a table that has one row for each source."""
        named = table.select(F.col("source").alias("named"), *columns)
        return rows.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("named")), "left").drop("named")

    odds = inclusion_odds(by_source(sizes.where("size > 0"), targets, "room")).checkpoint()
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    chance = F.least(F.lit(1.0), F.col("chance") * F.col("size"))
    # The ratio of odds runs from zero to infinity; this form has the same order between zero and one.
    rank = uniform * (1 - chance) / (uniform * (1 - chance) + chance * (1 - uniform))
    ranked = by_source(by_source(sized, targets, "source_size", "target", "certain", "room"), odds, "chance", "number")
    ranked = ranked.withColumn("rank", F.when((F.col("size") > 0) & (chance > 0), rank).otherwise(1.0)).drop("chance")
    usable = ranked.where("size > 0")
    ends = drawn(usable.withColumn("pool", F.col("source"))).withColumnRenamed("pool", "source").checkpoint()
    sampled = by_source(ranked, ends, "last_rank").withColumn(
        "drawn", (F.col("size") > 0) & (F.col("rank") <= F.coalesce("last_rank", F.lit(-1.0)))
    ).drop("last_rank", "number")

    filled = sampled.groupBy("source").agg(F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0)).alias("words"))
    gaps = by_source(targets, filled, "words").withColumn("gap", F.col("room") - F.col("words"))
    undrawn = sampled.where("size > 0 AND NOT drawn")
    picks = settling(by_source(undrawn.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")), gaps, "gap")).checkpoint()
    wanted = picks.select(F.struct("source", "size").alias("pool"), "number")
    pooled = undrawn.select(F.struct("source", "size").alias("own"), "rank").join(wanted, F.col("own").eqNullSafe(F.col("pool")))
    more = drawn(pooled.select("pool", "rank", F.lit(1).alias("size"), F.col("number").alias("room"), "number"))
    more = more.select(F.col("pool.source").alias("named"), F.col("pool.size").alias("picked_size"), "last_rank").checkpoint()
    found = sampled.join(more, F.col("source").eqNullSafe(F.col("named")) & (F.col("size") == F.col("picked_size")), "left")
    extra = F.col("drawn") | F.coalesce(F.col("rank") <= F.col("last_rank"), F.lit(False))
    copies = (F.col("certain") + extra.cast("int")).cast("long")
    return found.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
