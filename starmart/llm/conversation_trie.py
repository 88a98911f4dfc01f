"""Prefix trie of conversations, with what its subtrees share.

A node is a distinct sequence of first turns. Walking around the trie enters
and leaves every node once; these steps form a linked list. Once its elements
are ranked, a subtree is the stretch between a node's two steps, and its sums
are differences of running sums, however deep or wide the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.ordered_rows import join_table, laid_out, list_ranks, running_sums
from starmart.operators.numbering import number_globally, running_totals_globally
from starmart.session import checkpoint_dir

HALF = (1 << 32) - 1


def prefixes(turns: DataFrame) -> DataFrame:
    """For each turn its ``depth``, the digest of all turns up to it (``prefix``) and of those ``before`` it, and its ``bytes``.

    A digest is made of sums of hashes of each turn with its depth, which
    running sums can build in pieces. The text itself isn't moved.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), F.octet_length(text).cast("long").alias("bytes")
    )
    order = [F.col("turn").asc_nulls_first(), "a", "b"]
    placed = running_sums(laid_out(hashed, "conv_id", *order), "conv_id", order, depth=F.lit(1).cast("long"))
    first, second = F.xxhash64("a", "b", "depth"), F.xxhash64("depth", "b", "a")
    own = {"s0": first.bitwiseAND(HALF), "s1": F.shiftrightunsigned(first, 32), "s2": second.bitwiseAND(HALF), "s3": F.shiftrightunsigned(second, 32)}
    summed = running_sums(placed.withColumns({f"own_{k}": v for k, v in own.items()}), "conv_id", ["depth"], **own)
    return summed.select(
        "conv_id", "depth", "bytes", digest(*[F.col(k) for k in own]).alias("prefix"),
        digest(*[F.col(k) - F.col(f"own_{k}") for k in own]).alias("before"),
    )


def digest(*sums: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", *[s.cast("string") for s in sums])))


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each ``prefix``.

    Each partition of the sorted ids gives one piece of text a prefix. The
    pieces stream through the hash, so memory doesn't grow with their number.
    """
    pieces = laid_out(ends, "prefix", "conv_id").groupBy("prefix", "part").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    texts = pieces.select("prefix", "part", F.array_join(F.transform("ids", lambda c: c.cast("string")), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, state = None, None
        for batch in batches:
            done: list[tuple] = []
            for this, text in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                if this == prefix:
                    state.update(b",")
                else:
                    if state:
                        done.append((prefix, state.hexdigest()))
                    prefix, state = this, hashlib.sha256()
                state.update(text.as_buffer())
            yield batch_of(done)
        if state:
            yield batch_of([(prefix, state.hexdigest())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["prefix", "ends"])

    return texts.repartition("prefix").sortWithinPartitions("prefix", "part").mapInArrow(hashed, "prefix binary, ends string")


def tour(tree: DataFrame) -> DataFrame:
    """The steps around the trie as a linked list: node ``n`` is entered by step ``2n`` and left by ``2n + 1``.

    ``tree`` has each node's ``number``, by which siblings follow one another,
    and the numbers of its ``first`` and ``last`` child, null without children.
    """
    n = F.col("number")
    down = tree.select((2 * n).alias("id"), F.coalesce(2 * F.col("first"), 2 * n + 1).alias("next"))
    sideways = tree.where("number > 0").select((2 * n + 1).alias("id"), (2 * n + 2).alias("next"), F.lit(0).alias("up"))
    upwards = tree.where("last IS NOT NULL").select((2 * F.col("last") + 1).alias("id"), (2 * n + 1).alias("next"), F.lit(1).alias("up"))
    leaving = sideways.union(upwards).groupBy("id").agg(F.max_by("next", "up").alias("next"))
    last = tree.where("number = 0").select(F.lit(1).cast("long").alias("id"), F.lit(None).cast("long").alias("next"))
    return down.union(leaving).union(last)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; a null role or text is empty.
    ``conversations`` may name further ``conv_id`` that have no turns. Returns
    ``conv_id`` (the smallest that starts so) and ``depth``, which name a node,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` of the node's subtree, and ``ends_sha256``.
    ``saved_tokens`` counts UTF-8 bytes that needn't be read again when
    conversations share a node. ``ends_sha256`` is the digest of the ids of
    the conversations that end at the node.

    Repeated rows are turns of their own; turns with equal numbers are ordered
    by their content. Rows without ``conv_id`` are left out. Without any
    conversation there is no node. Other columns are ignored.
    """
    checkpoint_dir(turns.sparkSession)
    read = prefixes(turns).checkpoint()
    lengths = read.groupBy("conv_id").agg(F.max_by("prefix", "depth").alias("prefix"))
    root = digest(*[F.lit(0)] * 4)
    if conversations is not None:
        named = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
        lengths = lengths.join(named, "conv_id", "full").withColumn("prefix", F.coalesce("prefix", root))
    lengths = lengths.checkpoint()
    top = lengths.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        root.alias("prefix"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("bytes")
    )
    below = read.groupBy("prefix", "before").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.first("bytes").alias("bytes")
    ).checkpoint()
    parents = top.select("prefix", "conv_id").union(below.select("prefix", "conv_id")).toDF("before", "parent_conv_id")
    numbered = number_globally(join_table(below, parents, "before").drop("before"), ["depth", "parent_conv_id", "conv_id"], "number")
    nodes = numbered.unionByName(top.withColumns({"parent_conv_id": F.lit(None).cast("long"), "number": F.lit(0).cast("long")}))
    families = numbered.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.min("number").alias("first"), F.max("number").alias("last"), F.count(F.lit(1)).alias("n_children")
    )
    tree = nodes.join(families, ["conv_id", "depth"], "left").checkpoint()

    gained = tree.select(
        (2 * F.col("number")).alias("id"), F.when(F.col("first").isNull(), 1).otherwise(0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("shared"),
    )
    steps = list_ranks(tour(tree)).join(gained, "id", "left").na.fill(0)
    sums = running_totals_globally(steps, ["rank"], {"leaves": "leaf", "saved": "shared"})
    subtrees = sums.groupBy(F.shiftright("id", 1).alias("number")).agg(
        (F.max("leaves") - F.min(F.col("leaves") - F.col("leaf"))).alias("n_leaves"),
        (F.max("saved") - F.min(F.col("saved") - F.col("shared"))).alias("saved_tokens"),
    )
    return tree.join(subtrees, "number").join(id_digests(lengths), "prefix", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
