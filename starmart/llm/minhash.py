"""Near-duplicate groups by a join on MinHash signature coordinates.

Texts with equal shingle sets are one. Every other set is posted under each
coordinate and value of its signature. Similar sets agree in most coordinates,
so the most frequent postings of a set can be skipped: those left over, its
prefix, hold a posting of every set that agrees often enough. Sets that meet
there count their agreements, and those above the threshold are compared in
full. A task compares a bounded block of sets and returns at most one link for
each of them, however many of its pairs are similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.simhash import shingle_hashes
from starmart.llm.text_arrays import text_slices
from starmart.operators.components import connected_components
from starmart.session import checkpoint_dir

COORDINATES = 64

# Standard deviations by which similar sets may agree less often than expected: one pair in 200,000 does so.
DEVIATIONS = 4.5

# One multiplier and offset for each coordinate.
MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 32, COORDINATES, np.uint32) | np.uint32(1)
OFFSETS = np.random.default_rng(12).integers(0, 1 << 32, COORDINATES, np.uint32)

# Sets that a task compares by signature at once, and shingles that it compares in full at once.
SETS_AT_ONCE = 2_000
SHINGLES_AT_ONCE = 500_000

# Postings held by more than this share of all are joined by broadcast; there can't be more than its inverse.
FREQUENT_SHARE = 1e-5


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles."""
    return np.unique(np.array(shingle_hashes(text or "", length), np.uint64))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each set that isn't empty, the smallest value of each coordinate's hash function."""
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), COORDINATES), np.uint32)
    for k in range(COORDINATES):
        out[:, k] = np.minimum.reduceat(hashes * MULTIPLIERS[k] + OFFSETS[k], starts)
    return out.view(np.int32)


def sketches(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the shingle set and its signature; both null for an empty set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1).to_pylist()):
                sets = [shingle_set(t, length) for t in texts]
                some = [s for s in sets if len(s)]
                rows = iter(signatures(some) if some else [])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(rows) if len(s) else None for s in sets], pa.list_(pa.int32())),
                ], names=["doc_id", "n_shingles", "digest", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, n_shingles long, digest binary, signature array<int>")


def fewest_agreements(percent: int) -> int:
    """Coordinates in which sets of this similarity agree at least."""
    share = percent / 100
    return max(1, int(COORDINATES * share - DEVIATIONS * (COORDINATES * share * (1 - share)) ** 0.5))


def prefix_postings(sets: DataFrame, agreements: int) -> DataFrame:
    """The rarest postings (``rep``, ``posting``, ``holders``) of each set that can agree with another ``agreements`` times.

    Postings that no other set has don't count. Of ``n`` others, any
    ``agreements`` include one of the rarest ``n - agreements + 1``.
    """
    coordinates = F.transform("signature", lambda v, i: F.shiftleft(i.cast("long"), 32) + v)
    postings = sets.select("rep", F.explode(coordinates).alias("posting"))
    shared = postings.groupBy("posting").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").checkpoint()
    frequent = F.broadcast(shared.where(F.col("holders") > FREQUENT_SHARE * COORDINATES * sets.count()))
    rare = shared.join(frequent.select("posting"), "posting", "left_anti")
    held = postings.join(frequent, "posting").union(
        postings.join(frequent.select("posting"), "posting", "left_anti").join(rare, "posting")
    )
    listed = held.groupBy("rep").agg(F.sort_array(F.collect_list(F.struct("holders", "posting"))).alias("own"))
    prefix = F.slice("own", F.lit(1), F.size("own") - agreements + 1)
    return listed.where(F.size("own") >= agreements).select("rep", F.inline(prefix))


def in_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """Deal a group's rows into ``blocks`` blocks, and repeat each row for all pairs (``low``, ``high``) that its block is in."""
    own = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    dealt = rows.withColumn("blocks", blocks.cast("long")).withColumn("own", own)
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return paired.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "own", "other")


def spanning_links(size: int, close: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever is close, directly or through others, without listing all pairs.

    ``close(a, others)`` tells which of the others are close to ``a``.
    """
    left = np.arange(size)
    links = []
    while len(left) > 1:
        hub, left = left[0], left[1:]
        waiting = [hub]
        while waiting and len(left):
            near = close(waiting.pop(), left)
            found, left = left[near], left[~near]
            links += [(a, hub) for a in found]
            waiting += found.tolist()
    return links


def linked_in_groups(rows: DataFrame, group: str, value: str, link: Callable[[list], list[tuple[int, int]]]) -> DataFrame:
    """Links (``rep``, ``hub``) that ``link`` finds among the values of each group and pair of blocks."""
    keys = [group, "low", "high"]
    kind = rows.schema["rep"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, reps, values = None, [], []

        def found() -> pa.RecordBatch:
            links = link(values) if len(reps) > 1 else []
            ends = [pa.array([reps[link[i]] for link in links], rep_type) for i in (0, 1)]
            return pa.RecordBatch.from_arrays(ends, names=["rep", "hub"])

        for batch in batches:
            rep_type = batch.column(3).type
            own = list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
            for i, (this, rep) in enumerate(zip(own, batch.column(3).to_pylist(), strict=True)):
                if this != key:
                    if len(reps) > 1:
                        yield found()
                    key, reps, values = this, [], []
                reps.append(rep)
                values.append(batch.column(4)[i])
        if len(reps) > 1:
            yield found()

    return rows.select(*keys, "rep", value).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, f"rep {kind}, hub {kind}")


def agreeing(agreements: int) -> Callable[[list], list[tuple[int, int]]]:
    """Links among signatures that agree in at least so many coordinates."""

    def link(values: list) -> list[tuple[int, int]]:
        rows = np.stack([v.values.to_numpy() for v in values])
        return spanning_links(len(rows), lambda a, others: (rows[others] == rows[a]).sum(axis=1) >= agreements)

    return link


def similar(percent: int, length: int) -> Callable[[list], list[tuple[int, int]]]:
    """Links among texts whose shingle sets have at least this similarity."""

    def link(values: list) -> list[tuple[int, int]]:
        sets = [shingle_set(v.as_py(), length) for v in values]
        sizes = np.array([len(s) for s in sets])
        shingles = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        marks = np.zeros(len(shingles), np.int64)

        def close(a: int, others: np.ndarray) -> np.ndarray:
            own = shingles[starts[a] : starts[a] + sizes[a]]
            marks[own] = 1
            common = np.add.reduceat(marks[shingles], starts)[others]
            marks[own] = 0
            return 100 * common >= percent * (sizes[a] + sizes[others] - common)

        return spanning_links(len(sets), close)

    return link


def similar_texts(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's shingle count and group: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents link when the intersection of their sets of distinct shingles
    has at least ``percent`` of the union's size. ``component_id`` is the
    smallest id reachable over links, and the document with it is kept. Texts
    are lower-cased in A-Z and split at ASCII white space; one with fewer
    words than a shingle is a single shingle. Texts without words, empty or
    null, link with nothing. Rows that repeat an id are one document and get
    equal results; rows without an id get their texts' group but never name it, and
    none if no other row has their text. Other columns are ignored; an empty
    table gives an empty one.
    """
    checkpoint_dir(docs.sparkSession)
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    read = sketches(own, shingle_words).checkpoint()
    sets = read.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("rep"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")
    ).checkpoint()

    agreements = fewest_agreements(percent)
    posted = prefix_postings(sets, agreements).join(sets.select("rep", "signature"), "rep")
    met = linked_in_groups(in_blocks(posted, F.ceil(F.col("holders") / SETS_AT_ONCE)), "posting", "signature", agreeing(agreements))

    # Sets that agree often enough, directly or through others, are compared in full.
    near = connected_components(met, "rep", "hub")
    members = near.select(F.col("node").alias("rep"), "root").union(near.select(F.col("root").alias("rep"), "root").distinct())
    sized = members.join(sets.select("rep", "n_shingles"), "rep").checkpoint()
    large = sized.groupBy("root").agg(F.sum("n_shingles").alias("all")).where(F.col("all") > SHINGLES_AT_ONCE)
    dealt = in_blocks(sized.join(large, "root", "left"), F.ceil(F.coalesce("all", F.lit(1)) / SHINGLES_AT_ONCE))
    compared = dealt.join(own.withColumnRenamed("doc_id", "rep"), "rep")
    links = linked_in_groups(compared, "root", "text", similar(percent, shingle_words))

    roots = connected_components(links, "rep", "hub")
    groups = sets.join(roots, sets.rep == roots.node, "left").select(
        F.col("digest").alias("own"), F.coalesce("root", "rep").alias("component_id")
    )
    found = read.join(groups, F.col("digest") == F.col("own"), "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
