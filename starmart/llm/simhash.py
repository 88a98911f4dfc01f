"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

Fingerprints link when few of their 64 bits differ. Each is cut into segments,
and a table per segment lists the fingerprints under their value there. Two
linked fingerprints can't differ much in every segment, so each one looks up
the small Hamming ball around its own value in every table, and the complete
distance to what it finds is verified. A segment value that very many
fingerprints share would compare them all with each other; those meet at
whole fingerprints in between instead, which finds the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.text_arrays import text_slices
from starmart.operators.components import connected_components
from starmart.session import checkpoint_dir

HASH_SEED = 42
SEGMENTS = 2
SEGMENT_BITS = 64 // SEGMENTS

# A segment value shared by more fingerprints than this is crowded.
CROWD = 64
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

# Hashes whose bits are counted together: eight counters of one byte share a 64-bit sum.
COUNTED_TOGETHER = 255


def shingle_hashes(text: str, length: int) -> list[int]:
    """XXH64 of every run of ``length`` words (fewer words: of all of them), repeats included."""
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    if len(words) <= length:
        return [xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else []
    return [xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*(words[i:] for i in range(length)), strict=False)]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits set in over half of them; a run of none gives zero."""
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    sizes = counts[some]
    blocks = -(-sizes // COUNTED_TOGETHER)
    first_block = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first_block, blocks)
    starts = np.repeat(np.cumsum(sizes) - sizes, blocks) + within * COUNTED_TOGETHER
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts)
        for lane in range(8):
            ones = np.add.reduceat((lanes >> np.uint64(8 * lane)).astype(np.int64) & 0xFF, first_block)
            out[some] |= (2 * ones > sizes).astype(np.uint64) << np.uint64(8 * lane + bit)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text, the fingerprint as a signed 64-bit number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1).to_pylist()):
                hashes = [np.array(shingle_hashes(t, shingle_words), np.uint64) for t in texts]
                bits = majority_bits(np.concatenate(hashes), np.fromiter(map(len, hashes), np.int64, len(hashes)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(bits.view(np.int64))], names=["doc_id", "fingerprint"]
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def flips(first_bit: int, bits: int, radius: int) -> list[int]:
    """Signed 64-bit masks that change up to ``radius`` of the ``bits`` bits from ``first_bit`` on."""
    chosen = (c for n in range(radius + 1) for c in combinations(range(first_bit, first_bit + bits), n))
    return [np.uint64(sum(1 << bit for bit in c)).astype(np.int64).item() for c in chosen]


def segment_values(distinct: DataFrame, radii: list[int]) -> DataFrame:
    """Each fingerprint under the values within ``radii[segment]`` bits of its own that aren't above its own.

    Of two different values only the larger looks up the smaller, so no pair is looked up twice.
    """
    window = (1 << SEGMENT_BITS) - 1
    places = [
        F.struct(
            F.lit(segment).alias("segment"),
            F.lit(np.uint64(window << segment * SEGMENT_BITS).astype(np.int64).item()).alias("window"),
            F.lit(flip).alias("flip"),
        )
        for segment, radius in enumerate(radii)
        for flip in flips(segment * SEGMENT_BITS, SEGMENT_BITS, radius)
    ]
    own = F.col("fingerprint").bitwiseAND(F.col("place.window"))
    value = own.bitwiseXOR(F.col("place.flip"))
    placed = distinct.select("rep", "fingerprint", F.explode(F.array(*places)).alias("place"))
    return placed.where(value <= own).select("rep", "fingerprint", "place.segment", value.alias("value"))


def links_in_crowds(members: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all ``members`` within ``max_bits``, without comparing them in pairs.

    Two fingerprints are that near exactly when the balls of half the distance
    around them share a fingerprint. Those that meet at one link to the
    smallest ``rep`` there; a ball's size bounds their number.
    """
    around = F.explode(F.array(*map(F.lit, flips(0, 64, max_bits // 2))))
    met = members.select("rep", "fingerprint", around.alias("flip")).withColumn("key", F.col("fingerprint").bitwiseXOR(F.col("flip")))
    return met.select("rep", F.min("rep").over(Window.partitionBy("key")).alias("hub")).where("rep != hub")


def fingerprint_links(distinct: DataFrame, max_bits: int = 2, crowd: int = CROWD) -> DataFrame:
    """Links among distinct fingerprints (``fingerprint``, ``rep``) that connect all within ``max_bits``, an even number.

    Fingerprints that differ in more than ``(max_bits - i) // SEGMENTS`` bits
    of every segment ``i`` differ in more than ``max_bits`` in all, so balls of
    these radii find every link.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    key = ["segment", "value"]
    listed = segment_values(distinct, [0] * SEGMENTS)
    looked_up = segment_values(distinct, [(max_bits - segment) // SEGMENTS for segment in range(SEGMENTS)])
    crowded = listed.groupBy(key).count().where(F.col("count") > crowd).select(key)
    table = listed.select(*key, F.col("rep").alias("hub"), F.col("fingerprint").alias("found"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("found"))) <= max_bits
    links = looked_up.join(crowded, key, "left_anti").join(table, key).where(near & (F.col("rep") != F.col("hub")))
    in_crowds = looked_up.join(crowded, key, "left_semi").select("rep", "fingerprint").distinct()
    return links.select("rep", "hub").union(links_in_crowds(in_crowds, max_bits))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's fingerprint and component: the smallest id reachable over links of at most ``max_bits``.

    Texts are lower-cased in A-Z and split at ASCII white space. A text
    without words, empty or null, has fingerprint zero and links like any
    other. Returns ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id`` for each input row, repeated rows too; an empty table
    gives an empty one; other columns are ignored. Rows without an id belong
    to their component but never name it.
    """
    checkpoint_dir(docs.sparkSession)
    printed = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("rep"))
    roots = connected_components(fingerprint_links(distinct.where("rep IS NOT NULL"), max_bits), "rep", "hub")
    classes = distinct.join(roots, distinct.rep == roots.node, "left").select(
        F.col("fingerprint").alias("own"), F.coalesce("root", "rep").alias("component_id")
    )
    return printed.join(classes, F.col("fingerprint") == F.col("own")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
