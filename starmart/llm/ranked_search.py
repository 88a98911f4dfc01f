"""Ranked lexical search without random access to postings.

Documents are read in segments. Each segment lists, for every wanted term, the
documents that hold it, highest impact first. An item reads its terms' lists
from the top, a block at a time, and keeps for every document the score read so
far and the most that it can still reach. It stops as soon as these intervals
settle which documents are the best, their order and their scores. The best
of all segments are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Term characters are digits, ASCII letters (lower-cased) and everything beyond ASCII.
SEPARATORS = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
FOLD = bytes(ord(" ") if b in SEPARATORS else b + 32 if 65 <= b <= 90 else b for b in range(256))

# Postings held in memory at once; a segment ends with the document that reaches this number.
SEGMENT_POSTINGS = 2_000_000

# Items searched together. Further items are searched in further blocks of this size.
ITEMS_AT_ONCE = 5_000

# Postings that an item reads from the top of each list at first; every later block is twice as long.
FIRST_BLOCK = 256


def terms(text: str | None) -> list[bytes]:
    """All terms of the whole text, repeats included."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def counted(text: str | None, numbers: dict[bytes, int]) -> tuple[int, np.ndarray, np.ndarray]:
    """Terms in the text, and the numbers and occurrences of those in ``numbers``."""
    own = terms(text)
    found = [n for n in map(numbers.get, own) if n is not None]
    which, times = np.unique(np.array(found, np.int64), return_counts=True)
    return len(own), which, times


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can't be told from the best ``k``, ties included, and their exact scores.

    ``lists`` has document numbers below ``size`` and their impacts, highest
    impact first. Only sequential reads are made.
    """
    lower = np.zeros(size, np.int64)
    seen = np.zeros((len(lists), size), bool)
    open_docs = np.arange(size)
    at, block = 0, FIRST_BLOCK
    while True:
        for own, (docs, impacts) in zip(seen, lists, strict=True):
            part = docs[at : at + block]
            lower[part] += impacts[at : at + block]
            own[part] = True
        at, block = at + block, 2 * block
        # What a document can still get from a list that it hasn't been seen in.
        most = np.array([impacts[at] if at < len(impacts) else 0 for _, impacts in lists], np.int64)
        unread = np.flatnonzero(most)
        reached = lower[open_docs]
        upper = reached + sum((np.where(seen[i, open_docs], 0, most[i]) for i in unread), np.zeros(len(open_docs), np.int64))
        kth = np.partition(reached, -k)[-k] if len(reached) > k else 0
        stays = (upper >= kth) & (upper > 0)
        open_docs = open_docs[stays]
        if (upper[stays] == reached[stays]).all():
            return open_docs, lower[open_docs]


def searched_segment(segment: list[tuple], items: list[np.ndarray], weights: np.ndarray, totals: tuple[int, int], k: int) -> tuple[np.ndarray, ...]:
    """Item numbers, document positions in the segment and scores of each item's best documents."""
    n_docs, all_terms = totals
    lengths = np.array([s[0] for s in segment], np.int64)
    owner = np.repeat(np.arange(len(segment)), [len(s[1]) for s in segment])
    term, times = (np.concatenate([s[i] for s in segment]).astype(np.int64) for i in (1, 2))
    middle = 50 + 50 * lengths * n_docs // max(all_terms, 1)
    impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * middle[owner]))
    order = np.lexsort((-impact, term))
    owner, impact = owner[order], impact[order]
    bounds = np.searchsorted(term[order], np.arange(len(weights) + 1))
    out = []
    for number, own in enumerate(items):
        lists = [(owner[bounds[t] : bounds[t + 1]], impact[bounds[t] : bounds[t + 1]]) for t in own if bounds[t] < bounds[t + 1]]
        if lists:
            docs, scores = best_documents(lists, len(segment), k)
            out.append((np.full(len(docs), number), docs, scores))
    return tuple(map(np.concatenate, zip(*out, strict=True))) if out else (np.zeros(0, np.int64),) * 3


def term_statistics(docs: DataFrame, vocabulary: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and for each term of the vocabulary the documents that hold it."""
    shared = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            for text in batch.column(0):
                length, which, _ = counted(text.as_py(), shared.value)
                held[which] += 1
                held[-2:] += (length > 0, length)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "held"])

    counts = np.zeros(len(vocabulary) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).collect():
        counts[row.term] = row.held  # one row for each term of the items
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Best documents of each segment for items that fit into memory: ``item_id``, ``doc_id`` and ``score``."""
    listed = items.collect()
    vocabulary = sorted({t for row in listed for t in terms(row.text)})
    numbers = {t: i for i, t in enumerate(vocabulary)}
    own_terms: dict = {}
    for row in listed:
        own_terms.setdefault(row.item_id, set()).update(numbers[t] for t in terms(row.text))
    n_docs, all_terms, held = term_statistics(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in held], np.int64)
    item_terms = [np.array(sorted(t), np.int64) for t in own_terms.values()]
    shared = docs.sparkSession.sparkContext.broadcast((numbers, item_terms, weights))  # bounded by ITEMS_AT_ONCE

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, item_terms, weights = shared.value
        ids, segment, size = [], [], 0

        def found() -> pa.RecordBatch:
            item, at, score = searched_segment(segment, item_terms, weights, (n_docs, all_terms), k)
            own = pa.array(ids, id_type).take(pa.array(at))
            return pa.RecordBatch.from_arrays([pa.array(item), own, pa.array(score)], names=["item", "doc_id", "score"])

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                segment.append(counted(text.as_py(), numbers))
                ids.append(doc_id.as_py())
                size += len(segment[-1][1])
                if size >= SEGMENT_POSTINGS:
                    yield found()
                    ids, segment, size = [], [], 0
        if segment:
            yield found()

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(search, f"item long, doc_id {kind}, score long")
    names = items.sparkSession.createDataFrame(list(enumerate(own_terms)), f"number long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return rows.join(F.broadcast(names), F.col("item") == F.col("number")).select("item_id", "doc_id", "score")  # at most ITEMS_AT_ONCE names


def ranked_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", query_col: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above zero for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Texts are read whole. A term counts by its rarity and, with falling
    returns, by how often it occurs for the document's length. Equal scores
    rank by ascending id. Null texts have no terms; rows that repeat an item's
    id add their terms to it; repeated documents are ranked each; documents
    without an id count but aren't returned. Items without known terms, and
    empty tables, give no rows. Other columns are ignored.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("item_id"), F.col(query_col).alias("text"))
    blocks = max(1, -(-asked.count() // ITEMS_AT_ONCE))
    parts = [search_block(own, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
