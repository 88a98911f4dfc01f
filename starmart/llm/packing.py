"""Packing documents into training sequences along a space-filling curve.

A document's tokens point into a space of few dimensions, where similar texts
lie close together. Documents are range-sorted along a Hilbert curve through
that space and laid end to end in that order, so a sequence holds neighbours.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starmart.llm.text_arrays import pretokens, split_at, text_slices
from starmart.llm.token_counts import parse_merges, printable_bytes
from starmart.session import checkpoint_dir

DIMENSIONS = 3
BITS = 10
END = 0

# Distinct pre-tokens whose ids a worker remembers between batches.
REMEMBERED = 300_000


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary in a worker: the encoder, its whole strings, and the ids found so far."""

    encoding: tiktoken.Encoding
    specials: dict[str, int]
    known: dict[bytes, bytes]


@lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    """The encoder for a byte-level BPE tokenizer file's content, whose ids must follow the order of its merges."""
    spec = json.loads(content)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    merges = parse_merges(content)
    by_rank = merges.results[np.argsort(merges.ranks)]
    if np.any(np.diff(by_rank) <= 0):
        raise ValueError("the tokenizer's ids don't follow the order of its merges")
    as_byte = printable_bytes()
    ranks = {bytes(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    # Pre-tokens arrive one by one, so the pattern takes all it gets.
    encoding = tiktoken.Encoding("vocabulary", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(encoding, special, {})


def token_ids(texts: list[str], content: str) -> tuple[np.ndarray, np.ndarray]:
    """The texts' token ids end to end, and where each text starts (plus the end).

    Byte-level BPE never merges across pre-tokens, so each distinct one is
    encoded once.
    """
    encoding, specials, known = vocabulary(content)
    parts, special, first_part = split_at(texts, list(specials))
    values, numbers, bounds = pretokens(parts, special)
    listed = values.to_pylist()
    if len(known) > REMEMBERED:
        known.clear()
    encode = encoding.encode_ordinary
    whole = {s.encode(): array("I", [i]).tobytes() for s, i in specials.items()} if special.any() else {}
    ids = []
    for piece in listed:
        own = known.get(piece)
        if own is None:
            own = known[piece] = whole.get(piece) or array("I", encode(piece.decode())).tobytes()
        ids.append(own)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), np.uint32)
    begin = np.cumsum(sizes) - sizes
    lengths = sizes[numbers]
    ends = np.append(0, np.cumsum(lengths))
    place = np.repeat(begin[numbers] - ends[:-1], lengths) + np.arange(ends[-1])
    return flat[place], ends[bounds[first_part]]


@lru_cache(maxsize=1)
def token_directions(size: int) -> np.ndarray:
    """A fixed random direction for each token id."""
    return np.random.default_rng(11).standard_normal((size, DIMENSIONS), np.float32)


def hilbert_key(cells: np.ndarray) -> np.ndarray:
    """Position along the Hilbert curve of points with ``BITS``-bit coordinates, one row per point."""
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (BITS - 1)
    while bit > 1:  # undo the curve's turns from the coarsest cells to the finest
        low = bit - 1
        for axis in range(len(x)):
            turned = (x[axis] & bit) > 0
            swapped = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swapped)
            x[axis] ^= swapped
        bit >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    parity = np.zeros_like(x[0])
    for shift in range(1, BITS):
        parity ^= np.where((x[-1] >> shift) & 1, (1 << shift) - 1, 0)
    x ^= parity
    key = np.zeros_like(x[0])
    for b in reversed(range(BITS)):
        for axis in range(len(x)):
            key = (key << 1) | ((x[axis] >> b) & 1)
    return key


def curve_positions(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each text's place on the curve, from the mean direction of its tokens."""
    hashed = (ids * np.uint32(2654435761)) >> np.uint32(16)
    directions = token_directions(1 << 16)
    sizes = np.diff(bounds)
    cells = np.zeros((len(sizes), DIMENSIONS), np.int64)
    some = np.flatnonzero(sizes)
    for axis in range(DIMENSIONS if len(some) else 0):
        mean = np.add.reduceat(directions[hashed, axis], bounds[:-1][some]) / sizes[some]
        cells[some, axis] = ((1 << BITS) / (1 + np.exp(-6 * mean))).astype(np.int64).clip(0, (1 << BITS) - 1)
    return hilbert_key(cells)


class Packer:
    """Lays documents end to end into sequences and reports the pieces."""

    def __init__(self, length: int, first_sequence: int) -> None:
        self.length, self.sequence, self.filled = length, first_sequence, 0
        self.open: list[tuple] = []  # pieces of the unfinished sequence, with their ids

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[tuple]:
        """Pieces of the sequences that this document completes."""
        at = 0
        while at < len(ids):
            part = ids[at : at + self.length - self.filled]
            self.open.append((doc_id, at, part, len(ids)))
            self.filled += len(part)
            at += len(part)
            if self.filled == self.length:
                yield from self.close(self.open)
                self.open, self.filled = [], 0

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, part, total in pieces:
            yield doc_id, start, len(part), zlib.crc32(part.tobytes()), total, self.sequence, offset
            offset += len(part)
        self.sequence += 1

    def finish(self) -> Iterator[tuple]:
        """The last documents fill sequences whose lengths are powers of two, which need no padding."""
        left, pieces = self.filled, self.open
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            own, rest = [], []
            for doc_id, start, part, total in pieces:
                if room:
                    own.append((doc_id, start, part[:room], total))
                if len(part) > room:
                    rest.append((doc_id, start + room, part[room:], total))
                room = max(0, room - len(part))
            yield from self.close(own)
            pieces = rest


def pack(
    docs: DataFrame, tokenizer_path: str, length: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens; one row per piece of a document.

    A document is its token ids and an end mark (id 0), so an empty or null
    text is that mark alone. Returns ``doc_id``, ``start`` (the document's
    ids before the piece), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``. Every sequence is full or a power of two
    long. Repeated rows are packed as often as they occur; other columns are
    ignored; an empty table gives an empty one.
    """
    checkpoint_dir(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary: a few MB

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1).to_pylist()):
                ids, bounds = token_ids(texts, content.value)
                small = ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids
                packed = [small[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)), pa.array(curve_positions(ids, bounds)),
                        pa.array(np.full(len(texts), small.itemsize, np.int32)), pa.array(packed, pa.binary()),
                    ],
                    names=["doc_id", "curve", "width", "ids"],
                )

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, TaskContext.get().partitionId() << 33)
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        kinds = [pa.int64()] * len(names)
        for batch in batches:
            kinds[0] = batch.schema.field(0).type
            rows: list[tuple] = []
            for doc_id, width, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                own = np.frombuffer(ids, np.uint16 if width == 2 else np.uint32).astype("<u4")
                rows.extend(packer.add(doc_id, np.append(own, np.uint32(END)).astype("<u4")))
            if rows:
                yield table(rows)
        if rows := list(packer.finish()):
            yield table(rows)

    kind = docs.schema[id_col].dataType.simpleString()
    # Tokenized once: range partitioning reads its input twice.
    tokens = docs.select(id_col, text_col).mapInArrow(tokenize, f"doc_id {kind}, curve long, width int, ids binary").checkpoint()
    sorted_docs = tokens.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    return sorted_docs.select("doc_id", "width", "ids").mapInArrow(
        lay, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
