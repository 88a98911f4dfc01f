"""Token counts by rank-synchronous merging of byte-pair encodings.

The distinct pre-tokens of a batch are held as one ragged array of symbols.
In each step every sequence merges all places of its own lowest-ranked pair
at once; a sequence is done when no pair of it has a rank, and its surviving
symbols are its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.text_arrays import pretokens, split_at, text_slices

# Distinct pre-tokens whose counts a worker remembers between batches.
REMEMBERED = 400_000

NO_RANK = np.iinfo(np.int64).max


class Merges(NamedTuple):
    """A byte-pair vocabulary: sorted pair keys with rank and result, the symbol of each byte, whole strings."""

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    byte_symbols: np.ndarray
    specials: list[str]
    width: int


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return {chr(b if b in printable else next(others)): b for b in range(256)}


def parse_merges(tokenizer_json: str) -> Merges:
    """Read a byte-level BPE tokenizer file's content."""
    spec = json.loads(tokenizer_json)
    vocab = spec["model"]["vocab"]
    width = max(vocab.values()) + 1
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    keys = np.array([vocab[a] * width + vocab[b] for a, b in pairs], np.int64)
    results = np.array([vocab[a + b] for a, b in pairs], np.int64)
    order = np.argsort(keys, kind="stable")
    symbols = np.zeros(256, np.int64)
    for char, byte in printable_bytes().items():
        symbols[byte] = vocab[char]
    specials = [t["content"] for t in spec.get("added_tokens", [])]
    return Merges(keys[order], order.astype(np.int64), results[order], symbols, specials, width)


@lru_cache(maxsize=2)
def _merges(tokenizer_json: str) -> tuple[Merges, dict[bytes, int]]:
    """The parsed vocabulary and the worker's remembered counts."""
    return parse_merges(tokenizer_json), {}


def pair_places(left: np.ndarray, right: np.ndarray, merges: Merges) -> np.ndarray:
    """Each pair's place in the merge table, or -1."""
    key = left * merges.width + right
    place = np.minimum(np.searchsorted(merges.keys, key), len(merges.keys) - 1)
    return np.where(merges.keys[place] == key, place, -1)


def count_symbols(sequences: pa.Array, merges: Merges) -> np.ndarray:
    """Tokens of each non-empty byte string in ``sequences``."""
    n = len(sequences)
    counts = np.zeros(n, np.int64)
    if not n or not len(merges.keys):
        return np.array([len(s.as_py()) for s in sequences], np.int64)
    joined = b"".join(sequences.to_pylist())
    lengths = np.fromiter((len(s) for s in sequences.to_pylist()), np.int64, n)
    symbols = merges.byte_symbols[np.frombuffer(joined, np.uint8)]
    owner = np.repeat(np.arange(n), lengths)
    place = np.full(len(symbols), -1)
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    place[inner] = pair_places(symbols[inner], symbols[inner + 1], merges)
    while len(symbols):
        rank = np.where(place >= 0, merges.ranks[place], NO_RANK)
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        size = np.diff(np.append(first, len(symbols)))
        best = np.minimum.reduceat(rank, first)
        done = best == NO_RANK
        counts[owner[first[done]]] = size[done]
        going = np.repeat(~done, size)
        symbols, owner, place, rank = symbols[going], owner[going], place[going], rank[going]
        if not len(symbols):
            break
        hit = rank == np.repeat(best[~done], size[~done])
        # In a run of overlapping hits (a symbol repeated), every second one merges, from the left.
        index = np.arange(len(hit))
        run_start = np.maximum.accumulate(np.where(hit, 0, index + 1))
        hit &= (index - run_start) % 2 == 0
        at = np.flatnonzero(hit)
        symbols[at] = merges.results[place[at]]
        stay = np.ones(len(hit), bool)
        stay[at + 1] = False
        moved = np.cumsum(stay) - 1
        at = moved[at]
        symbols, owner, place = symbols[stay], owner[stay], place[stay]
        changed = np.zeros(len(owner) + 1, bool)
        changed[at] = changed[at - 1] = True  # position -1 is the spare last one
        touched = np.flatnonzero(changed[:-1])
        place[touched] = -1
        touched = touched[touched + 1 < len(owner)]
        touched = touched[owner[touched] == owner[touched + 1]]
        place[touched] = pair_places(symbols[touched], symbols[touched + 1], merges)
    return counts


def count_tokens(texts: list[str], tokenizer_json: str) -> np.ndarray:
    """Tokens of each text, without begin, end or other added tokens; a special string inside a text is one token."""
    merges, known = _merges(tokenizer_json)
    parts, special, first_part = split_at(texts, merges.specials)
    values, numbers, bounds = pretokens(parts, special)
    listed = values.to_pylist()
    counts = np.fromiter((known.get(v, 0) for v in listed), np.int64, len(listed))
    new = np.flatnonzero(counts == 0)
    if len(new):
        counts[new] = count_symbols(values.take(pa.array(new)), merges)
        whole = {s.encode() for s in merges.specials}
        for i in new if len(whole) and special.any() else ():
            if listed[i] in whole:
                counts[i] = 1
        if len(known) + len(new) > REMEMBERED:
            known.clear()
        if len(new) <= REMEMBERED:
            known.update(zip([listed[i] for i in new], counts[new].tolist(), strict=True))
    total = np.append(0, np.cumsum(counts[numbers]))
    return np.diff(total[bounds[first_part]])


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, and whether the tokens exceed ``limit``.

    ``tokenizer_path`` is a byte-level BPE tokenizer file readable by the
    driver; its content travels with the tasks. A null or empty text has no
    bytes and no tokens. Repeated rows are each counted; an empty table gives
    an empty one; other columns of ``docs`` are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary: a few MB

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for first, part in text_slices(texts):
                tokens = count_tokens(part, content.value)
                size = np.fromiter((len(t.encode()) for t in part), np.int64, len(part))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(part)), pa.array(size), pa.array(tokens), pa.array(tokens > limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
