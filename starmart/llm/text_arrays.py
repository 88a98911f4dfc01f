"""Texts as flat arrays: words and pre-tokens of a whole batch found without a loop per word.

Python workers receive documents in Arrow batches. These helpers lay the code
points of many texts end to end, find the word or pre-token boundaries with a
few array operations, and give each distinct piece one number, so that costly
work is done once per distinct piece of a batch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3

# Text handled at once by a worker. A longer text is handled alone, whole.
SLICE_CHARS = 1_000_000

# The characters that Unicode calls white space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """For each code point: letter, number, white space or other."""
    major = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((major.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def text_slices(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts of about ``limit`` characters, each with its first position; null is empty."""
    first, size = 0, 0
    for at, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > limit:
            yield first, [t or "" for t in texts[first:at]]
            first, size = at, 0
        size += n
    if first < len(texts):
        yield first, [t or "" for t in texts[first:]]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' code points end to end, and the position where each text starts (plus the end)."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)), out=bounds[1:])
    return codes, bounds


def distinct_pieces(texts: list[str], codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Distinct UTF-8 pieces ``[start, end)`` of the joined texts, and each piece's number among them."""
    data = "".join(texts).encode()
    if len(data) == len(codes):
        first, last = starts, ends
    else:
        width = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF).astype(np.int8) + (codes > 0xFFFF), out=width[1:])
        first, last = width[starts], width[ends]
    # Gaps between pieces become pieces of their own, so that one offset array describes all.
    edges = np.empty(2 * len(first) + 1, np.int64)
    edges[0:-1:2], edges[1::2], edges[-1] = first, last, last[-1] if len(last) else 0
    pieces = pa.Array.from_buffers(pa.large_binary(), 2 * len(first), [None, pa.py_buffer(edges), pa.py_buffer(data)])
    pieces = pieces.take(pa.array(np.arange(0, 2 * len(first), 2))) if np.any(first[1:] != last[:-1]) else pa.Array.from_buffers(
        pa.large_binary(), len(first), [None, pa.py_buffer(np.append(first, last[-1:])), pa.py_buffer(data)]
    )
    coded = pieces.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)


def words(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Runs of letters: the distinct ones, each occurrence's number, and where each text's words start (plus the end)."""
    codes, bounds = code_points(texts)
    letter = np.zeros(len(codes) + 1, bool)
    letter[:-1] = character_classes()[codes] == LETTER
    start = letter.copy()
    start[1:] &= ~letter[:-1]
    begins = bounds[:-1][bounds[:-1] < len(codes)]
    start[begins] = letter[begins]
    starts = np.flatnonzero(start)
    stop = ~letter
    stop[begins] = True
    stops = np.flatnonzero(stop)
    ends = stops[np.searchsorted(stops, starts, side="right")] if len(starts) else starts
    values, numbers = distinct_pieces(texts, codes, starts, ends)
    return values, numbers, np.searchsorted(starts, bounds)


def pretokens(texts: list[str], whole: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Pieces that byte-level BPE merges within: distinct ones, occurrences, and where each text's pieces start.

    A piece is an English contraction ending, a run of letters, of numbers or
    of other signs with one space before it, or white space; the last white
    space character before a word stands apart unless it is the word's space.
    Texts marked in ``whole`` are one piece each.
    """
    codes, bounds = code_points(texts)
    n = len(codes)
    if not n:
        return pa.array([], pa.large_binary()), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    kinds = character_classes()[codes]
    start = np.ones(n + 1, bool)
    start[1:-1] = kinds[1:] != kinds[:-1]
    last = np.zeros(n, bool)  # of its text
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    start[:-1][np.flatnonzero(last)[:-1] + 1] = True
    before_word = (kinds == SPACE) & ~last
    before_word[:-1] &= kinds[1:] != SPACE
    at = np.flatnonzero(before_word)
    start[at] = True
    joined = at[codes[at] == 0x20] + 1
    start[joined] = False
    marks = np.flatnonzero((codes == 0x27) & start[:-1] & ~last)
    if len(marks):
        second = codes[marks + 1]
        two = np.isin(second, [ord(c) for c in "stmd"])
        room = ~last[marks + 1]
        third = codes[np.minimum(marks + 2, n - 1)]
        pairs = [("r", "e"), ("v", "e"), ("l", "l")]
        three = room & np.logical_or.reduce([(second == ord(a)) & (third == ord(b)) for a, b in pairs])
        start[marks[two | three] + 1] = False
        start[marks[two] + 2] = True
        start[marks[three] + 3] = True
    if whole is not None and whole.any():
        for i in np.flatnonzero(whole):
            start[bounds[i] + 1 : bounds[i + 1]] = False
    starts = np.flatnonzero(start[:-1])
    values, numbers = distinct_pieces(texts, codes, starts, np.append(starts[1:], n))
    return values, numbers, np.searchsorted(starts, bounds)


def split_at(texts: list[str], marks: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut texts at strings that tokenize as one: the parts, which are such strings, and each text's first part (plus the end)."""
    if not any(m in t for m in marks for t in texts):
        return texts, np.zeros(len(texts), bool), np.arange(len(texts) + 1)
    parts, counts = [], []
    for text in texts:
        own = [text]
        for mark in marks:
            own = list(chain.from_iterable(
                [p] if p in marks else [x for s in p.split(mark) for x in (s, mark)][:-1] for p in own
            ))
        parts += own
        counts.append(len(own))
    return parts, np.fromiter((p in marks for p in parts), bool, len(parts)), np.append(0, np.cumsum(counts))
