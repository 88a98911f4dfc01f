"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from starmart.llm import ranked_search
from tests.llm.test_corpus_operators import sentence

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def scored(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    def terms(text: str | None) -> list[str]:
        return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id] |= set(terms(text))
    out = set()
    for item_id, own in wanted.items():
        scores = []
        for doc_id, c in counts:
            middle = 50 + 50 * c.total() * n_docs // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * middle)) for t in own if c[t]
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("segment", [200, 2_000_000])
def test_best_documents_match_scoring_all(spark, monkeypatch, segment):
    monkeypatch.setattr(ranked_search, "SEGMENT_POSTINGS", segment)
    monkeypatch.setattr(ranked_search, "FIRST_BLOCK", 4)
    rng = random.Random(12)
    docs = [(i, sentence(rng, rng.choice([1, 5, 40, 200]), "abcde"), 1) for i in range(400)]
    docs += [(400 + i, docs[7][1], 1) for i in range(30)]  # ties
    docs += [(900, None, 1), (901, "", 1), (None, docs[3][1], 1), (902, "É é 日本 A-b_a", 1), (903, "a " * 20_000, 1)]
    items = [(i, sentence(rng, 12, "abcde")) for i in range(12)] + [(20, None), (21, "é日本 é B"), (22, "zzzzzzzz"), (3, "a b a"), (23, docs[7][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.ranked_documents(table, asked, k=10)
    assert set(map(tuple, found.collect())) == scored(docs, items, 10)


def test_items_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 3)
    docs = [(i, f"a{i} b c{i % 3}") for i in range(9)]
    items = [(i, f"A{i} c1") for i in range(8)]
    found = ranked_search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k=2)
    assert set(map(tuple, found.collect())) == scored(docs, items, 2)


def test_empty_tables_are_searched(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked_documents(docs.where("false"), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.where("false")).count() == 0
