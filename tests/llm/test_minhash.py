"""Groups of similar texts against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.llm import minhash
from tests.llm.test_corpus_operators import sentence


def shingles(text: str | None, length: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))) if words else frozenset()


def grouped(docs: list[tuple], percent: int, length: int) -> set[tuple]:
    sets = {d: shingles(t, length) for d, t, *_ in docs}
    group = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {(d, len(sets[d]), group[d], group[d] == d) for d in sets}


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Made-up texts: edited copies of a few, a passage that many share, and odd rows."""
    rng = random.Random(11)
    texts = []
    for size in (8, 20, 60, 150, 400):
        base = sentence(rng, size).split()
        for edits in [0, 1, 1, 2, 2, 3, 4, 6, 9] * 4:
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(size)] = sentence(rng, 1)
            texts.append(" ".join(own))
    passage = sentence(rng, 60)
    texts += [f"{sentence(rng, rng.randint(5, 60))} {passage} {sentence(rng, 20)}" for _ in range(60)]
    texts += [None, "", " \n", "a", "A", "a b", "a  b", "x y z", texts[5].upper(), texts[5], sentence(rng, 20_000)]
    rng.shuffle(texts)
    return [(i, t, 1, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize(("percent", "length", "at_once"), [(85, 3, None), (80, 5, None), (85, 3, 7)])
def test_groups_match_all_pairs(spark, monkeypatch, docs, percent, length, at_once):
    if at_once:  # groups fall into many blocks
        monkeypatch.setattr(minhash, "SETS_AT_ONCE", at_once)
        monkeypatch.setattr(minhash, "SHINGLES_AT_ONCE", 100 * at_once)
    table = spark.createDataFrame(docs, "doc_id long, text string, rep int, digest string").repartition(3)
    found = minhash.similar_texts(table, percent, length)
    assert set(map(tuple, found.collect())) == grouped(docs, percent, length)


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(3)
    shares = []
    for _ in range(200):
        common, left, right = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (850, 75, 75))
        a, b = minhash.signatures([np.concatenate([common, left]), np.concatenate([common, right])])
        shares.append((a == b).mean())
    assert abs(np.mean(shares) - 0.85) < 0.01
    assert np.std(shares) < 0.055


def test_odd_rows_have_defined_groups(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "A b c d"), (None, "alone here"), (None, None), (7, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, minhash.similar_texts(table, 85, 3).collect()), key=str)
    assert found == sorted([(5, 2, 5, True)] * 2 + [(None, 2, 5, False), (None, 1, None, False), (None, 0, None, False), (7, 0, 7, True)], key=str)
    assert minhash.similar_texts(table.where("false")).count() == 0
