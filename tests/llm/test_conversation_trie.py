"""The prefix trie against one built in memory, and list ranks against following the list."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from starmart.llm import ordered_rows
from starmart.llm.conversation_trie import prefix_trie


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes with their subtrees' sums, from whole conversations."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    }


@pytest.mark.parametrize("at_once", [50_000, 40])
def test_nodes_match_a_trie_in_memory(spark, monkeypatch, at_once):
    monkeypatch.setattr(ordered_rows, "ELEMENTS_AT_ONCE", at_once)
    rng = random.Random(13)
    # Made-up chat turns of few kinds, so that many conversations begin alike.
    kinds = [("user", "hi"), ("user", "hé\n"), ("", ""), ("assistant", "yes"), ("assistant", "no")]
    conversations = {i: [rng.choice(kinds) for _ in range(rng.randint(1, 6))] for i in range(-40, 160)}
    conversations[500] = [rng.choice(kinds) for _ in range(700)]
    conversations |= {600 + i: list(conversations[3]) for i in range(60)}
    rows = [(c, None if t == 0 else t, role or None, text or None, 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "x", 1))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(4)
    silent = spark.createDataFrame([(900,), (901,), (3,), (3,)], "conv_id long")
    conversations |= {900: [], 901: []}
    assert set(map(tuple, prefix_trie(table, silent).collect())) == trie(conversations)


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "b"), (2, 0, "user", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert set(map(tuple, prefix_trie(table).collect())) == trie({1: [("user", "b")] * 2, 2: [("user", "b")]})
    assert prefix_trie(table.where("false")).count() == 0


def test_list_ranks_follow_the_list(spark, monkeypatch):
    monkeypatch.setattr(ordered_rows, "ELEMENTS_AT_ONCE", 10)
    ids = list(range(0, 3000, 3))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, [*ids[1:], None], strict=True)), "id long, next long")
    assert {r.id: r["rank"] for r in ordered_rows.list_ranks(links).collect()} == {x: i for i, x in enumerate(ids)}
