"""The prefix trie against a plain computation, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from eddyflow.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, node string, depth int"


def plain(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes by listing every opening of every conversation."""
    members: dict[tuple, list[int]] = {}
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_nodes_equal_a_plain_computation(spark, block_turns):
    rng = random.Random(block_turns)
    talks = {}
    for conv in range(-10, 110):
        start = rng.choice(list(talks.values()) or [[]])
        more = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "bé", "👩 c"])) for _ in range(rng.randint(0, 4))]
        talks[conv] = start[: rng.randint(0, len(start))] + more
    talks |= {70_000 * i: talks[1] for i in range(5, 60)}  # one conversation very often
    talks[200] = [("user", "x")] * 300
    rows = [(c, None if n == 0 else n, r or None, t or None, "x", 1) for c, said in talks.items() for n, (r, t) in enumerate(said)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "nobody", "x", 1))
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*talks, None, 1]], "conv_id bigint")
    got = prefix_trie.prefix_trie(turns, ids, block_turns).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain(talks)


def test_repeated_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", "x", 1)] * 2 + [(2, 0, "user", "a", "x", 1)], SCHEMA)
    got = prefix_trie.prefix_trie(turns).collect()
    assert sorted(tuple(r)[:7] for r in got) == sorted(t[:7] for t in plain({1: [("user", "a")] * 2, 2: [("user", "a")]}))
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    silent = prefix_trie.prefix_trie(turns.limit(0), turns.select("conv_id")).collect()
    assert [tuple(r) for r in silent] == plain({1: [], 2: []})
