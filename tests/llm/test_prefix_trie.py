"""The trie of conversation openings against brute force.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from tickline.llm.prefix_trie import COLUMNS, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def every_prefix(conversations: dict[int, list]) -> set:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    rows = set()
    for top, convs in members.items():
        below = [n for n in members if n[:len(top)] == top]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(top))
        rows.add((min(convs), len(top), min(members[top[:-1]]) if top else None, len(convs), len(children[top]),
                  sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_openings_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    said = [("user", "hi"), ("user", "é"), ("bot", "hi"), ("", "")]
    conversations = {}
    for conv in range(-5, 60):
        start = conversations.get(conv - int(draw.integers(1, 5)), [])
        own = [said[i] for i in draw.integers(0, 4, int(draw.choice([0, 1, 3, 2 * COLUMNS + 1, 5 * COLUMNS])))]
        conversations[conv * 5_000] = conversations[conv] = start[:int(draw.integers(0, 4 * COLUMNS))] + own
    rows = [(c, n or None, role or None, text or None) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation"))
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,), (0,)], "conv_id long")
    found = prefix_trie(turns.selectExpr("*", "'x' AS node", "1 AS n"), ids).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == every_prefix(conversations)


def test_repeated_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")], TURNS)
    assert {tuple(r)[:2] for r in prefix_trie(turns).collect()} == {(1, 0), (1, 1), (1, 2)}
    assert prefix_trie(turns.limit(0)).count() == 0
    silent = prefix_trie(turns.limit(0), spark.createDataFrame([(7,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in silent] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())]
