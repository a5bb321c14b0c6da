"""The trie of conversations against a brute-force version, on invented chat turns."""

import hashlib
import random

import numpy as np
import pytest

from shopsnap.llm.prefix_trie import centroid_sums, prefix_trie


def brute_force(conversations):
    members = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    rows = set()
    for node, keys in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(k) for k in sorted(keys) if len(conversations[k]) == len(node))
        rows.add((
            min(keys), len(node), min(members[node[:-1]]) if node else None, len(keys),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def test_sums_of_random_forests():
    rng = np.random.default_rng(1)
    for n in (1, 2, 50, 400):
        for depth in (1, 3, n):  # bushy, mixed, and one long path
            parent = np.array([max(-1, k - 1 - int(rng.integers(0, max(1, n // depth)))) for k in range(n)])
            values = rng.integers(-9, 9, (n, 2))
            want, weight = values.copy(), rng.integers(1, 5, n)
            for k in range(n - 1, -1, -1):
                if parent[k] >= 0:
                    want[parent[k]] += want[k]
                    weight[parent[k]] += weight[k]
            assert (centroid_sums(parent, weight, values) == want).all()


@pytest.mark.parametrize("component", [4, 1 << 15])
def test_trie_matches_brute_force(spark, component):
    rng = random.Random(2)
    texts = ["hello", "", "é 🙂", "tell me more", "ask"]
    chats = {k: [(rng.choice("ua"), rng.choice(texts[: 1 + d])) for d in range(rng.randrange(7))] for k in range(90)}
    chats |= {70_000 * k: [("u", "same"), ("a", "copy")] for k in range(1, 25)}
    chats[7] = [("u", "on"), ("a", "and")] * 30
    # Turn numbers are null for the first turn, and null roles and texts count as empty.
    rows = [
        (key, d or None, role, text or None, "clash", 0)
        for key, turns in chats.items() for d, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string, depth int")
    ids = spark.createDataFrame([(k,) for k in chats], "conv_id long")
    assert {tuple(r) for r in prefix_trie(turns, ids, component).collect()} == brute_force(chats)


def test_repeated_turns_are_ordered_and_empty_tables_have_no_node(spark):
    schema = "conv_id int, turn int, role string, text string"
    rows = [(1, 2, "a", "x"), (1, 2, "a", "x"), (1, None, None, None), (2, 2, "a", "x"), (2, 1, "", ""), (None, 1, "a", "b")]
    turns = spark.createDataFrame(rows, schema)
    chats = {1: [("", ""), ("a", "x"), ("a", "x")], 2: [("", ""), ("a", "x")]}
    assert {tuple(r) for r in prefix_trie(turns).collect()} == brute_force(chats)
    assert prefix_trie(turns.limit(0)).count() == 0
