"""The prefix tree against one built turn by turn, in one shard and in many."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from cashtrail.llm.prefix_tree import close_places, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, key string, size int"


def plain_tree(paths):
    """All nodes from {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for i, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(i)
        ends[tuple(path)].append(i)
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, held in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(held) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(held), len(node), min(members[node[:-1]]) if node else -1, len(held), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, held in members.items())


def found(tree):
    return sorted(tuple(-1 if x is None else x for x in row) for row in tree.collect())


@pytest.mark.parametrize("shard", [10**6, 40, 7])
def test_random_conversations(spark, shard):
    random = np.random.default_rng(5)
    paths = {i: [("user", "né"[:n]) for n in random.integers(0, 3, random.integers(0, 7))] for i in range(60)}
    paths |= {i: [("user", "the same")] * 2 for i in range(100, 160)}  # copies that fill more than a shard
    rows = [(i, k, *turn, "x", 1) for i, path in paths.items() for k, turn in enumerate(path)]
    tree = prefix_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in paths], "conv_id long"), shard)
    assert found(tree) == plain_tree(paths)


def test_odd_rows(spark):
    # Made-up turns: null order, role and text, a repeated row, no conv_id, a long conversation.
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (2, 1, "", "a"), (2, 5, "user", "b"), (2, 5, "user", "b"), (None, 1, "user", "lost"),
            (3, 1, "user", None), *((4, k, "user", "x" * 50) for k in range(90))]
    paths = {1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "b"), ("user", "b")], 3: [("user", "")], 4: [("user", "x" * 50)] * 90}
    assert found(prefix_tree(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA), shard_turns=30)) == plain_tree(paths)


def test_no_conversations(spark):
    assert found(prefix_tree(spark.createDataFrame([], SCHEMA))) == []


def test_close_places():
    random = np.random.default_rng(3)
    for n in (1, 2, 9, 300):
        bits, open_ = [], 0
        while len(bits) < 2 * n:
            up = sum(bits) < n and (open_ == 0 or random.random() < 0.5)
            bits.append(int(up))
            open_ += 1 if up else -1
        stack, closes = [], {}
        for i, bit in enumerate(bits):
            if bit:
                stack.append(i)
            else:
                closes[stack.pop()] = i
        assert close_places(np.array(bits)).tolist() == [closes[i] for i in sorted(closes)]
