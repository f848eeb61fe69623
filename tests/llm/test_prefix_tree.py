"""The tree of shared beginnings against one that lists every beginning of every conversation."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm import prefix_tree


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(ids) - 1) * (len(node[-1][1]) if node else 0)
            leaves[node[:depth]] += children[node] == 0
    out = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node],
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up() -> list[tuple]:
    """Chat turns made up for this test: shared beginnings, many copies, one long conversation."""
    draw = random.Random(4)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["", "é", "ab", "abc", None]))
            for c in range(300) for t in range(draw.randrange(1, 7))]
    rows += [(1000 + c, t, "user", "the same") for c in range(400) for t in range(3)]
    rows += [(5, None, "system", "first"), (6, 2, "user", "twice"), (6, 2, "user", "twice"), (-3, 0, "user", "x")]
    return rows + [(2000, t, "user", str(t)) for t in range(500)]


@pytest.mark.parametrize(("max_paths", "run_ids"), [(4096, 50_000), (20, 7)])
def test_tree_equals_plain_version(spark, monkeypatch, max_paths, run_ids):
    monkeypatch.setattr(prefix_tree, "MAX_PATHS", max_paths)
    monkeypatch.setattr(prefix_tree, "RUN_IDS", run_ids)
    rows = made_up()
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations[conv_id].append((role or "", text or ""))
    conversations[7777] = []
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, path string")
    paths = prefix_tree.conversation_paths(table.repartition(3))
    paths = paths.union(spark.createDataFrame([(7777, b"", [])], prefix_tree.PATHS))
    got = sorted((tuple(r) for r in prefix_tree.prefix_tree(paths).collect()), key=str)
    assert got == expected(conversations)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_tree.prefix_tree(prefix_tree.conversation_paths(empty)).count() == 0
