"""The trie of conversations against one built from plain dictionaries."""

from __future__ import annotations

import hashlib
import random

from eventide.llm import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node int, path string"


def _slow(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, found in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and m != n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in found if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(found), len(node), parent, len(found), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _check(spark, conversations, rows_at_once):
    # Made-up turns of one or two letters.
    rows = [(c, i or None, role or None, text or None, 0, "") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = conversation_trie.prefix_report(spark.createDataFrame(rows, SCHEMA), ids, rows_at_once).collect()
    assert sorted(map(tuple, got), key=str) == _slow(conversations)


def test_nodes_match_a_plain_trie(spark):
    rng = random.Random(3)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["a", "bé", ""])) for _ in range(rng.choice([0, 1, 2, 3, 5, 7]))] for c in range(0, 400, 2)}
    _check(spark, conversations, 7)
    _check(spark, conversations, 10_000)


def test_long_conversations_and_many_copies(spark):
    long = [("user", f"t{i % 5}") for i in range(150)]
    copies = {c: long[:3] for c in range(100, 160)}
    _check(spark, {1: long, 2: long[:100] + [("user", "x")], 3: long, 4: [], **copies}, 20)


def test_tables_without_ids_or_rows(spark):
    assert conversation_trie.prefix_report(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, 0, "user", "hi", 0, ""), (5, 0, "user", "hi", 0, ""), (5, 0, "user", "hi", 0, "")], SCHEMA)
    got = {(r.depth, r.n_convs, r.conv_id) for r in conversation_trie.prefix_report(rows).collect()}
    assert got == {(0, 2, 5), (1, 2, 5), (2, 1, 5)}
