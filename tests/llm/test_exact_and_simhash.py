"""Exact and SimHash deduplication against brute force on small built rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import xxhash
from eventide.llm import exact_dedup, simhash
from eventide.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, group_size string, row string"


def _rows(spark, rows):
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)


def test_exact_copies_match_grouping(spark):
    rows = [(i, random.Random(i % 7).choice(["a B", "A b", "É", "é", "", None, "x" * 5000])) for i in range(60)]
    rows += [(100 + i, f"only {i}") for i in range(40)] + [(100, "only 0"), (None, "null id"), (None, "NULL id")]
    groups = defaultdict(list)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, t in rows:
        groups[(t or "").translate(lower)].append(i)
    got = exact_dedup.exact_copies(_rows(spark, rows)).collect()
    assert len(got) == len(rows)
    want = {i: (max((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g if i is not None}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got if r.doc_id is not None} == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_drop_exact_copies_keeps_columns_and_one_row_a_group(spark):
    rows = [(i, f"text {i % 5}") for i in range(30)] + [(50, "alone"), (None, None), (None, "")]
    got = exact_dedup.drop_exact_copies(_rows(spark, rows))
    assert got.columns == ["doc_id", "text", "group_size", "row"]
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == [(0, ""), *((i, f"text {i % 5}") for i in range(25, 30)), (50, "alone")]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_copies(empty).count() == 0
    assert exact_dedup.drop_exact_copies(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0


def _slow_fingerprint(text: str, words: int = 4) -> int:
    tokens = [t for t in text.encode().lower().replace(b"\n", b" ").replace(b"\t", b" ").split(b" ") if t]
    shingles = [b" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_definition():
    for text in ["", " \t\n", "One", "a b c", "a b c d", "a b c d e f g a b c d", "É x y Z w\n" * 20]:
        assert simhash.fingerprint(text.encode()) == _slow_fingerprint(text)


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {n: find(n) for n in nodes}


def test_links_find_all_components_also_in_crowded_buckets(spark):
    rng = np.random.default_rng(1)
    values = {int(v) for v in rng.integers(0, 1 << 63, 60)}
    for v in list(values)[:12]:
        for _ in range(25):  # chains of fingerprints that drift away from their start
            for bit in rng.choice(64, 4, replace=False):
                v ^= 1 << int(bit)
            v = v - (1 << 64) if v >= 1 << 63 else v
            values.add(v)
            v &= (1 << 64) - 1
    nodes = sorted(values)
    want = _components(nodes, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4)
    table = spark.createDataFrame([(v,) for v in nodes], "fingerprint bigint")
    for bucket_rows in (50_000, 4):
        pairs = simhash.near_links(table, 4, bucket_rows)
        roots = {r.node: r.root for r in connected_components(pairs).collect()}
        assert {n: roots.get(n, n) for n in nodes} == want


def test_near_duplicates_group_edited_copies(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 6) + str(rng.randint(0, 99)) for _ in range(400)) for _ in range(6)]
    rows = [(10 * i + k, text + " end" * k) for i, text in enumerate(base) for k in range(4)]
    rows += [(900, ""), (901, None), (902, " \n"), (900, "")]
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in rows}
    want = _components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicates(_rows(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == want
    kept = simhash.drop_near_duplicates(_rows(spark, rows))
    assert {r.doc_id for r in kept.collect()} == set(want.values())
    assert kept.columns == ["doc_id", "text", "group_size", "row"]


def test_rows_with_repeated_or_no_ids_are_judged_by_their_text(spark):
    copy, other = " ".join(f"word{i}" for i in range(300)), " ".join(f"other{i}" for i in range(300))
    rows = [(1, copy), (5, copy + " end"), (5, other), (None, copy + " more end"), (None, "alone without an id")]
    kept = simhash.drop_near_duplicates(_rows(spark, rows)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, copy), (5, other), (None, "alone without an id")}
