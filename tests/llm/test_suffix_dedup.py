"""Removal of repeated byte strings against a plain search of small texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from eventide.llm import suffix_dedup


def _slow(texts: list[bytes], length: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        spans, at = [], 0
        while (start := gone.find(1, at)) >= 0:
            at = gone.find(0, start)
            spans.append((start, at))
        out.append((spans, bytes(b for b, g in zip(t, gone, strict=False) if not g)))
    return out


def _texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    shared = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(6)]
    texts: list[str | None] = [None, "", "short", "-" * 45, "-" * 300, "xyz" * 40, "ab " * 14]
    for _ in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(rng.randint(1, 4))]
        texts.append(" ".join(parts))
    return texts + texts[10:14] + [texts[12][:-1] + "!", texts[13] * 2]


@pytest.mark.parametrize("anchor_runs", [20_000, 1])
def test_removed_bytes_match_a_plain_search(spark, anchor_runs):
    texts = _texts(anchor_runs)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, kept string")
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs, 40, 8, anchor_runs).collect()}
    assert len(got) == len(texts)
    for i, (spans, kept) in enumerate(_slow([(t or "").encode() for t in texts], 40)):
        assert [(s.start, s.end) for s in got[i].removed] == spans, texts[i]
        assert bytes(got[i].kept) == kept


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(90))
    schema = "doc_id bigint, text string"
    rows = [(None, text), (1, "q" + text), (2, "alone " * 3), (2, "alone " * 3)]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, schema), 40, 8).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in got) == [(0, b""), (1, b"q"), (2, b"alone " * 3), (2, b"alone " * 3)]
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], schema), 40, 8).count() == 0
