"""The digests that the corpus queries return, computed anew from the documents' texts."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece
from eventide.llm import queries, secret_scan


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_sentencepiece_digests(spark, folder, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_path(queries.PIECE_MODEL))
    rows = queries.sentencepiece_tokens(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_eos=True)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), _sha(" ".join(map(str, ids))), _sha(library.decode(ids)))


def test_secret_digests(spark, folder, texts):
    rows = queries.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts) and sum(r.n_assign + r.n_hex for r in rows) > 10
    for r in rows:
        found = [
            (m.start(), n, m.end())
            for n, rule in enumerate(secret_scan.BASE_RULES)
            for m in re.finditer(rule.pattern, texts[r.doc_id])
            if len(m.group(rule.group)) >= rule.least
        ]
        names = [f"{secret_scan.BASE_RULES[n].kind}:{a}:{b}" for a, n, b in sorted(found)]
        assert r.base_sha256 == _sha(",".join(names))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(n == k for _, n, _ in found) for k in range(3)]
        assert set(names) <= set(r.spans.split(","))


def test_fingerprints_are_hex_and_repeats_add_up(spark, folder, texts):
    rows = queries.simhash_groups(spark, folder).collect()
    assert len(rows) == len(texts)
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r.component_id <= r.doc_id for r in rows)
    cut = queries.repeated_passages(spark, folder).collect()
    assert {r.doc_id: r.n_bytes for r in cut} == {i: len(t.encode()) for i, t in texts.items()}
    assert all(r.kept_sha256 == _sha(texts[r.doc_id]) for r in cut if not r.n_removed)
    assert all(r.text == texts[r.doc_id] for r in cut if not r.n_removed)
    assert any(r.n_removed for r in cut)


def test_removed_bytes_match_a_plain_search(spark, folder, texts):
    """Every 400-byte string of all documents is counted; those that start twice are covered."""
    octets = {i: t.encode() for i, t in texts.items()}
    seen = Counter(hash(t[at : at + 400]) for t in octets.values() for at in range(len(t) - 399))
    again = {s for s, n in seen.items() if n > 1}
    del seen
    for r in queries.repeated_passages(spark, folder).collect():
        text, kept, end = octets[r.doc_id], bytearray(), 0
        for at in range(len(text)):
            if hash(text[at : at + 400]) in again:
                end = at + 400
            if at >= end:
                kept.append(text[at])
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest() and r.n_removed == len(text) - len(kept)
