"""Edited counts against counting the edited text from its start."""

from __future__ import annotations

import random

from eventide.llm import queries, secret_scan, token_counts


def test_edits_keep_counts_right_and_read_little():
    counter = token_counts.load_counter(queries.tokenizer_path(queries.BYTE_RANKS))
    rng = random.Random(8)
    parts = ["a", "b'", " ", "   ", "\n", "'re", "é", "1", ".", "the ", "x y z"]
    for _ in range(400):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 400)))
        tree = token_counts.TokenTree.of(text, counter)
        for _ in range(4):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.randint(0, 20))
            new = "".join(rng.choice("ab \n'r1") for _ in range(rng.randint(0, 12)))
            want = text[:start] + new + text[end:]
            text, tree, _ = token_counts.edit(text, tree, start, end, new, counter)
            assert text == want
            assert tree.total == len(counter.encoding.encode_ordinary(text))
    long = "some plain words " * 20_000
    _, _, read = token_counts.edit(long, token_counts.TokenTree.of(long, counter), 170_000, 170_004, "other", counter)
    assert read < 2000


def test_masked_documents(spark):
    """Made-up credentials and addresses."""
    texts = ["mail me@example.com or 10.0.0.1 now", "token=abcdef0123456789abcdef0123456789 end", "plain", "", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, edits string")
    vocabulary = queries.tokenizer_path(queries.BYTE_RANKS)
    got = {r.doc_id: r for r in token_counts.recount(docs, secret_scan.masking_edits(docs["text"]), vocabulary).collect()}
    assert [got[i].text for i in range(5)] == ["mail <email> or <ip> now", "<assign> end", "plain", "", ""]
    encode = token_counts.load_counter(vocabulary).encoding.encode_ordinary
    for i, text in enumerate(texts):
        assert got[i].tokens_before == len(encode(text or ""))
        assert got[i].tokens_after == len(encode(got[i].text))
    assert token_counts.recount(docs.limit(0), secret_scan.masking_edits(docs["text"]), vocabulary).count() == 0
