"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from eventide.llm import spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _slow(words: dict[str, int]) -> dict[str, tuple]:
    near = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if _one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return out


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = {}
    for _ in range(150):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(4, 9)))
        for _ in range(8):
            words[word] = rng.choice([1, 2, 9, 20, 21, 200, 2500])
            at = rng.randrange(len(word))
            edited = rng.choice([word[:at] + word[at + 1 :], word[:at] + "a" + word[at:], word[:at] + "b" + word[at + 1 :]])
            word = edited if len(edited) >= 4 else word
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n bigint, form string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.variant_groups(table).collect()}
    assert got == _slow(words)
    assert any(form and root != form for form, root, *_ in got.values())


def test_long_words_meet_only_if_they_share_all_but_two_letters():
    for length in range(4, 30):
        for left in range(length - 3):
            keys = spelling_variants._pivot_keys(length, left, length - 2)
            assert all(length - head - tail <= 2 for head, tail in keys)


def test_computed_texts_are_computed_once(spark):
    text = F.udf(lambda i: f"endings {i}", "string")
    words = spelling_variants.word_counts(spark.range(3).select(text("id").alias("text")))
    plan = words._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("EvalPython") == 1
    assert [tuple(r) for r in words.collect()] == [("endings", 3)]


def test_words_are_counted_over_whole_texts(spark):
    texts = [("Straße straßE-strasse", 1), ("ÀBC àbc", 1), (None, 1), ("", 1), ("x " * 50_000 + "endings endings", 1)]
    docs = spark.createDataFrame(texts, "text string, word int")
    got = {r.word: r.n for r in spelling_variants.word_counts(docs, min_length=3, least=1).collect()}
    assert got == {"straße": 2, "strasse": 1, "Àbc": 1, "àbc": 1, "endings": 2}
    assert [r.word for r in spelling_variants.word_counts(docs, min_length=7).collect()] == ["endings"]


def test_empty_and_odd_tables(spark):
    schema = "word string, n bigint"
    assert spelling_variants.variant_groups(spark.createDataFrame([], schema)).count() == 0
    rows = spelling_variants.variant_groups(spark.createDataFrame([(None, 3), ("ab", 3), ("alone", 3)], schema)).collect()
    assert [tuple(r) for r in rows] == [("alone", None, "alone", 3, 0, None)]
    with pytest.raises(ValueError):
        spelling_variants.variant_groups(spark.createDataFrame([], schema), ratio=1)
