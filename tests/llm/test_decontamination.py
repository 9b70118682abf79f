"""Benchmark overlaps against a comparison at every place."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations

from eventide.llm import decontamination


LENGTHS = (1, 3, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 20, 40, 60)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def _slow(text: str | None, item: str | None) -> int:
    """The most equal words in any window of 13 words (or the item's length) of any alignment."""
    doc, item = _words(text), _words(item)
    best, window = 0, min(13, len(item))
    for shift in range(-len(item), len(doc)):
        equal = [0 <= i + shift < len(doc) and doc[i + shift] == w for i, w in enumerate(item)]
        best = max([best, *(sum(equal[s : s + window]) for s in range(len(item) - window + 1))])
    return best


def test_overlaps_match_a_comparison_at_every_place(spark):
    rng = random.Random(7)
    word = lambda: rng.choice("lorem ipsum dolor sit amet tempor magna aliqua") if rng.random() < 0.1 else f"w{rng.randint(0, 300)}"
    items = [" ".join(word() for _ in range(n)) for n in LENGTHS] + ["tiny item", "", None]
    docs = []
    for i in range(400):
        passage = _words(items[i % len(LENGTHS)])
        cut = passage[rng.randint(0, 3) :] if len(passage) > 20 else passage
        for at in rng.sample(range(len(cut)), rng.choice([0, 1, 1, 2, 2, 5]) % (len(cut) + 1)):
            cut[at] = "changed"
        docs.append((i, " ".join([word() for _ in range(rng.randint(0, 30))] + [w.upper() + "," for w in cut] + [word() for _ in range(9)])))
    docs += [(500, None), (501, ""), (None, items[-4]), (502, "tiny item"), (0, docs[0][1])]
    got = decontamination.contaminated(
        spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, words string"),
        spark.createDataFrame([*enumerate(items), (5, items[5])], "item_id bigint, text string"),
    ).collect()
    found = {(r.doc_id, r.item_id): r.matched for r in got}
    assert len(found) == len(got)
    want = {}
    for i, text in docs:
        for n, item in enumerate(items[:-2]):
            matched, length = _slow(text, item), len(_words(item))
            if i is not None and matched >= (length if length < 8 else 0.8 * min(13, length)):
                want[i, n] = matched
    assert found == want
    assert {n for _, n in want} == set(range(len(items) - 2))


def test_masks_fit_around_every_allowed_change():
    for length in range(8, 14):
        masks = [m for m, least, most in decontamination.MASKS if least <= length <= (most or length)]
        for changed in combinations(range(length), length - math.ceil(0.8 * length)):
            assert any(not {m + at for m in mask} & set(changed) for mask in masks for at in range(length - mask[-1])), (length, changed)


def test_answers_of_one_word_can_be_left_out(spark):
    docs = spark.createDataFrame([(1, "yes it is")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "Yes.")], "item_id bigint, text string")
    assert decontamination.contaminated(docs, items).count() == 1
    assert decontamination.contaminated(docs, items, least_words=5).count() == 0


def test_rows_without_overlap_stay_whole(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d e f g h i j k l m n", None), (2, "nothing of that kind", "x"), (None, None, "y")], "doc_id bigint, text string, item_id string"
    )
    items = spark.createDataFrame([(1, "b c d e f g h i j k l m n")], "item_id bigint, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.item_id for r in kept.collect()) == ["x", "y"]
    assert decontamination.drop_contaminated(docs.limit(0), items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 3


def test_rows_with_repeated_or_no_ids_are_judged_by_their_text(spark):
    item = "b c d e f g h i j k l m n"
    docs = spark.createDataFrame([(1, f"a {item}"), (1, "clean"), (None, f"{item} z"), (None, "clean too")], "doc_id bigint, text string")
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert {r.text for r in kept.collect()} == {"clean", "clean too"}
