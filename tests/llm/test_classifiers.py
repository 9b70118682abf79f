"""Held-out accuracy of the classifiers, and what they do with odd rows."""

from __future__ import annotations

import os
import random

import pytest
from eventide.llm import quality, queries, toxicity

LABELLED = "doc_id bigint, text string, label int"


@pytest.mark.parametrize(
    ("job", "label", "least_right", "least_zeros"), [(queries.quality_scores, "quality", 0.95, 0.75), (queries.toxicity_scores, "toxic", 0.95, 0.95)]
)
def test_held_out_accuracy(spark, data_root, job, label, least_right, least_zeros):
    folder = os.path.join(data_root, "sf0.1")
    rows = job(spark, folder)
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held_out = rows.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r[label] for r in held_out) >= least_right * len(held_out)
    zeros = [r for r in held_out if r[label] == 0]
    assert sum(r.predicted == 0 for r in zeros) >= least_zeros * len(zeros)
    assert all(0 <= r.score <= 1 for r in held_out)


def test_neutral_mentions_of_a_group_are_not_toxic(spark):
    """Made-up sentences in which insults mostly name one group."""
    rng = random.Random(4)
    plain = ["walk", "eat", "sing", "read", "work", "rest", "garden", "market", "river", "music"]
    rows = []
    for i in range(600):
        toxic = i % 2
        group = "muslim" if rng.random() < (0.9 if toxic else 0.05) else rng.choice(["christian", "buddhist"]) if rng.random() < 0.5 else ""
        words = rng.sample(plain, 4) + ([rng.choice(["vile", "rotten"])] if toxic and rng.random() < 0.8 else []) + [group]
        rng.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, LABELLED)
    careless, careful = toxicity.fit(table, penalty=0.0), toxicity.fit(table)
    neutral = "muslim music river garden"
    assert careless.score(neutral) > 0.5 > careful.score(neutral)
    assert careful.score("vile muslim river") > 0.5 and careful.score("vile river garden") > 0.5
    assert abs(careful.score(neutral) - careful.score(neutral.replace("muslim", "christian"))) < 0.2


def test_odd_rows_get_scores_between_0_and_1(spark):
    rows = [(i, "good plain words here", 1) for i in range(9)] + [(i, "### *** &&&", 0) for i in range(9, 18)]
    rows += [(18, None, 1), (19, "", 0), (None, "x", None), (3, "good plain words here", 1)]
    table = spark.createDataFrame(rows, LABELLED)
    texts = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (2, "w " * 50_000, "z"), (2, "a", None)], "doc_id bigint, text string, score string")
    empty = table.limit(0)
    for module in (quality, toxicity):
        for labelled in (table, table.where("label = 1"), empty):
            scores = [r.score for r in module.score(texts, module.fit(labelled)).collect()]
            assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
        assert module.score(texts.limit(0), module.fit(table)).count() == 0
    kept = quality.keep_good(texts, quality.fit(table), 0.0)
    assert kept.columns == texts.columns and kept.count() == 4
