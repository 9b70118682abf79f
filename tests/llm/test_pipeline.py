"""The whole pipeline over a small table set."""

from __future__ import annotations

import os

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for name, apply in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(apply(spark, docs, folder), name.replace(" ", "_"))
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] > counts[3] > counts[4] == counts[5] > 0.5 * counts[0]
    assert corpus_pipeline.run(spark, folder).count() == counts[-1]
