"""What the two classifiers share: bounded samples of labelled rows, and logistic regression.

A labelled table has ``doc_id``, ``text`` and ``label``. A sample also has ``share``, the share
of its label's rows that were taken, so that labels can be counted as in the whole table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stage


def _with_share(rows: DataFrame, per_label: int, salt: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by their ids, with the share that was taken."""
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    share: Column = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("label") == label, F.lit(min(1.0, per_label / count))).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) / 1_000_000
    return rows.withColumn("_taken", share).where(place < F.col("_taken"))


def learning_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Whole texts of about ``per_label`` documents of each label, or of all if there are fewer.

    ``labels`` has ``doc_id`` and ``label``; rows without a label are ignored. The ids are
    chosen first. They are few, whatever the size of the tables, so they are broadcast, the
    documents are read once and only the sample is written for later passes.
    """
    ids = _with_share(labels.where("label is not null").select("doc_id", "label"), per_label, 7).withColumnRenamed("_taken", "share")
    return stage(docs.select("doc_id", "text").join(F.broadcast(stage(ids, "ids")), "doc_id"), "sample")


def labelled_sample(docs: DataFrame, rows: int, salt: int = 0) -> DataFrame:
    """About ``rows`` rows of each label of a labelled table, or all if there are fewer.

    Which rows are taken depends on their ids alone, so that a model is the same however the
    table is stored.
    """
    return _with_share(docs, rows, salt).drop("_taken")


def label_totals(labelled: DataFrame) -> dict[int, float]:
    """How many rows have each label in the table that a labelled one was sampled from."""
    weight = 1 / F.col("share") if "share" in labelled.columns else F.lit(1.0)
    return {r.label: r.n for r in labelled.groupBy("label").agg(F.sum(weight).alias("n")).collect()}


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


def newton_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression with few dense features; the first one is the constant."""
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    for _ in range(steps):
        p = sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w += np.linalg.solve(hessian, x.T @ (y - p) - penalty * w)
    return w
