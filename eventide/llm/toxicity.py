"""A toxicity classifier that is indifferent to which group a sentence names.

A logistic regression over words and word beginnings is fitted to labelled documents. For
every labelled sentence that names a group, a copy names another one instead, and the fit is
penalised for the difference between the two scores. A group that appears in many toxic texts
therefore gains no weight of its own, and neutral mentions are not flagged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import id_and_text, slices, stage
from eventide.llm.fitting import label_totals, labelled_sample, sigmoid

#: Terms that name groups of people; each is swapped for the others of its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "queer"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("deaf", "blind", "disabled", "elderly", "young"),
)
_GROUP = {term: line for line in IDENTITY_TERMS for term in line}
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[^.!?\n]+")
_STARTS = (4, 5, 6, 7)
CACHED_WORDS = 1 << 17


def word_features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in _STARTS if len(word) > n)]


def text_features(text: str) -> set[str]:
    return {f for w in set(_WORD.findall(text.lower())) for f in word_features(w)}


def swapped_sentences(text: str) -> Iterator[tuple[str, str]]:
    """Sentences that name a group, each with a copy that names the next group of the line."""
    for sentence in _SENTENCE.findall(text.lower()):
        if not _GROUP.keys().isdisjoint(_WORD.findall(sentence)):
            yield sentence, _WORD.sub(lambda m: _next_term(m[0]), sentence)


def _next_term(word: str) -> str:
    line = _GROUP.get(word)
    return line[(line.index(word) + 1) % len(line)] if line else word


class ToxicityModel:
    """Weights by feature; a document's score depends on which features it has, not how often."""

    def __init__(self, weights: dict[str, float], constant: float):
        self.weights, self.constant = weights, constant
        self.words: dict[str, tuple[str, ...]] = {}

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.constant)

    def score(self, text: str) -> float:
        found: set[str] = set()
        for word in set(_WORD.findall(text.lower())):
            known = self.words.get(word)
            if known is None:
                if len(self.words) > CACHED_WORDS:
                    self.words.clear()
                known = self.words[word] = tuple(f for f in word_features(word) if f in self.weights)
            if known:
                found.update(known)
        return float(sigmoid(np.float64(self.constant + sum(sorted(map(self.weights.__getitem__, found))))))


def _vocabulary(sample: DataFrame, size: int, least: int) -> list[str]:
    """The features whose share of toxic documents differs most surely from the average."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            seen, toxic = Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                features = text_features(text)
                seen.update(features)
                if label:
                    toxic.update(features)
            yield pa.RecordBatch.from_pydict(
                {"feature": list(seen), "seen": list(seen.values()), "toxic": [toxic[f] for f in seen]},
                schema=pa.schema([("feature", pa.string()), ("seen", pa.int64()), ("toxic", pa.int64())]),
            )

    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    rate = (toxic + 1) / (total + 2)
    counts = sample.select("text", "label").mapInArrow(count, "feature string, seen bigint, toxic bigint")
    surprise = F.abs(F.col("toxic") - rate * F.col("seen")) / F.sqrt(rate * (1 - rate) * F.col("seen"))
    best = (
        counts.groupBy("feature")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        .where(F.col("seen") >= least)
        .orderBy(surprise.desc(), "feature")
        .limit(size)
    )
    return sorted({r.feature for r in best.select("feature").collect()} | _GROUP.keys())


def _solve(rows, cols, y, swaps, size: int, penalty: float, ridge: float, steps: int) -> np.ndarray:
    """Weights (the constant last) by Adam on the penalised logistic loss."""
    swap_row, swap_col, swap_sign, times = swaps
    w, m, v = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for t in range(1, steps + 1):
        error = sigmoid(np.bincount(rows, w[cols], y.size) + w[-1]) - y
        grad = np.r_[np.bincount(cols, error[rows], size), error.sum()] / y.size
        grad[:-1] += ridge * w[:-1]
        if times.size:
            change = times * np.bincount(swap_row, swap_sign * w[swap_col], times.size)
            grad[:-1] += 2 * penalty * np.bincount(swap_col, swap_sign * change[swap_row], size) / times.sum()
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        w -= 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w


def fit(
    labelled: DataFrame, rows: int = 8000, features: int = 4000, least: int = 4, penalty: float = 10.0, ridge: float = 1e-4, steps: int = 300
) -> ToxicityModel:
    """Fit a model to a table or sample with ``doc_id``, ``text`` and ``label`` (1 toxic, 0 not).

    About ``rows`` documents of each label are used, with their whole texts; tasks turn them
    into numbers of at most ``features`` features, and only those come to the driver. Features
    of fewer than ``least`` documents are left out. Rows without a label are ignored.
    """
    labelled = labelled.where("label is not null").withColumn("text", F.coalesce("text", F.lit("")))
    sample = labelled_sample(labelled, rows, salt=3)
    vocabulary = _vocabulary(sample, features, least)
    number = {f: i for i, f in enumerate(vocabulary)}

    @F.pandas_udf("features array<int>, swaps array<array<int>>")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        own = [sorted(number[f] for f in text_features(t) & number.keys()) for t in texts]
        swaps = [[_difference(a, b, number) for a, b in swapped_sentences(t)] for t in texts]
        return pd.DataFrame({"features": own, "swaps": swaps})

    coded = stage(sample.select("label", F.xxhash64("doc_id").alias("place"), encoded("text").alias("x")), "coded")
    data = coded.select("label", "place", "x.features").collect()
    counts = label_totals(labelled)
    if len(counts) < 2 or len({r.label for r in data}) < 2:
        return ToxicityModel({}, 0.0 if not counts else 8.0 if counts.get(1, 0) > counts.get(0, 0) else -8.0)
    data.sort(key=lambda r: (r.place, r.features))
    y = np.array([r.label for r in data], float)
    row = np.repeat(np.arange(len(data)), [len(r.features) for r in data])
    col = np.array([i for r in data for i in r.features], np.int64)
    # A swap changes the features of two terms, whatever the sentence, so there are few different ones.
    changes = coded.select(F.explode("x.swaps").alias("swap")).where(F.size("swap") > 0).groupBy("swap").count().collect()
    changes.sort(key=lambda r: r.swap)
    swap = np.array([i for r in changes for i in r.swap], np.int64)
    times = np.array([r["count"] for r in changes], float)
    swaps = (np.repeat(np.arange(len(changes)), [len(r.swap) for r in changes]).astype(np.int64), np.abs(swap) - 1, np.sign(swap), times)
    w = _solve(row, col, y, swaps, len(vocabulary), penalty, ridge, steps)
    # The sample may hold another share of toxic rows than the labels do; scores are for the latter.
    shift = np.log(counts[1] / counts[0]) - np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    return ToxicityModel({f: float(x) for f, x in zip(vocabulary, w[:-1], strict=True) if abs(x) > 1e-3}, float(w[-1] + shift))


def _difference(before: str, after: str, number: dict[str, int]) -> list[int]:
    """Features gained (positive) and lost (negative) by a swap, as numbers from 1."""
    a, b = text_features(before), text_features(after)
    return [number[f] + 1 for f in sorted(b - a) if f in number] + [-number[f] - 1 for f in sorted(a - b) if f in number]


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) for every row of ``docs``.

    A null text counts as empty and gets the score of a text without known words.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return id_and_text(docs, id_col, text_col).select("doc_id", toxicity("text").alias("score"))
