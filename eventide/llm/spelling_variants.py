"""Groups misspelt words with the frequent word that they are one edit away from.

Two words are near if one inserted, deleted or replaced letter turns one into the other. To
find such pairs without comparing all words, each word's letter pairs are ordered from rare
to frequent. A word's prefix is its three rarest pairs, and its pivots are two of them that
don't overlap, chosen by dynamic programming to be as rare as possible together. One edit
spoils at most one pivot, so the other one lies in the near word's prefix, as long as that
prefix reaches at least as far in the order.

The edit lies on one side of the pivot it spares. The text on the other side is the same in
both words, which fixes the pivot's position there, and so is the edit's own side but for two
letters around the edit. Words are joined on this outer text, a head and a tail, and then
verified. Few words share all but two letters, however many words there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import bound_batches, slices, stage, utf8

LETTERS = "A-Za-zÀ-ÿ"
#: Words need three letter pairs, two of them without a common letter.
SHORTEST = 4


def word_counts(docs: DataFrame, min_length: int = 7, least: int = 2, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of ``min_length`` letters that occur ``least`` times.

    Words are maximal runs of Latin letters with A-Z in lower case. A null text has none.
    """
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            found: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                if text is not None:
                    found.update(run.findall(text.lower().decode()))  # bytes: only A-Z change
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    bound_batches(docs.sparkSession)
    # No filter on the text here: one that is computed, say by a function in Python, would be computed twice.
    texts = docs.select(utf8(docs[text_col]).alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _pair_order(words: DataFrame) -> dict[str, int]:
    """The place of every letter pair, from rare to frequent; an alphabet bounds their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                found.update({word[i : i + 2] for i in range(len(word) - 1)})
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["pair", "n"])

    counts = words.select("word").mapInArrow(count, "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    return {r.pair: i for i, r in enumerate(sorted(counts.collect(), key=lambda r: (r.n, r.pair)))}


def prefix_and_pivots(word: str, order: dict[str, int]) -> tuple[list[int], int, int, int]:
    """Positions of a word's prefix pairs, the place of the last one, and the two pivots' positions.

    Pairs that are equal to the last one belong to the prefix too.
    """
    places = [order[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(places)[2]
    prefix = [i for i, place in enumerate(places) if place <= last]
    # From left to right: the cheapest pair that ends before position i, then the best two.
    best, left, ready = (float("inf"), 0, 0), (float("inf"), 0), 0
    for i in prefix:
        while prefix[ready] <= i - 2:
            left = min(left, (places[prefix[ready]], prefix[ready]))
            ready += 1
        best = min(best, (left[0] + places[i], left[1], i))
    return prefix, last, best[1], best[2]


@cache
def _right_keys(length: int, pivot: int) -> frozenset[tuple[int, int]]:
    """Lengths of heads and tails, one of which an edit to the right of the pivot leaves as it is."""
    cuts = range(pivot + 2, max(length, pivot + 3), 2)
    return frozenset((cut, max(length - cut - 2, 0)) for cut in cuts)


@cache
def _left_keys(length: int, pivot: int) -> frozenset[tuple[int, int]]:
    """The same for an edit to the left."""
    return frozenset((max(cut - 2, 0), length - cut) for cut in range(pivot, min(0, pivot - 1), -2))


def _pivot_keys(length: int, left: int, right: int) -> set[tuple[int, int]]:
    """Lengths of heads and tails, one of which any single edit leaves as it is."""
    return {key for pivot in (left, right) for side in (_left_keys, _right_keys) for key in side(length, pivot)}


@cache
def _prefix_pair_keys(length: int, pair: int) -> frozenset[tuple[int, int]]:
    """The same for a pair as the pivot of a word that is up to one letter longer or shorter."""
    keys = set()
    for change in (-1, 0, 1):
        keys |= _right_keys(length + change, pair) | _left_keys(length + change, pair + change)
    return frozenset((head, tail) for head, tail in keys if head + tail <= length)


def _prefix_keys(length: int, prefix: list[int]) -> set[tuple[int, int]]:
    """The same for every prefix pair."""
    return set().union(*(_prefix_pair_keys(length, pair) for pair in prefix))


def _entries(order: dict[str, int], pivots: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 8192):
            owner, lasts, heads, tails = [], [], [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                prefix, last, left, right = prefix_and_pivots(word, order)
                keys = _pivot_keys(len(word), left, right) if pivots else _prefix_keys(len(word), prefix)
                owner += [row] * len(keys)
                lasts += [last] * len(keys)
                heads += [k[0] for k in keys]
                tails += [k[1] for k in keys]
            rows = pa.array(owner, pa.int64())
            numbers = [pa.array(c, pa.int32()) for c in (lasts, heads, tails)]
            yield pa.RecordBatch.from_arrays([batch.column("word").take(rows), batch.column("n").take(rows), *numbers], names=["word", "n", "last", "head", "tail"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words that differ by one edit, once: ``a``, ``a_n``, ``b`` and ``b_n``.

    ``words`` has distinct ``word`` values of at least four letters, and ``n``.
    """
    order = _pair_order(words)

    def keyed(pivots: bool) -> DataFrame:
        rows = words.select("word", "n").mapInArrow(_entries(order, pivots), "word string, n bigint, last int, head int, tail int")
        outer = F.xxhash64("head", "tail", F.expr("left(word, head)"), F.expr("right(word, tail)"))
        return rows.select(outer.alias("outer"), "word", "n", "last")

    p, e = keyed(True).alias("p"), keyed(False).alias("e")
    near = (F.col("p.last") <= F.col("e.last")) & (F.levenshtein("p.word", "e.word", 1) == 1)
    found = p.join(e, (F.col("p.outer") == F.col("e.outer")) & near)
    one, other = F.struct(F.col("p.word").alias("w"), F.col("p.n").alias("n")), F.struct(F.col("e.word").alias("w"), F.col("e.n").alias("n"))
    pairs = found.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
    return pairs.select(F.col("a.w").alias("a"), F.col("a.n").alias("a_n"), F.col("b.w").alias("b"), F.col("b.n").alias("b_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; every round doubles the steps taken."""
    links = stage(forms.where("form is not null").select("word", F.col("form").alias("root")), "links")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("end"))
        joined = links.join(further, "root", "left")
        links = stage(joined.select("word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved")), "links")
        if links.where("moved").isEmpty():
            return links.drop("moved")


def variant_groups(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word's more frequent spelling, and the root that its chain of spellings ends at.

    ``words`` has ``word`` (distinct, four letters or more; shorter or null ones are left out)
    and ``n``; other columns are ignored. A word's ``form`` is its near word of largest n, of
    equal ones the first in code-point order, if that n is at least ``ratio`` (over 1) times
    the word's own; else it is null, and so is ``form_n``. ``n_near`` counts near words. An
    empty table gives an empty one.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1, or forms could run in circles")
    words = stage(words.where(F.length("word") >= SHORTEST).select("word", "n"), "words")
    both = F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("form")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("form")).alias("near")),
    )
    near = near_words(words).select(F.inline(both)).groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    forms = stage(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    return forms.join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
