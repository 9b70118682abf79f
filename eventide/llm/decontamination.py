"""Finds benchmark items in training documents by spaced seeds.

A seed is a fixed mask over consecutive words that ignores some positions. Equal hashes of the
masked words place an item against a document even where a few words were replaced. Around
each such hit the two word sequences are compared position by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import broadcast_if_small, id_and_text, row_name, stage

#: Word positions that count, the others may differ, with the item lengths that use the mask.
#: Wherever two words of 10, or one of 8, are replaced, one of the first two masks still fits
#: somewhere between them; in 13 words the first one always does.
MASKS = (
    ((0, 1, 4, 6, 7), 8, None),
    ((0, 3, 4, 5), 6, 12),
    ((0, 1, 2, 3, 4), 5, 5),
    ((0, 1, 2, 3), 4, 4),
    ((0, 1, 2), 3, 3),
    ((0, 1), 2, 2),
    ((0,), 1, 1),
)
#: Items of fewer words count only where all their words occur unchanged.
CHANGEABLE = 8
#: An overlap is this many words (or the whole item, if shorter) of which SIMILARITY are equal.
OVERLAP = 13
SIMILARITY = 0.8
#: Seeds of benchmark items that are broadcast at most; with more, both sides are shuffled.
BROADCAST_SEEDS = 2_000_000
#: Documents with a hit, each with a few numbers, that are broadcast at most to fetch their texts.
BROADCAST_HITS = 200_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeded(rows: DataFrame, keys: list[str], masks: list[tuple], by_length: bool) -> DataFrame:
    """``keys``, ``at`` and ``seed`` for every mask and every word position where it fits.

    With ``by_length``, a row uses only the masks for its number of words.
    """
    hashes = F.col("hashes")

    def seeds(number: int, mask: tuple[int, ...], least: int, most: int | None) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - F.lit(mask[-1] + 1))
        found = F.transform(places, lambda at: F.struct(at.alias("at"), F.xxhash64(F.lit(number), *[F.get(hashes, at + F.lit(m)) for m in mask]).alias("seed")))
        fits = F.size(hashes) > mask[-1]
        if by_length:
            fits &= F.size(hashes).between(least, most or 2**31 - 1)
        return F.when(fits, found).otherwise(F.array().cast("array<struct<at:int,seed:bigint>>"))

    every = [seeds(n, *mask) for n, mask in enumerate(masks)]
    return rows.select(*keys, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")).select(*keys, F.inline(F.concat(*every)))


def _best_window(equal: Column, length: Column) -> tuple[Column, Column]:
    """The most equal words in any window of ``length`` positions, and where it starts."""
    starts = F.sequence(F.lit(0), F.size(equal) - length)
    sums = F.transform(starts, lambda s: F.struct(F.aggregate(F.slice(equal, s + 1, length), F.lit(0), lambda a, x: a + x).alias("n"), (-s).alias("s")))
    best = F.array_max(sums)
    return best["n"], -best["s"]


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: int = OVERLAP,
    similarity: float = SIMILARITY,
    least_words: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """One row for each document and benchmark item that overlap.

    Returns ``doc_id``, ``item_id``, ``matched`` (equal words of the best window), ``window``
    (its length) and ``word_at`` (its first word in the document, from 0). Null texts are empty
    and match nothing; items under ``least_words`` words are left out. Documents with a null id
    cannot be named and are left out.
    """
    items = benchmark.select(benchmark[item_col].alias("item_id"), words(F.coalesce(benchmark["text"], F.lit(""))).alias("words"))
    items = stage(items.where(F.col("item_id").isNotNull() & (F.size("words") >= max(1, least_words))).distinct(), "items")
    lengths = [r.n for r in items.select(F.least(F.size("words"), F.lit(OVERLAP)).alias("n")).distinct().collect()]
    # Only masks that some item uses; the first one stands in if there is no item.
    masks = [m for m in MASKS if any(m[1] <= n <= (m[2] or n) for n in lengths)] or [MASKS[0]]
    texts = id_and_text(docs, id_col, text_col).where("doc_id is not null")
    rows = texts.select("doc_id", words(F.col("text")).alias("words"))
    # Items that share a seed all count; the seed is stored once with the places that have it.
    seeds = stage(
        _seeded(items.withColumn("length", F.size("words")), ["item_id", "length"], masks, True)
        .groupBy("seed")
        .agg(F.collect_set(F.struct("item_id", "length", F.col("at").alias("item_at"))).alias("places")),
        "seeds",
    )
    hits = (
        _seeded(rows, ["doc_id"], masks, False)
        .join(broadcast_if_small(seeds, BROADCAST_SEEDS), "seed")
        .select("doc_id", "at", F.explode("places").alias("place"))
        .select("doc_id", "place.item_id", "place.length", (F.col("at") - F.col("place.item_at")).alias("shift"))
        .distinct()
    )
    # Grouped by document, so that its words are read once; their number is bounded by its length.
    hits = stage(hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "length", "shift")).alias("hits")), "hits")
    # Of a document's words, a hit takes only those beside the item's.
    outside = F.least(F.col("hit.shift"), F.lit(0))
    placed = (
        texts.join(broadcast_if_small(hits, BROADCAST_HITS), "doc_id")
        .select("doc_id", words(F.col("text")).alias("words"), "hits")
        .select("doc_id", F.explode(F.transform("hits", lambda h: F.struct(
            h["item_id"].alias("item_id"), h["shift"].alias("shift"),
            F.slice("words", F.greatest(h["shift"], F.lit(0)) + 1, h["length"] + F.least(h["shift"], F.lit(0))).alias("words"),
        ))).alias("hit"))
        .select("doc_id", "hit.item_id", "hit.shift", outside.alias("outside"), "hit.words")
    )
    lined_up = placed.join(items.select("item_id", F.col("words").alias("item")), "item_id").select(
        "doc_id",
        "item_id",
        "shift",
        F.least(F.lit(overlap), F.size("item")).alias("window"),
        F.transform(
            "item", lambda w, i: F.when((i + F.col("outside") >= 0) & (F.get("words", i + F.col("outside")) == w), F.lit(1)).otherwise(F.lit(0))
        ).alias("equal"),
    )
    matched, start = _best_window(F.col("equal"), F.col("window"))
    best = lined_up.select("doc_id", "item_id", "window", matched.alias("matched"), (start + F.col("shift")).alias("word_at"))
    enough = F.when(F.col("window") < CHANGEABLE, F.col("window")).otherwise(F.lit(similarity) * F.col("window"))
    return (
        best.where(F.col("matched") >= enough)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("matched", "window", (-F.col("word_at")).alias("before"))).alias("best"))
        .select("doc_id", "item_id", "best.matched", "best.window", (-F.col("best.before")).alias("word_at"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that overlap with no benchmark item, all columns unchanged.

    Every row is judged by its own text, also where ids repeat or are null.
    """
    rows = docs.select(row_name(docs, id_col, text_col).alias("doc_id"), docs[text_col].alias("text"))
    found = contaminated(rows, benchmark, **options).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, row_name(docs, id_col, text_col) == found["found_id"], "left_anti")
