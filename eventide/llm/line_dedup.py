"""Removes lines that repeat an earlier line of the corpus, exactly or but for one character.

Two lines within one edit have a common variant: the same string is left of both when one
character at most is deleted from each. All variants are emitted as hashed keys, equal keys
join, and the edit distance of the lines that meet is verified. The earliest line stays.

Since one edit leaves half of a line unchanged, only lines that share a half with a different
line emit variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import broadcast_if_small, id_and_text, slices, stage, with_text

#: In shorter lines one edit changes over a fifth of the text, so they are compared exactly.
LEAST_CHARS = 5
#: Lines with a half in common that are broadcast at most to fetch their texts.
BROADCAST_LINES = 1_000_000
_P = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)

# Kinds of variants. Lines that lack the same character position differ by a substitution;
# a line less one character equals another whole line where one character was inserted.
_REPLACED, _SHORTENED, _WHOLE = 0, 1, 2


def _halves(line: Column) -> Column:
    """Hashes of the halves that a line may share with one of equal length or one character more or less."""
    n = F.length(line)
    keys = []
    for less in (0, 1):
        m = n - less
        h = F.floor(m / 2).cast("int")
        keys.append(F.xxhash64(F.lit(0), m, F.left(line, h)))
        keys.append(F.xxhash64(F.lit(1), m, F.right(line, m - h)))
    return F.array(*keys)


def deletion_variants(line: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed variants of a line and their kinds."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes = (codes + np.uint64(1)) * _MIX
    codes ^= codes >> np.uint64(32)
    powers = np.full(codes.size + 1, _P)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    terms = codes * powers[:-1]
    before = np.r_[np.uint64(0), np.cumsum(terms, dtype=np.uint64)]
    # Without character i, those after it move one place down; their sum is compared one power up.
    after = before[-1] - before[1:]
    left = before[:-1] * _P + after
    whole = before[-1:] * _P
    place = np.arange(1, codes.size + 1, dtype=np.uint64)
    replaced = (left ^ (left >> np.uint64(29))) * _MIX + place * _P + np.uint64(codes.size)
    shortened = np.unique(left)
    keys = np.r_[replaced, shortened, whole]
    kinds = np.repeat([_REPLACED, _SHORTENED, _WHOLE], [replaced.size, shortened.size, 1])
    return keys, kinds


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 256):
        found = [deletion_variants(line) for line in batch.column(1).to_pylist()]
        owner = pa.array(np.repeat(np.arange(len(found)), [k.size for k, _ in found]))
        keys = np.concatenate([k for k, _ in found]).view(np.int64)
        kinds = np.concatenate([k for _, k in found])
        yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), pa.array(keys), pa.array(kinds, pa.int32())], names=["first", "variant", "kind"])


def _near_lines(lines: DataFrame, distinct: DataFrame, least_chars: int) -> DataFrame:
    """``key`` of every distinct line for which an earlier line within one edit exists."""
    halves = distinct.where(F.col("chars") >= least_chars).select("key", "first", F.explode("halves").alias("half"))
    common = stage(
        halves.groupBy("half").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high").select("half"), "halves"
    )
    alike = stage(halves.join(broadcast_if_small(common, BROADCAST_LINES), "half", "left_semi").select("first").distinct(), "alike")
    place = F.struct("doc_id", "digest", "at")
    texts = stage(
        lines.select(place.alias("first"), "line", "key").join(broadcast_if_small(alike, BROADCAST_LINES), "first").dropDuplicates(["first"]), "lines"
    )
    # Places are compared as a whole, so that the earliest line of a group is its smallest place.
    variants = stage(texts.select("first", "line").mapInArrow(_variants, f"first {texts.schema['first'].dataType.simpleString()}, variant bigint, kind int"), "variants")
    earliest = [F.min(F.when(F.col("kind") == k, F.col("first"))).alias(name) for k, name in ((_REPLACED, "replaced"), (_SHORTENED, "shortened"), (_WHOLE, "whole"))]
    groups = stage(variants.groupBy("variant").agg(*earliest, F.count("*").alias("n")).where("n > 1").drop("n"), "groups")
    partner = F.when(F.col("kind") == _REPLACED, F.col("replaced")).when(F.col("kind") == _WHOLE, F.col("shortened")).otherwise(F.col("whole"))
    pairs = variants.join(groups, "variant").select("first", partner.alias("earlier")).where("earlier < first").distinct()
    return (
        pairs.join(texts, "first")
        .join(texts.select(F.col("first").alias("earlier"), F.col("line").alias("other")), "earlier")
        .where(F.levenshtein("line", "other", 1) >= 0)
        .select("key")
        .distinct()
    )


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` and ``n_dropped`` for every row.

    Lines end at a line feed. A line is dropped if an equal line stands earlier, or if any
    earlier line differs from it by one inserted, deleted or replaced character and both have
    ``least_chars`` characters; that earlier line may be dropped itself. Earlier means a smaller
    ``doc_id`` (null first), then an earlier line. Blank lines always stay. A null text counts
    as empty, and rows that repeat both id and text count as one document.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("digest", F.xxhash64("text"))
    lines = (
        texts.select("doc_id", "digest", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.col("line").rlike(r"\S"))
        .withColumn("key", F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")))
    )
    place = F.struct("doc_id", "digest", "at")
    distinct = stage(
        lines.select("key", place.alias("place"), F.length("line").alias("chars"), _halves(F.col("line")).alias("halves"))
        .groupBy("key")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"), F.min("chars").alias("chars"), F.min("halves").alias("halves")),
        "distinct",
    )
    near = stage(_near_lines(lines, distinct, least_chars).select("key", F.lit(True).alias("near")), "near")
    # Only lines that occur twice or have an earlier neighbour can go.
    known = stage(distinct.join(near, "key", "left").where("n > 1 or near").select("key", "first", F.coalesce("near", F.lit(False)).alias("near")), "known")
    gone = lines.select("key", "doc_id", "digest", "at").join(known, "key").where(F.col("near") | (place != F.col("first")))
    dropped = gone.groupBy("doc_id", "digest").agg(F.collect_set("at").alias("gone"))
    split = with_text(texts, dropped, "left").withColumn("lines", F.split("text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    return split.select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
