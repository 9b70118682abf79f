"""Near-duplicate documents by SimHash.

Fingerprints within ``distance`` bits are linked. The 64 bits are cut into so few segments
that in one of them two linked fingerprints differ by at most one bit. Every fingerprint is
filed under each segment with each single bit of it masked, so linked fingerprints meet under
an equal key; the whole fingerprints are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import id_and_text, row_name, stage, utf8
from eventide.llm.components import connected_components

BITS = 64
#: Members of one key that one task compares; keys with more are cut into blocks of this size.
BUCKET_ROWS = 50_000
_HASH = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes, words: int = 4) -> int:
    """The SimHash of a text's word shingles, repeats included, as an unsigned integer.

    Letters A to Z are lower-cased and words are split at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate(len(t) + 1 for t in tokens))
    starts = [0, *ends]
    shingles = max(1, len(tokens) - words + 1)
    last = ends[min(words, len(tokens)) - 1 :]
    hashes = np.fromiter((_HASH(joined[a : b - 1]) for a, b in zip(starts, last, strict=False)), np.uint64, shingles)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, shingles, 1 << 16):
        octets = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int) -> Column:
    """``fingerprint`` of a text column, as bigint with the same bits."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return simhash(utf8(text))


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    count = max(2, distance // 2 + 1)
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _masked(value: Column, segment: int, width: int, bit: int) -> Column:
    """A key made of the segment, the masked bit, and the value without that bit."""
    clear = ((1 << width) - 1) & ~(1 << bit)
    return F.lit((segment * BITS + bit) << 32).bitwiseOR(value.bitwiseAND(F.lit(clear).cast("long")))


def _crowded(fingerprints: DataFrame, distance: int, bucket_rows: int) -> DataFrame:
    """Keys that may have more than ``bucket_rows`` members, and how many blocks they need.

    The members of a key have one of two segment values, so only keys of values with over half
    as many fingerprints can be crowded, and twice the larger count bounds the key's.
    """
    parts = []
    for s, (first, width) in enumerate(_segments(distance)):
        value = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
        large = fingerprints.groupBy(value.alias("value")).count().where(F.col("count") > bucket_rows // 2)
        keys = F.explode(F.array(*[_masked(F.col("value"), s, width, b) for b in range(width)]))
        parts.append(large.select(keys.alias("key"), "count"))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("key").agg(F.ceil(2 * F.max("count") / bucket_rows).cast("int").alias("blocks"))


def _link_small(key: np.ndarray, value: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """All links inside small buckets of sorted keys, comparing each row with the next ones."""
    left, right = [], []
    at, step = np.arange(key.size - 1), 1
    while at.size:
        at = at[at + step < key.size]
        at = at[key[at] == key[at + step]]
        near = at[np.bitwise_count(value[at] ^ value[at + step]) <= distance]
        left.append(value[near])
        right.append(value[near + step])
        step += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (value[:0], value[:0])


def _link_large(value: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all links of a bucket would, one each at most.

    Each fingerprint takes the ones not yet reached within the distance; those then search in
    turn. Near copies are reached at once, so a bucket full of them needs few comparisons.
    """
    left, right = [], []
    rest = np.unique(value)
    while rest.size > 1:
        queue, rest = [rest[:1]], rest[1:]
        while queue and rest.size:
            for centre in queue.pop():
                near = np.bitwise_count(rest ^ centre) <= distance
                if near.any():
                    found = rest[near]
                    left.append(np.full(found.size, centre))
                    right.append(found)
                    queue.append(found)
                    rest = rest[~near]
                    if not rest.size:
                        break
    return (np.concatenate(left), np.concatenate(right)) if left else (value[:0], value[:0])


def _links(distance: int, small: int = 64):
    """Links from rows (bucket, fingerprint) that are sorted by bucket."""

    def linked(key: np.ndarray, value: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, key.size])
        few = np.repeat(sizes <= small, sizes)
        pairs = [_link_small(key[few], value[few], distance)]
        pairs += [_link_large(value[a : a + n], distance) for a, n in zip(starts, sizes, strict=True) if n > small]
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs, strict=True))
        if a.size:
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[np.ndarray] = []
        values: list[np.ndarray] = []
        for batch in batches:
            key, value = (c.to_numpy() for c in batch.columns)
            value = value.view(np.uint64)
            cut = int(np.searchsorted(key, key[-1])) if key.size else 0
            if key.size and keys and keys[-1][-1] != key[0]:
                yield from linked(np.concatenate(keys), np.concatenate(values))
                keys, values = [], []
            if cut:
                yield from linked(np.concatenate([*keys, key[:cut]]), np.concatenate([*values, value[:cut]]))
                keys, values = [], []
            if key.size:
                keys.append(key[cut:])
                values.append(value[cut:])
        if keys:
            yield from linked(np.concatenate(keys), np.concatenate(values))

    return run


def near_links(fingerprints: DataFrame, distance: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Pairs ``a``, ``b`` that connect the distinct fingerprints within ``distance`` bits.

    The pairs have the same connected components as all links have; a crowded bucket gives one
    pair a member at most. ``fingerprints`` has the column ``fingerprint`` without repeats.
    """
    value = F.col("fingerprint")
    keys = [
        _masked(F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1).cast("long")), s, width, b)
        for s, (first, width) in enumerate(_segments(distance))
        for b in range(width)
    ]
    crowded = stage(_crowded(fingerprints, distance, bucket_rows), "crowded")
    # The members of a crowded key are dealt to blocks; each pair of blocks is a bucket.
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.xxhash64("key", F.least(x, block), F.greatest(x, block))
    )
    buckets = (
        fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
        .join(crowded, "key", "left")
        .select(F.explode(F.when(F.col("blocks").isNull(), F.array("key")).otherwise(pairs)).alias("bucket"), "fingerprint")
    )
    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_links(distance), "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for every row of ``docs``.

    A component holds all documents that can be reached over links; its id is its smallest
    document id. A null text counts as empty, and texts without words are linked with each
    other. Rows that repeat an id are links of one another through their fingerprints alone; a
    null id is never a component's id unless all its ids are null.
    """
    rows = stage(
        id_and_text(docs, id_col, text_col).select("doc_id", fingerprint_column(F.col("text"), words).alias("fingerprint")),
        "fingerprints",
    )
    distinct = stage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(near_links(distinct, distance))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = stage(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "smallest")
    named = stage(grouped.join(smallest, "root").select("fingerprint", "component_id"), "named")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    A null id counts as the largest. Rows that repeat both id and text are one document.
    """
    rows = docs.select(row_name(docs, id_col, text_col).alias("doc_id"), docs[text_col].alias("text"))
    extra = near_duplicates(rows, words, distance).where("doc_id <> component_id").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(extra, row_name(docs, id_col, text_col) == extra["gone"], "left_anti")
