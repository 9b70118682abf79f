"""A Bloom filter of the hashes that occur more than once, built and used by Spark tasks.

Each hash sets a few bits of one block of the filter. A block has two layers: bits set once
and bits set again. Layers merge by ``again |= once & other``, so after all rows are merged
every bit of a repeated hash is set in the second layer. A hash with an unset bit there is
certainly unique; a set one is only possibly repeated.

The filter has 16 bits a row but at most ``MAX_BITS``, 64 MB, which bounds what is broadcast.
With more rows than that serves, it lets more unique rows through; it never loses a repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 29
BLOCK_BITS = 1 << 16
PROBES = 4


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block number, and the PROBES bit positions inside the block, of each hash."""
    h = hashes.astype(np.int64).view(np.uint64)
    mixed = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    block = (mixed >> np.uint64(40)) % np.uint64(blocks)
    probes = [(h >> np.uint64(16 * i)) & np.uint64(BLOCK_BITS - 1) for i in range(PROBES)]
    return block.astype(np.int64), np.stack(probes, axis=1).astype(np.int64)


def _layers(hashes: np.ndarray, blocks: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The two layers of each block that the hashes touch."""
    block, probes = _bits(hashes, blocks)
    order = np.argsort(block, kind="stable")
    block, probes = block[order], probes[order]
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    for lo, hi in zip(starts, np.r_[starts[1:], block.size], strict=True):
        # A hash whose probes coincide must not count as two hashes.
        p = np.sort(probes[lo:hi], axis=1)
        fresh = np.c_[np.ones(len(p), bool), p[:, 1:] != p[:, :-1]]
        counts = np.bincount(p[fresh], minlength=BLOCK_BITS)
        yield int(block[lo]), np.packbits(counts > 0), np.packbits(counts > 1)


def _merge(blocks: dict, block: int, once: np.ndarray, again: np.ndarray) -> None:
    if block in blocks:
        had_once, had_again = blocks[block]
        blocks[block] = (had_once | once, had_again | again | (had_once & once))
    else:
        blocks[block] = (once, again)


def _table(blocks: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array(list(blocks), pa.int32()),
            pa.array([once.tobytes() for once, _ in blocks.values()], pa.binary()),
            pa.array([again.tobytes() for _, again in blocks.values()], pa.binary()),
        ],
        names=["block", "once", "again"],
    )


def possibly_repeated(hashes: DataFrame, rows: int) -> Callable[[Column], Column]:
    """A function of a bigint column: False only where the hash occurs once in ``hashes``.

    ``hashes`` has one bigint column without nulls, ``rows`` is its number of rows.
    """
    spark = hashes.sparkSession
    bits = BLOCK_BITS
    while bits < min(16 * rows, MAX_BITS):
        bits *= 2
    n_blocks = bits // BLOCK_BITS
    schema = "block int, once binary, again binary"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict = {}
        for batch in batches:
            for found in _layers(batch.column(0).to_numpy(), n_blocks):
                _merge(blocks, *found)
        if blocks:
            yield _table(blocks)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict = {}
        for batch in batches:
            for block, once, again in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                _merge(blocks, block, np.frombuffer(once, np.uint8), np.frombuffer(again, np.uint8))
        if blocks:
            yield _table(blocks)

    merged = hashes.mapInArrow(build, schema).repartition("block").mapInArrow(merge, schema)
    again = np.zeros((n_blocks, BLOCK_BITS // 8), np.uint8)
    for row in merged.select("block", "again").collect():
        again[row.block] = np.frombuffer(row.again, np.uint8)
    shared = spark.sparkContext.broadcast(again)

    @F.pandas_udf("boolean")
    def test(h: pd.Series) -> pd.Series:
        return _test(h, shared.value)

    return test


def _test(h: pd.Series, again: np.ndarray) -> pd.Series:
    block, probes = _bits(h.to_numpy(), len(again))
    found = np.ones(len(h), bool)
    for i in range(PROBES):
        p = probes[:, i]
        found &= (again[block, p >> 3] >> (7 - (p & 7)).astype(np.uint8)) & 1 == 1
    return pd.Series(found)


def hash_column(digest: Column) -> Column:
    return F.xxhash64(digest)
