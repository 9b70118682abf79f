"""Ordered running aggregates that stay parallel whatever the key skew.

A running aggregate ("the largest event time seen before this row", "the previous reading
of this sensor", "orders of this user so far") is a prefix scan over an order column. Written
as ``Window.partitionBy(key).orderBy(order)`` it puts every row of a key into one task, and a
global order (no key) puts the whole table into one task.

``running`` cuts the order column into contiguous blocks of bounded size (split points come
from ``approxQuantile``), scans every ``(key, block)`` group in its own window, summarises each
group into one row, runs the prefix over that small summary and joins the carried-in value back.
Every task then holds at most about ``rows_per_block`` rows of one key, so a key that holds a
third of all rows still spreads over many tasks. Only keys with more than half a block of rows
are split (their list is bounded by the number of blocks and is broadcast); the others keep one
group each and need no summary. Inputs that fit one block skip all of this.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows one window task may hold; above this the order column is cut into blocks.
DEFAULT_ROWS_PER_BLOCK = 4_000_000
# A scan without keys has one task per block, so its blocks are smaller until there are this many.
GLOBAL_BLOCKS, MIN_ROWS_PER_BLOCK = 200, 500_000
# Upper bound on the number of blocks, which bounds the per-key summary and the split list.
MAX_BLOCKS = 100_000
# Up to this many blocks the summary, at most two keys per block in each block, is broadcast.
BROADCAST_BLOCKS = 1_000

_BLOCK = "_blk"
KINDS = ("max", "min", "sum", "last", "first")


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    kind: ``max``/``min``/``sum`` of ``expr``; ``last`` is the latest non-NULL ``expr``;
    ``first`` is ``expr`` of the earliest row (NULL kept). ``include_current`` chooses between
    "up to and including this row" and "strictly before this row".
    """

    name: str
    kind: str
    expr: Column
    include_current: bool = True

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")


def block_column(
    df: DataFrame, order: str, rows_per_block: int | None = None, rows_hint: int | None = None
) -> tuple[DataFrame, bool, int]:
    """Add ``_blk``, a block id that is non-decreasing in ``order`` and bounds rows per block.

    Counting the input decides whether one block is enough; otherwise approximate quantiles of
    ``order`` give at most ``MAX_BLOCKS`` split points, applied by a JVM-side binary search
    (``Bucketizer``). Equal order values always share a block. Returns the frame, whether it has
    more than one block, and the rows a block holds on average. ``rows_hint``, an upper bound on the rows of ``df`` known to the
    caller, saves the count (which would run the whole lineage of ``df`` once more).
    """
    rows_per_block = rows_per_block or DEFAULT_ROWS_PER_BLOCK
    n = rows_hint if rows_hint is not None else df.select(order).count()
    if n <= rows_per_block:
        return df.withColumn(_BLOCK, F.lit(0)), False, n
    blocks = min(MAX_BLOCKS, math.ceil(n / rows_per_block))
    probs = [i / blocks for i in range(1, blocks)]
    splits = df.approxQuantile(order, probs, 0.25 / blocks)
    splits = sorted(set(float(s) for s in splits if s is not None))
    if not splits:
        return df.withColumn(_BLOCK, F.lit(0)), False, n
    from pyspark.ml.feature import Bucketizer

    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_blk_in", outputCol="_blk_out"
    )
    out = bucketizer.transform(df.withColumn("_blk_in", F.col(order).cast("double")))
    out = out.withColumn(_BLOCK, F.col("_blk_out").cast("int")).drop("_blk_in", "_blk_out")
    return out, True, math.ceil(n / (len(splits) + 1))


def _in_block(spec: Running, window) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, 0 if spec.include_current else -1)
    if spec.kind == "max":
        return F.max(spec.expr).over(frame)
    if spec.kind == "min":
        return F.min(spec.expr).over(frame)
    if spec.kind == "sum":
        return F.sum(spec.expr).over(frame)
    if spec.kind == "last":
        return F.last(spec.expr, ignorenulls=True).over(frame)
    return F.first(F.struct(spec.expr.alias("v"))).over(frame)


def _summary(spec: Running, order_struct: Column) -> Column:
    if spec.kind == "max":
        return F.max(spec.expr)
    if spec.kind == "min":
        return F.min(spec.expr)
    if spec.kind == "sum":
        return F.sum(spec.expr)
    if spec.kind == "last":
        return F.max(F.when(spec.expr.isNotNull(), F.struct(order_struct.alias("o"), spec.expr.alias("v"))))
    return F.min(F.struct(order_struct.alias("o"), spec.expr.alias("v")))


def _carry(spec: Running, col: Column, window) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, -1)
    if spec.kind in ("max", "last"):
        return F.max(col).over(frame)
    if spec.kind == "min" or spec.kind == "first":
        return F.min(col).over(frame)
    return F.sum(col).over(frame)


def _combine(spec: Running, carry: Column | None, local: Column) -> Column:
    if spec.kind == "first":
        local_v = local.getField("v")
        return local_v if carry is None else F.when(carry.isNotNull(), carry.getField("v")).otherwise(local_v)
    if carry is None:
        return local
    if spec.kind == "max":
        return F.greatest(carry, local)
    if spec.kind == "min":
        return F.least(carry, local)
    if spec.kind == "last":
        return F.coalesce(local, carry.getField("v"))
    return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
        F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    )


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str] | str,
    specs: list[Running],
    *,
    rows_per_block: int | None = None,
    dedup_on_order: bool = False,
    rows_hint: int | None = None,
) -> DataFrame:
    """Add one column per ``Running`` spec: the aggregate over the key's rows in ``order``.

    ``order`` is one column or a list (later columns break ties); it must be non-NULL.
    With ``dedup_on_order`` rows that repeat an order value are copies and only one is kept.
    ``rows_hint`` is an optional upper bound on the input rows (see ``block_column``).
    """
    order = [order] if isinstance(order, str) else list(order)
    rows, blocks = cut(df, keys, order[0], rows_per_block=rows_per_block, rows_hint=rows_hint)
    return scan(rows, blocks, keys, order, specs, dedup_on_order=dedup_on_order).drop(_BLOCK)


def cut(
    df: DataFrame, keys: list[str], order: str, *, rows_per_block: int | None = None, rows_hint: int | None = None
) -> tuple[DataFrame, int]:
    """``df`` with the blocks that ``scan`` needs, and their number."""
    n = rows_hint if rows_hint is not None else df.select(order).count()
    if not keys:
        rows_per_block = rows_per_block or min(DEFAULT_ROWS_PER_BLOCK, max(MIN_ROWS_PER_BLOCK, n // GLOBAL_BLOCKS))
    rows, multi_block, block_rows = block_column(df, order, rows_per_block, n)
    if not multi_block:
        return rows, 1
    if keys:
        rows = _split_hot_keys_only(rows, keys, max(1, block_rows // 2))
    return rows, max(2, math.ceil(n / block_rows))


def scan(
    rows: DataFrame, blocks: int, keys: list[str], order: list[str], specs: list[Running], *, dedup_on_order: bool = False
) -> DataFrame:
    """``running`` over rows that ``cut`` has split by the same keys and order.

    The rows keep their blocks, so that further scans of them need no further shuffle.
    """
    multi_block = blocks > 1
    parts = [*keys, _BLOCK]
    window = Window.partitionBy(*parts).orderBy(*order)

    if dedup_on_order:
        prev = F.lag(F.struct(*order)).over(window)
        rows = rows.withColumn("_prev_ord", prev).where(
            F.col("_prev_ord").isNull() | (F.col("_prev_ord") != F.struct(*order))
        ).drop("_prev_ord")

    local_names = {s.name: f"_local_{s.name}" for s in specs}
    out = rows
    for s in specs:
        out = out.withColumn(local_names[s.name], _in_block(s, window))

    carry_cols: dict[str, Column | None] = {s.name: None for s in specs}
    if multi_block:
        order_struct = F.struct(*order) if len(order) > 1 else F.col(order[0])
        summary = rows.where(F.col(_BLOCK) >= 0).groupBy(*parts).agg(
            *[_summary(s, order_struct).alias(f"_sum_{s.name}") for s in specs]
        )
        carry_window = Window.partitionBy(*keys).orderBy(_BLOCK) if keys else Window.orderBy(_BLOCK)
        carry = summary.select(
            *parts,
            *[_carry(s, F.col(f"_sum_{s.name}"), carry_window).alias(f"_carry_{s.name}") for s in specs],
        )
        carry = carry.select(*[F.col(p).alias(f"_c{p}") for p in parts], *[f"_carry_{s.name}" for s in specs])
        if blocks <= BROADCAST_BLOCKS:
            carry = F.broadcast(carry)
        out = out.join(carry, _same_key(parts, [f"_c{p}" for p in parts]), "left").drop(*[f"_c{p}" for p in parts])
        carry_cols = {s.name: F.col(f"_carry_{s.name}") for s in specs}

    for s in specs:
        out = out.withColumn(s.name, _combine(s, carry_cols[s.name], F.col(local_names[s.name])))
    drop = list(local_names.values())
    if multi_block:
        drop += [f"_carry_{s.name}" for s in specs]
    return out.drop(*drop)


def _same_key(left: list[str], right: list[str]) -> Column:
    """Whether rows agree in their keys, nulls included, as the condition of a join with a small table.

    Joined on texts or nullable columns, a broadcast table takes a memory page of 32 MB or more,
    however few rows it has; joined on one number it takes about 1 MB. So rows meet by a hash of
    their keys. The keys themselves are compared as ranges, which Spark doesn't take for join keys.
    """
    same = F.xxhash64(*left) == F.xxhash64(*right)
    for a, b in zip(map(F.col, left), map(F.col, right), strict=True):
        same = same & F.coalesce((a <= b) & (a >= b), a.isNull() & b.isNull())
    return same


def _split_hot_keys_only(rows: DataFrame, keys: list[str], threshold: int) -> DataFrame:
    """Keep block ids only for keys with more than ``threshold`` rows; others get block -1.

    With ``threshold`` half a block, at most twice the number of blocks (itself capped by
    ``MAX_BLOCKS``) keys qualify, so the hot-key list has a fixed bound and is broadcast. Block -1
    marks a key kept whole, which has nothing to carry in.
    """
    hot = (
        rows.groupBy(*keys).count().where(F.col("count") > F.lit(threshold))
        .select(*[F.col(k).alias(f"_hot_{k}") for k in keys], F.lit(True).alias("_hot"))
    )
    joined = rows.join(F.broadcast(hot), _same_key(keys, [f"_hot_{k}" for k in keys]), "left")
    return joined.withColumn(
        _BLOCK, F.when(F.col("_hot"), F.col(_BLOCK)).otherwise(F.lit(-1))
    ).drop("_hot", *[f"_hot_{k}" for k in keys])
