"""Interval operators: merging overlapping intervals per key, and an interval semi-join.

Both are ordered scans per key (``eventide.operators.scan.running``), so a key with many
intervals or many probe rows is split across tasks, and no pair of rows is ever enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running


def merge_intervals(
    df: DataFrame,
    keys: list[str],
    start: str,
    end: str,
    *,
    tie: str,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Maximal unions of half-open ``[start, end)`` intervals per key; touching ones merge.

    ``start``/``end`` are integers (e.g. epoch microseconds); ``tie`` orders equal starts and
    identifies copies, which are counted once. Returns ``keys``, ``start``, ``end`` and
    ``members`` (intervals merged into each).
    """
    order = [start, tie]
    n = df.count()
    reach = running(
        df, keys, order, [Running("_reach", "max", F.col(end), include_current=False)],
        dedup_on_order=True, rows_per_block=rows_per_block, rows_hint=n,
    )
    opens = F.col("_reach").isNull() | (F.col(start) > F.col("_reach"))
    flagged = reach.withColumn("_opens", opens.cast("long"))
    grouped = running(
        flagged, keys, order, [Running("_group", "sum", F.col("_opens"))], rows_per_block=rows_per_block, rows_hint=n
    )
    return grouped.groupBy(*keys, "_group").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.count(F.lit(1)).alias("members")
    ).drop("_group")


def within_intervals(
    probes: DataFrame,
    intervals: DataFrame,
    keys: list[str],
    at: str,
    start: str,
    end: str,
    *,
    tie: str,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Probe rows whose ``at`` lies in one of their key's disjoint ``[start, end)`` intervals.

    ``intervals`` must already be merged (disjoint per key); then the latest interval opening
    at or before ``at`` is the only candidate, found by an as-of scan. ``tie`` (non-NULL)
    identifies probe copies, which are kept once.
    """
    probe_cols = probes.columns
    p = probes.select(
        *probe_cols,
        F.col(at).alias("_t"),
        F.lit(1).alias("_tag"),
        F.col(tie).alias("_tie"),
        F.lit(None).cast("long").alias("_close"),
    )
    i = intervals.select(
        *[F.col(k) for k in keys],
        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols if c not in keys],
        F.col(start).alias("_t"),
        F.lit(0).alias("_tag"),
        F.lit(-1).cast(probes.schema[tie].dataType).alias("_tie"),
        F.col(end).alias("_close"),
    )
    both = p.unionByName(i)
    scanned = running(
        both, keys, ["_t", "_tag", "_tie"], [Running("_open_until", "last", F.col("_close"))],
        dedup_on_order=True, rows_per_block=rows_per_block,
    )
    return scanned.where((F.col("_tag") == 1) & (F.col("_t") < F.col("_open_until"))).select(*probe_cols)
