"""Event time, watermarks and lateness as columns.

A streaming engine samples its watermark on a wall-clock timer, so which rows come out late
varies from run to run. These operators fix it by arrival order instead: the watermark seen by
a row is the largest event time among all rows that arrived before it (smaller ``seq``), minus
the disorder bound. It is NULL for the first row, never decreases along ``seq``, and makes every
late-data decision reproducible in batch and in replays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running


def event_time(ts_ms: str | Column = "ts_ms") -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    col = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.timestamp_millis(col)


def with_watermark_before(
    df: DataFrame,
    *,
    ts_ms: str = "ts_ms",
    order: str = "seq",
    delay_ms: int = 5_000,
    marker: Column | None = None,
    name: str = "wm_ms",
    dedup_on_order: bool = True,
    rows_per_block: int | None = None,
    rows_hint: int | None = None,
) -> DataFrame:
    """Add ``name``: max event time (ms) over earlier rows, minus ``delay_ms``.

    With ``marker`` only rows where it holds advance the watermark (punctuated watermarks).
    Rows repeating an ``order`` value are copies and kept once.
    """
    advance = F.col(ts_ms) if marker is None else F.when(marker, F.col(ts_ms))
    out = running(
        df,
        [],
        order,
        [Running("_max_before", "max", advance, include_current=False)],
        dedup_on_order=dedup_on_order,
        rows_per_block=rows_per_block,
        rows_hint=rows_hint,
    )
    return out.withColumn(name, F.col("_max_before") - F.lit(delay_ms)).drop("_max_before")


def window_end_ms(ts_ms: str | Column, size_ms: int) -> Column:
    """End (exclusive) of the epoch-aligned tumbling window holding ``ts_ms``."""
    col = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return col - F.pmod(col, F.lit(size_ms)) + F.lit(size_ms)


def window_closed(end_ms: Column, wm_ms: Column) -> Column:
    """A window is closed for a row once ``end - 1 ms`` is at or below its watermark."""
    return F.coalesce((end_ms - F.lit(1)) <= wm_ms, F.lit(False))


def is_late(ts_ms: Column, wm_ms: Column) -> Column:
    """A row is late when its event time is strictly below its watermark."""
    return F.coalesce(ts_ms < wm_ms, F.lit(False))
