"""Tumbling event-time windows with watermark-based lateness.

Windows are epoch-aligned and half-open, labelled by their end. A row whose window has already
closed when it arrives (``end - 1 ms <= watermark``) is late and ignored, exactly as a streaming
window operator with bounded disorder would do; everything else is aggregated with Spark's
partial (map-side) aggregation, so hot sensors cost no more than cold ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running
from eventide.session import shared_dir
from eventide.operators.watermark import (
    window_closed,
    window_end_ms,
    with_watermark_before,
)


def classify_windows(
    df: DataFrame,
    size_ms: int,
    *,
    ts_ms: str = "ts_ms",
    order: str = "seq",
    delay_ms: int = 5_000,
    rows_per_block: int | None = None,
    rows_hint: int | None = None,
) -> DataFrame:
    """Add ``wm_ms``, ``end_ms`` and ``closed`` (the row's window had closed before it arrived).

    Rows repeating an ``order`` value are copies and kept once.
    """
    out = with_watermark_before(
        df, ts_ms=ts_ms, order=order, delay_ms=delay_ms, rows_per_block=rows_per_block, rows_hint=rows_hint
    )
    out = out.withColumn("end_ms", window_end_ms(ts_ms, size_ms))
    return out.withColumn("closed", window_closed(F.col("end_ms"), F.col("wm_ms")))


def window_aggregate(
    df: DataFrame,
    keys: list[str],
    size_ms: int,
    aggs: list[Column],
    *,
    ts_ms: str = "ts_ms",
    order: str = "seq",
    delay_ms: int = 5_000,
    rows_per_block: int | None = None,
) -> DataFrame:
    """One row per key and window with an on-time row: ``keys``, ``window_end``, ``aggs``."""
    rows = classify_windows(
        df, size_ms, ts_ms=ts_ms, order=order, delay_ms=delay_ms, rows_per_block=rows_per_block
    ).where(~F.col("closed"))
    return (
        rows.groupBy(*keys, "end_ms")
        .agg(*aggs)
        .withColumn("window_end", F.timestamp_millis("end_ms"))
        .drop("end_ms")
    )


def window_counts_with_updates(
    df: DataFrame,
    keys: list[str],
    size_ms: int,
    lateness_ms: int,
    *,
    ts_ms: str = "ts_ms",
    order: str = "seq",
    delay_ms: int = 5_000,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Window counts as a stream emits them with allowed lateness.

    When a window closes it emits its count of on-time rows as ``first``; each late row still
    within ``lateness_ms`` of the window's close then emits the new count, as ``update`` once
    the window has emitted before. Rows beyond the lateness are dropped. The watermark never
    falls, so on-time rows of a window all precede its late rows and the k-th accepted late
    row's count is ``on_time + k``.
    """
    rows = classify_windows(
        df, size_ms, ts_ms=ts_ms, order=order, delay_ms=delay_ms, rows_per_block=rows_per_block
    )
    accepted_late = F.col("closed") & (
        (F.col("end_ms") - F.lit(1) + F.lit(lateness_ms)) > F.col("wm_ms")
    )
    per_window = rows.groupBy(*keys, "end_ms").agg(
        F.count(F.when(~F.col("closed"), 1)).alias("on_time"),
        F.count(F.when(accepted_late, 1)).alias("late"),
    ).where((F.col("on_time") + F.col("late")) > 0)
    emissions = per_window.withColumn(
        "k",
        F.explode(
            F.sequence(
                F.when(F.col("on_time") > 0, F.lit(0)).otherwise(F.lit(1)), F.col("late")
            )
        ),
    )
    return emissions.select(
        *keys,
        F.timestamp_millis("end_ms").alias("window_end"),
        (F.col("on_time") + F.col("k")).alias("cnt"),
        F.when((F.col("k") == 0) | ((F.col("on_time") == 0) & (F.col("k") == 1)), F.lit("first"))
        .otherwise(F.lit("update"))
        .alias("kind"),
    )


def early_window_counts(
    df: DataFrame,
    keys: list[str],
    size_ms: int,
    *,
    every_ms: int = 1_000,
    ts_ms: str = "ts_ms",
    order: str = "seq",
    delay_ms: int = 5_000,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Cumulative window counts fired early, each time the watermark crosses ``every_ms``.

    Firing happens when a message arrives whose watermark lies in a later ``every_ms`` slot than
    the previous message's; each window that holds rows and is still open then emits the number
    of its rows that arrived before that message, with ``eval_time`` the watermark. When the
    watermark reaches the window's end the window emits its final count (``final`` true), with
    ``eval_time`` the closing watermark, or NULL when only the end of the input closes it.
    Returns ``keys``, ``window_end``, ``eval_time``, ``readings``, ``final``.
    """
    n = df.count()
    rows = classify_windows(
        df, size_ms, ts_ms=ts_ms, order=order, delay_ms=delay_ms, rows_per_block=rows_per_block, rows_hint=n
    )
    # Five consumers read the classified rows; a reliable checkpoint in the shared folder computes
    # them once and cuts the lineage.
    shared_dir(df.sparkSession)
    rows = rows.checkpoint(eager=True)
    # The watermark never falls along the order, so the message that moves it into a new slot
    # is the earliest message whose watermark lies in that slot: a grouped minimum, no scan.
    slot = F.floor(F.col("wm_ms") / F.lit(every_ms))
    ticks = (
        rows.where(F.col("wm_ms").isNotNull())
        .groupBy(slot.alias("_slot"))
        .agg(F.min(F.struct(F.col(order).alias("s"), F.col("wm_ms").alias("w"))).alias("_t"))
        .select("_slot", F.col("_t.s").alias("_tick_seq"), F.col("_t.w").alias("_tick_wm"))
    )

    accepted = rows.where(~F.col("closed"))
    windows = accepted.groupBy(*keys, "end_ms").agg(
        F.min(F.struct(F.col(order), F.col("wm_ms"))).alias("_open"), F.count(F.lit(1)).alias("_total")
    )
    low = F.coalesce(
        F.floor(F.col("_open.wm_ms") / F.lit(every_ms)),
        F.floor((F.col("end_ms") - F.lit(size_ms + delay_ms)) / F.lit(every_ms)) - F.lit(1),
    )
    high = F.floor((F.col("end_ms") - F.lit(2)) / F.lit(every_ms))
    live = windows.where(high > low).select(
        *keys, "end_ms", F.col(f"_open.{order}").alias("_open_seq"),
        F.explode(F.sequence((low + F.lit(1)).cast("long"), high.cast("long"))).alias("_slot"),
    )
    fired = live.join(ticks, "_slot").where(
        (F.col("_tick_seq") > F.col("_open_seq")) & (F.col("_tick_wm") < F.col("end_ms") - F.lit(1))
    )
    marks = fired.select(
        *keys, "end_ms", F.col("_tick_seq").alias("_o"), F.lit(0).alias("_tag"), F.col("_tick_wm"),
        F.lit(0).cast("long").alias("_one"),
    ).unionByName(
        accepted.select(
            *keys, "end_ms", F.col(order).alias("_o"), F.lit(1).alias("_tag"),
            F.lit(None).cast("long").alias("_tick_wm"), F.lit(1).cast("long").alias("_one"),
        )
    )
    counted = running(marks, [*keys, "end_ms"], ["_o", "_tag"], [Running("_n", "sum", F.col("_one"))],
                      rows_per_block=rows_per_block)
    early = counted.where(F.col("_tag") == 0).select(
        *keys, "end_ms", F.timestamp_millis("_tick_wm").alias("eval_time"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("readings"), F.lit(False).alias("final"),
    )

    # The closing watermark: the first message whose watermark reaches end - 1 ms. Window ends
    # are whole slots, so that message either has a watermark of exactly end - 1 ms (an equi-join)
    # or is the first message of a later slot, i.e. a tick. Ticks and distinct window ends are
    # bounded by the time span, not the row count, so the scan over them is small: sorted by value
    # (descending, ticks first on ties), each end takes the earliest tick at or above it.
    ends = windows.select("end_ms").distinct()
    tick_struct = F.struct(F.col("_tick_seq").alias(order), F.col("_tick_wm").alias("wm_ms"))
    marks_close = ticks.select(
        (-F.col("_tick_wm")).alias("_v"), F.lit(0).alias("_tag"), tick_struct.alias("_m"),
        F.lit(None).cast("long").alias("end_ms"),
    ).unionByName(
        ends.select(
            (-(F.col("end_ms") - F.lit(1))).alias("_v"), F.lit(1).alias("_tag"),
            F.lit(None).cast(f"struct<{order}:bigint,wm_ms:bigint>").alias("_m"), "end_ms",
        )
    )
    by_tick = running(marks_close, [], ["_v", "_tag"], [Running("_first", "min", F.col("_m"), include_current=False)],
                      rows_per_block=rows_per_block).where(F.col("_tag") == 1).select("end_ms", "_first")
    targets = ends.select((F.col("end_ms") - F.lit(1)).alias("_target"))
    exact = (
        rows.select(order, "wm_ms")
        .join(targets, F.col("wm_ms") == F.col("_target"))
        .groupBy((F.col("_target") + F.lit(1)).alias("end_ms"))
        .agg(F.min(F.struct(F.col(order), F.col("wm_ms"))).alias("_exact"))
    )
    closing = by_tick.join(exact, "end_ms", "full").select(
        "end_ms", F.least(F.col("_first"), F.col("_exact")).getField("wm_ms").alias("_close_wm")
    )
    final = windows.join(closing, "end_ms", "left").select(
        *keys, "end_ms", F.timestamp_millis("_close_wm").alias("eval_time"),
        F.col("_total").alias("readings"), F.lit(True).alias("final"),
    )
    out = early.unionByName(final)
    return out.select(*keys, F.timestamp_millis("end_ms").alias("window_end"), "eval_time", "readings", "final")
