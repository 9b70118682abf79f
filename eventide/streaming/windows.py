"""Exact event-time windows over a stream, emitted once when each window closes.

Spark's native streaming watermark advances once per micro-batch, so which rows count as late
depends on how the input was cut into batches. This operator keeps the arrival-order rule
instead: a row's watermark is the largest event time of all rows that arrived before it minus
the disorder bound, and a row is ignored when its window had closed by then. Each micro-batch
(``foreachBatch``) merges its on-time rows into partial aggregates of the open windows, emits
the windows the new watermark closes, and stores the open windows and the largest event time
under its batch id; a retried batch starts again from the previous batch's state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running
from eventide.operators.watermark import window_end_ms
from eventide.streaming import sinks

_MERGE = {
    "sum": F.sum,
    "count": F.sum,
    "min": F.min,
    "max": F.max,
    "set": lambda c: F.array_distinct(F.flatten(F.collect_list(c))),
}
_PARTIAL = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "set": F.collect_set}


@dataclass(frozen=True)
class Partial:
    """A mergeable partial aggregate: ``kind`` of ``expr`` (sum, count, min, max, or set for
    exact distinct counts of small groups)."""

    name: str
    kind: str
    expr: Column
    dtype: str


class WindowState:
    """Open windows and the largest event time seen, stored per micro-batch id."""

    def __init__(self, spark: SparkSession, path: str, keys: list[tuple[str, str]], partials: list[Partial]):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.partials = partials
        cols = [f"{k} {t}" for k, t in keys] + ["end_ms bigint"] + [f"{p.name} {p.dtype}" for p in partials]
        self.windows_schema = ", ".join(cols)

    def load(self, batch_id: int) -> tuple[DataFrame, int | None]:
        windows = sinks.latest_batch_state(self.spark, f"{self.path}/windows", batch_id, self.windows_schema)
        top = sinks.latest_batch_state(self.spark, f"{self.path}/max", batch_id, "max_ts bigint")
        row = top.agg(F.max("max_ts")).first()
        return windows, (row[0] if row else None)

    def save(self, batch_id: int, windows: DataFrame, max_ts: int | None) -> None:
        sinks.write_batch_state(windows, f"{self.path}/windows", batch_id)
        sinks.write_batch_state(
            self.spark.createDataFrame([(max_ts,)], "max_ts bigint"), f"{self.path}/max", batch_id
        )


def exact_window_batch(
    state: WindowState,
    batch: DataFrame,
    batch_id: int,
    *,
    size_ms: int,
    delay_ms: int,
    ts_ms: str = "ts_ms",
    order: str = "seq",
    dedup: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Process one micro-batch; returns the windows it closes (keys, end_ms, partials), and all windows.

    All windows are persisted, so that storing the open ones and emitting the closed ones merges
    them once; the caller unpersists them. With ``dedup`` rows repeating an ``order`` value are copies and count once."""
    keys = [k for k, _ in state.keys]
    open_windows, prev_max = state.load(batch_id)
    rows = running(batch, [], order, [Running("_before", "max", F.col(ts_ms), include_current=False)], dedup_on_order=dedup)
    prior = F.greatest(F.col("_before"), F.lit(prev_max).cast("long")) if prev_max is not None else F.col("_before")
    rows = rows.withColumn("_wm", prior - F.lit(delay_ms)).withColumn("end_ms", window_end_ms(ts_ms, size_ms))
    accepted = rows.where(F.col("_wm").isNull() | ((F.col("end_ms") - F.lit(1)) > F.col("_wm")))
    fresh = accepted.groupBy(*keys, "end_ms").agg(*[_PARTIAL[p.kind](p.expr).alias(p.name) for p in state.partials])
    merged = open_windows.unionByName(fresh).groupBy(*keys, "end_ms").agg(
        *[_MERGE[p.kind](p.name).alias(p.name) for p in state.partials]
    ).persist()
    batch_max = batch.agg(F.max(ts_ms)).first()[0]
    seen = [v for v in (prev_max, batch_max) if v is not None]
    new_max = max(seen) if seen else None
    if new_max is None:
        state.save(batch_id, merged, None)
        return merged.limit(0), merged
    wm_after = new_max - delay_ms
    closed_cond = (F.col("end_ms") - F.lit(1)) <= F.lit(wm_after)
    closed = merged.where(closed_cond)
    state.save(batch_id, merged.where(~closed_cond), new_max)
    return closed, merged


def exact_window_stream(
    spark: SparkSession,
    rows: DataFrame,
    *,
    keys: list[tuple[str, str]],
    partials: list[Partial],
    size_ms: int,
    delay_ms: int,
    state_path: str,
    checkpoint: str,
    emit: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
    order: str = "seq",
    dedup: bool = True,
):
    """Start the exact windowing query; ``emit(closed_windows, batch_id)`` must be idempotent."""
    state = WindowState(spark, state_path, keys, partials)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Several steps read the batch; without this each would read the source again.
        batch.persist()
        try:
            closed, windows = exact_window_batch(
                state, batch, batch_id, size_ms=size_ms, delay_ms=delay_ms, order=order, dedup=dedup
            )
            try:
                emit(closed, batch_id)
            finally:
                windows.unpersist()
        finally:
            batch.unpersist()

    trigger = trigger or {"availableNow": True}
    return (
        rows.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    ), state


def flush_open_windows(state: WindowState, emit: Callable[[DataFrame, int], None], final_batch_id: int) -> None:
    """At the end of a finite stream every open window closes; emit them as one more batch."""
    open_windows, _ = state.load(final_batch_id)
    emit(open_windows, final_batch_id)
