"""Keyed processing-time timers: warn when a sensor keeps rising for a whole duration.

Per sensor, in arrival order, a rise starts a timer due ``duration`` later unless one is
pending; a fall cancels it; a timer fires when a later message arrives at or after its due time,
or when the input ends. A previous value of exactly 0.0 means "unset": that message is only
stored.

The messages split into independent parts at two kinds of cut where the state is known to be
"no timer pending": a fall (it cancels any timer), and a message with no rise during the
preceding ``duration`` (any timer started earlier is due by then and has fired). Part ids come
from skew-safe ordered scans; the parts, a bounded number per group, are then folded in pandas with a plain loop, the one piece of per-row logic Spark has no
expression for. A part only grows long while a sensor keeps rising more often than once per
``duration`` without ever falling, which the value range of a real sensor bounds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, cut, scan

SEGMENTS_PER_GROUP = 4096


def rising_warnings(
    readings: DataFrame,
    duration_ms: int = 1_000,
    *,
    clock: str = "arrived_at",
    rows_per_block: int | None = None,
) -> DataFrame:
    """One row per fired timer: ``sensor_id`` and ``fired_at`` (the timer's due time)."""
    valid = readings.where(F.col("temperature").isNotNull()).select(
        "seq", "sensor_id", "temperature", F.unix_micros(clock).alias("t")
    )
    # The three scans share their blocks, and so one shuffle.
    rows, blocks = cut(valid, ["sensor_id"], "seq", rows_per_block=rows_per_block)

    def scanned(rows: DataFrame, spec: Running, **kw) -> DataFrame:
        return scan(rows, blocks, ["sensor_id"], ["seq"], [spec], **kw)

    with_prev = scanned(rows, Running("prev", "last", F.col("temperature"), include_current=False), dedup_on_order=True)
    prev = F.coalesce(F.col("prev"), F.lit(0.0))
    rises = (prev != F.lit(0.0)) & (F.col("temperature") > prev)
    falls = (prev != F.lit(0.0)) & (F.col("temperature") < prev)
    duration_us = duration_ms * 1000
    with_rise = scanned(
        with_prev.withColumn("_rise_t", F.when(rises, F.col("t"))),
        Running("_last_rise", "last", F.col("_rise_t"), include_current=False),
    )
    quiet = F.col("_last_rise").isNull() | (F.col("_last_rise") <= F.col("t") - F.lit(duration_us))
    segmented = scanned(with_rise.withColumn("_cut", (falls | quiet).cast("long")), Running("seg", "sum", F.col("_cut")))
    # A timer pending at the end of a part needs the start of the next one, so the first message
    # of a group is also the last of the group before.
    group = F.floor(F.col("seg") / F.lit(SEGMENTS_PER_GROUP))
    opens = (F.col("_cut") == 1) & (F.col("seg") % F.lit(SEGMENTS_PER_GROUP) == 0)
    grouped = segmented.select(
        "seq", "sensor_id", "temperature", prev.alias("prev"), "t", "seg",
        F.explode(F.when(opens, F.array(group, group - 1)).otherwise(F.array(group))).alias("_grp"),
    )

    # Defined here so that it ships to the Python workers with the query.
    def fold_segments(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="stable")
        fired = []
        seg = pdf["seg"].to_numpy()
        t = pdf["t"].to_numpy()
        v = pdf["temperature"].to_numpy()
        p = pdf["prev"].to_numpy()
        sensor = pdf["sensor_id"].iloc[0] if len(pdf) else None
        n = len(pdf)
        following = (pdf["_grp"].iloc[0] + 1) * SEGMENTS_PER_GROUP if n else 0
        i = 0
        while i < n and seg[i] < following:
            j = i
            while j + 1 < n and seg[j + 1] == seg[i]:
                j += 1
            # A part starts with no timer pending; its first message is processed normally.
            prev, timer = p[i], None
            for k in range(i, j + 1):
                if timer is not None and timer <= t[k]:
                    fired.append(timer)
                    timer = None
                if prev != 0.0 and v[k] > prev and timer is None:
                    timer = t[k] + duration_us
                prev = v[k]
            if timer is not None and (j + 1 == n or timer <= t[j + 1]):
                fired.append(timer)
            i = j + 1
        sensors = pd.Series([sensor] * len(fired), dtype=object)
        return pd.DataFrame({"sensor_id": sensors, "fired_us": pd.Series(fired, dtype="int64")})

    fired = grouped.groupBy("sensor_id", "_grp").applyInPandas(fold_segments, "sensor_id string, fired_us long")
    return fired.select("sensor_id", F.timestamp_micros("fired_us").alias("fired_at"))


def rising_warning_messages(readings: DataFrame, duration_ms: int = 1_000, **kw) -> DataFrame:
    """Fired timers with their warning text."""
    fired = rising_warnings(readings, duration_ms, **kw)
    seconds = duration_ms / 1000
    unit = f"{seconds:g} second" + ("" if seconds == 1 else "s")
    return fired.select(
        "sensor_id",
        "fired_at",
        F.concat(
            F.lit("Temperature of sensor '"), F.col("sensor_id"), F.lit(f"' monotonically increased for {unit}.")
        ).alias("message"),
    )
