"""Keyed state across micro-batches: the jump alert as a streaming state machine.

``applyInPandasWithState`` keeps one small state row per sensor (its previous temperature and
whether it has one). Each micro-batch hands a sensor's new messages to the function, which sorts
them by ``seq`` and continues from the stored state, so the alerts equal the batch job's as long
as micro-batches arrive in ``seq`` order (true for the bus and for ordered replays).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.session import run_dir
from eventide.sources.stored_log import run_to_end
from eventide.streaming.replay import readings_in_order

ALERT_SCHEMA = "seq long, sensor_id string, temperature double, diff double"
STATE_SCHEMA = "prev double, seen boolean"
#: Alerts of one sensor that leave the worker together.
ALERTS_AT_ONCE = 10_000


def jump_step(threshold: float, skip_first: bool = False):
    """The state machine of one sensor: its new messages and its state to alerts."""

    def step(key, batches, state):
        # A busy sensor may send most of a micro-batch: only its numbers are held, never its ids.
        chunks = [(pdf["seq"].to_numpy(copy=True), pdf["temperature"].to_numpy(copy=True)) for pdf in batches]
        seq, temps = (np.concatenate(column) for column in zip(*chunks))
        order = np.argsort(seq, kind="stable")
        seq, temps = seq[order], temps[order]
        prev, seen = state.get if state.exists else (0.0, False)
        diff = np.abs(np.diff(temps, prepend=prev))
        alerts = np.flatnonzero(diff > threshold)
        if skip_first and not seen:
            alerts = alerts[alerts > 0]
        state.update((float(temps[-1]), True))
        for start in range(0, alerts.size, ALERTS_AT_ONCE):
            rows = alerts[start : start + ALERTS_AT_ONCE]
            yield pd.DataFrame({"seq": seq[rows], "sensor_id": key[0], "temperature": temps[rows], "diff": diff[rows]})

    return step


def jump_alert_stream(readings: DataFrame, threshold: float = 1.7, *, skip_first: bool = False) -> DataFrame:
    """Streaming jump alerts per sensor (first reading against 0.0 unless ``skip_first``)."""
    valid = readings.where(F.col("temperature").isNotNull()).select("seq", "sensor_id", "temperature")
    return valid.groupBy("sensor_id").applyInPandasWithState(
        jump_step(threshold, skip_first), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def jump_alert_streaming_job(spark: SparkSession, data_dir: str, *, batches: int = 4, skip_first: bool = False) -> DataFrame:
    """Replay readings in arrival order through the stateful alert; return the alerts written."""
    run = run_dir(spark, "jump_alert_stream")
    rows = readings_in_order(spark, data_dir, batches)
    alerts = jump_alert_stream(rows, skip_first=skip_first)
    query = (
        alerts.writeStream.format("parquet").option("path", f"{run}/out")
        .option("checkpointLocation", f"{run}/checkpoint").start()
    )
    run_to_end(query)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{run}/out")
