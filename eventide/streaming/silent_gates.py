"""Gate switches that no reading answered while the gate was open.

Spark keeps, per sensor, the switches that wait and the arrival times that may still matter, and
fires a timer when a gate closes. An alert therefore needs no further message of its sensor: it
goes out once arrival time, on the whole stream, has passed the closing time. State and timers
are part of the query's checkpoint, so each alert is raised once, over restarts too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.session import run_dir
from eventide.sources import stored_log, tables

ALERTS = "seq bigint, sensor_id string, opened_at timestamp, closed_at timestamp, last_reading_at timestamp"
_TIMES = ("opened_at", "closed_at", "last_reading_at")
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

UNANSWERED_SWITCHES_SQL = """
WITH s AS (
  SELECT DISTINCT ON (seq) seq, sensor_id, arrived_at AS opened_at, arrived_at + duration_ms * INTERVAL 1 MILLISECOND AS closed_at
  FROM gate_switches WHERE duration_ms > 0
)
SELECT s.seq, s.sensor_id, s.opened_at, s.closed_at, max(r.arrived_at) FILTER (r.arrived_at < s.opened_at) AS last_reading_at
FROM s LEFT JOIN readings r ON r.sensor_id = s.sensor_id AND r.arrived_at < s.closed_at
GROUP BY ALL
HAVING count(*) FILTER (r.arrived_at >= s.opened_at) = 0
"""


class _OpenGates(StatefulProcessor):
    """One sensor's waiting switches, by ``seq``, and the arrival times of its readings."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "seq bigint", "opened bigint, closed bigint, last bigint")
        self.recent = handle.getListState("recent", "at bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        times = [np.array([t for (t,) in self.recent.get()], np.int64)]
        open_now = {seq: state for (seq,), state in self.waiting.iterator()}
        stored = set(open_now)
        for frame in rows:
            is_reading = frame["closed"].to_numpy() == 0
            times.append(np.unique(frame["at_us"].to_numpy(np.int64)[is_reading]))
            for row in frame[~is_reading].itertuples(index=False):
                open_now.setdefault(int(row.seq), (int(row.at_us), int(row.closed), None))
        at = np.unique(np.concatenate(times))
        for seq, (opened, closed, last) in open_now.items():
            i = int(np.searchsorted(at, opened))
            if i < len(at) and at[i] < closed:
                if seq in stored:
                    self.waiting.removeKey((seq,))
                continue
            before = int(at[i - 1]) if i else last
            if seq not in stored:
                self.handle.registerTimer(-(-closed // 1000))
            if seq not in stored or before != last:
                self.waiting.updateValue((seq,), (opened, closed, before))
        # Later messages have arrival times from the watermark on; of earlier readings the last one matters.
        passed = int(np.searchsorted(at, timerValues.getCurrentWatermarkInMs() * 1000))
        if len(at):
            self.recent.put([(int(t),) for t in at[max(passed - 1, 0) :]])
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs() * 1000
        closed = [(seq, *state) for (seq,), state in self.waiting.iterator() if state[1] <= due]
        for seq, *_ in closed:
            self.waiting.removeKey((seq,))
        if closed:
            alerts = pd.DataFrame(closed, columns=["seq", *_TIMES])
            alerts.insert(1, "sensor_id", key[0])
            for c in _TIMES:
                alerts[c] = pd.to_datetime(alerts[c].astype("Int64"), unit="us")
            yield alerts


def unanswered(switches: DataFrame, readings: DataFrame, ends: DataFrame, lateness: str = "10 seconds") -> DataFrame:
    """A stream of alerts from streams of switches and readings.

    Messages may lag behind the newest arrival time by ``lateness``; alerts wait as long.
    Repeated messages change nothing. A row of ``ends`` (``arrived_at``) moves the clock to its
    time; one far ahead closes all gates at the end of the streams.
    """
    at = F.unix_micros("arrived_at").alias("at_us")
    none = F.lit(0).cast("bigint")
    closed = (F.unix_micros("arrived_at") + F.col("duration_ms") * 1000).alias("closed")
    messages = (
        switches.where("duration_ms > 0").select("arrived_at", "sensor_id", "seq", at, closed)
        .unionByName(readings.select("arrived_at", "sensor_id", none.alias("seq"), at, none.alias("closed")))
        .unionByName(ends.select("arrived_at", F.lit("").alias("sensor_id"), none.alias("seq"), at, none.alias("closed")))
    )
    by_sensor = messages.withWatermark("arrived_at", lateness).groupBy("sensor_id")
    return by_sensor.transformWithStateInPandas(_OpenGates(), ALERTS, "append", "EventTime")


def start(alerts: DataFrame, out: str, checkpoint: str):
    """Write a stream of alerts as Parquet; timers need the RocksDB state store."""
    conf = alerts.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).start(out)
    finally:
        conf.set(_STATE_STORE, before)


def unanswered_gate_switches(spark: SparkSession, data_dir: str, *, batches: int = 4) -> DataFrame:
    """Replay switches and readings in step, close all gates at the end, and return the alerts."""
    run = run_dir(spark, "unanswered_gate_switches")
    found = [tables.gate_switches(spark, data_dir), tables.readings(spark, data_dir)]
    spans = [s for s in (stored_log.bounds(t, "arrived_at") for t in found) if s != (0, 0)]
    first, end = min((s[0] for s in spans), default=0), max((s[1] for s in spans), default=0)
    switches, readings = (
        stored_log.replay(spark, f"{data_dir}/{name}.parquet", "arrived_at", first, end, batches) for name in ("gate_switches", "readings")
    )
    closing = spark.sql("SELECT TIMESTAMP '2262-01-01' AS arrived_at")
    closing.limit(0).write.parquet(f"{run}/ends")
    ends = spark.readStream.schema(closing.schema).parquet(f"{run}/ends")
    query = start(unanswered(switches, readings, ends), f"{run}/alerts", f"{run}/checkpoint")
    try:
        query.processAllAvailable()
        closing.write.mode("append").parquet(f"{run}/ends")
        stored_log.run_to_end(query)
    finally:
        query.stop()
    return spark.read.schema(ALERTS).parquet(f"{run}/alerts")
