"""Windowed sensor jobs: per-sensor and per-room tumbling windows, watermarks, late data.

Every job reads the reading messages (one per ``seq``), derives each row's watermark from the
rows that arrived before it (5 s disorder bound unless stated), ignores rows of windows that
had already closed, and aggregates the rest. The DataFrame-level functions take the readings
frame; the ``(spark, data_dir)`` functions load the tables and run them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import celsius, iso_seconds
from eventide.operators.joins import room_of
from eventide.operators.watermark import event_time, is_late, with_watermark_before
from eventide.operators.windows import (
    classify_windows,
    early_window_counts,
    window_aggregate,
    window_counts_with_updates,
)
from eventide.session import run_dir
from eventide.sources import tables

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE


# --- DataFrame-level jobs -------------------------------------------------------------------


def celsius_window_avg(readings: DataFrame, size_ms: int = SECOND, **kw) -> DataFrame:
    """Mean Celsius per sensor and window (the flagship stream job)."""
    out = window_aggregate(
        readings, ["sensor_id"], size_ms, [F.avg(celsius("temperature")).alias("avg_celsius")], **kw
    )
    return out.select("sensor_id", "window_end", "avg_celsius")


def window_min(readings: DataFrame, size_ms: int = 15 * SECOND, **kw) -> DataFrame:
    out = window_aggregate(readings, ["sensor_id"], size_ms, [F.min("temperature").alias("min_temp")], **kw)
    return out.select("sensor_id", "window_end", "min_temp")


def window_avg(readings: DataFrame, size_ms: int = 15 * SECOND, **kw) -> DataFrame:
    """Mean from partial sums and counts, merged across map-side partial aggregates."""
    out = window_aggregate(
        readings,
        ["sensor_id"],
        size_ms,
        [F.sum("temperature").alias("_s"), F.count("temperature").alias("_n")],
        **kw,
    )
    return out.select("sensor_id", "window_end", (F.col("_s") / F.col("_n")).alias("avg_temp"))


def window_min_max(readings: DataFrame, size_ms: int = 5 * SECOND, **kw) -> DataFrame:
    out = window_aggregate(
        readings,
        ["sensor_id"],
        size_ms,
        [F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp")],
        **kw,
    )
    return out.select("sensor_id", "min_temp", "max_temp", "window_end")


def window_count(readings: DataFrame, size_ms: int = 30 * SECOND, **kw) -> DataFrame:
    out = window_aggregate(readings, ["sensor_id"], size_ms, [F.count(F.lit(1)).alias("readings")], **kw)
    return out.select("sensor_id", "window_end", "readings")


def window_max(readings: DataFrame, size_ms: int = 10 * SECOND, **kw) -> DataFrame:
    out = window_aggregate(readings, ["sensor_id"], size_ms, [F.max("temperature").alias("max_temp")], **kw)
    return out.select("sensor_id", "window_end", "max_temp")


def latest_window_max(readings: DataFrame, size_ms: int = 10 * SECOND, **kw) -> DataFrame:
    """Each sensor's newest window maximum: the row a dashboard shows for the sensor."""
    latest = window_max(readings, size_ms, **kw).groupBy("sensor_id").agg(
        F.max(F.struct("window_end", "max_temp")).alias("_latest")
    )
    return latest.select("sensor_id", "_latest.window_end", "_latest.max_temp")


def room_celsius_window_avg(
    readings: DataFrame, rooms: DataFrame, size_ms: int = MINUTE, **kw
) -> DataFrame:
    """Mean Celsius and distinct sensors per room and window.

    Rows are first reduced to one partial (sum, count) per sensor and window, so the room
    lookup joins partials rather than readings; each partial is one sensor of its room.
    """
    rows = classify_windows(readings, size_ms, **kw).where(~F.col("closed"))
    partial = rows.groupBy("sensor_id", "end_ms").agg(
        F.sum(celsius("temperature")).alias("_s"), F.count("temperature").alias("_n")
    )
    with_room = room_of(partial, rooms)
    out = with_room.groupBy("room", "end_ms").agg(
        F.sum("_s").alias("_s"), F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("sensors")
    )
    return out.select(
        "room",
        F.timestamp_millis("end_ms").alias("window_end"),
        F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("avg_celsius"),
        "sensors",
    )


def hourly_summary(readings: DataFrame, size_ms: int = HOUR, **kw) -> DataFrame:
    c = celsius("temperature")
    out = window_aggregate(
        readings,
        ["sensor_id"],
        size_ms,
        [
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("temperature").isNull(), 1)).alias("null_readings"),
            F.min(c).alias("min_celsius"),
            F.max(c).alias("max_celsius"),
            F.avg(c).alias("avg_celsius"),
        ],
        **kw,
    )
    return out.select(
        "sensor_id", "window_end", "readings", "null_readings", "min_celsius", "max_celsius", "avg_celsius"
    )


def window_count_split_late(
    readings: DataFrame, size_ms: int = 10 * SECOND, **kw
) -> tuple[DataFrame, DataFrame]:
    """(counts of accepted rows per sensor and window, rows diverted because their window closed)."""
    rows = classify_windows(readings, size_ms, **kw)
    counts = (
        rows.where(~F.col("closed"))
        .groupBy("sensor_id", "end_ms")
        .agg(F.count(F.lit(1)).alias("readings"))
        .select("sensor_id", F.timestamp_millis("end_ms").alias("window_end"), "readings")
    )
    late = rows.where(F.col("closed")).select(*tables.READINGS_COLUMNS)
    return counts, late


def window_count_updates(
    readings: DataFrame, size_ms: int = 10 * SECOND, lateness_ms: int = 5 * SECOND, **kw
) -> DataFrame:
    return window_counts_with_updates(readings, ["sensor_id"], size_ms, lateness_ms, **kw)


def watermark_annotated(
    readings: DataFrame, delay_ms: int = MINUTE, marker_id: str | None = None, **kw
) -> DataFrame:
    """Every message with the watermark it saw; with ``marker_id`` only that sensor advances it."""
    marker = None if marker_id is None else (F.col("sensor_id") == F.lit(marker_id))
    out = with_watermark_before(readings, delay_ms=delay_ms, marker=marker, **kw)
    return out.select(
        "seq",
        "sensor_id",
        event_time("ts_ms").alias("event_time"),
        F.timestamp_millis("wm_ms").alias("watermark"),
    )


def late_split(readings: DataFrame, delay_ms: int = 5 * SECOND, **kw) -> DataFrame:
    """Every message flagged ``late`` (event time strictly below its watermark)."""
    out = with_watermark_before(readings, delay_ms=delay_ms, **kw)
    return out.select(
        "seq",
        "sensor_id",
        event_time("ts_ms").alias("event_time"),
        "temperature",
        is_late(F.col("ts_ms"), F.col("wm_ms")).alias("late"),
    )


def late_outputs(readings: DataFrame, delay_ms: int = 5 * SECOND, **kw) -> tuple[DataFrame, DataFrame]:
    """(on-time rows, late rows): the main and side outputs of the lateness split."""
    flagged = late_split(readings, delay_ms, **kw)
    return flagged.where(~F.col("late")), flagged.where(F.col("late"))


def late_report(readings: DataFrame, delay_ms: int = 5 * SECOND, **kw) -> DataFrame:
    out = with_watermark_before(readings, delay_ms=delay_ms, **kw)
    late = is_late(F.col("ts_ms"), F.col("wm_ms"))
    return out.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(late, 1)).alias("late_messages"),
        F.max(F.when(late, F.col("wm_ms") - F.col("ts_ms"))).alias("max_lateness_ms"),
    )


def early_counts(readings: DataFrame, size_ms: int = 30 * SECOND, every_ms: int = SECOND, **kw) -> DataFrame:
    """Per sensor and window, cumulative counts at every whole second of watermark progress,
    then a final count when the window closes."""
    return early_window_counts(readings, ["sensor_id"], size_ms, every_ms=every_ms, **kw)


def global_window_avg(readings: DataFrame, size_ms: int = SECOND, **kw) -> DataFrame:
    """Mean temperature over all sensors per window, labelled by the window end as UTC text."""
    out = window_aggregate(readings, [], size_ms, [F.avg("temperature").alias("avg_temp")], **kw)
    return out.select(iso_seconds("window_end").alias("end_iso"), "avg_temp")


# --- jobs over the input tables -------------------------------------------------------------


def sensor_celsius_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return celsius_window_avg(tables.readings(spark, data_dir))


def window_min_15s(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_min(tables.readings(spark, data_dir))


def window_avg_15s(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_avg(tables.readings(spark, data_dir))


def window_min_max_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_min_max(tables.readings(spark, data_dir))


def window_count_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_count(tables.readings(spark, data_dir))


def window_max_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_max(tables.readings(spark, data_dir))


def latest_max_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_window_max(tables.readings(spark, data_dir))


def room_window_avg_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    return room_celsius_window_avg(
        tables.readings(spark, data_dir), tables.sensor_rooms(spark, data_dir)
    )


def sensor_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_summary(tables.readings(spark, data_dir))


def window_count_divert_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per sensor and window; rows of closed windows go to a late output of their own."""
    counts, late = window_count_split_late(tables.readings(spark, data_dir))
    late.write.parquet(f"{run_dir(spark, 'window_count_divert_late')}/late")
    return counts


def window_count_with_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_count_updates(tables.readings(spark, data_dir))


def event_watermark_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return watermark_annotated(tables.readings(spark, data_dir))


def event_watermark_from_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return watermark_annotated(tables.readings(spark, data_dir), marker_id="sensor_1")


def window_count_early(spark: SparkSession, data_dir: str) -> DataFrame:
    return early_counts(tables.readings(spark, data_dir))


def late_readings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_split(tables.readings(spark, data_dir))


def late_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_report(tables.readings(spark, data_dir))


# --- DuckDB reference SQL over the input tables, used by the tests ---------------------------

# Messages once per seq, each with the watermark it saw (5 s bound) and its window end.
_MESSAGES_WITH_WATERMARK = """
WITH m AS (SELECT DISTINCT ON (seq) seq, sensor_id, ts_ms, temperature, arrived_at FROM readings),
w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm_ms,
         ts_ms - (ts_ms % {size}) + {size} AS end_ms
  FROM m
)
"""


def _window_sql(size_ms: int, keys: str, select: str, delay_ms: int = 5_000) -> str:
    head = _MESSAGES_WITH_WATERMARK.format(delay=delay_ms, size=size_ms)
    group = f"{keys}, end_ms" if keys else "end_ms"
    return (
        head
        + f"SELECT {select} FROM w WHERE wm_ms IS NULL OR end_ms - 1 > wm_ms GROUP BY {group}"
    )


_C = "((temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE))"

CELSIUS_WINDOW_AVG_SQL = _window_sql(
    1_000, "sensor_id", f"sensor_id, epoch_ms(end_ms) AS window_end, avg({_C}) AS avg_celsius"
)
WINDOW_MIN_15S_SQL = _window_sql(
    15_000, "sensor_id", "sensor_id, epoch_ms(end_ms) AS window_end, min(temperature) AS min_temp"
)
WINDOW_AVG_15S_SQL = _window_sql(
    15_000, "sensor_id", "sensor_id, epoch_ms(end_ms) AS window_end, avg(temperature) AS avg_temp"
)
WINDOW_MIN_MAX_5S_SQL = _window_sql(
    5_000,
    "sensor_id",
    "sensor_id, min(temperature) AS min_temp, max(temperature) AS max_temp, epoch_ms(end_ms) AS window_end",
)
WINDOW_COUNT_30S_SQL = _window_sql(
    30_000, "sensor_id", "sensor_id, epoch_ms(end_ms) AS window_end, count(*) AS readings"
)
WINDOW_MAX_10S_SQL = _window_sql(
    10_000, "sensor_id", "sensor_id, epoch_ms(end_ms) AS window_end, max(temperature) AS max_temp"
)
WINDOW_COUNT_DIVERT_LATE_SQL = _window_sql(
    10_000, "sensor_id", "sensor_id, epoch_ms(end_ms) AS window_end, count(*) AS readings"
)
LATEST_MAX_BY_SENSOR_SQL = (
    "WITH x AS ("
    + WINDOW_MAX_10S_SQL
    + ") SELECT sensor_id, max(window_end) AS window_end, arg_max(max_temp, window_end) AS max_temp "
    "FROM x GROUP BY sensor_id"
)
SENSOR_HOURLY_SUMMARY_SQL = _window_sql(
    3_600_000,
    "sensor_id",
    "sensor_id, epoch_ms(end_ms) AS window_end, count(*) AS readings, "
    "count(*) FILTER (WHERE temperature IS NULL) AS null_readings, "
    f"min({_C}) AS min_celsius, max({_C}) AS max_celsius, avg({_C}) AS avg_celsius",
)
ROOM_WINDOW_AVG_CELSIUS_SQL = (
    _MESSAGES_WITH_WATERMARK.format(delay=5_000, size=60_000)
    + f"SELECT coalesce(r.room, 'UNKNOWN ROOM') AS room, epoch_ms(end_ms) AS window_end, avg({_C}) AS avg_celsius, "
    "count(DISTINCT w.sensor_id) AS sensors "
    "FROM w LEFT JOIN sensor_rooms r ON w.sensor_id = r.sensor_id "
    "WHERE wm_ms IS NULL OR end_ms - 1 > wm_ms GROUP BY 1, end_ms"
)
WINDOW_COUNT_WITH_UPDATES_SQL = (
    _MESSAGES_WITH_WATERMARK.format(delay=5_000, size=10_000)
    + """, c AS (
  SELECT sensor_id, end_ms,
         count(*) FILTER (WHERE wm_ms IS NULL OR end_ms - 1 > wm_ms) AS on_time,
         count(*) FILTER (WHERE end_ms - 1 <= wm_ms AND end_ms - 1 + 5000 > wm_ms) AS late
  FROM w GROUP BY sensor_id, end_ms
)
SELECT sensor_id, epoch_ms(end_ms) AS window_end, on_time + k AS cnt,
       CASE WHEN k = 0 OR (on_time = 0 AND k = 1) THEN 'first' ELSE 'update' END AS kind
FROM c, range(CASE WHEN on_time > 0 THEN 0 ELSE 1 END, late + 1) t(k)
WHERE on_time + late > 0
"""
)
EVENT_WATERMARK_RUNNING_SQL = """
WITH m AS (SELECT DISTINCT ON (seq) seq, sensor_id, ts_ms FROM readings)
SELECT seq, sensor_id, epoch_ms(ts_ms) AS event_time,
       epoch_ms(max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000) AS watermark
FROM m
"""
EVENT_WATERMARK_FROM_MARKERS_SQL = """
WITH m AS (SELECT DISTINCT ON (seq) seq, sensor_id, ts_ms FROM readings)
SELECT seq, sensor_id, epoch_ms(ts_ms) AS event_time,
       epoch_ms(max(CASE WHEN sensor_id = 'sensor_1' THEN ts_ms END)
                OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000) AS watermark
FROM m
"""
LATE_READINGS_SPLIT_SQL = (
    _MESSAGES_WITH_WATERMARK.format(delay=5_000, size=1_000)
    + "SELECT seq, sensor_id, epoch_ms(ts_ms) AS event_time, temperature, coalesce(ts_ms < wm_ms, false) AS late FROM w"
)
LATE_DATA_REPORT_SQL = (
    _MESSAGES_WITH_WATERMARK.format(delay=5_000, size=1_000)
    + "SELECT sensor_id, count(*) AS messages, count(*) FILTER (WHERE ts_ms < wm_ms) AS late_messages, "
    "max(wm_ms - ts_ms) FILTER (WHERE ts_ms < wm_ms) AS max_lateness_ms FROM w GROUP BY sensor_id"
)
# Per-second mean temperature over all sensors, labelled by the window end as UTC text.
GLOBAL_WINDOW_AVG_SQL = _window_sql(
    1_000, "", "strftime(epoch_ms(end_ms), '%Y-%m-%dT%H:%M:%S') AS end_iso, avg(temperature) AS avg_temp"
)
