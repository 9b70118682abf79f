"""Reports over all readings: minute series, overheating incidents and the sensor registry.

A chatty sensor's readings are reduced to one row per minute before anything is ordered by
sensor, so the ordered steps grow with time, not with the number of messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import celsius
from eventide.operators.joins import room_of
from eventide.plans.sensor_alerts import FIRE_LIMIT, fire_risk
from eventide.sources import tables

MINUTE_MS = 60_000


def _minute(ts_ms: str) -> Column:
    return F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(MINUTE_MS))


def minute_series(readings: DataFrame, fill_minutes: int = 60) -> DataFrame:
    """Mean Celsius per sensor and minute; gaps take the last mean for up to ``fill_minutes``.

    Redelivered readings count once; NULL and NaN temperatures don't count. Nothing is filled
    before a sensor's first reading or after its last one.
    """
    valid = readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    once = valid.select("sensor_id", "ts_ms", "temperature").distinct()
    minutes = once.groupBy("sensor_id", _minute("ts_ms").alias("at")).agg(F.avg(celsius("temperature")).alias("avg_celsius"), F.count("*").alias("readings"))
    minutes = minutes.withColumn("next", F.lead("at").over(Window.partitionBy("sensor_id").orderBy("at")))
    last = F.when(F.col("next").isNull(), F.col("at")).otherwise(F.least(F.col("next") - MINUTE_MS, F.col("at") + fill_minutes * MINUTE_MS))
    filled = minutes.withColumn("minute", F.explode(F.sequence("at", last, F.lit(MINUTE_MS).cast("long"))))
    return filled.select(
        "sensor_id",
        F.timestamp_millis("minute").alias("minute"),
        "avg_celsius",
        F.when(F.col("minute") == F.col("at"), F.col("readings")).otherwise(0).alias("readings"),
    )


def incidents(readings: DataFrame, smoke: DataFrame, rooms: DataFrame, limit: float = FIRE_LIMIT, gap_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Runs of readings above ``limit`` per sensor, with at most ``gap_ms`` from one to the next.

    ``fire_risk`` tells whether any of an incident's messages came while the smoke level was HIGH.
    """
    hot = readings.where((F.col("temperature") > limit) & ~F.isnan("temperature")).select("sensor_id", "ts_ms", "temperature", F.lit(False).alias("fire"))
    alerts = fire_risk(readings, smoke, limit).where(~F.isnan("temperature"))
    alerts = alerts.select("sensor_id", F.unix_millis("event_time").alias("ts_ms"), "temperature", F.lit(True).alias("fire"))
    once = hot.unionByName(alerts).groupBy("sensor_id", "ts_ms", "temperature").agg(F.max("fire").alias("fire"))
    # The hot readings of a minute are one incident, as the gap is longer.
    bucket = F.floor(F.col("ts_ms") / min(gap_ms, MINUTE_MS))
    parts = once.groupBy("sensor_id", bucket.alias("bucket")).agg(
        F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"), F.count("*").alias("readings"), F.max("temperature").alias("peak"), F.max("fire").alias("fire")
    )
    in_order = Window.partitionBy("sensor_id").orderBy("bucket")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_ms, F.lit(True)).cast("int")
    numbered = parts.withColumn("starts", starts).withColumn("incident", F.sum("starts").over(in_order))
    found = numbered.groupBy("sensor_id", "incident").agg(
        F.timestamp_millis(F.min("first")).alias("started_at"),
        F.timestamp_millis(F.max("last")).alias("ended_at"),
        F.sum("readings").alias("readings"),
        F.max("peak").alias("peak"),
        F.max("fire").alias("fire_risk"),
    )
    return room_of(found, rooms).select("sensor_id", "room", "started_at", "ended_at", "readings", "peak", "fire_risk")


def registry_audit(rooms: DataFrame, **messages: DataFrame) -> DataFrame:
    """Every sensor id in use or registered, with its number of messages in each named table.

    ``meant_id`` is the registered id that an unregistered one equals but for case and edge spaces.
    """
    used = [m.select("sensor_id", "seq", F.lit(name).alias("source")) for name, m in messages.items()]
    rows = rooms.select("sensor_id", F.lit(0).cast("long").alias("seq"), F.lit("").alias("source"))
    for one in used:
        rows = rows.unionByName(one)
    counts = rows.distinct().groupBy("sensor_id").agg(
        *[F.count_if(F.col("source") == name).alias(name) for name in messages], F.max(F.col("source") == "").alias("registered")
    )
    plain = F.lower(F.trim("sensor_id"))
    meant = rooms.groupBy(plain.alias("plain")).agg(F.min("sensor_id").alias("meant"))
    joined = counts.join(meant, plain == meant["plain"], "left")
    return joined.select("sensor_id", *messages, "registered", F.when(~F.col("registered"), F.col("meant")).alias("meant_id"))


def sensor_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return minute_series(tables.readings(spark, data_dir))


def overheating_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents(tables.readings(spark, data_dir), tables.smoke_levels(spark, data_dir), tables.sensor_rooms(spark, data_dir))


def sensor_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_audit(
        tables.sensor_rooms(spark, data_dir),
        readings=tables.readings(spark, data_dir),
        threshold_updates=tables.threshold_updates(spark, data_dir),
        gate_switches=tables.gate_switches(spark, data_dir),
    )


SENSOR_MINUTE_SERIES_SQL = """
WITH r AS (SELECT DISTINCT sensor_id, ts_ms, temperature FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
m AS (
  SELECT sensor_id, time_bucket(INTERVAL 1 MINUTE, epoch_ms(ts_ms)) AS minute, avg((temperature - 32) * 5 / 9) AS avg_celsius, count(*) AS readings
  FROM r GROUP BY ALL
),
span AS (SELECT sensor_id, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM m GROUP BY sensor_id)
SELECT s.sensor_id, s.minute, m.avg_celsius, CASE WHEN m.minute = s.minute THEN m.readings ELSE 0 END AS readings
FROM span s ASOF JOIN m ON s.sensor_id = m.sensor_id AND s.minute >= m.minute
WHERE s.minute <= m.minute + INTERVAL 60 MINUTE
"""

OVERHEATING_INCIDENTS_SQL = """
WITH level AS (
  SELECT DISTINCT seq, upper(trim(level)) AS level FROM smoke_levels WHERE upper(trim(level)) IN ('HIGH', 'LOW')
),
hot AS (
  SELECT r.sensor_id, r.ts_ms, r.temperature, bool_or(coalesce(l.level, 'LOW') = 'HIGH') AS fire
  FROM readings r ASOF LEFT JOIN level l ON r.seq >= l.seq
  WHERE r.temperature > 100 AND NOT isnan(r.temperature) GROUP BY ALL
),
s AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) > 300000, true) AS starts FROM hot),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY sensor_id ORDER BY ts_ms RANGE UNBOUNDED PRECEDING) AS incident FROM s)
SELECT n.sensor_id, coalesce(any_value(room), 'UNKNOWN ROOM') AS room, epoch_ms(min(ts_ms)) AS started_at, epoch_ms(max(ts_ms)) AS ended_at,
       count(*) AS readings, max(temperature) AS peak, bool_or(fire) AS fire_risk
FROM n LEFT JOIN sensor_rooms USING (sensor_id) GROUP BY n.sensor_id, incident
"""

SENSOR_REGISTRY_AUDIT_SQL = """
WITH ids AS (
  SELECT sensor_id FROM readings UNION SELECT sensor_id FROM sensor_rooms
  UNION SELECT sensor_id FROM threshold_updates UNION SELECT sensor_id FROM gate_switches
),
r AS (SELECT sensor_id, count(DISTINCT seq) AS n FROM readings GROUP BY ALL),
t AS (SELECT sensor_id, count(DISTINCT seq) AS n FROM threshold_updates GROUP BY ALL),
g AS (SELECT sensor_id, count(DISTINCT seq) AS n FROM gate_switches GROUP BY ALL)
SELECT i.sensor_id, coalesce(r.n, 0) AS readings, coalesce(t.n, 0) AS threshold_updates, coalesce(g.n, 0) AS gate_switches,
       s.sensor_id IS NOT NULL AS registered, CASE WHEN s.sensor_id IS NULL THEN m.meant END AS meant_id
FROM ids i LEFT JOIN r USING (sensor_id) LEFT JOIN t USING (sensor_id) LEFT JOIN g USING (sensor_id)
LEFT JOIN sensor_rooms s ON s.sensor_id = i.sensor_id
LEFT JOIN (SELECT lower(trim(sensor_id)) AS plain, min(sensor_id) AS meant FROM sensor_rooms GROUP BY ALL) m ON m.plain = lower(trim(i.sensor_id))
"""
