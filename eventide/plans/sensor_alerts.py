"""Keyed, ordered sensor jobs: jump alerts, running maxima and counts, control streams, gates.

Each job follows one sensor's messages (or one shard's, or the global stream) in ``seq`` order.
In a stream these are keyed state machines; here they are running aggregates
(``eventide.operators.scan.running``) over the message order, which give the same rows, run in
parallel across keys and split a hot key across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import crc_shard, trimmed_upper
from eventide.operators.intervals import merge_intervals, within_intervals
from eventide.operators.joins import asof_latest, room_of
from eventide.operators.scan import Running, running
from eventide.operators.timers import rising_warning_messages
from eventide.operators.watermark import event_time
from eventide.sources import tables

JUMP_THRESHOLD = 1.7
EXPIRING_THRESHOLD = 1.5
IDLE_MS = 3_600_000
FIRE_LIMIT = 100.0
FIRE_MESSAGE = "Risk of fire!"
FREEZING_LIMIT = 32.0
FREEZING_PREFIX = "Freezing Alarm for "


# --- DataFrame-level jobs -------------------------------------------------------------------


def _previous_reading(readings: DataFrame, **kw) -> DataFrame:
    """Non-NULL messages, each with ``prev``: the sensor's previous non-NULL message (struct)."""
    valid = readings.where(F.col("temperature").isNotNull())
    return running(
        valid,
        ["sensor_id"],
        "seq",
        [Running("prev", "last", F.struct("ts_ms", "temperature"), include_current=False)],
        dedup_on_order=True,
        **kw,
    )


def _jump_rows(readings: DataFrame, threshold: float, skip_first: bool, **kw) -> DataFrame:
    rows = _previous_reading(readings, **kw)
    prev = F.col("prev.temperature")
    if not skip_first:
        prev = F.coalesce(prev, F.lit(0.0))
    rows = rows.withColumn("diff", F.abs(F.col("temperature") - prev))
    return rows.where(F.col("diff") > F.lit(threshold))


def jump_alerts(
    readings: DataFrame, threshold: float = JUMP_THRESHOLD, *, skip_first: bool = False, **kw
) -> DataFrame:
    """Messages whose temperature differs from the sensor's previous one by more than ``threshold``.

    The previous value starts at 0.0, so a first reading alerts when its magnitude is large,
    unless ``skip_first``, where the first reading only sets the previous value.
    """
    return _jump_rows(readings, threshold, skip_first, **kw).select(
        "seq", "sensor_id", "temperature", "diff"
    )


def jump_alerts_expiring(
    readings: DataFrame, threshold: float = EXPIRING_THRESHOLD, idle_ms: int = IDLE_MS, **kw
) -> DataFrame:
    """Jump alerts where a sensor's memory resets to 0.0 after ``idle_ms`` of event time."""
    rows = _previous_reading(readings, **kw)
    expired = F.col("prev").isNull() | ((F.col("ts_ms") - F.col("prev.ts_ms")) > F.lit(idle_ms))
    prev = F.when(expired, F.lit(0.0)).otherwise(F.col("prev.temperature"))
    diff = F.abs(F.col("temperature") - prev)
    return rows.where(diff > F.lit(threshold)).select(
        "seq", "sensor_id", "temperature", diff.alias("diff")
    )


def running_max(readings: DataFrame, **kw) -> DataFrame:
    """After every non-NULL message, the sensor's hottest message so far (ties: the later one)."""
    valid = readings.where(F.col("temperature").isNotNull())
    out = running(
        valid,
        ["sensor_id"],
        "seq",
        [Running("hot", "max", F.struct("temperature", "seq", "ts_ms"))],
        dedup_on_order=True,
        **kw,
    )
    return out.select(
        "seq",
        "sensor_id",
        F.col("hot.seq").alias("max_seq"),
        F.col("hot.ts_ms").alias("max_ts_ms"),
        F.col("hot.temperature").alias("max_temperature"),
    )


def high_count_by_shard(readings: DataFrame, limit: float = 80.0, shards: int = 4, **kw) -> DataFrame:
    """Running count of messages above ``limit`` per shard (a fixed hash of the sensor id)."""
    hot = readings.where(F.col("temperature") > F.lit(limit)).withColumn(
        "shard", crc_shard("sensor_id", shards)
    )
    out = running(
        hot, ["shard"], "seq", [Running("shard_count", "sum", F.lit(1).cast("long"))],
        dedup_on_order=True, **kw,
    )
    return out.select("seq", "shard", "shard_count")


def high_count_by_key(readings: DataFrame, limit: float = 10.0, shards: int = 4, **kw) -> DataFrame:
    """Running counts of messages above ``limit`` per sensor and per shard, side by side."""
    hot = readings.where(F.col("temperature") > F.lit(limit)).withColumn(
        "shard", crc_shard("sensor_id", shards)
    )
    one = F.lit(1).cast("long")
    n = hot.count()
    by_key = running(
        hot, ["sensor_id"], "seq", [Running("key_count", "sum", one)], dedup_on_order=True, rows_hint=n, **kw
    )
    by_shard = running(by_key, ["shard"], "seq", [Running("shard_count", "sum", one)], rows_hint=n, **kw)
    return by_shard.select("seq", "sensor_id", "key_count", "shard_count")


def at_least(readings: DataFrame, limit: float = 25.0) -> DataFrame:
    """Messages with temperature >= ``limit`` (NULL dropped), once per seq."""
    return tables.once_per(readings.where(F.col("temperature") >= F.lit(limit)), "seq").select(
        *tables.READINGS_COLUMNS
    )


def id_tokens(readings: DataFrame, limit: float = 25.0, sep: str = "_") -> DataFrame:
    """Sensor ids of warm messages split at ``sep``; trailing empty tokens are dropped."""
    warm = at_least(readings, limit)
    # Java-style split: trailing empty tokens are removed, so strip trailing separators first;
    # an id made only of separators yields no token, an empty id yields itself.
    stripped = F.regexp_replace("sensor_id", f"{sep}+$", "")
    tokens = F.when(
        (stripped == F.lit("")) & (F.col("sensor_id") != F.lit("")), F.array().cast("array<string>")
    ).otherwise(F.split(stripped, sep))
    return warm.select("seq", F.posexplode(tokens).alias("pos", "token")).select(
        "seq", (F.col("pos") + 1).cast("int").alias("pos"), "token"
    )


def freezing_alarms(readings: DataFrame, limit: float = FREEZING_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(main output: every message unchanged, side output: one alarm per message below ``limit``)."""
    messages = tables.once_per(readings, "seq").select(*tables.READINGS_COLUMNS)
    alarms = messages.where(F.col("temperature") < F.lit(limit)).select(
        "seq", "sensor_id", F.concat(F.lit(FREEZING_PREFIX), F.col("sensor_id")).alias("message")
    )
    return messages, alarms


def fire_risk(readings: DataFrame, smoke: DataFrame, limit: float = FIRE_LIMIT, **kw) -> DataFrame:
    """Readings above ``limit`` while the latest global smoke level is HIGH (LOW before any)."""
    level = trimmed_upper("level")
    control = smoke.select(
        "seq", F.when(level.isin("HIGH", "LOW"), level).alias("level")
    ).where(F.col("level").isNotNull())
    # Only hot readings can alert, so the others stay out of the ordered scan.
    data = readings.select("seq", "sensor_id", "ts_ms", "temperature").where(F.col("temperature") > F.lit(limit))
    out = asof_latest(data, control, [], "seq", {"level": F.col("level")}, **kw)
    alert = F.coalesce(F.col("level"), F.lit("LOW")) == "HIGH"
    return out.where(alert).select(
        "seq",
        "sensor_id",
        "temperature",
        F.lit(FIRE_MESSAGE).alias("message"),
        event_time("ts_ms").alias("event_time"),
    )


def dynamic_threshold_alerts(readings: DataFrame, updates: DataFrame, **kw) -> DataFrame:
    """Jump alerts against each sensor's latest threshold rule; 0.0 deletes the rule.

    The previous value follows every non-NULL reading, rule or not; a sensor without a rule
    never alerts. The deleting 0.0 is carried forward like any value and only then read as
    "no rule", so an older rule cannot come back.
    """
    control = updates.where(F.col("threshold").isNotNull()).select("seq", "sensor_id", "threshold")
    data = readings.where(F.col("temperature").isNotNull()).select("seq", "sensor_id", "temperature")
    both = data.select(
        "seq", "sensor_id", "temperature", F.lit(None).cast("double").alias("threshold"), F.lit(True).alias("_is_data")
    ).unionByName(
        control.select(
            "seq", "sensor_id", F.lit(None).cast("double").alias("temperature"), "threshold", F.lit(False).alias("_is_data")
        )
    )
    out = running(
        both,
        ["sensor_id"],
        "seq",
        [
            Running("rule", "last", F.col("threshold")),
            Running("prev", "last", F.col("temperature"), include_current=False),
        ],
        dedup_on_order=True,
        **kw,
    ).where(F.col("_is_data"))
    diff = F.abs(F.col("temperature") - F.coalesce(F.col("prev"), F.lit(0.0)))
    has_rule = F.col("rule").isNotNull() & (F.col("rule") != F.lit(0.0))
    return out.where(has_rule & (diff > F.col("rule"))).select(
        "seq", "sensor_id", "temperature", diff.alias("diff"), F.col("rule").alias("threshold")
    )


def current_rules(updates: DataFrame) -> DataFrame:
    """Each sensor's live threshold: its last non-NULL update, unless that update is 0.0."""
    last = (
        updates.where(F.col("threshold").isNotNull())
        .groupBy("sensor_id")
        .agg(F.max(F.struct("seq", "threshold")).alias("_last"))
    )
    return last.where(F.col("_last.threshold") != F.lit(0.0)).select(
        "sensor_id", F.col("_last.threshold").alias("threshold"), F.col("_last.seq").alias("seq")
    )


def alert_rate_by_room(readings: DataFrame, rooms: DataFrame, **kw) -> DataFrame:
    """Jump alerts per room and UTC hour, with the number of distinct alerting sensors."""
    alerts = _jump_rows(readings, JUMP_THRESHOLD, False, **kw)
    with_room = room_of(alerts, rooms)
    hour = F.date_trunc("hour", event_time("ts_ms"))
    return with_room.groupBy("room", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("sensor_id").alias("sensors")
    )


def gate_intervals(switches: DataFrame, **kw) -> DataFrame:
    """Per sensor, the merged intervals during which its gate was open.

    A switch with a positive duration opens ``[arrived_at, arrived_at + duration)``; others
    open nothing. Overlapping or touching openings merge; ``switches`` counts the merged
    switch messages.
    """
    opened = switches.where(F.col("duration_ms") > F.lit(0)).select(
        "sensor_id",
        "seq",
        F.unix_micros("arrived_at").alias("_start"),
        (F.unix_micros("arrived_at") + F.col("duration_ms") * F.lit(1000)).alias("_end"),
    )
    merged = merge_intervals(opened, ["sensor_id"], "_start", "_end", tie="seq", **kw)
    return merged.select(
        "sensor_id",
        F.timestamp_micros("_start").alias("opened_at"),
        F.timestamp_micros("_end").alias("closed_at"),
        F.col("members").alias("switches"),
    )


def gated(readings: DataFrame, switches: DataFrame, **kw) -> DataFrame:
    """Reading messages that arrive while a gate switch for their sensor is open."""
    intervals = gate_intervals(switches, **kw).select(
        "sensor_id", F.unix_micros("opened_at").alias("_start"), F.unix_micros("closed_at").alias("_end")
    )
    probes = readings.select(*tables.READINGS_COLUMNS).withColumn("_at", F.unix_micros("arrived_at"))
    passed = within_intervals(probes, intervals, ["sensor_id"], "_at", "_start", "_end", tie="seq", **kw)
    return passed.select(*tables.READINGS_COLUMNS)


def deduplicated(readings: DataFrame) -> DataFrame:
    """One row per distinct reading (sensor_id, ts_ms, temperature; NULLs equal): its first copy.

    Redelivered messages repeat a reading under a new seq; the copy with the smallest seq is
    kept. The aggregate is partial on the map side, so a hot sensor does not land in one task.
    """
    first = readings.groupBy("sensor_id", "ts_ms", "temperature").agg(
        F.min(F.struct("seq", "arrived_at")).alias("_first")
    )
    return first.select(
        F.col("_first.seq").alias("seq"), "sensor_id", "ts_ms", "temperature", F.col("_first.arrived_at").alias("arrived_at")
    )


def with_rooms(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each message with its sensor's room from the lookup table, or ``UNKNOWN ROOM``."""
    messages = tables.once_per(readings.select("seq", "sensor_id"), "seq")
    return room_of(messages, rooms).select("seq", "sensor_id", "room")


SILENCE_MS = 600_000


def silence_gaps(readings: DataFrame, min_gap_ms: int = SILENCE_MS, **kw) -> DataFrame:
    """Stretches of event time longer than ``min_gap_ms`` in which a sensor sent nothing.

    Per sensor, messages (once per seq) in event-time order; each pair of consecutive
    messages further apart than the limit is one silence: from the earlier event time to the
    later one. Used to find dead or disconnected sensors.
    """
    rows = running(
        readings.select("seq", "sensor_id", "ts_ms"), ["sensor_id"], ["ts_ms", "seq"],
        [Running("_prev_ts", "last", F.col("ts_ms"), include_current=False)],
        dedup_on_order=True, **kw,
    )
    gap = F.col("ts_ms") - F.col("_prev_ts")
    return rows.where(gap > F.lit(min_gap_ms)).select(
        "sensor_id",
        F.timestamp_millis("_prev_ts").alias("silent_from"),
        F.timestamp_millis("ts_ms").alias("silent_until"),
        gap.alias("gap_ms"),
    )


def clock_skew(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sensor: messages and the typical offset between arrival and event time, in ms.

    The median and the 5th/95th percentiles are approximate (``percentile_approx``), so a
    sensor with a third of all rows is still summarised in bounded memory. A clock running
    ahead shows as a negative offset.
    """
    offset = F.unix_millis("arrived_at") - F.col("ts_ms")
    messages = tables.once_per(readings.select("seq", "sensor_id", "ts_ms", "arrived_at"), "seq")
    return messages.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx(offset, 0.5, accuracy).alias("median_offset_ms"),
        F.percentile_approx(offset, 0.05, accuracy).alias("p05_offset_ms"),
        F.percentile_approx(offset, 0.95, accuracy).alias("p95_offset_ms"),
    )


# --- jobs over the input tables -------------------------------------------------------------


def jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return jump_alerts(tables.readings(spark, data_dir))


def jump_alert_skip_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return jump_alerts(tables.readings(spark, data_dir), skip_first=True)


def jump_alert_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    return jump_alerts_expiring(tables.readings(spark, data_dir))


def running_max_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_max(tables.readings(spark, data_dir))


def high_temp_count_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_count_by_shard(tables.readings(spark, data_dir))


def high_temp_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_count_by_key(tables.readings(spark, data_dir))


def readings_at_least_25(spark: SparkSession, data_dir: str) -> DataFrame:
    return at_least(tables.readings(spark, data_dir))


def sensor_id_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return id_tokens(tables.readings(spark, data_dir))


def freezing_alarm_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    _main, alarms = freezing_alarms(tables.readings(spark, data_dir))
    return alarms


def fire_risk_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return fire_risk(tables.readings(spark, data_dir), tables.smoke_levels(spark, data_dir))


def dynamic_threshold_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return dynamic_threshold_alerts(
        tables.readings(spark, data_dir), tables.threshold_updates(spark, data_dir)
    )


def current_threshold_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rules(tables.threshold_updates(spark, data_dir))


def room_alert_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_rate_by_room(tables.readings(spark, data_dir), tables.sensor_rooms(spark, data_dir))


def gate_open_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_intervals(tables.gate_switches(spark, data_dir))


def gated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return gated(tables.readings(spark, data_dir), tables.gate_switches(spark, data_dir))


def readings_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings written as a Parquet table below the shared folder, read back."""
    from eventide.session import run_dir

    path = f"{run_dir(spark, 'readings_deduplicated')}/table"
    deduplicated(tables.readings(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def rising_temperature_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    return rising_warning_messages(tables.readings(spark, data_dir))


def sensor_room_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rooms(tables.readings(spark, data_dir), tables.sensor_rooms(spark, data_dir))


def sensor_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return silence_gaps(tables.readings(spark, data_dir))


def sensor_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return clock_skew(tables.readings(spark, data_dir))


# --- DuckDB reference SQL over the input tables, used by the tests ---------------------------

# Non-NULL messages once per seq, each with the sensor's previous non-NULL message.
_PREVIOUS = """
WITH m AS (SELECT DISTINCT ON (seq) seq, sensor_id, ts_ms, temperature FROM readings WHERE temperature IS NOT NULL),
p AS (
  SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_t,
            lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_ts
  FROM m
)
"""

JUMP_ALERT_SQL = _PREVIOUS + """
SELECT seq, sensor_id, temperature, abs(temperature - coalesce(prev_t, 0.0)) AS diff
FROM p WHERE abs(temperature - coalesce(prev_t, 0.0)) > 1.7
"""
JUMP_ALERT_SKIP_FIRST_SQL = _PREVIOUS + """
SELECT seq, sensor_id, temperature, abs(temperature - prev_t) AS diff
FROM p WHERE prev_t IS NOT NULL AND abs(temperature - prev_t) > 1.7
"""
JUMP_ALERT_EXPIRING_SQL = _PREVIOUS + """
, q AS (SELECT *, CASE WHEN prev_ts IS NULL OR ts_ms - prev_ts > 3600000 THEN 0.0 ELSE prev_t END AS prev FROM p)
SELECT seq, sensor_id, temperature, abs(temperature - prev) AS diff FROM q WHERE abs(temperature - prev) > 1.5
"""
RUNNING_MAX_READING_SQL = """
WITH m AS (SELECT DISTINCT ON (seq) seq, sensor_id, ts_ms, temperature FROM readings WHERE temperature IS NOT NULL),
r AS (
  SELECT seq, sensor_id,
         max({'t': temperature, 's': seq, 'ts': ts_ms}) OVER (PARTITION BY sensor_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hot
  FROM m
)
SELECT seq, sensor_id, hot.s AS max_seq, hot.ts AS max_ts_ms, hot.t AS max_temperature FROM r
"""
READINGS_AT_LEAST_25_SQL = """
SELECT DISTINCT ON (seq) seq, sensor_id, ts_ms, temperature, arrived_at FROM readings WHERE temperature >= 25
"""
FREEZING_ALARM_SIDE_OUTPUT_SQL = """
SELECT DISTINCT ON (seq) seq, sensor_id, 'Freezing Alarm for ' || sensor_id AS message FROM readings WHERE temperature < 32
"""
FIRE_RISK_ALERT_SQL = """
WITH u AS (
  SELECT seq, sensor_id, ts_ms, temperature, NULL::VARCHAR AS level, true AS is_data FROM readings
  UNION ALL
  SELECT seq, NULL, NULL, NULL,
         CASE WHEN upper(trim(level)) IN ('HIGH', 'LOW') THEN upper(trim(level)) END, false FROM smoke_levels
),
m AS (SELECT DISTINCT ON (seq) * FROM u),
s AS (SELECT *, last_value(level IGNORE NULLS) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur FROM m)
SELECT seq, sensor_id, temperature, 'Risk of fire!' AS message, epoch_ms(ts_ms) AS event_time
FROM s WHERE is_data AND coalesce(cur, 'LOW') = 'HIGH' AND temperature > 100
"""
DYNAMIC_THRESHOLD_ALERT_SQL = """
WITH u AS (
  SELECT seq, sensor_id, temperature, NULL::DOUBLE AS threshold, true AS is_data FROM readings WHERE temperature IS NOT NULL
  UNION ALL
  SELECT seq, sensor_id, NULL, threshold, false FROM threshold_updates WHERE threshold IS NOT NULL
),
m AS (SELECT DISTINCT ON (seq) * FROM u),
s AS (
  SELECT *,
    last_value(threshold IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rule,
    last_value(temperature IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM m
)
SELECT seq, sensor_id, temperature, abs(temperature - coalesce(prev, 0.0)) AS diff, rule AS threshold
FROM s WHERE is_data AND rule IS NOT NULL AND rule <> 0.0 AND abs(temperature - coalesce(prev, 0.0)) > rule
"""
CURRENT_THRESHOLD_RULES_SQL = """
WITH l AS (
  SELECT sensor_id, arg_max(threshold, seq) AS threshold, max(seq) AS seq
  FROM threshold_updates WHERE threshold IS NOT NULL GROUP BY sensor_id
)
SELECT sensor_id, threshold, seq FROM l WHERE threshold <> 0.0
"""
ROOM_ALERT_RATE_HOURLY_SQL = _PREVIOUS + """
, a AS (SELECT * FROM p WHERE abs(temperature - coalesce(prev_t, 0.0)) > 1.7)
SELECT coalesce(r.room, 'UNKNOWN ROOM') AS room, date_trunc('hour', epoch_ms(a.ts_ms)) AS hour_start,
       count(*) AS alerts, count(DISTINCT a.sensor_id) AS sensors
FROM a LEFT JOIN sensor_rooms r ON a.sensor_id = r.sensor_id GROUP BY 1, 2
"""
GATE_OPEN_INTERVALS_SQL = """
WITH s AS (
  SELECT DISTINCT ON (seq) seq, sensor_id, epoch_us(arrived_at) AS st, epoch_us(arrived_at) + duration_ms * 1000 AS en
  FROM gate_switches WHERE duration_ms > 0
),
r AS (
  SELECT *, max(en) OVER (PARTITION BY sensor_id ORDER BY st, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM s
),
g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR st > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY sensor_id ORDER BY st, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM r
)
SELECT sensor_id, make_timestamp(min(st)) AS opened_at, make_timestamp(max(en)) AS closed_at, count(*) AS switches
FROM g GROUP BY sensor_id, grp
"""
GATED_READINGS_SQL = """
WITH s AS (
  SELECT DISTINCT ON (seq) sensor_id, arrived_at AS st, arrived_at + duration_ms * INTERVAL 1 MILLISECOND AS en
  FROM gate_switches WHERE duration_ms > 0
),
m AS (SELECT DISTINCT ON (seq) seq, sensor_id, ts_ms, temperature, arrived_at FROM readings)
SELECT m.* FROM m WHERE EXISTS (
  SELECT 1 FROM s WHERE s.sensor_id = m.sensor_id AND s.st <= m.arrived_at AND m.arrived_at < s.en
)
"""
READINGS_DEDUPLICATED_SQL = """
SELECT DISTINCT ON (sensor_id, ts_ms, temperature) seq, sensor_id, ts_ms, temperature, arrived_at
FROM readings ORDER BY sensor_id, ts_ms, temperature, seq
"""
SENSOR_ROOM_LOOKUP_SQL = """
WITH m AS (SELECT DISTINCT ON (seq) seq, sensor_id FROM readings)
SELECT m.seq, m.sensor_id, coalesce(r.room, 'UNKNOWN ROOM') AS room FROM m LEFT JOIN sensor_rooms r ON m.sensor_id = r.sensor_id
"""
SENSOR_SILENCE_GAPS_SQL = """
WITH m AS (SELECT DISTINCT ON (seq) seq, sensor_id, ts_ms FROM readings),
p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS prev_ts FROM m)
SELECT sensor_id, epoch_ms(prev_ts) AS silent_from, epoch_ms(ts_ms) AS silent_until, ts_ms - prev_ts AS gap_ms
FROM p WHERE ts_ms - prev_ts > 600000
"""
SENSOR_ID_TOKENS_SQL = """
WITH m AS (SELECT DISTINCT ON (seq) seq, sensor_id FROM readings WHERE temperature >= 25),
s AS (SELECT seq, sensor_id, rtrim(sensor_id, '_') AS st FROM m),
a AS (
  SELECT seq, CASE WHEN st = '' AND sensor_id <> '' THEN []::VARCHAR[] ELSE string_split(st, '_') END AS parts FROM s
)
SELECT seq, CAST(i AS INTEGER) AS pos, parts[i] AS token FROM a, range(1, len(parts) + 1) r(i)
"""
RESUMABLE_READING_INGEST_SQL = """
SELECT DISTINCT ON (seq) seq, sensor_id, ts_ms, temperature, arrived_at FROM readings
"""
READINGS_PARQUET_BY_LOAD_DAY_SQL = """
SELECT sensor_id, ts_ms, temperature, strftime(arrived_at, '%Y%m%d') AS day
FROM (SELECT DISTINCT ON (seq) * FROM readings)
"""
READINGS_TEXT_BY_EVENT_DAY_SQL = """
WITH m AS (SELECT DISTINCT ON (seq) seq, sensor_id, ts_ms, temperature FROM readings)
SELECT strftime(timezone('Asia/Shanghai', epoch_ms(ts_ms)::TIMESTAMPTZ), '%Y%m%d') AS day,
       'SensorReading{id=''' || sensor_id || ''', timestamp=' || CAST(ts_ms AS VARCHAR) || ', temperature='
       || coalesce(CAST(temperature AS VARCHAR), 'null') || '}' AS line
FROM m
"""
