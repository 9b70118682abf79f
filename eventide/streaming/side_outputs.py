"""Main and side outputs from one stream: each micro-batch is routed to two sinks.

A micro-batch is persisted once and written twice (main and side folder), each under its batch
id so that a retried batch replaces its own files. The freezing-alarm job passes every reading
to the main output and one alarm per reading below 32 degrees to the side output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.sensor_alerts import FREEZING_LIMIT, FREEZING_PREFIX
from eventide.session import run_dir
from eventide.sources import tables
from eventide.sources.stored_log import run_to_end
from eventide.streaming.replay import readings_in_order, readings_stream, run_until_done


def split_outputs(
    rows: DataFrame,
    main: Callable[[DataFrame], DataFrame],
    side: Callable[[DataFrame], DataFrame],
    main_path: str,
    side_path: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start a stream writing ``main(batch)`` and ``side(batch)`` per micro-batch."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            main(batch).write.mode("overwrite").parquet(f"{main_path}/batch={batch_id}")
            side(batch).write.mode("overwrite").parquet(f"{side_path}/batch={batch_id}")
        finally:
            batch.unpersist()

    trigger = trigger or {"availableNow": True}
    return rows.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def freezing_alarm_stream(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(main output: every reading, side output: freezing alarms) after replaying the readings."""
    run = run_dir(spark, "freezing_alarm_stream")
    main_path, side_path = f"{run}/main", f"{run}/side"
    rows = readings_stream(spark, data_dir)

    def alarms(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("temperature") < F.lit(FREEZING_LIMIT)).select(
            "seq", "sensor_id", F.concat(F.lit(FREEZING_PREFIX), F.col("sensor_id")).alias("message")
        )

    query = split_outputs(rows, lambda b: b, alarms, main_path, side_path, f"{run}/checkpoint")
    run_until_done(query)
    main = spark.read.schema(tables.readings(spark, data_dir).schema).parquet(main_path).select(*tables.READINGS_COLUMNS)
    side = spark.read.schema("seq bigint, sensor_id string, message string").parquet(side_path).select(
        "seq", "sensor_id", "message"
    )
    return main, side


def late_split_stream(spark: SparkSession, data_dir: str, *, delay_ms: int = 5_000, batches: int = 4) -> tuple[DataFrame, DataFrame]:
    """(on-time rows, late rows) of the readings replayed as a stream in arrival order.

    A row is late when its event time is below the largest event time of all earlier rows minus
    ``delay_ms``; the largest event time so far is stored per batch id, so each micro-batch
    continues from the previous one and a retried batch recomputes the same split.
    """
    from eventide.operators.scan import Running, running
    from eventide.operators.watermark import event_time
    from eventide.streaming import sinks

    run = run_dir(spark, "late_split_stream")
    rows = readings_in_order(spark, data_dir, batches)
    state_path, main_path, side_path = f"{run}/state", f"{run}/main", f"{run}/side"

    def split(batch: DataFrame, batch_id: int) -> None:
        prev = sinks.latest_batch_state(spark, state_path, batch_id, "max_ts bigint").agg(F.max("max_ts")).first()[0]
        scanned = running(batch, [], "seq", [Running("_before", "max", F.col("ts_ms"), include_current=False)],
                          dedup_on_order=True)
        before = F.col("_before") if prev is None else F.greatest(F.col("_before"), F.lit(prev))
        flagged = scanned.withColumn("late", F.coalesce(F.col("ts_ms") < before - F.lit(delay_ms), F.lit(False)))
        out = flagged.select("seq", "sensor_id", event_time("ts_ms").alias("event_time"), "temperature", "late")
        out.persist()
        try:
            out.where(~F.col("late")).write.mode("overwrite").parquet(f"{main_path}/batch={batch_id}")
            out.where(F.col("late")).write.mode("overwrite").parquet(f"{side_path}/batch={batch_id}")
        finally:
            out.unpersist()
        top = batch.agg(F.max("ts_ms")).first()[0]
        seen = [v for v in (prev, top) if v is not None]
        sinks.write_batch_state(
            spark.createDataFrame([(max(seen) if seen else None,)], "max_ts bigint"), state_path, batch_id
        )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Several steps read the batch; without this each would read the source again.
        batch.persist()
        try:
            split(batch, batch_id)
        finally:
            batch.unpersist()

    run_to_end(rows.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{run}/checkpoint").start())
    schema = "seq bigint, sensor_id string, event_time timestamp, temperature double, late boolean"
    cols = ["seq", "sensor_id", "event_time", "temperature", "late"]
    read = [spark.read.schema(schema).parquet(p).select(*cols) for p in (main_path, side_path)]
    return read[0], read[1]


def late_readings_split_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both outputs of the streamed lateness split, read back together with their ``late`` flag."""
    on_time, late = late_split_stream(spark, data_dir)
    return on_time.unionByName(late)
