"""Readers for the input tables, one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of each input table, as the readers expose them.
READINGS_COLUMNS = ["seq", "sensor_id", "ts_ms", "temperature", "arrived_at"]
ORDER_COLUMNS = ["order_id", "user_id", "product", "amount", "ts"]
TOPIC_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "broker_ts", "msg_key", "value"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir/name.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature messages: seq, sensor_id, ts_ms, temperature, arrived_at."""
    return table(spark, data_dir, "readings").select(*READINGS_COLUMNS)


def smoke_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "smoke_levels").select("seq", "level", "arrived_at")


def threshold_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "threshold_updates").select(
        "seq", "sensor_id", "threshold", "arrived_at"
    )


def gate_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "gate_switches").select(
        "seq", "sensor_id", "duration_ms", "arrived_at"
    )


def sensor_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sensor_rooms").select("sensor_id", "room", "updated_at")


def topic_messages(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Raw bus records, optionally only some topics (the filter reaches the Parquet scan)."""
    df = table(spark, data_dir, "topic_messages").select(*TOPIC_COLUMNS)
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def web_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "web_orders").select(*ORDER_COLUMNS)


def store_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "store_orders").select(*ORDER_COLUMNS)


def word_freqs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "word_freqs").select("word", "frequency")


def messages_once(df: DataFrame) -> DataFrame:
    """Bus records with one row per (topic, partition, offset); consumer replays repeat them."""
    return df.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])


def once_per(df: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key`` where equal keys are exact copies (redelivery or replay)."""
    return df.dropDuplicates([key])


def inline_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Literal rows as a table, such as a handful of control rules."""
    return spark.createDataFrame(rows, schema)
