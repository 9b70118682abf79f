"""Message-bus source: a topic as a stream of bus records.

In production the streaming jobs read the bus directly; the record layout matches the stored
``topic_messages`` table (topic, partition, offset, broker time, key, value), so the same
decoders run on the live stream and on replays of the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_stream(
    spark: SparkSession, servers: str, topic: str, *, starting_offsets: str = "latest"
) -> DataFrame:
    """Subscribe to ``topic`` on a Kafka cluster (needs the Spark Kafka connector on the
    classpath); returns records with the stored table's column names."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )
