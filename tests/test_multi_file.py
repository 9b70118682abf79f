"""Streamed jobs give their batch results also when tables are stored as several files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide.operators import windows
from eventide.plans import orders, sensor_alerts, sensor_windows
from eventide.sources import tables
from eventide.streaming import  side_outputs, sinks, stateful
from eventide.streaming import orders as order_streams
from reference import multiset_diff, rows_of_spark


@pytest.fixture(scope="module", params=["in order", "hashed"])
def spread(request, spark, data_root, tmp_path_factory):
    """Tables as 6 files, each read by a task of its own."""
    source = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path_factory.mktemp("spread"))
    for name, order, key in (("readings", "seq", "sensor_id"), ("topic_messages", "broker_ts", "kafka_offset"), ("web_orders", "order_id", "user_id")):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        parts = table.repartitionByRange(6, order) if request.param == "in order" else table.repartition(6, key)
        parts.write.parquet(f"{folder}/{name}.parquet")
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "1g")
    yield folder
    spark.conf.set("spark.sql.files.openCostInBytes", cost)


def _same(a, b):
    only_a, only_b = multiset_diff(rows_of_spark(a), rows_of_spark(b))
    assert not only_a and not only_b, (only_a[:5], only_b[:5])


def test_streams_equal_their_batch_forms(spark, spread):
    _same(side_outputs.late_readings_split_stream(spark, spread), sensor_windows.late_readings_split(spark, spread))
    _same(stateful.jump_alert_streaming_job(spark, spread), sensor_alerts.jump_alert(spark, spread))
    _same(order_streams.order_window_stats_stream(spark, spread), orders.order_window_stats(spark, spread))


# The rows below are made up for the tests.


def test_text_table_options_keep_text_exactly(spark, tmp_path):
    rows = [(" a ", "\\N"), ("\\\\N", None), ("", "  "), ("\t", 'q"|')]
    df = spark.createDataFrame(rows, "column1 string, column2 string")
    options = sinks.text_table_options()
    df.select(*[sinks.escape_marker(F.col(c)).alias(c) for c in df.columns]).write.options(**options).csv(str(tmp_path / "t"))
    back = spark.read.schema(df.schema).options(**options).csv(str(tmp_path / "t"))
    got = back.select(*[sinks.unescape_marker(F.col(c)).alias(c) for c in df.columns]).collect()
    assert sorted(map(str, got)) == sorted(map(str, df.collect()))


def test_no_early_row_when_the_watermark_closes_the_window(spark):
    rows = [(1, "s", 1_000), (2, "s", 14_999), (3, "s", 40_000)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts_ms bigint")
    counts = windows.early_window_counts(df, ["sensor_id"], 10_000, delay_ms=5_000)
    first = counts.where(F.unix_millis("window_end") == 10_000).select(F.unix_millis("eval_time").alias("at"), "readings", "final")
    # The second message sees watermark -4000 and fires early; the third sees 9999, which closes.
    assert sorted(map(tuple, first.collect())) == [(-4_000, 1, False), (9_999, 1, True)]
