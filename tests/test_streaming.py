"""Streaming jobs, replayed from the stored tables, hold exactly what the batch logic computes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import sensor_alerts, sensor_windows
from eventide.sources import tables
from reference import multiset_diff, rows_of_spark


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def same_rows(a, b):
    only_a, only_b = multiset_diff(rows_of_spark(a), rows_of_spark(b))
    assert not only_a and not only_b, (only_a[:5], only_b[:5])


def test_early_counts_end_with_final_window_counts(spark, small):
    readings = tables.readings(spark, small)
    early = sensor_windows.early_counts(readings)
    final = early.where("final").select("sensor_id", "window_end", "readings")
    same_rows(final, sensor_windows.window_count(readings))
    non_decreasing = early.where(~F.col("final")).groupBy("sensor_id", "window_end").agg(
        F.max("readings").alias("m")
    ).join(final, ["sensor_id", "window_end"]).where(F.col("m") > F.col("readings"))
    assert non_decreasing.count() == 0


def test_room_lookup_each_batch_sees_current_table(spark, small, tmp_path):
    from eventide.streaming.lookups import enrich_each_batch
    from eventide.streaming.replay import readings_stream, run_until_done

    rooms_path = str(tmp_path / "rooms")
    tables.sensor_rooms(spark, small).write.parquet(rooms_path)
    seen = []

    def sink(df, batch_id):
        seen.append(df.where(F.col("room") != "UNKNOWN ROOM").count())

    q = enrich_each_batch(
        readings_stream(spark, small), lambda: spark.read.parquet(rooms_path), sink, str(tmp_path / "ck")
    )
    run_until_done(q)
    want = sensor_alerts.with_rooms(tables.readings(spark, small), tables.sensor_rooms(spark, small))
    assert sum(seen) == want.where(F.col("room") != "UNKNOWN ROOM").count()


@pytest.mark.parametrize("skip_first", [False, True])
def test_stateful_jump_alert_stream_equals_batch(spark, small, skip_first):
    from eventide.streaming.stateful import jump_alert_streaming_job

    got = jump_alert_streaming_job(spark, small, skip_first=skip_first)
    same_rows(got, sensor_alerts.jump_alerts(tables.readings(spark, small), skip_first=skip_first))


def test_order_window_stats_from_csv_stream(spark, small):
    from eventide.plans import orders
    from eventide.streaming.orders import order_window_stats_stream

    same_rows(order_window_stats_stream(spark, small), orders.window_order_stats(tables.web_orders(spark, small)))


@pytest.mark.parametrize("files", [2, 7])
def test_stream_results_do_not_depend_on_batch_cuts(spark, small, files):
    from eventide.plans import orders
    from eventide.streaming.orders import order_window_stats_stream
    from eventide.streaming.stateful import jump_alert_streaming_job

    same_rows(
        order_window_stats_stream(spark, small, files=files),
        orders.window_order_stats(tables.web_orders(spark, small)),
    )
    same_rows(
        jump_alert_streaming_job(spark, small, batches=files),
        sensor_alerts.jump_alerts(tables.readings(spark, small)),
    )


def test_freezing_alarm_main_and_side_outputs(spark, small):
    from eventide.streaming.side_outputs import freezing_alarm_stream

    main, side = freezing_alarm_stream(spark, small)
    want_main, want_side = sensor_alerts.freezing_alarms(tables.readings(spark, small))
    same_rows(main, want_main)
    same_rows(side, want_side)


def test_late_split_stream_equals_batch(spark, small):
    from eventide.streaming.side_outputs import late_split_stream

    on_time, late = late_split_stream(spark, small)
    want_on_time, want_late = sensor_windows.late_outputs(tables.readings(spark, small))
    same_rows(on_time, want_on_time)
    same_rows(late, want_late)
    assert late.count() > 0
