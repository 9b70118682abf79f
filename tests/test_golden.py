"""Small hand-built inputs with known results, including each semantic boundary.

Every ordered operator is also run with tiny blocks (``rows_per_block=2``) so that the
carry between blocks is exercised on the same rows.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators.intervals import merge_intervals
from eventide.operators.timers import rising_warnings
from eventide.plans import orders, sensor_alerts, sensor_windows

BLOCKS = [None, 2]
T0 = dt.datetime(2025, 3, 14, 8, 0, 0)


def readings(spark, rows, sensor="s1"):
    """rows: (value, seconds) in arrival order; seq, event time and arrival follow the order."""
    data = []
    for i, (value, sec) in enumerate(rows):
        ms = int(round(sec * 1000))
        data.append((i + 1, sensor, 1_741_939_200_000 + ms, value, T0 + dt.timedelta(milliseconds=ms)))
    return spark.createDataFrame(data, "seq long, sensor_id string, ts_ms long, temperature double, arrived_at timestamp")


def values(df, col):
    return sorted(r[col] for r in df.collect())


@pytest.mark.parametrize("blocks", BLOCKS)
def test_threshold_filter_and_freezing_side_output(spark, blocks):
    df = readings(spark, [(24.9, 1), (25.0, 2), (32.0, 3)])
    assert values(sensor_alerts.at_least(df), "temperature") == [25.0, 32.0]
    main, alarms = sensor_alerts.freezing_alarms(df)
    assert main.count() == 3
    assert sorted(r.seq for r in alarms.collect()) == [1, 2]
    assert {r.message for r in alarms.collect()} == {"Freezing Alarm for s1"}


@pytest.mark.parametrize("blocks", BLOCKS)
def test_running_max_tie_goes_to_later(spark, blocks):
    df = readings(spark, [(5.0, 1), (5.0, 2), (4.0, 3)])
    out = sensor_alerts.running_max(df, rows_per_block=blocks).orderBy("seq").collect()
    assert [(r.seq, r.max_seq, r.max_temperature) for r in out] == [(1, 1, 5.0), (2, 2, 5.0), (3, 2, 5.0)]


@pytest.mark.parametrize("blocks", BLOCKS)
def test_jump_alerts_first_reading_compared_with_zero(spark, blocks):
    df = readings(spark, [(70.0, 1), (72.0, 2), (75.0, 3), (None, 4)])
    x1 = sensor_alerts.jump_alerts(df, 2.0, rows_per_block=blocks).orderBy("seq").collect()
    assert [(r.temperature, r.diff) for r in x1] == [(70.0, 70.0), (75.0, 3.0)]
    x2 = sensor_alerts.jump_alerts(df, 2.0, skip_first=True, rows_per_block=blocks).collect()
    assert [(r.temperature, r.diff) for r in x2] == [(75.0, 3.0)]


@pytest.mark.parametrize("blocks", BLOCKS)
def test_jump_alert_memory_expires_after_idle_hour(spark, blocks):
    df = readings(spark, [(70.0, 0), (70.0, 1800), (70.0, 9000)])
    out = sensor_alerts.jump_alerts_expiring(df, rows_per_block=blocks).orderBy("seq").collect()
    assert [(r.seq, r.diff) for r in out] == [(1, 70.0), (3, 70.0)]


@pytest.mark.parametrize("blocks", BLOCKS)
def test_rising_warning_fires_once_and_fall_cancels(spark, blocks):
    df = readings(spark, [(10.0, 0), (11.0, 0.2), (11.0, 0.6), (12.0, 1.3), (9.0, 1.5)])
    out = rising_warnings(df, rows_per_block=blocks).collect()
    assert [r.fired_at for r in out] == [T0 + dt.timedelta(seconds=1.2)]


def brute_rising(rows, duration):
    prev, timer, fired = 0.0, None, []
    for v, t in rows:
        if v is None:
            continue
        if timer is not None and timer <= t:
            fired.append(timer)
            timer = None
        if prev != 0.0:
            if v < prev:
                timer = None
            elif v > prev and timer is None:
                timer = t + duration
        prev = v
    if timer is not None:
        fired.append(timer)
    return fired


@pytest.mark.parametrize("blocks", BLOCKS)
def test_rising_warning_matches_direct_fold(spark, blocks):
    import random

    rnd = random.Random(7)
    rows, t, v = [], 0.0, 50.0
    for _ in range(300):
        t += rnd.choice([0.1, 0.3, 0.5, 0.9, 1.2])
        v = rnd.choice([v, v + 0.5, v - 0.5, 0.0, v + 1])
        rows.append((None if rnd.random() < 0.05 else v, round(t, 1)))
    df = readings(spark, rows)
    got = sorted(round((r.fired_at - T0).total_seconds(), 3) for r in rising_warnings(df, rows_per_block=blocks).collect())
    want = sorted(round(x, 3) for x in brute_rising(rows, 1.0))
    assert got == want


@pytest.mark.parametrize("blocks", BLOCKS)
def test_fire_risk_uses_latest_global_level(spark, blocks):
    data = [(1, "s1", 1000, 101.0), (3, "s1", 3000, 100.0), (4, "s2", 4000, 101.0), (6, "s1", 6000, 101.0)]
    r = spark.createDataFrame(data, "seq long, sensor_id string, ts_ms long, temperature double")
    smoke = spark.createDataFrame([(2, " high"), (5, "LOW"), (7, None)], "seq long, level string")
    out = sensor_alerts.fire_risk(r, smoke, rows_per_block=blocks).collect()
    assert [(x.seq, x.message) for x in out] == [(4, "Risk of fire!")]


@pytest.mark.parametrize("blocks", BLOCKS)
def test_dynamic_threshold_delete_does_not_bring_rule_back(spark, blocks):
    r = spark.createDataFrame(
        [(10, "s", 10.0), (20, "s", 11.0), (30, "s", 15.0), (40, "s", 30.0)], "seq long, sensor_id string, temperature double"
    )
    u = spark.createDataFrame([(15, "s", 2.0), (35, "s", 0.0), (36, "s", None)], "seq long, sensor_id string, threshold double")
    out = sensor_alerts.dynamic_threshold_alerts(r, u, rows_per_block=blocks).collect()
    assert [(x.temperature, x.diff, x.threshold) for x in out] == [(15.0, 4.0, 2.0)]
    rules = sensor_alerts.current_rules(u).collect()
    assert rules == []


@pytest.mark.parametrize("blocks", BLOCKS)
def test_gate_overlapping_switches_pass_once(spark, blocks):
    switches = spark.createDataFrame(
        [(1, "s1", 10_000, T0), (2, "s1", 1_000, T0 + dt.timedelta(seconds=2)), (3, "s1", -5, T0)],
        "seq long, sensor_id string, duration_ms long, arrived_at timestamp",
    )
    df = readings(spark, [(1.0, 2.5), (2.0, 5), (3.0, 10)])
    got = sensor_alerts.gated(df, switches, rows_per_block=blocks).collect()
    assert sorted(r.seq for r in got) == [1, 2]
    intervals = sensor_alerts.gate_intervals(switches, rows_per_block=blocks).collect()
    assert [(r.opened_at, r.closed_at, r.switches) for r in intervals] == [(T0, T0 + dt.timedelta(seconds=10), 2)]


def test_touching_intervals_merge(spark):
    df = spark.createDataFrame([("k", 1, 0, 10), ("k", 2, 10, 20), ("k", 3, 21, 22)], "k string, id long, s long, e long")
    out = sorted(tuple(r) for r in merge_intervals(df, ["k"], "s", "e", tie="id").collect())
    assert out == [("k", 0, 20, 2), ("k", 21, 22, 1)]


LATE_TIMES = [1, 16, 11, 10.5, 2, 21, 3]


@pytest.mark.parametrize("blocks", BLOCKS)
def test_late_rows_against_watermark(spark, blocks):
    df = readings(spark, [(1.0, t) for t in LATE_TIMES])
    late = sensor_windows.late_split(df, rows_per_block=blocks).where("late").collect()
    assert sorted(r.seq for r in late) == [4, 5, 7]


@pytest.mark.parametrize("blocks", BLOCKS)
def test_window_counts_divert_only_closed_windows(spark, blocks):
    df = readings(spark, [(1.0, t) for t in LATE_TIMES])
    counts, late = sensor_windows.window_count_split_late(df, rows_per_block=blocks)
    base = 1_741_939_200
    got = sorted((int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()) - base, r.readings) for r in counts.collect())
    assert got == [(10, 1), (20, 3), (30, 1)]
    assert sorted(r.seq for r in late.collect()) == [5, 7]


@pytest.mark.parametrize("blocks", BLOCKS)
def test_window_counts_with_allowed_lateness(spark, blocks):
    df = readings(spark, [(1.0, t) for t in LATE_TIMES])
    out = sensor_windows.window_count_updates(df, lateness_ms=5_000, rows_per_block=blocks).collect()
    base = 1_741_939_200
    got = sorted((int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()) - base, r.cnt, r.kind) for r in out)
    assert got == [(10, 1, "first"), (10, 2, "update"), (20, 3, "first"), (30, 1, "first")]


@pytest.mark.parametrize("blocks", BLOCKS)
def test_rolling_sum_keeps_first_other_field(spark, blocks):
    df = spark.createDataFrame(
        [(1, 1, "p2", 2), (2, 2, "p1", 3), (3, 2, "p4", 2), (4, 1, "p3", 5), (4, 1, "p3", 5), (5, 1, None, None)],
        "order_id long, user_id long, product string, amount int",
    )
    out = orders.rolling_amount(df, rows_per_block=blocks).orderBy("order_id").collect()
    assert [(r.user_id, r.amount_sum, r.product) for r in out] == [
        (1, 2, "p2"), (2, 3, "p1"), (2, 5, "p1"), (1, 7, "p2"), (1, 7, "p2"),
    ]


def test_word_count_and_having(spark):
    words = spark.createDataFrame([("Hello", 1), ("Ciao", 1), ("Hello", 1), (None, None)], "word string, frequency long")
    assert [tuple(r) for r in orders.word_totals_sql(words).collect()] == [(None, None), ("Ciao", 1), ("Hello", 2)]
    assert [tuple(r) for r in orders.words_with_total(words).collect()] == [("Hello", 2)]


def test_unions(spark):
    left = spark.createDataFrame([(1, "beer", 3), (1, "diaper", 4), (3, "rubber", 2)], "user_id long, product string, amount int")
    right = spark.createDataFrame([(2, "pen", 3), (2, "rubber", 3), (4, "beer", 1)], "user_id long, product string, amount int")
    assert sorted(tuple(r) for r in orders.union_filtered(left, right).collect()) == [
        (1, "beer", 3), (1, "diaper", 4), (4, "beer", 1)
    ]
    assert sorted(tuple(r) for r in orders.union_then_filter(left, right).collect()) == [
        (1, "beer", 3), (1, "diaper", 4), (2, "pen", 3), (2, "rubber", 3)
    ]


def test_order_window_stats(spark):
    t = dt.datetime(2019, 12, 12)
    rows = [(1, "beer", 3, 1), (1, "diaper", 4, 2), (2, "pen", 3, 4), (2, "rubber", 3, 6), (3, "rubber", 2, 5), (4, "beer", 1, 8)]
    df = spark.createDataFrame(
        [(i + 1, u, p, a, t + dt.timedelta(seconds=s)) for i, (u, p, a, s) in enumerate(rows)],
        "order_id long, user_id long, product string, amount int, ts timestamp",
    )
    out = sorted(tuple(r) for r in orders.window_order_stats(df).collect())
    assert out == [("2019-12-12 00:00:00.000", 3, 10, 3), ("2019-12-12 00:00:05.000", 3, 6, 2)]


def topic(spark, values, topic_name):
    rows = [(topic_name, 0, i, T0 + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, msg_key string, value string"
    )


def test_clock_skew_percentiles_close_to_exact(spark, sf001):
    from eventide.sources import tables

    readings = tables.readings(spark, sf001)
    got = {r.sensor_id: r for r in sensor_alerts.clock_skew(readings).collect()}
    offsets = {}
    for r in readings.dropDuplicates(["seq"]).select(
        "sensor_id", (F.unix_millis("arrived_at") - F.col("ts_ms")).alias("o")
    ).collect():
        offsets.setdefault(r.sensor_id, []).append(r.o)
    for sensor, values in offsets.items():
        values.sort()
        n = len(values)
        assert got[sensor].messages == n
        rank = sum(1 for v in values if v <= got[sensor].median_offset_ms)
        assert abs(rank - n / 2) <= max(2, n * 0.01)


def test_sql_function_epoch_to_local(spark):
    from eventide.functions.sql import register_sql_functions

    register_sql_functions(spark)
    assert spark.sql("SELECT epoch_to_local('1587975971431') AS t").first().t == "2020-04-27 16:26:11"


def test_user_hooks_match_built_ins(spark, sf001):
    import pandas as pd

    from eventide.operators.custom import flat_map, window_apply, window_reduce
    from eventide.sources import tables

    r = tables.readings(spark, sf001).dropDuplicates(["seq"]).where(F.col("temperature").isNotNull())

    def split_ids(pdf, context):
        rows = [(s, t) for s, sid in zip(pdf["seq"], pdf["sensor_id"]) for t in sid.split(context)]
        return pd.DataFrame(rows, columns=["seq", "token"])

    tokens = flat_map(r.select("seq", "sensor_id"), split_ids, "seq long, token string", setup=lambda: "_")
    assert tokens.count() == r.select(F.explode(F.split("sensor_id", "_"))).count()

    def min_max(pdf):
        return pd.DataFrame({
            "sensor_id": [pdf["sensor_id"].iloc[0]], "window_end_ms": [pdf["window_end_ms"].iloc[0]],
            "lo": [pdf["temperature"].min()], "hi": [pdf["temperature"].max()],
        })

    applied = window_apply(r, ["sensor_id"], "ts_ms", 1_800_000, min_max, "sensor_id string, window_end_ms long, lo double, hi double")
    builtin = r.groupBy("sensor_id", (F.col("ts_ms") - F.pmod("ts_ms", F.lit(1_800_000)) + 1_800_000).alias("window_end_ms")).agg(
        F.min("temperature").alias("lo"), F.max("temperature").alias("hi")
    )
    assert sorted(tuple(x) for x in applied.collect()) == sorted(tuple(x) for x in builtin.collect())

    def part(g):
        return pd.DataFrame({
            "sensor_id": [g["sensor_id"].iloc[0]], "window_start_ms": [g["window_start_ms"].iloc[0]],
            "window_end_ms": [g["window_end_ms"].iloc[0]], "s": [g["temperature"].sum()], "n": [len(g)],
        })

    def merge(g):
        return pd.DataFrame({
            "sensor_id": [g["sensor_id"].iloc[0]], "window_end_ms": [g["window_end_ms"].iloc[0]],
            "avg": [g["s"].sum() / g["n"].sum()],
        })

    reduced = window_reduce(
        r, ["sensor_id"], "ts_ms", 1_800_000, part, merge,
        "sensor_id string, window_start_ms long, window_end_ms long, s double, n long",
        "sensor_id string, window_end_ms long, avg double",
    ).collect()
    want = {
        (x.sensor_id, x.e): x.avg
        for x in r.groupBy("sensor_id", (F.col("ts_ms") - F.pmod("ts_ms", F.lit(1_800_000)) + 1_800_000).alias("e"))
        .agg(F.avg("temperature").alias("avg")).collect()
    }
    assert len(reduced) == len(want)
    assert all(abs(x.avg - want[(x.sensor_id, x.window_end_ms)]) < 1e-9 for x in reduced)


def test_running_sum_with_null_keys_across_blocks(spark):
    from eventide.operators.scan import Running, running

    rows = [(i, None if i % 3 == 0 else f"k{i % 2}", 1) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "seq long, k string, one long")
    want = {}
    counts = {}
    for seq, k, _ in rows:
        counts[k] = counts.get(k, 0) + 1
        want[seq] = counts[k]
    for blocks in (None, 4):
        out = running(df, ["k"], "seq", [Running("c", "sum", F.col("one"))], rows_per_block=blocks).collect()
        assert {r.seq: r.c for r in out} == want
