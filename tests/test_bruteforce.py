"""Queries without a SQL statement of their result, checked against direct Python folds over the
collected rows of the smallest table set (and the table set with odd rows)."""

from __future__ import annotations

import datetime as dt
import os
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.plans import orders, sensor_alerts
from eventide.sources import tables

SCALES = ["sf0.001", "odd"]


def messages(spark, data_dir):
    rows = tables.readings(spark, data_dir).dropDuplicates(["seq"]).collect()
    return sorted(rows, key=lambda r: r.seq)


def shard(sensor_id: str) -> int:
    return zlib.crc32(sensor_id.encode("utf-8")) % 4


@pytest.mark.parametrize("scale", SCALES)
def test_high_temp_counts(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    by_shard, by_key, want_shard, want_key = defaultdict(int), defaultdict(int), set(), set()
    shard10 = defaultdict(int)
    for r in messages(spark, d):
        if r.temperature is not None and r.temperature > 80:
            by_shard[shard(r.sensor_id)] += 1
            want_shard.add((r.seq, shard(r.sensor_id), by_shard[shard(r.sensor_id)]))
        if r.temperature is not None and r.temperature > 10:
            by_key[r.sensor_id] += 1
            shard10[shard(r.sensor_id)] += 1
            want_key.add((r.seq, r.sensor_id, by_key[r.sensor_id], shard10[shard(r.sensor_id)]))
    got_shard = {tuple(x) for x in sensor_alerts.high_temp_count_by_shard(spark, d).collect()}
    got_key = {tuple(x) for x in sensor_alerts.high_temp_count_by_key(spark, d).collect()}
    assert got_shard == want_shard
    assert got_key == want_key


@pytest.mark.parametrize("scale", SCALES)
def test_rising_warnings(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    state = {}
    fired = []
    second = dt.timedelta(seconds=1)
    for r in messages(spark, d):
        if r.temperature is None:
            continue
        prev, timer = state.get(r.sensor_id, (0.0, None))
        t = r.arrived_at
        if timer is not None and timer <= t:
            fired.append((r.sensor_id, timer))
            timer = None
        if prev != 0.0:
            if r.temperature < prev:
                timer = None
            elif r.temperature > prev and timer is None:
                timer = t + second
        state[r.sensor_id] = (r.temperature, timer)
    fired += [(s, timer) for s, (_, timer) in state.items() if timer is not None]
    got = sorted((r.sensor_id, r.fired_at) for r in sensor_alerts.rising_temperature_warning(spark, d).collect())
    assert got == sorted(fired)


def test_hourly_distinct_counts_within_five_percent(spark, sf001):
    web = tables.web_orders(spark, sf001)
    got = {r.window_start: r for r in orders.hourly_order_stats_approx(web).collect()}
    exact = orders.window_order_stats(web, size_ms=3_600_000).collect()
    assert len(got) == len(exact)
    for r in exact:
        start = dt.datetime.strptime(r.window_start, "%Y-%m-%d %H:%M:%S.%f")
        g = got[start]
        assert g.order_num == r.order_num and g.total_amount == r.total_amount
        assert abs(g.products_approx - r.unique_products) <= 0.05 * r.unique_products
    users = web.where(F.col("ts").isNotNull()).groupBy(F.date_trunc("hour", "ts").alias("h")).agg(
        F.countDistinct("user_id").alias("u")
    ).collect()
    exact_users = {r.h: r.u for r in users}
    late_free = [s for s in got if s in exact_users]
    assert all(abs(got[s].users_approx - exact_users[s]) <= 0.05 * exact_users[s] + 1 for s in late_free)


@pytest.mark.parametrize("scale", SCALES)
def test_early_window_final_rows_carry_the_closing_watermark(spark, data_root, scale):
    from eventide.plans import sensor_windows

    d = os.path.join(data_root, scale)
    rows = messages(spark, d)
    wms, top = [], None
    for r in rows:
        wms.append(None if top is None else top - 5_000)
        top = r.ts_ms if top is None else max(top, r.ts_ms)

    def closing(end_ms):
        for wm in wms:
            if wm is not None and wm >= end_ms - 1:
                return wm
        return None

    out = sensor_windows.early_counts(tables.readings(spark, d)).where("final").collect()
    assert out
    for r in out:
        end_ms = int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        want = closing(end_ms)
        got = None if r.eval_time is None else int(round(r.eval_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
        assert got == want
