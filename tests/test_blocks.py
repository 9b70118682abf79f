"""Ordered operators give the same rows when the input is cut into many blocks.

At this scale every operator fits one block; forcing small blocks runs the approximate-quantile
split, the per-block summaries and the carried values on real data, as on a large cluster.
"""

from __future__ import annotations

import pytest

from eventide.operators.timers import rising_warnings
from eventide.plans import orders, sensor_alerts, sensor_windows
from eventide.sources import tables
from reference import multiset_diff, rows_of_spark

SMALL = 3_000


def _readings(spark, d):
    return tables.readings(spark, d)


CASES = {
    "celsius_window_avg": lambda s, d, **kw: sensor_windows.celsius_window_avg(_readings(s, d), **kw),
    "window_count_updates": lambda s, d, **kw: sensor_windows.window_count_updates(_readings(s, d), **kw),
    "late_report": lambda s, d, **kw: sensor_windows.late_report(_readings(s, d), **kw),
    "marker_watermark": lambda s, d, **kw: sensor_windows.watermark_annotated(_readings(s, d), marker_id="sensor_1", **kw),
    "jump_alerts": lambda s, d, **kw: sensor_alerts.jump_alerts(_readings(s, d), **kw),
    "jump_alerts_expiring": lambda s, d, **kw: sensor_alerts.jump_alerts_expiring(_readings(s, d), **kw),
    "running_max": lambda s, d, **kw: sensor_alerts.running_max(_readings(s, d), **kw),
    "high_count_by_key": lambda s, d, **kw: sensor_alerts.high_count_by_key(_readings(s, d), **kw),
    "fire_risk": lambda s, d, **kw: sensor_alerts.fire_risk(_readings(s, d), tables.smoke_levels(s, d), **kw),
    "dynamic_threshold": lambda s, d, **kw: sensor_alerts.dynamic_threshold_alerts(
        _readings(s, d), tables.threshold_updates(s, d), **kw
    ),
    "gated": lambda s, d, **kw: sensor_alerts.gated(_readings(s, d), tables.gate_switches(s, d), **kw),
    "rolling_amount": lambda s, d, **kw: orders.rolling_amount(tables.web_orders(s, d), **kw),
    "order_window_stats": lambda s, d, **kw: orders.window_order_stats(tables.web_orders(s, d), **kw),
    "rising_warnings": lambda s, d, **kw: rising_warnings(_readings(s, d), **kw),
    "early_counts": lambda s, d, **kw: sensor_windows.early_counts(_readings(s, d), **kw),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_many_blocks_equal_one_block(spark, sf001, name):
    job = CASES[name]
    one = rows_of_spark(job(spark, sf001))
    many = rows_of_spark(job(spark, sf001, rows_per_block=SMALL))
    assert multiset_diff(one, many) == ([], [])
