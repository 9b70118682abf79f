"""Scans, timers and streams over large or skewed inputs, on small invented readings."""

from __future__ import annotations

import weakref
from types import SimpleNamespace

import numpy as np
import pandas as pd

from pyspark.sql import functions as F

from eventide.operators import timers
from eventide.operators.scan import Running, cut, running
from eventide.streaming.stateful import jump_step

READING = "seq bigint, sensor_id string, ts_ms bigint, temperature double, arrived_at timestamp"


def _readings(spark, n: int):
    """Made-up readings of two sensors, 0.3 s apart, that rise and fall."""
    start = pd.Timestamp("2025-03-14 08:00:00")
    temps = [20.0 + (i * 7 % 5) + i % 11 for i in range(n)]
    rows = [(i, f"s{i % 2}", 1_741_939_200_000 + 300 * i, temps[i], (start + pd.Timedelta(300 * i, "ms")).to_pydatetime()) for i in range(n)]
    return spark.createDataFrame(rows, READING)


def test_rising_warnings_of_one_block_shuffle_once(spark):
    plan = timers.rising_warnings(_readings(spark, 50))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_timers_pending_between_groups_of_parts(spark, monkeypatch):
    readings = _readings(spark, 400)
    whole = sorted(timers.rising_warnings(readings, 250).collect())
    monkeypatch.setattr(timers, "SEGMENTS_PER_GROUP", 2)
    assert whole and sorted(timers.rising_warnings(readings, 250).collect()) == whole


def test_a_scan_without_keys_is_spread_early(spark):
    assert cut(spark.range(1_200_000), [], "id")[1] > 1
    assert cut(spark.range(1_200_000), ["id"], "id")[1] == 1


def _broadcast_sizes(plan) -> list[int]:
    """Bytes of every table that a finished query has broadcast."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _broadcast_sizes(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _broadcast_sizes(plan.plan())
    own = [plan.metrics().apply("dataSize").value()] if kind == "BroadcastExchangeExec" else []
    return own + [size for i in range(plan.children().size()) for size in _broadcast_sizes(plan.children().apply(i))]


def test_scans_in_blocks_broadcast_little(spark):
    key = F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3))
    rows = spark.range(3000).select("id", key.alias("k"))
    counts = running(rows, ["k"], "id", [Running("n", "sum", F.lit(1))], rows_per_block=500)
    assert all(r.n == r.id // 3 + 1 for r in counts.collect())
    sizes = _broadcast_sizes(counts._jdf.queryExecution().executedPlan())
    assert sizes and sum(sizes) < 8 << 20


def test_a_busy_sensor_is_not_held_as_frames():
    frames = []

    def chunks():
        for i in range(6):
            pdf = pd.DataFrame({"seq": [2 * i + 1, 2 * i], "sensor_id": "s", "temperature": [10.0 * i, 10.0 * i + 1]})
            frames.append(weakref.ref(pdf))
            yield pdf
            del pdf
            assert sum(f() is not None for f in frames) <= 1

    state = SimpleNamespace(exists=False, update=lambda new: None)
    alerts = pd.concat(jump_step(1.7)(("s",), chunks(), state))
    assert alerts["seq"].tolist() == [2, 4, 6, 8, 10]
    assert np.allclose(alerts["diff"], 11.0)


def _streamed(spark, tmp_path, monkeypatch, module, job):
    """Rows of a window job over readings that all come twice, and the state operators that it used."""
    readings = _readings(spark, 200)
    readings.unionByName(readings).coalesce(1).write.parquet(f"{tmp_path}/readings.parquet")
    used, run = [], module.run_to_end

    def run_to_end(query):
        run(query)
        used.extend(query.lastProgress["stateOperators"])

    monkeypatch.setattr(module, "run_to_end", run_to_end)
    return job(spark, str(tmp_path), batches=3).collect(), used
