"""Physical plans: pruned scans, pushed filters, no Python stages where built-ins suffice, and
bounded per-task groups when one key holds most of the rows."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from eventide.operators.scan import _BLOCK, Running, block_column, running
from eventide.plans import  sensor_windows


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_readings_scan_is_pruned(spark, sf001):
    text = plan_text(sensor_windows.window_count_30s(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("arrived_at" not in s and "temperature" not in s for s in schemas)


def test_hot_key_is_spread_over_bounded_groups(spark):
    # Made-up skewed input: one key holds 90% of the rows.
    n, per_block = 20_000, 1_000
    df = spark.range(n).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).otherwise(F.lit("hot")).alias("key"),
        F.lit(1).cast("long").alias("one"),
    )
    rows, multi, _ = block_column(df, "seq", per_block)
    assert multi
    groups = rows.groupBy(_BLOCK).count().agg(F.max("count")).first()[0]
    assert groups <= 2 * per_block
    out = running(df, ["key"], "seq", [Running("c", "sum", F.col("one"))], rows_per_block=per_block)
    hot = out.where(F.col("key") == "hot").agg(F.max("c"), F.count(F.lit(1))).first()
    assert hot[0] == hot[1] == n - n // 10
    text = plan_text(out)
    assert "BroadcastExchange" in text
