"""Streams with state per key: equal to their batch forms, also when stopped and started again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import sensor_windows
from eventide.session import shared_dir
from eventide.sources import tables
from reference import multiset_diff, rows_of_spark


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _same(a, b):
    only_a, only_b = multiset_diff(rows_of_spark(a), rows_of_spark(b))
    assert not only_a and not only_b, (only_a[:5], only_b[:5])


def test_late_rows_are_written_unchanged(spark, small):
    before = set(_folders(spark, "window_count_divert_late"))
    counts = sensor_windows.window_count_divert_late(spark, small)
    (new,) = set(_folders(spark, "window_count_divert_late")) - before
    late = spark.read.parquet(f"{new}/late")
    readings = tables.readings(spark, small).dropDuplicates(["seq"])
    assert late.count() > 0 and late.join(readings, late.columns, "left_anti").where("temperature is not null").count() == 0
    assert counts.agg(F.sum("readings")).first()[0] + late.count() == readings.count()


def _folders(spark, job):
    root = os.path.join(shared_dir(spark).removeprefix("file:"), job)
    return [os.path.join(root, name) for name in os.listdir(root)] if os.path.isdir(root) else []


def _clean_stretch(spark, small, folder, topic, valid):
    rows = tables.topic_messages(spark, small).where(F.col("topic") == topic).where(valid)
    rows.coalesce(1).write.parquet(f"{folder}/topic_messages.parquet")
    return str(folder)
