"""The hourly order table: its partitions while loads run, and the merging of its files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from reference import multiset_diff, rows_of_spark
from eventide.streaming import compaction, sinks


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _same(a, b):
    only_a, only_b = multiset_diff(rows_of_spark(a), rows_of_spark(b))
    assert not only_a and not only_b, (only_a[:5], only_b[:5])


def test_a_retried_append_neither_loses_nor_repeats(spark, tmp_path):
    batch = spark.range(1000).select("id", (F.col("id") % 3).cast("string").alias("p"), F.lit("a:b").alias("q"))
    location, staging = f"{tmp_path}/table", f"{tmp_path}/staging"
    real, moved = sinks._fs, []

    def failing(session, path):
        if path.startswith(location) and path.endswith(".parquet"):
            moved.append(path)
            if len(moved) == 2:
                raise OSError("stopped by the test")
        return real(session, path)

    sinks._fs = failing
    try:
        with pytest.raises(OSError, match="stopped by the test"):
            sinks.append_once(batch, 0, staging, location, ["p", "q"])
    finally:
        sinks._fs = real
    assert 0 < spark.read.parquet(location).count() < 1000
    for _ in range(2):
        parts = sinks.append_once(batch, 0, staging, location, ["p", "q"])
        assert sorted(p["p"] for p in parts) == ["0", "1", "2"] and {p["q"] for p in parts} == {"a:b"}
        assert sorted(r.id for r in spark.read.parquet(location).collect()) == list(range(1000))


def test_merging_keeps_rows_and_running_readers(spark, tmp_path):
    name, location = "merged_by_test", f"{tmp_path}/table"
    sinks.recreate_table(spark, name, "v STRING, p STRING", "parquet", location, partitioned_by=["p"])
    rows = spark.createDataFrame([("x", "a"), ("x", "a"), (None, "a"), ("", "a"), ("y", "b")], "v string, p string")
    for load in range(3):
        sinks.add_partitions(spark, name, sinks.append_once(rows.repartition(2), load, f"{tmp_path}/staging", location, ["p"]))
    before = spark.table(name)
    old = rows_of_spark(before)
    files = compaction.data_files(before, ["p"]).count()
    reader = before.toLocalIterator()
    seen = [next(reader)]
    compaction.merge_small_files(spark, name, location, ["p"])
    assert len(seen + list(reader)) == len(old) == 15
    assert rows_of_spark(spark.table(name)) == old or not any(multiset_diff(rows_of_spark(spark.table(name)), old))
    merged = compaction.data_files(spark.table(name), ["p"])
    assert merged.count() == 2 < files
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 2
    kept = {r.file for r in merged.collect()}
    compaction.merge_small_files(spark, name, location, ["p"])
    assert {r.file for r in compaction.data_files(spark.table(name), ["p"]).collect()} == kept
    # A later load adds to the merged files.
    sinks.append_once(rows, 3, f"{tmp_path}/staging", location, ["p"], lambda part: sinks.partition_folder(spark, name, part))
    spark.catalog.refreshTable(name)
    assert spark.table(name).count() == 20


def test_at_most_one_file_per_started_target_size(spark, tmp_path):
    name, location = "packed_by_test", f"{tmp_path}/table"
    sinks.recreate_table(spark, name, "v BIGINT, p STRING", "parquet", location, partitioned_by=["p"])
    for load in range(6):
        rows = spark.range(100).select(F.col("id").alias("v"), F.lit("a").alias("p")).coalesce(1)
        sinks.add_partitions(spark, name, sinks.append_once(rows, load, f"{tmp_path}/staging", location, ["p"]))
    size = compaction.data_files(spark.table(name), ["p"]).first().bytes
    compaction.merge_small_files(spark, name, location, ["p"], target_bytes=2 * size)
    assert compaction.data_files(spark.table(name), ["p"]).count() <= 3 and spark.table(name).count() == 600
