"""Merges the small files that streaming loads leave in a partitioned table.

Files of a partition are packed, whole, into groups of the target size. Every group is written
by one task, as one new file or part of one. The catalog then points the partition at its new folder, which is one
atomic change: a query that has started reads the old files to its end, and a later one reads
the new files only. If the job stops midway, every partition is either merged or as it was, and
the next run merges the rest. Replaced files stay until the table's owner removes them, as
queries may still read them. Loads must pause while the job runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.plans.messages import parse_json_orders
from eventide.session import run_dir
from eventide.sources.stored_log import AS_READY, run_to_end
from eventide.streaming import etl, sinks
from eventide.streaming.replay import topic_in_order

TARGET_BYTES = 128 << 20


def data_files(table: DataFrame, partitioned_by: list[str]) -> DataFrame:
    """One row per data file of ``table``: its partition, ``file`` and ``bytes``."""
    files = table.select(*partitioned_by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
    return files.distinct()


def merge_small_files(spark: SparkSession, table: str, location: str, partitioned_by: list[str], target_bytes: int = TARGET_BYTES) -> None:
    """Leave every partition of a Parquet table with one file per started ``target_bytes`` at most."""
    in_partition = Window.partitionBy(*partitioned_by)
    before = F.sum("bytes").over(in_partition.orderBy("file").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("bytes")
    packed = data_files(spark.table(table), partitioned_by).withColumn("pack", F.floor(before / target_bytes))
    packed = packed.withColumn("files", F.count("*").over(in_partition)).withColumn("packs", F.ceil(F.sum("bytes").over(in_partition) / target_bytes))
    packed = packed.where("files > packs").select("file", "pack").checkpoint()
    if packed.isEmpty():
        return
    rows = spark.table(table).withColumn("file", F.col("_metadata.file_path")).join(packed, "file")
    merged = f"{location}/_merged/{uuid.uuid4().hex}"
    rows.repartition(*partitioned_by, "pack").drop("file", "pack").write.partitionBy(*partitioned_by).parquet(merged)
    for part, folder in sinks.partition_folders(spark, merged, len(partitioned_by)):
        sinks.touch(spark, f"{folder}/_SUCCESS")
        sinks.move_partition(spark, table, part, folder)


def order_table_compaction(spark: SparkSession, data_dir: str, *, batches: int = 6) -> DataFrame:
    """Load the JSON orders in several batches, merge the files of every hour, and report both states."""
    run, name, hour = run_dir(spark, "order_table_compaction"), "orders_hourly_compacted", ["dt", "hr"]
    location, checkpoint = f"{run}/table", f"{run}/checkpoint"
    orders = parse_json_orders(topic_in_order(spark, data_dir, ["orders_json"], batches))
    run_to_end(etl.hourly_orders_etl(spark, orders, name, location, checkpoint, trigger=AS_READY))
    loaded = etl.finish_hours(spark, name, location, checkpoint)
    before = data_files(loaded, hour).groupBy(*hour).agg(F.count("*").alias("files_before")).checkpoint()
    merge_small_files(spark, name, location, hour)
    after = spark.table(name).groupBy(*hour).agg(
        F.count("*").alias("rows"), F.sum("order_amount").alias("total_amount"), F.countDistinct("_metadata.file_path").alias("files_after")
    )
    return after.join(before, hour).select(*hour, "rows", "total_amount", "files_before", "files_after")
