"""Streaming SQL-style order statistics over order files with a declared schema.

Order files arrive as CSV; they are read as a stream against a declared schema (never
inferred), and per 5-second event-time window the job counts orders, sums quantities and counts
distinct products exactly, with the same arrival-order watermark (3 s bound) as the batch job.
Each window is emitted once when it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir
from eventide.sources import tables
from eventide.streaming.replay import stage_files
from eventide.streaming.windows import Partial, exact_window_stream, flush_open_windows

ORDER_SCHEMA = "order_id bigint, user_id bigint, product string, amount int, ts timestamp"


def csv_order_stream(spark: SparkSession, path: str, *, max_files: int | None = 1) -> DataFrame:
    """Order CSV files as a stream with the declared order schema."""
    reader = spark.readStream.schema(ORDER_SCHEMA).option("header", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.csv(path)


def window_stats_stream(spark: SparkSession, orders: DataFrame, run: str, size_ms: int = 5_000, delay_ms: int = 3_000) -> str:
    """Run the windowed statistics over an order stream; returns the output folder."""
    out = f"{run}/out"
    rows = orders.where(F.col("ts").isNotNull()).withColumn("ts_ms", F.unix_millis("ts"))
    partials = [
        Partial("order_num", "count", F.lit(1), "bigint"),
        Partial("total_amount", "sum", F.col("amount").cast("long"), "bigint"),
        Partial("products", "set", F.col("product"), "array<string>"),
    ]

    def emit(closed: DataFrame, batch_id: int) -> None:
        start = F.timestamp_millis(F.col("end_ms") - F.lit(size_ms))
        closed.select(
            F.date_format(start, "yyyy-MM-dd HH:mm:ss.SSS").alias("window_start"),
            "order_num",
            "total_amount",
            F.size("products").cast("long").alias("unique_products"),
        ).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query, state = exact_window_stream(
        spark, rows, keys=[], partials=partials, size_ms=size_ms, delay_ms=delay_ms,
        state_path=f"{run}/state", checkpoint=f"{run}/checkpoint", emit=emit, order="order_id", dedup=False,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    flush_open_windows(state, emit, (query.lastProgress or {}).get("batchId", -1) + 1)
    return out


def order_window_stats_stream(spark: SparkSession, data_dir: str, *, files: int = 4) -> DataFrame:
    """Replay web orders as CSV files in order-id order through the streaming statistics."""
    run = run_dir(spark, "order_window_stats_stream")
    files_dir = stage_files(tables.web_orders(spark, data_dir), f"{run}/files", files, ["order_id"], fmt="csv")
    out = window_stats_stream(spark, csv_order_stream(spark, files_dir), run)
    cols = ["window_start", "order_num", "total_amount", "unique_products"]
    return spark.read.schema(
        "window_start string, order_num bigint, total_amount bigint, unique_products bigint"
    ).parquet(out).select(*cols)
