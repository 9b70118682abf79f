"""Enrichment from keyed stores: a per-batch lookup join and concurrent point requests.

``enrich_each_batch`` re-reads the lookup table for every micro-batch, so changes to the table
reach later readings without restarting the stream. ``lookup_concurrent`` serves stores that
can only answer point requests, whatever their client: the job asks once per distinct key,
with a bounded number of requests in flight, and fails on an error or a missed deadline.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

import pandas as pd
import pyarrow.dataset as ds
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import UNKNOWN_ROOM, room_of
from eventide.session import run_dir
from eventide.sources import tables
from eventide.sources.stored_log import AS_READY, open_store, run_to_end, store_path
from eventide.streaming.replay import readings_in_order
from eventide.streaming.sinks import exists

#: Tasks that send requests at once; each has its share of the requests in flight.
REQUEST_TASKS = 20
#: Up to this many answers, about 10 MB, are sent to all executors, so that the rows stay where they are.
BROADCAST_ANSWERS = 100_000


def enrich_each_batch(
    rows: DataFrame,
    load_rooms: Callable[[], DataFrame],
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start a stream that joins every micro-batch with the lookup table as it is right now."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sink(room_of(batch, load_rooms()), batch_id)

    trigger = trigger or {"availableNow": True}
    return rows.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(**trigger).start()


# --- point requests to a keyed store ------------------------------------------------------------


def answers_in_order(keys: Iterable, fetch: Callable[[Any], Any], in_flight: int, timeout_s: float) -> Iterator[tuple[Any, Any]]:
    """Each key with what ``fetch`` returns for it, in the order of ``keys``.

    At most ``in_flight`` requests run at once. An error of a request is raised here, and so is a
    ``TimeoutError`` once a request has run for ``timeout_s``, even if it never returns.
    """

    def timed(key: Any) -> Any:
        began = time.monotonic()
        answer = fetch(key)
        if time.monotonic() - began > timeout_s:
            raise TimeoutError
        return answer

    def wait_for(key: Any, deadline: float, request: Future) -> tuple[Any, Any]:
        try:
            return key, request.result(max(0.0, deadline - time.monotonic()))
        except TimeoutError as late:
            raise TimeoutError(f"no answer for {key!r} within {timeout_s} s") from late

    pool = ThreadPoolExecutor(in_flight)
    running: deque[tuple[Any, float, Future]] = deque()
    try:
        for key in keys:
            if len(running) == in_flight:
                yield wait_for(*running.popleft())
            running.append((key, time.monotonic() + timeout_s, pool.submit(timed, key)))
        while running:
            yield wait_for(*running.popleft())
    finally:
        # A stuck request must not hold up the failure of its task.
        pool.shutdown(wait=False, cancel_futures=True)


def lookup_concurrent(
    df: DataFrame,
    key: str,
    connect: Callable[[], Callable[[Any], str | None]],
    *,
    out: str,
    default: str | None = None,
    max_in_flight: int = 100,
    timeout_s: float = 5.0,
) -> DataFrame:
    """Add text column ``out`` with the store's answer for ``key``, or ``default`` if it has none.

    ``connect`` runs once per task and returns the function that sends a request; it may use any
    client, from several threads. Each distinct key is asked for once, and never a null key.
    ``max_in_flight`` holds for the whole job, and a request that fails or takes longer than
    ``timeout_s`` fails it. ``df`` is read twice, first for its keys and later for its rows. All
    answers are fetched before this returns, and kept as a checkpoint.
    """
    tasks = min(REQUEST_TASKS, max_in_flight)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = connect()
        for keys in batches:
            answers = answers_in_order(keys["_key"], fetch, max_in_flight // tasks, timeout_s)
            yield pd.DataFrame(answers, columns=["_key", "_answer"])

    keys = df.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct().repartition(tasks)
    answers = keys.mapInPandas(ask, f"_key {df.schema[key].dataType.simpleString()}, _answer string").checkpoint()
    if answers.count() <= BROADCAST_ANSWERS:
        answers = F.broadcast(answers)
    found = df.join(answers, F.col(key) == F.col("_key"), "left")
    return found.select(*df.columns, F.coalesce("_answer", F.lit(default)).alias(out))


def write_for_point_reads(df: DataFrame, key: str, path: str) -> None:
    """Write ``df`` as Parquet in the order of ``key``, in small row groups, so that a request reads one."""
    df.repartitionByRange(key).sortWithinPartitions(key).write.option("parquet.block.size", 1 << 20).parquet(path)


def parquet_requests(path: str, key: str, value: str) -> Callable[[], Callable[[Any], Any]]:
    """A ``connect`` function for tables of ``write_for_point_reads``."""

    def connect() -> Callable[[Any], Any]:
        files, folder = open_store(path)
        table = ds.dataset(folder, format="parquet", filesystem=files)

        def fetch(wanted: Any) -> Any:
            found = table.to_table(columns=[value], filter=ds.field(key) == wanted, use_threads=False)
            return found[value][0].as_py() if found.num_rows else None

        return fetch

    return connect


def sensor_room_lookup_concurrent(spark: SparkSession, data_dir: str, *, batches: int = 2) -> DataFrame:
    """Each reading message with its sensor's room, asked from the stored rooms, in ``seq`` order."""
    run = run_dir(spark, "room_requests")
    write_for_point_reads(tables.sensor_rooms(spark, data_dir), "sensor_id", f"{run}/rooms")
    connect = parquet_requests(store_path(spark, f"{run}/rooms"), "sensor_id", "room")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("seq", "sensor_id").persist(StorageLevel.DISK_ONLY)
        rooms = lookup_concurrent(batch, "sensor_id", connect, out="room", default=UNKNOWN_ROOM)
        rooms.write.mode("overwrite").parquet(f"{run}/out/batch={batch_id}")
        batch.unpersist()

    rows = readings_in_order(spark, data_dir, batches)
    run_to_end(rows.writeStream.foreachBatch(enrich).option("checkpointLocation", f"{run}/checkpoint").trigger(**AS_READY).start())
    done = spark.createDataFrame([], "seq bigint, sensor_id string, room string")
    if exists(spark, f"{run}/out"):
        done = spark.read.schema(done.schema).parquet(f"{run}/out")
    return done.select("seq", "sensor_id", "room").orderBy("seq")
