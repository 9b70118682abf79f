"""Stream sources over stored tables, and helpers to run a streaming query to completion.

In production the jobs read a message bus; these readers replay the same rows from Parquet
files with the same schema, so every streaming job can be run, restarted and checked offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sources import stored_log, tables

#: In a replay in time order, copies of a message come together, as they share its time.
COPIES_WITHIN = "1 second"


def table_stream(
    spark: SparkSession, data_dir: str, name: str, *, max_files: int | None = None
) -> DataFrame:
    """A file stream over table ``name`` stored as ``data_dir/name.parquet`` (file or folder)."""
    schema = tables.table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def folder_stream(spark: SparkSession, path: str, schema, *, max_files: int | None = None) -> DataFrame:
    """A file stream over a folder of Parquet files, optionally a few files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stage_files(df: DataFrame, path: str, files: int, order: list[str], fmt: str = "parquet") -> str:
    """Write ``df`` as a replayable log: at most ``files`` files, each a range of ``order``.

    A file stream picks up files by modification time, which is set to follow the ranges;
    streaming the folder one file per trigger then replays the rows in ``order``, however the
    table itself is stored. Text is kept exactly, edge spaces included.
    """
    writer = df.repartitionByRange(files, order[0]).sortWithinPartitions(*order).write.format(fmt)
    if fmt == "csv":
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.save(path)
    folder = spark_path(df.sparkSession, path)
    fs = folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    newest = max((fs.getFileStatus(p).getModificationTime() for p in parts), default=0)
    for i, part in enumerate(parts):
        fs.setTimes(part, newest - 1000 * (len(parts) - i), -1)
    return path


def spark_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def topic_messages_stream(
    spark: SparkSession, data_dir: str, topics: list[str], *, dedup_horizon: str | None = None,
    max_files: int | None = None, source: DataFrame | None = None,
) -> DataFrame:
    """Bus records of ``topics`` as a stream, one row per (topic, partition, offset).

    Consumer replays repeat records exactly, and each is passed on once, whatever the order in
    which the records come. The state holds one key a record. ``dedup_horizon`` bounds it for
    endless streams: records whose broker time is further behind the newest are then dropped.
    """
    stream = source if source is not None else table_stream(spark, data_dir, "topic_messages", max_files=max_files)
    stream = stream.where(F.col("topic").isin(topics))
    return _once(stream, ["topic", "kafka_partition", "kafka_offset"], "broker_ts", dedup_horizon)


def readings_stream(
    spark: SparkSession, data_dir: str, *, dedup_horizon: str | None = None, max_files: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Reading messages as a stream, one row per ``seq``; ``dedup_horizon`` as for bus records."""
    stream = source if source is not None else table_stream(spark, data_dir, "readings", max_files=max_files)
    stream = stream.select(*tables.READINGS_COLUMNS)
    return _once(stream, ["seq"], "arrived_at", dedup_horizon)


def _once(stream: DataFrame, key: list[str], time: str, horizon: str | None) -> DataFrame:
    if horizon is None:
        return stream.dropDuplicates(key)
    return stream.withWatermark(time, horizon).dropDuplicatesWithinWatermark(key)


def topic_in_order(spark: SparkSession, data_dir: str, topics: list[str], batches: int) -> DataFrame:
    """Stored bus records of ``topics`` in broker order, in ``batches`` micro-batches, without copies."""
    source = _in_order(spark, data_dir, "topic_messages", "broker_ts", batches)
    return topic_messages_stream(spark, data_dir, topics, source=source, dedup_horizon=COPIES_WITHIN)


def readings_in_order(spark: SparkSession, data_dir: str, batches: int, *, copies: bool = False) -> DataFrame:
    """Stored readings in arrival order, in ``batches`` micro-batches, one row per ``seq``.

    With ``copies`` repeated rows stay, for steps that take each ``seq`` of a micro-batch once
    themselves: copies arrive at the same time and so in one micro-batch, and no state is needed.
    """
    source = _in_order(spark, data_dir, "readings", "arrived_at", batches)
    if copies:
        return source.select(*tables.READINGS_COLUMNS)
    return readings_stream(spark, data_dir, source=source, dedup_horizon=COPIES_WITHIN)


def _in_order(spark: SparkSession, data_dir: str, name: str, order: str, batches: int) -> DataFrame:
    start, end = stored_log.bounds(tables.table(spark, data_dir, name), order)
    return stored_log.replay(spark, f"{data_dir.rstrip('/')}/{name}.parquet", order, start, end, batches)


def run_until_done(*query_list: StreamingQuery) -> None:
    """Wait for queries started with ``availableNow``; re-raise the first failure."""
    for q in query_list:
        q.awaitTermination()
    for q in query_list:
        err = q.exception()
        if err is not None:
            raise err


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
