"""Streaming sinks: catalog tables over file sinks, partition commits, upserts and ledgers.

File sinks (Parquet, CSV, text) are exactly-once through Spark's sink commit log: readers of the
output folder see only files of committed micro-batches. Sinks that a file cannot express
(catalog partitions, keyed upserts, non-transactional targets) run in ``foreachBatch`` and are
made idempotent by keying every effect on the micro-batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Marker written for NULL in delimited text tables, so that NULL and '' stay distinct.
NULL_MARKER = "\\N"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def touch(spark: SparkSession, path: str) -> None:
    """Create (or truncate) an empty marker file such as ``_SUCCESS``."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    fs, folder = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote."""
    fs, folder = _fs(spark, path)
    fs.delete(folder, True)


def recreate_table(
    spark: SparkSession,
    name: str,
    columns: str,
    using: str,
    location: str,
    *,
    partitioned_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Drop and create an external catalog table over ``location`` (its files are kept)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{_sql_escape(v)}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {using}{opts}{parts} LOCATION '{location}'")


def _sql_escape(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def text_table_options(sep: str = "|") -> dict[str, str]:
    """CSV options for a delimited text table that keeps NULL and '' apart and round-trips text.

    NULL is written as a marker; '' is written as a quoted empty field (the writer's default)
    and read back as ''.
    """
    return {
        "sep": sep,
        "nullValue": NULL_MARKER,
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def escape_marker(text: Column) -> Column:
    """A text that reads as the NULL marker, with one more backslash in front."""
    return F.when(text.rlike(r"^\\+N$"), F.concat(F.lit("\\"), text)).otherwise(text)


def unescape_marker(text: Column) -> Column:
    return F.when(text.rlike(r"^\\{2,}N$"), F.substr(text, F.lit(2))).otherwise(text)


def publish(spark: SparkSession, pending: str, path: str) -> None:
    """Show a finished folder to readers under its final name; a repeated call changes nothing."""
    fs, target = _fs(spark, path)
    if not fs.exists(target):
        fs.mkdirs(target.getParent())
        if not fs.rename(_fs(spark, pending)[1], target):
            raise OSError(f"could not publish {path}")


def add_partitions(spark: SparkSession, table: str, parts: list[dict[str, str]]) -> None:
    """Show partitions to readers of the catalog table."""
    if parts:
        specs = " ".join("PARTITION (" + ", ".join(f"{k} = '{_sql_escape(str(v))}'" for k, v in p.items()) + ")" for p in parts)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")


def partition_folder(spark: SparkSession, table: str, part: dict[str, str]) -> str:
    """Where the catalog has the files of a partition that it knows."""
    spec = ", ".join(f"{k} = '{_sql_escape(v)}'" for k, v in part.items())
    return spark.sql(f"DESCRIBE EXTENDED {table} PARTITION ({spec})").where("col_name = 'Location'").first()["data_type"]


def move_partition(spark: SparkSession, table: str, part: dict[str, str], folder: str) -> None:
    """Point a partition at another folder; readers see its files from the next query on."""
    spec = ", ".join(f"{k} = '{_sql_escape(v)}'" for k, v in part.items())
    spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{_sql_escape(folder)}'")


def partition_folders(spark: SparkSession, root: str, levels: int) -> list[tuple[dict[str, str], str]]:
    """The partitions that lie below ``root``, as values and folder."""
    fs, top = _fs(spark, root)
    folders = [({}, top)]
    for _ in range(levels):
        found = [(part, f.getPath()) for part, path in folders for f in fs.listStatus(path) if f.isDirectory()]
        folders = [({**part, column: unquote(value)}, path) for part, path in found for column, value in [path.getName().split("=", 1)]]
    return [(part, path.toString()) for part, path in folders]


#: Settings under which Spark deals rows out by partition, and splits only partitions with much data.
_REBALANCED = {"spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def rebalanced(spark: SparkSession) -> Iterator[None]:
    """Within it, ``append_once`` brings the rows of a partition together before it writes them.

    Micro-batches have adaptive execution off. Every task then writes a file for each partition
    it has rows of, which is slow where values from the data make very many partitions.
    """
    before = {name: spark.conf.get(name) for name in _REBALANCED}
    try:
        for name, value in _REBALANCED.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def append_once(
    batch: DataFrame, batch_id: int, staging: str, location: str, partitioned_by: list[str],
    folder_of: Callable[[dict[str, str]], str | None] = lambda part: None,
) -> list[dict[str, str]]:
    """Append a micro-batch to partitions of Parquet files; return the partitions it has rows for.

    The batch is first written whole below ``staging``, and its files then move to their
    partitions. A batch that is tried again moves only what is left, so no row is lost or
    repeated, wherever the first try stopped. ``folder_of`` may name another folder for a
    partition than the one below ``location``.
    """
    spark, staged = batch.sparkSession, f"{staging}/{batch_id}"
    if not exists(spark, f"{staged}/_SUCCESS"):
        batch.hint("rebalance", *partitioned_by).write.mode("overwrite").partitionBy(*partitioned_by).parquet(staged)
    parts = partition_folders(spark, staged, len(partitioned_by))
    for part, folder in parts:
        fs, source = _fs(spark, folder)
        files = [f.getPath() for f in fs.listStatus(source)]
        if files:
            target = folder_of(part) or "/".join([location, *folder.rsplit("/", len(part))[1:]])
            fs.mkdirs(_fs(spark, target)[1])
            for file in files:
                if not fs.rename(file, _fs(spark, f"{target}/{file.getName()}")[1]):
                    raise OSError(f"could not move {file} to {target}")
    return [part for part, _ in parts]


def latest_batch_state(spark: SparkSession, state_path: str, batch_id: int, schema: str) -> DataFrame:
    """State written by the newest micro-batch before ``batch_id`` (empty when there is none).

    State is stored per batch id, so a retried batch recomputes from the same input state.
    """
    names = names_in(spark, state_path)
    earlier = [n for n in (int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")) if n < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{state_path}/batch={max(earlier)}")


#: Batch ids of the state that this process wrote and still keeps, by path.
_kept_states: dict[str, list[int]] = {}


def write_batch_state(state: DataFrame, state_path: str, batch_id: int) -> None:
    """Store the state after a micro-batch, and remove what this process stored before the last two.

    The state of the batch before stays, as a retry of this one starts from it.
    """
    state.write.mode("overwrite").parquet(f"{state_path}/batch={batch_id}")
    kept = _kept_states.setdefault(state_path, [])
    if batch_id not in kept:
        kept.append(batch_id)
    while len(kept) > 2:
        remove(state.sparkSession, f"{state_path}/batch={kept.pop(0)}")


def delivered(spark: SparkSession, ledger: str, batch_id: int) -> bool:
    return exists(spark, f"{ledger}/{batch_id}.done")


def record_delivery(spark: SparkSession, ledger: str, batch_id: int) -> None:
    touch(spark, f"{ledger}/{batch_id}.done")


def insert_select(df: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Continuous ``INSERT INTO table SELECT ...``: columns are matched by position, as in SQL.

    Several queries may read the same source, each with its own checkpoint.
    """
    target = df.sparkSession.table(table).columns
    renamed = df.toDF(*target[: len(df.columns)])
    trigger = trigger or {"availableNow": True}
    return renamed.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger).toTable(table)
