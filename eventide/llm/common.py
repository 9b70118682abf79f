"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps read the files: they neither recompute the rows nor need the executors that
    made them, and the planner knows the table's measured size.
    """
    path = f"{run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of 8 MB, as some are long and workers hold copies."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``, with a null text read as empty.

    Operators start from these two columns, so other columns of ``docs``, whatever their
    names, cannot clash with the ones an operator adds.
    """
    bound_batches(docs.sparkSession)
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def row_name(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Names a row by its id and text, so that rows with an equal or no id stay apart.

    Names sort by id, null last. Rows that repeat both id and text have one name.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    return F.struct(docs[id_col].isNull().alias("unnamed"), docs[id_col].alias("id"), F.xxhash64(text).alias("digest"))


def utf8(text: Column) -> Column:
    """The bytes of a text; Python tasks then skip decoding."""
    return text.cast("binary")


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound what a task holds at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def with_text(texts: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on a document's id, which may be null, and ``digest``, a hash of its text.

    The digest keeps rows apart that share an id but not the text.
    """
    other = other.withColumnsRenamed({"doc_id": "_id", "digest": "_digest"})
    return texts.join(other, texts["doc_id"].eqNullSafe(other["_id"]) & (texts["digest"] == other["_digest"]), how).drop("_id", "_digest")


def broadcast_if_small(staged: DataFrame, rows: int) -> DataFrame:
    """Broadcast a written table of at most ``rows`` rows; a larger one is left to a shuffle."""
    return F.broadcast(staged) if staged.count() <= rows else staged
