"""Exact deduplication of documents.

Texts are equal when they are identical after lower-casing the letters A to Z. A first pass
builds a Bloom filter of the digests that may occur twice; a second sends only those rows
through a shuffle, and every other row passes straight to the output.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventide.llm.common import bound_batches, id_and_text, stage, utf8
from eventide.llm.repeat_filter import hash_column, possibly_repeated


@F.pandas_udf(StringType())
def text_digest(text: pd.Series) -> pd.Series:
    """SHA-256 of a text's bytes after lower-casing A to Z, as lowercase hex."""
    return pd.Series([hashlib.sha256(t.lower()).hexdigest() for t in text], dtype=object)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``, which row of its group of equal texts stays.

    Returns ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``, ``kept``
    and ``text_sha256``. A null text counts as empty, a null id as the smallest; of rows that
    repeat both id and text exactly one is kept. An empty table gives no rows.
    """
    rows = stage(
        id_and_text(docs, id_col, text_col).select(
            "doc_id",
            text_digest(utf8(F.col("text"))).alias("text_sha256"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "digests",
    )
    maybe = possibly_repeated(rows.select(hash_column(F.col("text_sha256"))), rows.count())
    rows = rows.withColumn("maybe", maybe(hash_column(F.col("text_sha256"))))
    alone = rows.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    shuffled = rows.where("maybe").select("doc_id", "text_sha256", "place")
    # One row a group, counted before the shuffle. Staged, so that the join below reads plain
    # tables on both sides and a very large group can be split among tasks.
    groups = stage(
        shuffled.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "place")).alias("keep"), F.count("*").alias("group_size")),
        "groups",
    )
    repeated = shuffled.join(groups, "text_sha256").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("keep.place")).alias("kept"),
        "text_sha256",
    )
    return alone.unionByName(repeated)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id.

    All columns are kept, whatever their names. Rows whose text is certainly unique never
    leave their task.
    """
    bound_batches(docs.sparkSession)
    row = F.struct(*[docs[c] for c in docs.columns])
    packed = docs.select(
        row.alias("row"),
        F.struct(docs[id_col].alias("doc_id")).alias("rank"),
        text_digest(utf8(F.coalesce(docs[text_col], F.lit("")))).alias("digest"),
    )
    hashes = stage(packed.select(hash_column(F.col("digest")).alias("hash")), "hashes")
    maybe = possibly_repeated(hashes, hashes.count())
    packed = packed.withColumn("maybe", maybe(hash_column(F.col("digest"))))
    repeated = packed.where("maybe").groupBy("digest").agg(F.max_by("row", "rank").alias("row"))
    return packed.where(~F.col("maybe")).select("row.*").unionByName(repeated.select("row.*"))
