"""A corpus pipeline: keep good documents, remove copies and benchmark items, encode the rest.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes the result of
every stage as Parquet below the cluster's shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import decontamination, exact_dedup, quality, queries, sentencepiece_bpe, simhash
from eventide.llm.common import stage, table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.fit(queries.learning_rows(spark, data_dir, "quality")), queries.QUALITY_THRESHOLD)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items.

    Items under five words, such as one-word answers, are no passages; clean documents hold them too.
    """
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"), least_words=5)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, and the text that they decode to."""
    return sentencepiece_bpe.encode(docs, queries.tokenizer_path(queries.PIECE_MODEL))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("SimHash near-dedup", no_near_duplicates),
    ("benchmark decontamination", no_benchmark_items),
    ("SentencePiece encoding and decoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    docs = table(spark, data_dir, "documents")
    for number, (_, apply) in enumerate(STAGES):
        docs = stage(apply(spark, docs, data_dir), f"stage{number}")
    return docs
