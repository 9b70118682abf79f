"""Corpus jobs over the tables of a data folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    page_text,
    quality,
    secret_scan,
    sentencepiece_bpe,
    simhash,
    suffix_dedup,
    token_counts,
    toxicity,
)
from eventide.llm.common import table
from eventide.llm.fitting import learning_sample

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and of the text they decode to."""
    encoded = sentencepiece_bpe.encode(table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its group of equal texts stays."""
    return exact_dedup.exact_copies(table(spark, data_dir, "documents"))


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by base rule and all spans."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))
    base = [r.kind for r in secret_scan.BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _held_out() -> Column:
    """A fifth of the documents, by id, that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


#: Labelled documents of each label that a classifier learns from.
LEARNING_ROWS = 8000


def learning_rows(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """A sample of the labelled documents that are not held out."""
    labels = table(spark, data_dir, "labels").where(~_held_out()).select("doc_id", F.col(label).alias("label"))
    return learning_sample(table(spark, data_dir, "documents"), labels, LEARNING_ROWS)


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    model = toxicity.fit(learning_rows(spark, data_dir, "toxic"))
    return _predictions(toxicity.score(table(spark, data_dir, "documents"), model), 0.5)


QUALITY_THRESHOLD = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones that are not held out."""
    model = quality.fit(learning_rows(spark, data_dir, "quality"))
    return _predictions(quality.score(table(spark, data_dir, "documents"), model), QUALITY_THRESHOLD)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier line but for one character."""
    return line_dedup.drop_repeated_lines(table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the item and the place."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document before and after its secrets and addresses are masked."""
    docs = table(spark, data_dir, "documents")
    counts = token_counts.recount(docs, secret_scan.masking_edits(docs["text"]), tokenizer_path(BYTE_RANKS))
    return counts.drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes of passages that occur elsewhere too.

    A character that was cut in two reads as a replacement character in ``text``.
    """
    cut = suffix_dedup.remove_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        (F.length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = page_text.extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
