"""Jobs over a folder of tables: each applies one operator to a whole table and returns its full result.

Texts are given as SHA-256 digests, so that results can be compared without moving them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm import (
    bpe,
    exact_dedup,
    line_dedup,
    near_dedup,
    ngram_join,
    passage_dedup,
    quality_rules,
    quality_vote,
    secret_scan,
    source_mixing,
    url_filter,
)

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out() -> Column:
    """Whether a document's label is kept from training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def lines_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines lost by every document because one of smaller id holds them, and the digest of the text that is left."""
    return line_dedup.deduplicated_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return source_mixing.mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share passages with others, and the passages to remove from them."""
    return passage_dedup.repeated_passages(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those that differ in white space alone."""
    return exact_dedup.exact_copies(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of four fifths of their five-word runs hold together."""
    return ngram_join.linked_documents(table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the URL list on every page."""
    return url_filter.judged_urls(table(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return quality_rules.quality_rules(table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document."""
    return secret_scan.scanned_documents(table(spark, folder, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels that are not held out."""
    documents = table(spark, folder, "documents")
    model = quality_vote.fit_quality(documents, table(spark, folder, "labels").where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_vote.quality_score(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    return bpe.round_trips(table(spark, folder, "documents"), tokenizer_path())
