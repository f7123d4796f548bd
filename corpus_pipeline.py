"""Turns a table of documents into training tokens, stage by stage.

Every stage reads what the one before has written, so a run that loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revcast.llm import bpe, exact_dedup, near_dedup, quality_vote, source_mixing
from revcast.llm.queries import held_out, table, tokenizer_path
from revcast.sources.tables import workspace, write_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts; it learns from the folder's own documents and labels."""
    labels = table(spark, sf_dir, "labels").where(~held_out())
    model = quality_vote.fit_quality(table(spark, sf_dir, "documents"), labels)
    return docs.where(quality_vote.quality_score(docs, model) >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space apart."""
    return exact_dedup.without_exact_copies(docs)


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.without_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The parts of the documents that the mix of sources takes, as often as it takes them."""
    return source_mixing.mixed_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encoded_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", unlike_documents),
    ("source mix", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``, writing each one's result."""
    folder = workspace(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
