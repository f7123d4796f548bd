"""Removes documents whose text differs from another's in white space alone.

Equal texts are first combined within each input partition, then within salted groups, then across the salts, so that
no task ever sees more of a text's copies than one row per partition or salt. Every stage groups by the digest and
the full content.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.llm.joins import free_names

SALTS = 16

_ID_SPAN = Decimal(1 << 64)


def normalised(text: str = "text") -> Column:
    """The text without any ``[\\x20\\x09-\\x0D]``; a null text is empty."""
    content = F.coalesce(text, F.lit(""))
    for character in " \n\t\r\x0b\x0c":
        content = F.replace(content, F.lit(character), F.lit(""))
    return content


def exact_copies(documents: DataFrame, salts: int = SALTS) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``documents``.

    Of equal texts, the row with the most code points in its original text stays, then that of the smallest id; null
    ids come last. Rows that repeat an id and text count one by one in ``group_size`` and are kept or dropped together.
    """
    rank = F.char_length(F.coalesce("text", F.lit(""))).cast("decimal(10,0)") * F.lit(_ID_SPAN) - F.coalesce(
        "doc_id", F.lit((1 << 63) - 1)
    ).cast("decimal(20,0)")
    texts = documents.select("doc_id", rank.alias("rank"), normalised().alias("content"))
    salted = (
        texts.groupBy(
            F.sha2("content", 256).alias("text_sha256"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "content"
        )
        .agg(F.max_by("doc_id", "rank").alias("keep_id"), F.max("rank").alias("rank"), F.count("*").alias("group_size"))
    )
    winners = salted.groupBy("text_sha256", "content").agg(
        F.max_by("keep_id", "rank").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    # A second hash tells apart different contents of one digest, should they ever occur.
    groups = winners.where("group_size > 1").select(
        "text_sha256", F.xxhash64("content").alias("twin"), "keep_id", "group_size"
    )
    members = documents.select("doc_id", normalised().alias("content")).select(
        "doc_id", F.sha2("content", 256).alias("text_sha256"), F.xxhash64("content").alias("twin")
    )
    single = F.col("group_size").isNull()
    keep_id = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return members.join(groups, ["text_sha256", "twin"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def without_exact_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of rows that repeat an id and text, one stays."""
    identity = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    keys = free_names(documents, "identity", "content")
    dropped = exact_copies(documents).where("not kept").select(identity.alias(keys[0]), F.col("text_sha256").alias(keys[1]))
    texts = documents.withColumns({keys[0]: identity, keys[1]: F.sha2(normalised(), 256)})
    return texts.join(dropped.distinct(), keys, "left_anti").dropDuplicates(keys).select(*documents.columns)
