"""Quality rules on each document and on the lines that a host's documents share.

Documents are read once into a compact table with their counts and a hash per line. Lines that a large part of a host's
documents hold (menus, notices, boilerplate) count as removed, and a document of which too little is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.sources.tables import workspace, write_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SHARED_PERCENT = 10
SHARED_DOCUMENTS = 10
MIN_LEFT_PERCENT = 50

_SPACES = "[\\x20\\x09-\\x0D]+"


def quality_rules(
    documents: DataFrame,
    host: str = "source",
    shared_percent: int = SHARED_PERCENT,
    shared_documents: int = SHARED_DOCUMENTS,
    min_left_percent: int = MIN_LEFT_PERCENT,
) -> DataFrame:
    """Counts and verdict for every row of ``documents``; a null text has no words.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``n_shared_chars`` (characters of lines that the host's documents share) and ``kept``.

    A line is shared when more than ``shared_percent`` per cent of the host's documents hold it, and at least
    ``shared_documents`` of them. Exact copies of a document count once, so copying alone makes no line a shared one. A
    document is kept when it passes the base rules and ``min_left_percent`` per cent of its characters are not shared.
    Null hosts are one host.
    """
    compact = write_table(_counted(documents, host), workspace(documents.sparkSession, "quality-lines"))
    texts = compact.where("word_chars > 0").select("host", "version", F.array_distinct("lines.key").alias("keys"))
    holders = texts.select("host", "version", F.explode("keys").alias("key")).distinct().groupBy("host", "key").count()
    sizes = texts.select("host", "version").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    frequent = holders.where(F.col("count") >= shared_documents).join(
        sizes.withColumnRenamed("host", "sized"), F.col("host").eqNullSafe(F.col("sized"))
    )
    # At most 100 / shared_percent times the mean number of lines per document, so one array per host is small.
    shared = (
        frequent.where(100 * F.col("count") > shared_percent * F.col("documents"))
        .groupBy(F.col("host").alias("sharing"))
        .agg(F.collect_list("key").alias("shared"))
    )
    judged = compact.join(shared, F.col("host").eqNullSafe(F.col("sharing")), "left")
    common = F.filter("lines", lambda line: F.array_contains("shared", line["key"]))
    n_shared = F.when(F.col("shared").isNull(), 0).otherwise(
        F.aggregate(common, F.lit(0).cast("long"), lambda total, line: total + line["chars"])
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("n_shared_chars", n_shared).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        "n_shared_chars",
        (
            ~failed & (100 * (F.col("word_chars") - F.col("n_shared_chars")) >= min_left_percent * F.col("word_chars"))
        ).alias("kept"),
    )


def _counted(documents: DataFrame, host: str) -> DataFrame:
    """One row per document: its counts and, per line with a word, a hash and the number of word characters."""
    text = F.coalesce("text", F.lit(""))
    staged = documents.select(
        "doc_id",
        F.col(host).alias("host"),
        F.xxhash64(text).alias("version"),
        F.array_remove(F.split(text, _SPACES), "").alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "").alias("filled"),
    )
    n_words = F.size("words")
    triples = F.when(
        n_words >= 3,
        F.transform(
            F.sequence(F.lit(0), n_words - 3),
            lambda at: F.xxhash64(F.get("words", at), F.get("words", at + 1), F.get("words", at + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    lines = F.transform(
        "filled",
        lambda line: F.struct(
            F.xxhash64(F.lower(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")))).alias("key"),
            F.char_length(F.regexp_replace(line, _SPACES, "")).cast("long").alias("chars"),
        ),
    )
    staged = staged.select(
        "doc_id",
        "host",
        "version",
        n_words.cast("long").alias("n_words"),
        "n_symbols",
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        triples.alias("triples"),
        lines.alias("lines"),
    )
    return staged.select(
        "doc_id",
        "host",
        "version",
        "n_words",
        F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["chars"]).alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        _repeated_words().alias("n_repeat_words"),
        "lines",
    )


def _repeated_words() -> Column:
    """Words inside a run of three that the text holds more than once, from the hashes of all runs in ``triples``.

    Sorting the runs brings equal ones together; a repeated run then covers three words, or fewer when the next
    repeated run begins within them.
    """
    placed = F.sort_array(F.transform("triples", lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
    neighbours = F.transform(
        F.array(placed),
        lambda runs: F.filter(
            runs,
            lambda run, at: (F.get(runs, at - 1)["key"] == run["key"]) | (F.get(runs, at + 1)["key"] == run["key"]),
        ),
    )
    starts = F.transform(neighbours, lambda runs: F.sort_array(runs["at"]))
    covered = F.transform(
        starts,
        lambda places: F.aggregate(
            places,
            F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words")),
            lambda state, at: F.struct(
                at.alias("last"), (state["words"] + F.least(F.lit(3), at - state["last"])).alias("words")
            ),
            lambda state: state["words"],
        ),
    )
    repeats = F.size(F.array_distinct("triples")) < F.size("triples")
    return F.when(repeats, F.get(covered, F.lit(0))).otherwise(F.lit(0).cast("long"))
