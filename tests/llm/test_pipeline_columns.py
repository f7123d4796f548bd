"""Pipeline stages on tables with columns of their own names, small sources and texts of several lines."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from revcast.llm import exact_dedup, near_dedup, source_mixing

HELPERS = ("identity", "content", "version", "parts", "dropped_id", "_identity", "_content", "_version", "_parts")


@pytest.mark.parametrize(
    "stage", [exact_dedup.without_exact_copies, near_dedup.without_near_duplicates, source_mixing.mixed_documents]
)
def test_own_columns_stay_as_they_are(spark, stage):
    rows = [(number, f"one two\nthree {number} four five six", "web") for number in range(8)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    documents = documents.withColumns({name: F.concat(F.lit(f"{name} of "), "doc_id") for name in HELPERS})
    found = stage(documents)
    assert found.columns == documents.columns
    kept = found.collect()
    assert kept and all(row[name] == f"{name} of {row['doc_id']}" for row in kept for name in HELPERS)


def test_small_sources_meet_their_targets(spark):
    sizes = {"a": 500, "b": 1, "c": 20, "d": 65, "e": 3000}
    rows = [(number, " ".join(["word"] * size), source) for number, (source, size) in enumerate(sizes.items())]
    found = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = collections.Counter({row["doc_id"]: row["taken"] for row in found})
    for row in found:
        blocks = 2 * max(1, row["size"] // source_mixing.LEAST_BLOCKS)  # the last block of a source may be short, twice
        assert taken[row["doc_id"]] == pytest.approx(row["target"], abs=blocks)
        assert row["taken"] <= 2 * row["size"]


def test_mixed_texts_keep_their_lines(spark):
    text = "  zz  top\nnew line\n\nlast"
    documents = spark.createDataFrame([(1, text, "web")], "doc_id long, text string, source string")
    mixed = source_mixing.mixed_documents(documents, share=1.0).first()["text"]
    assert mixed == text.strip()
    twice = source_mixing.mixed_documents(documents, share=2.0).first()["text"]
    assert collections.Counter(twice.split()) == collections.Counter(text.split() * 2)
