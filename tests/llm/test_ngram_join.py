"""The join on shared word runs against all pairs of small rows; the texts are made up for the test."""

from __future__ import annotations

import itertools
import random

from revcast.llm import ngram_join
from revcast.sources.tables import write_table


def runs(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()


def test_links_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    base = [[f"w{draw.randint(0, 999)}" for _ in range(120)] for _ in range(4)]
    texts: list[str | None] = [None, "", "  \n", "One two", "one  TWO", "one two three"]
    for words in base:
        for changes in (0, 0, 1, 2, 3, 4, 5, 6):
            changed = list(words)
            for at in draw.sample(range(120), changes):
                changed[at] = f"new{draw.randint(0, 9999)}"
            texts.append(" ".join(changed))
        texts.append(" ".join(words[:100]))
    template = " ".join(base[0][:100])
    texts += [f"{template} {' '.join(f'own{number}x{at}' for at in range(size))}" for number in range(20) for size in (5, 12, 40)]
    found = {number: runs(text) for number, text in enumerate(texts)}
    component = {number: number for number in found}
    for one, other in itertools.combinations(found, 2):
        common, union = len(found[one] & found[other]), len(found[one] | found[other])
        if union and 100 * common >= 80 * union:
            low, high = sorted((component[one], component[other]))
            component = {number: low if root == high else root for number, root in component.items()}
    rows = [(number, text, "own", 1) for number, text in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[9], (None, "one two", "own", 1)], "doc_id long, text string, run string, row int")
    got = ngram_join.linked_documents(documents).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        if row["doc_id"] is None:
            assert row["component_id"] is None
        else:
            assert (row["n_shingles"], row["component_id"]) == (len(found[row["doc_id"]]), component[row["doc_id"]])
    assert ngram_join.linked_documents(documents.limit(0)).isEmpty()


def test_texts_are_not_moved_again_as_runs(spark, monkeypatch):
    plans = {}

    def written(table, path):
        plans[path.rsplit("/", 1)[1]] = table._jdf.queryExecution().executedPlan().toString()
        return write_table(table, path)

    monkeypatch.setattr(ngram_join, "write_table", written)
    texts = [(number, f"one two three four five six{number % 3}") for number in range(12)]
    found = ngram_join.linked_documents(spark.createDataFrame([*texts, texts[0]], "doc_id long, text string"))
    assert sorted({row["component_id"] for row in found.collect()}) == [0, 1, 2]
    after_texts, _ = plans["matrix"].split("MapInArrow", 1)
    assert "Exchange" not in after_texts
