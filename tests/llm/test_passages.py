"""Repeated passages against brute force: near copies behind a shared template, and whole spans."""

from __future__ import annotations

import random

from revcast.llm import passage_dedup

SCHEMA = "doc_id long, text string"


def words_of(draw: random.Random, count: int) -> list[str]:
    return ["".join(draw.choices("abdeinorst", k=7)) for _ in range(count)]


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[at : at + 5]) for at in range(len(words) - 4)}


def test_near_copies_are_found_behind_a_shared_template(spark):
    """Invented notices of 60 words: the first 50 are the same in all of them, the others come in pairs with two words changed."""
    draw = random.Random(3)
    template, texts = words_of(draw, 50), []
    for _ in range(200):
        own = words_of(draw, 10)
        changed = [*own[:3], "changed", *own[4:8], "twice", own[9]]
        texts += [template + own, template + changed]
    one, two, other = map(shingles, texts[:3])
    assert len(one & two) / len(one | two) >= 0.75 > len(one & other) / len(one | other) > 0.65
    ids = list(range(len(texts)))
    draw.shuffle(ids)
    documents = spark.createDataFrame([(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)], SCHEMA)
    found = {row["doc_id"]: row for row in passage_dedup.repeated_passages(documents).collect()}
    linked = 0
    for keeper, copy in (sorted(ids[at : at + 2]) for at in range(0, len(ids), 2)):
        # The whole paragraph goes only if another one is alike; of unlike ones no more than the template.
        assert (0, 60) not in [tuple(span) for span in found[keeper]["removed"]]
        linked += [tuple(span) for span in found[copy]["removed"]] == [(0, 60)] and keeper in found[copy]["shared_with"]
    assert linked >= 0.99 * len(ids) / 2


def test_spans_cover_the_whole_passage(spark):
    """Invented texts that share runs of 50 to 90 words inside longer lines."""
    draw = random.Random(5)
    rows, expected = [], {}
    for at, size in enumerate(range(50, 91, 2)):
        passage = words_of(draw, size)
        before, after = draw.randint(0, 60), draw.randint(0, 60)
        rows.append((2 * at, " ".join(words_of(draw, 150) + passage + words_of(draw, 150))))
        rows.append((2 * at + 1, " ".join(words_of(draw, before + 100) + passage + words_of(draw, after + 100))))
        expected[2 * at + 1] = [(before + 100, size)]
        expected[2 * at] = []
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row["doc_id"]: [tuple(span) for span in row["removed"]] for row in found} == expected


def test_groups_joined_by_further_links(spark):
    groups = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (8, 8), (9, 8)], "node long, component long")
    # 2 and 6 join two groups, 4 and 3 are new, and 9 and 8 were together before.
    links = spark.createDataFrame([(6, 2), (4, 3), (3, 6), (9, 8), (12, 11)], "a long, b long")
    found = {row["node"]: row["component"] for row in passage_dedup._joined(groups, links).collect()}
    assert found == {**dict.fromkeys((1, 2, 3, 4, 5, 6), 1), 8: 8, 9: 8, 11: 11, 12: 11}


def test_near_copies_are_not_all_compared_with_each_other(spark, tmp_path, monkeypatch):
    """Made-up sets: the first holder is unlike all 200 others, which are near copies of each other."""
    compared = []

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return compare(pairs, *rest)

    compare = passage_dedup._compared
    monkeypatch.setattr(passage_dedup, "_compared", counted)
    sets = [(0, 0, 100, [*range(60), *range(5000, 5040)])] + [(at, 0, 100, [*range(100), 1000 + at]) for at in range(1, 201)]
    unit = "struct<document:long,place:int,words:int>"
    found = passage_dedup._clusters(
        spark.createDataFrame([(at, 0, 100, 0, 0, 100) for at in range(1, 201)],
                              "document long, place int, words int, first_document long, first_place int, first_words int"),
        spark.createDataFrame([], f"part {unit}, first {unit}"),
        spark.createDataFrame(sets, "document long, place int, words int, shingles array<long>"),
        75, str(tmp_path),
    )
    assert {row["node"]["document"]: row["component"]["document"] for row in found.collect()} == dict.fromkeys(range(1, 201), 1)
    assert sum(compared) <= 10 * len(sets)


def test_steps_are_written_by_as_many_tasks_as_their_rows_need(spark, many_partitions, tmp_path, monkeypatch):
    """Made-up texts: a paragraph that all documents share, before words of their own."""
    monkeypatch.setattr(passage_dedup, "workspace", lambda *_: str(tmp_path))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    draw = random.Random(5)
    shared = " ".join(words_of(draw, 60))
    texts = [(number, f"{shared}\n{' '.join(words_of(draw, 10))}") for number in range(200)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string").repartition(4))
    assert {row["doc_id"]: row["n_removed"] for row in found.collect()} == {0: 0, **dict.fromkeys(range(1, 200), 1)}
    files = {folder.name: len(list(folder.glob("*.parquet"))) for folder in tmp_path.iterdir() if folder.name != "met"}
    assert {"pieces", "first-links", "removed"} <= set(files) and max(files.values()) <= 4
