"""Finds passages that repeat across documents, word for word or nearly so.

Paragraphs (lines of enough words) get a MinHash signature cut into bands; bands are tuned so that paragraphs at the
threshold collide almost surely. Colliding paragraphs are compared with the first of them on their exact shingle sets, then
with those of other groups, and connected components decide which one stays. A passage that was pasted into the middle of longer paragraphs shares
no band with its copy, so every document also contributes anchored windows of words: wherever two documents share
``WINDOW_WORDS + ANCHOR_WORDS`` words in a row, the same window is chosen in both. Windows that follow each other in both
are one passage, which is extended at either end as far as the words agree.

All keys are range-partitioned and sorted once, and one pass over each range pairs equal ones with their first holder. A
passage that a large share of all documents hold simply spans several ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.llm.candidates import pairs_apart, pairs_in_small_nodes, pairs_with_samples, rare_runs
from revcast.llm.components import connected_components
from revcast.llm.text import lower_ascii, minwise, mixed, run_hashes, shingles, slices, word_bounds, word_hashes
from revcast.sources.tables import workspace, write_table

SIMILAR_PERCENT = 75
RECALL = 0.99
PARAGRAPH_WORDS = 30
WINDOW_WORDS = 30
ANCHOR_WORDS = 20
SMALL_KEY = 12
PAIRS_IN_TASK = 50_000

_UNIT = "key long, document long, place int, words int"
_UNIT_KEY = ["document", "place", "words"]
_PAIR = "document long, place int, words int, first_document long, first_place int, first_words int"
_NEVER = np.uint64((1 << 64) - 1)


def tuned_bands(similar: float, recall: float = RECALL, unlike: float = 0.3, chance: float = 0.5) -> tuple[int, int]:
    """Bands and rows per band: the fewest with which pairs at ``similar`` meet with probability ``recall``.

    Pairs as little alike as ``unlike`` must meet with less than ``chance``, so that few are compared in vain.
    """
    rows = 1
    while True:
        bands = 1
        while 1 - (1 - similar**rows) ** bands < recall:
            bands += 1
        if 1 - (1 - unlike**rows) ** bands < chance:
            return bands, rows
        rows += 1


def repeated_passages(
    documents: DataFrame, percent: int = SIMILAR_PERCENT, recall: float = RECALL, min_words: int = PARAGRAPH_WORDS
) -> DataFrame:
    """One row per document that shares a passage with another one; documents with texts of their own have none.

    Columns: ``doc_id``, ``shared_with`` (ids of the documents that keep its passages), ``removed`` (an array of ``place``
    and ``words``, counted in words of the text, that another document keeps) and ``n_removed``, its size. The document
    of smallest id keeps a passage. Null ids and texts are left out, and rows that share an id count as one document.
    """
    folder = workspace(documents.sparkSession, "passages")
    known = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    units = known.mapInArrow(_Units(*tuned_bands(percent / 100, recall), min_words), _UNIT)
    ranges = units.repartitionByRange("key", "document", "place").sortWithinPartitions("key", "document", "place")
    met = write_table(ranges.mapInArrow(_first_holders, f"key long, {_PAIR}"), f"{folder}/met")
    # Tables are written by as many tasks as the pairs need, and what several steps read is written once.
    tasks = max(2 * documents.sparkSession.sparkContext.defaultParallelism, met.count() // PAIRS_IN_TASK)
    # Units with a key are the first of theirs in a range; the key may have begun in an earlier range.
    edges = met.where("key is not null").select("key", F.struct("document", "place", "words").alias("unit"))
    begun = edges.groupBy("key").agg(F.min("unit").alias("first"))
    across = write_table(edges.join(begun, "key").where("unit > first").select("unit", "first").coalesce(tasks), f"{folder}/across")
    pairs = met.where("key is null").drop("key").unionByName(
        across.select("unit.*", *(F.col(f"first.{name}").alias(f"first_{name}") for name in ("document", "place", "words")))
    )
    passages = _aligned(pairs.where("words = 0 and document <> first_document"))
    passages = write_table(passages.coalesce(tasks), f"{folder}/passages")
    # A document's own paragraphs of one key may be alike to those of others, so they stay.
    paragraphs = write_table(pairs.where("words > 0").distinct().coalesce(tasks), f"{folder}/paragraphs")
    pieces = _pieces(paragraphs, passages, known, tasks, folder)
    # A key that spans ranges has a first unit in each of them; the first of all stands for it.
    parts = across.where("unit.words > 0").select(F.col("unit").alias("part"), "first").distinct()
    clusters = _clusters(paragraphs, parts, pieces.where("shingles is not null"), percent, folder, tasks)
    removed = _extended(passages, pieces.where("shingles is null")).unionByName(
        clusters.where("node.document <> component.document").select(
            "node.document", "node.place", "node.words", F.col("component.document").alias("keeper")
        )
    )
    removed = write_table(removed.coalesce(tasks), f"{folder}/removed")
    # A removed passage counts for its document and, without a span, for the one that keeps it.
    keepers = removed.select("keeper").distinct().select(
        F.col("keeper").alias("document"), F.lit(None).cast("struct<place:int,words:int>").alias("span"),
        F.array("keeper").alias("keepers"),
    )
    return _merged(removed).unionByName(keepers).groupBy(F.col("document").alias("doc_id")).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("keepers")))).alias("shared_with"),
        F.sort_array(F.collect_set("span")).alias("removed"),
    ).withColumn("n_removed", F.size("removed"))


def _aligned(windows: DataFrame) -> DataFrame:
    """One row for the windows that touch in a document as in their first holder: ``place`` there, ``first_place`` and ``words``."""
    side = ["document", "first_document", "shift"]
    by_place = Window.partitionBy(*side).orderBy("place")
    apart = F.coalesce(F.col("place") - F.lag("place").over(by_place) > WINDOW_WORDS, F.lit(True))
    return (
        windows.withColumn("shift", F.col("first_place") - F.col("place"))
        .withColumn("apart", apart.cast("int"))
        .withColumn("passage", F.sum("apart").over(by_place))
        .groupBy(*side, "passage")
        .agg(F.min("place").alias("place"), (F.max("place") - F.min("place") + WINDOW_WORDS).alias("words"))
        .select("document", "place", "words", "first_document", (F.col("place") + F.col("shift")).alias("first_place"))
    )


def _extended(passages: DataFrame, ends: DataFrame) -> DataFrame:
    """The passages with the words that agree with the first holder's before and after them.

    Chosen windows lie so close that at most ``ANCHOR_WORDS`` words of a shared run are outside them at either end.
    """
    ends = ends.drop("shingles")
    own = passages.join(ends, ["document", "place", "words"])
    both = own.join(ends.toDF("first_document", "first_place", "words", "first_before", "first_after"),
                    ["first_document", "first_place", "words"])
    before, after = _agreeing("before", "first_before"), _agreeing("after", "first_after")
    return both.select(
        "document", (F.col("place") - before).alias("place"), (F.col("words") + before + after).alias("words"),
        F.col("first_document").alias("keeper"),
    )


def _agreeing(one: str, other: str) -> Column:
    """Number of equal elements at the beginning of two arrays."""
    differs = F.array_position(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), False).cast("int")
    return F.when(differs == 0, F.size(one)).otherwise(differs - 1)


def _merged(removed: DataFrame) -> DataFrame:
    """Each document's spans without overlaps, with the documents that keep their parts."""
    in_order = Window.partitionBy("document").orderBy("place", "words")
    reached = F.max(F.col("place") + F.col("words")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        removed.withColumn("apart", F.coalesce(F.col("place") > reached, F.lit(True)).cast("int"))
        .withColumn("number", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("document", "number")
        .agg(
            F.min("place").alias("place"), F.max(F.col("place") + F.col("words")).alias("end"),
            F.collect_set("keeper").alias("keepers"),
        )
        .select("document", F.struct("place", (F.col("end") - F.col("place")).alias("words")).alias("span"), "keepers")
    )


class _Units:
    """Keys of every document's paragraphs and windows, with the place of their first word."""

    def __init__(self, bands: int, rows: int, min_words: int):
        self.bands, self.rows, self.min_words = bands, rows, min_words

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = batch.column("doc_id").to_numpy()
            for row, data, bounds in slices(batch.column("text")):
                data = lower_ascii(data)
                starts, ends, first = word_bounds(data, bounds)
                if not len(starts):
                    continue
                words = word_hashes(data, starts, ends)
                lines = np.unique(np.concatenate([bounds, np.flatnonzero(data == ord("\n"))]))
                for keys, at, counts in (
                    self.paragraphs(words, np.searchsorted(starts, lines)),
                    _windows(words, first),
                ):
                    holder = np.searchsorted(first, at, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys.view(np.int64)),
                            pa.array(documents[row + holder]),
                            pa.array((at - first[holder]).astype(np.int32)),
                            pa.array(counts.astype(np.int32)),
                        ],
                        ["key", "document", "place", "words"],
                    )

    def paragraphs(self, words: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = np.diff(lines)
        chosen = np.flatnonzero(counts >= self.min_words)
        if not len(chosen):
            return np.zeros(0, dtype=np.uint64), chosen, chosen
        hashes, bounds = shingles(words, lines)
        inside = np.repeat(counts >= self.min_words, np.diff(bounds))
        sizes = np.diff(bounds)[chosen]
        least = minwise(hashes[inside], np.concatenate([[0], np.cumsum(sizes)]), self.bands * self.rows)
        bands = [
            mixed(_row_hashes(least[:, band * self.rows : (band + 1) * self.rows]) + np.uint64(band + 1))
            for band in range(self.bands)
        ]
        return np.concatenate(bands), np.tile(lines[chosen], self.bands), np.tile(counts[chosen], self.bands)


def _row_hashes(values: np.ndarray) -> np.ndarray:
    """One hash for each row of a matrix."""
    total = np.zeros(len(values), dtype=np.uint64)
    for column in values.T:
        total = mixed(total + column)
    return total


def _windows(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows with the least hash among ``ANCHOR_WORDS`` + 1 neighbours; their number of words is given as 0."""
    none = np.zeros(0, dtype=np.int64)
    if len(words) < WINDOW_WORDS + ANCHOR_WORDS:
        return none.view(np.uint64), none, none
    hashes = run_hashes(words, WINDOW_WORDS)
    room = np.repeat(first[1:], np.diff(first))[: len(hashes)] - np.arange(len(hashes))
    hashes[room < WINDOW_WORDS] = _NEVER  # it would run into the next document
    least = _sliding(np.minimum, hashes, ANCHOR_WORDS + 1)
    # A window is chosen by some group of neighbours if the highest of their minima is its own hash.
    padded = np.concatenate([np.zeros(ANCHOR_WORDS, dtype=np.uint64), least, np.zeros(ANCHOR_WORDS, dtype=np.uint64)])
    chosen = np.flatnonzero((_sliding(np.maximum, padded, ANCHOR_WORDS + 1) == hashes) & (hashes != _NEVER))
    return hashes[chosen], chosen, np.zeros(len(chosen), dtype=np.int64)


def _sliding(extreme: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The extreme of every run of ``size`` values, from those of half as many."""
    span = 1
    while span * 2 <= size:
        values = extreme(values[:-span], values[span:])
        span *= 2
    return extreme(values[: len(values) - (size - span)], values[size - span :])


def _first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams one sorted range and pairs every unit with the first one of its key.

    The first units of the range's first and last key come with their key instead, to be compared across ranges.
    """
    names = ["key", *(part.split()[0] for part in _PAIR.split(", "))]
    opening, last, first = None, None, np.zeros((1, 3), dtype=np.int64)

    def edge(key: int, unit: np.ndarray) -> pa.RecordBatch:
        values = [key, *unit, *unit]
        types = [pa.int64(), *(pa.int64(), pa.int32(), pa.int32()) * 2]
        return pa.RecordBatch.from_arrays([pa.array([int(v)], t) for v, t in zip(values, types)], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        units = np.stack([batch.column(name).to_numpy().astype(np.int64) for name in ("document", "place", "words")], axis=1)
        new = np.concatenate([[keys[0] != last], keys[1:] != keys[:-1]])
        firsts = np.concatenate([first, units[new]])[np.cumsum(new)]
        if opening is None:
            opening = keys[0]
            yield edge(opening, units[0])
        last, first = keys[-1], firsts[-1:]
        met = np.flatnonzero(~new & ((units[:, 0] != firsts[:, 0]) | (units[:, 2] > 0)))
        columns = [units[met, 0], units[met, 1], units[met, 2], firsts[met, 0], firsts[met, 1], firsts[met, 2]]
        types = [pa.int64(), pa.int32(), pa.int32()] * 2
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(met), pa.int64()), *(pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types))], names
        )
    if last is not None and last != opening:
        yield edge(last, first[0])


def _clusters(
    pairs: DataFrame, parts: DataFrame, sets: DataFrame, percent: int, folder: str, tasks: int | None = None
) -> DataFrame:
    """``node`` and ``component`` of the paragraphs (document, place, words) that are linked.

    Every paragraph is compared with the first holder of its keys. Where that is unlike some of them, those that are still
    in different groups are compared with each other: all of them under a small key, and under larger ones those that share
    enough of their rarest shingles, first with a sample of them and then, where groups are left apart, with all. ``parts`` names the ``first`` holder of a key for those that stand for a part of it.
    Every step's result is written, by no more than ``tasks`` tasks if given, so that later plans do not repeat earlier ones.
    """

    def written(table: DataFrame, name: str) -> DataFrame:
        return write_table(table.coalesce(tasks) if tasks else table, f"{folder}/{name}")

    unit = F.struct("document", "place", "words")
    met = pairs.select(unit.alias("a"), F.struct(*(F.col(f"first_{name}").alias(name) for name in _UNIT_KEY)).alias("b"))
    sets = sets.select(unit.alias("unit"), "shingles")
    tried = written(_compared(met, sets, percent), "first-links")
    linked = tried.where("linked").select("a", "b")
    groups = connected_components(linked)

    under = tried.join(parts, F.col("b") == F.col("part"), "left").select("a", "linked", F.coalesce("first", "b").alias("node"))
    keys = under.groupBy("node").agg((F.count("*") + 1).alias("size"), F.count_if(~F.col("linked")).alias("unlike"))
    keys = keys.where("unlike > 0 and size > 2").select("node", "size")
    holders = under.join(keys, "node").select("node", "size", F.col("a").alias("doc_id")).unionByName(
        keys.select("node", "size", F.col("node").alias("doc_id"))
    )
    grouped = holders.join(groups.withColumnRenamed("node", "member"), F.col("doc_id") == F.col("member"), "left").select(
        "node", "size", "doc_id", F.coalesce("component", "doc_id").alias("group")
    )
    grouped = written(grouped, "holders")
    large = grouped.where(F.col("size") > SMALL_KEY)
    mixed = large.groupBy("node").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    members = large.join(mixed, "node", "left_semi").select("doc_id", "group").distinct()
    runs = members.join(sets, F.col("doc_id") == F.col("unit")).select(
        "doc_id", "group", F.xxhash64("shingles").alias("version"), F.size("shingles").cast("bigint").alias("n"),
        F.explode("shingles").alias("run"),
    )
    listed = rare_runs(written(runs, "runs"), percent, folder, tasks)
    # Near copies that are unlike the first holder are like most others, so a few of these join them before all pairs are met.
    some = pairs_in_small_nodes(grouped.where(F.col("size") <= SMALL_KEY)).union(pairs_with_samples(listed, percent))
    tried = tried.select("a", "b")
    more = written(_compared(some.distinct().join(tried, ["a", "b"], "left_anti"), sets, percent), "more-links")
    groups = written(_joined(groups, more.where("linked").select("a", "b")), "groups")
    regrouped = listed.join(groups.toDF("doc_id", "joined"), "doc_id", "left").withColumn("group", F.coalesce("joined", "group"))
    apart = pairs_apart(regrouped.drop("joined"), percent).distinct()
    apart = apart.join(tried.union(more.select("a", "b")), ["a", "b"], "left_anti")
    last = written(_compared(apart, sets, percent), "last-links")
    return written(_joined(groups, last.where("linked").select("a", "b")), "last-groups")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``component``) after ``links`` between their nodes, or new ones, joined some of them.

    Only the groups that a link touches are followed, each by its smallest node.
    """
    if links.isEmpty():
        return groups
    for side in ("a", "b"):
        tops = groups.toDF(side, "top")
        links = links.join(tops, side, "left").withColumn(side, F.coalesce("top", side)).drop("top")
    moved = connected_components(links)
    known = groups.join(moved.toDF("component", "least"), "component", "left").select(
        "node", F.coalesce("least", "component").alias("component")
    )
    return known.unionByName(moved.join(groups, "node", "left_anti"))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` of paragraphs, and whether their exact shingle sets are alike enough."""
    both = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b")
    common = F.size(F.array_intersect("one", "two"))
    union = F.size("one") + F.size("two") - common
    return both.select("a", "b", ((common > 0) & (100 * common >= percent * union)).alias("linked"))


def _pieces(paragraphs: DataFrame, passages: DataFrame, texts: DataFrame, tasks: int, folder: str) -> DataFrame:
    """``shingles`` of all paragraphs in the pairs; for passages the words ``before``, nearest first, and ``after``.

    Everything wanted of a text is cut from it at once, so a piece that many others met never brings its whole text along.
    """
    wanted = None
    for pairs, is_passage in ((paragraphs, False), (passages, True)):
        first = ["first_document", "first_place", "words" if is_passage else "first_words"]
        for place in (_UNIT_KEY, first):
            found = pairs.select(*place).toDF(*_UNIT_KEY).withColumn("passage", F.lit(is_passage))
            wanted = wanted.union(found) if wanted else found
    places = wanted.distinct().groupBy("document").agg(F.collect_list(F.struct("place", "words", "passage")).alias("places"))
    return write_table(
        places.join(texts, F.col("document") == F.col("doc_id")).select("document", "places", "text").mapInArrow(
            _cut, "document long, place int, words int, shingles array<long>, before array<long>, after array<long>"
        ).coalesce(tasks),
        f"{folder}/pieces",
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The listed pieces of every text, a batch for each document."""
    hashes = pa.list_(pa.int64())
    for batch in batches:
        rows = zip(batch.column("document"), batch.column("places"), _words(batch.column("text")))
        for document, places, words in rows:
            listed = places.as_py()
            sets, before, after = [], [], []
            for piece in listed:
                begin, end = piece["place"], piece["place"] + piece["words"]
                sets.append(None if piece["passage"] else _shingle_set(words, begin, piece["words"]).view(np.int64))
                before.append(words[max(0, begin - ANCHOR_WORDS) : begin][::-1].view(np.int64) if piece["passage"] else None)
                after.append(words[end : end + ANCHOR_WORDS].view(np.int64) if piece["passage"] else None)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([document.as_py()] * len(listed), pa.int64()),
                    pa.array([piece["place"] for piece in listed], pa.int32()),
                    pa.array([piece["words"] for piece in listed], pa.int32()),
                    pa.array(sets, hashes),
                    pa.array(before, hashes),
                    pa.array(after, hashes),
                ],
                [*_UNIT_KEY, "shingles", "before", "after"],
            )


def _words(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, bounds in slices(texts):
        data = lower_ascii(data)
        starts, ends, first = word_bounds(data, bounds)
        words = word_hashes(data, starts, ends)
        for begin, end in zip(first, first[1:]):
            yield words[begin:end]


def _shingle_set(words: np.ndarray, place: int, count: int) -> np.ndarray:
    part = words[place : place + count]
    return np.unique(shingles(part, np.array([0, len(part)]))[0])
