"""Links documents that share most of their five-word runs, by a blocked sparse matrix product.

Documents are the rows of a sparse matrix, runs of words its columns. The product of the matrix with its transpose counts
what two documents have in common. It is computed for blocks of columns, one after the other, and a pair leaves as soon
as the runs not counted yet could no longer lift it over the threshold that follows from the sizes of both sets.

Only pairs that may reach it at all are begun. A document with too many runs of its own in the first block is like no
other, and leaves before any product. Sorted from the commonest run to the rarest, two documents have no more in
common than either lists up to the rarest run that both hold. Documents are first multiplied with the most typical one of
each such run, which joins most groups; after that, only documents still in different groups are multiplied with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.llm.components import connected_components
from revcast.llm.joins import join_counted
from revcast.llm.text import shingle_rows
from revcast.sources.tables import workspace, write_table

SIMILAR_PERCENT = 80
BLOCKS = 4

_BLOCK_NAMES = [f"runs_{block}" for block in range(BLOCKS)]


def linked_documents(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Two documents are linked when they share at least ``percent`` per cent of the union of their five-word runs (A-Z
    lower-cased; fewer than five words are one run). ``component_id`` is the smallest id that links lead to. A text without
    words is linked with nothing. Rows that share an id are one document, linked when any of their texts is; rows
    without an id are never linked, and their ``component_id`` is null.
    """
    folder = workspace(documents.sparkSession, "linked-documents")
    # Rows may repeat an id with another text, or as they are.
    texts = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    sets = texts.mapInArrow(*_incidence("doc_id long, version long", 1))
    sets = write_table(sets.withColumn("row", F.monotonically_increasing_id()), f"{folder}/sets")
    comparable = sets.where("doc_id is not null and n_shingles > 0")
    equal = write_table(
        comparable.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.min("row").alias("row"), F.count("*").alias("count"), F.min("n_shingles").alias("n")
        ),
        f"{folder}/equal",
    )
    possible = sets.select("row", "doc_id", "version").join(_with_enough_shared(comparable, equal, percent), "row")
    # Texts lie by id and version after the join, so repeated rows leave without moving again.
    texts = texts.join(possible, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"]).select("row", "text")
    matrix = write_table(texts.mapInArrow(*_incidence("row long", BLOCKS)).drop("digest"), f"{folder}/matrix")

    listed = write_table(_listed(matrix, percent, folder), f"{folder}/listed")
    tried = write_table(_products(_with_most_typical(listed, percent), matrix, percent, f"{folder}/first"), f"{folder}/first-links")
    groups = connected_components(tried)
    apart = _between_groups(listed, groups, percent)
    more = _products(apart, matrix, percent, f"{folder}/more")

    first_ids = equal.select("row", "first_id")
    links = tried.unionByName(more)
    for end in ("a", "b"):
        links = links.join(first_ids.toDF(end, f"{end}_id"), end)
    copies = join_counted(comparable.select("doc_id", "digest"), equal.where("count > 1").drop("row", "n"), "digest")
    components = connected_components(
        links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).unionByName(
            copies.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
        )
    )
    return sets.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _incidence(keys: str, blocks: int) -> tuple[_Incidence, str]:
    """A function for ``mapInArrow`` that turns the column ``text`` into the first blocks of its matrix row, and its schema."""
    names = [key.split()[0] for key in keys.split(", ")]
    columns = ", ".join(f"{name} array<long>" for name in _BLOCK_NAMES[:blocks])
    return _Incidence(names, blocks), f"{keys}, n_shingles long, digest binary, {columns}"


class _Incidence:
    """Size and digest of every text's distinct runs, and the runs themselves, split into blocks by their highest bits."""

    def __init__(self, keys: list[str], blocks: int):
        self.keys, self.blocks = keys, blocks

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.array([block * (1 << 64) // BLOCKS for block in range(1, BLOCKS)], dtype=np.uint64)
        for batch in batches:
            sizes, digests, blocks = [], [], [[] for _ in range(self.blocks)]
            for _, hashes, bounds in shingle_rows(batch.column("text")):
                for begin, end in zip(bounds, bounds[1:]):
                    runs = np.unique(hashes[begin:end])
                    sizes.append(len(runs))
                    digests.append(xxhash.xxh3_128_digest(runs.tobytes()))
                    for block, part in zip(blocks, np.split(runs.view(np.int64), np.searchsorted(runs, limits))):
                        block.append(part.copy())
            columns = [*(batch.column(key) for key in self.keys), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*columns, *map(_lists, blocks)], [*self.keys, "n_shingles", "digest", *_BLOCK_NAMES[: self.blocks]]
            )


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *parts])))


def _enough(common: str | Column, one: str, other: str, percent: int) -> Column:
    """Whether sets of two sizes that have so many runs in common are alike enough."""
    common = F.col(common) if isinstance(common, str) else common
    return common * (100 + percent) >= (F.col(one) + F.col(other)) * percent


def _with_enough_shared(sets: DataFrame, equal: DataFrame, percent: int) -> DataFrame:
    """``row`` of the sets in ``equal`` that may be like another one by the first block of columns.

    A set alike enough misses at most 100 - ``percent`` per cent of its runs in the other one, so no more than that many
    of them, in any block, are held by nobody else. All copies of a set hold its runs: where a run has no more holders than
    the set of its first holder has copies, no other set holds it.
    """
    entries = sets.select("row", F.explode(_BLOCK_NAMES[0]).alias("run"))
    runs = entries.groupBy("run").agg(F.min("row").alias("row"), F.count("*").alias("count"))
    missing = runs.groupBy("row", "count").agg(F.count("*").alias("missing"))
    return (
        equal.join(missing, ["row", "count"], "left")
        .where(F.coalesce("missing", F.lit(0)) * 100 <= F.col("n") * (100 - percent))
        .select("row")
    )


def _listed(matrix: DataFrame, percent: int, folder: str) -> DataFrame:
    """The runs by which a document can meet others: ``row``, ``n``, ``run`` and, as ``listed``, how many it lists up to this one.

    A document lists the runs that others hold too, from the commonest to the rarest. Those before ``percent`` per cent of its
    size are never the rarest in common with a document alike enough. ``typical`` is how many documents hold its runs on average.
    """
    entries = matrix.select("row", F.col("n_shingles").alias("n"), F.explode(F.concat(*_BLOCK_NAMES)).alias("run"))
    holders = write_table(entries.groupBy("run").count().where("count > 1"), f"{folder}/holders")
    shared = join_counted(entries, holders, "run").groupBy("row", "n")
    runs = shared.agg(F.collect_list(F.struct("count", "run")).alias("runs"), F.sum("count").alias("total"))
    runs = runs.where(F.size("runs") * 100 >= F.col("n") * percent)
    typical = F.col("total") / F.col("n")
    places = runs.select("row", "n", typical.alias("typical"), F.posexplode(F.sort_array("runs", asc=False)).alias("before", "at"))
    return places.select("row", "n", "typical", (F.col("before") + 1).alias("listed"), F.col("at.run").alias("run")).where(
        F.col("listed") * 100 >= F.col("n") * percent
    )


def _with_most_typical(listed: DataFrame, percent: int) -> DataFrame:
    """Pairs of a document and the most typical one that lists the same run, ``a`` above ``b``.

    Copies that were each changed in places of their own are more like the common original than like each other, and the
    copy that is nearest to it holds the commonest runs.
    """
    chosen = listed.groupBy("run").agg(
        F.max(F.struct("typical", "row", "n", "listed")).alias("chosen"), F.count("*").alias("count")
    )
    chosen = chosen.where("count > 1").select("run", "chosen.row", "chosen.n", "chosen.listed")
    met = listed.join(chosen.toDF("run", "other", "other_n", "other_listed"), "run")
    return _pairs(met.where(F.col("row") != F.col("other")), percent)


def _pairs(met: DataFrame, percent: int) -> DataFrame:
    able = _enough("listed", "n", "other_n", percent) & _enough("other_listed", "n", "other_n", percent)
    return met.where(able).select(F.greatest("row", "other").alias("a"), F.least("row", "other").alias("b")).distinct()


def _between_groups(listed: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of different groups that list the same run, ``a`` above ``b``."""
    grouped = listed.join(groups.toDF("row", "component"), "row", "left").select(
        "*", F.coalesce("component", "row").alias("group")
    )
    # One side of every pair is outside the run's largest group, which is therefore never paired with itself.
    sizes = grouped.groupBy("run", "group").agg(F.count("*").alias("members"), F.min("n").alias("least_n"))
    largest = sizes.groupBy("run").agg(
        F.max_by("group", "members").alias("largest"), F.min("least_n").alias("least_n"), F.count("*").alias("groups")
    )
    able = grouped.join(largest.where("groups > 1"), "run").where(_enough("listed", "n", "least_n", percent))
    others = able.where("group <> largest").select(
        "run", *(F.col(name).alias(other) for name, other in (("row", "other"), ("n", "other_n"))),
        F.col("listed").alias("other_listed"), F.col("group").alias("other_group"),
    )
    return _pairs(able.join(others, "run").where(F.col("group") != F.col("other_group")), percent)


def _products(pairs: DataFrame, matrix: DataFrame, percent: int, path: str) -> DataFrame:
    """Those of the pairs ``a`` and ``b`` that have enough runs in common, counted block by block."""
    for end in ("a", "b"):
        sizes = matrix.select(
            F.col("row").alias(end),
            F.col("n_shingles").alias(f"n_{end}"),
            F.array(*(F.size(name).cast("long") for name in _BLOCK_NAMES)).alias(f"sizes_{end}"),
        )
        pairs = pairs.join(sizes, end)
    pairs = write_table(pairs.withColumn("common", F.lit(0).cast("long")), f"{path}-pairs")
    for block, name in enumerate(_BLOCK_NAMES):
        # Only rows in a pair are taken apart into runs.
        left = pairs.select("a", "b").join(matrix.select(F.col("row").alias("a"), name), "a")
        right = pairs.select("b").distinct().join(matrix.select(F.col("row").alias("b"), name), "b")
        ones, others = left.select("a", "b", F.explode(name).alias("run")), right.select("b", F.explode(name).alias("run"))
        counts = ones.join(others, ["b", "run"]).groupBy("a", "b").agg(F.count("*").alias("more"))
        to_come = F.least(*(_total(F.slice(f"sizes_{end}", block + 2, BLOCKS)) for end in ("a", "b")))
        counted = pairs.join(counts, ["a", "b"], "left").withColumn("common", F.col("common") + F.coalesce("more", F.lit(0)))
        counted = counted.drop("more").where(_enough(F.col("common") + to_come, "n_a", "n_b", percent))
        pairs = write_table(counted, f"{path}-{block}")
    return pairs.select("a", "b")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, number: total + number)
