"""Groups documents that share most of their five-word runs, with a chosen-path set similarity join.

In each of several independent trees a document follows its least shingles under random orders: documents with the same
least shingle share a node, and nodes with too many documents branch again by the next order. Small nodes are compared
exhaustively, and trees are repeated until a pair at the threshold is missed by fewer than one in a hundred. Every link
is confirmed on the full shingle sets.

Copies with equal sets meet by a digest of the set first and take part as one document. In a node, all documents are
first compared with the one of smallest id and with the one of fewest shingles, which joins most groups at a cost in
proportion to their size: if two documents share no more than a template, each is at least as much like the shortest
document with that template. Only
where a node's documents are still in different groups are the others compared, so no group is ever expanded into all its
pairs. In nodes that stay large, the pairs to compare are found by a prefix filter on the rarest shingles, which misses none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm.candidates import pairs_by_rare_runs, pairs_in_small_nodes
from revcast.llm.components import connected_components
from revcast.llm.joins import free_names
from revcast.llm.text import alike, minwise, shingle_rows
from revcast.sources.tables import workspace, write_table

SIMILAR_PERCENT = 75
RECALL = 0.99
LEVELS = 3
NODE_DOCUMENTS = 12
DOCUMENTS_IN_TASK = 5_000


def trees_for(percent: int = SIMILAR_PERCENT, recall: float = RECALL, level: int = LEVELS) -> int:
    """Trees in which a pair at the threshold meets at least once in a node of the given level, with that recall.

    By default that is the last level, so the recall holds however often nodes branch.
    """
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** level))


def near_duplicates(
    documents: DataFrame, percent: int = SIMILAR_PERCENT, recall: float = RECALL, node_documents: int = NODE_DOCUMENTS
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``documents``.

    Two documents are linked when they share at least ``percent`` per cent of the union of their shingles (words with
    A-Z lower-cased; fewer than five words are one shingle). ``component_id`` is the smallest id that links lead to,
    and that document is kept. A text without words is linked with nothing. Rows that share an id are one document,
    linked when any of their texts is. Rows without an id are never linked: their ``component_id`` is null, and they are kept.
    """
    folder = workspace(documents.sparkSession, "near-duplicates")
    trees = trees_for(percent, recall)
    sketches = write_table(
        documents.select("doc_id", "text").mapInArrow(
            _Sketch(trees * LEVELS), "doc_id long, n_shingles long, digest binary, least array<long>"
        ),
        f"{folder}/sketches",
    )
    # Tables are written by as many tasks as the documents need, not as a small file for each shuffle partition.
    tasks = max(2 * documents.sparkSession.sparkContext.defaultParallelism, sketches.count() // DOCUMENTS_IN_TASK)
    comparable = sketches.where("doc_id is not null and n_shingles > 0")
    copies = comparable.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    members = comparable.select("doc_id", "n_shingles", "digest", "least").join(copies, "digest")
    firsts = members.where("doc_id = first_id").select("doc_id", "n_shingles", "least")
    nodes = _nodes(firsts, trees, node_documents, tasks, folder)
    # Most texts share no node with another one. Those that do are set apart once, so later steps do not move the whole table.
    texts = documents.select("doc_id", "text").join(nodes.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = write_table(texts.coalesce(tasks), f"{folder}/texts")

    first = nodes.select("doc_id", F.explode(F.array("least_id", "shortest_id")).alias("other")).where("doc_id <> other")
    first = first.select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b"))
    # Compared pairs and runs are needed only until the components are found: they are kept by the executors, not as files.
    tried = _confirmed(first.distinct(), texts, percent).persist(StorageLevel.DISK_ONLY)
    equal = members.where("doc_id > first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    links = tried.where("linked").select("a", "b")
    groups = connected_components(links)

    grouped = nodes.join(groups.withColumnRenamed("node", "member"), F.col("doc_id") == F.col("member"), "left").select(
        "node", "doc_id", "size", F.coalesce("component", "doc_id").alias("group")
    )
    small = pairs_in_small_nodes(grouped.where(F.col("size") <= node_documents))
    runs = _runs_in_large_nodes(grouped.where(F.col("size") > node_documents), texts).persist(StorageLevel.DISK_ONLY)
    large = pairs_by_rare_runs(runs, percent, folder, tasks)
    runs.unpersist()
    apart = small.union(large).distinct().join(tried.select("a", "b"), ["a", "b"], "left_anti")
    more = _confirmed(apart, texts, percent).where("linked").select("a", "b")
    between = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(between.unionByName(more).unionByName(equal))
    tried.unpersist()
    component_id = F.coalesce("component", "doc_id")
    return sketches.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


class _Sketch:
    """Size and digest of every document's shingle set, and its least shingles under ``functions`` orders."""

    def __init__(self, functions: int):
        self.functions = functions

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # a worker keeps what its last task took
        for batch in batches:
            sizes, digests, least = [], [], []
            for _, hashes, bounds in shingle_rows(batch.column("text")):
                for begin, end in zip(bounds, bounds[1:]):
                    distinct = np.unique(hashes[begin:end])
                    sizes.append(len(distinct))
                    digests.append(xxhash.xxh3_128_digest(distinct.tobytes()))
                filled = np.diff(bounds) > 0
                found = np.zeros((len(filled), self.functions), dtype=np.uint64)
                if filled.any():
                    found[filled] = minwise(hashes, np.append(bounds[:-1][filled], bounds[-1]), self.functions)
                least.append(found.view(np.int64).ravel())
            values = pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *least]))
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * self.functions)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(ends, values),
                ],
                ["doc_id", "n_shingles", "digest", "least"],
            )


def _nodes(documents: DataFrame, trees: int, node_documents: int, tasks: int, folder: str) -> DataFrame:
    """``node``, ``doc_id``, ``least_id``, ``shortest_id`` and ``size`` for the leaves with two documents or more.

    A node that has branched as often as there are levels stays as it is, whatever its size: its documents agree on so
    many random shingles that most belong together.
    """
    # Fewest shingles first, and a fixed order among equals.
    rank = F.col("n_shingles") * (1 << 32) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    paths = documents.select(
        "doc_id",
        rank.alias("rank"),
        F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"),
        "least",
    ).select(
        "doc_id",
        "rank",
        F.xxhash64("tree", F.get("least", F.col("tree") * LEVELS)).alias("node"),
        F.slice("least", F.col("tree") * LEVELS + 2, LEVELS - 1).alias("orders"),
    )
    leaves = []
    for level in range(1, LEVELS + 1):
        sizes = paths.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("least_id"), F.min_by("doc_id", "rank").alias("shortest_id")
        )
        met = write_table(paths.join(sizes.where("size > 1"), "node").coalesce(tasks), f"{folder}/level-{level}")
        leaf = F.lit(True) if level == LEVELS else F.col("size") <= node_documents
        leaves.append(met.where(leaf).select("node", "doc_id", "least_id", "shortest_id", "size"))
        paths = met.where(~leaf).select(
            "doc_id", "rank", F.xxhash64("node", F.get("orders", F.lit(level - 1))).alias("node"), "orders"
        )
    found = leaves[0]
    for leaf in leaves[1:]:
        found = found.unionByName(leaf)
    return found


def _runs_in_large_nodes(grouped: DataFrame, texts: DataFrame) -> DataFrame:
    """The distinct shingles of all documents of large nodes with several groups."""
    mixed = grouped.groupBy("node").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    members = grouped.join(mixed, "node", "left_semi").select("doc_id", "group").distinct()
    return members.join(texts, "doc_id").mapInArrow(_runs, "doc_id long, group long, version long, n long, run long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every distinct shingle of a text; ``version`` tells texts of the same id apart."""
    for batch in batches:
        for document, group, found in zip(batch.column("doc_id"), batch.column("group"), _sets(batch.column("text"))):
            version = np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64)
            same = [np.full(len(found), value) for value in (document.as_py(), group.as_py(), version, len(found))]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(values, pa.int64()) for values in same), pa.array(found.view(np.int64))],
                ["doc_id", "group", "version", "n", "run"],
            )


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs of ids ``a`` and ``b`` with whether their full shingle sets are alike enough."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return compared.mapInArrow(_Compare(percent), "a long, b long, linked boolean")


class _Compare:
    """Compares two texts per row."""

    def __init__(self, percent: int):
        self.percent = percent

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [
                alike(left, right, self.percent)
                for left, right in zip(_sets(batch.column("text_a")), _sets(batch.column("text_b")))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"]
            )


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, hashes, bounds in shingle_rows(texts):
        for begin, end in zip(bounds, bounds[1:]):
            yield np.unique(hashes[begin:end])


def without_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """The documents that stay, one of each group, with all their columns."""
    (name,) = free_names(documents, "dropped_id")
    dropped = near_duplicates(documents, **options).where("not kept").select(F.col("doc_id").alias(name)).distinct()
    return documents.join(dropped, F.col("doc_id") == F.col(name), "left_anti")
