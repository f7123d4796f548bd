"""Connected components of a link table that no machine could hold."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.sources.tables import workspace, write_table

LINKS_IN_TASK = 250_000
LINKS_IN_FILE = 25_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for every node in columns ``a`` and ``b``.

    Every pass hangs each node's neighbours on the smallest of them, first the larger ones and then the smaller
    ones, until nothing moves; chains shorten by half or more in each pass. Each pass is written under the shared
    checkpoint folder, so a lost executor repeats one pass at most. Null nodes and links to oneself are ignored.
    Every task that writes has ``LINKS_IN_FILE`` links or more, and there are no more tasks than cores unless each would
    have over ``LINKS_IN_TASK``. So few links that one task writes them are also followed by one, without a shuffle.
    """
    folder = workspace(links.sparkSession, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links.persist(StorageLevel.DISK_ONLY)
    tasks = _tasks(links, links.count())
    stored = write_table(links.coalesce(tasks), f"{folder}/0")
    links.unpersist()
    links = _read_by(stored, tasks)
    before, number = _state(links), 0
    while before[0]:
        number += 1
        tasks = _tasks(links, before[0])
        passed = _smaller_to_least(_larger_to_least(links)).coalesce(tasks)
        links = _read_by(write_table(passed, f"{folder}/{number}"), tasks)
        after = _state(links)
        if after == before:
            break
        before = after
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)


def _tasks(links: DataFrame, count: int) -> int:
    cores = links.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, count // LINKS_IN_FILE), count // LINKS_IN_TASK)


def _read_by(links: DataFrame, tasks: int) -> DataFrame:
    return links.coalesce(1) if tasks == 1 else links


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the least of the node and its neighbours."""
    ends = F.array(F.struct(F.col("a").alias("b"), F.col("b").alias("other")), F.struct("b", F.col("a").alias("other")))
    both = links.select(F.explode(ends).alias("end")).select("end.*")
    least = both.groupBy("b").agg(F.least(F.min("other"), F.col("b")).alias("least"))
    return links.join(least, "b").select("a", F.col("least").alias("b")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()
