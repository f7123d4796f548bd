"""Pairs that may be alike although they are in different groups so far, for texts or parts of texts.

``doc_id`` and ``group`` may be of any type that has an order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.sources.tables import write_table

SAMPLES = 8

_HOLDER = ["doc_id", "group", "n", "listed"]


def pairs_in_small_nodes(grouped: DataFrame) -> DataFrame:
    """Pairs of different groups that share a node, ``a`` above ``b``; for small nodes."""
    member = F.struct("doc_id", "group").alias("member")
    gathered = grouped.select("node", member).groupBy("node").agg(F.sort_array(F.collect_list("member")).alias("members"))
    mixed = gathered.where(F.size(F.array_distinct("members.group")) > 1).select(
        F.posexplode("members").alias("at", "upper"), "members"
    )
    return (
        mixed.select("upper", F.explode(F.slice("members", 1, F.col("at"))).alias("lower"))
        .where("upper.group <> lower.group")
        .select(F.col("upper.doc_id").alias("a"), F.col("lower.doc_id").alias("b"))
    )


def pairs_by_rare_runs(runs: DataFrame, percent: int, folder: str, tasks: int | None = None) -> DataFrame:
    """Pairs of different groups that may be alike, ``a`` above ``b``; every pair of at least ``percent`` is among them.

    ``runs`` and ``tasks`` are as for ``rare_runs``.
    """
    return pairs_apart(rare_runs(runs, percent, folder, tasks), percent)


def rare_runs(runs: DataFrame, percent: int, folder: str, tasks: int | None = None) -> DataFrame:
    """The shingles under which documents must meet to be alike: ``run``, ``doc_id``, ``group``, ``n`` and ``listed``, its rank.

    ``runs`` has a row per distinct shingle (``run``) of a document, with ``doc_id``, ``group``, ``version`` (tells texts of the same
    id apart) and ``n``, the size of the set.

    Every document lists its shingles from the commonest to the rarest. Two documents have no more in common than either
    lists up to their rarest common shingle, so they are paired there only if that many would do. Pages with a
    long template thus meet by what else they share, and by the template only if it makes up enough of both.

    The result is written to ``folder``, by no more than ``tasks`` tasks if given.
    """
    holders = runs.groupBy("run").agg(F.count("*").alias("holders")).where("holders > 1")
    ordered = (
        runs.join(holders, "run")
        .groupBy("doc_id", "group", "version", "n")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "run")), asc=False).alias("runs"))
        .select("doc_id", "group", "n", F.posexplode("runs").alias("before", "at"))
        .select("doc_id", "group", "n", (F.col("before") + 1).alias("listed"), F.col("at.run").alias("run"))
        .where(F.col("listed") * 100 >= F.col("n") * percent)
    )
    return write_table(ordered.coalesce(tasks) if tasks else ordered, f"{folder}/rare-runs")


def _enough(shared: str, one: str, other: str, percent: int) -> Column:
    """Whether sets of two sizes that have no more than ``shared`` shingles in common can be alike."""
    return F.col(shared) * (100 + percent) >= (F.col(one) + F.col(other)) * percent


def _met(able: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of different groups that share a run and can be alike; ``others`` has its columns as ``other_``."""
    return (
        able.join(others, "run")
        .where(F.col("group") != F.col("other_group"))
        .where(_enough("listed", "n", "other_n", percent) & _enough("other_listed", "n", "other_n", percent))
        .select(F.greatest("doc_id", "other_doc_id").alias("a"), F.least("doc_id", "other_doc_id").alias("b"))
    )


def pairs_with_samples(listed: DataFrame, percent: int, samples: int = SAMPLES) -> DataFrame:
    """The pairs of ``pairs_apart`` in which one document is among a run's ``samples``; their number grows with the documents'.

    Samples have the least hashes of all that hold a run, so runs of the same documents mostly share them.
    """
    holder = F.struct(*_HOLDER)
    found = listed.groupBy("run").agg(
        F.min("group").alias("low"), F.max("group").alias("high"),
        F.array_distinct(
            F.array(*(F.min_by(holder, F.xxhash64("doc_id", F.lit(number))) for number in range(samples)))
        ).alias("samples"),
    )
    others = found.where("low < high").select("run", F.explode("samples").alias("sample")).select(
        "run", *(F.col(f"sample.{name}").alias(f"other_{name}") for name in _HOLDER)
    )
    return _met(listed, others, percent)


def pairs_apart(listed: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that may be alike, ``a`` above ``b``, from their ``rare_runs``."""
    shortest = listed.groupBy("run").agg(F.min("n").alias("least_n"))
    able = listed.join(shortest, "run").where(_enough("listed", "n", "least_n", percent)).drop("least_n")
    # One side of every pair is outside the run's largest group, which is therefore never paired with itself.
    largest = (
        able.groupBy("run", "group")
        .agg(F.count("*").alias("members"))
        .groupBy("run")
        .agg(F.max_by("group", "members").alias("largest"), F.count("*").alias("groups"))
        .where("groups > 1")
    )
    others = able.join(largest, "run").where("group <> largest").select(
        "run", *(F.col(name).alias(f"other_{name}") for name in _HOLDER)
    )
    return _met(able, others, percent)
