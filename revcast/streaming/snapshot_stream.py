"""Status transitions between consecutive snapshots, as snapshot partitions arrive.

Each micro-batch stores the distinct (subscription, status) rows of the run
dates it brings, then recomputes the transition counts of every pair of
consecutive run dates that involves one of them. A run date may arrive over
several batches: each keeps a partition of its own, the counts are taken over
all of them, and a replayed batch replaces its own rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.operators.quality import status_transitions
from revcast.sources.schemas import SUBSCRIPTION_SNAPSHOTS
from revcast.sources.tables import overwrite_partitions, path_exists, workspace


def fold_snapshots(batch: DataFrame, state: str, number: int = 0) -> None:
    """Adds one micro-batch; a run date may arrive over several, which are told apart by ``number``."""
    spark = batch.sparkSession
    statuses_path, transitions_path = f"{state}/statuses", f"{state}/transitions"
    new_rows = batch.select("run_date", "subscription_id", "piano_status").dropDuplicates(
        ["run_date", "subscription_id"]
    )
    # The run dates of one batch are few (one per daily partition); they steer the pairs below.
    new_dates = [r[0] for r in new_rows.select("run_date").distinct().collect()]
    if not new_dates:
        return
    overwrite_partitions(new_rows.withColumn("batch", F.lit(number)), statuses_path, ["run_date", "batch"])
    statuses = spark.read.parquet(statuses_path)
    dates = sorted(r[0] for r in statuses.select("run_date").distinct().collect())
    pairs = set()
    for d in new_dates:
        i = dates.index(d)
        if i > 0:
            pairs.add((dates[i - 1], d))
        if i + 1 < len(dates):
            pairs.add((d, dates[i + 1]))
    parts = [
        status_transitions(
            statuses.filter(F.col("run_date") == F.lit(a)), statuses.filter(F.col("run_date") == F.lit(b)), a
        )
        for a, b in sorted(pairs)
    ]
    if parts:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        overwrite_partitions(out, transitions_path, ["run_date"])


def snapshot_status_transitions(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Streams the snapshots of ``folder`` to completion and returns the transition counts."""
    state = state or workspace(spark, "snapshot-stream")
    stream = (
        spark.readStream.schema(SUBSCRIPTION_SNAPSHOTS)
        .option("pathGlobFilter", "subscription_snapshots*.parquet")
        .parquet(folder)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, number: fold_snapshots(df, state, number))
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, f"{state}/transitions"):
        return spark.createDataFrame([], "run_date date, from_status string, to_status string, subscriptions bigint")
    return spark.read.parquet(f"{state}/transitions").select("run_date", "from_status", "to_status", "subscriptions")


def transitions_between(snapshots: DataFrame, earlier: dt.date, later: dt.date) -> DataFrame:
    """Batch form of one pair's transitions (used to check the stream)."""
    b = snapshots.filter(F.col("run_date") == F.lit(earlier))
    a = snapshots.filter(F.col("run_date") == F.lit(later))
    return status_transitions(b, a, earlier)
