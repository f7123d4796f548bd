"""Subscription history: what the snapshots show of each subscription, as states with validity dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.functions.dates import lit_date, utc_date

STATE_COLUMNS = ("term_id", "term_price", "status", "is_blacklisted")


def run_dates(snapshots: DataFrame) -> Column:
    """The dates of all snapshots in order, as an array: there are as many as months on record."""
    dates = sorted(row["run_date"] for row in snapshots.select("run_date").distinct().collect())
    return F.array(*map(lit_date, dates)).cast("array<date>")


def number_of(runs: Column, date: Column) -> Column:
    """Number, from 1, of the latest snapshot taken by a date; 0 before the first."""
    return F.size(F.filter(runs, lambda run: run <= date))


def subscription_history(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per subscription and unbroken run of snapshots in the same state, with the ledger entries made in it.

    A state is plan, price, status and blacklist flag. It holds from its first snapshot to the day before the next one that
    shows another state or lacks the subscription, and is open while the last snapshot shows it.

    Every snapshot stands for the days up to the next one. Entries are counted for those days first and then join
    their snapshot by its number, so nothing is compared with a range of dates.
    """
    runs = run_dates(snapshots)
    status = F.trim(F.lower("piano_status")).alias("status")
    states = snapshots.select("run_date", "subscription_id", "term_id", "term_price", status, "is_blacklisted").dropDuplicates(
        ["run_date", "subscription_id"]
    )
    by_date = Window.partitionBy("subscription_id").orderBy("number")
    state = F.struct(*STATE_COLUMNS)
    goes_on = (F.lag("number").over(by_date) == F.col("number") - 1) & F.lag(state).over(by_date).eqNullSafe(state)
    numbered = (
        states.withColumn("number", number_of(runs, F.col("run_date")))
        .withColumn("_new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
        .withColumn("_run", F.sum("_new").over(by_date))
    )
    counted = numbered.join(entries_per_snapshot(ledger, runs), ["subscription_id", "number"], "left")
    return counted.groupBy("subscription_id", "_run", *STATE_COLUMNS).agg(
        F.min("run_date").alias("valid_from"),
        F.date_sub(F.get(runs, F.max("number")), 1).alias("valid_to"),
        F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
        F.coalesce(F.sum("refunds"), F.lit(0)).alias("refunds"),
    ).select("subscription_id", "valid_from", "valid_to", *STATE_COLUMNS, "payments", "refunds")


def entries_per_snapshot(ledger: DataFrame, runs: Column) -> DataFrame:
    """Payments and refunds per subscription and ``number`` of the latest snapshot by their day; repeats count once.

    Entries from before the first snapshot are left out.
    """
    # The first snapshot as a bound on the stored column, a day early for any session time zone, lets the scan skip files.
    since = F.date_sub(F.get(runs, F.lit(0)), 1).cast("timestamp")
    entries = ledger.filter(
        (F.col("date") >= since) & (F.col("transaction_status") == "completed") & F.col("tax_type").isin("payment", "refund")
    )
    entries = entries.select("subscription_id", "tax_type", "date", "local_price").distinct()
    numbered = entries.withColumn("number", number_of(runs, utc_date("date"))).filter("number > 0")
    return numbered.groupBy("subscription_id", "number").agg(
        F.count_if(F.col("tax_type") == "payment").alias("payments"), F.count_if(F.col("tax_type") == "refund").alias("refunds")
    )
