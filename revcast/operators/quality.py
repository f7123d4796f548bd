"""Data-quality operators. Each returns a DataFrame of findings, so checks run at scale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast import config
from revcast.functions.dates import lit_date, utc_date
from revcast.functions.labels import flash_tenure
from revcast.operators.joins import join_on


def null_profile(df: DataFrame, by: str | None = None) -> DataFrame:
    """Null count per column, ``by`` included (per ``by`` value when given), with the row count; empty strings are not null.

    One pass: a single aggregate of per-column null counts, then unpivoted.
    """
    columns = df.columns
    counts = [F.count_if(F.col(c).isNull()).alias(f"__{c}") for c in columns] + [F.count(F.lit(1)).alias("__rows")]
    grouped = df.groupBy(by).agg(*counts) if by else df.agg(*counts)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__{c}").cast("bigint").alias("null_count")) for c in columns])
    )
    keep = [by] if by else []
    return grouped.select(*keep, pairs.alias("p"), F.col("__rows").cast("bigint").alias("rows")).select(
        *keep, "p.column_name", "p.null_count", "rows"
    )


def unmapped_cadences(completed: DataFrame, mapped=tuple(config.FLASH_CADENCE_MONTHS)) -> DataFrame:
    """Relevant cadence labels (trial's for trialists, else term's) with no month count, and their rows."""
    tenure = flash_tenure("subscription_trial_end_date", "date", "trial_cadence")
    relevant = F.when(tenure == "trialist", F.col("trial_cadence")).otherwise(F.col("term_cadence"))
    labelled = completed.select(relevant.alias("relevant_cadence"))
    return (
        labelled.filter(~F.coalesce(F.col("relevant_cadence").isin(list(mapped)), F.lit(False)))
        .groupBy("relevant_cadence")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Keys with more than one row, with their row count and count of distinct rows (nulls equal).

    Keys are counted first; only the rows of repeated keys are then grouped
    over every column, so the wide grouping touches a small share of the table.
    """
    keys = list(keys)
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).filter(F.col("rows") > 1)
    rows = join_on(df, repeated.select(*keys), keys, "left_semi")
    distinct = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    return join_on(repeated, distinct, keys, "left")


def ledger_health(completed: DataFrame, fresh_from: dt.date, expected=config.EXPECTED_CURRENCIES) -> DataFrame:
    """Latest entry date, currencies and cadences present, unexpected currencies and freshness."""
    summary = completed.agg(
        F.max(utc_date("date")).alias("max_date"),
        F.array_sort(F.collect_set("currency")).alias("currencies"),
        F.array_sort(F.collect_set("term_cadence")).alias("cadences"),
    )
    expected_arr = F.array(*[F.lit(c) for c in expected])
    return summary.select(
        "max_date",
        "currencies",
        "cadences",
        F.array_except("currencies", expected_arr).alias("unexpected_currencies"),
        F.coalesce(F.col("max_date") >= lit_date(fresh_from), F.lit(False)).alias("fresh"),
    )


def clean_status():
    return F.lower(F.trim(F.col("piano_status")))


def payment_failure_loss_rate(snapshots: DataFrame, pairs) -> DataFrame:
    """Share of at-risk subscriptions (payment failure, or active in grace) not active on the next snapshot."""
    out = None
    for earlier, later in pairs:
        before = snapshots.filter(F.col("run_date") == lit_date(earlier)).dropDuplicates(["subscription_id"])
        after = (
            snapshots.filter(F.col("run_date") == lit_date(later))
            .dropDuplicates(["subscription_id"])
            .select("subscription_id", clean_status().alias("_later"))
        )
        status = clean_status()
        at_risk = before.filter(
            F.coalesce(
                (status == "payment failure")
                | ((status == "active") & F.col("subscription_grace_period_start_date").isNotNull()),
                F.lit(False),
            )
        ).select("run_date", "geo", "subscription_id")
        joined = join_on(at_risk, after, ["subscription_id"], "left", null_safe=False)
        lost = ~F.coalesce(F.col("_later") == "active", F.lit(False))
        part = joined.groupBy("run_date", "geo").agg(
            F.count(F.lit(1)).cast("bigint").alias("at_risk"),
            F.count(F.when(lost, 1)).cast("bigint").alias("lost"),
        )
        out = part if out is None else out.unionByName(part)
    return out.withColumn("loss_rate", F.col("lost").cast("double") / F.col("at_risk").cast("double"))


def status_transitions(before: DataFrame, after: DataFrame, run_date: dt.date) -> DataFrame:
    """Subscriptions per (from, to) status between two snapshots; ``absent`` on the side missing them."""
    b = before.dropDuplicates(["subscription_id"]).select("subscription_id", clean_status().alias("from_status"),
                                                          F.lit(True).alias("_b"))
    a = after.dropDuplicates(["subscription_id"]).select(
        F.col("subscription_id").alias("_id"), clean_status().alias("to_status"), F.lit(True).alias("_a")
    )
    joined = b.join(a, b["subscription_id"] == a["_id"], "full")
    return joined.select(
        F.lit(run_date).cast("date").alias("run_date"),
        F.when(F.col("_b").isNull(), F.lit("absent")).otherwise(F.col("from_status")).alias("from_status"),
        F.when(F.col("_a").isNull(), F.lit("absent")).otherwise(F.col("to_status")).alias("to_status"),
    ).groupBy("run_date", "from_status", "to_status").agg(F.count(F.lit(1)).cast("bigint").alias("subscriptions"))
