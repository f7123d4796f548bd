"""Data-quality and descriptive jobs over the input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast import config
from revcast.operators import quality
from revcast.sources.tables import completed_transactions, open_tables

SNAPSHOT_PAIRS = ((dt.date(2025, 8, 17), dt.date(2025, 9, 17)), (dt.date(2025, 9, 17), dt.date(2025, 10, 17)))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count per column and run date of the subscription snapshots."""
    return quality.null_profile(open_tables(spark, folder).snapshots, by="run_date")


def unmapped_cadences(spark: SparkSession, folder: str) -> DataFrame:
    """Completed-ledger cadence labels without a month count, with their row counts."""
    return quality.unmapped_cadences(completed_transactions(open_tables(spark, folder).ledger, config.DEFAULT.load_date))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot (run_date, subscription_id) keys with more than one row, and whether the rows differ."""
    return quality.duplicate_keys(open_tables(spark, folder).snapshots, ["run_date", "subscription_id"])


def ledger_health(spark: SparkSession, folder: str) -> DataFrame:
    """Latest entry date, currencies and cadences of the completed ledger, and freshness."""
    s = config.DEFAULT
    completed = completed_transactions(open_tables(spark, folder).ledger, s.load_date)
    return quality.ledger_health(completed, s.load_date - dt.timedelta(days=1))


def payment_failure_loss_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of subscriptions in grace or payment failure that are not active on the next snapshot, per geo."""
    return quality.payment_failure_loss_rate(open_tables(spark, folder).snapshots, SNAPSHOT_PAIRS)


def approx_monthly_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct paying users per month and geo.

    A DataSketches HLL sketch per group (lgK = 16, about 0.4% standard
    error, at most 32 KB per group) is merged across partitions, so no
    user list is gathered; small groups stay in the sketch's exact coupon mode.
    """
    ledger = open_tables(spark, folder).ledger
    return (
        ledger.filter((F.col("transaction_status") == "completed") & (F.col("tax_type") == "payment"))
        .groupBy("year_month", "geo")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("piano_uid", 16)).cast("bigint").alias("payers"))
    )
