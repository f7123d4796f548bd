"""Ingestion jobs: declared-schema loads that drop exact repeats, validate and write partitioned tables.

Writes use dynamic partition overwrite, so a re-run replaces exactly the
partitions it produces: running twice on the same input leaves the same
rows, and a run that stopped part-way is completed by running again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast import config
from revcast.functions.dates import month_start, utc_date
from revcast.operators import quality
from revcast.operators.acquisition import assumption_traffic
from revcast.sources.schemas import SCHEMAS
from revcast.sources.tables import Tables, overwrite_partitions, path_exists, workspace


# -- subscription snapshots ---------------------------------------------------


def snapshot_report(snapshots: DataFrame) -> DataFrame:
    """Per run date: rows with null start, expiry before start, null package or geo, unknown status."""
    status = F.lower(F.trim(F.col("piano_status")))
    return snapshots.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("start_date").isNull()).alias("null_start_date"),
        F.count_if(F.col("user_access_expiration_date") < F.col("start_date")).alias("expiry_before_start"),
        F.count_if(F.col("package_type").isNull()).alias("null_package_type"),
        F.count_if(F.col("geo").isNull()).alias("null_geo"),
        F.count_if(~F.coalesce(status.isin(list(config.KNOWN_STATUSES)), F.lit(False))).alias("unknown_status"),
    )


def ingest_snapshots(source: DataFrame, target: str) -> dict[str, DataFrame]:
    """Distinct snapshot rows written partitioned by ``run_date``, a report per run date, and keys whose
    rows conflict (reported, not merged). Values are kept exactly as given."""
    distinct = source.distinct()
    overwrite_partitions(distinct.hint("rebalance", "run_date"), f"{target}/table", ["run_date"])
    table = read_snapshot_table(source.sparkSession, target)
    report = snapshot_report(table)
    report.write.mode("overwrite").parquet(f"{target}/report")
    conflicts = quality.duplicate_keys(table, ["run_date", "subscription_id"])
    conflicts.write.mode("overwrite").parquet(f"{target}/conflicts")
    spark = source.sparkSession
    return {
        "table": table,
        "report": spark.read.parquet(f"{target}/report"),
        "conflicts": spark.read.parquet(f"{target}/conflicts"),
    }


def read_snapshot_table(spark: SparkSession, target: str) -> DataFrame:
    """The snapshots as ingested, partitioned by ``run_date``."""
    schema = SCHEMAS["subscription_snapshots"]
    return spark.read.schema(schema).parquet(f"{target}/table").select(*schema.fieldNames())


def snapshot_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Loads the snapshots of ``folder`` into ``target`` (a new workspace folder by default)."""
    target = target or workspace(spark, "snapshot-ingest")
    return ingest_snapshots(Tables(spark, folder).snapshots, target)["table"]


# -- payment ledger -------------------------------------------------------------


def ledger_report(ledger: DataFrame, expected=config.EXPECTED_CURRENCIES) -> DataFrame:
    """Per month: rows whose tax and base do not add up, whose sign disagrees with the entry type,
    whose currency is unexpected, or whose month does not match the entry date."""
    sign_bad = ((F.col("tax_type") == "refund") & (F.col("local_price") >= 0)) | (
        (F.col("tax_type") == "payment") & (F.col("local_price") < 0)
    )
    return ledger.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("tax") + F.col("tax_base") != F.col("local_price"), F.lit(False))).alias(
            "tax_mismatch"
        ),
        F.count_if(F.coalesce(sign_bad, F.lit(False))).alias("sign_mismatch"),
        F.count_if(~F.coalesce(F.col("currency").isin(list(expected)), F.lit(False))).alias("unexpected_currency"),
        F.count_if(~F.coalesce(F.col("year_month") == month_start(utc_date("date")), F.lit(False))).alias(
            "month_mismatch"
        ),
    )


LEDGER_COLUMNS = tuple(SCHEMAS["transaction_log"].fieldNames())
_STORED_LEDGER = T.StructType([*SCHEMAS["transaction_log"].fields, T.StructField("batch", T.StringType())])


def committed_days(spark: SparkSession, target: str) -> DataFrame:
    """Load days whose batch finished writing, with the batch that holds them."""
    path = f"{target}/_committed"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "load_day date, batch string")
    return spark.read.parquet(path).select(F.col("load_day").cast("date"), F.col("batch").cast("string"))


def ingest_ledger(source: DataFrame, target: str, days=None) -> DataFrame:
    """Adds the distinct ledger entries that ``target`` lacks, partitioned by ``year_month``; resumable by load day.

    An entry's load day is the UTC day of its ``date``; exact repeats share
    it, so removing repeats within days is exact. Entries of days not yet
    loaded (all, or only ``days``) are taken as they are; those of loaded days
    are compared with the stored rows, so entries that arrive late are added
    and known ones are not. One run is one batch: its rows go to
    ``year_month=*/batch=<batch>`` partitions, and only after the write
    succeeds is the batch recorded with its days. A batch that stopped before
    is rewritten in place or ignored by readers, so no entry is lost or doubled.
    """
    spark = source.sparkSession
    staged = source.select(*LEDGER_COLUMNS).withColumn("load_day", utc_date("date"))
    if days is not None:
        staged = staged.filter(F.col("load_day").isin([F.lit(d).cast("date") for d in days]))
    committed = committed_days(spark, target)
    loaded = committed.select("load_day").distinct()
    pending = staged.join(loaded, staged["load_day"].eqNullSafe(loaded["load_day"]), "left_anti").distinct()
    number = committed.select("batch").distinct().count()
    if number:
        seen = staged.join(loaded, staged["load_day"].eqNullSafe(loaded["load_day"]), "left_semi")
        stored = read_ledger_table(spark, target).withColumn("load_day", utc_date("date"))
        pending = pending.unionByName(seen.subtract(stored))
    batch = f"batch-{number:06d}"
    rows = pending.drop("load_day").withColumn("batch", F.lit(batch))
    # Rebalance lets AQE size the files of each month: skewed months are split, small ones merged.
    overwrite_partitions(rows.hint("rebalance", "year_month"), f"{target}/table", ["year_month", "batch"])
    if path_exists(spark, f"{target}/table"):
        written = spark.read.schema(_STORED_LEDGER).parquet(f"{target}/table").filter(F.col("batch") == batch)
        marks = written.select(utc_date("date").alias("load_day")).distinct()
        if not marks.isEmpty():
            marks.write.mode("overwrite").parquet(f"{target}/_committed/batch={batch}")
    return read_ledger_table(spark, target)


def read_ledger_table(spark: SparkSession, target: str) -> DataFrame:
    """The ledger table as committed: rows of batches whose days are recorded."""
    if not path_exists(spark, f"{target}/table"):
        return spark.createDataFrame([], SCHEMAS["transaction_log"])
    batches = committed_days(spark, target).select("batch").distinct()
    table = spark.read.schema(_STORED_LEDGER).parquet(f"{target}/table")
    return table.join(batches, "batch", "left_semi").select(*LEDGER_COLUMNS)


class IngestedTables(Tables):
    """A folder's tables, with snapshots and ledger taken from where ingestion wrote them.

    Every job accepts them in place of the folder. A job on one run date then opens that date's partition alone, and
    a bound on the ledger's dates skips the files of other months by their statistics.
    """

    def __init__(self, spark: SparkSession, folder: str, snapshots: str, ledger: str):
        super().__init__(spark, folder)
        self.targets = {"subscription_snapshots": snapshots, "transaction_log": ledger}

    def read(self, name: str) -> DataFrame:
        if name == "subscription_snapshots":
            return read_snapshot_table(self.spark, self.targets[name])
        if name == "transaction_log":
            return read_ledger_table(self.spark, self.targets[name])
        return super().read(name)


def ledger_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Loads the ledger of ``folder`` into ``target`` and writes the monthly validation report beside it."""
    target = target or workspace(spark, "ledger-ingest")
    table = ingest_ledger(Tables(spark, folder).ledger, target)
    ledger_report(table).write.mode("overwrite").parquet(f"{target}/report")
    return table


# -- assumptions ----------------------------------------------------------------


def assumptions_report(traffic: DataFrame, rates: DataFrame, shares: DataFrame) -> DataFrame:
    """Findings over the assumption tables: one row per (check, subject) with a count."""
    repeated = traffic.groupBy("date").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(
        F.lit("traffic month given more than once").alias("check"), F.col("date").cast("string").alias("subject"),
        F.col("n").cast("bigint").alias("count"),
    )
    null_views = traffic.agg(
        (F.count_if(F.col("PAVs").isNull()) + F.count_if(F.col("HPPU_PVs").isNull())).cast("bigint").alias("count")
    ).select(F.lit("null views").alias("check"), F.lit("traffic").alias("subject"), "count").filter(F.col("count") > 0)
    r = rates.select(F.col("Subscription_Experience").alias("channel"))
    s = shares.select(F.col("Subscription_Experience").alias("channel"))
    only_rates = r.join(s, "channel", "left_anti").select(
        F.lit("channel without share").alias("check"), F.col("channel").alias("subject"), F.lit(1).cast("bigint").alias("count")
    )
    only_shares = s.join(r, "channel", "left_anti").select(
        F.lit("channel without rate").alias("check"), F.col("channel").alias("subject"), F.lit(1).cast("bigint").alias("count")
    )
    bad_cvr = rates.filter(~F.coalesce(F.col("CVR").between(0, 100), F.lit(False))).select(
        F.lit("CVR outside 0-100").alias("check"), F.col("Subscription_Experience").alias("subject"),
        F.lit(1).cast("bigint").alias("count"),
    )
    bad_pct = shares.filter(~F.coalesce(F.col("Percentage").between(0, 100), F.lit(False))).select(
        F.lit("Percentage outside 0-100").alias("check"), F.col("Subscription_Experience").alias("subject"),
        F.lit(1).cast("bigint").alias("count"),
    )
    total = shares.agg(F.sum("Percentage").alias("t")).filter(F.abs(F.col("t") - 100) > 0.5).select(
        F.lit("shares do not total 100").alias("check"), F.col("t").cast("string").alias("subject"),
        F.lit(1).cast("bigint").alias("count"),
    )
    return repeated.unionByName(null_views).unionByName(only_rates).unionByName(only_shares).unionByName(
        bad_cvr
    ).unionByName(bad_pct).unionByName(total)


def ingest_assumptions(tables: Tables, target: str) -> dict[str, DataFrame]:
    """Stores the four assumption tables (declared types) and their validation report."""
    spark = tables.spark
    stored = {}
    for name in ("traffic", "channel_rates", "channel_shares", "uplift"):
        tables.read(name).write.mode("overwrite").parquet(f"{target}/{name}")
        stored[name] = spark.read.schema(SCHEMAS[name]).parquet(f"{target}/{name}")
    report = assumptions_report(stored["traffic"], stored["channel_rates"], stored["channel_shares"])
    report.write.mode("overwrite").parquet(f"{target}/report")
    stored["report"] = spark.read.parquet(f"{target}/report")
    return stored


def assumptions_ingest(spark: SparkSession, folder: str, target: str | None = None,
                       after: dt.date = config.DEFAULT.traffic_after) -> DataFrame:
    """Stores and validates the assumptions, and returns the traffic months used by the forecast."""
    target = target or workspace(spark, "assumptions")
    stored = ingest_assumptions(Tables(spark, folder), target)
    return assumption_traffic(stored["traffic"], after)
