"""Readers of the input tables and of intermediate tables, and the run workspace.

Every input is read with its declared schema, so filters on ``run_date``,
``date`` or ``transaction_status`` reach the Parquet scan as pushed filters
and only the referenced columns are read.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions.dates import lit_date, month_diff, utc_date
from revcast.sources.schemas import SCHEMAS


class Tables:
    """The input tables of one data folder: one Parquet (or CSV with a header) file or directory per table.

    CSV suits assumption sheets exported from spreadsheets; values that do
    not parse as their declared type become null rather than failing the load.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        if fmt not in ("parquet", "csv"):
            raise ValueError(f"unsupported table format: {fmt}")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(SCHEMAS[name])
        if self.fmt == "csv":
            return reader.option("header", True).option("mode", "PERMISSIVE").csv(self.path(name))
        return reader.parquet(self.path(name))

    @property
    def snapshots(self) -> DataFrame:
        return self.read("subscription_snapshots")

    @property
    def details(self) -> DataFrame:
        return self.read("subscription_details")

    @property
    def ledger(self) -> DataFrame:
        return self.read("transaction_log")

    @property
    def fx(self) -> DataFrame:
        return self.read("fx_rates")

    @property
    def traffic(self) -> DataFrame:
        return self.read("traffic")

    @property
    def traffic_revised(self) -> DataFrame:
        return self.read("traffic_revised")

    @property
    def channel_rates(self) -> DataFrame:
        return self.read("channel_rates")

    @property
    def channel_shares(self) -> DataFrame:
        return self.read("channel_shares")

    @property
    def uplift(self) -> DataFrame:
        return self.read("uplift")

    @property
    def uplift_revised(self) -> DataFrame:
        return self.read("uplift_revised")


def open_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """The tables of a folder; tables that are open already stay as they are."""
    return source if isinstance(source, Tables) else Tables(spark, source)


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables one job writes, under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only a local session
    without one gets a private temporary folder; on a cluster the setting
    must name shared storage, since executors on other machines read it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder for the tables jobs write")
        root = tempfile.mkdtemp(prefix="revcast-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/revcast/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in whichever file system it names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replaces only those partitions of the table at ``path`` for which ``df`` has rows."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: tuple = ()) -> DataFrame:
    """Write a table (replacing it) and return a reader of it, which cuts the lineage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_curves(spark: SparkSession, path: str, schema=None, index_column: str | None = "_c0") -> DataFrame:
    """Stored retention curves from a CSV file with a header, without the exported row-index column.

    ``schema`` declares the curve columns (the stored-curve layout by default);
    the index column, when present, is dropped.
    """
    from revcast.sources.schemas import STORED_CURVES

    schema = schema or STORED_CURVES
    raw = spark.read.option("header", True).csv(path)
    columns = [c for c in raw.columns if c != index_column and c != ""]
    typed = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields if f.name in columns]
    return raw.select(*typed)


def snapshot_at(snapshots: DataFrame, run_date: dt.date) -> DataFrame:
    """One run date's snapshot rows, unchanged (repeats stay)."""
    return snapshots.filter(F.col("run_date") == lit_date(run_date))


def completed_transactions(ledger: DataFrame, as_of: dt.date, lookback_months: int | None = None) -> DataFrame:
    """Completed ledger entries (refunds included) with the subscription's age in months at ``as_of``."""
    out = ledger.filter(F.col("transaction_status") == "completed")
    if lookback_months is not None:
        since = F.add_months(lit_date(as_of), -lookback_months)
        out = out.filter(utc_date("date") >= since)
    return out.withColumn("month_index", month_diff(lit_date(as_of), utc_date("start_date")))
