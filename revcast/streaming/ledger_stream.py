"""Running monthly payment and refund totals per currency as ledger entries arrive.

A Structured Streaming query reads new ledger files; each micro-batch is
folded into three tables under the state folder, every one partitioned by
the micro-batch id:

- ``entries``: the completed entries first seen in that batch. A batch
  keeps only entries absent from earlier batches; exact repeats share their
  ``date``, so the check reads only earlier entries within the batch's date
  range (each batch's files are range-partitioned by date, so Parquet
  min/max statistics skip the rest).
- ``payers``: (month, currency, user) triples first seen paying in that
  batch, range-partitioned by month and checked the same way against
  earlier batches, so each payer is counted once per month and currency.
- ``deltas`` (by batch): per month and currency, what the batch adds.

The totals are the sum of the deltas, a table of months × currencies ×
batches. A refund arriving months after its payment adds to its own month.
When the checkpoint replays an uncommitted batch, the batch overwrites its
own partitions and compares only with earlier batches, so nothing is
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.operators.joins import join_on
from revcast.sources.schemas import TRANSACTION_LOG
from revcast.sources.tables import overwrite_partitions, path_exists, workspace

ENTRY_COLUMNS = tuple(TRANSACTION_LOG.fieldNames())
TOTAL_KEYS = ("year_month", "currency")
# Bounds what one micro-batch holds, however much has arrived.
FILES_PER_BATCH = 64


def monthly_totals(entries: DataFrame) -> DataFrame:
    """Totals per month and currency over distinct completed entries (the batch definition)."""
    payment = F.col("tax_type") == "payment"
    return entries.groupBy(*TOTAL_KEYS).agg(
        F.sum(F.when(payment, F.col("local_price"))).cast("decimal(28,2)").alias("payments"),
        F.sum(F.when(F.col("tax_type") == "refund", F.col("local_price"))).cast("decimal(28,2)").alias("refunds"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.count_distinct(F.when(payment, F.col("piano_uid"))).cast("bigint").alias("payers"),
    )


def fold_batch(batch: DataFrame, batch_id: int, state: str) -> None:
    """Adds one micro-batch of ledger rows to the state tables (idempotent per ``batch_id``)."""
    spark = batch.sparkSession
    entries_path, payers_path, deltas_path = f"{state}/entries", f"{state}/payers", f"{state}/deltas"
    rows = batch.filter(F.col("transaction_status") == "completed").select(*ENTRY_COLUMNS).distinct()
    rows = rows.persist()
    try:
        bounds = rows.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).collect()[0]
        if bounds["lo"] is None:
            return
        months = rows.select("year_month").distinct()
        new = rows
        if path_exists(spark, entries_path):
            earlier = (
                spark.read.parquet(entries_path)
                .filter((F.col("batch_id") < batch_id) & F.col("date").between(bounds["lo"], bounds["hi"]))
                .join(F.broadcast(months), "year_month", "left_semi")
                .select(*ENTRY_COLUMNS)
            )
            new = join_on(rows, earlier, ENTRY_COLUMNS, "left_anti")
        new = new.persist()
        payers = new.filter(F.col("tax_type") == "payment").select(*TOTAL_KEYS, "piano_uid").distinct()
        if path_exists(spark, payers_path):
            seen = (
                spark.read.parquet(payers_path)
                .filter(F.col("batch_id") < batch_id)
                .join(F.broadcast(months), "year_month", "left_semi")
                .select(*TOTAL_KEYS, "piano_uid")
            )
            payers = join_on(payers, seen, list(TOTAL_KEYS) + ["piano_uid"], "left_anti")
        payment = F.col("tax_type") == "payment"
        sums = new.groupBy(*TOTAL_KEYS).agg(
            F.sum(F.when(payment, F.col("local_price"))).alias("payments"),
            F.sum(F.when(F.col("tax_type") == "refund", F.col("local_price"))).alias("refunds"),
            F.count(F.lit(1)).alias("entries"),
        )
        counted = payers.groupBy(*TOTAL_KEYS).agg(F.count(F.lit(1)).alias("payers"))
        delta = join_on(sums, counted, TOTAL_KEYS, "left").withColumn(
            "payers", F.coalesce(F.col("payers"), F.lit(0))
        )
        tag = F.lit(batch_id).cast("bigint")
        # Range partitioning gives each file a narrow span of dates (or months), so later batches
        # skip files by their min/max statistics.
        overwrite_partitions(new.withColumn("batch_id", tag).repartitionByRange("date").sortWithinPartitions("date"),
                     entries_path, ["batch_id"])
        overwrite_partitions(payers.withColumn("batch_id", tag).repartitionByRange("year_month"), payers_path, ["batch_id"])
        overwrite_partitions(delta.withColumn("batch_id", tag), deltas_path, ["batch_id"])
        new.unpersist()
    finally:
        rows.unpersist()


def start_ledger_stream(spark: SparkSession, source: str, state: str, pattern: str = "*.parquet",
                        files_per_batch: int = FILES_PER_BATCH, available_now: bool = True):
    """Starts the stream over ledger files in ``source`` (files matching ``pattern``)."""
    reader = spark.readStream.schema(TRANSACTION_LOG).option("pathGlobFilter", pattern)
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(lambda df, bid: fold_batch(df, bid, state)).option(
        "checkpointLocation", f"{state}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, state: str) -> DataFrame:
    """Running totals: the sum of every batch's deltas per month and currency."""
    if not path_exists(spark, f"{state}/deltas"):
        return spark.createDataFrame(
            [], "year_month date, currency string, payments decimal(28,2), refunds decimal(28,2), "
                "entries bigint, payers bigint"
        )
    deltas = spark.read.parquet(f"{state}/deltas")
    return deltas.groupBy(*TOTAL_KEYS).agg(
        F.sum("payments").cast("decimal(28,2)").alias("payments"),
        F.sum("refunds").cast("decimal(28,2)").alias("refunds"),
        F.sum("entries").cast("bigint").alias("entries"),
        F.sum("payers").cast("bigint").alias("payers"),
    )


def ledger_stream_monthly_spend(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Streams the ledger of ``folder`` to completion and returns the running totals."""
    state = state or workspace(spark, "ledger-stream")
    query = start_ledger_stream(spark, folder, state, pattern="transaction_log*.parquet")
    query.awaitTermination()
    return read_totals(spark, state)
