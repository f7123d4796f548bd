"""Job-level behaviour: idempotent and resumable ingestion, stream restarts, report files, and invariants."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from revcast.plans import budget, flash
from revcast.plans import quality as quality_jobs
from revcast.sources import export, ingest
from revcast.sources.tables import Tables
from revcast.streaming import ledger_stream, snapshot_stream

SMALL = "sf0.001"


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_snapshot_ingest_is_idempotent(spark):
    folder = data_dir(SMALL)
    target = tempfile.mkdtemp(prefix="snap-")
    first = _rows(ingest.snapshot_ingest(spark, folder, target))
    second = _rows(ingest.snapshot_ingest(spark, folder, target))
    assert first == second
    source = Tables(spark, folder).snapshots
    assert len(first) == source.distinct().count()
    report = spark.read.parquet(f"{target}/report")
    assert report.agg(F.sum("rows")).collect()[0][0] == len(first)


def test_ledger_ingest_resumes_without_loss_or_repeats(spark):
    folder = data_dir(SMALL)
    source = Tables(spark, folder).ledger
    days = sorted(r[0] for r in source.select(F.to_date("date").alias("d")).distinct().collect())
    resumed = tempfile.mkdtemp(prefix="ledger-")
    ingest.ingest_ledger(source, resumed, days=days[: len(days) // 3])      # stops after a third of the days
    ingest.ingest_ledger(source, resumed, days=days[: len(days) // 2])      # re-runs some days, adds more
    table = ingest.ingest_ledger(source, resumed)                           # finishes
    whole = ingest.ingest_ledger(source, tempfile.mkdtemp(prefix="ledger-"))
    assert _rows(table) == _rows(whole)
    assert table.count() == source.distinct().count()


def test_ledger_stream_restart_counts_each_entry_once(spark):
    folder = data_dir(SMALL)
    ledger = Tables(spark, folder).ledger
    source = tempfile.mkdtemp(prefix="arrivals-")
    state = tempfile.mkdtemp(prefix="stream-")
    # Entries arrive in three files; the last repeats part of the first (a known fault of the source).
    early = ledger.filter(F.col("date") < F.lit(dt.datetime(2022, 1, 1)))
    late = ledger.filter(F.col("date") >= F.lit(dt.datetime(2022, 1, 1)))
    early.write.parquet(f"{source}/part1")
    os.rename(f"{source}/part1", f"{source}/batch1")
    ledger_stream.start_ledger_stream(spark, f"{source}/batch1", state, files_per_batch=1).awaitTermination()
    # The stream stops here; a new run resumes from the same checkpoint over a folder with more files.
    late.unionByName(early.limit(50)).write.parquet(f"{source}/batch2")
    for path in os.listdir(f"{source}/batch2"):
        if path.endswith(".parquet"):
            os.rename(f"{source}/batch2/{path}", f"{source}/batch1/late-{path}")
    ledger_stream.start_ledger_stream(spark, f"{source}/batch1", state, files_per_batch=1).awaitTermination()
    streamed = ledger_stream.read_totals(spark, state)
    batch = ledger_stream.monthly_totals(
        ledger.filter(F.col("transaction_status") == "completed").select(*ledger_stream.ENTRY_COLUMNS).distinct()
    )
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))


def test_snapshot_transitions_match_batch(spark):
    folder = data_dir(SMALL)
    streamed = snapshot_stream.snapshot_status_transitions(spark, folder, tempfile.mkdtemp(prefix="snapstream-"))
    snaps = Tables(spark, folder).snapshots
    batch = snapshot_stream.transitions_between(snaps, dt.date(2025, 8, 17), dt.date(2025, 9, 17)).unionByName(
        snapshot_stream.transitions_between(snaps, dt.date(2025, 9, 17), dt.date(2025, 10, 17))
    )
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))


def test_export_replaces_file_with_header(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "report")
    df = spark.createDataFrame([(dt.date(2025, 10, 1), float("nan"), True)], "m date, v double, f boolean")
    export.write_report(export.export_ready(df), path, single_file=True)
    export.write_report(export.export_ready(df.withColumn("v", F.lit(1.5))), path, single_file=True)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines == ["m,v,f", "2025-10-01,1.5,TRUE"]


def test_snapshot_at_partitions_the_table(spark):
    folder = data_dir(SMALL)
    total = Tables(spark, folder).snapshots.count()
    assert budget.snapshot_at_run_date(spark, folder).count() < total
    dates = [r[0] for r in Tables(spark, folder).snapshots.select("run_date").distinct().collect()]
    assert len(dates) == 3


def test_month_activity_sums_to_panel(spark):
    folder = data_dir(SMALL)
    b = budget.Budget(spark, folder)
    subs = b.base_subscriptions()
    activity = budget.subscription_month_activity(spark, folder)
    keyed = activity.join(subs.select("subscription_id", *budget.config.COHORT_KEYS), "subscription_id")
    summed = keyed.groupBy(*budget.config.COHORT_KEYS, "calendar_month").agg(
        F.sum(F.col("active").cast("int")).alias("a")
    ).filter(F.col("calendar_month") < F.lit(dt.date(2025, 11, 1)))
    panel = b.panel().filter(F.col("calendar_month") < F.lit(dt.date(2025, 11, 1)))
    cols = list(budget.config.COHORT_KEYS) + ["calendar_month"]
    assert _rows(summed.select(*cols, "a")) == _rows(panel.select(*cols, F.col("active_users").alias("a")))


def test_payers_conserve_the_ledger(spark):
    folder = data_dir(SMALL)
    payers = flash.payers_by_price(spark, folder)
    paid = payers.agg(F.sum(F.col("user_count") * F.col("summed_local_price"))).collect()[0][0]
    ledger = Tables(spark, folder).ledger.filter(F.col("transaction_status") == "completed")
    assert paid == ledger.agg(F.sum("local_price")).collect()[0][0]


def test_every_term_reconciles(spark):
    rec = flash.revenue_reconciliation(spark, data_dir(SMALL))
    assert rec.filter(~F.col("balanced")).count() == 0


def test_combined_projection_rolls_forward(spark):
    folder = data_dir(SMALL)
    kpi = budget.Budget(spark, folder).kpi_rows().filter(F.col("calendar_month") >= F.lit(dt.date(2025, 10, 1)))
    bad = kpi.filter(
        F.abs(F.col("predicted_active_users")
              - (F.col("previous_predicted_active_users") + F.col("acquisition") - F.col("churn"))) > 1e-6
    ).filter(F.col("month_index") > 0)
    assert bad.count() == 0


def test_mix_shares_sum_to_one(spark):
    mix = budget.current_plan_mix(spark, data_dir(SMALL))
    assert mix.agg(F.sum("perc_subs")).collect()[0][0] == pytest.approx(1.0)


def test_curves_round_trip_through_csv(spark):
    from pyspark.sql.types import StructType
    from revcast.sources.tables import read_curves
    from revcast.operators import survival

    folder = data_dir(SMALL)
    curves = budget.Budget(spark, folder).curves()
    path = os.path.join(tempfile.mkdtemp(prefix="curves-"), "curves")
    # An exported sheet carries a leading row-index column, which the reader drops.
    curves.withColumn("_c0", F.monotonically_increasing_id()).select("_c0", *curves.columns) \
        .write.option("header", True).csv(path)
    schema = StructType([f for f in curves.schema.fields])
    back = read_curves(spark, path, schema)
    assert back.columns == curves.columns
    assert _rows(back) == _rows(curves)
    # Stored curves without step rates get them back from the survival values.
    stepped = survival.step_retention(back.drop("piecewise_retention_rate"))
    assert _rows(stepped.select(*curves.columns)) == _rows(curves)


def test_assumptions_read_from_csv(spark):
    folder = data_dir(SMALL)
    parquet = Tables(spark, folder)
    target = tempfile.mkdtemp(prefix="sheets-")
    for name in ("traffic", "channel_rates", "channel_shares", "uplift"):
        parquet.read(name).write.option("header", True).csv(os.path.join(target, f"{name}.csv"))
    from revcast.operators import acquisition

    csv = Tables(spark, target, fmt="csv")
    a = acquisition.traffic_signups(acquisition.channel_signups(
        csv.traffic, csv.channel_rates, csv.channel_shares, dt.date(2025, 12, 1), dt.date(2026, 1, 1),
        dt.date(2026, 12, 1)))
    assert _rows(a) == _rows(budget.traffic_signup_forecast(spark, folder))


def test_ledger_ingest_adds_entries_that_arrive_late(spark):
    source = Tables(spark, data_dir(SMALL)).ledger
    target = tempfile.mkdtemp(prefix="ledger-")
    part = source.filter(F.pmod(F.xxhash64("subscription_id"), F.lit(2)) == 0)  # some entries of nearly every day
    ingest.ingest_ledger(part, target)
    table = ingest.ingest_ledger(source, target)
    assert _rows(table) == _rows(source.distinct().select(*table.columns))
    assert ingest.ingest_ledger(part, target).count() == table.count()


def test_run_date_that_arrives_in_two_batches_counts_whole(spark):
    snaps = Tables(spark, data_dir(SMALL)).snapshots
    half = F.pmod(F.xxhash64("subscription_id"), F.lit(2)) == 0
    state = tempfile.mkdtemp(prefix="snapstream-")
    for number, batch in enumerate((snaps.filter(half), snaps.filter(~half), snaps.filter(~half))):
        snapshot_stream.fold_snapshots(batch, state, min(number, 1))  # the last batch is replayed
    whole = tempfile.mkdtemp(prefix="snapstream-")
    snapshot_stream.fold_snapshots(snaps, whole, 0)
    columns = ["run_date", "from_status", "to_status", "subscriptions"]
    parts, once = (spark.read.parquet(f"{path}/transitions").select(columns) for path in (state, whole))
    assert _rows(parts) == _rows(once)


def test_null_profile_has_every_column_of_every_run_date(spark):
    profile = quality_jobs.null_profile(spark, data_dir(SMALL))
    assert profile.count() == 3 * 25
    assert profile.filter("column_name = 'run_date'").agg(F.sum("null_count")).first()[0] == 0


def test_jobs_read_ingested_tables_by_partition(spark):
    folder = data_dir(SMALL)
    snapshots, ledger = tempfile.mkdtemp(prefix="snap-"), tempfile.mkdtemp(prefix="ledger-")
    ingest.snapshot_ingest(spark, folder, snapshots)
    ingest.ledger_ingest(spark, folder, ledger)
    tables = ingest.IngestedTables(spark, folder, snapshots, ledger)
    for job in (budget.retention_curve_fit, budget.cohort_base_build, budget.offer_counts, flash.run_rate):
        assert _rows(job(spark, tables)) == _rows(job(spark, folder))
    plan = budget.snapshot_at_run_date(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan


def test_renewals_from_stored_curves(spark):
    # Made-up curves: four fifths of all renew from any month to the next.
    labels = flash.renewals_due(spark, data_dir(SMALL)).select("geo", "term_cadence", "month_index")
    terms = Tables(spark, data_dir(SMALL)).details.select("geo", "term_cadence", "term_type").distinct()
    months = spark.range(0, labels.agg(F.max("month_index")).first()[0] + 2).withColumnRenamed("id", "month_index")
    curves = terms.crossJoin(months).select(
        "month_index", "geo", F.col("term_cadence").alias("cadence"), "term_type",
        F.pow(F.lit(0.8), "month_index").alias("average_retention_rates_smoothed"),
    )
    path = os.path.join(tempfile.mkdtemp(prefix="curves-"), "curves")
    curves.write.option("header", True).csv(path)
    rows = flash.expected_renewals_by_ratio(spark, data_dir(SMALL), path).where("geo is not null").collect()
    assert rows
    assert all(r.expected_renewals == pytest.approx(0.8 * r.user_count, abs=0.006) for r in rows if r.month_index is not None)
