"""Jobs without a fixed output, checked against direct recomputations and identities."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from revcast import config
from revcast.operators import renewals
from revcast.plans import budget, flash

SMALL = "sf0.001"
FLASH_MONTH = dt.date(2025, 10, 1)


def this_month():
    return F.lit(FLASH_MONTH)


def test_base_scenario_equals_budget_forecast(spark):
    folder = data_dir(SMALL)
    summary = budget.budget_forecast(spark, folder)
    scenarios = budget.budget_scenarios(spark, folder)
    assert {r.scenario for r in scenarios.select("scenario").distinct().collect()} == {
        "base", "extension_28", "uplift", "zeroed_eur99", "revised_traffic"}
    base = scenarios.filter(F.col("scenario") == "base").drop("scenario")
    cols = [c for c in base.columns]
    got = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in base.select(*cols).collect())
    want = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                  for r in summary.select(*cols).collect())
    assert got == want
    assert summary.count() == 27


def test_report_index_counts_written_rows(spark):
    index = budget.report_export(spark, data_dir(SMALL)).collect()
    assert {r.report for r in index} == {"standard", "base", "offers", "refunds", "acquisition", "churn"}
    for r in index:
        assert r.rows == spark.read.option("header", True).csv(r.path).count()


def test_month_end_estimate_adds_its_parts(spark):
    folder = data_dir(SMALL)
    est = flash.month_end_estimate(spark, folder)
    for r in est.collect():
        assert r.estimated_revenue == pytest.approx(r.booked_revenue + r.run_rate_revenue + r.renewal_revenue)
    schedule = flash.recognised_revenue_schedule(spark, folder).filter(F.col("year_month") == this_month())
    booked = schedule.groupBy("geo", "currency").agg(F.sum("amortised_revenue").alias("b"))
    want = {(r.geo, r.currency): r.b for r in booked.collect()}
    got = {(r.geo, r.currency): r.booked_revenue for r in est.collect() if (r.geo, r.currency) in want}
    assert got == pytest.approx(want)


def test_flash_summary_matches_schedule(spark):
    folder = data_dir(SMALL)
    summary = flash.flash_summary_report(spark, folder)
    schedule = flash.recognised_revenue_schedule(spark, folder).filter(F.col("year_month") == this_month())
    paid = schedule.filter(F.col("summed_local_price") >= 0)
    total_booked = paid.agg(F.sum("gbp_amortised_revenue")).collect()[0][0] or 0.0
    assert (summary.agg(F.sum("booked_gbp_revenue")).collect()[0][0] or 0.0) == pytest.approx(total_booked)
    refunds = schedule.filter(F.col("summed_local_price") < 0).agg(F.sum("gbp_amortised_revenue")).collect()[0][0]
    assert summary.agg(F.sum("refunds_gbp")).collect()[0][0] == pytest.approx(refunds or 0.0)


def test_upcoming_revenue_prices_each_billing(spark):
    rows = flash.upcoming_revenue(spark, data_dir(SMALL)).collect()
    upcoming = flash.upcoming_transactions(spark, data_dir(SMALL)).count()
    assert len(rows) == upcoming
    for r in rows:
        assert r.local_revenue == pytest.approx(r.due_users * r.unit_price)
        if r.trial_price and r.trial_price != "No trial" and r.source == "acquisition":
            continue
        digits = "".join(ch for ch in (r.term_price or "") if ch.isdigit() or ch == ".")
        assert r.unit_price == pytest.approx(float(digits) if digits else 0.0)


def test_fact_table_keeps_cohort_totals(spark):
    folder = data_dir(SMALL)
    facts = budget.kpi_fact_table(spark, folder)
    rows = budget.cohort_revenue_forecast(spark, folder)
    for col in ("predicted_active_users", "converted_predicted_amortised_revenue"):
        assert facts.agg(F.sum(col)).collect()[0][0] == pytest.approx(rows.agg(F.sum(col)).collect()[0][0])


def test_trial_plan_tags_cover_every_forecast_cohort(spark):
    folder = data_dir(SMALL)
    tags = budget.trial_plan_tags(spark, folder)
    assert tags.count() == budget.override_forecast(spark, folder).count()
    assert {r.trial_status for r in tags.select("trial_status").distinct().collect()} <= {"trialist", "non-trialist"}


def test_scenario_alone_equals_scenario_in_a_set(spark):
    folder = data_dir(SMALL)
    changed = dataclasses.replace(config.DEFAULT, name="short_offers", offer_window=2)
    together = budget.run_scenarios(spark, folder, [config.DEFAULT, changed]).filter("scenario = 'short_offers'")
    alone = budget.run_scenarios(spark, folder, [changed])
    assert_same_rows(
        [tuple(r) for r in together.collect()], [tuple(r) for r in alone.collect()], together.columns, "short_offers"
    )


def test_upcoming_revenue_has_a_rate_to_the_last_day(spark):
    rows = flash.upcoming_revenue(spark, data_dir(SMALL)).filter("currency is not null")
    assert rows.agg(F.max("due_date")).first()[0] == dt.date(2027, 12, 31)
    assert rows.filter("gbp_revenue is null").count() == 0


def test_run_rate_revenue_counts_each_entry_once_at_its_monthly_share(spark):
    # Entries made up for the test, with the ledger at 10 October: the rest of the month adds 21/10 of each.
    entry = dict(geo="UK", currency="GBP", transaction_status="completed", trial_cadence="No trial")
    started = dt.datetime(2025, 10, 2, 12)
    rows = [
        dict(entry, tax_type="payment", term_cadence="year", package_type="DIGITAL Subscriber",
             customer_type="Subscription", local_price=120, start_date=started),
        dict(entry, tax_type="refund", term_cadence="month", package_type="DIGITAL Subscriber",
             customer_type="Subscription", local_price=-5, start_date=dt.datetime(2025, 1, 2)),
        dict(entry, tax_type="payment", term_cadence="month", package_type="DIGITAL Subscriber",
             customer_type="Subscription", local_price=11, start_date=dt.datetime(2025, 1, 2)),
        dict(entry, tax_type="payment", term_cadence="year", package_type="Single Donation",
             customer_type="Donation", local_price=30, start_date=started),
    ]
    schema = ("geo string, currency string, transaction_status string, trial_cadence string, tax_type string, "
              "term_cadence string, package_type string, customer_type string, local_price int, start_date timestamp, "
              "date timestamp, subscription_trial_end_date timestamp")
    ledger = spark.createDataFrame(
        [dict(r, date=dt.datetime(2025, 10, 10, 9), subscription_trial_end_date=None) for r in rows], schema
    )
    got = {r.is_donation: r.run_rate_revenue for r in renewals.run_rate_revenue(ledger).collect()}
    assert got == pytest.approx({False: (120 / 12 - 5) * 2.1, True: 30 * 2.1})
