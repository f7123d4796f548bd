"""Revenue movements, back test, plan values and join checks: reference SQL, worked examples and laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import compare_with_sql, data_dir, duck
from revcast import config
from revcast.operators import revenue
from revcast.plans import analysis, analysis_sql, budget, flash
from revcast.plans.budget import Budget
from revcast.sources.schemas import SCHEMAS
from revcast.sources.tables import Tables

CASES = [
    (flash.product_flags, analysis_sql.PRODUCT_FLAGS_SQL),
    (analysis.deferred_revenue_balance, analysis_sql.DEFERRED_REVENUE_BALANCE_SQL),
    (analysis.recurring_revenue_bridge, analysis_sql.RECURRING_REVENUE_BRIDGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    compare_with_sql(job(spark, folder), duck(folder), sql, f"{job.__name__}@{scale}")


def _month(year: int, month: int) -> dt.date:
    return dt.date(year, month, 1)


def test_a_year_paid_in_january_is_deferred_until_december(spark):
    paid = [("GBP", "tenured", "year", None, _month(2024, 1), Decimal("120.00"))]
    refunded = [("GBP", "tenured", "year", None, _month(2024, 3), Decimal("-30.00"))]
    spend = spark.createDataFrame(
        paid + refunded,
        "currency string, flash_tenure string, term_cadence string, trial_cadence string, year_month date, "
        "summed_local_price decimal(28,2)",
    )
    rows = {r.year_month: r for r in revenue.deferred_revenue(spend).collect()}
    assert len(rows) == 12
    assert (rows[_month(2024, 1)].billed, rows[_month(2024, 1)].closing) == (120.0, 110.0)
    assert (rows[_month(2024, 3)].billed, rows[_month(2024, 3)].recognised) == (-30.0, -20.0)
    assert (rows[_month(2024, 12)].opening, rows[_month(2024, 12)].closing) == (10.0, 0.0)


def _payments(spark, rows):
    """Made-up monthly payments of ``(user, month, amount)`` as ledger entries."""
    schema = SCHEMAS["transaction_log"]
    given = spark.createDataFrame(
        [(u, m, Decimal(a)) for u, m, a in rows], "piano_uid string, year_month date, local_price decimal(18,2)"
    ).withColumns({
        "date": F.col("year_month").cast("timestamp"), "currency": F.lit("GBP"), "term_cadence": F.lit("month"),
        "trial_cadence": F.lit("No trial"), "transaction_status": F.lit("completed"), "tax_type": F.lit("payment"),
    })
    return given.select(*[
        (F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def test_bridge_names_every_movement(spark):
    ledger = _payments(spark, [
        ("a", _month(2025, 1), "10"), ("a", _month(2025, 1), "10"), ("a", _month(2025, 2), "15"),
        ("a", _month(2025, 3), "12"), ("a", _month(2025, 6), "10"),
    ])
    rows = {r.calendar_month.month: r for r in revenue.revenue_bridge(ledger, _month(2025, 8)).collect()}
    moved = {
        month: {m: r[m] for m in revenue.MOVEMENTS if r[m]} for month, r in rows.items()
    }
    assert moved == {
        1: {"new_revenue": 10.0}, 2: {"expansion": 5.0}, 3: {"contraction": -3.0}, 4: {"lost": -12.0}, 5: {},
        6: {"returned": 10.0}, 7: {"lost": -10.0}, 8: {},
    }
    assert [rows[m].closing for m in sorted(rows)] == [10.0, 15.0, 12.0, 0.0, 0.0, 10.0, 0.0, 0.0]


def test_movements_of_no_payments(spark):
    ledger = _payments(spark, [("a", _month(2025, 1), "10")]).filter("false")
    assert revenue.revenue_bridge(ledger, _month(2025, 8)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_back_test_compares_the_snapshots(spark, scale):
    folder = data_dir(scale)
    rows = analysis.forecast_backtest(spark, folder).collect()
    assert {r.calendar_month for r in rows} == {_month(2025, 8), _month(2025, 9)}
    panel = budget.cohort_base_build(spark, folder).filter("signup_cohort <= '2025-07-01'")
    shown = panel.filter("calendar_month in ('2025-08-01', '2025-09-01')").agg(F.sum("active_users")).first()[0]
    assert sum(r.actual_users for r in rows) == shown
    # The forecast starts from what August's snapshot shows for July.
    start = Budget(spark, folder, analysis.AUGUST).panel().filter("calendar_month = '2025-07-01'")
    august = sum(r.predicted_users for r in rows if r.calendar_month == _month(2025, 8))
    assert 0 < august <= start.agg(F.sum("active_users")).first()[0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_plan_values_follow_one_user(spark, scale):
    folder = data_dir(scale)
    rows = analysis.plan_lifetime_value(spark, folder).collect()
    plans = budget.signup_forecast(spark, folder).select(*config.PLAN_KEYS).distinct()
    assert len(rows) == plans.count()
    for r in rows:
        assert 1 <= r.expected_months <= 27
        assert r.lifetime_gbp is None or 0 <= r.trial_gbp <= r.lifetime_gbp + 1e-9
    # Without a trial every month is worth a month's price.
    monthly = [r for r in rows if r.term_price == "GBP11.00" and r.trial_price == "No trial" and r.term_cadence == "month"
               and r.trial_duration == "No trial" and r.geo == "UK"]
    for r in monthly:
        assert r.lifetime_gbp == pytest.approx(11 * r.expected_months)


def test_variance_is_estimate_less_budget(spark):
    folder = data_dir("sf0.001")
    rows = {r.geo: r for r in analysis.flash_budget_variance(spark, folder).collect()}
    month = F.col("calendar_month") == F.lit(_month(2025, 10))
    planned = budget.cohort_revenue_forecast(spark, folder).filter(month).groupBy("geo").agg(
        F.sum("converted_predicted_amortised_revenue").alias("gbp")
    )
    refunds = {r.geo: r.gbp_refund_amount or 0 for r in budget.refund_outlook(spark, folder).filter(
        F.col("yearmonth") == F.lit(_month(2025, 10))).collect()}
    for r in planned.collect():
        assert rows[r.geo].budget_gbp == pytest.approx((r.gbp or 0) + refunds.get(r.geo, 0))
    for r in rows.values():
        assert r.variance == pytest.approx(r.flash_gbp - r.budget_gbp)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_checks_find_rows_without_a_match(spark, scale):
    rows = {r.check_name: r for r in analysis.budget_merge_checks(spark, data_dir(scale)).collect()}
    assert set(rows) == {"allocation_lost", "duplicate_cohort", "no_curve", "no_revenue", "no_rate"}
    assert all(0 <= r.rows_failed <= r.rows_checked for r in rows.values())
    assert rows["duplicate_cohort"].rows_failed == 0
    # Rates exist for every currency of a geo, so only cohorts without a geo lack one.
    b = Budget(spark, data_dir(scale))
    nowhere = b.combined_projection().filter("calendar_month >= '2025-10-01' and payment_currency is null").count()
    assert rows["no_rate"].rows_failed == nowhere
