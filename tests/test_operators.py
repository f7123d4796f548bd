"""Operators on small hand-built inputs with hand-computed results.

Every row below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revcast import config
from revcast.functions import dates, labels
from revcast.operators import acquisition, cohorts, forecasts, fx, renewals, revenue, survival, timeseries

D = dt.date


def approx(values, rel=1e-9):
    return pytest.approx(values, rel=rel, abs=1e-9)


KEYS = ["package_type", "trial_duration_months", "term_cadence"]


def _obs(spark, pairs):
    rows = [("P", 0, "month", d, c) for d, c in pairs]
    return spark.createDataFrame(rows, "package_type string, trial_duration_months int, term_cadence string, "
                                       "duration int, churned int")


def test_kaplan_meier_and_step_rates(spark):
    curve = survival.kaplan_meier(_obs(spark, [(0, 1), (1, 1), (1, 0), (3, 1), (3, 0)]), KEYS, 0)
    rows = curve.orderBy("month_index").collect()
    assert [r.retention_curve_rate for r in rows] == approx([0.8, 0.6, 0.6, 0.3])
    steps = [r.piecewise_retention_rate for r in rows]
    assert steps[0] is None and steps[1:] == approx([0.75, 1.0, 0.5])


def test_extension_repeats_last_value(spark):
    curve = survival.kaplan_meier(_obs(spark, [(0, 1), (1, 1), (1, 0), (3, 1), (3, 0)]), KEYS, 24)
    rows = curve.orderBy("month_index").collect()
    assert len(rows) == 28
    assert all(r.retention_curve_rate == pytest.approx(0.3) for r in rows[4:])
    assert all(r.piecewise_retention_rate == pytest.approx(1.0) for r in rows[4:])


def test_curve_that_reaches_zero_has_null_steps_after(spark):
    curve = survival.kaplan_meier(_obs(spark, [(0, 0), (1, 1)]), KEYS, 2).orderBy("month_index").collect()
    assert [r.retention_curve_rate for r in curve] == approx([1.0, 0.0, 0.0, 0.0])
    assert curve[2].piecewise_retention_rate is None and curve[3].piecewise_retention_rate is None


def test_new_cohort_projection_and_churn(spark):
    curve = survival.kaplan_meier(_obs(spark, [(0, 1), (1, 1), (1, 0), (3, 1), (3, 0)]), KEYS, 24)
    months = [D(2026, m, 1) for m in range(1, 6)]
    panel = spark.createDataFrame(
        [("P", 0, "month", D(2026, 1, 1), m, i, 100 if i == 0 else 0) for i, m in enumerate(months)],
        "package_type string, trial_duration_months int, term_cadence string, signup_cohort date, "
        "calendar_month date, month_index int, active_users bigint",
    )
    keys = KEYS + ["signup_cohort"]
    projected = cohorts.project_cohorts(cohorts.attach_curves(panel, curve), D(2025, 9, 1), keys)
    from revcast.operators import kpis

    rows = kpis.cohort_kpis(projected, D(2025, 10, 1), keys).orderBy("calendar_month").collect()
    assert [r.predicted_active_users for r in rows] == approx([100, 75, 75, 37.5, 37.5])
    assert [r.churn for r in rows] == approx([0, 25, 0, 37.5, 0])
    assert rows[0].acquisition == 100 and all(r.acquisition == 0 for r in rows[1:])


def test_cohort_with_no_curve_keeps_its_users(spark):
    curve = survival.kaplan_meier(_obs(spark, [(0, 1), (2, 0)]), KEYS, 0)
    panel = spark.createDataFrame(
        [("Q", 0, "year", D(2025, 8, 1), D(2025, 8, 1), 0, 10), ("Q", 0, "year", D(2025, 8, 1), D(2025, 9, 1), 1, 9),
         ("Q", 0, "year", D(2025, 8, 1), D(2025, 10, 1), 2, 0)],
        "package_type string, trial_duration_months int, term_cadence string, signup_cohort date, "
        "calendar_month date, month_index int, active_users bigint",
    )
    keys = KEYS + ["signup_cohort"]
    rows = cohorts.project_cohorts(cohorts.attach_curves(panel, curve), D(2025, 9, 1), keys) \
        .orderBy("calendar_month").collect()
    assert [r.predicted_active_users for r in rows] == approx([10, 9, 9])


def _subs(spark, rows):
    return spark.createDataFrame(
        rows,
        "subscription_id string, signup_cohort date, _start_month date, _exit_month date, g string",
    )


def test_panel_counts_active_months(spark):
    subs = _subs(spark, [("a", D(2025, 1, 1), D(2025, 1, 1), D(2025, 3, 1), "x"),   # 15 Jan to 20 Mar
                         ("b", D(2025, 1, 1), D(2025, 1, 1), None, "x")])           # no expiry: never active
    panel = cohorts.cohort_panel(subs, D(2025, 5, 1), None, ["g", "signup_cohort"]).orderBy("calendar_month").collect()
    assert [(r.calendar_month, r.active_users) for r in panel] == [
        (D(2025, 1, 1), 1), (D(2025, 2, 1), 1), (D(2025, 3, 1), 0), (D(2025, 4, 1), 0), (D(2025, 5, 1), 0)]
    assert {r.total_cohort_users for r in panel} == {2}


def test_expiry_before_start_is_never_active(spark):
    subs = _subs(spark, [("a", D(2025, 3, 1), D(2025, 3, 1), D(2025, 1, 1), "x")])
    panel = cohorts.cohort_panel(subs, D(2025, 4, 1), None, ["g", "signup_cohort"]).orderBy("calendar_month").collect()
    assert [(r.calendar_month, r.active_users) for r in panel] == [(D(2025, 3, 1), 0), (D(2025, 4, 1), 0)]


def _month_zero(spark, values, first=D(2025, 4, 1)):
    rows = [("P", "month", "UK", "GBP1.00", "No trial", "No trial", dates_add(first, i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "package_type string, term_cadence string, geo string, term_price string, "
                                       "trial_price string, trial_duration string, signup_cohort date, "
                                       "total_cohort_users bigint")


def dates_add(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    return D(d.year + y, m + 1, 1)


def test_signup_forecast_weighted_and_fed_back(spark):
    out = forecasts.forecast_signups(_month_zero(spark, [10, 20, 30, 40, 50, 60]), horizon=3)
    assert [r.new_users for r in out.orderBy("signup_cohort").collect()] == [43, 46, 47]


def test_signup_forecast_short_history_ties_to_even(spark):
    out = forecasts.forecast_signups(_month_zero(spark, [2, 3], first=D(2025, 8, 1)), horizon=1)
    assert [r.new_users for r in out.collect()] == [2]


def test_signup_forecast_fills_gaps_with_zero(spark):
    rows = _month_zero(spark, [60], first=D(2025, 4, 1))
    out = forecasts.forecast_signups(rows, horizon=1).collect()
    # history 60, 0, 0, 0, 0, 0 with weights 83, 83, 84, 250, 250, 250 (thousandths): 4.98 -> 5
    assert [r.new_users for r in out] == [5]


def test_offer_forecast_mean_of_five(spark):
    months = [D(2025, 5, 1), D(2025, 6, 1), D(2025, 7, 1), D(2025, 8, 1), D(2025, 9, 1)]
    counts = spark.createDataFrame(
        [("UK", "year", "P", "Subscription", Decimal("49.00"), m, n) for m, n in zip(months, [10, 20, 30, 40, 52])],
        "geo string, term_cadence string, package_type string, customer_type string, "
        "monthly_amount_paid decimal(28,2), transaction_month date, number_of_offers bigint",
    )
    out = forecasts.forecast_offers(counts, horizon=4).filter(F.col("kind") == "forecast").orderBy("transaction_month")
    assert [r.number_of_offers for r in out.collect()] == [30, 34, 37, 39]


def test_refund_forecast_unrounded_mean(spark):
    refunds = spark.createDataFrame(
        [("UK", D(2025, 7, 1), Decimal("-10.00")), ("UK", D(2025, 8, 1), Decimal("-20.00")),
         ("UK", D(2025, 9, 1), Decimal("-30.00"))],
        "geo string, yearmonth date, refund_amount decimal(28,2)",
    )
    out = forecasts.forecast_refunds(refunds, horizon=2).orderBy("yearmonth").collect()
    assert [(r.yearmonth, r.refund_amount) for r in out] == [(D(2025, 10, 1), -20.0), (D(2025, 11, 1), -20.0)]


def test_traffic_channels(spark):
    traffic = spark.createDataFrame([(D(2026, 1, 1), 100_000, 50_000)], "date date, PAVs bigint, HPPU_PVs bigint")
    rates = spark.createDataFrame([("Premium Article Gate", 0.1), ("HPPU / Section PU", 0.04)],
                                  "Subscription_Experience string, CVR double")
    shares = spark.createDataFrame([("Premium Article Gate", 50.0), ("Navigation", 20.0), ("Direct", 10.0)],
                                   "Subscription_Experience string, Percentage double")
    rows = acquisition.channel_signups(traffic, rates, shares, D(2025, 12, 1), D(2026, 1, 1), D(2026, 12, 1))
    total = acquisition.traffic_signups(rows).collect()
    assert total[0].new_subscribers == pytest.approx(180.0)


def test_allocation_sums_to_month_total(spark):
    monthly = spark.createDataFrame([(D(2026, 1, 1), 180.0)], "date date, new_subscribers double")
    mix = spark.createDataFrame(
        [("UK", "P", "No trial", "month", "No trial", "GBP1.00", 3, 0.75),
         ("EUR", "P", "No trial", "month", "No trial", "GBP99.00", 1, 0.25)],
        "geo string, package_type string, trial_duration string, term_cadence string, trial_price string, "
        "term_price string, signups bigint, perc_subs double",
    )
    allocated = acquisition.allocate_by_mix(monthly, mix)
    assert sum(r.forecasted_subs for r in allocated.collect()) == pytest.approx(180.0)
    zeroed = acquisition.zero_out(allocated, config.DEFAULT.zeroed_plan).collect()
    assert sorted(r.forecasted_subs for r in zeroed) == approx([0.0, 135.0])


def test_extend_cohorts_fails_on_duplicate(spark):
    rows = [("P", "month", "UK", "GBP1.00", "No trial", "No trial", D(2027, 11, 1), 5)] * 2
    new = spark.createDataFrame(rows, "package_type string, term_cadence string, geo string, term_price string, "
                                      "trial_price string, trial_duration string, signup_cohort date, new_users bigint")
    with pytest.raises(Exception, match="duplicate new cohort"):
        acquisition.extend_cohorts(new, D(2027, 12, 1)).collect()
    one = acquisition.extend_cohorts(new.limit(1), D(2027, 12, 1)).orderBy("calendar_month").collect()
    assert [(r.month_index, r.active_users, r.total_cohort_users) for r in one] == [(0, 5, 5), (1, 0, 5)]


def _payers(spark, rows):
    return spark.createDataFrame(
        [("T", "t1", "GBP", "quarter", "UK", "Subscription", "P", "tenured", "tenured", "No trial", "GBP30.00",
          tax, 3, "No trial", ym, Decimal(amount), n) for ym, amount, n, tax in rows],
        "term_name string, term_id string, currency string, term_cadence string, geo string, customer_type string, "
        "package_type string, is_trialist string, flash_tenure string, trial_price string, term_price string, "
        "tax_type string, month_index int, trial_cadence string, year_month date, summed_local_price decimal(28,2), "
        "user_count bigint",
    )


def _no_rates(spark):
    return spark.createDataFrame([], "Date date, Currency_Code string, GBP_Conversion double")


def test_quarterly_payments_spread_over_three_months(spark):
    payers = _payers(spark, [(D(2025, 1, 1), "30.00", 2, "payment"), (D(2025, 3, 1), "30.00", 1, "payment")])
    rows = revenue.recognise_revenue(payers, _no_rates(spark)).orderBy("year_month").collect()
    assert [r.user_base for r in rows] == [2, 2, 3, 1, 1]
    assert [r.amortised_revenue for r in rows] == approx([20, 20, 30, 10, 10])
    assert sum(r.amortised_revenue for r in rows) == pytest.approx(90)


def test_refund_lands_whole_in_its_month(spark):
    payers = _payers(spark, [(D(2025, 2, 1), "-99.00", 1, "refund")]).withColumn("term_cadence", F.lit("year"))
    rows = revenue.recognise_revenue(payers, _no_rates(spark)).collect()
    assert [(r.year_month, r.amortised_revenue) for r in rows] == [(D(2025, 2, 1), -99.0)]


def test_rates_carried_forward_without_back_fill(spark):
    quotes = spark.createDataFrame(
        [(D(2025, 1, 2), "EUR", 0.80), (D(2025, 1, 2), "EUR", 0.85), (D(2025, 1, 4), "EUR", 0.90)],
        "Date date, Currency_Code string, GBP_Conversion double",
    )
    grid = fx.fill_rates(fx.daily_rates(quotes, D(2025, 1, 31)), D(2025, 1, 1), D(2025, 1, 5))
    assert [r.GBP_Conversion for r in grid.orderBy("Date").collect()] == [None, 0.85, 0.85, 0.90, 0.90]


def test_quote_before_grid_seeds_it(spark):
    quotes = spark.createDataFrame([(D(2014, 12, 30), "USD", 0.7)], "Date date, Currency_Code string, GBP_Conversion double")
    grid = fx.fill_rates(quotes, D(2015, 1, 1), D(2015, 1, 2)).collect()
    assert [r.GBP_Conversion for r in grid] == [0.7, 0.7]


def test_daily_spread_sums_to_month(spark):
    rows = spark.createDataFrame([("P", D(2025, 1, 1), 62), ("P", D(2024, 2, 1), 29)],
                                 "package_type string, signup_cohort date, new_users bigint")
    spread = timeseries.spread_daily(rows, "signup_cohort", "new_users").collect()
    jan = [r.due_users for r in spread if r.signup_cohort == D(2025, 1, 1)]
    feb = [r for r in spread if r.signup_cohort == D(2024, 2, 1)]
    assert len(jan) == 31 and set(jan) == {2.0}
    assert len(feb) == 29 and sum(r.due_users for r in feb) == pytest.approx(29)


def test_run_rate_extrapolates_pace(spark):
    # Thirty payments of new subscriptions by day 10 of a 30-day month.
    rows = [("UK", "payment", "completed", "P", dt.datetime(2025, 9, 1 + i % 10, 12, tzinfo=dt.timezone.utc),
             dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc), f"s{i}") for i in range(30)]
    ledger = spark.createDataFrame(rows, "geo string, tax_type string, transaction_status string, package_type string, "
                                         "date timestamp, start_date timestamp, subscription_id string")
    out = {r.measure: r for r in renewals.run_rate(ledger).collect()}
    assert out["new"].so_far == 30 and out["new"].remainder == pytest.approx(60.0)
    assert out["refunds"].so_far == 0


def test_trial_flags(spark):
    rows = spark.createDataFrame([(6, 5), (6, 6), (6, 7), (None, 3)], "trial_duration_months int, month_index int")
    flags = cohorts.trial_flags(rows).collect()
    assert [(r.is_trialist, r.churn_is_trialist) for r in flags] == [
        (True, True), (False, True), (False, False), (True, True)]


def test_calendar_functions(spark):
    row = spark.createDataFrame([(D(2025, 1, 31), D(2025, 2, 1), D(2024, 2, 10))], "a date, b date, c date").select(
        dates.month_diff("b", "a").alias("diff"),
        dates.days_in_month("c").alias("days"),
        labels.price_value(F.lit("GBP11.00")).alias("price"),
        labels.price_value(F.lit("No trial")).alias("none"),
        labels.budget_cadence_months(F.lit("bi-annual")).alias("unknown"),
        labels.budget_cadence_months(F.lit("Staging test")).alias("zero"),
        labels.flash_cadence_months(F.lit("7 month")).alias("seven"),
        labels.currency_for(F.lit("AU")).alias("no_currency"),
        labels.classify_customer(F.lit("Recurring DONATION")).alias("cls"),
    ).collect()[0]
    assert row.diff == 1 and row.days == 29
    assert row.price == Decimal("11.00") and row.none == Decimal("0.00")
    assert row.unknown is None and row.zero == 0 and row.seven == 7 and row.no_currency is None
    assert row.cls == "Donation"


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2025, 10, 17, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(dates.utc_date("t").alias("d")).collect()[0].d == D(2025, 10, 17)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_open_ended_subscription_can_count_as_active(spark):
    subs = _subs(spark, [("a", D(2025, 1, 1), D(2025, 1, 1), None, "x")])
    panel = cohorts.cohort_panel(subs, D(2025, 3, 1), None, ["g", "signup_cohort"], null_expiry_active=True)
    assert [r.active_users for r in panel.orderBy("calendar_month").collect()] == [1, 1, 1]


def test_conversions_can_require_a_trial(spark):
    from revcast.operators import kpis

    rows = spark.createDataFrame(
        [("a", 0, 0, D(2026, 1, 1), 10.0, 10), ("b", 1, 1, D(2026, 2, 1), 8.0, 8)],
        "k string, trial_duration_months int, month_index int, calendar_month date, predicted_active_users double, "
        "active_users bigint",
    ).withColumn("term_cadence", F.lit("month"))
    every = {r.k: r.trialist_conversions for r in kpis.cohort_kpis(rows, D(2025, 10, 1), ["k"]).collect()}
    trial = {r.k: r.trialist_conversions
             for r in kpis.cohort_kpis(rows, D(2025, 10, 1), ["k"], require_trial=True).collect()}
    assert every == {"a": 10.0, "b": 8.0} and trial == {"a": 0.0, "b": 8.0}


def test_plan_key_round_trip_and_percent(spark):
    cols = ["geo", "term_price"]
    row = spark.createDataFrame([("UK", None, "12.5%")], "geo string, term_price string, pct string").select(
        labels.plan_key(cols).alias("key"), labels.percent_value("pct").alias("share")
    ).select("key", "share", *labels.split_plan_key(F.col("key"), cols)).collect()[0]
    assert row.key == "UK," and row.geo == "UK" and row.term_price is None
    assert row.share == pytest.approx(0.125)
