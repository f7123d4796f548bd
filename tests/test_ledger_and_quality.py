"""Ledger, renewal and quality operators on small tables with results worked out by hand.

Every row below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from revcast.operators import ledger, quality, renewals
from revcast.sources.schemas import SCHEMAS

D = dt.date


def at(year, month, day, hour=12):
    return dt.datetime(year, month, day, hour, tzinfo=dt.timezone.utc)


def table(spark, name, rows, **common):
    """Rows of an input table; columns that are not given are null."""
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple((common | row).get(f) for f in fields) for row in rows], SCHEMAS[name])


def entries(spark, *rows):
    return table(
        spark, "transaction_log", rows, piano_uid="u", subscription_id="s", term_id="t", customer_type="Subscription",
        term_cadence="year", package_type="P", geo="UK", tax_type="payment", transaction_status="completed",
    )


def test_payments_at_an_offer_price_are_counted_after_refunds(spark):
    rows = entries(
        spark,
        {"date": at(2025, 3, 1, 8), "local_price": Decimal("49.00")},
        {"date": at(2025, 3, 1, 9), "local_price": Decimal("49.00")},  # repeats the first on its day: one entry
        {"date": at(2025, 3, 9), "local_price": Decimal("99.00"), "subscription_id": "s2"},
        {"date": at(2025, 3, 9), "local_price": Decimal("-50.00"), "subscription_id": "s2", "tax_type": "refund"},
        {"date": at(2025, 3, 9), "local_price": Decimal("99.00"), "subscription_id": "s3"},
        {"date": at(2025, 3, 9), "local_price": Decimal("-79.00"), "subscription_id": "s3", "tax_type": "refund"},
        {"date": at(2025, 3, 20), "local_price": Decimal("49.00"), "customer_type": "Donation"},
        {"date": at(2023, 12, 31), "local_price": Decimal("49.00")},
        {"date": at(2025, 4, 1), "local_price": Decimal("49.00"), "geo": None},
    )
    counted = ledger.offer_counts(ledger.net_daily_payments(rows, D(2025, 10, 17))).collect()
    # s2 paid 99 - 50 = 49, which is an offer price, and s3 paid 99 - 79 = 20, another one.
    assert {(r.geo, r.transaction_month, str(r.monthly_amount_paid), r.number_of_offers) for r in counted} == {
        ("UK", D(2025, 3, 1), "49.00", 2), ("UK", D(2025, 3, 1), "20.00", 1), (None, D(2025, 4, 1), "49.00", 1)}


def test_a_payment_is_trialist_until_the_trial_ends(spark):
    net = ledger.net_daily_payments(
        entries(
            spark,
            {"date": at(2025, 3, 1), "local_price": Decimal("1.00")},
            {"date": at(2025, 4, 1), "local_price": Decimal("9.00")},
            {"date": at(2025, 4, 1), "local_price": Decimal("9.00"), "subscription_id": "app"},
            {"date": at(2025, 4, 1), "local_price": Decimal("9.00"), "subscription_id": "unknown"},
        ),
        D(2025, 10, 17),
    )
    subs = table(
        spark, "subscription_snapshots",
        [{"subscription_id": "s", "term_name": "Monthly"}] * 2 + [{"subscription_id": "app", "term_name": "Our App monthly"}],
        piano_uid="u", term_id="t", piano_status="active", start_date=at(2025, 3, 1),
        subscription_trial_end_date=at(2025, 4, 1, 18),
    )
    rows = ledger.attach_subscription(net, subs).collect()
    assert {(r.subscription_id, r.transaction_date.month, r.piano_status, r.tenure) for r in rows} == {
        ("s", 3, "active", "trialist"), ("s", 4, "active", "non_trialist"),
        ("app", 4, None, "non_trialist"), ("unknown", 4, None, "non_trialist")}
    assert len(rows) == 4


def test_equal_refunds_of_a_subscription_count_once_a_month(spark):
    refund = {"tax_type": "refund", "local_price": Decimal("-10.00")}
    rows = entries(
        spark,
        refund | {"date": at(2025, 8, 1)},
        refund | {"date": at(2025, 8, 20)},
        refund | {"date": at(2025, 8, 20), "subscription_id": "s2"},
        refund | {"date": at(2025, 8, 21), "local_price": Decimal("-2.50")},
        refund | {"date": at(2025, 9, 1)},
        refund | {"date": at(2025, 9, 1), "customer_type": "TEST"},
        refund | {"date": at(2025, 10, 1)},
        {"date": at(2025, 8, 1), "local_price": Decimal("10.00")},
    )
    found = ledger.monthly_refunds(rows, D(2025, 10, 17), D(2015, 1, 1), D(2025, 10, 1)).collect()
    assert {(r.geo, r.yearmonth, str(r.refund_amount)) for r in found} == {
        ("UK", D(2025, 8, 1), "-22.50"), ("UK", D(2025, 9, 1), "-10.00")}


def test_renewals_due_and_expected(spark):
    details = table(
        spark, "subscription_details",
        [
            {"subscription_id": "this month", "next_billing_date": D(2025, 10, 31)},
            {"subscription_id": "same day", "next_billing_date": D(2025, 10, 31)},
            {"subscription_id": "billed today", "next_billing_date": D(2025, 11, 20), "last_billing_date": D(2025, 10, 20)},
            {"subscription_id": "next month", "next_billing_date": D(2025, 11, 1), "last_billing_date": D(2025, 10, 19)},
            {"subscription_id": "app", "next_billing_date": D(2025, 10, 31), "package_type": "App Subscription"},
            {"subscription_id": "no package", "next_billing_date": D(2025, 10, 31), "package_type": None},
            {"subscription_id": "never"},
        ],
        piano_uid="u", package_type="P", term_cadence="month", trial_duration="No trial", month_index=3,
    )
    due = renewals.renewals_due(details, D(2025, 10, 20))
    assert {r.subscription_id for r in due.collect()} == {"this month", "same day", "billed today"}
    curves = spark.createDataFrame(
        [("P", 0, "month", 3, 0.75), ("P", 0, "month", 4, 0.1), ("P", 6, "month", 3, 0.2)],
        "package_type string, trial_duration_months int, term_cadence string, month_index int, piecewise_retention_rate double",
    )
    expected = {r.next_billing_date: r for r in renewals.expected_renewals(renewals.renewal_counts(due), curves).collect()}
    assert expected[D(2025, 10, 31)].user_count == 2 and expected[D(2025, 10, 31)].renewed_subs == pytest.approx(1.5)
    assert expected[D(2025, 11, 20)].renewed_subs == pytest.approx(0.75)
    without = renewals.expected_renewals(renewals.renewal_counts(due), curves.where("month_index > 3")).collect()
    assert sorted(r.renewed_subs for r in without) == [1.0, 2.0]  # everybody renews where no rate is known


def test_share_of_troubled_subscriptions_that_is_lost(spark):
    before = {"run_date": D(2025, 8, 17)}
    after = {"run_date": D(2025, 9, 17)}
    snapshots = table(
        spark, "subscription_snapshots",
        [
            before | {"subscription_id": "kept", "piano_status": " Payment Failure "},
            before | {"subscription_id": "kept", "piano_status": " Payment Failure "},
            before | {"subscription_id": "ended", "piano_status": "active",
                      "subscription_grace_period_start_date": at(2025, 8, 10)},
            before | {"subscription_id": "gone", "piano_status": "payment failure"},
            before | {"subscription_id": "healthy", "piano_status": "active"},
            after | {"subscription_id": "kept", "piano_status": "ACTIVE"},
            after | {"subscription_id": "ended", "piano_status": "expired"},
        ],
        geo="UK",
    )
    row, = quality.payment_failure_loss_rate(snapshots, [(D(2025, 8, 17), D(2025, 9, 17))]).collect()
    assert (row.run_date, row.geo, row.at_risk, row.lost) == (D(2025, 8, 17), "UK", 3, 2)
    assert row.loss_rate == pytest.approx(2 / 3)


def test_nulls_and_repeated_keys(spark):
    rows = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (1, "b", ""), (2, None, "x"), (None, None, "x"), (None, None, "x")],
        "day int, id string, note string",
    )
    profile = {(r.day, r.column_name): (r.null_count, r.rows) for r in quality.null_profile(rows, by="day").collect()}
    assert profile == {
        (1, "day"): (0, 3), (1, "id"): (0, 3), (1, "note"): (2, 3),
        (2, "day"): (0, 1), (2, "id"): (1, 1), (2, "note"): (0, 1),
        (None, "day"): (2, 2), (None, "id"): (2, 2), (None, "note"): (0, 2)}
    repeated = {(r.day, r.rows, r.distinct_rows) for r in quality.duplicate_keys(rows, ["day"]).collect()}
    assert repeated == {(1, 3, 2), (None, 2, 1)}


def test_ledger_health_names_what_is_unexpected(spark):
    rows = entries(
        spark,
        {"date": at(2025, 10, 19), "currency": "GBP"},
        {"date": at(2025, 10, 20, 23), "currency": "JPY", "term_cadence": "month"},
    )
    row, = quality.ledger_health(rows, D(2025, 10, 20)).collect()
    assert (row.max_date, row.currencies, row.cadences) == (D(2025, 10, 20), ["GBP", "JPY"], ["month", "year"])
    assert row.unexpected_currencies == ["JPY"] and row.fresh
    assert not quality.ledger_health(rows, D(2025, 10, 21)).first().fresh
