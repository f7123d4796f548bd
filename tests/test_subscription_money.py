"""Renewals at the last amount, matched refunds, subscription history, fitted tails and the updated cohort panel."""

from __future__ import annotations

import collections
import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck, rows_of_spark
from revcast import config
from revcast.operators import cohorts, ledger, renewals, survival
from revcast.plans import analysis, budget, flash
from revcast.plans.budget import Budget
from revcast.sources import export
from revcast.sources.schemas import SCHEMAS
from revcast.sources.tables import workspace

FOLDERS = pytest.mark.parametrize("scale", ["sf0.001", "odd"])
UTC = dt.timezone.utc


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def entries(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(field.name) for field in schema) for row in rows], schema)


def paid(subscription: str, date: str, amount: str, kind: str = "payment", **more) -> dict:
    return {
        "subscription_id": subscription, "date": day(date), "local_price": Decimal(amount), "tax_type": kind,
        "transaction_status": "completed", "currency": "GBP", **more,
    }


def test_an_offer_renews_at_its_own_price(spark):
    plan = {"geo": "UK", "package_type": "DIGITAL Subscriber", "term_cadence": "year", "term_price": "GBP99.00"}
    more = {"trial_duration": "No trial", "month_index": 12, "next_billing_date": dt.date(2025, 10, 25)}
    due = entries(spark, "subscription_details", [
        {"subscription_id": name, **plan, **more} for name in ("offer", "list", "paid", "trial")
    ])
    trial_end = {"subscription_trial_end_date": day("2025-11-01"), "trial_cadence": "month"}
    log = entries(spark, "transaction_log", [
        paid("offer", "2023-10-25", "99.00"), paid("offer", "2024-10-25", "49.00"), paid("offer", "2024-10-26", "-9.00", "refund"),
        paid("paid", "2025-10-25", "20.00"), paid("trial", "2025-10-01", "1.00", **trial_end),
    ])
    curves = spark.createDataFrame(
        [("DIGITAL Subscriber", 0, "year", 12, 0.9)],
        "package_type string, trial_duration_months int, term_cadence string, month_index int, piecewise_retention_rate double",
    )
    rates = spark.createDataFrame(
        [("GBP", dt.date(2025, 10, 1), 1.0)], "Currency_Code string, Date date, GBP_Conversion double"
    )
    found = renewals.renewals_on_schedule(due, log, curves, rates, dt.date(2025, 10, 20))
    expected = {row["subscription_id"]: (row["booked"], row["amount"], row["expected_gbp"]) for row in found.collect()}
    assert expected["offer"] == (False, Decimal("49.00"), pytest.approx(3.675))
    assert expected["list"] == expected["trial"] == (False, Decimal("99.00"), pytest.approx(7.425))
    assert expected["paid"] == (True, Decimal("20.00"), 0.0)


@FOLDERS
def test_renewals_take_the_latest_tenured_payment(spark, scale):
    folder = data_dir(scale)
    payments = collections.defaultdict(list)
    for subscription, date, amount, currency, trial_end, cadence in duck(folder).execute(
        "select subscription_id, date, local_price, currency, subscription_trial_end_date, trial_cadence "
        "from transaction_log where transaction_status = 'completed' and tax_type = 'payment'"
    ).fetchall():
        tenured = trial_end is None or trial_end.date() <= date.date() or cadence == "No trial"
        payments[subscription].append((date, amount, currency, tenured))
    details = duck(folder).execute("select subscription_id, term_price, geo, next_billing_date from subscription_details")
    details = {subscription: rest for subscription, *rest in details.fetchall()}
    rows = flash.renewals_on_schedule(spark, folder).collect()
    assert len(rows) == flash.renewals_due(spark, folder).count() > 0
    for row in rows:
        price, geo, billing = details[row["subscription_id"]]
        in_month = billing and (billing.year, billing.month) == (2025, 10)
        assert row["billing_date"] == (billing if in_month else dt.date(2025, 10, 20))
        made = payments[row["subscription_id"]]
        assert row["booked"] == any(date.date() >= row["billing_date"] for date, *_ in made)
        tenured = [(date, amount, currency) for date, amount, currency, after in made if after]
        if tenured:
            latest = max((date, amount) for date, amount, _ in tenured)
            currency = min(currency for *paid_then, currency in tenured if tuple(paid_then) == latest)
            assert (row["amount"], row["currency"]) == (latest[1], currency)
        else:
            number = re.search(r"\d+(\.\d+)?", price or "")
            assert row["amount"] == (Decimal(number[0]) if number else 0)
            assert row["currency"] == config.GEO_CURRENCY.get(geo)


def test_a_refund_cancels_the_latest_payments(spark):
    log = entries(spark, "transaction_log", [
        paid("a", "2025-05-01", "11.00"), paid("a", "2025-06-01", "11.00"), paid("a", "2025-06-01", "11.00"),
        paid("a", "2025-07-01", "-15.00", "refund"), paid("a", "2025-08-01", "-10.00", "refund"),
        paid("b", "2025-05-01", "11.00"),
    ])
    found = [(row["refund_date"].month, row["payment_date"] and row["payment_date"].month, row["cancelled"])
             for row in ledger.match_refunds(log).collect()]
    assert sorted(found, key=str) == [
        (7, 5, Decimal("4.00")), (7, 6, Decimal("11.00")), (8, 5, Decimal("7.00")), (8, None, Decimal("3.00")),
    ]


@FOLDERS
def test_matched_refunds(spark, scale):
    folder = data_dir(scale)
    rows = duck(folder).execute(
        "select distinct subscription_id, currency, date, tax_type = 'refund', abs(local_price) from transaction_log "
        "where transaction_status = 'completed' and ((tax_type = 'payment' and local_price > 0) or "
        "(tax_type = 'refund' and local_price < 0)) order by all"
    ).fetchall()
    piles, expected = collections.defaultdict(list), []
    for subscription, currency, date, refund, amount in rows:
        pile, left = piles[subscription, currency], amount
        if not refund:
            pile.append([date, amount, amount])
            continue
        while left and pile:
            taken = min(left, pile[-1][2])
            expected.append((subscription, currency, date, amount, pile[-1][0], pile[-1][1], taken))
            left -= taken
            pile[-1][2] -= taken
            if not pile[-1][2]:
                pile.pop()
        if left:
            expected.append((subscription, currency, date, amount, None, None, left))
    found = analysis.refund_matching(spark, folder)
    plain = [tuple(v.replace(tzinfo=None).isoformat() if isinstance(v, dt.datetime) else float(v) if isinstance(v, Decimal)
                   else v for v in row) for row in expected]
    assert_same_rows(rows_of_spark(found, found.columns), plain, found.columns, scale)


@FOLDERS
def test_subscription_history(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    runs = [row[0] for row in con.execute("select distinct run_date from subscription_snapshots order by 1").fetchall()]
    states = collections.defaultdict(dict)
    for run, subscription, *state in con.execute(
        "select run_date, subscription_id, term_id, term_price, trim(lower(piano_status), ' '), is_blacklisted "
        "from subscription_snapshots"
    ).fetchall():
        states[subscription][run] = tuple(state)
    made = collections.defaultdict(list)
    for subscription, kind, date in con.execute(
        "select distinct on (subscription_id, tax_type, date, local_price) subscription_id, tax_type, date "
        "from transaction_log where transaction_status = 'completed'"
    ).fetchall():
        made[subscription].append((date.date(), kind))
    expected = []
    for subscription, shown in states.items():
        begin = None
        for run, following in zip(runs, [*runs[1:], None]):
            if run not in shown:
                continue
            begin = begin or run
            if following and shown.get(following) == shown[run]:
                continue
            end = following and following - dt.timedelta(days=1)
            kinds = collections.Counter(kind for date, kind in made[subscription] if date >= begin and (not end or date <= end))
            expected.append((
                subscription, begin.isoformat(), end and end.isoformat(), *shown[run], kinds["payment"], kinds["refund"]
            ))
            begin = None
    found = analysis.subscription_history(spark, folder)
    assert_same_rows(rows_of_spark(found, found.columns), expected, found.columns, scale)


def test_fitted_tails_foretell_better_than_flat_ones(spark):
    rows = analysis.retention_tail_fit(spark, data_dir("sf0.01")).collect()
    curves = collections.defaultdict(list)
    for row in rows:
        curves[tuple(row[:3])].append(row)
    for curve in curves.values():
        fitted = [row["fitted"] for row in sorted(curve, key=lambda row: row["month_index"])]
        assert all(0 <= later <= earlier <= curve[0]["flat"] for earlier, later in zip(fitted, fitted[1:]))
    errors = {name: sum(abs(row[name] - row["actual"]) for row in rows) for name in ("flat", "fitted")}
    assert errors["fitted"] < errors["flat"]


def test_tails_of_short_and_ended_curves(spark):
    rates = {"short": [1.0, 0.5], "ended": [1.0, 0.5, 0.5, 0.0], "steady": [1.0, 0.9, 0.81, 0.729, 0.6561]}
    extension = 2
    rows = [(name, month, values[min(month, len(values) - 1)])
            for name, values in rates.items() for month in range(len(values) + extension)]
    curves = spark.createDataFrame(rows, "name string, month_index int, retention_curve_rate double")
    found = survival.fit_tails(curves, ["name"], extension)
    tails = collections.defaultdict(list)
    for row in found.orderBy("name", "month_index").collect():
        tails[row["name"]].append(row["retention_curve_rate"])
    assert tails["short"][-2:] == [0.5, 0.5]
    assert tails["ended"][-2:] == [0.0, 0.0]
    assert tails["steady"] == pytest.approx([0.9**month for month in range(7)])


@FOLDERS
def test_an_updated_panel_equals_a_new_one(spark, scale):
    folder = data_dir(scale)
    store = analysis.CohortStore(spark, folder, workspace(spark, "store"))
    store.build(analysis.PREVIOUS_RUN)
    rebuilt = Budget(spark, folder).panel()
    for _ in range(2):
        store.update(analysis.PREVIOUS_RUN, config.DEFAULT.run_date)
        updated = store.panel(config.DEFAULT.run_date)
        assert collections.Counter(updated.collect()) == collections.Counter(rebuilt.collect())
    assert cohorts.restated_months(rebuilt, updated).isEmpty()
    restated = analysis.cohort_panel_update(spark, folder)
    before = store.panel(analysis.PREVIOUS_RUN)
    moved = sum(row["new_active_users"] - row["old_active_users"] for row in restated.collect())
    assert moved == sum(sign * panel.agg(F.sum("active_users")).first()[0] for sign, panel in ((1, rebuilt), (-1, before)))


def test_report_views_name_their_columns(spark):
    index = {row["report"]: row["path"] for row in budget.report_export(spark, data_dir("sf0.001")).collect()}
    standard = spark.read.option("header", True).csv(index["standard"])
    assert standard.columns == list(export.STANDARD_COLUMNS)
    assert standard.where("term_price is not null and trial_price is not null").count() > 0
    assert spark.read.option("header", True).csv(index["base"]).columns == list(export.BASE_COLUMNS)
    with pytest.raises(Exception, match="trial_price"):
        export.report_view("standard", standard.drop("trial_price"), dt.date(2025, 10, 1))
