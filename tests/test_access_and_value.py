"""Realised value of cohorts, access against payments, and the seasonal sign-up forecast."""

from __future__ import annotations

import collections
import datetime as dt
from fractions import Fraction

import pytest

from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from revcast import config
from revcast.operators import forecasts
from revcast.plans import analysis, analysis_sql, budget

FOLDERS = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


@FOLDERS
def test_realised_cohort_value(spark, scale):
    folder = data_dir(scale)
    found = analysis.realised_cohort_value(spark, folder)
    rows = sorted(rows_of_spark(found, found.columns))
    expected = sorted(rows_of_duck(duck(folder), analysis_sql.REALISED_COHORT_VALUE_SQL, found.columns))
    assert [row[:4] for row in rows] == [row[:4] for row in expected]
    # Halves of the last place may be rounded either way, since the sums run in another order.
    for row, other in zip(rows, expected):
        assert row[4:] == pytest.approx(other[4:], abs=1.01e-4)


@FOLDERS
def test_paid_access_audit(spark, scale):
    folder = data_dir(scale)
    today = dt.date(2025, 10, 20)
    taken = collections.Counter()
    for row in analysis.refund_matching(spark, folder).collect():
        if row["payment_date"]:
            taken[row["subscription_id"], row["currency"], row["payment_date"].isoformat(), row["payment_amount"]] += row["cancelled"]
    con = duck(folder)
    paid = {}
    for subscription, currency, date, amount, expires in con.execute(
        "select subscription_id, currency, date, local_price, cast(expires as date) from transaction_log "
        "where transaction_status = 'completed' and tax_type = 'payment' and expires is not null"
    ).fetchall():
        if not amount or taken[subscription, currency, date.replace(tzinfo=None).isoformat(), amount] < amount:
            paid[subscription] = max(expires, paid.get(subscription, expires))
    expected = []
    for subscription, user, geo, package, kind, trial, access in con.execute(
        "select subscription_id, piano_uid, geo, package_type, customer_type, cast(subscription_trial_end_date as date), "
        "cast(user_access_expiration_date as date) from subscription_details"
    ).fetchall():
        if package == "App Subscription" or kind == "Test" or not access or (trial and trial > today):
            continue
        until = paid.get(subscription)
        finding = None
        if access > today and (not until or until < today):
            finding = "unpaid access"
        if until and until > today > access:
            finding = "paid without access"
        if finding:
            gap = until and (access - until).days
            expected.append((subscription, user, geo, package, access.isoformat(), until and until.isoformat(), finding, gap))
    assert {row[6] for row in expected} >= {"unpaid access", *(["paid without access"] if scale == "odd" else [])}
    found = analysis.paid_access_audit(spark, folder)
    assert_same_rows(rows_of_spark(found, found.columns), expected, found.columns, scale)


def mixed(values: list[int], season: int) -> int:
    """The next value of a series in exact fractions; ``round`` takes halves to the even number."""
    recent = values[-6:]
    weights = config.SIGNUP_WEIGHTS[-len(recent):]
    mean = Fraction(sum(w * v for w, v in zip(weights, recent)), sum(weights))
    return round((1 - Fraction(season, 10)) * mean + (Fraction(season, 10) * values[-12] if season else 0))


def outlook(values: list[int]) -> tuple[int, int | None, list[int]]:
    season, error = 0, None
    if len(values) >= 24:
        error, season = min(
            (sum(abs(mixed(values[:at], s) - values[at]) for at in range(len(values) - 12, len(values))), s) for s in range(11)
        )
    values = list(values)
    for _ in range(27):
        values.append(mixed(values, season))
    return season, error, values[-27:]


def test_season_weights_equal_exact_fractions(spark):
    yearly = [5, 0, 12, 40, 7, 3, 0, 0, 90, 15, 8, 2]
    series = {
        "yearly": yearly * 3, "two years": yearly * 2, "short": yearly + yearly[:11], "steady": [10] * 30, "new": [4],
        "growing": [at * at % 37 + at for at in range(40)], "gaps": [7, *[0] * 30, 9, 0],
    }
    last = dt.date(2025, 9, 1)
    months = [dt.date(last.year - (at + 3) // 12, (8 - at) % 12 + 1, 1) for at in range(40)]
    rows = [(name, months[len(values) - 1 - at], users) for name, values in series.items()
            for at, users in enumerate(values) if users or not at]
    known = spark.createDataFrame(rows, "name string, signup_cohort date, total_cohort_users long")
    found = collections.defaultdict(list)
    for row in forecasts.forecast_seasonal_signups(known, ["name"]).orderBy("signup_cohort").collect():
        found[row["name"]].append(row)
    for name, values in series.items():
        season, error, following = outlook(values)
        assert [row["new_users"] for row in found[name]] == following, name
        assert {(row["season_weight"], row["backtest_error"]) for row in found[name]} == {(season / 10, error)}, name
    assert found["yearly"][0]["season_weight"] == 1 and found["steady"][0]["season_weight"] == 0


def test_plans_without_a_season_keep_their_forecast(spark):
    folder = data_dir("sf0.01")
    plain = {tuple(row[:7]): row["new_users"] for row in budget.signup_forecast(spark, folder).collect()}
    rows = analysis.seasonal_signup_forecast(spark, folder).collect()
    assert {tuple(row[:7]) for row in rows} == {*plain}
    assert all(row["new_users"] == plain[tuple(row[:7])] for row in rows if row["season_weight"] == 0)
