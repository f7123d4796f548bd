"""The range around the outlook of existing cohorts, and what moved the budget between two versions."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from conftest import assert_same_rows, data_dir, rows_of_spark
from revcast import config
from revcast.operators import ranges
from revcast.plans import analysis, budget

FOLDERS = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


@FOLDERS
def test_a_draw_of_every_subscription_once_is_the_outlook(spark, scale):
    b = budget.Budget(spark, data_dir(scale))
    alike = ranges.alike_subscriptions(b.curve_subscriptions(), b.s)
    once = ranges.drawn_outlooks(alike, b.s.forecast_months, draws=1, take=lambda n, seed: n[:, None])
    found = ranges.outlook_per_draw(once, b.month_rates(), b.s).select("calendar_month", "users", "gbp")
    expected = b.existing_outlook()
    assert_same_rows(rows_of_spark(found, found.columns), rows_of_spark(expected, expected.columns), found.columns)


def test_range_is_that_of_subscriptions_drawn_one_by_one(spark):
    b = budget.Budget(spark, data_dir("sf0.001"), materialise=True)
    alike = ranges.alike_subscriptions(b.curve_subscriptions(), b.s).toPandas()
    counts = alike["n"].to_numpy()
    people = np.repeat(np.arange(len(counts)), counts)
    generator = np.random.default_rng(7)
    taken = np.stack([
        np.bincount(generator.choice(people, len(people)), minlength=len(counts)) for _ in range(3000)
    ], axis=1)
    users = 0
    for _, part in alike.groupby(list(config.CURVE_KEYS), dropna=False):
        rows = ranges._outlook(part.reset_index(drop=True), taken[part.index], b.s.forecast_months, 0)
        users = users + rows.groupby(["ahead", "draw"])["users"].sum().unstack().to_numpy()
    low, high = np.quantile(users, [0.1, 0.9], axis=1)
    found = analysis.revenue_forecast_range(spark, data_dir("sf0.001")).orderBy("calendar_month").toPandas()
    allowed = 0.3 * (high - low) / 2
    assert (abs(found["users_low"] - low) <= allowed).all() and (abs(found["users_high"] - high) <= allowed).all()
    assert (found["users_low"] <= found["users_high"]).all() and (found["gbp_low"] <= found["gbp_high"]).all()


def test_range_does_not_depend_on_the_order_of_rows(spark):
    b = budget.Budget(spark, data_dir("odd"), materialise=True)
    alike = ranges.alike_subscriptions(b.curve_subscriptions(), b.s)
    found = [
        sorted(ranges.monthly_range(ranges.outlook_per_draw(
            ranges.drawn_outlooks(rows, b.s.forecast_months, draws=50), b.month_rates(), b.s
        )).collect())
        for rows in (alike, alike.orderBy(alike["n"].desc()).repartition(3))
    ]
    assert found[0] == found[1] and len(found[0]) == b.s.forecast_months


@FOLDERS
def test_effects_add_up_to_the_difference_between_the_versions(spark, scale):
    base = config.DEFAULT
    third = {name: value for change in analysis.REVISIONS.values() for name, value in change.items()}
    b = budget.Budget(spark, data_dir(scale), base, materialise=True)
    found = analysis.attributed_changes(b, analysis.REVISIONS).toPandas()
    assert len(found) == 3 * base.forecast_months
    first, last = (
        budget.monthly_summary(run).toPandas().set_index("calendar_month") for run in (b, b.revised(name="third", **third))
    )
    total = found.groupby("calendar_month")[["users_effect", "gbp_effect"]].sum()
    for effect, value in (("users_effect", "predicted_active_users"), ("gbp_effect", "cohort_gbp_revenue")):
        moved = last[value] - first[value]
        assert abs(moved).max() > 1
        assert (abs(total[effect] - moved.sort_index()) < 1e-3).all()


def test_an_effect_is_the_mean_over_all_orders(spark):
    b = budget.Budget(spark, data_dir("odd"), materialise=True)
    changes = analysis.REVISIONS
    found = analysis.attributed_changes(b, dict(reversed(changes.items()))).toPandas()
    worth = {}
    for number in range(len(changes) + 1):
        for made in itertools.combinations(changes, number):
            settings = {name: value for change in made for name, value in changes[change].items()}
            run = b.revised(**settings)
            run._cache.pop("combined_projection", None)
            worth[frozenset(made)] = run.combined_projection().groupBy("calendar_month").sum("predicted_active_users").toPandas(
            ).set_index("calendar_month").iloc[:, 0]
    for change in changes:
        steps = []
        for order in itertools.permutations(changes):
            before = frozenset(order[: order.index(change)])
            steps.append(worth[before | {change}] - worth[before])
        expected = sum(steps) / len(steps)
        effect = found[found["change"] == change].set_index("calendar_month")["users_effect"]
        assert (abs(effect - expected.reindex(effect.index)) < 1e-3).all()
