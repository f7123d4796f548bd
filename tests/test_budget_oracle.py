"""Budget jobs against their reference SQL on the smallest scale and the odd-rows copy."""

from __future__ import annotations

import pytest

from conftest import compare_with_sql, data_dir, duck
from revcast.plans import budget, budget_sql

CASES = [
    (budget.snapshot_at_run_date, budget_sql.SNAPSHOT_AT_SQL),
    (budget.eligible_subscriptions, budget_sql.ELIGIBLE_SUBSCRIPTIONS_SQL),
    (budget.adjusted_expiry, budget_sql.ADJUSTED_EXPIRY_SQL),
    (budget.survival_observations, budget_sql.SURVIVAL_OBSERVATIONS_SQL),
    (budget.retention_curve_fit, budget_sql.RETENTION_CURVES_SQL),
    (budget.cohort_base_build, budget_sql.COHORT_PANEL_SQL),
    (budget.subscription_month_activity, budget_sql.SUBSCRIPTION_MONTH_ACTIVITY_SQL),
    (budget.cohort_projection, budget_sql.COHORT_PROJECTION_SQL),
    (budget.existing_cohort_outlook, budget_sql.EXISTING_COHORT_OUTLOOK_SQL),
    (budget.daily_fx_max, budget_sql.DAILY_FX_MAX_SQL),
    (budget.fx_daily_table, budget_sql.FX_DAILY_TABLE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    compare_with_sql(job(spark, folder), duck(folder), sql, f"{job.__name__}@{scale}")
