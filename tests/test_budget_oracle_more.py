"""Sign-up, acquisition, offer and refund jobs against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import compare_with_sql, data_dir, duck
from revcast.plans import budget, budget_sql
from revcast.sources import ingest

CASES = [
    (budget.signup_forecast, budget_sql.SIGNUP_FORECAST_SQL),
    (budget.traffic_signup_forecast, budget_sql.TRAFFIC_SIGNUP_FORECAST_SQL),
    (budget.add_uplift, budget_sql.ADD_UPLIFT_SQL),
    (ingest.assumptions_ingest, budget_sql.ASSUMPTIONS_TRAFFIC_SQL),
    (budget.current_plan_mix, budget_sql.CURRENT_PLAN_MIX_SQL),
    (budget.plan_signup_allocation, budget_sql.PLAN_SIGNUP_ALLOCATION_SQL),
    (budget.override_forecast, budget_sql.OVERRIDE_FORECAST_SQL),
    (budget.extend_new_cohorts, budget_sql.EXTEND_NEW_COHORTS_SQL),
    (budget.dedupe_ledger, budget_sql.DEDUPE_LEDGER_SQL),
    (budget.net_daily_payments, budget_sql.NET_DAILY_PAYMENTS_SQL),
    (budget.offer_counts, budget_sql.OFFER_COUNTS_SQL),
    (budget.attach_subscription, budget_sql.ATTACH_SUBSCRIPTION_SQL),
    (budget.offer_count_forecast, budget_sql.OFFER_COUNT_FORECAST_SQL),
    (budget.offer_revenue_forecast, budget_sql.OFFER_REVENUE_FORECAST_SQL),
    (budget.monthly_refunds, budget_sql.MONTHLY_REFUNDS_SQL),
    (budget.refund_forecast, budget_sql.REFUND_FORECAST_SQL),
    (budget.refund_outlook, budget_sql.REFUND_OUTLOOK_SQL),
    (budget.previous_period_users, budget_sql.PREVIOUS_PERIOD_USERS_SQL),
    (budget.trial_flags, budget_sql.TRIAL_FLAGS_SQL),
    (budget.churn_rate_report, budget_sql.CHURN_RATE_REPORT_SQL),
    (budget.forecast_summary, budget_sql.FORECAST_SUMMARY_SQL),
    (budget.arpu, budget_sql.ARPU_SQL),
    (budget.segment_slice, budget_sql.SEGMENT_SLICE_SQL),
    (budget.sample_segments, budget_sql.SAMPLE_SEGMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    compare_with_sql(job(spark, folder), duck(folder), sql, f"{job.__name__}@{scale}")


COMBINED = [
    (budget.combined_cohort_projection, budget_sql.COMBINED_COHORT_PROJECTION_SQL),
    (budget.acquisition_kpi, budget_sql.ACQUISITION_KPI_SQL),
    (budget.churn_kpi, budget_sql.CHURN_KPI_SQL),
    (budget.trial_conversion_kpi, budget_sql.TRIAL_CONVERSION_KPI_SQL),
    (budget.export_ready_outlook, budget_sql.EXPORT_READY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", COMBINED, ids=[c[0].__name__ for c in COMBINED])
def test_combined_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    compare_with_sql(job(spark, folder), duck(folder), sql, f"{job.__name__}@{scale}")
