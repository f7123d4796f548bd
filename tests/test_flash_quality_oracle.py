"""Flash, data-quality, ingestion and stream jobs against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import compare_with_sql, data_dir, duck
from revcast.plans import flash, flash_sql, quality, quality_sql
from revcast.sources import ingest
from revcast.streaming import ledger_stream, snapshot_stream

CASES = [
    (flash.completed_ledger, flash_sql.COMPLETED_LEDGER_SQL),
    (flash.ledger_tenure, flash_sql.LEDGER_TENURE_SQL),
    (flash.user_month_spend, flash_sql.USER_MONTH_SPEND_SQL),
    (flash.payers_by_price, flash_sql.PAYERS_BY_PRICE_SQL),
    (flash.top_refund_amounts, flash_sql.TOP_REFUND_AMOUNTS_SQL),
    (flash.recognised_revenue_schedule, flash_sql.RECOGNISED_REVENUE_SCHEDULE_SQL),
    (flash.revenue_reconciliation, flash_sql.REVENUE_RECONCILIATION_SQL),
    (flash.renewals_due, flash_sql.RENEWALS_DUE_SQL),
    (flash.renewal_counts, flash_sql.RENEWAL_COUNTS_SQL),
    (flash.renewal_outlook, flash_sql.RENEWAL_OUTLOOK_SQL),
    (flash.customer_class, flash_sql.CUSTOMER_CLASS_SQL),
    (flash.daily_acquisition_spread, flash_sql.DAILY_ACQUISITION_SPREAD_SQL),
    (flash.upcoming_transactions, flash_sql.UPCOMING_TRANSACTIONS_SQL),
    (flash.run_rate, flash_sql.RUN_RATE_SQL),
    (flash.expected_renewals_by_ratio, flash_sql.EXPECTED_RENEWALS_BY_RATIO_SQL),
    (quality.null_profile, quality_sql.NULL_PROFILE_SQL),
    (quality.unmapped_cadences, quality_sql.UNMAPPED_CADENCES_SQL),
    (quality.duplicate_keys, quality_sql.DUPLICATE_KEYS_SQL),
    (quality.ledger_health, quality_sql.LEDGER_HEALTH_SQL),
    (quality.payment_failure_loss_rate, quality_sql.PAYMENT_FAILURE_LOSS_RATE_SQL),
    (snapshot_stream.snapshot_status_transitions, quality_sql.SNAPSHOT_STATUS_TRANSITIONS_SQL),
    (ledger_stream.ledger_stream_monthly_spend, quality_sql.LEDGER_STREAM_MONTHLY_SPEND_SQL),
    (ingest.snapshot_ingest, quality_sql.SNAPSHOT_INGEST_SQL),
    (ingest.ledger_ingest, quality_sql.LEDGER_INGEST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    compare_with_sql(job(spark, folder), duck(folder), sql, f"{job.__name__}@{scale}")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_monthly_payers_within_two_percent(spark, scale):
    folder = data_dir(scale)
    got = {(r["year_month"], r["geo"]): r["payers"] for r in quality.approx_monthly_payers(spark, folder).collect()}
    exact = duck(folder).execute(quality_sql.APPROX_MONTHLY_PAYERS_EXACT_SQL).fetchall()
    assert len(got) == len(exact)
    for month, geo, n in exact:
        assert abs(got[(month, geo)] - n) <= max(0.02 * n, 0), (month, geo, got[(month, geo)], n)
