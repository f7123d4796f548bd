"""Reference SQL of the data-quality, ingestion and stream jobs, for DuckDB over the input tables."""

from __future__ import annotations

from revcast.sources.schemas import SUBSCRIPTION_SNAPSHOTS

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT run_date, '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(*) AS BIGINT) AS rows FROM subscription_snapshots GROUP BY run_date"
    for c in SUBSCRIPTION_SNAPSHOTS.fieldNames()
)

UNMAPPED_CADENCES_SQL = """
SELECT relevant_cadence, count(*) AS rows
FROM (
  SELECT CASE WHEN NOT (CAST(subscription_trial_end_date AT TIME ZONE 'UTC' AS DATE) IS NULL
                        OR CAST(subscription_trial_end_date AT TIME ZONE 'UTC' AS DATE)
                           <= CAST("date" AT TIME ZONE 'UTC' AS DATE)
                        OR coalesce(trial_cadence = 'No trial', false))
              THEN trial_cadence ELSE term_cadence END AS relevant_cadence
  FROM transaction_log WHERE transaction_status = 'completed'
)
WHERE relevant_cadence IS NULL OR relevant_cadence NOT IN ('No trial', 'day', 'week', '2 week', 'month', 'quarter',
  '6 month', '7 month', 'Unclassified: 7 months', 'year', '3 year')
GROUP BY relevant_cadence
"""

DUPLICATE_KEYS_SQL = """
SELECT run_date, subscription_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM subscription_snapshots GROUP BY ALL)
GROUP BY run_date, subscription_id HAVING sum(n) > 1
"""

LEDGER_HEALTH_SQL = """
SELECT max(CAST("date" AT TIME ZONE 'UTC' AS DATE)) AS max_date,
  list_sort(list(DISTINCT currency) FILTER (WHERE currency IS NOT NULL)) AS currencies,
  list_sort(list(DISTINCT term_cadence) FILTER (WHERE term_cadence IS NOT NULL)) AS cadences,
  list_sort(list(DISTINCT currency) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('GBP', 'EUR', 'USD')))
    AS unexpected_currencies,
  coalesce(max(CAST("date" AT TIME ZONE 'UTC' AS DATE)) >= DATE '2025-10-19', false) AS fresh
FROM transaction_log WHERE transaction_status = 'completed'
"""

_PAIRS = """
pairs AS (SELECT * FROM (VALUES (DATE '2025-08-17', DATE '2025-09-17'), (DATE '2025-09-17', DATE '2025-10-17')) p(e, l)),
snap AS (
  SELECT DISTINCT run_date, subscription_id, geo, lower(trim(piano_status)) AS st,
    subscription_grace_period_start_date AS grace
  FROM subscription_snapshots
)"""

PAYMENT_FAILURE_LOSS_RATE_SQL = f"""
WITH {_PAIRS},
risk AS (
  SELECT p.e, p.l, s.* FROM pairs p JOIN snap s ON s.run_date = p.e
  WHERE s.st = 'payment failure' OR (s.st = 'active' AND s.grace IS NOT NULL)
),
judged AS (
  SELECT r.run_date, r.geo, coalesce(later.st = 'active', false) AS kept
  FROM risk r LEFT JOIN snap later ON later.run_date = r.l AND later.subscription_id = r.subscription_id
)
SELECT run_date, geo, CAST(count(*) AS BIGINT) AS at_risk, CAST(count(*) FILTER (WHERE NOT kept) AS BIGINT) AS lost,
  CAST(count(*) FILTER (WHERE NOT kept) AS DOUBLE) / count(*) AS loss_rate
FROM judged GROUP BY run_date, geo
"""

SNAPSHOT_STATUS_TRANSITIONS_SQL = f"""
WITH {_PAIRS},
b AS (SELECT p.e, s.subscription_id, s.st FROM pairs p JOIN snap s ON s.run_date = p.e),
a AS (SELECT p.e, s.subscription_id, s.st FROM pairs p JOIN snap s ON s.run_date = p.l),
j AS (
  SELECT coalesce(b.e, a.e) AS run_date,
    CASE WHEN b.subscription_id IS NULL THEN 'absent' ELSE b.st END AS from_status,
    CASE WHEN a.subscription_id IS NULL THEN 'absent' ELSE a.st END AS to_status
  FROM b FULL JOIN a ON b.e = a.e AND b.subscription_id = a.subscription_id
)
SELECT run_date, from_status, to_status, CAST(count(*) AS BIGINT) AS subscriptions FROM j GROUP BY ALL
"""

LEDGER_STREAM_MONTHLY_SPEND_SQL = """
SELECT year_month, currency,
  CAST(sum(local_price) FILTER (WHERE tax_type = 'payment') AS DECIMAL(28, 2)) AS payments,
  CAST(sum(local_price) FILTER (WHERE tax_type = 'refund') AS DECIMAL(28, 2)) AS refunds,
  CAST(count(*) AS BIGINT) AS entries,
  CAST(count(DISTINCT piano_uid) FILTER (WHERE tax_type = 'payment') AS BIGINT) AS payers
FROM (SELECT DISTINCT * FROM transaction_log WHERE transaction_status = 'completed')
GROUP BY year_month, currency
"""

SNAPSHOT_INGEST_SQL = "SELECT DISTINCT * FROM subscription_snapshots"

LEDGER_INGEST_SQL = "SELECT DISTINCT * FROM transaction_log"

APPROX_MONTHLY_PAYERS_EXACT_SQL = """
SELECT year_month, geo, CAST(count(DISTINCT piano_uid) AS BIGINT) AS payers
FROM transaction_log WHERE transaction_status = 'completed' AND tax_type = 'payment'
GROUP BY year_month, geo
"""
