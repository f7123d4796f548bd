"""Reference SQL of the revenue movements and product flags, for DuckDB over the input tables registered as views."""

from __future__ import annotations

from revcast.plans.budget_sql import _FX
from revcast.plans.flash_sql import _COMPLETED, _FLASH_CADENCE, _SCHEDULE, _SPEND

PRODUCT_FLAGS_SQL = """
SELECT DISTINCT term_type, package_type, customer_type, currency,
  coalesce(term_type IN ('Recurring Donations', 'Single Donation', 'Donation Recurring', 'Donation Single'), false)
    AS is_donation,
  coalesce(term_type IN ('Current Annual', 'Current Monthly', 'No Category', 'Student', 'Legacy Monthly',
                         'Legacy Annual', 'COP', 'Ad Free Monthly'), false) AS is_subscriber
FROM transaction_log WHERE transaction_status = 'completed'
"""

DEFERRED_REVENUE_BALANCE_SQL = f"""
WITH {_FX}, {_COMPLETED}, {_SPEND}, {_SCHEDULE},
spine AS (
  SELECT currency, CAST(unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH)) AS DATE) AS year_month
  FROM schedule GROUP BY currency
),
amounts AS (
  SELECT s.currency, s.year_month,
    (SELECT coalesce(sum(k.summed_local_price * k.user_count), 0) FROM keyed k
     WHERE k.c IS NOT NULL AND k.currency IS NOT DISTINCT FROM s.currency AND k.year_month = s.year_month) AS billed,
    (SELECT coalesce(sum(r.amortised_revenue), 0) FROM schedule r
     WHERE r.currency IS NOT DISTINCT FROM s.currency AND r.year_month = s.year_month) AS recognised
  FROM spine s
),
balance AS (
  SELECT *, sum(billed - recognised) OVER (PARTITION BY currency ORDER BY year_month) AS closing FROM amounts
)
SELECT currency, year_month,
  round(coalesce(lag(closing) OVER (PARTITION BY currency ORDER BY year_month), 0), 4) AS opening,
  round(billed, 4) AS billed, round(recognised, 4) AS recognised, round(closing, 4) AS closing
FROM balance
"""

RECURRING_REVENUE_BRIDGE_SQL = f"""
WITH {_COMPLETED},
payments AS (
  SELECT DISTINCT * FROM completed
  WHERE tax_type = 'payment' AND local_price > 0 AND package_type IS DISTINCT FROM 'Single Donation'
    AND year_month <= DATE '2025-09-01'
),
covered AS (
  SELECT *, CASE WHEN flash_tenure = 'trialist' THEN {_FLASH_CADENCE.format(col='trial_cadence')}
                 ELSE {_FLASH_CADENCE.format(col='term_cadence')} END AS c
  FROM payments
),
months AS (
  SELECT currency, CAST(unnest(generate_series(min(year_month), DATE '2025-09-01', INTERVAL 1 MONTH)) AS DATE) AS t
  FROM covered WHERE c IS NOT NULL GROUP BY currency
),
users AS (SELECT piano_uid, currency, min(year_month) AS since FROM covered WHERE c IS NOT NULL GROUP BY ALL),
revenue AS (
  SELECT m.t, p.piano_uid, p.currency, sum(CAST(p.local_price AS DOUBLE) / p.c) AS v
  FROM months m JOIN covered p ON p.currency IS NOT DISTINCT FROM m.currency
    AND p.year_month <= m.t AND p.year_month > m.t - to_months(CAST(p.c AS INTEGER))
  GROUP BY ALL
),
changes AS (
  SELECT u.currency, m.t, coalesce(before.v, 0) AS before, coalesce(now.v, 0) AS now, u.since = m.t AS first
  FROM users u JOIN months m ON m.currency IS NOT DISTINCT FROM u.currency
  LEFT JOIN revenue now ON now.t = m.t AND now.piano_uid IS NOT DISTINCT FROM u.piano_uid
    AND now.currency IS NOT DISTINCT FROM u.currency
  LEFT JOIN revenue before ON before.t = m.t - INTERVAL 1 MONTH AND before.piano_uid IS NOT DISTINCT FROM u.piano_uid
    AND before.currency IS NOT DISTINCT FROM u.currency
)
SELECT currency, t AS calendar_month, round(sum(before), 4) AS opening,
  round(coalesce(sum(now) FILTER (before = 0 AND first), 0), 4) AS new_revenue,
  round(coalesce(sum(now) FILTER (before = 0 AND NOT first), 0), 4) AS returned,
  round(coalesce(sum(now - before) FILTER (before > 0 AND now > before), 0), 4) AS expansion,
  round(coalesce(sum(now - before) FILTER (before > 0 AND now > 0 AND now < before), 0), 4) AS contraction,
  round(coalesce(-sum(before) FILTER (now = 0), 0), 4) AS lost,
  round(sum(now), 4) AS closing
FROM changes GROUP BY currency, t
"""

REALISED_COHORT_VALUE_SQL = f"""
WITH {_FX},
entries AS (
  SELECT min(piano_uid) AS piano_uid, currency, tax_type, local_price, CAST("date" AT TIME ZONE 'UTC' AS DATE) AS day
  FROM transaction_log WHERE transaction_status = 'completed'
  GROUP BY subscription_id, currency, tax_type, "date", local_price
),
firsts AS (
  SELECT piano_uid, CAST(date_trunc('month', min(day)) AS DATE) AS cohort_month FROM entries
  WHERE tax_type = 'payment' AND local_price > 0 GROUP BY piano_uid
),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM firsts GROUP BY cohort_month),
ages AS (
  SELECT cohort_month, cohort_users,
    CAST(unnest(generate_series(cohort_month, DATE '2025-10-01', INTERVAL 1 MONTH)) AS DATE) AS calendar_month
  FROM sizes
),
made AS (
  SELECT f.cohort_month, CAST(date_trunc('month', e.day) AS DATE) AS calendar_month, e.piano_uid,
    e.tax_type = 'payment' AND e.local_price > 0 AS pays, CAST(e.local_price AS DOUBLE) * x.GBP_Conversion AS gbp
  FROM entries e JOIN firsts f USING (piano_uid) LEFT JOIN fx_grid x ON x.Currency_Code = e.currency AND x."Date" = e.day
),
summed AS (
  SELECT a.cohort_month, a.calendar_month, a.cohort_users,
    count(DISTINCT CASE WHEN m.pays THEN m.piano_uid END) AS paying_users, coalesce(sum(m.gbp), 0) AS gbp
  FROM ages a LEFT JOIN made m USING (cohort_month, calendar_month) GROUP BY ALL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, calendar_month) AS INTEGER) AS age, cohort_users, paying_users,
  round(round(gbp, 9), 4) AS net_gbp,
  round(round(sum(gbp) OVER (PARTITION BY cohort_month ORDER BY calendar_month) / cohort_users, 9), 4) AS cumulative_gbp_per_user
FROM summed
"""
