"""Reference SQL of the flash jobs, for DuckDB over the input tables registered as views.

As in :mod:`revcast.plans.budget_sql`, each statement restates its job from
the definition (range joins instead of spread arrays, correlated lookups).
"""

from __future__ import annotations

from revcast.plans.budget_sql import _CURVE_SUBSCRIPTIONS, _CURVES, _FX, _PANEL, _SIGNUPS, _SURVIVAL

_FLASH_CADENCE = """CASE {col} WHEN 'No trial' THEN 1 WHEN 'day' THEN 1 WHEN 'week' THEN 1 WHEN '2 week' THEN 1
  WHEN 'month' THEN 1 WHEN 'Unclassified: 7 months' THEN 1 WHEN 'quarter' THEN 3 WHEN '6 month' THEN 6
  WHEN '7 month' THEN 7 WHEN 'year' THEN 12 WHEN '3 year' THEN 36 END"""

_COMPLETED = """
completed AS (
  SELECT *,
    CAST(12 * (2025 - year(CAST(start_date AT TIME ZONE 'UTC' AS DATE)))
         + (10 - month(CAST(start_date AT TIME ZONE 'UTC' AS DATE))) AS INTEGER) AS month_index,
    CASE WHEN CAST(subscription_trial_end_date AT TIME ZONE 'UTC' AS DATE) IS NULL
           OR CAST(subscription_trial_end_date AT TIME ZONE 'UTC' AS DATE) <= CAST("date" AT TIME ZONE 'UTC' AS DATE)
           OR trial_cadence = 'No trial'
         THEN 'tenured' ELSE 'trialist' END AS flash_tenure
  FROM transaction_log WHERE transaction_status = 'completed'
)"""

_GROUP = ("term_name, term_id, currency, term_cadence, geo, customer_type, package_type, is_trialist, flash_tenure, "
          "trial_price, term_price, tax_type, month_index, trial_cadence")
_GROUP_COLS = [c.strip() for c in _GROUP.split(",")] + ["summed_local_price"]
_G_MATCH = " AND ".join(f"p.{k} IS NOT DISTINCT FROM m.{k}" for k in _GROUP_COLS)

_SPEND = f"""
spend AS (
  SELECT piano_uid, {_GROUP}, year_month, CAST(sum(local_price) AS DECIMAL(28, 2)) AS summed_local_price
  FROM completed GROUP BY ALL
),
payers AS (
  SELECT {_GROUP}, year_month, summed_local_price, count(*) AS user_count FROM spend GROUP BY ALL
)"""

_SCHEDULE = f"""
keyed AS (
  SELECT p.*, CAST(CASE WHEN flash_tenure = 'trialist' THEN {_FLASH_CADENCE.format(col='trial_cadence')}
                        ELSE {_FLASH_CADENCE.format(col='term_cadence')} END AS INTEGER) AS c
  FROM payers p
),
paid AS (SELECT * FROM keyed WHERE c IS NOT NULL AND summed_local_price >= 0),
spans AS (
  SELECT {_GROUP}, summed_local_price, c, min(year_month) AS lo, max(year_month) AS hi FROM paid GROUP BY ALL
),
spread_months AS (
  SELECT s.*, CAST(g.t AS DATE) AS year_month
  FROM spans s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi + to_months(s.c - 1), INTERVAL 1 MONTH)) AS t) g
),
spread AS (
  SELECT m.*, (SELECT coalesce(sum(p.user_count), 0) FROM paid p WHERE {_G_MATCH}
               AND p.year_month <= m.year_month AND p.year_month > m.year_month - to_months(m.c)) AS user_base
  FROM spread_months m
),
schedule_rows AS (
  SELECT {_GROUP}, summed_local_price, c AS relevant_cadence_months, year_month, CAST(user_base AS BIGINT) AS user_base,
    CAST(user_base AS DOUBLE) * CAST(summed_local_price AS DOUBLE) / c AS amortised_revenue
  FROM spread
  UNION ALL
  SELECT {_GROUP}, summed_local_price, c, year_month, CAST(user_count AS BIGINT),
    CAST(user_count AS DOUBLE) * CAST(summed_local_price AS DOUBLE)
  FROM keyed WHERE c IS NOT NULL AND summed_local_price < 0
),
schedule AS (
  SELECT r.*, r.amortised_revenue * fx.GBP_Conversion AS gbp_amortised_revenue
  FROM schedule_rows r LEFT JOIN fx_grid fx ON fx.Currency_Code = r.currency AND fx."Date" = r.year_month
)"""

COMPLETED_LEDGER_SQL = f"""
WITH {_COMPLETED}
SELECT piano_uid, subscription_id, term_id, tax_type, local_price, currency, "date", year_month, month_index
FROM completed
"""

LEDGER_TENURE_SQL = """
SELECT subscription_id, "date", trial_cadence, subscription_trial_end_date,
  CASE WHEN te IS NULL OR te <= d OR trial_cadence = 'No trial' THEN 'tenured' ELSE 'trialist' END AS flash_tenure,
  CASE WHEN te IS NOT NULL AND d < te THEN 'trialist' ELSE 'non_trialist' END AS offer_tenure
FROM (SELECT *, CAST(subscription_trial_end_date AT TIME ZONE 'UTC' AS DATE) AS te,
        CAST("date" AT TIME ZONE 'UTC' AS DATE) AS d FROM transaction_log)
"""

USER_MONTH_SPEND_SQL = f"""
WITH {_COMPLETED}, {_SPEND}
SELECT * FROM spend
"""

PAYERS_BY_PRICE_SQL = f"""
WITH {_COMPLETED}, {_SPEND}
SELECT * FROM payers
"""

TOP_REFUND_AMOUNTS_SQL = f"""
WITH {_COMPLETED}, {_SPEND},
top AS (SELECT DISTINCT summed_local_price FROM spend WHERE summed_local_price <= 0
        ORDER BY summed_local_price DESC LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY summed_local_price DESC) AS INTEGER) AS rank, summed_local_price FROM top
"""

RECOGNISED_REVENUE_SCHEDULE_SQL = f"""
WITH {_FX}, {_COMPLETED}, {_SPEND}, {_SCHEDULE}
SELECT * FROM schedule
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH {_FX}, {_COMPLETED}, {_SPEND}, {_SCHEDULE},
pos AS (SELECT * FROM schedule WHERE summed_local_price >= 0),
rec AS (
  SELECT term_id,
    sum(CAST(user_base AS DOUBLE) * CAST(summed_local_price AS DOUBLE) / relevant_cadence_months) AS base_value,
    sum(amortised_revenue) AS recognised
  FROM pos GROUP BY term_id
),
groups AS (SELECT DISTINCT {_GROUP}, summed_local_price FROM pos),
paid_rows AS (
  SELECT p.* FROM payers p WHERE p.summed_local_price >= 0
    AND EXISTS (SELECT 1 FROM groups m WHERE {_G_MATCH})
),
paid_totals AS (
  SELECT term_id, sum(CAST(summed_local_price AS DOUBLE) * user_count) AS paid FROM paid_rows GROUP BY term_id
)
SELECT r.term_id, coalesce(p.paid, 0.0) AS paid, r.base_value, r.recognised,
  abs(coalesce(p.paid, 0.0) - r.recognised) <= 1e-8 + 1e-5 * abs(r.recognised)
  AND abs(r.base_value - r.recognised) <= 1e-8 + 1e-5 * abs(r.recognised) AS balanced
FROM rec r LEFT JOIN paid_totals p ON p.term_id IS NOT DISTINCT FROM r.term_id
"""

_DUE = """
due AS (
  SELECT subscription_id, piano_uid, piano_status, term_id, geo, package_type, customer_type, term_cadence,
    term_price, trial_price, trial_duration, next_billing_date, last_billing_date, month_index, is_trialist, term_type
  FROM subscription_details
  WHERE (CAST(date_trunc('month', next_billing_date) AS DATE) = DATE '2025-10-01'
         OR last_billing_date = DATE '2025-10-20')
    AND package_type <> 'App Subscription'
),
due_counts AS (
  SELECT geo, next_billing_date, month_index, customer_type, package_type, trial_price, trial_duration, term_price,
    term_cadence, count(piano_uid) AS user_count
  FROM due GROUP BY ALL
)"""

RENEWALS_DUE_SQL = f"""
WITH {_DUE}
SELECT * EXCLUDE (term_type) FROM due
"""

RENEWAL_COUNTS_SQL = f"""
WITH {_DUE}
SELECT * FROM due_counts
"""

_RENEWALS = """
renewals AS (
  SELECT d.*, c.piecewise_retention_rate,
    coalesce(d.user_count * c.piecewise_retention_rate, CAST(d.user_count AS DOUBLE)) AS renewed_subs
  FROM due_counts d LEFT JOIN curves c
    ON c.package_type = d.package_type AND c.term_cadence = d.term_cadence AND c.month_index = d.month_index
   AND c.trial_duration_months = (CASE d.trial_duration WHEN 'No trial' THEN 0 WHEN 'week' THEN 0
                                    WHEN 'month' THEN 1 WHEN '6 month' THEN 6 END)
)"""

RENEWAL_OUTLOOK_SQL = f"""
WITH {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}, {_CURVES}, {_DUE}, {_RENEWALS}
SELECT * FROM renewals
"""

CUSTOMER_CLASS_SQL = """
SELECT subscription_id, package_type, customer_type, customer_class,
  coalesce(customer_class = customer_type, false) AS agrees
FROM (
  SELECT *, CASE WHEN lower(package_type) LIKE '%subscriber%' OR lower(package_type) LIKE '%subscription%'
                   THEN 'Subscription'
                 WHEN lower(package_type) LIKE '%donation%' THEN 'Donation'
                 WHEN lower(package_type) LIKE '%other%' THEN 'Test'
                 ELSE 'Other' END AS customer_class
  FROM subscription_details
)
"""

_SPREAD = """
daily AS (
  SELECT package_type, term_cadence, geo, term_price, trial_price, trial_duration,
    CASE WHEN lower(package_type) LIKE '%subscriber%' OR lower(package_type) LIKE '%subscription%' THEN 'Subscription'
         WHEN lower(package_type) LIKE '%donation%' THEN 'Donation'
         WHEN lower(package_type) LIKE '%other%' THEN 'Test' ELSE 'Other' END AS customer_type,
    CAST(g.d AS DATE) AS due_date,
    CAST(new_users AS DOUBLE) / day(last_day(signup_cohort)) AS due_users
  FROM signups, LATERAL (SELECT unnest(generate_series(signup_cohort, last_day(signup_cohort), INTERVAL 1 DAY)) AS d) g
)"""

DAILY_ACQUISITION_SPREAD_SQL = f"""
WITH RECURSIVE {_CURVE_SUBSCRIPTIONS}, {_PANEL}, {_SIGNUPS}, {_SPREAD}
SELECT * FROM daily
"""

UPCOMING_TRANSACTIONS_SQL = f"""
WITH RECURSIVE {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}, {_CURVES}, {_PANEL}, {_SIGNUPS}, {_SPREAD}, {_DUE}, {_RENEWALS}
SELECT 'renewal' AS source, next_billing_date AS due_date, geo, customer_type, package_type, term_cadence, term_price,
  trial_price, trial_duration, CAST(month_index AS INTEGER) AS month_index, renewed_subs AS due_users
FROM renewals
UNION ALL
SELECT 'acquisition', due_date, geo, customer_type, package_type, term_cadence, term_price, trial_price,
  trial_duration, 0, due_users
FROM daily
"""

RUN_RATE_SQL = """
WITH latest AS (SELECT max(CAST("date" AT TIME ZONE 'UTC' AS DATE)) AS d FROM transaction_log),
rows AS (
  SELECT DISTINCT * FROM transaction_log WHERE transaction_status = 'completed'
),
month_rows AS (
  SELECT r.*, latest.d AS latest FROM rows r, latest
  WHERE date_trunc('month', CAST(r."date" AT TIME ZONE 'UTC' AS DATE)) = date_trunc('month', latest.d)
),
counts AS (
  SELECT geo, any_value(latest) AS latest,
    count(*) FILTER (WHERE tax_type = 'payment'
      AND date_trunc('month', CAST(start_date AT TIME ZONE 'UTC' AS DATE)) = date_trunc('month', latest)) AS new,
    count(*) FILTER (WHERE tax_type = 'refund') AS refunds,
    count(*) FILTER (WHERE tax_type = 'payment' AND package_type = 'Single Donation') AS single_donations
  FROM month_rows GROUP BY geo
),
long AS (
  SELECT geo, latest, 'new' AS measure, new AS so_far FROM counts
  UNION ALL SELECT geo, latest, 'refunds', refunds FROM counts
  UNION ALL SELECT geo, latest, 'single_donations', single_donations FROM counts
)
SELECT geo, measure, CAST(so_far AS BIGINT) AS so_far,
  CAST(so_far AS DOUBLE) / day(latest) * (day(last_day(latest)) - day(latest)) AS remainder
FROM long
"""

# ---------------------------------------------------------------------------
# Renewals from survival ratios of geo, cadence and term-type curves
# ---------------------------------------------------------------------------

_RATIO_KEYS = ("geo", "term_cadence", "term_type")
_RK = ", ".join(_RATIO_KEYS)
_RK_MATCH = " AND ".join(f"o.{k} IS NOT DISTINCT FROM m.{k}" for k in _RATIO_KEYS)

_RATIO_CURVES = f"""
ratio_obs AS (
  SELECT {_RK},
    CAST(greatest(0, 12 * (year(e2) - year(sd)) + month(e2) - month(sd)) AS INTEGER) AS duration,
    CASE WHEN ed < DATE '2025-10-17' THEN 1 ELSE 0 END AS churned
  FROM (SELECT *, CASE WHEN ed IS NULL OR ed > DATE '2025-10-17' THEN DATE '2025-10-17' ELSE ed END AS e2
        FROM (SELECT {_RK}, CAST(start_date AT TIME ZONE 'UTC' AS DATE) AS sd,
                CAST(fixed_expiry_date AT TIME ZONE 'UTC' AS DATE) AS ed FROM curve_subs))
),
ratio_len AS (SELECT {_RK}, max(duration) AS last FROM ratio_obs GROUP BY ALL),
ratio_months AS (
  SELECT c.*, CAST(g.u AS INTEGER) AS month_index
  FROM ratio_len c, LATERAL (SELECT unnest(range(0, c.last + 25)) AS u) g
),
ratio_risk AS (
  SELECT m.*,
    (SELECT count(*) FROM ratio_obs o WHERE {_RK_MATCH} AND o.duration >= m.month_index) AS n,
    (SELECT count(*) FROM ratio_obs o WHERE {_RK_MATCH} AND o.duration = m.month_index AND o.churned = 1) AS d
  FROM ratio_months m
),
ratio_curves AS (
  SELECT *, product(CASE WHEN d > 0 THEN CAST(1 AS DOUBLE) - CAST(d AS DOUBLE) / n ELSE CAST(1 AS DOUBLE) END)
      OVER (PARTITION BY {_RK} ORDER BY month_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM ratio_risk
)"""

EXPECTED_RENEWALS_BY_RATIO_SQL = f"""
WITH {_CURVE_SUBSCRIPTIONS}, {_RATIO_CURVES}, {_DUE},
due_by_month AS (
  SELECT {_RK}, month_index, CAST(date_trunc('month', next_billing_date) AS DATE) AS billing_month,
    count(*) AS user_count
  FROM due GROUP BY ALL
)
SELECT u.geo, u.term_cadence, u.term_type, u.month_index, u.billing_month, u.user_count,
  CASE WHEN now.s IS NULL OR nxt.s IS NULL OR now.s = 0 THEN NULL
       ELSE round_even(u.user_count * (nxt.s / now.s), 2) END AS expected_renewals
FROM due_by_month u
LEFT JOIN ratio_curves now ON now.geo IS NOT DISTINCT FROM u.geo AND now.term_cadence IS NOT DISTINCT FROM u.term_cadence
  AND now.term_type IS NOT DISTINCT FROM u.term_type AND now.month_index = u.month_index
LEFT JOIN ratio_curves nxt ON nxt.geo IS NOT DISTINCT FROM u.geo AND nxt.term_cadence IS NOT DISTINCT FROM u.term_cadence
  AND nxt.term_type IS NOT DISTINCT FROM u.term_type AND nxt.month_index = u.month_index + 1
"""
