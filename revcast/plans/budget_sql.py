"""Reference SQL of the budget jobs, for DuckDB over the input tables registered as views.

Each statement restates a job from its definition in the most direct way
(range joins, correlated counts, recursive CTEs) rather than the way the
Spark job computes it at scale, so that the tests compare two independent
formulations. Timestamps are read as UTC dates.
"""

from __future__ import annotations

# Distinct run-date snapshot rows, eligible for curves, with the adjusted expiry.
_CURVE_SUBSCRIPTIONS = """
run_subs AS (
  SELECT DISTINCT * FROM subscription_snapshots WHERE run_date = DATE '2025-10-17'
),
graded AS (
  SELECT *,
    coalesce(
      lower(piano_status) = 'payment failure'
      OR (lower(piano_status) = 'active' AND subscription_grace_period_start_date IS NOT NULL
          AND (CAST('0x' || substr(md5(subscription_id), 1, 8) AS UBIGINT) % 100) < 80),
      false) AS shifted
  FROM run_subs
),
expiry AS (
  SELECT *,
    CASE WHEN shifted THEN user_access_expiration_date - INTERVAL 28 DAY
         ELSE user_access_expiration_date END AS fixed_expiry_date
  FROM graded
),
curve_subs AS (
  SELECT * FROM expiry
  WHERE customer_type NOT IN ('Test', 'Membership')
    AND lower(package_type) NOT LIKE '%app%'
    AND start_date IS NOT NULL
)"""

_SURVIVAL = """
surv_dates AS (
  SELECT subscription_id, package_type, coalesce(trial_duration_months, 0) AS trial_duration_months,
         term_cadence,
         CAST(start_date AT TIME ZONE 'UTC' AS DATE) AS sd,
         CAST(fixed_expiry_date AT TIME ZONE 'UTC' AS DATE) AS ed
  FROM curve_subs
),
obs AS (
  SELECT subscription_id, package_type, trial_duration_months, term_cadence,
    CAST(greatest(0, 12 * (year(e2) - year(sd)) + month(e2) - month(sd)) AS INTEGER) AS duration,
    CASE WHEN ed < DATE '2025-10-17' THEN 1 ELSE 0 END AS churned
  FROM (SELECT *, CASE WHEN ed IS NULL OR ed > DATE '2025-10-17' THEN DATE '2025-10-17' ELSE ed END AS e2
        FROM surv_dates)
)"""

# Product-limit estimate from its definition: n(u) and d(u) counted directly for every month u.
_CURVES = """
curve_len AS (
  SELECT package_type, trial_duration_months, term_cadence, max(duration) AS last
  FROM obs GROUP BY ALL
),
months AS (
  SELECT c.package_type, c.trial_duration_months, c.term_cadence, CAST(g.u AS INTEGER) AS month_index
  FROM curve_len c, LATERAL (SELECT unnest(range(0, c.last + 25)) AS u) g
),
risk AS (
  SELECT m.package_type, m.trial_duration_months, m.term_cadence, m.month_index,
    (SELECT count(*) FROM obs o WHERE o.package_type = m.package_type
       AND o.trial_duration_months = m.trial_duration_months AND o.term_cadence = m.term_cadence
       AND o.duration >= m.month_index) AS n,
    (SELECT count(*) FROM obs o WHERE o.package_type = m.package_type
       AND o.trial_duration_months = m.trial_duration_months AND o.term_cadence = m.term_cadence
       AND o.duration = m.month_index AND o.churned = 1) AS d
  FROM months m
),
surv AS (
  SELECT *, product(CASE WHEN d > 0 THEN CAST(1 AS DOUBLE) - CAST(d AS DOUBLE) / n ELSE CAST(1 AS DOUBLE) END)
      OVER (PARTITION BY package_type, trial_duration_months, term_cadence ORDER BY month_index
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS retention_curve_rate
  FROM risk
),
curves AS (
  SELECT package_type, trial_duration_months, term_cadence, month_index, retention_curve_rate,
    CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE retention_curve_rate / prev END AS piecewise_retention_rate
  FROM (SELECT *, lag(retention_curve_rate) OVER (PARTITION BY package_type, trial_duration_months, term_cadence
                                                   ORDER BY month_index) AS prev FROM surv)
)"""

# Cohort panel from its definition: every base subscription joined to every month of its life.
_PANEL = """
base_subs AS (
  SELECT package_type, coalesce(trial_duration_months, 0) AS trial_duration_months, term_cadence,
    coalesce(trial_price_value, CAST(0 AS DECIMAL(18,2))) AS trial_price_value, trial_price, term_price,
    term_price_value, payment_currency, geo, signup_cohort, trial_duration,
    CAST(date_trunc('month', CAST(start_date AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS start_month,
    CAST(date_trunc('month', CAST(fixed_expiry_date AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS exit_month
  FROM curve_subs
  WHERE is_blacklisted IS NOT DISTINCT FROM false AND signup_cohort <= DATE '2025-09-01'
),
sub_months AS (
  SELECT b.*, CAST(g.m AS DATE) AS calendar_month
  FROM base_subs b, LATERAL (SELECT unnest(generate_series(b.start_month, DATE '2027-12-01', INTERVAL 1 MONTH)) AS m) g
),
panel_raw AS (
  SELECT package_type, trial_duration_months, term_cadence, trial_price_value, trial_price, term_price,
    term_price_value, payment_currency, geo, signup_cohort, trial_duration, calendar_month,
    CAST(sum(CASE WHEN signup_cohort <= calendar_month AND exit_month IS NOT NULL AND calendar_month < exit_month
                  THEN 1 ELSE 0 END) AS BIGINT) AS active_users,
    count(*) AS month_rows
  FROM sub_months GROUP BY ALL
),
panel AS (
  SELECT package_type, trial_duration_months, term_cadence, trial_price_value, trial_price, term_price,
    term_price_value, payment_currency, geo, signup_cohort, trial_duration, calendar_month,
    CAST(12 * (year(calendar_month) - year(signup_cohort)) + month(calendar_month) - month(signup_cohort) AS INTEGER)
      AS month_index,
    CASE WHEN calendar_month >= DATE '2025-11-01' THEN CAST(0 AS BIGINT) ELSE active_users END AS active_users,
    CAST(max(month_rows) OVER (PARTITION BY package_type, trial_duration_months, term_cadence, trial_price_value,
      trial_price, term_price, term_price_value, payment_currency, geo, signup_cohort, trial_duration) AS BIGINT)
      AS total_cohort_users
  FROM panel_raw
)"""

_COHORT = ("package_type, trial_duration_months, term_cadence, trial_price_value, trial_price, term_price, "
           "term_price_value, payment_currency, geo, signup_cohort, trial_duration")

_COHORT_MATCH = " AND ".join(
    f"p.{k} IS NOT DISTINCT FROM q.{k}" for k in [c.strip() for c in _COHORT.split(",")]
)

_COHORT_P = ", ".join(f"p.{c.strip()}" for c in _COHORT.split(","))


def _projection(source: str, rated: str, proj: str) -> str:
    """Projection of the cohort rows in ``source`` by its recursion, one month at a time."""
    return f"""
{rated} AS (
  SELECT p.*, coalesce(c.piecewise_retention_rate, 1.0) AS piecewise_retention_rate,
    row_number() OVER (PARTITION BY {_COHORT_P} ORDER BY p.calendar_month) AS rn
  FROM {source} p LEFT JOIN curves c
    ON c.package_type = p.package_type AND c.trial_duration_months = p.trial_duration_months
   AND c.term_cadence = p.term_cadence AND c.month_index = p.month_index
),
{proj}(package_type, trial_duration_months, term_cadence, trial_price_value, trial_price, term_price,
     term_price_value, payment_currency, geo, signup_cohort, trial_duration, calendar_month, month_index,
     active_users, piecewise_retention_rate, rn, predicted_active_users) AS (
  SELECT {_COHORT}, calendar_month, month_index, active_users, piecewise_retention_rate, rn,
    CAST(active_users AS DOUBLE)
  FROM {rated} WHERE rn = 1
  UNION ALL
  SELECT q.package_type, q.trial_duration_months, q.term_cadence, q.trial_price_value, q.trial_price,
    q.term_price, q.term_price_value, q.payment_currency, q.geo, q.signup_cohort, q.trial_duration,
    q.calendar_month, q.month_index, q.active_users, q.piecewise_retention_rate, q.rn,
    CASE WHEN q.calendar_month <= DATE '2025-09-01' THEN CAST(q.active_users AS DOUBLE)
         ELSE p.predicted_active_users * q.piecewise_retention_rate END
  FROM {proj} p JOIN {rated} q ON q.rn = p.rn + 1 AND {_COHORT_MATCH}
)"""


_PROJECTION = _projection("panel", "rated", "proj")

_GEO_CURRENCY = "CASE geo WHEN 'UK' THEN 'GBP' WHEN 'EUR' THEN 'EUR' WHEN 'US' THEN 'USD' END"

_BUDGET_CADENCE = """CASE term_cadence WHEN 'day' THEN 1 WHEN 'week' THEN 1 WHEN '2 week' THEN 1 WHEN 'month' THEN 1
  WHEN 'quarter' THEN 3 WHEN '6 month' THEN 6 WHEN 'year' THEN 12 WHEN '3 year' THEN 36
  WHEN 'No trial' THEN 0 WHEN 'Staging test' THEN 0 END"""

# Daily rate grid by its definition: the latest quoted day on or before each day.
_FX = """
fx_daily AS (
  SELECT "Date", Currency_Code, max(GBP_Conversion) AS GBP_Conversion
  FROM fx_rates WHERE "Date" <= DATE '2025-10-17' GROUP BY ALL
),
fx_quotes AS (SELECT * FROM fx_daily WHERE GBP_Conversion IS NOT NULL),
fx_days AS (
  SELECT c.Currency_Code, CAST(g.d AS DATE) AS "Date"
  FROM (SELECT DISTINCT Currency_Code FROM fx_quotes) c,
       LATERAL (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2027-12-01', INTERVAL 1 DAY)) AS d) g
),
fx_grid AS (
  SELECT d."Date", d.Currency_Code,
    (SELECT q.GBP_Conversion FROM fx_quotes q WHERE q.Currency_Code = d.Currency_Code AND q."Date" <= d."Date"
     ORDER BY q."Date" DESC LIMIT 1) AS GBP_Conversion
  FROM fx_days d
)"""

SNAPSHOT_AT_SQL = """
SELECT run_date, subscription_id, piano_uid, term_id, package_type, customer_type, geo, term_cadence,
       piano_status, start_date, user_access_expiration_date, is_blacklisted
FROM subscription_snapshots WHERE run_date = DATE '2025-10-17'
"""

ELIGIBLE_SUBSCRIPTIONS_SQL = f"""
WITH {_CURVE_SUBSCRIPTIONS}
SELECT subscription_id, piano_uid, package_type, customer_type,
       coalesce(is_blacklisted = false, false) AS in_base
FROM curve_subs
"""

ADJUSTED_EXPIRY_SQL = f"""
WITH {_CURVE_SUBSCRIPTIONS}
SELECT subscription_id, piano_status, user_access_expiration_date, fixed_expiry_date, shifted FROM expiry
"""

SURVIVAL_OBSERVATIONS_SQL = f"""
WITH {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}
SELECT * FROM obs
"""

RETENTION_CURVES_SQL = f"""
WITH {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}, {_CURVES}
SELECT * FROM curves
"""

COHORT_PANEL_SQL = f"""
WITH {_CURVE_SUBSCRIPTIONS}, {_PANEL}
SELECT * FROM panel
"""

SUBSCRIPTION_MONTH_ACTIVITY_SQL = f"""
WITH {_CURVE_SUBSCRIPTIONS},
b AS (
  SELECT subscription_id, signup_cohort,
    CAST(date_trunc('month', CAST(start_date AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS start_month,
    CAST(date_trunc('month', CAST(fixed_expiry_date AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS exit_month
  FROM curve_subs WHERE is_blacklisted IS NOT DISTINCT FROM false AND signup_cohort <= DATE '2025-09-01'
)
SELECT subscription_id, CAST(g.m AS DATE) AS calendar_month,
  CAST(12 * (year(g.m) - year(signup_cohort)) + month(g.m) - month(signup_cohort) AS INTEGER) AS month_index,
  coalesce(signup_cohort <= g.m AND exit_month IS NOT NULL AND g.m < exit_month, false) AS active
FROM b, LATERAL (SELECT unnest(generate_series(b.start_month, DATE '2027-12-01', INTERVAL 1 MONTH)) AS m) g
"""

COHORT_PROJECTION_SQL = f"""
WITH RECURSIVE {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}, {_CURVES}, {_PANEL}, {_PROJECTION}
SELECT {_COHORT}, calendar_month, month_index, active_users, piecewise_retention_rate, predicted_active_users
FROM proj
"""

_OUTLOOK_ROWS = f"""
outlook_rows AS (
  SELECT r.*, coalesce(fx.GBP_Conversion, 1.0) AS rate,
    CASE WHEN trialist THEN CAST(trial_price_value AS DOUBLE) ELSE CAST(term_price_value AS DOUBLE) END AS amount,
    CASE WHEN trialist THEN trial_duration_months ELSE cadence END AS months
  FROM (SELECT *, {_GEO_CURRENCY} AS currency,
          coalesce(trial_duration_months <> 0 AND month_index < trial_duration_months, false) AS trialist,
          {_BUDGET_CADENCE} AS cadence
        FROM proj WHERE calendar_month BETWEEN DATE '2025-10-01' AND DATE '2027-12-01') r
  LEFT JOIN fx_grid fx ON fx.Currency_Code = r.currency AND fx."Date" = r.calendar_month
),
outlook_rev AS (
  SELECT *, CASE WHEN months IS NULL OR months = 0 THEN NULL
                 ELSE amount / months * predicted_active_users * rate END AS gbp
  FROM outlook_rows
)"""

EXISTING_COHORT_OUTLOOK_SQL = f"""
WITH RECURSIVE {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}, {_CURVES}, {_PANEL}, {_PROJECTION}, {_FX}, {_OUTLOOK_ROWS}
SELECT calendar_month, sum(predicted_active_users) AS predicted_active_users,
       coalesce(sum(gbp), 0) AS gbp_revenue
FROM outlook_rev GROUP BY calendar_month
"""

FORECAST_SUMMARY_SQL = f"""
WITH RECURSIVE {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}, {_CURVES}, {_PANEL}, {_PROJECTION}, {_FX}, {_OUTLOOK_ROWS}
SELECT package_type, CAST(year(calendar_month) AS INTEGER) AS year,
       sum(predicted_active_users) AS user_months, coalesce(sum(gbp), 0) AS gbp_revenue
FROM outlook_rev GROUP BY ALL
"""

ARPU_SQL = f"""
WITH RECURSIVE {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}, {_CURVES}, {_PANEL}, {_PROJECTION}, {_FX}, {_OUTLOOK_ROWS},
o AS (SELECT calendar_month, sum(predicted_active_users) AS u, coalesce(sum(gbp), 0) AS g
      FROM outlook_rev GROUP BY calendar_month)
SELECT calendar_month, CASE WHEN u = 0 THEN NULL ELSE g / u END AS arpu FROM o
"""

DAILY_FX_MAX_SQL = f"""
WITH {_FX}
SELECT * FROM fx_daily
"""

FX_DAILY_TABLE_SQL = f"""
WITH {_FX}
SELECT * FROM fx_grid
"""

PREVIOUS_PERIOD_USERS_SQL = f"""
WITH RECURSIVE {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}, {_CURVES}, {_PANEL}, {_PROJECTION}
SELECT {_COHORT}, calendar_month,
  lag(active_users) OVER (PARTITION BY {_COHORT} ORDER BY calendar_month) AS previous_active_users,
  coalesce(lag(predicted_active_users) OVER (PARTITION BY {_COHORT} ORDER BY calendar_month), 0)
    AS previous_predicted_active_users
FROM proj
"""

TRIAL_FLAGS_SQL = f"""
WITH RECURSIVE {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}, {_CURVES}, {_PANEL}, {_PROJECTION}
SELECT {_COHORT}, calendar_month, month_index,
  coalesce(trial_duration_months <> 0 AND month_index < trial_duration_months, true) AS is_trialist,
  coalesce(trial_duration_months <> 0 AND month_index <= trial_duration_months, true) AS churn_is_trialist
FROM proj
"""

CHURN_RATE_REPORT_SQL = f"""
WITH RECURSIVE {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}, {_CURVES}, {_PANEL}, {_PROJECTION},
k AS (
  SELECT *, {_BUDGET_CADENCE} AS term_cadence_months,
    coalesce(lag(predicted_active_users) OVER (PARTITION BY {_COHORT} ORDER BY calendar_month), 0) AS prev
  FROM proj
),
c AS (SELECT *, CASE WHEN month_index = 0 THEN 0 ELSE prev - predicted_active_users END AS churn FROM k),
g AS (
  SELECT geo, package_type, CAST(term_cadence_months AS INTEGER) AS term_cadence_months, term_price_value,
    trial_duration_months, trial_price_value, calendar_month,
    sum(churn) AS churn, sum(predicted_active_users) AS predicted_active_users,
    sum(prev) AS previous_predicted_active_users
  FROM c GROUP BY ALL
)
SELECT *, CASE WHEN previous_predicted_active_users = 0 THEN 0
               ELSE churn / previous_predicted_active_users END AS churn_rate
FROM g
"""

APPROX_DURATION_QUANTILES_SQL = f"""
WITH {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}
SELECT package_type, trial_duration_months, term_cadence, count(*) AS observations,
  CAST(quantile_disc(duration, 0.5) AS INTEGER) AS p50, CAST(quantile_disc(duration, 0.9) AS INTEGER) AS p90
FROM obs GROUP BY ALL
"""

SEGMENT_SLICE_SQL = f"""
WITH {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}, {_CURVES}
SELECT month_index, retention_curve_rate, piecewise_retention_rate FROM curves
WHERE package_type = 'DIGITAL Subscriber' AND trial_duration_months = 6 AND term_cadence = 'year'
"""

SAMPLE_SEGMENTS_SQL = f"""
WITH {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}, {_CURVES},
keys AS (
  SELECT DISTINCT package_type, trial_duration_months, term_cadence FROM curves
),
chosen AS (
  SELECT * FROM keys
  ORDER BY md5(coalesce(package_type, '') || '|' || coalesce(CAST(trial_duration_months AS VARCHAR), '') || '|'
               || coalesce(term_cadence, '') || '|42')
  LIMIT 5
)
SELECT c.package_type, c.trial_duration_months, c.term_cadence, c.month_index, c.retention_curve_rate
FROM curves c JOIN chosen k ON c.package_type IS NOT DISTINCT FROM k.package_type
  AND c.trial_duration_months IS NOT DISTINCT FROM k.trial_duration_months
  AND c.term_cadence IS NOT DISTINCT FROM k.term_cadence
"""

# ---------------------------------------------------------------------------
# Sign-ups and acquisition
# ---------------------------------------------------------------------------

_PLAN = "package_type, term_cadence, geo, term_price, trial_price, trial_duration"
_PLAN_MATCH = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in [c.strip() for c in _PLAN.split(",")])


def _half_even(num: str, den: str) -> str:
    """Exact round-half-to-even of a non-negative integer ratio."""
    return (f"(({num}) // ({den}) + CASE WHEN 2 * (({num}) % ({den})) > ({den}) THEN 1 "
            f"WHEN 2 * (({num}) % ({den})) = ({den}) THEN (({num}) // ({den})) % 2 ELSE 0 END)")


_WIN6 = "list_slice(vals, greatest(len(vals) - 5, 1), len(vals))"
_WTS6 = f"list_slice([83, 83, 84, 250, 250, 250], 7 - len({_WIN6}), 6)"
_NEXT_SIGNUPS = _half_even(
    f"list_sum(list_transform(range(1, len({_WIN6}) + 1), lambda i: {_WIN6}[i] * {_WTS6}[i]))",
    f"list_sum({_WTS6})",
)

_SIGNUPS = f"""
m0 AS (
  SELECT {_PLAN}, signup_cohort, sum(total_cohort_users) AS n FROM panel WHERE month_index = 0 GROUP BY ALL
),
plans AS (SELECT {_PLAN}, min(signup_cohort) AS first FROM m0 GROUP BY ALL),
plan_hist AS (
  SELECT a.*, CAST(g.m AS DATE) AS mo,
    coalesce((SELECT sum(b.n) FROM m0 b WHERE {_PLAN_MATCH} AND b.signup_cohort = CAST(g.m AS DATE)), 0) AS n
  FROM plans a, LATERAL (SELECT unnest(generate_series(a.first, DATE '2025-09-01', INTERVAL 1 MONTH)) AS m) g
),
plan_lists AS (SELECT {_PLAN}, list(CAST(n AS BIGINT) ORDER BY mo) AS vals, count(*) AS h FROM plan_hist GROUP BY ALL),
signup_rec AS (
  SELECT {_PLAN}, h, 0 AS step, vals FROM plan_lists
  UNION ALL
  SELECT {_PLAN}, h, step + 1, list_append(vals, CAST({_NEXT_SIGNUPS} AS BIGINT)) FROM signup_rec WHERE step < 27
),
signups AS (
  SELECT {_PLAN}, CAST(DATE '2025-10-01' + to_months(CAST(i AS INTEGER) - 1) AS DATE) AS signup_cohort,
    CAST(vals[h + i] AS BIGINT) AS new_users
  FROM signup_rec, LATERAL (SELECT unnest(range(1, 28)) AS i) r WHERE step = 27
)"""

SIGNUP_FORECAST_SQL = f"""
WITH RECURSIVE {_CURVE_SUBSCRIPTIONS}, {_PANEL}, {_SIGNUPS}
SELECT * FROM signups
"""

_TRAFFIC = """
tr AS (SELECT * FROM traffic WHERE "date" > DATE '2025-12-01'),
cvr AS (SELECT
  (SELECT max(CVR) FROM channel_rates WHERE Subscription_Experience = 'Premium Article Gate') AS pag,
  (SELECT max(CVR) FROM channel_rates WHERE Subscription_Experience = 'HPPU / Section PU') AS hppu),
pct AS (SELECT
  (SELECT max(Percentage) FROM channel_shares WHERE Subscription_Experience = 'Premium Article Gate') AS pag,
  (SELECT max(Percentage) FROM channel_shares WHERE Subscription_Experience = 'Navigation') AS nav,
  (SELECT max(Percentage) FROM channel_shares WHERE Subscription_Experience = 'Direct') AS direct),
channel_rows AS (
  SELECT "date", CAST(PAVs AS DOUBLE) * cvr.pag / 100.0 AS v FROM tr, cvr
  UNION ALL SELECT "date", CAST(HPPU_PVs AS DOUBLE) * cvr.hppu / 100.0 FROM tr, cvr
  UNION ALL SELECT "date", CAST(PAVs AS DOUBLE) * cvr.pag / 100.0 * pct.nav / pct.pag FROM tr, cvr, pct
    WHERE "date" BETWEEN DATE '2026-01-01' AND DATE '2026-12-01'
  UNION ALL SELECT "date", CAST(PAVs AS DOUBLE) * cvr.pag / 100.0 * pct.direct / pct.pag FROM tr, cvr, pct
    WHERE "date" BETWEEN DATE '2026-01-01' AND DATE '2026-12-01'
),
traffic_signups AS (SELECT "date", sum(v) AS new_subscribers FROM channel_rows GROUP BY "date")"""

TRAFFIC_SIGNUP_FORECAST_SQL = f"""
WITH {_TRAFFIC}
SELECT * FROM traffic_signups
"""

ADD_UPLIFT_SQL = f"""
WITH {_TRAFFIC},
both_rows AS (SELECT "date", new_subscribers FROM traffic_signups
              UNION ALL SELECT "date", new_subscribers FROM uplift)
SELECT "date", sum(new_subscribers) AS new_subscribers FROM both_rows GROUP BY "date"
"""

ASSUMPTIONS_TRAFFIC_SQL = """
SELECT "date", PAVs, HPPU_PVs FROM traffic WHERE "date" > DATE '2025-12-01'
"""

_MIX = """
kept AS (
  SELECT * FROM panel WHERE month_index = 0 AND signup_cohort >= DATE '2025-04-01' AND (
    (package_type = 'DIGITAL Subscriber' AND term_cadence IN ('month', 'year')
     AND term_price IN ('GBP11.00', 'EUR11.00', 'GBP99.00', 'EUR99.00', 'GBP4.00', 'EUR4.00')
     AND trial_price IN ('GBP1.00', 'EUR1.00') AND trial_duration = '6 month')
    OR (package_type IN ('Consent Or Pay Only Subscriber', 'Student Subscription') AND term_cadence = 'month'
     AND term_price IN ('GBP4.00', 'EUR4.00', 'GBP1.00', 'EUR1.00') AND trial_price = 'No trial'))
),
mix AS (
  SELECT geo, package_type, trial_duration, term_cadence, trial_price, term_price,
    CAST(sum(total_cohort_users) AS BIGINT) AS signups,
    CAST(sum(total_cohort_users) AS DOUBLE) / (SELECT CAST(sum(total_cohort_users) AS DOUBLE) FROM kept) AS perc_subs
  FROM kept GROUP BY ALL
)"""

CURRENT_PLAN_MIX_SQL = f"""
WITH {_CURVE_SUBSCRIPTIONS}, {_PANEL}, {_MIX}
SELECT * FROM mix
"""

_ALLOCATION = """
allocation AS (
  SELECT t."date", m.geo, m.package_type, m.trial_duration, m.term_cadence, m.trial_price, m.term_price,
    CASE WHEN m.geo = 'EUR' AND m.term_cadence = 'month' AND m.term_price = 'GBP99.00' THEN 0.0
         ELSE t.new_subscribers * m.perc_subs END AS forecasted_subs
  FROM traffic_signups t CROSS JOIN mix m
)"""

PLAN_SIGNUP_ALLOCATION_SQL = f"""
WITH {_CURVE_SUBSCRIPTIONS}, {_PANEL}, {_MIX}, {_TRAFFIC}, {_ALLOCATION}
SELECT * FROM allocation
"""

_OVERRIDE = f"""
overridden AS (
  SELECT a.package_type, a.term_cadence, a.geo, a.term_price, a.trial_price, a.trial_duration, a.signup_cohort,
    CAST(round_even(coalesce(b.forecasted_subs, CAST(a.new_users AS DOUBLE)), 0) AS BIGINT) AS new_users,
    b.forecasted_subs IS NOT NULL AS overridden
  FROM signups a LEFT JOIN allocation b ON {_PLAN_MATCH} AND b."date" = a.signup_cohort
)"""

OVERRIDE_FORECAST_SQL = f"""
WITH RECURSIVE {_CURVE_SUBSCRIPTIONS}, {_PANEL}, {_SIGNUPS}, {_MIX}, {_TRAFFIC}, {_ALLOCATION}, {_OVERRIDE}
SELECT * FROM overridden
"""

EXTEND_NEW_COHORTS_SQL = f"""
WITH RECURSIVE {_CURVE_SUBSCRIPTIONS}, {_PANEL}, {_SIGNUPS}, {_MIX}, {_TRAFFIC}, {_ALLOCATION}, {_OVERRIDE}
SELECT {_PLAN}, signup_cohort, CAST(g.m AS DATE) AS calendar_month,
  CAST(12 * (year(g.m) - year(signup_cohort)) + month(g.m) - month(signup_cohort) AS INTEGER) AS month_index,
  CAST(CASE WHEN CAST(g.m AS DATE) = signup_cohort THEN new_users ELSE 0 END AS BIGINT) AS active_users,
  new_users AS total_cohort_users
FROM overridden, LATERAL (SELECT unnest(generate_series(signup_cohort, DATE '2027-12-01', INTERVAL 1 MONTH)) AS m) g
"""

# ---------------------------------------------------------------------------
# Offers and refunds
# ---------------------------------------------------------------------------

_LEDGER_DEDUP = """
dedup AS (
  SELECT DISTINCT CAST("date" AT TIME ZONE 'UTC' AS DATE) AS transaction_date,
    CAST(date_trunc('month', CAST("date" AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS yearmonth,
    piano_uid, tax_type, transaction_status, term_name, term_id, subscription_id, local_price, term_price_value,
    trial_price_value, expires, tax, tax_base, tax_rate, tax_country, term_cadence, geo, package_type,
    customer_type, term_price, trial_duration
  FROM transaction_log
  WHERE customer_type <> 'Test' AND CAST("date" AT TIME ZONE 'UTC' AS DATE) <= DATE '2025-10-17'
),
net AS (
  SELECT transaction_date, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, piano_uid,
    term_id, subscription_id, trial_price_value, term_price_value, term_cadence, geo, package_type, customer_type,
    CAST(round(sum(local_price), 2) AS DECIMAL(28, 2)) AS monthly_amount_paid
  FROM dedup
  GROUP BY transaction_date, piano_uid, term_id, subscription_id, trial_price_value, term_price_value,
    term_cadence, geo, package_type, customer_type
),
offers AS (
  SELECT geo, term_cadence, package_type, customer_type, transaction_month, monthly_amount_paid,
    count(*) AS number_of_offers
  FROM net
  WHERE monthly_amount_paid IN (49.00, 20.00, 25.00, 34.99, 40.99, 74.99, 86.99)
    AND transaction_month >= DATE '2024-01-01' AND customer_type = 'Subscription'
  GROUP BY ALL
)"""

DEDUPE_LEDGER_SQL = f"""
WITH {_LEDGER_DEDUP}
SELECT * FROM dedup
"""

NET_DAILY_PAYMENTS_SQL = f"""
WITH {_LEDGER_DEDUP}
SELECT * FROM net
"""

OFFER_COUNTS_SQL = f"""
WITH {_LEDGER_DEDUP}
SELECT * FROM offers
"""

ATTACH_SUBSCRIPTION_SQL = f"""
WITH {_LEDGER_DEDUP},
subs AS (
  SELECT DISTINCT piano_uid, term_id, subscription_id, start_date, subscription_trial_end_date,
    user_access_expiration_date, piano_status
  FROM subscription_snapshots
  WHERE run_date = DATE '2025-10-17'
    AND NOT (lower(term_name) LIKE '%app %' OR lower(term_name) LIKE '% google %' OR lower(term_name) LIKE '% apple %')
)
SELECT n.transaction_date, n.piano_uid, n.term_id, n.subscription_id, n.monthly_amount_paid, s.start_date,
  s.subscription_trial_end_date, s.user_access_expiration_date, s.piano_status,
  CASE WHEN n.transaction_date < CAST(s.subscription_trial_end_date AT TIME ZONE 'UTC' AS DATE)
       THEN 'trialist' ELSE 'non_trialist' END AS tenure
FROM net n LEFT JOIN subs s
  ON s.piano_uid = n.piano_uid AND s.term_id = n.term_id AND s.subscription_id = n.subscription_id
"""

_OFFER_KEYS = "geo, term_cadence, package_type, customer_type, monthly_amount_paid"
_OFFER_MATCH = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in [c.strip() for c in _OFFER_KEYS.split(",")])
_NEXT_OFFERS = _half_even("list_sum(list_slice(vals, len(vals) - 4, len(vals)))", "5")

_OFFER_FORECAST = f"""
offer_keys AS (SELECT DISTINCT {_OFFER_KEYS} FROM offers),
offer_hist AS (
  SELECT a.*, CAST(g.m AS DATE) AS transaction_month,
    coalesce((SELECT sum(b.number_of_offers) FROM offers b WHERE {_OFFER_MATCH}
              AND b.transaction_month = CAST(g.m AS DATE)), 0) AS n
  FROM offer_keys a,
    LATERAL (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-09-01', INTERVAL 1 MONTH)) AS m) g
),
offer_lists AS (SELECT {_OFFER_KEYS}, list(CAST(n AS BIGINT) ORDER BY transaction_month) AS vals
                FROM offer_hist GROUP BY ALL),
offer_rec AS (
  SELECT {_OFFER_KEYS}, 0 AS step, vals FROM offer_lists
  UNION ALL
  SELECT {_OFFER_KEYS}, step + 1, list_append(vals, CAST({_NEXT_OFFERS} AS BIGINT)) FROM offer_rec WHERE step < 27
),
offer_forecast AS (
  SELECT {_OFFER_KEYS}, CAST(DATE '2024-01-01' + to_months(CAST(i AS INTEGER) - 1) AS DATE) AS transaction_month,
    CAST(vals[i] AS BIGINT) AS number_of_offers, CASE WHEN i <= 21 THEN 'actuals' ELSE 'forecast' END AS kind
  FROM offer_rec, LATERAL (SELECT unnest(range(1, 49)) AS i) r WHERE step = 27
)"""

OFFER_COUNT_FORECAST_SQL = f"""
WITH RECURSIVE {_LEDGER_DEDUP}, {_OFFER_FORECAST}
SELECT * FROM offer_forecast
"""

OFFER_REVENUE_FORECAST_SQL = f"""
WITH RECURSIVE {_LEDGER_DEDUP}, {_OFFER_FORECAST}, {_FX},
annual AS (SELECT * FROM offer_forecast WHERE term_cadence = 'year'),
based AS (
  SELECT a.*, sum(number_of_offers) OVER (PARTITION BY {_OFFER_KEYS} ORDER BY transaction_month
                                          RANGE BETWEEN INTERVAL 11 MONTH PRECEDING AND CURRENT ROW) AS user_base
  FROM annual a
)
SELECT b.geo, b.term_cadence, b.package_type, b.customer_type, b.monthly_amount_paid, b.transaction_month,
  CAST(b.user_base AS DOUBLE) AS user_base,
  CAST(b.user_base AS DOUBLE) * CAST(b.monthly_amount_paid AS DOUBLE) / 12.0 AS amortised_revenue,
  CAST(b.user_base AS DOUBLE) * CAST(b.monthly_amount_paid AS DOUBLE) / 12.0 * fx.GBP_Conversion AS gbp_amortised_revenue
FROM based b LEFT JOIN fx_grid fx
  ON fx.Currency_Code = (CASE b.geo WHEN 'UK' THEN 'GBP' WHEN 'EUR' THEN 'EUR' WHEN 'US' THEN 'USD' END)
 AND fx."Date" = b.transaction_month
WHERE b.transaction_month >= DATE '2025-01-01'
"""

_REFUNDS = """
refund_rows AS (
  SELECT DISTINCT subscription_id,
    CAST(date_trunc('month', CAST("date" AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS yearmonth,
    term_cadence, geo, package_type, customer_type, local_price
  FROM transaction_log
  WHERE lower(customer_type) <> 'test' AND CAST("date" AT TIME ZONE 'UTC' AS DATE) <= DATE '2025-10-17'
    AND tax_type = 'refund'
),
monthly_refunds AS (
  SELECT geo, yearmonth, CAST(round(sum(local_price), 2) AS DECIMAL(28, 2)) AS refund_amount
  FROM refund_rows WHERE yearmonth >= DATE '2015-01-01' AND yearmonth < DATE '2025-10-01'
  GROUP BY geo, yearmonth
),
refund_seed AS (
  SELECT geo, list(CAST(refund_amount AS DOUBLE) ORDER BY yearmonth) AS vals, count(*) AS h
  FROM (SELECT *, row_number() OVER (PARTITION BY geo ORDER BY yearmonth DESC) AS rn FROM monthly_refunds)
  WHERE rn <= 6 GROUP BY geo
),
refund_rec AS (
  SELECT geo, h, 0 AS step, vals FROM refund_seed
  UNION ALL
  SELECT geo, h, step + 1,
    list_append(vals, list_sum(list_slice(vals, greatest(len(vals) - 5, 1), len(vals)))
                      / least(len(vals), 6))
  FROM refund_rec WHERE step < 27
),
refund_forecast AS (
  SELECT geo, CAST((SELECT max(yearmonth) FROM monthly_refunds) + to_months(CAST(i AS INTEGER)) AS DATE) AS yearmonth,
    vals[h + i] AS refund_amount
  FROM refund_rec, LATERAL (SELECT unnest(range(1, 28)) AS i) r WHERE step = 27
)"""

MONTHLY_REFUNDS_SQL = f"""
WITH RECURSIVE {_REFUNDS}
SELECT * FROM monthly_refunds
"""

REFUND_FORECAST_SQL = f"""
WITH RECURSIVE {_REFUNDS}
SELECT * FROM refund_forecast
"""

REFUND_OUTLOOK_SQL = f"""
WITH RECURSIVE {_REFUNDS}, {_FX},
both_kinds AS (
  SELECT geo, yearmonth, 'actuals' AS kind, CAST(refund_amount AS DOUBLE) AS refund_amount FROM monthly_refunds
  UNION ALL SELECT geo, yearmonth, 'forecast', refund_amount FROM refund_forecast
)
SELECT b.*, b.refund_amount * fx.GBP_Conversion AS gbp_refund_amount
FROM both_kinds b LEFT JOIN fx_grid fx
  ON fx.Currency_Code = (CASE b.geo WHEN 'UK' THEN 'GBP' WHEN 'EUR' THEN 'EUR' WHEN 'US' THEN 'USD' END)
 AND fx."Date" = b.yearmonth
"""

# ---------------------------------------------------------------------------
# Existing plus new cohorts, and their KPIs
# ---------------------------------------------------------------------------

_PRICE = "coalesce(TRY_CAST(nullif(regexp_extract({col}, '(\\d+(?:\\.\\d+)?)', 1), '') AS DECIMAL(18, 2)), 0.00)"

_COMBINED = f"""
new_ext AS (
  SELECT {_PLAN}, signup_cohort, CAST(g.m AS DATE) AS calendar_month,
    CAST(CASE WHEN CAST(g.m AS DATE) = signup_cohort THEN new_users ELSE 0 END AS BIGINT) AS active_users,
    new_users AS total_cohort_users
  FROM overridden, LATERAL (SELECT unnest(generate_series(signup_cohort, DATE '2027-12-01', INTERVAL 1 MONTH)) AS m) g
),
combined_rows AS (
  SELECT package_type, trial_duration_months, term_cadence, trial_price_value, trial_price, term_price,
    term_price_value, {_GEO_CURRENCY} AS payment_currency, geo, signup_cohort, trial_duration, calendar_month,
    active_users, total_cohort_users
  FROM panel
  UNION ALL
  SELECT package_type, CAST({_BUDGET_CADENCE.replace('term_cadence', 'trial_duration')} AS INTEGER),
    term_cadence, CAST({_PRICE.format(col='trial_price')} AS DECIMAL(18, 2)), trial_price, term_price,
    CAST({_PRICE.format(col='term_price')} AS DECIMAL(18, 2)), {_GEO_CURRENCY}, geo, signup_cohort, trial_duration,
    calendar_month, active_users, total_cohort_users
  FROM new_ext
),
combined AS (
  SELECT {_COHORT}, calendar_month,
    CAST(12 * (year(calendar_month) - year(signup_cohort)) + month(calendar_month) - month(signup_cohort) AS INTEGER)
      AS month_index,
    CAST(sum(active_users) AS BIGINT) AS active_users, CAST(sum(total_cohort_users) AS BIGINT) AS total_cohort_users
  FROM combined_rows GROUP BY ALL
)"""

_COMBINED_ALL = (f"{_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}, {_CURVES}, {_PANEL}, {_SIGNUPS}, {_MIX}, {_TRAFFIC}, "
                 f"{_ALLOCATION}, {_OVERRIDE}, {_COMBINED}, {_projection('combined', 'crated', 'cproj')}")

COMBINED_COHORT_PROJECTION_SQL = f"""
WITH RECURSIVE {_COMBINED_ALL}
SELECT {_COHORT}, calendar_month, month_index, active_users, predicted_active_users FROM cproj
"""

ACQUISITION_KPI_SQL = f"""
WITH RECURSIVE {_COMBINED_ALL}
SELECT {_COHORT}, calendar_month,
  CASE WHEN month_index = 0 AND calendar_month >= DATE '2025-10-01' AND predicted_active_users > 0
       THEN predicted_active_users ELSE 0.0 END AS acquisition
FROM cproj
"""

CHURN_KPI_SQL = f"""
WITH RECURSIVE {_COMBINED_ALL},
prev AS (
  SELECT *, coalesce(lag(predicted_active_users) OVER (PARTITION BY {_COHORT} ORDER BY calendar_month), 0.0)
    AS previous_predicted_active_users
  FROM cproj
)
SELECT {_COHORT}, calendar_month, previous_predicted_active_users,
  CASE WHEN month_index = 0 THEN 0.0 ELSE previous_predicted_active_users - predicted_active_users END AS churn
FROM prev
"""

TRIAL_CONVERSION_KPI_SQL = f"""
WITH RECURSIVE {_COMBINED_ALL}
SELECT {_COHORT}, calendar_month,
  CASE WHEN month_index = trial_duration_months THEN predicted_active_users ELSE 0.0 END AS trialist_conversions
FROM cproj
"""

EXPORT_READY_SQL = f"""
WITH RECURSIVE {_CURVE_SUBSCRIPTIONS}, {_SURVIVAL}, {_CURVES}, {_PANEL}, {_PROJECTION}, {_FX}, {_OUTLOOK_ROWS}
SELECT strftime(calendar_month, '%Y-%m-%d') AS calendar_month, sum(predicted_active_users) AS predicted_active_users,
       coalesce(sum(gbp), 0) AS gbp_revenue
FROM outlook_rev GROUP BY calendar_month
"""
