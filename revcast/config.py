"""Run settings.

Every date, key list, price list and label mapping that a forecast depends on
lives here, so that no operator reads the clock or hard-codes a calendar.
A run builds one frozen ``Scenario`` and passes it down; alternative
assumption sets are ``dataclasses.replace`` copies of the default.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from typing import Mapping


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


# Curve keys: one retention curve per combination.
CURVE_KEYS = ("package_type", "trial_duration_months", "term_cadence")

# Cohort keys: one row of the cohort panel per combination and month.
COHORT_KEYS = (
    "package_type",
    "trial_duration_months",
    "term_cadence",
    "trial_price_value",
    "trial_price",
    "term_price",
    "term_price_value",
    "payment_currency",
    "geo",
    "signup_cohort",
    "trial_duration",
)

# Plan keys: the grain of the sign-up forecast.
PLAN_KEYS = ("package_type", "term_cadence", "geo", "term_price", "trial_price", "trial_duration")

# Offer keys: the grain of the discount-offer series.
OFFER_KEYS = ("geo", "term_cadence", "package_type", "customer_type", "monthly_amount_paid")

# Mix keys: the grain of the current-plan mix.
MIX_KEYS = ("geo", "package_type", "trial_duration", "term_cadence", "trial_price", "term_price")

# Report keys of the churn-rate report.
CHURN_REPORT_KEYS = (
    "geo",
    "package_type",
    "term_cadence_months",
    "term_price_value",
    "trial_duration_months",
    "trial_price_value",
    "calendar_month",
)

# Month counts of cadence labels used by the budget (amortisation of cohorts).
BUDGET_CADENCE_MONTHS: Mapping[str, int] = {
    "day": 1,
    "week": 1,
    "2 week": 1,
    "month": 1,
    "quarter": 3,
    "6 month": 6,
    "year": 12,
    "3 year": 36,
    "No trial": 0,
    "Staging test": 0,
}

# Month counts of cadence labels used by the flash (recognition of ledger revenue).
FLASH_CADENCE_MONTHS: Mapping[str, int] = {
    "No trial": 1,
    "day": 1,
    "week": 1,
    "2 week": 1,
    "month": 1,
    "Unclassified: 7 months": 1,
    "quarter": 3,
    "6 month": 6,
    "7 month": 7,
    "year": 12,
    "3 year": 36,
}

# Trial-length labels of current subscriptions mapped to curve trial months.
RENEWAL_TRIAL_MONTHS: Mapping[str, int] = {"No trial": 0, "week": 0, "month": 1, "6 month": 6}

# Reporting currency of each geo.
GEO_CURRENCY: Mapping[str, str] = {"UK": "GBP", "EUR": "EUR", "US": "USD"}

# Annual discount-offer price points.
OFFER_PRICES = ("49.00", "20.00", "25.00", "34.99", "40.99", "74.99", "86.99")

# Sign-up forecast weights over the last six months, oldest first, in thousandths.
SIGNUP_WEIGHTS = (83, 83, 84, 250, 250, 250)

# Channels whose sign-ups come straight from page views and a conversion rate,
# with the traffic column that feeds each.
VIEW_CHANNELS: Mapping[str, str] = {
    "Premium Article Gate": "PAVs",
    "HPPU / Section PU": "HPPU_PVs",
}
ANCHOR_CHANNEL = "Premium Article Gate"
DERIVED_CHANNELS = ("Navigation", "Direct")

# Term types counted as donations and as subscriptions in the flash summary.
DONATION_TERM_TYPES = ("Donation Recurring", "Donation Single", "Recurring Donations", "Single Donation")
SUBSCRIBER_TERM_TYPES = (
    "Current Annual",
    "Current Monthly",
    "No Category",
    "Student",
    "Legacy Monthly",
    "Legacy Annual",
    "COP",
    "Ad Free Monthly",
)

# Status labels a snapshot may carry, compared lower-cased and trimmed.
KNOWN_STATUSES = ("active", "payment failure", "expired", "cancelled", "terminated")

# Currencies the ledger is expected to hold.
EXPECTED_CURRENCIES = ("GBP", "EUR", "USD")


@dataclasses.dataclass(frozen=True)
class PlanRule:
    """One OR-branch of the current-plan filter: every listed column must take one of its values."""

    allowed: Mapping[str, tuple]


DEFAULT_PLAN_RULES = (
    PlanRule(
        {
            "package_type": ("DIGITAL Subscriber",),
            "term_cadence": ("month", "year"),
            "term_price": ("GBP11.00", "EUR11.00", "GBP99.00", "EUR99.00", "GBP4.00", "EUR4.00"),
            "trial_price": ("GBP1.00", "EUR1.00"),
            "trial_duration": ("6 month",),
        }
    ),
    PlanRule(
        {
            "package_type": ("Consent Or Pay Only Subscriber", "Student Subscription"),
            "term_cadence": ("month",),
            "term_price": ("GBP4.00", "EUR4.00", "GBP1.00", "EUR1.00"),
            "trial_price": ("No trial",),
        }
    ),
)


@dataclasses.dataclass(frozen=True)
class Scenario:
    """Dates and assumptions of one budget and flash run."""

    name: str = "base"
    # Budget calendar.
    run_date: dt.date = _d("2025-10-17")
    cutoff: dt.date = _d("2025-09-01")
    first_forecast_month: dt.date = _d("2025-10-01")
    horizon: dt.date = _d("2027-12-01")
    mask_actuals_from: dt.date = _d("2025-11-01")
    calendar_start: dt.date = _d("2015-01-01")
    forecast_months: int = 27
    # Retention.
    curve_extension_months: int = 24
    fitted_tails: bool = False
    grace_loss_percent: int = 80
    grace_shift_days: int = 28
    null_expiry_active: bool = False
    conversions_require_trial: bool = False
    # Sign-ups and offers.
    signup_window: int = 6
    mix_since: dt.date = _d("2025-04-01")
    plan_rules: tuple = DEFAULT_PLAN_RULES
    traffic_after: dt.date = _d("2025-12-01")
    derived_channel_from: dt.date = _d("2026-01-01")
    derived_channel_to: dt.date = _d("2026-12-01")
    use_uplift: bool = False
    traffic_table: str = "traffic"
    uplift_table: str = "uplift"
    zeroed_plan: Mapping[str, str] | None = dataclasses.field(
        default_factory=lambda: {"geo": "EUR", "term_cadence": "month", "term_price": "GBP99.00"}
    )
    # Whether the zeroed plan also loses the sign-ups that its own history forecasts.
    zero_whole_plan: bool = False
    offer_window: int = 5
    offer_history_start: dt.date = _d("2024-01-01")
    offer_history_end: dt.date = _d("2025-09-01")
    offer_revenue_from: dt.date = _d("2025-01-01")
    refund_window: int = 6
    refund_end: dt.date = _d("2025-10-01")
    # Flash calendar.
    load_date: dt.date = _d("2025-10-20")

    @property
    def flash_month(self) -> dt.date:
        return self.load_date.replace(day=1)


DEFAULT = Scenario()
