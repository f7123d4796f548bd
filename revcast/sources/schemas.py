"""Declared input schemas. Inputs are read with these types and never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()
_D = T.DateType()
_M = T.DecimalType(18, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SUBSCRIPTION_SNAPSHOTS = _struct(
    ("run_date", _D),
    ("subscription_id", _S),
    ("piano_uid", _S),
    ("term_id", _S),
    ("term_name", _S),
    ("package_type", _S),
    ("customer_type", _S),
    ("geo", _S),
    ("term_cadence", _S),
    ("term_price", _S),
    ("trial_price", _S),
    ("trial_cadence", _S),
    ("trial_duration", _S),
    ("term_type", _S),
    ("term_price_value", _M),
    ("trial_price_value", _M),
    ("trial_duration_months", T.IntegerType()),
    ("piano_status", _S),
    ("payment_currency", _S),
    ("start_date", _TS),
    ("signup_cohort", _D),
    ("user_access_expiration_date", _TS),
    ("subscription_trial_end_date", _TS),
    ("subscription_grace_period_start_date", _TS),
    ("is_blacklisted", T.BooleanType()),
)

SUBSCRIPTION_DETAILS = _struct(
    ("subscription_id", _S),
    ("piano_uid", _S),
    ("piano_status", _S),
    ("term_id", _S),
    ("term_name", _S),
    ("start_date", _TS),
    ("subscription_grace_period_start_date", _TS),
    ("subscription_trial_end_date", _TS),
    ("user_access_expiration_date", _TS),
    ("next_billing_date", _D),
    ("last_billing_date", _D),
    ("month_index", T.IntegerType()),
    ("geo", _S),
    ("trial_cadence", _S),
    ("trial_duration", _S),
    ("term_cadence", _S),
    ("term_price", _S),
    ("term_price_value", _M),
    ("trial_price", _S),
    ("trial_price_value", _M),
    ("is_trialist", _S),
    ("customer_type", _S),
    ("package_type", _S),
    ("term_type", _S),
)

TRANSACTION_LOG = _struct(
    ("piano_uid", _S),
    ("customer_type", _S),
    ("package_type", _S),
    ("is_trialist", _S),
    ("start_date", _TS),
    ("tax_type", _S),
    ("transaction_status", _S),
    ("term_name", _S),
    ("term_id", _S),
    ("subscription_id", _S),
    ("local_price", _M),
    ("currency", _S),
    ("price", _M),
    ("expires", _TS),
    ("tax", _M),
    ("tax_base", _M),
    ("tax_rate", T.DoubleType()),
    ("tax_country", _S),
    ("term_cadence", _S),
    ("geo", _S),
    ("term_price", _S),
    ("trial_price", _S),
    ("trial_cadence", _S),
    ("trial_duration", _S),
    ("term_price_value", _M),
    ("trial_price_value", _M),
    ("subscription_trial_end_date", _TS),
    ("term_type", _S),
    ("year_month", _D),
    ("date", _TS),
)

FX_RATES = _struct(("Date", _D), ("Currency_Code", _S), ("GBP_Conversion", T.DoubleType()))

TRAFFIC = _struct(("date", _D), ("PAVs", T.LongType()), ("HPPU_PVs", T.LongType()))

CHANNEL_RATES = _struct(("Subscription_Experience", _S), ("CVR", T.DoubleType()))

CHANNEL_SHARES = _struct(("Subscription_Experience", _S), ("Percentage", T.DoubleType()))

UPLIFT = _struct(("date", _D), ("new_subscribers", T.DoubleType()))

STORED_CURVES = _struct(
    ("month_index", T.IntegerType()),
    ("geo", _S),
    ("cadence", _S),
    ("term_type", _S),
    ("average_retention_rates_smoothed", T.DoubleType()),
)

SCHEMAS = {
    "subscription_snapshots": SUBSCRIPTION_SNAPSHOTS,
    "subscription_details": SUBSCRIPTION_DETAILS,
    "transaction_log": TRANSACTION_LOG,
    "fx_rates": FX_RATES,
    "traffic": TRAFFIC,
    "channel_rates": CHANNEL_RATES,
    "channel_shares": CHANNEL_SHARES,
    "uplift": UPLIFT,
    "traffic_revised": TRAFFIC,
    "uplift_revised": UPLIFT,
}
