"""Subscription-level operators on one snapshot: eligibility, expiry adjustment, survival rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast import config
from revcast.functions.dates import lit_date, minus_days, month_diff, utc_date
from revcast.sources.tables import snapshot_at


def run_date_subscriptions(snapshots: DataFrame, run_date: dt.date) -> DataFrame:
    """One row per subscription on a run date.

    Rows equal in ``run_date`` and ``subscription_id`` are copies, so keeping
    one per key is the same as keeping each distinct row once.
    """
    return snapshot_at(snapshots, run_date).dropDuplicates(["subscription_id"])


def is_eligible() -> Column:
    """Real paid subscriptions: no Test or Membership class, no app package, a known start.

    A null customer or package label fails the test, as SQL comparisons do.
    """
    customer_ok = F.col("customer_type").isNotNull() & ~F.col("customer_type").isin("Test", "Membership")
    package_ok = F.col("package_type").isNotNull() & ~F.lower(F.col("package_type")).contains("app")
    return customer_ok & package_ok & F.col("start_date").isNotNull()


def in_base() -> Column:
    """Cohort-base membership also needs ``is_blacklisted`` exactly false."""
    return F.coalesce(F.col("is_blacklisted") == F.lit(False), F.lit(False))


def eligible_subscriptions(subs: DataFrame) -> DataFrame:
    return subs.filter(is_eligible()).select(
        "subscription_id", "piano_uid", "package_type", "customer_type", in_base().alias("in_base")
    )


def grace_selected(subscription_id, percent: int) -> Column:
    """A fixed draw per subscription: first 8 hex digits of MD5 as an unsigned integer, mod 100 < percent."""
    ident = F.col(subscription_id) if isinstance(subscription_id, str) else subscription_id
    head = F.substring(F.md5(F.encode(ident, "UTF-8")), 1, 8)
    value = F.conv(head, 16, 10).cast("bigint")
    return F.pmod(value, F.lit(100)) < F.lit(percent)


def with_fixed_expiry(subs: DataFrame, scenario: config.Scenario = config.DEFAULT) -> DataFrame:
    """Adds ``fixed_expiry_date`` and ``shifted``.

    Payment failures, and a fixed share of active subscriptions in grace,
    lose their remaining access: expiry moves back by the grace days.
    """
    status = F.lower(F.col("piano_status"))
    in_grace = (status == "active") & F.col("subscription_grace_period_start_date").isNotNull()
    shift = (status == "payment failure") | (
        in_grace & grace_selected("subscription_id", scenario.grace_loss_percent)
    )
    shift = F.coalesce(shift, F.lit(False))
    expiry = F.col("user_access_expiration_date")
    return subs.withColumn(
        "fixed_expiry_date", F.when(shift, minus_days(expiry, scenario.grace_shift_days)).otherwise(expiry)
    ).withColumn("shifted", shift)


def adjusted_expiry(subs: DataFrame, scenario: config.Scenario = config.DEFAULT) -> DataFrame:
    return with_fixed_expiry(subs, scenario).select(
        "subscription_id", "piano_status", "user_access_expiration_date", "fixed_expiry_date", "shifted"
    )


def survival_observations(subs: DataFrame, as_of: dt.date, keys=config.CURVE_KEYS) -> DataFrame:
    """Per subscription: curve keys, months survived to expiry or ``as_of``, and churned by ``as_of``.

    ``subs`` must carry ``fixed_expiry_date``. Negative durations (an expiry
    pulled back before the start) become 0; a null trial length becomes 0.
    """
    run = lit_date(as_of)
    expiry = utc_date("fixed_expiry_date")
    end = F.when(expiry.isNull() | (expiry > run), run).otherwise(expiry)
    duration = F.greatest(month_diff(end, utc_date("start_date")), F.lit(0))
    churned = F.when(expiry.isNotNull() & (expiry < run), F.lit(1)).otherwise(F.lit(0))
    columns = [
        F.coalesce(F.col(k), F.lit(0)).alias(k) if k == "trial_duration_months" else F.col(k) for k in keys
    ]
    return subs.select(
        "subscription_id",
        *columns,
        duration.cast("int").alias("duration"),
        churned.cast("int").alias("churned"),
    )


def eligible_with_expiry(snapshots: DataFrame, scenario: config.Scenario = config.DEFAULT) -> DataFrame:
    """Run-date subscriptions that enter the curves, with their adjusted expiry."""
    subs = run_date_subscriptions(snapshots, scenario.run_date).filter(is_eligible())
    return with_fixed_expiry(subs, scenario)
