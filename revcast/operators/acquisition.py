"""Acquisition operators: traffic-driven sign-ups, current-plan mix, allocation, override and new cohorts.

Assumption tables (traffic, channel rates and shares, uplift) are a few
dozen rows; the mix is bounded by the plan rules' value lists. Pairing
months with plans therefore explodes a bounded plan array instead of
joining two tables without a key.
"""

from __future__ import annotations

import datetime as dt
from typing import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast import config
from revcast.functions.dates import lit_date, month_diff, month_spine
from revcast.functions.labels import budget_cadence_months, currency_for, price_value
from revcast.operators.joins import join_on


def assumption_traffic(traffic: DataFrame, after: dt.date) -> DataFrame:
    """Traffic rows used by the forecast: dated strictly after ``after``; repeats kept."""
    return traffic.filter(F.col("date") > lit_date(after)).select("date", "PAVs", "HPPU_PVs")


def channel_signups(
    traffic: DataFrame,
    rates: DataFrame,
    shares: DataFrame,
    after: dt.date,
    derived_from: dt.date,
    derived_to: dt.date,
    view_channels: Mapping[str, str] = config.VIEW_CHANNELS,
    anchor: str = config.ANCHOR_CHANNEL,
    derived=config.DERIVED_CHANNELS,
) -> DataFrame:
    """Sign-ups per traffic row and channel.

    View channels: views times CVR / 100. Derived channels (months
    ``derived_from``..``derived_to`` only): the anchor's sign-ups times own
    share over the anchor's share. Null views or missing rates give null.
    """
    rows = assumption_traffic(traffic, after)
    views = rows.select(
        "date",
        F.explode(
            F.array(*[F.struct(F.lit(ch).alias("channel"), F.col(col).cast("double").alias("views"))
                      for ch, col in view_channels.items()])
        ).alias("v"),
    ).select("date", "v.channel", "v.views")
    cvr = rates.select(F.col("Subscription_Experience").alias("channel"), "CVR")
    direct = join_on(views, cvr, ["channel"], "left", null_safe=False).withColumn(
        "signups", F.col("views") * F.col("CVR") / F.lit(100.0)
    )
    pct = shares.select(F.col("Subscription_Experience").alias("channel"), "Percentage")
    anchor_pct = shares.filter(F.col("Subscription_Experience") == anchor).select(F.max("Percentage")).scalar()
    in_range = (F.col("date") >= lit_date(derived_from)) & (F.col("date") <= lit_date(derived_to))
    derived_rows = (
        direct.filter((F.col("channel") == anchor) & in_range)
        .select("date", F.col("signups").alias("_anchor"), F.explode(F.array(*[F.lit(c) for c in derived])).alias("channel"))
    )
    derived_rows = join_on(derived_rows, pct, ["channel"], "left", null_safe=False).withColumn(
        "signups", F.col("_anchor") * F.col("Percentage") / anchor_pct
    )
    return direct.select("date", "channel", "signups").unionByName(
        derived_rows.select("date", "channel", "signups")
    )


def traffic_signups(channel_rows: DataFrame) -> DataFrame:
    """New subscribers per month: the sum of non-null channel values (null when none)."""
    return channel_rows.groupBy("date").agg(F.sum("signups").alias("new_subscribers"))


def add_uplift(monthly: DataFrame, uplift: DataFrame) -> DataFrame:
    """Adds extra sign-ups per month; months in either input survive; null only when both are null."""
    both = monthly.select("date", F.col("new_subscribers").cast("double")).unionByName(
        uplift.select("date", F.col("new_subscribers").cast("double"))
    )
    return both.groupBy("date").agg(F.sum("new_subscribers").alias("new_subscribers"))


def matches_rules(rules) -> Column:
    """OR of the rules; each rule is an AND of IN-lists (exact labels, null never matches)."""
    cond = F.lit(False)
    for rule in rules:
        part = F.lit(True)
        for column, values in rule.allowed.items():
            part = part & F.coalesce(F.col(column).isin(list(values)), F.lit(False))
        cond = cond | part
    return cond


def current_plans(panel: DataFrame, rules, since: dt.date) -> DataFrame:
    """Month-0 rows of cohorts since ``since`` that match a current-plan rule."""
    return panel.filter((F.col("month_index") == 0) & (F.col("signup_cohort") >= lit_date(since))).filter(
        matches_rules(rules)
    )


def plan_mix(plans: DataFrame, keys=config.MIX_KEYS) -> DataFrame:
    """Each plan's share of the kept sign-ups; shares sum to 1."""
    per_plan = plans.groupBy(*keys).agg(F.sum("total_cohort_users").cast("bigint").alias("signups"))
    total = plans.select(F.sum("total_cohort_users")).scalar()
    return per_plan.withColumn("perc_subs", F.col("signups").cast("double") / total.cast("double"))


def allocate_by_mix(monthly: DataFrame, mix: DataFrame, keys=config.MIX_KEYS) -> DataFrame:
    """Every month with every plan of the mix: ``forecasted_subs`` = month total times share.

    The mix is bounded by the rule value lists, so it is carried as one
    array value (a scalar subquery) and exploded beside each month.
    """
    keys = list(keys)
    plans = mix.select(F.collect_list(F.struct(*keys, "perc_subs")).alias("_plans")).scalar()
    paired = monthly.select("date", "new_subscribers", F.explode(plans).alias("_p"))
    return paired.select(
        "date",
        *[F.col(f"_p.{k}").alias(k) for k in keys],
        (F.col("new_subscribers") * F.col("_p.perc_subs")).alias("forecasted_subs"),
    )


def zero_out(df: DataFrame, rule: Mapping[str, str] | None, columns=("forecasted_subs",)) -> DataFrame:
    """Zeroes measures of one mis-configured plan; other shares are left as they are."""
    if not rule:
        return df
    cond = F.lit(True)
    for k, v in rule.items():
        cond = cond & F.coalesce(F.col(k) == F.lit(v), F.lit(False))
    for c in columns:
        df = df.withColumn(c, F.when(cond, F.lit(0.0)).otherwise(F.col(c)))
    return df


def override_forecast(baseline: DataFrame, driven: DataFrame, keys=config.PLAN_KEYS) -> DataFrame:
    """Driven allocation replaces the baseline where it exists (nulls match nulls), rounded half to even."""
    keys = list(keys)
    right = driven.select(*keys, F.col("date").alias("signup_cohort"), F.col("forecasted_subs").alias("_driven"),
                          F.lit(True).alias("_matched"))
    joined = join_on(baseline, right, keys + ["signup_cohort"], "left")
    value = F.coalesce(F.col("_driven"), F.col("new_users").cast("double"))
    return joined.select(
        *keys,
        "signup_cohort",
        F.bround(value, 0).cast("bigint").alias("new_users"),
        F.coalesce(F.col("_matched"), F.lit(False)).alias("overridden"),
    )


def tag_trial_plans(cohorts: DataFrame) -> DataFrame:
    """``trial_status``: trialist for the current trial plans, non-trialist otherwise."""
    rule = config.PlanRule(
        {
            "package_type": ("DIGITAL Subscriber",),
            "term_cadence": ("month", "year"),
            "term_price": ("GBP11.00", "EUR11.00", "GBP99.00", "EUR99.00"),
            "trial_price": ("GBP1.00", "EUR1.00"),
            "trial_duration": ("6 month",),
        }
    )
    return cohorts.withColumn(
        "trial_status", F.when(matches_rules([rule]), F.lit("trialist")).otherwise(F.lit("non-trialist"))
    )


def extend_cohorts(new_cohorts: DataFrame, horizon: dt.date, keys=config.PLAN_KEYS) -> DataFrame:
    """Each new cohort as a panel to ``horizon``: its size in month 0, 0 users after.

    A cohort given twice raises an error when the job runs, so nothing is written.
    """
    keys = list(keys) + ["signup_cohort"]
    dup = F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1
    checked = new_cohorts.withColumn(
        "_ok", F.when(dup, F.raise_error(F.lit("duplicate new cohort"))).otherwise(F.lit(True))
    ).filter(F.col("_ok"))
    months = checked.select(
        *keys, "new_users", F.explode(month_spine(F.col("signup_cohort"), lit_date(horizon))).alias("calendar_month")
    )
    index = month_diff("calendar_month", "signup_cohort")
    return months.select(
        *keys,
        "calendar_month",
        index.alias("month_index"),
        F.when(index == 0, F.col("new_users")).otherwise(F.lit(0)).cast("bigint").alias("active_users"),
        F.col("new_users").cast("bigint").alias("total_cohort_users"),
    )


def align_new_cohorts(extended: DataFrame) -> DataFrame:
    """New-cohort rows in the panel's columns: trial months, price values and geo currency."""
    return extended.select(
        "package_type",
        budget_cadence_months("trial_duration").alias("trial_duration_months"),
        "term_cadence",
        price_value("trial_price").alias("trial_price_value"),
        "trial_price",
        "term_price",
        price_value("term_price").alias("term_price_value"),
        currency_for("geo").alias("payment_currency"),
        "geo",
        "signup_cohort",
        "trial_duration",
        "calendar_month",
        "month_index",
        "active_users",
        "total_cohort_users",
    )


def combine_cohorts(panel: DataFrame, new_rows: DataFrame, keys=config.COHORT_KEYS) -> DataFrame:
    """Existing plus new cohorts with geo currency, summed to one row per cohort and month."""
    existing = panel.withColumn("payment_currency", currency_for("geo")).select(
        *keys, "calendar_month", "month_index", "active_users", "total_cohort_users"
    )
    both = existing.unionByName(new_rows.select(*keys, "calendar_month", "month_index", "active_users", "total_cohort_users"))
    summed = both.groupBy(*keys, "calendar_month").agg(
        F.sum("active_users").cast("bigint").alias("active_users"),
        F.sum("total_cohort_users").cast("bigint").alias("total_cohort_users"),
    )
    return summed.select(
        *keys, "calendar_month", month_diff("calendar_month", "signup_cohort").alias("month_index"),
        "active_users", "total_cohort_users",
    )
