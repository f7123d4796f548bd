"""Flash operators on current subscriptions: renewals due, expected renewals, daily sign-ups,
upcoming billings, run rate and the month-end estimate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast import config
from revcast.functions.dates import days_in_month, lit_date, month_start, utc_date
from revcast.functions.labels import (
    classify_customer,
    currency_for,
    flash_cadence_months,
    flash_tenure,
    lookup,
    price_value,
)
from revcast.functions.numeric import safe_divide
from revcast.operators import fx
from revcast.operators.joins import join_on
from revcast.operators.timeseries import spread_daily

DUE_COLUMNS = (
    "subscription_id", "piano_uid", "piano_status", "term_id", "geo", "package_type", "customer_type",
    "term_cadence", "term_price", "trial_price", "trial_duration", "next_billing_date", "last_billing_date",
    "month_index", "is_trialist",
)

RENEWAL_KEYS = (
    "geo", "next_billing_date", "month_index", "customer_type", "package_type", "trial_price", "trial_duration",
    "term_price", "term_cadence",
)

PLAN_CARRY = ("geo", "customer_type", "package_type", "term_cadence", "term_price", "trial_price", "trial_duration")


def renewals_due(details: DataFrame, as_of: dt.date) -> DataFrame:
    """Subscriptions billing this month or billed on ``as_of``; app subscriptions excluded."""
    month = lit_date(as_of.replace(day=1))
    due = (month_start("next_billing_date") == month) | (F.col("last_billing_date") == lit_date(as_of))
    return details.filter(
        F.coalesce(due, F.lit(False))
        & F.col("package_type").isNotNull()
        & (F.col("package_type") != "App Subscription")
    )


def renewal_counts(due: DataFrame, keys=RENEWAL_KEYS) -> DataFrame:
    return due.groupBy(*keys).agg(F.count("piano_uid").alias("user_count"))


def expected_renewals(counts: DataFrame, curves: DataFrame) -> DataFrame:
    """Due users times the step rate of their curve at their age; everybody renews without a rate.

    Curves are matched on all curve keys (trial months from the trial-length
    label), so no row is repeated.
    """
    keyed = counts.withColumn(
        "trial_duration_months", lookup(config.RENEWAL_TRIAL_MONTHS, "trial_duration")
    )
    rates = curves.select("package_type", "trial_duration_months", "term_cadence", "month_index",
                          "piecewise_retention_rate")
    joined = join_on(keyed, rates, ["package_type", "trial_duration_months", "term_cadence", "month_index"], "left",
                     null_safe=False)
    return joined.select(
        *RENEWAL_KEYS,
        "user_count",
        "piecewise_retention_rate",
        F.coalesce(F.col("user_count") * F.col("piecewise_retention_rate"), F.col("user_count").cast("double"))
        .alias("renewed_subs"),
    )


def last_payments(ledger: DataFrame) -> DataFrame:
    """Per subscription: the day of its last payment, and amount and currency of the last one made after any trial.

    At the same instant the highest amount counts, then the first currency by alphabet. Every task sums up its own part of
    the ledger first, so a subscription or account with many payments is as quick as any other.
    """
    payments = ledger.filter((F.col("transaction_status") == "completed") & (F.col("tax_type") == "payment"))
    tenured = flash_tenure("subscription_trial_end_date", "date", "trial_cadence") == "tenured"
    newest_first = F.struct(
        (-F.unix_micros("date")).alias("at"), (-F.col("local_price")).alias("price"), F.col("currency")
    )
    return payments.groupBy("subscription_id").agg(
        F.max(utc_date("date")).alias("last_paid"), F.min(F.when(tenured, newest_first)).alias("_newest")
    ).select(
        "subscription_id", "last_paid", (-F.col("_newest.price")).cast("decimal(18,2)").alias("paid_amount"),
        F.col("_newest.currency").alias("paid_currency"),
    )


def renewals_on_schedule(due: DataFrame, ledger: DataFrame, curves: DataFrame, rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Each subscription due this month with the revenue that its renewal is expected to add to this month's schedule.

    A renewal is expected at the amount last paid, so that an offer counts at its own price; without a payment after
    the trial, at the plan's price in the geo's currency. One that is ``booked`` (paid on or after its billing day) adds
    nothing more. ``rates`` are monthly GBP rates. Plans whose cadence has no number of months have no expectation.
    """
    month = as_of.replace(day=1)
    this_month = F.coalesce(month_start("next_billing_date") == lit_date(month), F.lit(False))
    billed = due.withColumn(
        "billing_date", F.when(this_month, F.col("next_billing_date")).otherwise(lit_date(as_of))
    ).withColumn("trial_duration_months", lookup(config.RENEWAL_TRIAL_MONTHS, "trial_duration"))
    step = curves.select("package_type", "trial_duration_months", "term_cadence", "month_index", "piecewise_retention_rate")
    curve_keys = ["package_type", "trial_duration_months", "term_cadence", "month_index"]
    matched = join_on(billed, step, curve_keys, "left", null_safe=False).join(last_payments(ledger), "subscription_id", "left")
    paid = F.col("paid_amount").isNotNull()
    priced = matched.select(
        "subscription_id", "geo", "customer_type", "package_type", "month_index", "billing_date",
        F.coalesce(F.col("last_paid") >= F.col("billing_date"), F.lit(False)).alias("booked"),
        F.when(paid, F.col("paid_currency")).otherwise(currency_for("geo")).alias("currency"),
        F.when(paid, F.col("paid_amount")).otherwise(price_value("term_price")).alias("amount"),
        flash_cadence_months("term_cadence").alias("months"),
        F.coalesce("piecewise_retention_rate", F.lit(1.0)).alias("renewal_rate"),
    )
    expected = F.col("renewal_rate") * F.col("amount").cast("double") / F.col("months")
    priced = priced.withColumn("expected_revenue", F.when(F.col("booked"), F.lit(0.0)).otherwise(expected)).withColumn(
        "_month", lit_date(month)
    )
    return fx.convert_currency(priced, rates, "_month", "currency", "expected_revenue", "expected_gbp").select(
        *priced.drop("_month").columns, "expected_gbp"
    )


def expected_renewals_by_ratio(due: DataFrame, curves: DataFrame) -> DataFrame:
    """Due users per geo, cadence, term type, age and billing month times S(m+1) / S(m), to 2 places.

    ``curves`` is keyed by geo, term_cadence and term_type.
    """
    keys = ["geo", "term_cadence", "term_type"]
    counts = due.withColumn("billing_month", month_start("next_billing_date")).groupBy(
        *keys, "month_index", "billing_month"
    ).agg(F.count(F.lit(1)).alias("user_count"))
    now = curves.select(*keys, "month_index", F.col("retention_curve_rate").alias("_s_now"))
    nxt = curves.select(*keys, (F.col("month_index") - 1).alias("month_index"),
                        F.col("retention_curve_rate").alias("_s_next"))
    joined = join_on(join_on(counts, now, keys + ["month_index"]), nxt, keys + ["month_index"])
    ratio = F.when(F.col("_s_now") == 0, F.lit(None).cast("double")).otherwise(
        safe_divide(F.col("_s_next"), F.col("_s_now"))
    )
    return joined.select(
        *keys, "month_index", "billing_month", "user_count",
        F.bround(F.col("user_count") * ratio, 2).alias("expected_renewals"),
    )


def daily_acquisition(signups: DataFrame, plan_keys=config.PLAN_KEYS) -> DataFrame:
    """Each forecast month's new users spread evenly over its days, with a customer class."""
    spread = spread_daily(signups, "signup_cohort", "new_users")
    return spread.select(
        *plan_keys, classify_customer("package_type").alias("customer_type"), "due_date", "due_users"
    )


def upcoming_transactions(renewals: DataFrame, daily: DataFrame) -> DataFrame:
    """Expected billings by due date: renewals (source ``renewal``) plus daily sign-ups (``acquisition``)."""
    r = renewals.select(
        F.lit("renewal").alias("source"), F.col("next_billing_date").alias("due_date"), *PLAN_CARRY,
        F.col("month_index").cast("int").alias("month_index"), F.col("renewed_subs").alias("due_users"),
    )
    a = daily.select(
        F.lit("acquisition").alias("source"), "due_date", *PLAN_CARRY,
        F.lit(0).cast("int").alias("month_index"), F.col("due_users").cast("double").alias("due_users"),
    )
    cols = ["source", "due_date", "geo", "customer_type", "package_type", "term_cadence", "term_price", "trial_price",
            "trial_duration", "month_index", "due_users"]
    return r.select(*cols).unionByName(a.select(*cols))


def upcoming_revenue(upcoming: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Each expected billing priced per user and converted at the day's GBP rate.

    New sign-ups on a trial plan pay the trial price; renewals and plans
    without a trial pay the term price. The currency is the geo's.
    """
    has_trial = F.coalesce(F.col("trial_price") != "No trial", F.lit(False)) & F.col("trial_price").isNotNull()
    unit = F.when((F.col("source") == "acquisition") & has_trial, price_value("trial_price")).otherwise(
        price_value("term_price")
    )
    priced = upcoming.withColumn("currency", currency_for("geo")).withColumn("unit_price", unit.cast("double")).withColumn(
        "local_revenue", F.col("due_users") * F.col("unit_price")
    )
    return fx.convert_currency(priced, daily_rates, "due_date", "currency", "local_revenue", "gbp_revenue")


def flash_month_entries(ledger: DataFrame) -> DataFrame:
    """Completed entries (repeats once) dated in the month of the latest ledger entry, with the month's calendar."""
    latest = ledger.select(F.max(utc_date("date"))).scalar()
    # The bound on the stored column, a day early for any session time zone, lets the scan skip earlier files.
    first = F.date_trunc("month", ledger.select(F.max("date")).scalar()) - F.expr("INTERVAL 1 DAY")
    recent = ledger.filter((F.col("date") >= first) & (F.col("transaction_status") == "completed"))
    entries = recent.dropDuplicates().withColumn("_d", utc_date("date"))
    return entries.filter(month_start("_d") == month_start(latest)).withColumn("_elapsed", F.dayofmonth(latest)).withColumn(
        "_days", days_in_month(latest)
    ).withColumn("_month", month_start(latest))


def _measures(start_in_month):
    """The run-rate measures an entry counts towards (an entry may count towards two)."""
    payment = F.col("tax_type") == "payment"
    return F.filter(
        F.array(
            F.when(payment & start_in_month, F.lit("new")),
            F.when(F.col("tax_type") == "refund", F.lit("refunds")),
            F.when(payment & (F.col("package_type") == "Single Donation"), F.lit("single_donations")),
        ),
        lambda m: m.isNotNull(),
    )


RUN_RATE_MEASURES = ("new", "refunds", "single_donations")


def run_rate(ledger: DataFrame) -> DataFrame:
    """New subscriptions, refunds and single donations so far this month, and the remainder at that pace.

    One row per geo with entries this month and per measure (zero counts included).
    """
    rows = flash_month_entries(ledger)
    start_in_month = F.coalesce(month_start(utc_date("start_date")) == F.col("_month"), F.lit(False))
    flags = _measures(start_in_month)
    counted = rows.groupBy("geo").agg(
        *[F.count_if(F.array_contains(flags, m)).alias(m) for m in RUN_RATE_MEASURES],
        F.first("_elapsed").alias("_elapsed"),
        F.first("_days").alias("_days"),
    )
    long = counted.select(
        "geo", "_elapsed", "_days",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("so_far")) for m in RUN_RATE_MEASURES]))
        .alias("r"),
    )
    return long.select(
        "geo",
        "r.measure",
        F.col("r.so_far").cast("bigint").alias("so_far"),
        (F.col("r.so_far").cast("double") / F.col("_elapsed") * (F.col("_days") - F.col("_elapsed"))).alias("remainder"),
    )


def run_rate_revenue(ledger: DataFrame) -> DataFrame:
    """Revenue that the rest of the month adds at the pace so far, per geo, currency and customer type.

    New payments, single donations and refunds count, each entry once. A payment adds the share that is recognised this
    month, its amount over the months it pays for; a refund and a single donation count whole.
    """
    rows = flash_month_entries(ledger)
    start_in_month = F.coalesce(month_start(utc_date("start_date")) == F.col("_month"), F.lit(False))
    trialist = flash_tenure("subscription_trial_end_date", "date", "trial_cadence") == "trialist"
    bought = flash_cadence_months(F.when(trialist, F.col("trial_cadence")).otherwise(F.col("term_cadence")))
    whole = (F.col("tax_type") == "refund") | F.coalesce(F.col("package_type") == "Single Donation", F.lit(False))
    months = F.when(whole, F.lit(1)).otherwise(F.coalesce(bought, F.lit(1)))
    return (
        rows.filter(F.size(_measures(start_in_month)) > 0)
        .withColumn("is_donation", F.coalesce(F.col("customer_type") == "Donation", F.lit(False)))
        .withColumn("_value", F.col("local_price").cast("double") / months)
        .groupBy("geo", "currency", "customer_type", "is_donation")
        .agg(F.sum(F.col("_value") / F.col("_elapsed") * (F.col("_days") - F.col("_elapsed"))).alias("run_rate_revenue"))
    )
