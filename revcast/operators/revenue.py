"""Revenue operators: offer amortisation, refund outlook, ledger revenue recognition and its check, deferred revenue
and the bridge of recurring revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.functions.dates import lit_date, month_spine
from revcast.functions.labels import currency_for, flash_cadence_months, flash_tenure
from revcast.operators import fx
from revcast.operators.joins import join_on
from revcast.operators.timeseries import densify_months, fill_months, trailing_sum


def offer_revenue(offers, month_rates: DataFrame, since, keys) -> DataFrame:
    """Annual offers: trailing 12-month offer base times price over 12, converted with the geo's currency.

    Months between a key's first and last month are zero-filled before the
    trailing sum; the date filter applies after the window, so earlier
    months still feed it.
    """
    keys = list(keys)
    annual = offers.filter(F.col("term_cadence") == "year").select(
        *keys, "transaction_month", F.col("number_of_offers").cast("bigint")
    )
    dense = densify_months(annual, keys, "transaction_month", ["number_of_offers"])
    based = trailing_sum(dense, keys, "transaction_month", "number_of_offers", 12, "user_base")
    valued = based.withColumn("user_base", F.col("user_base").cast("double")).withColumn(
        "amortised_revenue", F.col("user_base") * F.col("monthly_amount_paid").cast("double") / F.lit(12.0)
    )
    converted = fx.convert_currency(
        valued, month_rates, "transaction_month", currency_for("geo"), "amortised_revenue", "gbp_amortised_revenue"
    )
    return converted.filter(F.col("transaction_month") >= lit_date(since)).withColumn(
        "monthly_amount_paid", F.col("monthly_amount_paid").cast("decimal(18,2)")
    ).select(*keys, "transaction_month", "user_base", "amortised_revenue", "gbp_amortised_revenue")


def refund_outlook(actuals: DataFrame, forecast: DataFrame, month_rates: DataFrame) -> DataFrame:
    """Actual plus forecast refunds per geo and month, times the geo currency's rate; not amortised."""
    both = actuals.select("geo", "yearmonth", F.lit("actuals").alias("kind"),
                          F.col("refund_amount").cast("double").alias("refund_amount")).unionByName(
        forecast.select("geo", "yearmonth", F.lit("forecast").alias("kind"),
                        F.col("refund_amount").cast("double").alias("refund_amount"))
    )
    return fx.convert_currency(both, month_rates, "yearmonth", currency_for("geo"), "refund_amount", "gbp_refund_amount")


SCHEDULE_GROUP = (
    "term_name", "term_id", "currency", "term_cadence", "geo", "customer_type", "package_type", "is_trialist",
    "flash_tenure", "trial_price", "term_price", "tax_type", "month_index", "trial_cadence", "summed_local_price",
)


def months_bought(tenure):
    """Months that a payment covers: the trial's for trialists, else the term's; null for labels with no month count."""
    return flash_cadence_months(F.when(tenure == "trialist", F.col("trial_cadence")).otherwise(F.col("term_cadence")))


def recognise_revenue(payers: DataFrame, month_rates: DataFrame, group=SCHEDULE_GROUP) -> DataFrame:
    """Revenue recognised per group and month from payers per price.

    The cadence bought is the trial's for trialists, else the term's.
    Payments (amount >= 0) are spread evenly over it: a group's payer base in
    month t is the payers of the ``c`` months up to t, for every month from
    its first payment to ``c - 1`` months after its last. A group's payment
    months are bounded by the calendar, so each group is gathered into one
    row and the base is computed with array functions. Refunds land whole in
    their own month. Labels with no month count are left out.
    """
    group = list(group)
    keyed = payers.withColumn("relevant_cadence_months", months_bought(F.col("flash_tenure"))).filter(
        F.col("relevant_cadence_months").isNotNull()
    )
    payments = keyed.filter(F.col("summed_local_price") >= 0)
    grouped = payments.groupBy(*group, "relevant_cadence_months").agg(
        F.collect_list(F.struct(F.col("year_month").alias("m"), F.col("user_count").alias("n"))).alias("_paid"),
        F.min("year_month").alias("_first"),
        F.max("year_month").alias("_last"),
    )
    c = F.col("relevant_cadence_months")
    months = month_spine(F.col("_first"), F.add_months(F.col("_last"), c - 1))
    spread = grouped.select(
        *group,
        "relevant_cadence_months",
        F.explode(
            F.transform(
                months,
                lambda t: F.struct(
                    t.alias("year_month"),
                    F.aggregate(
                        F.filter(F.col("_paid"), lambda e: (e["m"] <= t) & (e["m"] > F.add_months(t, -c))),
                        F.lit(0).cast("bigint"),
                        lambda acc, e: acc + e["n"],
                    ).alias("user_base"),
                ),
            )
        ).alias("_r"),
    ).select(*group, "relevant_cadence_months", "_r.year_month", "_r.user_base")
    spread = spread.withColumn(
        "amortised_revenue",
        F.col("user_base").cast("double") * F.col("summed_local_price").cast("double") / c.cast("double"),
    )
    refunds = keyed.filter(F.col("summed_local_price") < 0).select(
        *group,
        "relevant_cadence_months",
        "year_month",
        F.col("user_count").cast("bigint").alias("user_base"),
        (F.col("user_count").cast("double") * F.col("summed_local_price").cast("double")).alias("amortised_revenue"),
    )
    schedule = spread.unionByName(refunds)
    return fx.convert_currency(schedule, month_rates, "year_month", "currency", "amortised_revenue", "gbp_amortised_revenue")


def reconcile_revenue(schedule: DataFrame, payers: DataFrame, by=("term_id",), group=SCHEDULE_GROUP) -> DataFrame:
    """Per ``by``: what payers paid, the payer base valued at the monthly price, and what was recognised.

    ``balanced`` holds when both agree with the recognised sum within
    1e-8 + 1e-5 * |recognised|. Refunds are excluded (they are not spread).
    """
    by, group = list(by), list(group)
    sched = schedule.filter(F.col("summed_local_price") >= 0)
    groups = sched.select(*group).distinct()
    paid_rows = join_on(payers.filter(F.col("summed_local_price") >= 0), groups, group, "left_semi")
    paid = paid_rows.groupBy(*by).agg(
        F.sum(F.col("summed_local_price").cast("double") * F.col("user_count").cast("double")).alias("paid")
    )
    recognised = sched.groupBy(*by).agg(
        F.sum(
            F.col("user_base").cast("double") * F.col("summed_local_price").cast("double")
            / F.col("relevant_cadence_months").cast("double")
        ).alias("base_value"),
        F.sum("amortised_revenue").alias("recognised"),
    )
    # Paid rows were restricted to scheduled groups, so every ``by`` value of ``paid`` is in ``recognised``.
    out = join_on(recognised, paid, by, "left")
    tol = F.lit(1e-8) + F.lit(1e-5) * F.abs(F.col("recognised"))
    return out.select(
        *by,
        F.coalesce(F.col("paid"), F.lit(0.0)).alias("paid"),
        "base_value",
        "recognised",
        (
            (F.abs(F.coalesce(F.col("paid"), F.lit(0.0)) - F.col("recognised")) <= tol)
            & (F.abs(F.col("base_value") - F.col("recognised")) <= tol)
        ).alias("balanced"),
    )


def _amount(value):
    """Rounded to 4 places, without a negative zero."""
    return F.round(value, 4) + F.lit(0.0)


def deferred_revenue(spend: DataFrame) -> DataFrame:
    """Amounts billed but not yet recognised, per currency and month.

    ``spend`` holds each user's monthly amounts. Payments are recognised evenly over the months they cover, refunds at
    once. The amounts are summed per month and length of cover before they are spread, so only as many rows are spread
    as the calendar has months. A null currency is one of its own; amounts without a month are left out.
    """
    covered = F.when(F.col("summed_local_price") < 0, F.lit(1)).otherwise(F.col("_months"))
    billed = (
        spend.withColumn("_months", months_bought(F.col("flash_tenure")))
        .filter(F.col("_months").isNotNull())
        .groupBy("currency", F.col("year_month").alias("_billed_in"), covered.alias("_covered"))
        .agg(F.sum("summed_local_price").cast("double").alias("_sum"))
    )
    spread = billed.select(
        "currency", "_billed_in", "_covered", "_sum",
        F.explode(month_spine("_billed_in", F.add_months("_billed_in", F.col("_covered") - 1))).alias("year_month"),
    )
    monthly = spread.groupBy("currency", "year_month").agg(
        F.sum(F.when(F.col("year_month") == F.col("_billed_in"), F.col("_sum")).otherwise(F.lit(0.0))).alias("billed"),
        F.sum(F.col("_sum") / F.col("_covered")).alias("recognised"),
    )
    so_far = Window.partitionBy("currency").orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("billed") - F.col("recognised")).over(so_far)
    balance = fill_months(monthly, ["currency"], "year_month", ["billed", "recognised"]).withColumn("_closing", closing)
    opening = F.lag("_closing", 1, 0.0).over(Window.partitionBy("currency").orderBy("year_month"))
    return balance.select(
        "currency", "year_month", _amount(opening).alias("opening"), _amount(F.col("billed")).alias("billed"),
        _amount(F.col("recognised")).alias("recognised"), _amount(F.col("_closing")).alias("closing"),
    )


MOVEMENTS = ("new_revenue", "returned", "expansion", "contraction", "lost")


def revenue_bridge(ledger: DataFrame, last_month: dt.date) -> DataFrame:
    """What changed recurring revenue from month to month, per currency up to ``last_month``.

    Every completed payment but single donations counts once and is spread evenly over the months it covers. A user's
    revenue in a month is new if they never had any before, returned after a gap, expansion or contraction against the
    month before, and lost in the first month without any. Users are summed per month first, so a user with many
    subscriptions has at most one row per month. A null user or currency is one of its own.
    """
    recurring = ledger.filter(
        (F.col("transaction_status") == "completed")
        & (F.col("tax_type") == "payment")
        & (F.col("local_price") > 0)
        & (F.col("year_month") <= lit_date(last_month))
        & ~F.col("package_type").eqNullSafe("Single Donation")
    ).distinct()
    user = ["piano_uid", "currency"]
    tenure = flash_tenure("subscription_trial_end_date", "date", "trial_cadence")
    paid = (
        recurring.withColumn("_covered", months_bought(tenure))
        .filter(F.col("_covered").isNotNull())
        .groupBy(*user, "year_month", "_covered")
        .agg((F.sum("local_price").cast("double") / F.col("_covered")).alias("_share"))
    )
    end = F.least(F.add_months("year_month", F.col("_covered") - 1), lit_date(last_month))
    revenue = (
        paid.select(*user, "_share", F.explode(month_spine("year_month", end)).alias("month"))
        .groupBy(*user, "month")
        .agg(F.sum("_share").alias("value"))
    )
    history = Window.partitionBy(*user).orderBy("month")
    next_month = F.add_months("month", 1)
    before, value = F.lag("month").over(history), F.col("value")
    compared = revenue.select(
        "currency", "month", "value", next_month.alias("next_month"),
        F.when(before.isNull(), F.lit("new_revenue")).when(before < F.add_months("month", -1), F.lit("returned")).alias("entry"),
        (value - F.lag("value").over(history)).alias("change"),
        F.lead("month").over(history).eqNullSafe(next_month).alias("stays"),
    )
    stayed = F.when(F.col("entry").isNull(), F.col("change"))
    here = F.struct(
        F.col("month").alias("calendar_month"), value.alias("closing"),
        F.when(F.col("entry") == "new_revenue", value).alias("new_revenue"),
        F.when(F.col("entry") == "returned", value).alias("returned"),
        F.greatest(stayed, F.when(stayed.isNotNull(), F.lit(0.0))).alias("expansion"),
        F.least(stayed, F.when(stayed.isNotNull(), F.lit(0.0))).alias("contraction"),
        F.lit(None).cast("double").alias("lost"),
    )
    none = F.lit(None).cast("double")
    gone = F.struct(
        F.col("next_month").alias("calendar_month"), none.alias("closing"),
        *[none.alias(m) for m in MOVEMENTS[:-1]], (-value).alias("lost"),
    )
    moved = compared.select(
        "currency", F.explode(F.when(F.col("stays"), F.array(here)).otherwise(F.array(here, gone))).alias("_m")
    ).select("currency", "_m.*")
    measures = ("closing",) + MOVEMENTS
    monthly = moved.filter(F.col("calendar_month") <= lit_date(last_month)).groupBy("currency", "calendar_month").agg(
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures]
    )
    filled = fill_months(monthly, ["currency"], "calendar_month", measures, last_month)
    opening = F.lag("closing", 1, 0.0).over(Window.partitionBy("currency").orderBy("calendar_month"))
    return filled.withColumn("opening", opening).select(
        "currency", "calendar_month", *[_amount(F.col(m)).alias(m) for m in ("opening",) + MOVEMENTS + ("closing",)]
    )
