"""Payment-ledger operators: cleaning, netting, offer and refund series, per-user spend, payers.

All of them are grouped aggregates. Spark aggregates partially on each
partition before the shuffle, so a hot key (one institutional account holds
a large share of the entries) is combined map-side and never lands whole in
one task; AQE splits any remaining skewed partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast import config
from revcast.functions.dates import before_day_after, lit_date, month_diff, month_start, utc_date
from revcast.functions.labels import flash_tenure, offer_tenure
from revcast.functions.numeric import money
from revcast.operators.fx import convert_currency
from revcast.operators.joins import join_on
from revcast.operators.timeseries import fill_months

DEDUPE_COLUMNS = (
    "transaction_date", "yearmonth", "piano_uid", "tax_type", "transaction_status", "term_name", "term_id",
    "subscription_id", "local_price", "term_price_value", "trial_price_value", "expires", "tax", "tax_base",
    "tax_rate", "tax_country", "term_cadence", "geo", "package_type", "customer_type", "term_price",
    "trial_duration",
)

NET_KEYS = (
    "transaction_date", "piano_uid", "term_id", "subscription_id", "trial_price_value", "term_price_value",
    "term_cadence", "geo", "package_type", "customer_type",
)

SPEND_KEYS = (
    "piano_uid", "term_name", "term_id", "currency", "term_cadence", "geo", "customer_type", "package_type",
    "is_trialist", "flash_tenure", "trial_price", "term_price", "tax_type", "month_index", "trial_cadence",
    "year_month",
)

PAYER_KEYS = tuple(k for k in SPEND_KEYS if k != "piano_uid") + ("summed_local_price",)


def dated_entries(ledger: DataFrame, as_of: dt.date, since: dt.date | None = None) -> DataFrame:
    """Non-test entries dated (UTC) from ``since`` to ``as_of``, with ``transaction_date`` and ``yearmonth``."""
    d = utc_date("date")
    if since:
        # The day before as a bound on the stored column lets the scan skip files, whatever the session's time zone.
        ledger = ledger.filter(F.col("date") >= F.lit(since - dt.timedelta(days=1))).filter(d >= lit_date(since))
    return (
        ledger.filter(F.col("customer_type").isNotNull() & (F.col("customer_type") != "Test"))
        .filter(before_day_after("date", as_of))
        .withColumn("transaction_date", d)
        .filter(F.col("transaction_date") <= lit_date(as_of))
        .withColumn("yearmonth", month_start("transaction_date"))
    )


def dedupe_transactions(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct entries by day over the offer and refund columns (time of day dropped first)."""
    return dated_entries(ledger, as_of).select(*DEDUPE_COLUMNS).distinct()


def net_payments(deduped: DataFrame) -> DataFrame:
    """Refunds netted against payments per subscription, plan and day (SQL rounding to cents)."""
    return (
        deduped.groupBy(*NET_KEYS)
        .agg(money(F.sum("local_price")).alias("monthly_amount_paid"))
        .withColumn("transaction_month", month_start("transaction_date"))
        .select("transaction_date", "transaction_month", *NET_KEYS[1:], "monthly_amount_paid")
    )


def net_daily_payments(ledger: DataFrame, as_of: dt.date, since: dt.date | None = None) -> DataFrame:
    return net_payments(dated_entries(ledger, as_of, since).select(*DEDUPE_COLUMNS).distinct())


def offer_counts(net: DataFrame, prices=config.OFFER_PRICES, since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Subscription payments at one of the offer prices, counted per offer key and month."""
    return (
        net.filter(F.col("monthly_amount_paid").isin([F.lit(p).cast("decimal(28,2)") for p in prices]))
        .filter(F.col("transaction_month") >= lit_date(since))
        .filter(F.col("customer_type") == "Subscription")
        .groupBy("geo", "term_cadence", "package_type", "customer_type", "transaction_month", "monthly_amount_paid")
        .agg(F.count(F.lit(1)).alias("number_of_offers"))
        .select(
            "geo", "term_cadence", "package_type", "customer_type", "transaction_month", "monthly_amount_paid",
            "number_of_offers",
        )
    )


def attach_subscription(net: DataFrame, subs: DataFrame) -> DataFrame:
    """Each netted payment with its subscription's dates and a trialist tag at the payment date.

    The right side is made unique on the join keys first, so no payment is
    repeated; unmatched payments keep null subscription columns.
    """
    name = F.lower(F.col("term_name"))
    right = (
        subs.filter(~(name.contains("app ") | name.contains(" google ") | name.contains(" apple ")))
        .select(
            "piano_uid", "term_id", "subscription_id", "start_date", "subscription_trial_end_date",
            "user_access_expiration_date", "piano_status",
        )
        .dropDuplicates(["piano_uid", "term_id", "subscription_id"])
    )
    joined = join_on(net, right, ["piano_uid", "term_id", "subscription_id"], "left", null_safe=False)
    return joined.select(
        "transaction_date", "piano_uid", "term_id", "subscription_id", "monthly_amount_paid", "start_date",
        "subscription_trial_end_date", "user_access_expiration_date", "piano_status",
        offer_tenure("subscription_trial_end_date", F.col("transaction_date")).alias("tenure"),
    )


def monthly_refunds(ledger: DataFrame, as_of: dt.date, start: dt.date, end: dt.date) -> DataFrame:
    """Refund totals per geo and month; equal refunds of one subscription in a month count once."""
    d = utc_date("date")
    refunds = (
        ledger.filter(F.col("customer_type").isNotNull() & (F.lower(F.col("customer_type")) != "test"))
        .filter(F.col("tax_type") == "refund")
        .filter(before_day_after("date", as_of))
        .withColumn("_d", d)
        .filter(F.col("_d") <= lit_date(as_of))
        .withColumn("yearmonth", month_start("_d"))
        .filter((F.col("yearmonth") >= lit_date(start)) & (F.col("yearmonth") < lit_date(end)))
        .select("subscription_id", "yearmonth", "term_cadence", "geo", "package_type", "customer_type", "local_price")
        .distinct()
    )
    return refunds.groupBy("geo", "yearmonth").agg(money(F.sum("local_price")).alias("refund_amount"))


def match_refunds(ledger: DataFrame) -> DataFrame:
    """The payments that each refund cancels, latest first, one row per refund and payment.

    Payments of a subscription and currency pile up by date; a refund takes its amount off the top of the pile. Each payment
    is kept with the heights between which it lies, so what a refund takes of it follows from the pile's new height.
    What finds no payment is given with a null payment. Amounts are positive.

    Only subscriptions with a refund are gathered, each one's entries of a currency into one row.
    """
    cents = (F.abs("local_price") * 100).cast("bigint")
    payment = (F.col("tax_type") == "payment") & (F.col("local_price") > 0)
    refund = (F.col("tax_type") == "refund") & (F.col("local_price") < 0)
    keys = ["subscription_id", "currency"]
    refunded = ledger.filter((F.col("transaction_status") == "completed") & refund).select(*keys).distinct()
    entries = ledger.filter((F.col("transaction_status") == "completed") & (payment | refund)).join(refunded, keys, "left_semi")
    # A set: repeated entries count once. Sorted by date, payments before refunds, small amounts first.
    entry = F.struct("date", refund.alias("refund"), cents.alias("cents"))
    gathered = entries.groupBy(*keys).agg(F.sort_array(F.collect_set(entry)).alias("entries"))
    none = F.struct(
        F.array().cast("array<struct<date:timestamp,cents:bigint,low:bigint,high:bigint>>").alias("pile"),
        F.array().cast(
            "array<struct<refund_date:timestamp,refund:bigint,payment_date:timestamp,payment:bigint,cancelled:bigint>>"
        ).alias("matches"),
    )

    def next_entry(state, entry):
        pile = state["pile"]
        height = F.coalesce(F.get(pile, F.size(pile) - 1)["high"], F.lit(0).cast("bigint"))
        left = F.greatest(height - entry["cents"], F.lit(0).cast("bigint"))
        paid = F.struct(
            entry["date"].alias("date"), entry["cents"].alias("cents"), height.alias("low"),
            (height + entry["cents"]).alias("high"),
        )
        kept = F.transform(
            F.filter(pile, lambda p: p["low"] < left),
            lambda p: F.struct(p["date"], p["cents"], p["low"], F.least(p["high"], left).alias("high")),
        )
        cancelled = F.transform(
            F.filter(pile, lambda p: p["high"] > left),
            lambda p: F.struct(
                entry["date"].alias("refund_date"), entry["cents"].alias("refund"), p["date"].alias("payment_date"),
                p["cents"].alias("payment"), (p["high"] - F.greatest(p["low"], left)).alias("cancelled"),
            ),
        )
        unmatched = F.struct(
            entry["date"].alias("refund_date"), entry["cents"].alias("refund"),
            F.lit(None).cast("timestamp").alias("payment_date"), F.lit(None).cast("bigint").alias("payment"),
            (entry["cents"] - height).alias("cancelled"),
        )
        return F.struct(
            F.when(entry["refund"], kept).otherwise(F.concat(pile, F.array(paid))).alias("pile"),
            F.when(~entry["refund"], state["matches"])
            .when(entry["cents"] > height, F.concat(state["matches"], cancelled, F.array(unmatched)))
            .otherwise(F.concat(state["matches"], cancelled)).alias("matches"),
        )

    def amount(name: str):
        return (F.col(f"m.{name}").cast("decimal(20,0)") / 100).cast("decimal(18,2)")

    matched = gathered.select(*keys, F.explode(F.aggregate("entries", none, next_entry)["matches"]).alias("m"))
    return matched.select(
        *keys, "m.refund_date", amount("refund").alias("refund_amount"), "m.payment_date",
        amount("payment").alias("payment_amount"), amount("cancelled").alias("cancelled"),
    )


def realised_value(ledger: DataFrame, rates: DataFrame, last_month: dt.date) -> DataFrame:
    """What each month's new payers have brought in GBP by age in months, net of refunds, up to ``last_month``.

    A user belongs to the month of their first payment above 0. Repeated entries count once; where they name several
    users, the smallest id holds. ``rates`` is the daily grid, and entries without a rate add nothing.

    Entries are summed per user and month before a window looks for the first payment, so it sees one row per month of
    a user, however many entries an institutional account has.
    """
    entry = ["subscription_id", "currency", "tax_type", "date", "local_price"]
    month_end = dt.date(last_month.year + last_month.month // 12, last_month.month % 12 + 1, 1) - dt.timedelta(days=1)
    known = ledger.filter((F.col("transaction_status") == "completed") & before_day_after("date", month_end))
    once = known.groupBy(*entry).agg(F.min("piano_uid").alias("piano_uid")).withColumn("day", utc_date("date"))
    priced = convert_currency(once, rates, "day", "currency", "local_price", "gbp")
    pays = (F.col("tax_type") == "payment") & (F.col("local_price") > 0)
    monthly = priced.groupBy("piano_uid", month_start("day").alias("month")).agg(
        F.coalesce(F.max(pays), F.lit(False)).alias("pays"), F.coalesce(F.sum("gbp"), F.lit(0.0)).alias("gbp")
    )
    first = F.min(F.when(F.col("pays"), F.col("month"))).over(Window.partitionBy("piano_uid"))
    summed = monthly.withColumn("cohort_month", first).filter("month >= cohort_month").groupBy("cohort_month", "month").agg(
        F.count_if("pays").alias("paying_users"), F.sum("gbp").alias("gbp")
    )
    # Everybody pays in the first month, so its payers are the cohort.
    by_age = Window.partitionBy("cohort_month").orderBy("month")
    users = F.first("paying_users").over(by_age)
    total = F.sum("gbp").over(by_age)
    return fill_months(summed, ["cohort_month"], "month", ["paying_users", "gbp"], last_month).select(
        "cohort_month", month_diff("month", "cohort_month").alias("age"), users.alias("cohort_users"), "paying_users",
        # Sums of doubles may fall just short of a half, so their last digits go first.
        F.round(F.round("gbp", 9), 4).alias("net_gbp"),
        F.round(F.round(total / users, 9), 4).alias("cumulative_gbp_per_user"),
    )


def audit_access(details: DataFrame, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Subscriptions whose access and payments disagree on ``as_of``.

    Either the access goes on although no payment covers the day, or a payment covers days for which the access has
    ended. Payments that refunds cancel in full cover nothing. App subscriptions, tests, running trials and
    subscriptions without an end of access are not judged.
    """
    today = lit_date(as_of)
    payment = ["subscription_id", "currency", "payment_date", "payment_amount"]
    cancelled = match_refunds(ledger).filter("payment_date is not null").groupBy(*payment).agg(
        F.sum("cancelled").alias("cancelled")
    )
    cancelled = cancelled.filter("cancelled >= payment_amount").select(
        "subscription_id", "currency", F.col("payment_date").alias("date"), F.col("payment_amount").alias("local_price")
    )
    payments = ledger.filter((F.col("transaction_status") == "completed") & (F.col("tax_type") == "payment"))
    covered = join_on(payments, cancelled, cancelled.columns, "left_anti").groupBy("subscription_id").agg(
        utc_date(F.max("expires")).alias("paid_until")
    )
    judged = details.filter(
        ~F.col("package_type").eqNullSafe("App Subscription")
        & ~F.col("customer_type").eqNullSafe("Test")
        & F.coalesce(utc_date("subscription_trial_end_date") <= today, F.lit(True))
        & F.col("user_access_expiration_date").isNotNull()
    )
    access, paid = F.col("access_until"), F.col("paid_until")
    finding = F.when((access > today) & (paid.isNull() | (paid < today)), "unpaid access").when(
        (paid > today) & (access < today), "paid without access"
    )
    return (
        judged.withColumn("access_until", utc_date("user_access_expiration_date"))
        .join(covered, "subscription_id", "left")
        .withColumn("finding", finding)
        .filter("finding is not null")
        .select(
            "subscription_id", "piano_uid", "geo", "package_type", "access_until", "paid_until", "finding",
            F.date_diff("access_until", "paid_until").alias("gap_days"),
        )
    )


def ledger_tenure(ledger: DataFrame) -> DataFrame:
    """Both tenure definitions of every entry at its own date."""
    return ledger.select(
        "subscription_id",
        "date",
        "trial_cadence",
        "subscription_trial_end_date",
        flash_tenure("subscription_trial_end_date", "date", "trial_cadence").alias("flash_tenure"),
        offer_tenure("subscription_trial_end_date", utc_date("date")).alias("offer_tenure"),
    )


def user_month_spend(completed: DataFrame) -> DataFrame:
    """Completed amounts per user, month and plan-and-tenure group; refunds stay apart (tax_type is a key)."""
    return (
        completed.withColumn(
            "flash_tenure", flash_tenure("subscription_trial_end_date", "date", "trial_cadence")
        )
        .groupBy(*SPEND_KEYS)
        .agg(F.sum("local_price").cast("decimal(28,2)").alias("summed_local_price"))
    )


def payers_by_price(spend: DataFrame) -> DataFrame:
    """Users per plan-and-tenure group, month and amount paid."""
    return spend.groupBy(*PAYER_KEYS).agg(F.count(F.lit(1)).alias("user_count"))


def top_refund_amounts(spend: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` distinct non-positive per-user monthly amounts nearest zero, ranked."""
    amounts = spend.filter(F.col("summed_local_price") <= 0).select("summed_local_price").distinct()
    top = amounts.orderBy(F.col("summed_local_price").desc()).limit(k)
    w = Window.orderBy(F.col("summed_local_price").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "summed_local_price")


def completed_ledger_view(completed: DataFrame) -> DataFrame:
    return completed.select(
        "piano_uid", "subscription_id", "term_id", "tax_type", "local_price", "currency", "date", "year_month",
        "month_index",
    )
