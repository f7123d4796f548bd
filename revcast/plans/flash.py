"""Month-end flash jobs: recognised revenue from the ledger, expected renewals and new sign-ups,
and this month's estimate.

The flash reuses the budget's curves and sign-up forecast (built from the
same input folder) rather than fitting them a second time.
"""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast import config
from revcast.functions.dates import lit_date, utc_date
from revcast.functions.labels import classify_customer
from revcast.operators import fx, ledger, renewals, revenue, subscriptions, survival
from revcast.plans.budget import Budget
from revcast.plans.runner import run_concurrently
from revcast.sources.tables import completed_transactions, open_tables, read_curves, workspace, write_table


class Flash:
    """The stages of one flash run, built lazily and shared."""

    def __init__(self, spark: SparkSession, folder: str, scenario: config.Scenario = config.DEFAULT,
                 materialise: bool = False):
        self.spark = spark
        self.tables = open_tables(spark, folder)
        self.s = scenario
        self.budget = Budget(spark, folder, scenario, materialise)
        self.materialise = materialise
        self._cache: dict[str, DataFrame] = {}
        self.workspace = workspace(spark, f"flash-{scenario.name}")

    def _stage(self, name: str, build, always_write: bool = False) -> DataFrame:
        if name not in self._cache:
            df = build()
            if self.materialise or always_write:
                df = write_table(df, f"{self.workspace}/{name}")
            self._cache[name] = df
        return self._cache[name]

    # -- ledger -----------------------------------------------------------
    def completed(self) -> DataFrame:
        return completed_transactions(self.tables.ledger, self.s.load_date)

    def user_month_spend(self) -> DataFrame:
        return ledger.user_month_spend(self.completed())

    def payers(self) -> DataFrame:
        return self._stage("payers_by_price", lambda: ledger.payers_by_price(self.user_month_spend()))

    def schedule(self, write: bool = False) -> DataFrame:
        return self._stage(
            "revenue_schedule",
            lambda: revenue.recognise_revenue(self.payers(), self.budget.month_rates()),
            always_write=write,
        )

    # -- renewals and sign-ups ---------------------------------------------
    def renewals_due(self) -> DataFrame:
        return renewals.renewals_due(self.tables.details, self.s.load_date)

    def renewal_counts(self) -> DataFrame:
        return renewals.renewal_counts(self.renewals_due())

    def renewal_outlook(self, write: bool = False) -> DataFrame:
        return self._stage(
            "expected_renewals",
            lambda: renewals.expected_renewals(self.renewal_counts(), self.budget.curves()),
            always_write=write,
        )

    def renewals_on_schedule(self) -> DataFrame:
        month = self.budget.month_rates().filter(F.col("Date") == lit_date(self.s.flash_month))
        return renewals.renewals_on_schedule(
            self.renewals_due(), self.tables.ledger, self.budget.curves(), month, self.s.load_date
        )

    def daily_acquisition(self) -> DataFrame:
        return renewals.daily_acquisition(self.budget.signup_forecast())

    def upcoming(self, write: bool = False) -> DataFrame:
        return self._stage(
            "upcoming_transactions",
            lambda: renewals.upcoming_transactions(self.renewal_outlook(), self.daily_acquisition()),
            always_write=write,
        )

    def upcoming_revenue(self) -> DataFrame:
        # Billings fall on every day of the horizon's month, so the rates run to its end.
        last = self.s.horizon.replace(day=calendar.monthrange(self.s.horizon.year, self.s.horizon.month)[1])
        rates = fx.fill_rates(self.budget.daily_fx(), self.s.calendar_start, last)
        return renewals.upcoming_revenue(self.upcoming(), rates)

    def ratio_curves(self, stored: str | None = None) -> DataFrame:
        """Curves per geo, cadence and term type: those of the CSV file ``stored``, or else fitted from the snapshots."""
        keys = ("geo", "term_cadence", "term_type")
        if stored:
            return read_curves(self.spark, stored).select(
                "geo", F.col("cadence").alias("term_cadence"), "term_type", "month_index",
                F.col("average_retention_rates_smoothed").alias("retention_curve_rate"),
            )
        obs = subscriptions.survival_observations(self.budget.curve_subscriptions(), self.s.run_date, keys)
        return survival.kaplan_meier(obs, keys, self.s.curve_extension_months)

    def expected_renewals_by_ratio(self, stored_curves: str | None = None) -> DataFrame:
        return renewals.expected_renewals_by_ratio(self.renewals_due(), self.ratio_curves(stored_curves))

    # -- this month ---------------------------------------------------------
    def run_rate(self) -> DataFrame:
        return renewals.run_rate(self.tables.ledger)

    def estimate_parts(self) -> DataFrame:
        """This month's booked, run-rate and renewal revenue per geo, currency and customer type, local and GBP.

        Booked is what the schedule recognises this month. The run rate extends new payments, refunds and single
        donations to the month's end. Renewals due after the latest ledger day count at the amount last paid. All
        three are recognised revenue, so an annual payment adds a twelfth.
        """
        keys = ["geo", "currency", "customer_type", "is_donation"]
        month = lit_date(self.s.flash_month)
        donation = F.coalesce(F.col("customer_type") == "Donation", F.lit(False)).alias("is_donation")
        booked = self.schedule().filter(F.col("year_month") == month).groupBy("geo", "currency", "customer_type", donation).agg(
            F.sum("amortised_revenue").alias("booked_revenue")
        )
        latest = self.completed().select(F.max(utc_date("date"))).scalar()
        later = self.renewals_on_schedule().filter(F.col("billing_date") > latest)
        renewal = later.groupBy("geo", "currency", "customer_type", donation).agg(
            F.sum("expected_revenue").alias("renewal_revenue")
        )
        parts = booked.unionByName(renewals.run_rate_revenue(self.tables.ledger), allowMissingColumns=True).unionByName(
            renewal, allowMissingColumns=True
        )
        amounts = ("booked_revenue", "run_rate_revenue", "renewal_revenue")
        est = parts.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in amounts]).withColumn(
            "estimated_revenue", F.col("booked_revenue") + F.col("run_rate_revenue") + F.col("renewal_revenue")
        ).withColumn("year_month", month)
        rates = self.budget.month_rates().filter(F.col("Date") == month)
        est = fx.convert_currency(est, rates, "year_month", "currency", "estimated_revenue", "gbp_estimated_revenue")
        return fx.convert_currency(est, rates, "year_month", "currency", "booked_revenue", "gbp_booked_revenue")

    def month_end_estimate(self) -> DataFrame:
        """This month's recognised revenue as it will stand at the month's end, per geo and currency."""
        amounts = (
            "booked_revenue", "run_rate_revenue", "renewal_revenue", "estimated_revenue", "gbp_booked_revenue",
            "gbp_estimated_revenue",
        )
        return self.estimate_parts().groupBy("year_month", "geo", "currency").agg(*[F.sum(c).alias(c) for c in amounts])

    def flash_summary(self) -> DataFrame:
        """This month's GBP revenue by geo and donation flag: booked, added, subscriber and trialist base, refunds."""
        month = lit_date(self.s.flash_month)
        rows = self.schedule().filter(F.col("year_month") == month).withColumn(
            "is_donation", F.coalesce(F.col("customer_type") == "Donation", F.lit(False))
        )
        payment = F.col("summed_local_price") >= 0
        subscriber = payment & ~F.col("is_donation")
        booked = rows.groupBy("geo", "is_donation").agg(
            F.sum(F.when(payment, F.col("gbp_amortised_revenue"))).alias("booked_gbp_revenue"),
            F.sum(F.when(subscriber, F.col("user_base"))).alias("subscriber_base"),
            F.sum(F.when(subscriber & (F.col("flash_tenure") == "trialist"), F.col("user_base"))).alias("trialist_base"),
            F.sum(F.when(~payment, F.col("gbp_amortised_revenue"))).alias("refunds_gbp"),
        )
        added = self.estimate_parts().groupBy("geo", "is_donation").agg(
            F.sum(F.col("gbp_estimated_revenue") - F.col("gbp_booked_revenue")).alias("added_gbp_revenue")
        )
        both = booked.unionByName(added, allowMissingColumns=True).groupBy("geo", "is_donation")
        return both.agg(
            F.sum("booked_gbp_revenue").alias("booked_gbp_revenue"),
            F.coalesce(F.sum("added_gbp_revenue"), F.lit(0.0)).alias("added_gbp_revenue"),
            F.coalesce(F.sum("subscriber_base"), F.lit(0)).cast("bigint").alias("subscriber_base"),
            F.coalesce(F.sum("trialist_base"), F.lit(0)).cast("bigint").alias("trialist_base"),
            F.coalesce(F.sum("refunds_gbp"), F.lit(0.0)).alias("refunds_gbp"),
        )


# ---------------------------------------------------------------------------
# Jobs: (spark, folder) -> DataFrame
# ---------------------------------------------------------------------------


def completed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Completed ledger entries with the subscription's age in months at the load date."""
    return ledger.completed_ledger_view(Flash(spark, folder).completed())


def ledger_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger entry tagged trialist or tenured at its own date, in both definitions."""
    return ledger.ledger_tenure(open_tables(spark, folder).ledger)


def user_month_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Completed amounts per user, month and plan-and-tenure group."""
    return Flash(spark, folder).user_month_spend()


def payers_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """Users per plan-and-tenure group, month and amount paid."""
    return Flash(spark, folder).payers()


def recognised_revenue_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger revenue recognised month by month with payer base and GBP value; written for reuse."""
    return Flash(spark, folder).schedule(write=True)


def renewals_due(spark: SparkSession, folder: str) -> DataFrame:
    """Current subscriptions due to renew this month."""
    return Flash(spark, folder).renewals_due().select(*renewals.DUE_COLUMNS)


def renewal_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions due to renew per geo, billing date, age and plan."""
    return Flash(spark, folder).renewal_counts()


def renewal_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Expected renewals this month from the curves' step rates; written for reuse."""
    return Flash(spark, folder).renewal_outlook(write=True)


def renewals_on_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions due this month at the amount that each last paid, with what the renewal adds to this month's revenue."""
    return Flash(spark, folder).renewals_on_schedule()


def customer_class(spark: SparkSession, folder: str) -> DataFrame:
    """Customer class of each current subscription from its package name, and whether it agrees."""
    details = open_tables(spark, folder).details
    cls = classify_customer("package_type")
    return details.select(
        "subscription_id", "package_type", "customer_type", cls.alias("customer_class"),
        F.coalesce(cls == F.col("customer_type"), F.lit(False)).alias("agrees"),
    )


def daily_acquisition_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast monthly sign-ups spread evenly over the days of their month."""
    return Flash(spark, folder).daily_acquisition()


def upcoming_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Expected billings by due date: renewals plus daily sign-ups; written for reuse."""
    return Flash(spark, folder).upcoming(write=True)


def upcoming_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each expected billing priced per user and converted to GBP."""
    return Flash(spark, folder).upcoming_revenue()


def expected_renewals_by_ratio(spark: SparkSession, folder: str, stored_curves: str | None = None) -> DataFrame:
    """Due users times the next-to-current survival ratio of geo, cadence and term-type curves.

    ``stored_curves`` names a CSV file of curves that were fitted and smoothed before; without it they are fitted anew.
    """
    return Flash(spark, folder).expected_renewals_by_ratio(stored_curves)


def run_rate(spark: SparkSession, folder: str) -> DataFrame:
    """This month's new subscriptions, refunds and single donations extrapolated to the month's end."""
    return Flash(spark, folder).run_rate()


def month_end_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """This month's estimated recognised revenue per geo and currency, local and GBP."""
    return Flash(spark, folder).month_end_estimate()


def flash_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """This month's revenue by geo and donation flag."""
    return Flash(spark, folder).flash_summary()


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per term: paid, payer-base value and recognised revenue, and whether they agree."""
    f = Flash(spark, folder)
    return revenue.reconcile_revenue(f.schedule(), f.payers())


def top_refund_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The five distinct non-positive per-user monthly amounts nearest zero."""
    return ledger.top_refund_amounts(Flash(spark, folder).user_month_spend())


def product_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The kinds of product with completed ledger entries, flagged as donation or subscriber by term type."""
    kinds = Flash(spark, folder).completed().select("term_type", "package_type", "customer_type", "currency").distinct()
    return kinds.withColumn(
        "is_donation", F.coalesce(F.col("term_type").isin(list(config.DONATION_TERM_TYPES)), F.lit(False))
    ).withColumn(
        "is_subscriber", F.coalesce(F.col("term_type").isin(list(config.SUBSCRIBER_TERM_TYPES)), F.lit(False))
    )


def flash_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The whole flash: intermediate tables are written once, then this month's estimate is returned."""
    f = Flash(spark, folder, materialise=True)
    # Shared inputs first; then the two independent products are written side by side.
    f.budget.fx_grid(), f.budget.curves(), f.budget.signup_forecast()
    run_concurrently([f.schedule, f.renewal_outlook])
    f.upcoming()
    return f.month_end_estimate()
