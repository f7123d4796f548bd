"""Budget forecast jobs.

Each public function takes a Spark session and the folder of input tables
(or open ones, such as ``ingest.IngestedTables``) and returns a DataFrame;
the heavy intermediate tables (curves, cohort panel) can be written once to the run's workspace and re-read, which both
cuts the lineage and lets later stages reuse them.
"""

from __future__ import annotations

import dataclasses
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast import config
from revcast.functions.dates import lit_date
from revcast.functions.labels import budget_cadence_months, currency_for
from revcast.functions.numeric import safe_divide
from revcast.operators import acquisition, cohorts, forecasts, fx, kpis, ledger, revenue, subscriptions, survival
from revcast.operators.joins import join_on
from revcast.plans.runner import run_concurrently
from revcast.sources.tables import open_tables, snapshot_at, workspace, write_table


# What curves and cohort panel need of a subscription.
SUBSCRIPTION_COLUMNS = tuple(dict.fromkeys(
    ("subscription_id", "start_date", "fixed_expiry_date", "is_blacklisted", "term_type")
    + config.CURVE_KEYS + config.COHORT_KEYS
))


class Budget:
    """The stages of one budget run over one folder of inputs, built lazily and shared.

    With ``materialise`` (whole runs, which read each stage many times) every
    stage is written to the run's workspace and re-read: later stages do not
    recompute it from the inputs, and a lost executor never replays the
    lineage behind it. A single job keeps its stages in one plan, which is
    cheaper when each stage has one consumer.
    """

    def __init__(self, spark: SparkSession, folder: str, scenario: config.Scenario = config.DEFAULT,
                 materialise: bool = False):
        self.spark = spark
        self.tables = open_tables(spark, folder)
        self.s = scenario
        self.materialise = materialise
        self._cache: dict[str, DataFrame] = {}
        self.workspace = workspace(spark, f"budget-{scenario.name}")

    # -- plumbing ---------------------------------------------------------
    def _stage(self, name: str, build, always_write: bool = False) -> DataFrame:
        if name not in self._cache:
            df = build()
            if self.materialise or always_write:
                df = write_table(df, f"{self.workspace}/{name}")
            self._cache[name] = df
        return self._cache[name]

    def prepare(self) -> "Budget":
        """Builds the stages that depend on none but the subscriptions side by side (each writes its own table)."""
        self.curve_subscriptions()
        run_concurrently([self.curves, self.panel, self.fx_grid, self.offer_count_forecast, self.monthly_refunds])
        return self

    def revised(self, **settings) -> "Budget":
        """This run with other settings, on the stages built so far; these must not depend on the settings."""
        other = Budget(self.spark, self.tables, dataclasses.replace(self.s, **settings), self.materialise)
        other._cache.update(self._cache)
        return other

    # -- subscriptions ----------------------------------------------------
    def run_date_subscriptions(self) -> DataFrame:
        return subscriptions.run_date_subscriptions(self.tables.snapshots, self.s.run_date)

    def eligible(self) -> DataFrame:
        return subscriptions.eligible_subscriptions(self.run_date_subscriptions())

    def adjusted_expiry(self) -> DataFrame:
        return subscriptions.adjusted_expiry(self.run_date_subscriptions(), self.s)

    def curve_subscriptions(self) -> DataFrame:
        return self._stage(
            "subscriptions",
            lambda: subscriptions.eligible_with_expiry(self.tables.snapshots, self.s).select(*SUBSCRIPTION_COLUMNS),
        )

    def survival_observations(self) -> DataFrame:
        return subscriptions.survival_observations(self.curve_subscriptions(), self.s.run_date)

    # -- curves -----------------------------------------------------------
    def curves(self, write: bool = False) -> DataFrame:
        def build():
            fitted = survival.kaplan_meier(
                self.survival_observations(), config.CURVE_KEYS, self.s.curve_extension_months
            )
            if self.s.fitted_tails:
                return survival.fit_tails(fitted, config.CURVE_KEYS, self.s.curve_extension_months)
            return fitted

        return self._stage("retention_curves", build, always_write=write)

    # -- cohort base ------------------------------------------------------
    def base_subscriptions(self) -> DataFrame:
        subs = self.curve_subscriptions().filter(subscriptions.in_base())
        return cohorts.base_cohort_rows(subs, self.s.cutoff)

    def panel(self, write: bool = False) -> DataFrame:
        return self._stage(
            "cohort_panel",
            lambda: cohorts.cohort_panel(
                self.base_subscriptions(), self.s.horizon, self.s.mask_actuals_from,
                null_expiry_active=self.s.null_expiry_active,
            ),
            always_write=write,
        )

    def subscription_month_activity(self) -> DataFrame:
        return cohorts.subscription_month_activity(self.base_subscriptions(), self.s.horizon)

    def projection(self) -> DataFrame:
        def build():
            joined = cohorts.attach_curves(self.panel(), self.curves())
            return cohorts.project_cohorts(joined, self.s.cutoff)

        return self._stage("cohort_projection", build)

    # -- exchange rates ---------------------------------------------------
    def daily_fx(self) -> DataFrame:
        return fx.daily_rates(self.tables.fx, self.s.run_date)

    def fx_grid(self) -> DataFrame:
        return self._stage(
            "fx_daily",
            lambda: fx.fill_rates(self.daily_fx(), self.s.calendar_start, self.s.horizon),
        )

    def month_rates(self) -> DataFrame:
        return fx.month_start_rates(self.fx_grid())

    # -- revenue of cohorts ------------------------------------------------
    def cohort_revenue(self, projection: DataFrame) -> DataFrame:
        """Amortised local and GBP revenue per cohort-month (trial price over trial months for trialists)."""
        t, m = F.col("trial_duration_months"), F.col("month_index")
        trialist = F.coalesce((t != 0) & (m < t), F.lit(False))
        amount = F.when(trialist, F.col("trial_price_value")).otherwise(F.col("term_price_value")).cast("double")
        months = F.when(trialist, t).otherwise(budget_cadence_months("term_cadence"))
        per_month = F.when(months.isNull() | (months == 0), F.lit(None).cast("double")).otherwise(
            safe_divide(amount, months.cast("double"))
        )
        df = (
            projection.withColumn("payment_currency", currency_for("geo"))
            .withColumn("is_trialist", trialist)
            .withColumn("paying_amount", amount)
            .withColumn("current_tenure_cadence", months)
            .withColumn("amortised_paying_amount", per_month)
            .withColumn("predicted_amortised_revenue", per_month * F.col("predicted_active_users"))
        )
        return fx.convert_currency(
            df,
            self.month_rates(),
            "calendar_month",
            "payment_currency",
            "predicted_amortised_revenue",
            "converted_predicted_amortised_revenue",
            default=1.0,
            rate_col="GBP_Conversion",
        )

    def existing_outlook(self) -> DataFrame:
        rev = self.cohort_revenue(self.projection()).filter(
            F.col("calendar_month").between(lit_date(self.s.first_forecast_month), lit_date(self.s.horizon))
        )
        return rev.groupBy("calendar_month").agg(
            F.sum("predicted_active_users").alias("predicted_active_users"),
            F.coalesce(F.sum("converted_predicted_amortised_revenue"), F.lit(0.0)).alias("gbp_revenue"),
        )


    # -- sign-ups ----------------------------------------------------------
    def month_zero(self) -> DataFrame:
        return self.panel().filter(F.col("month_index") == 0)

    def signup_forecast(self) -> DataFrame:
        return self._stage(
            "signup_forecast",
            lambda: forecasts.forecast_signups(
                self.month_zero(), config.PLAN_KEYS, config.SIGNUP_WEIGHTS, self.s.cutoff, self.s.forecast_months
            ),
        )

    def assumption_traffic(self) -> DataFrame:
        return acquisition.assumption_traffic(self.tables.read(self.s.traffic_table), self.s.traffic_after)

    def channel_rows(self) -> DataFrame:
        return acquisition.channel_signups(
            self.tables.read(self.s.traffic_table), self.tables.channel_rates, self.tables.channel_shares,
            self.s.traffic_after, self.s.derived_channel_from, self.s.derived_channel_to,
        )

    def traffic_signups(self) -> DataFrame:
        return acquisition.traffic_signups(self.channel_rows())

    def traffic_with_uplift(self) -> DataFrame:
        return acquisition.add_uplift(self.traffic_signups(), self.tables.read(self.s.uplift_table))

    def monthly_signup_totals(self) -> DataFrame:
        return self.traffic_with_uplift() if self.s.use_uplift else self.traffic_signups()

    def plan_mix(self) -> DataFrame:
        plans = acquisition.current_plans(self.panel(), self.s.plan_rules, self.s.mix_since)
        return acquisition.plan_mix(plans)

    def plan_allocation(self) -> DataFrame:
        allocated = acquisition.allocate_by_mix(self.monthly_signup_totals(), self.plan_mix())
        return acquisition.zero_out(allocated, self.s.zeroed_plan)

    def override_forecast(self) -> DataFrame:
        return acquisition.override_forecast(self.signup_forecast(), self.plan_allocation())

    def trial_plan_tags(self) -> DataFrame:
        return acquisition.tag_trial_plans(self.override_forecast())

    def new_cohort_sizes(self) -> DataFrame:
        sizes = self.override_forecast()
        return acquisition.zero_out(sizes, self.s.zeroed_plan, ("new_users",)) if self.s.zero_whole_plan else sizes

    def new_cohorts(self) -> DataFrame:
        return acquisition.extend_cohorts(self.new_cohort_sizes(), self.s.horizon)

    def combined_projection(self) -> DataFrame:
        def build():
            aligned = acquisition.align_new_cohorts(self.new_cohorts())
            combined = acquisition.combine_cohorts(self.panel(), aligned)
            joined = cohorts.attach_curves(combined, self.curves())
            return cohorts.project_cohorts(joined, self.s.cutoff)

        return self._stage("combined_projection", build)

    def cohort_revenue_forecast(self) -> DataFrame:
        return self.cohort_revenue(self.combined_projection())

    # -- offers and refunds -------------------------------------------------
    def deduped_ledger(self) -> DataFrame:
        return ledger.dedupe_transactions(self.tables.ledger, self.s.run_date)

    def net_payments(self) -> DataFrame:
        return ledger.net_daily_payments(self.tables.ledger, self.s.run_date)

    def offer_counts(self) -> DataFrame:
        net = ledger.net_daily_payments(self.tables.ledger, self.s.run_date, self.s.offer_history_start)
        return ledger.offer_counts(net, config.OFFER_PRICES, self.s.offer_history_start)

    def attach_subscription(self) -> DataFrame:
        subs = subscriptions.run_date_subscriptions(self.tables.snapshots, self.s.run_date)
        return ledger.attach_subscription(self.net_payments(), subs)

    def offer_count_forecast(self) -> DataFrame:
        return self._stage(
            "offer_count_forecast",
            lambda: forecasts.forecast_offers(
                self.offer_counts(), config.OFFER_KEYS, self.s.offer_history_start, self.s.offer_history_end,
                self.s.offer_window, self.s.forecast_months,
            ),
        )

    def offer_revenue(self) -> DataFrame:
        return revenue.offer_revenue(
            self.offer_count_forecast(), self.month_rates(), self.s.offer_revenue_from, config.OFFER_KEYS
        )

    def monthly_refunds(self) -> DataFrame:
        return self._stage(
            "monthly_refunds",
            lambda: ledger.monthly_refunds(self.tables.ledger, self.s.run_date, self.s.calendar_start, self.s.refund_end),
        )

    def refund_forecast(self) -> DataFrame:
        return forecasts.forecast_refunds(self.monthly_refunds(), ("geo",), self.s.refund_window, self.s.forecast_months)

    def refund_outlook(self) -> DataFrame:
        return revenue.refund_outlook(self.monthly_refunds(), self.refund_forecast(), self.month_rates())

    # -- KPIs ---------------------------------------------------------------
    def kpi_rows(self) -> DataFrame:
        return kpis.cohort_kpis(self.combined_projection(), self.s.first_forecast_month,
                               require_trial=self.s.conversions_require_trial)

    def fact_table(self) -> DataFrame:
        return self._stage(
            "kpi_facts",
            lambda: kpis.forecast_facts(
                kpis.cohort_kpis(self.cohort_revenue_forecast(), self.s.first_forecast_month,
                                 require_trial=self.s.conversions_require_trial)
            ),
        )

    def churn_rate_report(self) -> DataFrame:
        return kpis.churn_rate(kpis.cohort_kpis(self.projection(), self.s.first_forecast_month))

    def forecast_summary(self) -> DataFrame:
        rev = self.cohort_revenue(self.projection()).filter(
            F.col("calendar_month").between(lit_date(self.s.first_forecast_month), lit_date(self.s.horizon))
        )
        return kpis.summary_by_package_year(rev)


# ---------------------------------------------------------------------------
# Jobs: (spark, folder) -> DataFrame
# ---------------------------------------------------------------------------

SNAPSHOT_COLUMNS = (
    "run_date", "subscription_id", "piano_uid", "term_id", "package_type", "customer_type", "geo",
    "term_cadence", "piano_status", "start_date", "user_access_expiration_date", "is_blacklisted",
)


def snapshot_at_run_date(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot taken on the run date, rows unchanged."""
    s = config.DEFAULT
    return snapshot_at(open_tables(spark, folder).snapshots, s.run_date).select(*SNAPSHOT_COLUMNS)


def eligible_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Run-date subscriptions that count for curves, and whether they also enter the cohort base."""
    return Budget(spark, folder).eligible()


def adjusted_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Expiry pulled back for payment failures and a fixed share of active subscriptions in grace."""
    return Budget(spark, folder).adjusted_expiry()


def survival_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Per eligible subscription: curve keys, months survived, churned by the run date."""
    return Budget(spark, folder).survival_observations()


def retention_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier curve per package, trial length and cadence, extended 24 months; written for reuse."""
    return Budget(spark, folder).curves(write=True)


def cohort_base_build(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort-by-month panel of active and total users to the horizon; written for reuse."""
    return Budget(spark, folder).panel(write=True)


def subscription_month_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each base subscription with every month from its start to the horizon, flagged active."""
    return Budget(spark, folder).subscription_month_activity()


PROJECTION_COLUMNS = config.COHORT_KEYS + (
    "calendar_month", "month_index", "active_users", "piecewise_retention_rate", "predicted_active_users",
)


def cohort_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Existing cohorts projected month by month with their curves' step rates."""
    return Budget(spark, folder).projection().select(*PROJECTION_COLUMNS)


def existing_cohort_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers and GBP revenue of existing cohorts per forecast month."""
    return Budget(spark, folder).existing_outlook()


def daily_fx_max(spark: SparkSession, folder: str) -> DataFrame:
    """Highest GBP quote per day and currency up to the run date."""
    return Budget(spark, folder).daily_fx()


def fx_daily_table(spark: SparkSession, folder: str) -> DataFrame:
    """Daily GBP rate per currency over the budget calendar, last quote carried forward."""
    return Budget(spark, folder).fx_grid()


def signup_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sign-ups per plan for 27 months: fed-back weighted mean of the last six months."""
    return Budget(spark, folder).signup_forecast()


def traffic_signup_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """New subscribers per month from forecast page views, conversion rates and channel shares."""
    return Budget(spark, folder).traffic_signups()


def add_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic-driven monthly sign-ups plus externally supplied extra sign-ups."""
    return Budget(spark, folder).traffic_with_uplift()


def current_plan_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of recent sign-ups taken by each current plan."""
    return Budget(spark, folder).plan_mix()


def plan_signup_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic-driven sign-ups split over current plans, with the mis-set plan zeroed."""
    return Budget(spark, folder).plan_allocation()


def override_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline sign-up forecast with the traffic-driven allocation where it exists."""
    return Budget(spark, folder).override_forecast()


def trial_plan_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast new cohorts labelled trialist or non-trialist by plan."""
    return Budget(spark, folder).trial_plan_tags()


def extend_new_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Each forecast new cohort expanded to the horizon; fails on a duplicate cohort."""
    return Budget(spark, folder).new_cohorts()


def new_cohort_plan_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocation, override, zeroing and extension of new cohorts, aligned to the panel's columns."""
    return acquisition.align_new_cohorts(Budget(spark, folder).new_cohorts())


def combined_cohort_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Existing and new cohorts projected together to the horizon."""
    return Budget(spark, folder).combined_projection().select(
        *config.COHORT_KEYS, "calendar_month", "month_index", "active_users", "predicted_active_users"
    )


def cohort_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Amortised local and GBP revenue per cohort and month for existing plus new cohorts."""
    return Budget(spark, folder).cohort_revenue_forecast().select(
        *config.COHORT_KEYS, "calendar_month", "month_index", "predicted_active_users", "is_trialist",
        "paying_amount", "current_tenure_cadence", "amortised_paying_amount", "GBP_Conversion",
        "predicted_amortised_revenue", "converted_predicted_amortised_revenue",
    )


def dedupe_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries made distinct by day, tests and entries after the run date removed."""
    return Budget(spark, folder).deduped_ledger()


def net_daily_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds netted against payments per subscription and day."""
    return Budget(spark, folder).net_payments()


def offer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription payments at an offer price per offer key and month since 2024."""
    return Budget(spark, folder).offer_counts()


def attach_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's net payment with its subscription's dates and a trialist tag."""
    return Budget(spark, folder).attach_subscription()


def monthly_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly refund totals per geo, equal refunds of one subscription in a month counted once."""
    return Budget(spark, folder).monthly_refunds()


def offer_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Offer counts per key: 21 months of history and 27 forecast months."""
    return Budget(spark, folder).offer_count_forecast()


def refund_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly refunds per geo for 27 months: unrounded mean of the last six values, fed back."""
    return Budget(spark, folder).refund_forecast()


def offer_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Amortised GBP revenue of annual discount offers from 2025-01."""
    return Budget(spark, folder).offer_revenue()


def refund_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and forecast refunds per geo in GBP."""
    return Budget(spark, folder).refund_outlook()


COHORT_MONTH = config.COHORT_KEYS + ("calendar_month",)


def previous_period_users(spark: SparkSession, folder: str) -> DataFrame:
    """Last month's actual and predicted users beside every cohort-month of the projection."""
    return cohorts.previous_period(Budget(spark, folder).projection()).select(
        *COHORT_MONTH, "previous_active_users", "previous_predicted_active_users"
    )


def trial_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Whether users are in trial, and whether churn counts as trial churn, per cohort-month."""
    return cohorts.trial_flags(Budget(spark, folder).projection()).select(
        *COHORT_MONTH, "month_index", "is_trialist", "churn_is_trialist"
    )


def acquisition_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """New users acquired per cohort-month in the forecast period."""
    return Budget(spark, folder).kpi_rows().select(*COHORT_MONTH, "acquisition")


def churn_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Users lost per cohort-month: last month's predicted users minus this month's."""
    return Budget(spark, folder).kpi_rows().select(*COHORT_MONTH, "previous_predicted_active_users", "churn")


def trial_conversion_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted users in the month where age equals trial length."""
    return Budget(spark, folder).kpi_rows().select(*COHORT_MONTH, "trialist_conversions")


def kpi_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Users, revenue and KPIs summed over the report dimensions per month."""
    return Budget(spark, folder).fact_table()


def churn_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Churn, users and previous users of existing cohorts per report keys and month, with churn rate."""
    return Budget(spark, folder).churn_rate_report()


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Existing-cohort user-months and GBP revenue by package and year in the forecast months."""
    return Budget(spark, folder).forecast_summary()


def arpu(spark: SparkSession, folder: str) -> DataFrame:
    """GBP revenue per predicted user per forecast month for existing cohorts."""
    return kpis.arpu(Budget(spark, folder).existing_outlook())


def segment_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The retention curve of the digital, 6-month-trial, annual segment."""
    curves = Budget(spark, folder).curves()
    return survival.segment_slice(
        curves, package_type="DIGITAL Subscriber", trial_duration_months=6, term_cadence="year"
    ).select("month_index", "retention_curve_rate", "piecewise_retention_rate")


def sample_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of five retention curves drawn with a fixed seed."""
    curves = Budget(spark, folder).curves()
    return survival.sample_segments(curves).select(*config.CURVE_KEYS, "month_index", "retention_curve_rate")


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile survival duration per curve segment."""
    return survival.duration_quantiles(Budget(spark, folder).survival_observations())


# ---------------------------------------------------------------------------
# Whole runs
# ---------------------------------------------------------------------------

SHARED_STAGES = (
    "subscriptions", "cohort_panel", "fx_daily", "signup_forecast", "offer_count_forecast", "monthly_refunds",
)
# Settings that none of the shared stages reads.
UNSHARED_SETTINGS = frozenset((
    "name", "curve_extension_months", "fitted_tails", "use_uplift", "zeroed_plan", "traffic_table", "uplift_table",
    "conversions_require_trial", "zero_whole_plan",
))
CURVE_SETTINGS = frozenset(("curve_extension_months", "fitted_tails"))


def monthly_summary(b: Budget) -> DataFrame:
    """One row per forecast month: users, acquisition, churn, and cohort, offer and refund revenue in GBP."""
    first, last = lit_date(b.s.first_forecast_month), lit_date(b.s.horizon)
    facts = b.fact_table().filter(F.col("calendar_month").between(first, last))
    cohort = facts.groupBy("calendar_month").agg(
        F.sum("predicted_active_users").alias("predicted_active_users"),
        F.sum("acquisition").alias("acquisition"),
        F.sum("churn").alias("churn"),
        F.sum("trialist_conversions").alias("trialist_conversions"),
        F.sum("converted_predicted_amortised_revenue").alias("cohort_gbp_revenue"),
    )
    offers = b.offer_revenue().groupBy(F.col("transaction_month").alias("calendar_month")).agg(
        F.sum("gbp_amortised_revenue").alias("offer_gbp_revenue")
    )
    refunds = b.refund_outlook().groupBy(F.col("yearmonth").alias("calendar_month")).agg(
        F.sum("gbp_refund_amount").alias("refund_gbp_amount")
    )
    out = join_on(join_on(cohort, offers, ["calendar_month"]), refunds, ["calendar_month"])
    return out.withColumn("scenario", F.lit(b.s.name)).select(
        "scenario", "calendar_month", "predicted_active_users", "acquisition", "churn", "trialist_conversions",
        "cohort_gbp_revenue", F.coalesce("offer_gbp_revenue", F.lit(0.0)).alias("offer_gbp_revenue"),
        F.coalesce("refund_gbp_amount", F.lit(0.0)).alias("refund_gbp_amount"),
    )


def publish_reports(b: Budget, target: str | None = None) -> DataFrame:
    """Writes the standard, base, offers, refunds, acquisition and churn views as replaced CSV reports.

    Returns one row per report with its path and row count.
    """
    from revcast.sources import export

    target = target or f"{b.workspace}/reports"
    kpi = kpis.cohort_kpis(b.cohort_revenue_forecast(), b.s.first_forecast_month,
                           require_trial=b.s.conversions_require_trial)
    views = {
        "standard": export.report_view("standard", kpi, b.s.first_forecast_month),
        "base": export.report_view("base", kpi, b.s.first_forecast_month),
        "offers": b.offer_revenue(),
        "refunds": b.refund_outlook(),
        "acquisition": export.report_view("acquisition", kpi, b.s.first_forecast_month),
        "churn": export.report_view("churn", b.churn_rate_report(), b.s.first_forecast_month),
    }
    def publish(name: str, view: DataFrame) -> DataFrame:
        path = f"{target}/{name}"
        written = export.write_report(export.export_ready(view).orderBy(*view.columns), path)
        return written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"
        )

    # The views share only stages already written above, so their files are written side by side.
    rows = run_concurrently([functools.partial(publish, name, view) for name, view in views.items()])
    index = rows[0]
    for row in rows[1:]:
        index = index.unionByName(row)
    return index


def budget_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The whole budget: stages written once, report views published, monthly summary returned."""
    b = Budget(spark, folder, materialise=True).prepare()
    summary = monthly_summary(b)
    # The summary and the reports read the same written stages, so both are produced side by side.
    _, written = run_concurrently([
        lambda: publish_reports(b).collect(),
        lambda: write_table(summary, f"{b.workspace}/monthly_summary"),
    ])
    return written


def scenario_set(base: config.Scenario = config.DEFAULT) -> list[config.Scenario]:
    """The assumption sets run side by side: base, longer curve extension, uplift, zeroed EUR plan, revised traffic.

    The longer extension leaves the summary as it is: beyond a curve's end everybody stays, and so they do along its
    flat extension. It is run to show just that.
    """
    return [
        base,
        dataclasses.replace(base, name="extension_28", curve_extension_months=28),
        dataclasses.replace(base, name="uplift", use_uplift=True),
        dataclasses.replace(
            base, name="zeroed_eur99", zeroed_plan={"geo": "EUR", "term_cadence": "year", "term_price": "EUR99.00"}
        ),
        dataclasses.replace(base, name="revised_traffic", traffic_table="traffic_revised"),
    ]


def run_scenarios(spark: SparkSession, folder: str, scenarios=None) -> DataFrame:
    """The budget under each scenario, stacked with a ``scenario`` key.

    A scenario that differs from the first one only in settings that the panel, FX grid, baseline sign-ups, offer and
    refund series don't read takes these from it; any other builds its own.
    """
    scenarios = scenarios or scenario_set()
    base = Budget(spark, folder, scenarios[0], materialise=True).prepare()
    base.signup_forecast()
    runs = []
    for s in scenarios:
        b = base if s is scenarios[0] else Budget(spark, folder, s, materialise=True)
        changed = {f.name for f in dataclasses.fields(s) if getattr(s, f.name) != getattr(scenarios[0], f.name)}
        if changed <= UNSHARED_SETTINGS:
            for name in SHARED_STAGES:
                b._cache.setdefault(name, base._cache[name])
            if not changed & CURVE_SETTINGS:
                b._cache.setdefault("retention_curves", base._cache["retention_curves"])
        runs.append(b)

    def summarise(b: Budget) -> DataFrame:
        return write_table(monthly_summary(b), f"{b.workspace}/monthly_summary")

    # Each scenario builds its own remaining stages in its own workspace, so the runs proceed side by side.
    parts = run_concurrently([functools.partial(summarise, b) for b in runs])
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def budget_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly budget summaries of every scenario, stacked."""
    return run_scenarios(spark, folder)


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the report views of a budget run; one row per written report."""
    return publish_reports(Budget(spark, folder, materialise=True).prepare())


def export_ready_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """The existing-cohort outlook made file-safe and written as one CSV file with a header."""
    from revcast.sources import export

    b = Budget(spark, folder)
    ready = export.export_ready(b.existing_outlook())
    # The outlook has one row per forecast month, so a single file is bounded by the calendar.
    return export.write_report(ready, f"{b.workspace}/existing_cohort_outlook_csv", single_file=True)
