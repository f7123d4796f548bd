"""Jobs that look behind the forecasts: their accuracy, their joins, what a plan is worth, and how revenue moves."""

from __future__ import annotations

import dataclasses
import datetime as dt
import itertools
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast import config
from revcast.functions.dates import lit_date, month_spine
from revcast.functions.numeric import safe_divide
from revcast.operators import acquisition, cohorts, forecasts, history, ledger, ranges, revenue, survival
from revcast.operators.joins import join_on
from revcast.plans.budget import Budget
from revcast.plans.flash import Flash
from revcast.sources.tables import open_tables, path_exists, workspace, write_table


def deferred_revenue_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue billed but not yet recognised, rolled forward month by month per currency."""
    return revenue.deferred_revenue(Flash(spark, folder).user_month_spend())


def recurring_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly recurring revenue per currency, from one month to the next by new, returning, growing, shrinking and
    lost payers."""
    return revenue.revenue_bridge(open_tables(spark, folder).ledger, config.DEFAULT.cutoff)


# What August's snapshot alone would have forecast.
AUGUST = dataclasses.replace(
    config.DEFAULT, name="august", run_date=dt.date(2025, 8, 17), cutoff=dt.date(2025, 7, 1)
)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Users that an earlier snapshot's forecast expected in the months since, beside those the latest one shows.

    Only cohorts that both snapshots know whole are compared, per package and geo.
    """
    keys = ["package_type", "geo", "calendar_month"]
    known = F.col("calendar_month").between(F.add_months(lit_date(AUGUST.cutoff), 1), lit_date(config.DEFAULT.cutoff))
    predicted = Budget(spark, folder, AUGUST).projection().filter(known).select(
        *keys, F.col("predicted_active_users").alias("predicted"), F.lit(0).cast("bigint").alias("actual")
    )
    latest = Budget(spark, folder).panel().filter(known & (F.col("signup_cohort") <= lit_date(AUGUST.cutoff)))
    actual = latest.select(*keys, F.lit(0.0).alias("predicted"), F.col("active_users").alias("actual"))
    both = predicted.unionByName(actual).groupBy(*keys).agg(
        F.coalesce(F.sum("predicted"), F.lit(0.0)).alias("predicted_users"), F.sum("actual").alias("actual_users")
    )
    error = F.col("predicted_users") - F.col("actual_users")
    return both.withColumn("error", error).withColumn(
        "error_rate", safe_divide("error", F.col("actual_users").cast("double"))
    )


def refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    """The payments that each refund cancels, so that refunded months and offers can be told from kept ones."""
    return ledger.match_refunds(open_tables(spark, folder).ledger)


def realised_cohort_value(spark: SparkSession, folder: str) -> DataFrame:
    """GBP that each month's new payers have really brought by age, to hold against the value forecast for a subscriber."""
    b = Budget(spark, folder)
    return ledger.realised_value(b.tables.ledger, b.fx_grid(), b.s.flash_month)


def paid_access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions with access that nobody paid for, and paid ones whose access has ended."""
    tables = open_tables(spark, folder)
    return ledger.audit_access(tables.details, tables.ledger, config.DEFAULT.load_date)


def seasonal_signup_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """New users per plan and month, with as much yearly season as the plan's own history proves useful."""
    b = Budget(spark, folder)
    return forecasts.forecast_seasonal_signups(
        b.month_zero(), config.PLAN_KEYS, config.SIGNUP_WEIGHTS, b.s.cutoff, b.s.forecast_months
    )


def subscription_history(spark: SparkSession, folder: str) -> DataFrame:
    """States of every subscription with validity dates, and the payments and refunds made in each."""
    tables = open_tables(spark, folder)
    return history.subscription_history(tables.snapshots, tables.ledger)


def retention_tail_fit(spark: SparkSession, folder: str) -> DataFrame:
    """How well a fitted curve tail foretells months held back, beside a flat one; curves with fitted tails are written.

    The budget projects with those curves under ``Scenario(fitted_tails=True)``.
    """
    b = Budget(spark, folder, dataclasses.replace(config.DEFAULT, name="tails"))
    curves = b.curves(write=True)
    write_table(
        survival.fit_tails(curves, config.CURVE_KEYS, b.s.curve_extension_months), f"{b.workspace}/curves_with_fitted_tails"
    )
    return survival.tail_backtest(curves, config.CURVE_KEYS, b.s.curve_extension_months)


class CohortStore:
    """The cohort panel kept from month to month as changes per cohort, a table per snapshot that it has been brought up to."""

    def __init__(self, spark: SparkSession, folder: str, path: str, scenario: config.Scenario = config.DEFAULT):
        self.spark, self.folder, self.path, self.s = spark, folder, path, scenario

    def _subscriptions(self, run_date: dt.date) -> DataFrame:
        return Budget(self.spark, self.folder, dataclasses.replace(self.s, run_date=run_date)).base_subscriptions()

    def _changes(self, subs: DataFrame) -> DataFrame:
        return cohorts.cohort_changes(subs, self.s.horizon, null_expiry_active=self.s.null_expiry_active)

    def _table(self, run_date: dt.date) -> str:
        return f"{self.path}/run_date={run_date}"

    def _stored(self, run_date: dt.date) -> bool:
        # The marker of a finished write; without it the table is written again.
        return path_exists(self.spark, f"{self._table(run_date)}/_SUCCESS")

    def build(self, run_date: dt.date) -> DataFrame:
        """Stores the panel of one snapshot from all of its subscriptions."""
        return write_table(self._changes(self._subscriptions(run_date)), self._table(run_date))

    def update(self, since: dt.date, run_date: dt.date) -> DataFrame:
        """Brings the panel stored for ``since`` up to ``run_date`` by the subscriptions that changed.

        A panel that is stored for ``run_date`` already stays as it is, so repeating an update changes nothing.
        """
        if not self._stored(run_date):
            removed, added = cohorts.changed_since(self._subscriptions(since), self._subscriptions(run_date))
            stored = self.spark.read.parquet(self._table(since))
            write_table(cohorts.merged_changes(stored, self._changes(removed), self._changes(added)), self._table(run_date))
        return self.spark.read.parquet(self._table(run_date))

    def panel(self, run_date: dt.date) -> DataFrame:
        changes = self.spark.read.parquet(self._table(run_date))
        return cohorts.panel_of_changes(changes, self.s.horizon, self.s.mask_actuals_from)


PREVIOUS_RUN = dt.date(2025, 9, 17)


def cohort_panel_update(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort-months that the latest snapshot restates; the stored panel is brought up to it from last month's."""
    store = CohortStore(spark, folder, workspace(spark, "cohort-store"))
    store.build(PREVIOUS_RUN)
    store.update(PREVIOUS_RUN, store.s.run_date)
    return cohorts.restated_months(store.panel(PREVIOUS_RUN), store.panel(store.s.run_date))


def revenue_forecast_range(spark: SparkSession, folder: str) -> DataFrame:
    """The outlook of existing cohorts with an 80% range per month for what chance in the subscriptions does to it."""
    b = Budget(spark, folder, materialise=True)
    alike = write_table(ranges.alike_subscriptions(b.curve_subscriptions(), b.s), f"{b.workspace}/alike")
    per_draw = ranges.outlook_per_draw(ranges.drawn_outlooks(alike, b.s.forecast_months), b.month_rates(), b.s)
    return join_on(b.existing_outlook(), ranges.monthly_range(per_draw), ["calendar_month"]).select(
        "calendar_month", "predicted_active_users", "users_low", "users_high", "gbp_revenue", "gbp_low", "gbp_high"
    )


def _followed(b: Budget, new_cohorts: DataFrame) -> DataFrame:
    """One user of each new cohort followed to the horizon, with the revenue that they bring."""
    one_user = acquisition.extend_cohorts(new_cohorts.withColumn("new_users", F.lit(1).cast("bigint")), b.s.horizon)
    return b.cohort_revenue(
        cohorts.project_cohorts(cohorts.attach_curves(acquisition.align_new_cohorts(one_user), b.curves()), b.s.cutoff)
    )


# What the budget's third version sets otherwise than the first.
REVISIONS = {
    "traffic": {"traffic_table": "traffic_revised"},
    "uplift": {"use_uplift": True, "uplift_table": "uplift_revised"},
    "zeroed_plan": {
        "zeroed_plan": {"geo": "EUR", "term_cadence": "month", "term_price": "EUR99.00"}, "zero_whole_plan": True,
    },
}


def attributed_changes(b: Budget, changes: Mapping[str, Mapping]) -> DataFrame:
    """By how much each change of settings moves users and GBP revenue per forecast month.

    An effect is the mean over all orders in which the changes can be made one after the other, so the effects add up to the
    whole difference and no order is preferred. The settings may only concern new sign-ups: a month's values are then sums
    over new cohorts of their size times what one user is worth, and it is enough to attribute the sizes.
    """
    cohort = [*config.PLAN_KEYS, "signup_cohort"]
    b.signup_forecast()  # builds the panel too; both are shared by all revisions
    orders = math.factorial(len(changes))
    sizes = None
    for number in range(len(changes) + 1):
        # Orders in which exactly these changes come first, the last of them or the next one being the change in question.
        arriving = math.factorial(max(number - 1, 0)) * math.factorial(len(changes) - number)
        leaving = math.factorial(number) * math.factorial(max(len(changes) - number - 1, 0))
        for made in itertools.combinations(changes, number):
            settings = {name: value for change in made for name, value in changes[change].items()}
            size = F.col("new_users").cast("bigint")
            part = b.revised(**settings).new_cohort_sizes().select(
                *cohort, *[(size * (arriving if change in made else -leaving)).alias(change) for change in changes]
            )
            sizes = sizes.unionByName(part) if sizes else part
    moved = sizes.groupBy(*cohort).agg(*[F.sum(change).alias(change) for change in changes])
    moved = write_table(moved.filter(" or ".join(f"`{change}` <> 0" for change in changes)), f"{b.workspace}/moved-cohorts")
    effects = join_on(_followed(b, moved), moved, cohort, "inner").select(
        "calendar_month", "predicted_active_users", F.col("converted_predicted_amortised_revenue").alias("gbp"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("change"), (F.col(c) / orders).alias("users")) for c in changes])).alias("e"),
    ).select(
        "calendar_month", "e.change", (F.col("e.users") * F.col("predicted_active_users")).alias("users_effect"),
        (F.col("e.users") * F.col("gbp")).alias("gbp_effect"),
    )
    # Months in which nothing moves are listed too.
    months = month_spine(lit_date(b.s.first_forecast_month), lit_date(b.s.horizon))
    still = b.spark.range(1).select(F.explode(months).alias("calendar_month")).select(
        "calendar_month", F.explode(F.array(*map(F.lit, changes))).alias("change"),
        F.lit(0.0).alias("users_effect"), F.lit(0.0).alias("gbp_effect"),
    )
    return effects.unionByName(still).groupBy("calendar_month", "change").agg(
        *[F.round(F.sum(effect), 4).alias(effect) for effect in ("users_effect", "gbp_effect")]
    )


def budget_change_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """What moved the budget from its first to its third version: revised traffic, extra sign-ups or the zeroed plan."""
    return attributed_changes(Budget(spark, folder, materialise=True), REVISIONS)


def plan_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """GBP that one new subscriber of each plan brings until the horizon, and the months they are expected to stay."""
    b = Budget(spark, folder)
    first = b.signup_forecast().filter(F.col("signup_cohort") == lit_date(b.s.first_forecast_month))
    gbp = F.col("converted_predicted_amortised_revenue")
    return _followed(b, first).groupBy(*config.PLAN_KEYS).agg(
        F.sum("predicted_active_users").alias("expected_months"),
        F.coalesce(F.sum(F.when(F.col("is_trialist"), gbp)), F.lit(0.0)).alias("trial_gbp"),
        F.sum(gbp).alias("lifetime_gbp"),
    )


def flash_budget_variance(spark: SparkSession, folder: str) -> DataFrame:
    """This month's expected revenue against the budget's, per geo in GBP; positive when it is heading above budget.

    Memberships and tests are left out of the estimate, since the budget has none.
    """
    f = Flash(spark, folder)
    month = lit_date(f.s.flash_month)
    planned = f.budget.cohort_revenue_forecast().filter(F.col("calendar_month") == month).select(
        "geo", F.col("converted_predicted_amortised_revenue").alias("budget")
    )
    refunds = f.budget.refund_outlook().filter(F.col("yearmonth") == month).select(
        "geo", F.col("gbp_refund_amount").alias("budget")
    )
    budgeted = F.coalesce(~F.col("customer_type").isin("Membership", "Test"), F.lit(True))
    expected = f.estimate_parts().filter(budgeted).select("geo", F.col("gbp_estimated_revenue").alias("flash"))
    both = planned.unionByName(refunds).unionByName(expected, allowMissingColumns=True).groupBy("geo").agg(
        F.coalesce(F.sum("budget"), F.lit(0.0)).alias("budget_gbp"),
        F.coalesce(F.sum("flash"), F.lit(0.0)).alias("flash_gbp"),
    )
    return both.withColumn("variance", F.col("flash_gbp") - F.col("budget_gbp")).withColumn(
        "variance_rate", safe_divide("variance", "budget_gbp")
    )


def _unmatched(rows: DataFrame, known: DataFrame, keys, null_safe: bool = False) -> DataFrame:
    """``rows`` with ``failed`` set where ``known`` lacks their keys."""
    found = known.select(*keys).distinct().withColumn("_found", F.lit(True))
    return join_on(rows, found, keys, "left", null_safe).withColumn("failed", F.col("_found").isNull()).drop("_found")


def merge_checks(b: Budget) -> dict[str, DataFrame]:
    """The rows that each check of the budget's joins looks at, with ``failed``.

    Between sign-up forecast, plans, curves, prices and rates a row can be lost or take a default without an error.
    """
    plan_month = [*config.PLAN_KEYS, "signup_cohort"]
    forecast = F.col("calendar_month") >= lit_date(b.s.first_forecast_month)
    allocated = b.plan_allocation().filter(F.col("forecasted_subs") > 0).withColumnRenamed("date", "signup_cohort")
    given = b.override_forecast().groupBy(*plan_month).agg(F.count("*").alias("given"))
    priced = b.cohort_revenue_forecast().filter(forecast)
    rates = b.month_rates().filter(F.col("GBP_Conversion").isNotNull()).select(
        F.col("Currency_Code").alias("payment_currency"), F.col("Date").alias("calendar_month")
    )
    return {
        "allocation_lost": _unmatched(allocated, b.signup_forecast(), plan_month, null_safe=True),
        "duplicate_cohort": given.withColumn("failed", F.col("given") > 1),
        "no_curve": _unmatched(
            b.combined_projection().filter(forecast), b.curves(), [*config.CURVE_KEYS, "month_index"]
        ),
        "no_revenue": priced.filter(F.col("predicted_active_users") > 0).withColumn(
            "failed", F.col("converted_predicted_amortised_revenue").isNull()
        ),
        "no_rate": _unmatched(priced, rates, ["payment_currency", "calendar_month"]),
    }


def budget_merge_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows checked and failed per check of the budget's joins; the failing rows are written, a table per check."""
    b = Budget(spark, folder, materialise=True)
    counts = None
    for name, rows in merge_checks(b).items():
        write_table(rows.filter("failed").drop("failed"), f"{b.workspace}/failed/{name}")
        count = rows.agg(F.count("*").alias("rows_checked"), F.count_if("failed").alias("rows_failed")).select(
            F.lit(name).alias("check_name"), "rows_checked", "rows_failed"
        )
        counts = counts.unionByName(count) if counts else count
    return counts
