"""Budget KPIs: acquisition, churn, trial conversions, churn rate, ARPU, the fact table and summaries.

KPIs that compare a month with the previous one are computed per cohort
(the finest series), before any coarser grouping, so that a lag never
compares two rows of the same month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast import config
from revcast.functions.dates import lit_date
from revcast.functions.labels import budget_cadence_months
from revcast.functions.numeric import safe_divide

FACT_DIMENSIONS = (
    "package_type", "trial_duration_months", "trial_price_value", "term_price_value", "payment_currency", "geo",
    "signup_cohort", "calendar_month", "month_index", "total_cohort_users", "retention_curve_rate",
    "piecewise_retention_rate", "is_trialist", "GBP_Conversion", "paying_amount", "term_cadence_months",
    "current_tenure_cadence", "amortised_paying_amount",
)

FACT_MEASURES = (
    "active_users", "previous_active_users", "predicted_active_users", "predicted_amortised_revenue",
    "converted_predicted_amortised_revenue", "acquisition", "previous_predicted_active_users", "churn",
    "trialist_conversions",
)


def acquisition_kpi(first_forecast_month: dt.date):
    m0 = (F.col("month_index") == 0) & (F.col("calendar_month") >= lit_date(first_forecast_month))
    return F.when(m0 & (F.col("predicted_active_users") > 0), F.col("predicted_active_users")).otherwise(F.lit(0.0))


def cohort_kpis(projection: DataFrame, first_forecast_month: dt.date, keys=config.COHORT_KEYS,
                require_trial: bool = False) -> DataFrame:
    """Adds previous users, acquisition, churn, trial conversions and the trial flags per cohort-month.

    Trial conversions are the predicted users in the month whose age equals
    the trial length; cohorts without a trial (length 0) therefore count
    their first month, unless ``require_trial``.
    """
    w = Window.partitionBy(*keys).orderBy("calendar_month")
    t, m = F.col("trial_duration_months"), F.col("month_index")
    previous = F.coalesce(F.lag("predicted_active_users").over(w), F.lit(0.0))
    return (
        projection.withColumn("previous_active_users", F.lag("active_users").over(w))
        .withColumn("previous_predicted_active_users", previous)
        .withColumn("acquisition", acquisition_kpi(first_forecast_month))
        .withColumn(
            "churn",
            F.when(m == 0, F.lit(0.0)).otherwise(F.col("previous_predicted_active_users") - F.col("predicted_active_users")),
        )
        .withColumn(
            "trialist_conversions",
            F.when(F.coalesce((m == t) & ((t != 0) if require_trial else F.lit(True)), F.lit(False)),
                   F.col("predicted_active_users")).otherwise(F.lit(0.0)),
        )
        .withColumn("term_cadence_months", budget_cadence_months("term_cadence"))
        .withColumn("churn_is_trialist", F.coalesce((t != 0) & (m <= t), F.lit(True)))
    )


def forecast_facts(rows: DataFrame, dimensions=FACT_DIMENSIONS, measures=FACT_MEASURES) -> DataFrame:
    """Measures summed over the report dimensions; null keys are kept as groups, empty sums are 0."""
    present = [d for d in dimensions if d in rows.columns]
    return rows.groupBy(*present).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures if c in rows.columns])


def churn_rate(rows: DataFrame, keys=config.CHURN_REPORT_KEYS) -> DataFrame:
    """Churn, users and previous users summed per report keys, with churn over previous (0 for 0/0)."""
    grouped = rows.groupBy(*keys).agg(
        F.sum("churn").alias("churn"),
        F.sum("predicted_active_users").alias("predicted_active_users"),
        F.sum("previous_predicted_active_users").alias("previous_predicted_active_users"),
    )
    return grouped.withColumn(
        "churn_rate",
        F.when(F.col("previous_predicted_active_users") == 0, F.lit(0.0)).otherwise(
            safe_divide(F.col("churn"), F.col("previous_predicted_active_users"))
        ),
    ).withColumn("term_cadence_months", F.col("term_cadence_months").cast("int")).select(
        *keys, "churn", "predicted_active_users", "previous_predicted_active_users", "churn_rate"
    )


def arpu(outlook: DataFrame) -> DataFrame:
    """GBP revenue per predicted user per month, a ratio of monthly sums; null when users are 0."""
    return outlook.select(
        "calendar_month",
        F.when(F.col("predicted_active_users") == 0, F.lit(None).cast("double"))
        .otherwise(safe_divide(F.col("gbp_revenue"), F.col("predicted_active_users")))
        .alias("arpu"),
    )


def summary_by_package_year(revenue_rows: DataFrame) -> DataFrame:
    """User-months and GBP revenue by package and calendar year."""
    return revenue_rows.groupBy("package_type", F.year("calendar_month").cast("int").alias("year")).agg(
        F.sum("predicted_active_users").alias("user_months"),
        F.coalesce(F.sum("converted_predicted_amortised_revenue"), F.lit(0.0)).alias("gbp_revenue"),
    )
