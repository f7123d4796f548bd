"""Fed-back moving-average forecasts of sign-ups, offers and refunds.

Each series becomes one row holding only the values the recurrence needs
(at most the averaging window, or a fixed history range), so a group never
grows with the data. The fold runs per row on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast import config
from revcast.functions.dates import lit_date, month_spine
from revcast.operators import timeseries


def forecast_signups(
    month_zero: DataFrame,
    keys=config.PLAN_KEYS,
    weights=config.SIGNUP_WEIGHTS,
    last_history: dt.date = config.DEFAULT.cutoff,
    horizon: int = 27,
) -> DataFrame:
    """New users per plan for ``horizon`` months after ``last_history``.

    ``month_zero`` holds ``signup_cohort`` and ``total_cohort_users`` (month-0
    rows of the cohort panel). History per plan runs from its first cohort
    to ``last_history`` with absent months 0; each forecast month is the
    weighted mean of the previous ``len(weights)`` values, rounded half to
    even and fed back.
    """
    keys = list(keys)
    width = len(weights)
    last = lit_date(last_history)
    window_start = F.add_months(last, -(width - 1))
    per_month = month_zero.groupBy(*keys, "signup_cohort").agg(F.sum("total_cohort_users").alias("n"))
    recent = F.when(F.col("signup_cohort") >= window_start, F.struct(F.col("signup_cohort").alias("m"), "n"))
    seeds = per_month.filter(F.col("signup_cohort") <= last).groupBy(*keys).agg(
        F.min("signup_cohort").alias("_first"),
        F.map_from_entries(F.collect_list(recent)).alias("_recent"),
    )
    history = F.transform(
        month_spine(F.greatest(F.col("_first"), window_start), last),
        lambda m: F.coalesce(F.col("_recent")[m], F.lit(0).cast("bigint")).cast("bigint"),
    )
    folded = seeds.withColumn("_hist", history).withColumn(
        "_all", timeseries.fold_forecast("_hist", horizon, lambda acc: timeseries.weighted_rounded_next(acc, weights))
    )
    out = folded.select(
        *keys,
        F.posexplode(F.slice(F.col("_all"), F.size("_hist") + 1, horizon)).alias("_i", "new_users"),
    )
    return out.select(
        *keys,
        F.add_months(F.add_months(last, 1), F.col("_i")).alias("signup_cohort"),
        F.col("new_users").cast("bigint").alias("new_users"),
    )


def forecast_seasonal_signups(
    month_zero: DataFrame,
    keys=config.PLAN_KEYS,
    weights=config.SIGNUP_WEIGHTS,
    last_history: dt.date = config.DEFAULT.cutoff,
    horizon: int = 27,
) -> DataFrame:
    """New users per plan as in ``forecast_signups``, mixed with the value of a year before as far as that has proved useful.

    Each plan tries season weights of 0, 0.1, ..., 1 on its last twelve months and keeps the one with the least error
    (the smallest of equal ones), so it is never worse there than without a season. Plans with less than two years
    of history have no season and a null ``backtest_error``.

    A plan's history is one row with a value per calendar month; all trials run inside that row.
    """
    keys = list(keys)
    last = lit_date(last_history)
    per_month = month_zero.filter(F.col("signup_cohort") <= last).groupBy(*keys, "signup_cohort").agg(
        F.sum("total_cohort_users").alias("n")
    )
    known = per_month.groupBy(*keys).agg(
        F.min("signup_cohort").alias("_first"), F.map_from_entries(F.collect_list(F.struct("signup_cohort", "n"))).alias("_known")
    )
    history = F.transform(month_spine(F.col("_first"), last), lambda m: F.coalesce(F.col("_known")[m], F.lit(0).cast("bigint")))
    tried = known.withColumn("_hist", history).select(*keys, "_hist", timeseries.best_season("_hist", weights).alias("_best"))
    folded = tried.withColumn("_season", F.coalesce("_best.season", F.lit(0))).withColumn(
        "_all",
        timeseries.fold_forecast("_hist", horizon, lambda acc: timeseries.seasonal_rounded_next(acc, weights, "_season")),
    )
    return folded.select(
        *keys, "_season", "_best", F.posexplode(F.slice("_all", F.size("_hist") + 1, horizon)).alias("_i", "new_users")
    ).select(
        *keys,
        F.add_months(last, F.col("_i") + 1).alias("signup_cohort"),
        (F.col("_season") / timeseries.SEASON_STEPS).alias("season_weight"),
        F.col("_best.error").alias("backtest_error"),
        F.col("new_users").cast("bigint").alias("new_users"),
    )


def forecast_offers(
    counts: DataFrame,
    keys=config.OFFER_KEYS,
    start: dt.date = config.DEFAULT.offer_history_start,
    end: dt.date = config.DEFAULT.offer_history_end,
    window: int = 5,
    horizon: int = 27,
) -> DataFrame:
    """History ``start``..``end`` per offer key (absent months 0) plus ``horizon`` months, each the
    rounded (half to even) mean of the previous ``window`` values, fed back; ``kind`` tells which."""
    keys = list(keys)
    lo, hi = lit_date(start), lit_date(end)
    inside = (F.col("transaction_month") >= lo) & (F.col("transaction_month") <= hi)
    seeds = counts.groupBy(*keys).agg(
        F.map_from_entries(
            F.collect_list(F.when(inside, F.struct(F.col("transaction_month").alias("m"), F.col("number_of_offers").alias("n"))))
        ).alias("_hist_map")
    )
    history = F.transform(
        month_spine(lo, hi), lambda m: F.coalesce(F.col("_hist_map")[m], F.lit(0).cast("bigint")).cast("bigint")
    )
    folded = seeds.withColumn("_hist", history).withColumn(
        "_all", timeseries.fold_forecast("_hist", horizon, lambda acc: timeseries.mean_rounded_next(acc, window))
    )
    out = folded.select(*keys, F.size("_hist").alias("_h"), F.posexplode("_all").alias("_i", "number_of_offers"))
    return out.select(
        *keys,
        F.add_months(lo, F.col("_i")).alias("transaction_month"),
        F.col("number_of_offers").cast("bigint").alias("number_of_offers"),
        F.when(F.col("_i") < F.col("_h"), F.lit("actuals")).otherwise(F.lit("forecast")).alias("kind"),
    )


def forecast_refunds(refunds: DataFrame, keys=("geo",), window: int = 6, horizon: int = 27) -> DataFrame:
    """``horizon`` months after the latest month over all series; each value the unrounded mean of
    the series' last ``window`` rows (no gap fill), fed back."""
    keys = list(keys)
    latest = refunds.select(F.max("yearmonth")).scalar()
    w = Window.partitionBy(*keys).orderBy(F.col("yearmonth").desc())
    recent = refunds.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= window)
    seeds = recent.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("yearmonth").alias("m"), F.col("refund_amount").cast("double").alias("v")))),
            lambda e: e["v"],
        ).alias("_hist")
    )
    folded = seeds.withColumn(
        "_all", timeseries.fold_forecast("_hist", horizon, lambda acc: timeseries.mean_next(acc, window))
    )
    out = folded.select(*keys, F.posexplode(F.slice(F.col("_all"), F.size("_hist") + 1, horizon)).alias("_i", "refund_amount"))
    return out.select(
        *keys,
        F.add_months(latest, F.col("_i") + 1).alias("yearmonth"),
        F.col("refund_amount").cast("double").alias("refund_amount"),
    )
