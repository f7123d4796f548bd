"""Cohort panel and projection.

The panel counts, per cohort and calendar month, how many subscriptions are
active. Instead of pairing every subscription with every month (a range
join that multiplies the input by up to 156), each subscription emits at
most three dated deltas: +1 subscription at its start month, +1 active at
the month it becomes active, -1 active at the month its access ends. The
deltas are summed per cohort and month with map-side combining (so a hot
cohort is combined before the shuffle); a running sum over each cohort's
event months (at most one row per calendar month) gives the counts, and each
event month expands into the months up to the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast import config
from revcast.functions.dates import lit_date, month_diff, month_spine, month_start, utc_date
from revcast.operators.joins import join_on


def base_cohort_rows(subs: DataFrame, last_cohort: dt.date) -> DataFrame:
    """Cohort-base subscriptions with cohort columns normalised (null trial length and price become 0)."""
    return (
        subs.filter(F.col("signup_cohort") <= lit_date(last_cohort))
        .withColumn("trial_duration_months", F.coalesce(F.col("trial_duration_months"), F.lit(0)))
        .withColumn(
            "trial_price_value", F.coalesce(F.col("trial_price_value"), F.lit(0).cast("decimal(18,2)"))
        )
        .withColumn("_start_month", month_start(utc_date("start_date")))
        .withColumn("_exit_month", month_start(utc_date("fixed_expiry_date")))
    )


def cohort_panel(
    subs: DataFrame,
    horizon: dt.date,
    mask_from: dt.date | None = None,
    keys=config.COHORT_KEYS,
    null_expiry_active: bool = False,
) -> DataFrame:
    """Active and total users per cohort and calendar month, from the cohort's first month to ``horizon``.

    ``subs`` comes from :func:`base_cohort_rows`. A subscription is active in
    month c when ``signup_cohort <= c < exit month``; a null expiry is never
    active, or always active with ``null_expiry_active`` (open-ended access).
    ``active_users`` is set to 0 from ``mask_from`` on.
    """
    return panel_of_changes(cohort_changes(subs, horizon, keys, null_expiry_active), horizon, mask_from, keys)


def cohort_changes(subs: DataFrame, horizon: dt.date, keys=config.COHORT_KEYS, null_expiry_active: bool = False) -> DataFrame:
    """By how many users each cohort changes per month: active ones in ``da``, members in ``dn``.

    Changes add up: those of two groups of subscriptions together are the sums of both.
    """
    keys = list(keys)
    end = lit_date(horizon)
    active_from = F.greatest(F.col("_start_month"), F.col("signup_cohort"))
    exits = F.col("_exit_month")
    if null_expiry_active:
        # An open-ended subscription exits after the horizon, so it stays active throughout.
        exits = F.coalesce(exits, F.add_months(end, 1))
    deltas = F.array(
        F.struct(F.col("_start_month").alias("m"), F.lit(0).alias("da"), F.lit(1).alias("dn")),
        F.struct(
            active_from.alias("m"),
            F.when(exits.isNotNull() & (exits > active_from), F.lit(1)).otherwise(F.lit(0)).alias("da"),
            F.lit(0).alias("dn"),
        ),
        F.struct(
            exits.alias("m"),
            F.when(exits.isNotNull() & (exits > active_from), F.lit(-1)).otherwise(F.lit(0)).alias("da"),
            F.lit(0).alias("dn"),
        ),
    )
    return (
        subs.select(*keys, F.explode(deltas).alias("e"))
        .select(*keys, F.col("e.m").alias("m"), "e.da", "e.dn")
        .filter(F.col("m").isNotNull() & (F.col("m") <= end))
        .filter((F.col("da") != 0) | (F.col("dn") != 0))
        .groupBy(*keys, "m")
        .agg(F.sum("da").alias("da"), F.sum("dn").alias("dn"))
    )


def panel_of_changes(events: DataFrame, horizon: dt.date, mask_from: dt.date | None, keys=config.COHORT_KEYS) -> DataFrame:
    """The cohort panel that monthly changes (see :func:`cohort_changes`) add up to."""
    keys = list(keys)
    end = lit_date(horizon)
    # Running sums over each cohort's event months; every event month then stands
    # for the months up to the next event (or the horizon), which it expands into.
    ordered = Window.partitionBy(*keys).orderBy("m")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    stepped = events.select(
        *keys,
        "m",
        F.sum("da").over(upto).alias("active_users"),
        F.sum("dn").over(Window.partitionBy(*keys)).alias("total_cohort_users"),
        F.add_months(F.lead("m").over(ordered), -1).alias("_until"),
    )
    panel = stepped.select(
        *keys,
        F.explode(month_spine(F.col("m"), F.coalesce(F.col("_until"), end))).alias("calendar_month"),
        F.col("active_users").cast("bigint").alias("active_users"),
        F.col("total_cohort_users").cast("bigint").alias("total_cohort_users"),
    )
    if mask_from is not None:
        panel = panel.withColumn(
            "active_users",
            F.when(F.col("calendar_month") >= lit_date(mask_from), F.lit(0).cast("bigint")).otherwise(
                F.col("active_users")
            ),
        )
    return panel.select(
        *keys,
        "calendar_month",
        month_diff("calendar_month", "signup_cohort").alias("month_index"),
        "active_users",
        "total_cohort_users",
    )


def changed_since(old_subs: DataFrame, new_subs: DataFrame, keys=config.COHORT_KEYS) -> tuple[DataFrame, DataFrame]:
    """The subscriptions of each snapshot that the other one lacks or shows with another cohort, start or end of access.

    Both come from :func:`base_cohort_rows`. Unchanged subscriptions, nearly all from one month to the next, are in neither.
    """
    compared = ["subscription_id", *keys, "_start_month", "_exit_month"]
    old, new = old_subs.select(*compared), new_subs.select(*compared)
    both = old.withColumn("_side", F.lit(-1)).unionByName(new.withColumn("_side", F.lit(1)))
    changed = both.groupBy(*compared).agg(F.sum("_side").alias("_side"))
    return changed.filter("_side < 0").drop("_side"), changed.filter("_side > 0").drop("_side")


def merged_changes(changes: DataFrame, removed: DataFrame, added: DataFrame, keys=config.COHORT_KEYS) -> DataFrame:
    """Stored monthly changes after some subscriptions' were taken out and others' put in."""
    taken = removed.withColumn("da", -F.col("da")).withColumn("dn", -F.col("dn"))
    merged = changes.unionByName(taken).unionByName(added).groupBy(*keys, "m")
    return merged.agg(F.sum("da").alias("da"), F.sum("dn").alias("dn")).filter("da <> 0 or dn <> 0")


def restated_months(old_panel: DataFrame, new_panel: DataFrame, keys=config.COHORT_KEYS) -> DataFrame:
    """Cohort-months whose users differ between two panels; a panel that lacks one has 0 users there."""
    counts = ("active_users", "total_cohort_users")
    sides = [
        panel.select(
            *keys, "calendar_month",
            *[(F.col(c) if side == name else F.lit(0).cast("bigint")).alias(f"{side}_{c}") for c in counts for side in ("old", "new")],
        )
        for name, panel in (("old", old_panel), ("new", new_panel))
    ]
    values = [f"{side}_{c}" for c in counts for side in ("old", "new")]
    both = sides[0].unionByName(sides[1]).groupBy(*keys, "calendar_month").agg(*[F.sum(v).alias(v) for v in values])
    return both.filter(" or ".join(f"old_{c} <> new_{c}" for c in counts))


def subscription_month_activity(subs: DataFrame, horizon: dt.date) -> DataFrame:
    """Every subscription paired with each month from its start to ``horizon``, flagged active.

    This is the per-subscription form of the panel; its output grows with
    subscriptions times months by definition, and it is a narrow map.
    """
    exit_month = F.col("_exit_month")
    months = subs.select(
        "subscription_id",
        "signup_cohort",
        exit_month.alias("_exit"),
        F.explode(month_spine(F.col("_start_month"), lit_date(horizon))).alias("calendar_month"),
    )
    active = (
        (F.col("signup_cohort") <= F.col("calendar_month"))
        & F.col("_exit").isNotNull()
        & (F.col("calendar_month") < F.col("_exit"))
    )
    return months.select(
        "subscription_id",
        "calendar_month",
        month_diff("calendar_month", "signup_cohort").alias("month_index"),
        F.coalesce(active, F.lit(False)).alias("active"),
    )


def attach_curves(panel: DataFrame, curves: DataFrame, curve_keys=config.CURVE_KEYS) -> DataFrame:
    """Each panel row takes its curve's step rate at its ``month_index``; none or null gives 1."""
    keys = list(curve_keys) + ["month_index"]
    rates = curves.select(*keys, F.col("piecewise_retention_rate").alias("_rate"), "retention_curve_rate")
    joined = join_on(panel, rates, keys, "left")
    return joined.withColumn("piecewise_retention_rate", F.coalesce(F.col("_rate"), F.lit(1.0))).drop("_rate")


def project_cohorts(panel: DataFrame, cutoff: dt.date, keys=config.COHORT_KEYS) -> DataFrame:
    """``predicted_active_users`` per cohort-month.

    Actuals up to ``cutoff``; a cohort whose first row is later keeps that
    row's count; every later row is the previous prediction times its step
    rate. The running product is taken in month order over
    ``anchor, r1, r2, ...``, which multiplies in exactly the order of the
    month-by-month recursion.
    """
    keys = list(keys)
    cut = lit_date(cutoff)
    whole = Window.partitionBy(*keys)
    anchor = F.coalesce(
        F.max(F.when(F.col("calendar_month") <= cut, F.col("calendar_month"))).over(whole),
        F.min("calendar_month").over(whole),
    )
    step = (
        F.when(F.col("calendar_month") == F.col("_anchor"), F.col("active_users").cast("double"))
        .when(F.col("calendar_month") > F.col("_anchor"), F.col("piecewise_retention_rate"))
        .otherwise(F.lit(1.0))
    )
    running = Window.partitionBy(*keys).orderBy("calendar_month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        panel.withColumn("_anchor", anchor)
        .withColumn("_step", step)
        .withColumn(
            "predicted_active_users",
            F.when(
                F.col("calendar_month") <= F.col("_anchor"), F.col("active_users").cast("double")
            ).otherwise(F.product("_step").over(running)),
        )
        .drop("_anchor", "_step")
    )


def previous_period(projection: DataFrame, keys=config.COHORT_KEYS) -> DataFrame:
    """Prior month's actual users (null first) and predicted users (0 first) per cohort."""
    w = Window.partitionBy(*keys).orderBy("calendar_month")
    return projection.withColumn("previous_active_users", F.lag("active_users").over(w)).withColumn(
        "previous_predicted_active_users", F.coalesce(F.lag("predicted_active_users").over(w), F.lit(0.0))
    )


def trial_flags(projection: DataFrame) -> DataFrame:
    """``is_trialist`` = T != 0 and m < T; ``churn_is_trialist`` = T != 0 and m <= T; null T gives true."""
    t, m = F.col("trial_duration_months"), F.col("month_index")
    return projection.withColumn("is_trialist", F.coalesce((t != 0) & (m < t), F.lit(True))).withColumn(
        "churn_is_trialist", F.coalesce((t != 0) & (m <= t), F.lit(True))
    )
