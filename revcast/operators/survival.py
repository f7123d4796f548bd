"""Retention curves: the product-limit (Kaplan-Meier) estimator as a Spark job.

Observations are first counted per curve and duration (a partial
aggregation, so the shuffle carries one row per curve and month rather than
one per subscription). Each curve's counts, at most one per month, are then
gathered into one row and the product-limit recursion runs as a single fold
over the curve's months, multiplying in month order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast import config
from revcast.functions.numeric import safe_divide
from revcast.operators.joins import join_on


def kaplan_meier(
    obs: DataFrame,
    keys=config.CURVE_KEYS,
    extension_months: int = 24,
) -> DataFrame:
    """One row per curve and ``month_index`` from 0 to the longest duration plus ``extension_months``.

    ``obs`` holds ``duration`` (int, >= 0) and ``churned`` (0/1) per subject.
    ``retention_curve_rate`` S(m) = prod over u <= m of (1 - d(u) / n(u)), with
    d the churns at duration u and n the subjects with duration >= u. Past the
    longest duration nobody is at risk and S repeats its last value.
    ``piecewise_retention_rate`` = S(m) / S(m-1), null at m = 0 or when S(m-1) = 0.
    """
    keys = list(keys)
    by_duration = obs.groupBy(*keys, "duration").agg(
        F.count(F.lit(1)).alias("n"), F.sum("churned").cast("bigint").alias("d")
    )
    # One row per curve: its (duration, subjects, churns) counts, at most one entry per month.
    per_curve = by_duration.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("duration", F.struct("n", "d")))).alias("_at"),
        F.max("duration").alias("_last"),
        F.sum("n").alias("_subjects"),
    )
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("d"))
    start_acc = F.struct(
        F.lit(1.0).alias("s"),
        F.col("_subjects").cast("bigint").alias("risk"),
        F.array().cast("array<struct<m:int,s:double,step:double>>").alias("out"),
    )

    def step(acc, m):
        here = F.coalesce(F.element_at(F.col("_at"), m), zero)
        s_now = F.when(here["d"] > 0, acc["s"] * (F.lit(1.0) - here["d"] / acc["risk"])).otherwise(acc["s"])
        ratio = F.when((m == 0) | (acc["s"] == 0), F.lit(None).cast("double")).otherwise(s_now / acc["s"])
        row = F.struct(m.cast("int").alias("m"), s_now.alias("s"), ratio.alias("step"))
        return F.struct(s_now.alias("s"), (acc["risk"] - here["n"]).alias("risk"),
                        F.concat(acc["out"], F.array(row)).alias("out"))

    folded = per_curve.select(
        *keys,
        F.aggregate(F.sequence(F.lit(0), F.col("_last") + F.lit(extension_months)), start_acc, step)["out"].alias("_c"),
    )
    return folded.select(*keys, F.explode("_c").alias("_r")).select(
        *keys,
        F.col("_r.m").alias("month_index"),
        F.col("_r.s").alias("retention_curve_rate"),
        F.col("_r.step").alias("piecewise_retention_rate"),
    )


def _tail(rates, seen, month):
    """Survival at ``month`` when a curve known up to month ``seen`` keeps losing at the mean rate of its later half."""
    begin = seen - F.floor(seen / 2)
    last = F.element_at(rates, seen)
    kept = safe_divide(last, F.element_at(rates, begin.cast("int")))
    fitted = last * F.pow(kept, (month - seen) / (seen - begin))
    return F.when(begin < seen, F.coalesce(fitted, last)).otherwise(last)


def _whole_curves(curves: DataFrame, keys, extension_months: int) -> DataFrame:
    """One row per curve: its rates by month and the longest duration observed."""
    return curves.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("month_index", "retention_curve_rate"))).alias("_rates"),
        (F.max("month_index") - extension_months).alias("_last"),
    )


def fit_tails(curves: DataFrame, keys=config.CURVE_KEYS, extension_months: int = 24) -> DataFrame:
    """Curves of :func:`kaplan_meier` that keep falling after their longest duration instead of staying flat."""
    month = F.col("month_index")
    rate = F.when(month <= F.col("_last"), F.element_at("_rates", month)).otherwise(_tail(F.col("_rates"), F.col("_last"), month))
    months = _whole_curves(curves, keys, extension_months).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("_last") + extension_months)).alias("month_index")
    )
    return step_retention(months.select(*keys, "month_index", rate.alias("retention_curve_rate")), keys)


def tail_backtest(curves: DataFrame, keys=config.CURVE_KEYS, extension_months: int = 24, least_months: int = 6) -> DataFrame:
    """The later half of every curve beside what a flat and a fitted tail expect from its earlier half.

    Curves observed for less than ``least_months`` months are left out.
    """
    seen = F.floor(F.col("_last") / 2).cast("int")
    whole = _whole_curves(curves, keys, extension_months).filter(F.col("_last") >= least_months).withColumn("_seen", seen)
    months = whole.select("*", F.explode(F.sequence(F.col("_seen") + 1, "_last")).alias("month_index"))
    return months.select(
        *keys, "month_index", F.element_at("_rates", F.col("month_index")).alias("actual"),
        F.element_at("_rates", F.col("_seen")).alias("flat"),
        _tail(F.col("_rates"), F.col("_seen"), F.col("month_index")).alias("fitted"),
    )


def step_retention(curves: DataFrame, keys=config.CURVE_KEYS, rate: str = "retention_curve_rate") -> DataFrame:
    """Adds ``piecewise_retention_rate`` = S(m) / S(m-1) to a curve table that lacks it."""
    w = Window.partitionBy(*keys).orderBy("month_index")
    previous = F.lag(rate).over(w)
    return curves.withColumn(
        "piecewise_retention_rate",
        F.when(previous.isNull() | (previous == 0), F.lit(None).cast("double")).otherwise(
            safe_divide(F.col(rate), previous)
        ),
    )


def segment_slice(curves: DataFrame, keys=config.CURVE_KEYS, **segment) -> DataFrame:
    """The rows of one named curve; naming a column that is not a curve key is an error."""
    unknown = sorted(set(segment) - set(keys))
    if unknown:
        raise ValueError(f"not a curve key: {', '.join(unknown)}")
    missing = sorted(set(keys) - set(segment))
    if missing:
        raise ValueError(f"curve key not given: {', '.join(missing)}")
    cond = F.lit(True)
    for k, v in segment.items():
        cond = cond & F.col(k).eqNullSafe(F.lit(v))
    return curves.filter(cond)


def sample_segments(curves: DataFrame, keys=config.CURVE_KEYS, n: int = 5, seed: int = 42) -> DataFrame:
    """Rows of ``n`` curves chosen by a seeded hash draw: the smallest MD5 of ``k1|k2|k3|seed``."""
    keys = list(keys)
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys], F.lit(str(seed)))
    chosen = (
        curves.select(*keys)
        .distinct()
        .withColumn("_draw", F.md5(text))
        .orderBy("_draw")
        .limit(n)
        .drop("_draw")
    )
    # At most n keys are chosen, so the semi join broadcasts them.
    return join_on(curves, chosen, keys, "left_semi", broadcast=True)


def duration_quantiles(obs: DataFrame, keys=config.CURVE_KEYS, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of survival duration per curve segment."""
    return obs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile_approx("duration", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("duration", 0.9, accuracy).cast("int").alias("p90"),
    )
